"""Repair of conversations whose turns were lost, repeated, emptied, cut off or mislabelled.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant, or it is empty.  The repair keeps, relabels,
deletes and inserts turns at the least cost.  The choices form a lattice: a node
is a number of turns read and the role written last.  A search from its start
and one from its end meet in the middle; all cheapest crossings are finished,
and the one whose audit comes first in the alphabet is taken.

A long conversation is searched in pieces of bounded length, for every role that
a piece can start and end with, and the pieces are then chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsite.llm.places import from_group_key, group_key, number_within
from gridsite.llm.words import Memo

#: Turns searched at once.
PIECE = 512
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
#: Which role may follow which, by their first letters; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}
STARTS, ENDS = ("", "s", "u", "a"), ("", "a")


def edits_to(letter: str, fault: str) -> Iterator[tuple[int, str, str]]:
    """Ways of turning one turn into the next one written: cost, edit, and the role's first letter ("" for none)."""
    yield DELETE, "D", ""
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if letter in "sua":
            yield extra, "K", letter
        for role in "ua":
            yield RELABEL + extra, "R", role


def cheapest_repair(letters: str, faults: str, start: str, ends: tuple[str, ...]) -> tuple[int, str, str] | None:
    """Cost, audit and last role of the cheapest repair of some turns, after role ``start`` and up to one of ``ends``.

    ``letters`` holds the first letter of each turn's role ("?" for others) and
    ``faults`` "b" (blank), "d" (duplicate), "t" (cut off) or "." for each.
    """
    n = len(letters)
    moves = [list(edits_to(*turn)) for turn in zip(letters, faults)]

    def onward(i: int, role: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
        for new in FOLLOWS[role]:
            if new != "s":
                yield INSERT, "I", (i, new)
        for cost, edit, new in moves[i] if i < n else ():
            if not new or new in FOLLOWS[role]:
                yield cost, edit, (i + 1, new or role)

    def back(i: int, role: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
        if role in NAMES:
            for old in BEFORE[role]:
                yield INSERT, "I", (i, old)
        for cost, edit, new in moves[i - 1] if i else ():
            if not new:
                yield cost, edit, (i - 1, role)
            elif new == role:
                for old in BEFORE[role]:
                    yield cost, edit, (i - 1, old)

    # labels are (cost, audit so far); at equal cost, turns are taken in reading order, so that a label is final once taken
    labels = {(0, start): (0, "")}, {(n, end): (0, "") for end in ends}
    heaps = [(0, 0, start)], [(0, -n, end) for end in sorted(ends)]
    done: tuple[set, set] = set(), set()
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, i, role = heappop(heaps[side])
        node = (abs(i), role)
        if node in done[side]:
            continue
        done[side].add(node)
        audit = labels[side][node][1]
        crossings = [(0, "", node)] if node in done[1 - side] else []
        for step, edit, other in (back if side else onward)(*node):
            label = (cost + step, edit + audit if side else audit + edit)
            if other in done[1 - side]:
                crossings.append((step, edit, other))
            if other not in done[side] and (other not in labels[side] or label < labels[side][other]):
                if other not in labels[side] or label[0] < labels[side][other][0]:
                    heappush(heaps[side], (label[0], -other[0] if side else other[0], other[1]))
                labels[side][other] = label
        for step, edit, other in crossings:
            far = labels[1 - side][other]
            whole = far[1] + edit + audit if side else audit + edit + far[1]
            best = min(best or (cost + step + far[0], whole), (cost + step + far[0], whole))
    return best and (*best, last_role(letters, start, best[1]))


def written_roles(letters: str, start: str, audit: str) -> Iterator[tuple[int | None, str, str]]:
    """Place of the turn (null if inserted), edit and role's first letter of each turn that a repair writes."""
    at, role = 0, start
    for edit in audit:
        if edit in "KRI":
            # only a kept turn can be a system turn; all others alternate
            role = letters[at] if edit == "K" else "a" if role == "u" else "u"
            yield None if edit == "I" else at, edit, role
        at += edit != "I"


def last_role(letters: str, start: str, audit: str) -> str:
    role = start
    for _, _, role in written_roles(letters, start, audit):
        pass
    return role


def chained_repair(pieces: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of a conversation's repair, and each piece's role before it and audit."""
    reached: dict[str, tuple[int, str, tuple]] = {"": (0, "", ())}
    for k, piece in enumerate(pieces):
        ends = [ENDS] if k == len(pieces) - 1 else [(role,) for role in STARTS]
        onward: dict[str, tuple[int, str, tuple]] = {}
        for start, (cost, audit, before) in reached.items():
            for wanted in ends:
                found = _repairs[(*piece, start, wanted)]
                if found:
                    label = (cost + found[0], audit + found[1], (before, start, found[1]))
                    end = found[2]
                    if end not in onward or label[:2] < onward[end][:2]:
                        onward[end] = label
        reached = onward
    cost, _, link = min((reached[role] for role in ENDS if role in reached), key=lambda label: label[:2])
    steps = []
    while link:
        link, start, audit = link
        steps.append((start, audit))
    return cost, steps[::-1]


_repairs = Memo(lambda key: cheapest_repair(*key), limit=50_000)


def checked_turns(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn's place in its conversation and its first fault, without its text.

    Turns stand in the order of their number, null first; those that share one
    in that of role and text digest, so that repeated turns stand together.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    turns = df.select(
        group_key(F.col(conv_col)).alias("conversation"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.md5(text).alias("text_id"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t").alias("_end"),
    )
    turns = number_within(turns, "conversation", ["turn", "role", "text_id"])
    same = ["conversation", "role", "text_id"]
    first = turns.groupBy(*same).agg(F.min("place").alias("_first"))
    fault = F.when(F.col("_end") == "b", "b").when(F.col("place") > F.col("_first"), "d").otherwise(F.col("_end"))
    return turns.join(first, same).select("conversation", "place", "turn", "role", "text_id", fault.alias("fault"))


def find_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation, from its checked turns.

    Returns one row for each conversation with illegal (neighbouring turns whose
    roles may not follow each other), cost and steps, and one for each piece
    with its turns, start and audit.
    """
    letter = F.substring("role", 1, 1)
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("?")
    turn = F.struct("place", letter.alias("letter"), "fault", "role", "text_id")
    pieces = turns.groupBy("conversation", F.call_function("div", "place", F.lit(PIECE)).alias("piece")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    short = pieces.select(
        "conversation", "piece", F.array_join("turns.letter", "").alias("letters"), F.array_join("turns.fault", "").alias("faults")
    )
    whole = short.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("piece", "letters", "faults"))).alias("pieces"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = pa.struct([("start", pa.string()), ("audit", pa.string())])
        for batch in batches:
            illegal, costs, steps = [], [], []
            for conversation in batch.column(1).to_pylist():
                letters = "".join(p["letters"] for p in conversation)
                illegal.append(sum(b not in FOLLOWS.get(a, "") for a, b in zip(letters, letters[1:])))
                cost, found = chained_repair([(p["letters"], p["faults"]) for p in conversation])
                costs.append(cost)
                steps.append([{"start": start, "audit": audit} for start, audit in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(steps, pa.list_(step))],
                names=["conversation", "illegal", "cost", "steps"],
            )

    found = whole.mapInArrow(repair, "conversation string, illegal long, cost long, steps array<struct<start:string,audit:string>>")
    found = found.checkpoint()
    steps = found.select("conversation", F.posexplode("steps").alias("piece", "step")).select("conversation", "piece", "step.*")
    return found, pieces.join(steps, ["conversation", "piece"])


def repair_conversations(
    df: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: a report and the repaired turns.

    The report has the conversation's id, gaps (turn numbers missing between its
    first and last), blank, duplicate, truncated and illegal (counts), cost and
    audit, one letter for each edit: K keeps a turn, R relabels it as user or
    assistant, D deletes it, I inserts one without text.  Blank turns and turns
    whose role and text stood before must go; one that does not end in ".", "!"
    or "?" costs a little.  The repaired turns have the id, position (ordered,
    not gapless), edit, role and text.

    Turns without a conversation form one of their own; null texts count as
    empty and null roles as unknown.  An empty table gives two empty ones.
    """
    kind = df.schema[conv_col].dataType.simpleString()
    turns = checked_turns(df, conv_col, turn_col, role_col, text_col).checkpoint()
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    counts = turns.groupBy("conversation").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == code).alias(name) for name, code in faults.items()),
    )
    found, pieces = find_repairs(turns)
    conversation = from_group_key(F.col("conversation"), kind).alias(conv_col)
    report = counts.join(found, "conversation").select(
        conversation, "gaps", *faults, "illegal", "cost", F.array_join("steps.audit", "").alias("audit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = row["turns"]
                letters = "".join(t["letter"] for t in turns)
                for k, (at, edit, role) in enumerate(written_roles(letters, row["start"], row["audit"])):
                    source = turns[at] if at is not None else {"text_id": None}
                    name = source["role"] if edit == "K" else NAMES[role]
                    position = (row["piece"] << 32) + k
                    rows.append((row["conversation"], position, edit, name, source["text_id"]))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = ["conversation", "position", "edit", "role", "text_id"]
    written = pieces.mapInArrow(write, "conversation string, position long, edit string, role string, text_id string")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(group_key(F.col(conv_col)).alias("conversation"), F.md5(text).alias("text_id"), text.alias("text"))
    texts = texts.dropDuplicates(["conversation", "text_id"])
    repaired = written.join(texts, ["conversation", "text_id"], "left").select(
        conversation, "position", "edit", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def transcript_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation written as "role:text" lines: the id and repaired_sha256.

    The turns are read in order and never held together.
    """
    kind = repaired.schema[conv_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state, done = None, None, []
        for batch in batches:
            for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conversation != name:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = conversation, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _digest_rows(done)
            done = []
        if state:
            yield _digest_rows([(name, state.hexdigest())])

    lines = repaired.select(group_key(F.col(conv_col)).alias("conversation"), "role", "text", "position")
    in_order = lines.repartition("conversation").sortWithinPartitions("conversation", "position").drop("position")
    made = in_order.mapInArrow(digest, "conversation string, repaired_sha256 string")
    return made.select(from_group_key(F.col("conversation"), kind).alias(conv_col), "repaired_sha256")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(2)]
    return pa.RecordBatch.from_arrays(columns, names=["conversation", "repaired_sha256"])
