"""Packing whole documents into fixed-length training sequences, as few as can be.

Documents are tokenised and only those longer than a sequence are cut.  How
well pieces pack depends only on how many there are of each length, a table of
at most ``capacity`` rows whatever the corpus size.  A grouping genetic
algorithm searches over that table: a solution is a list of bin patterns with
how often each is used.  Crossover injects whole well-filled bins of one
parent into the other, removes the bins that would use pieces twice and
best-fits what was displaced.  Islands evolve in parallel Spark tasks and pass
their elites on between epochs.  The winner is then laid over the documents:
each piece takes the place that the patterns keep for its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import random
import re
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsite.llm.token_counts import byte_alphabet
from gridsite.llm.words import Memo
from gridsite.sources.reports import read_table

#: ((length, times), ...) by falling length: what one sequence holds.
Pattern = tuple[tuple[int, int], ...]


# --- pieces -----------------------------------------------------------------


#: A word of Latin letters with ASCII marks after it.  An apostrophe can join letters, so it isn't among the marks.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Token ids of whole texts as little-endian bytes, for a lower-case vocabulary that drops white space.

    Such a vocabulary never joins characters across white space, so ids are
    worked out per word and remembered.  It also splits letters from marks, so
    the letters of most words can go straight to its merge rules.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.bytes_as_text = {b: c for c, b in byte_alphabet().items()}
        self.words, self.letters, self.others = Memo(self._word), Memo(self._letters), Memo(self._other)

    def _letters(self, letters: str) -> bytes:
        symbols = letters.encode().decode("latin-1").translate(self.bytes_as_text)
        return _packed([t.id for t in self.model.tokenize(symbols)])

    def _other(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if not (parts := LATIN_WORD.fullmatch(text)):
            return self.others[text]
        letters, marks = parts.groups()
        return self.letters[letters.lower()] + (self.others[marks] if marks else b"")

    def __call__(self, text: str) -> bytes:
        raw = text.encode("utf-8", "replace")
        if b"<|" not in raw:  # special tokens' strings keep their case
            raw = raw.lower()
        return b"".join(map(self.words.__getitem__, raw.split()))


_encoders: dict[int, Encoder] = {}


def token_pieces(
    df: DataFrame, vocabulary_path: str, *, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns the id, piece, start, length and ids_crc32.  A null or empty text
    is the end id alone; a repeated row is a document of its own.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (key := hash(vocabulary.value)) not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(vocabulary.value)
        encode, step = _encoders[key], 4 * capacity
        for batch in batches:
            rows, made = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(row)
                    made.append((piece, at // 4, len(part) // 4, crc32(part)))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*made), kinds)] if made else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=names)

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(run, schema)


# --- the search over the table of lengths -------------------------------------


@dataclass
class Solution:
    """Bin patterns with how often each is used."""

    capacity: int
    bins: list[tuple[Pattern, int]] = field(default_factory=list)

    @property
    def n_bins(self) -> int:
        return sum(times for _, times in self.bins)

    def rank(self) -> tuple[int, float]:
        """Fewer bins first; among equals the one whose room is gathered in few bins."""
        return self.n_bins, -sum(times * (_fill(p) / self.capacity) ** 2 for p, times in self.bins)


def _fill(pattern: Pattern) -> int:
    return sum(length * n for length, n in pattern)


def best_fit(left: dict[int, int], capacity: int, chance: random.Random | None = None) -> list[tuple[Pattern, int]]:
    """Pack what is left, longest first, always adding the longest piece that still fits.

    Every pattern is used as often as its pieces last, so the work grows with
    the number of lengths, not of pieces.  With ``chance``, now and then the
    second-longest fitting piece is taken, which varies the solutions.
    """
    lengths = sorted(k for k, n in left.items() if n > 0)
    left, bins = dict(left), []
    while lengths:
        room, pattern, at = capacity, [], len(lengths)
        while room and (at := min(at, bisect_right(lengths, room))):
            at -= 1
            if chance and pattern and at and chance.random() < 0.05:
                at -= 1
            length = lengths[at]
            n = min(left[length], room // length)
            pattern.append((length, n))
            room -= n * length
        times = min(left[length] // n for length, n in pattern)
        bins.append((tuple(pattern), times))
        for length, n in pattern:
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
    return bins


def crossover(a: Solution, b: Solution, counts: dict[int, int], chance: random.Random) -> Solution:
    """Whole well-filled bins of ``b`` injected into ``a``; displaced pieces are best-fitted."""
    left, bins = dict(counts), []

    def take(pattern: Pattern, times: int) -> None:
        times = min(times, *(left[length] // n for length, n in pattern))
        if times > 0:
            bins.append((pattern, times))
            for length, n in pattern:
                left[length] -= n * times

    for pattern, times in b.bins:
        if _fill(pattern) == b.capacity and chance.random() < 0.5:
            take(pattern, times)
    for pattern, times in a.bins:  # bins that would use a piece twice are left out
        if _fill(pattern) >= a.capacity - 1 and chance.random() < 0.9:
            take(pattern, times)
    return Solution(a.capacity, bins + best_fit(left, a.capacity, chance))


def evolve(
    counts: dict[int, int], capacity: int, elites: list[Solution], seed: int, generations: int, population: int = 6
) -> Solution:
    """One island's epoch: the best solution found from its elites and fresh ones."""
    chance = random.Random(seed)
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    people = [*elites, Solution(capacity, best_fit(counts, capacity))]
    people += [Solution(capacity, best_fit(counts, capacity, chance)) for _ in range(population - len(people))]
    for _ in range(generations):
        people.sort(key=Solution.rank)
        if people[0].n_bins == least:
            break
        a, b = chance.sample(people[: max(2, population // 2)], 2)
        people[-1] = crossover(a, b, counts, chance)
    return min(people, key=Solution.rank)


def search_patterns(
    spark: SparkSession, counts: dict[int, int], capacity: int, *, islands: int = 4, epochs: int = 3, generations: int = 12
) -> Solution:
    """Best solution of ``islands`` evolving in parallel tasks, elites moving to the next island each epoch."""
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    best = {i: [] for i in range(islands)}
    for epoch in range(epochs):

        def island(frames, elites=best, epoch=epoch):
            import pandas as pd

            for frame in frames:
                for i in frame["id"]:
                    at = [Solution(capacity, bins) for bins in (elites[i], elites[(i - 1) % islands]) if bins]
                    found = evolve(counts, capacity, at, 1000 * epoch + int(i), generations)
                    yield pd.DataFrame({"id": [i], "bins": [repr(found.bins)]})

        from ast import literal_eval

        rows = spark.range(0, islands, 1, islands).mapInPandas(island, "id long, bins string").collect()
        best = {r["id"]: literal_eval(r["bins"]) for r in rows}
        winner = min((Solution(capacity, bins) for bins in best.values()), key=Solution.rank)
        if winner.n_bins == least:
            break
    return winner


# --- laying the patterns over the pieces --------------------------------------


def places(solution: Solution) -> dict[str, np.ndarray]:
    """Where each pattern keeps room for pieces, by length and rank among the pieces of that length."""
    rows, used, first_bin = [], {}, 0
    for pattern, times in solution.bins:
        offset = 0
        for length, n in pattern:
            rank = used.get(length, 0)
            rows.append((length, rank, n, first_bin, offset))
            used[length] = rank + n * times
            offset += length * n
        first_bin += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "times", "bin", "offset"), table.T))


def rank_pieces(pieces: DataFrame, order: list[str], buckets: int = 256) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length together in one task."""
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "_bucket").count()
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*order)
    numbered = pieces.withColumn("_rank", F.row_number().over(within) - 1)
    return numbered.join(starts, ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))


def pack_documents(
    df: DataFrame, vocabulary_path: str, *, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens, as few as can be found.

    Returns one row per piece: the id, piece, start, length, ids_crc32,
    sequence_id and offset.  Pieces of a sequence follow one another without
    gaps.  Null and empty texts hold the end id alone, repeated rows are
    packed once each, and an empty table gives no rows.
    """
    names = [id_col, "piece", "start", "length", "ids_crc32"]
    pieces = token_pieces(
        df, vocabulary_path, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col
    ).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    solution = search_patterns(df.sparkSession, counts, capacity) if counts else Solution(capacity)
    table = df.sparkSession.sparkContext.broadcast(places(solution))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = table.value
        key = t["length"] << 40 | t["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            at = np.searchsorted(key, length << 40 | rank, side="right") - 1
            bin_, copy = np.divmod(rank - t["rank"][at], t["times"][at])
            made = [pa.array(t["bin"][at] + bin_), pa.array(t["offset"][at] + copy * length)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *made], names=[*names, "sequence_id", "offset"]
            )

    ranked = rank_pieces(pieces, [id_col, "piece", "ids_crc32"]).select(*names, "_rank")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
