"""Conversation repair against a plain search of all repairs, on turns made up for the tests."""

import random

import pytest

from gridsite.llm import conversations
from gridsite.llm.conversations import chained_repair, cheapest_repair, repair_conversations


def all_repairs(letters, faults):
    """Cheapest (cost, audit) from relaxing every choice until nothing changes."""
    labels, changed = {(0, ""): (0, "")}, True
    while changed:
        changed = False
        for (i, last), (cost, audit) in list(labels.items()):
            legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
            moves = [(2, "I", (i, new)) for new in legal if new != "s"]
            if i < len(letters):
                moves.append((3, "D", (i + 1, last)))
                cut = int(faults[i] == "t")
                if faults[i] not in "bd":
                    moves += [(2 + cut, "R", (i + 1, new)) for new in legal if new != "s"]
                    moves += [(cut, "K", (i + 1, letters[i]))] if letters[i] in legal else []
            for step, edit, node in moves:
                label = (cost + step, audit + edit)
                if node not in labels or label < labels[node]:
                    labels[node], changed = label, True
    return min(labels[n] for n in ((len(letters), ""), (len(letters), "a")) if n in labels)


def test_search_finds_the_first_of_the_cheapest_repairs():
    draw = random.Random(1)
    for _ in range(2000):
        n = draw.randint(0, 12)
        letters, faults = "".join(draw.choices("uas?", k=n)), "".join(draw.choices("....tbd", k=n))
        best = all_repairs(letters, faults)
        assert cheapest_repair(letters, faults, "", ("", "a"))[:2] == best
        width = draw.randint(1, 5)
        pieces = [(letters[i : i + width], faults[i : i + width]) for i in range(0, n, width)] or [("", "")]
        cost, steps = chained_repair(pieces)
        assert (cost, "".join(audit for _, audit in steps)) == best


@pytest.mark.parametrize("piece", [512, 3])
def test_repaired_turns(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", " \n"),
        (2, 3, "assistant", "Well."), (2, 4, "user", "And"), (2, None, "user", "First?"), (2, 5, "assistant", "Yes!"),
        (None, 1, None, None), (3, 1, "assistant", "Only this."),
    ]
    df = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, position int")
    report, repaired = repair_conversations(df)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 6, "KKKDD"),
        2: (0, 0, 0, 1, 0, 1, "KKKK"),
        3: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 1, 0, 0, 0, 3, "D"),
    }
    written = {}
    for r in repaired.orderBy("position").collect():
        written.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert written[1] == [("K", "system", "Be kind."), ("K", "user", "Why?"), ("K", "assistant", "So.")]
    assert written[3] == [("I", "user", ""), ("K", "assistant", "Only this.")]
    assert written.keys() == {1, 2, 3} and [t[2] for t in written[2]] == ["First?", "Well.", "And", "Yes!"]
    empty = repair_conversations(df.limit(0))
    assert [made.count() for made in empty] == [0, 0]
