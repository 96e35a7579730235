import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from ledgerlens.llm import conversations
from ledgerlens.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, edit string"
SPACE = " \t\n\x0b\x0c\r"


def plain_report(rows):
    """Every way to repair a short conversation, tried out; the cheapest and then least in ASCII order counts."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))

    queue, known = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, left = heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles) in known:
            continue
        known.add((i, roles))
        steps = [("I", 5, i, new, "") for new in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heappush(queue, (cost + 2, audit + "D", i + 1, roles, left))
            if faults[i] in (None, "truncated"):
                stays = 5 * (faults[i] is not None)
                steps += [("K", stays, i + 1, role, text), *[("R", stays + 1, i + 1, new, text) for new in ("user", "assistant")]]
        for edit, more, after, role, text in steps:
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heappush(queue, (cost + more, audit + edit, after, roles + role[0], (*left, f"{role}:{text}")))
    turns = sorted({t for t, *_ in rows if t is not None})
    initials = [r[:1] for _, r, _ in rows]
    return (
        turns[-1] - turns[0] + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(left).encode()).hexdigest(),
    )


def made_up(seed):
    """Conversations made up for the test, broken in every way."""
    pick = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "User", "", None]
    texts = ["Yes.", "No!", "Why?", "and so", "ok. ", " \n", "", None, "a.", "b.", "c.", "d.", "Über", "x" * 70 + "1.", "x" * 70 + "2."]
    return {
        conv: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 9))] for conv in [None, *range(150)]
    }


@pytest.mark.parametrize("piece_bits", [16, 1])
def test_equals_trying_every_repair(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    known = made_up(piece_bits)
    turns = spark.createDataFrame([(c, *row, "x") for c, rows in known.items() for row in rows], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns.repartition(3)).collect()}
    assert found == {c: plain_report(rows) for c, rows in known.items()}


def test_long_conversation_and_copies(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.", "") for i in range(3000)]
    rows += [(2, 0, "user", "Again and again.", "")] * 1000 + [(2, 1, "assistant", "Yes, " * 300_000 + "always.", "")]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].audit, found[1].cost) == ("K" * 3000, 0)
    assert (found[2].audit, found[2].duplicate, found[2].cost) == ("K" + "D" * 999 + "K", 999, 1998)


def test_turns_come_back_with_their_edits(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello!", ""), (1, 2, "user", "Hello!", ""), (1, 3, "tool", "Good day.", "")], SCHEMA)
    assert [(r.turn, r.edit, r.fault, r.role, r.text) for r in repaired_turns(turns).collect()] == [
        (0, "K", None, "system", "Be kind."), (1, "K", None, "user", "Hello!"), (2, "D", "duplicate", "user", "Hello!"), (3, "R", None, "assistant", "Good day."),
    ]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == 0
    asked = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    assert sorted(map(tuple, repair_report(none, asked).collect()), key=str) == [(c, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for c in (1, None)]
