"""Repair the structure of conversations at the least cost of edits.

A repaired conversation has an optional system turn and then turns of user and assistant by turns, or none at
all. Turns that are blank or said before must go; others can stay, take another role or go, and empty turns can
be put in between. ``COST`` says what each edit costs.

What the rest of a conversation costs depends only on which of four states the turns before it led to. So the
method of the Four Russians applies: costs less their minimum take few values, and a table made once has the
step from each of them over every block of ``BLOCK`` turns. Conversations are read from the back, a block per
lookup. To trace the edits from the front, each block is expanded backward from the costs behind it, and of
equally cheap edits the first in ASCII order is taken. Long conversations are cut into pieces that different
tasks look up: a piece sums up to costs between states, and is traced for each state that it may start in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_hot
from ledgerlens.session import work_table

COST = {"D": 2, "I": 5, "K": 0, "R": 1}  # delete, insert, keep, give another role
UNFINISHED = 5  # for a turn that breaks off and stays

#: Kinds of turns: blank or said before, else by the role's initial (``o``: any other), upper case if it breaks off.
KINDS = {"b": 0, "d": 0, "s": 1, "u": 2, "a": 3, "o": 4, "S": 5, "U": 6, "A": 7, "O": 8}
#: States: nothing yet, after the system turn, after a user's, after an assistant's. What comes next, and the state after it.
NEXT = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
ENDS = (0, 3)
NEVER = 1 << 20
BLOCK = 4
PIECE_BITS = 16
FLUSH_CHARS = 4_000_000
SPACE = " \t\n\x0b\x0c\r"


def edits(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in ASCII order, with their cost and the state after them."""
    yield "D", COST["D"], state
    if kind:
        role, state_after = NEXT[state]
        initial, rest = "suao"[(kind - 1) % 4], UNFINISHED * (kind > 4)
        if initial == role[0]:
            yield "K", rest, state_after
        elif initial == "s" and state == 0:
            yield "K", rest, 1
        yield "R", COST["R"] + rest, state_after


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may first be put in."""
    for _ in range(2):
        costs = [min(c, COST["I"] + costs[NEXT[s][1]], NEVER) for s, c in enumerate(costs)]
    return tuple(costs)


END = with_inserts([0 if s in ENDS else NEVER for s in range(4)])


class Steps:
    """Steps backward over one turn and over every block of turns, between costs less their minimum."""

    def __init__(self):
        self.number: dict[tuple[int, ...], int] = {}
        starts = [END, *(tuple(0 if s == q else NEVER for s in range(4)) for q in range(4))]
        todo = [self.known(c)[0] for c in starts]
        one: list[list[tuple[int, int]]] = []
        self.costs = list(self.number)
        while len(one) < len(self.costs):
            after = self.costs[len(one)]
            one.append([
                self.known(with_inserts([min(cost + after[to] for _, cost, to in edits(s, kind)) for s in range(4)])) for kind in range(9)
            ])
            self.costs = list(self.number)
        self.end, self.exits = todo[0], todo[1:]
        self.one = one
        table = np.array(one)
        to, extra = table[..., 0], table[..., 1]
        for _ in range(BLOCK - 1):  # a turn more in front of the block
            extra = (extra[:, None, :] + table[to, :, 1].transpose(0, 2, 1)).reshape(len(one), -1)
            to = table[to, :, 0].transpose(0, 2, 1).reshape(len(one), -1)
        self.block = list(zip(to.tolist(), extra.tolist(), strict=True))

    def known(self, costs: tuple[int, ...]) -> tuple[int, int]:
        """The number of some costs less their minimum, and that minimum."""
        low = min(costs)
        rest = tuple(NEVER if c >= NEVER // 2 else c - low for c in costs)
        return self.number.setdefault(rest, len(self.number)), low

    def back(self, kinds: list[int], at: int) -> tuple[int, int, list[int]]:
        """From the costs behind some turns: those before them, what was taken off, and those behind each block."""
        total, behind = 0, []
        for end in range(len(kinds), 0, -BLOCK):
            behind.append(at)
            if end >= BLOCK:
                code = 0
                for kind in kinds[end - BLOCK : end]:
                    code = code * 9 + kind
                to, extra = self.block[at]
                at, total = to[code], total + extra[code]
            else:
                for kind in reversed(kinds[:end]):
                    at, extra = self.one[at][kind]
                    total += extra
        return at, total, behind

    def trace(self, kinds: list[int], behind: list[int], state: int) -> tuple[str, int]:
        """The cheapest edits from a state, first in ASCII order, and the state that they lead to."""
        out = []
        start = 0
        for i in range(len(behind) - 1, -1, -1):
            end = len(kinds) - i * BLOCK
            path = [(behind[i], 0)]
            for kind in reversed(kinds[start:end]):
                path.append(self.one[path[-1][0]][kind])
            for kind in kinds[start:end]:
                now, extra = path.pop()
                here, after = self.costs[now], self.costs[path[-1][0]]
                edit = "I"
                while edit == "I":
                    for edit, cost, to in sorted([*edits(state, kind), ("I", COST["I"], NEXT[state][1])]):
                        if cost + (here[to] + extra if edit == "I" else after[to]) == here[state] + extra:
                            break
                    out.append(edit)
                    state = to
            start = end
        return "".join(out), state


@lru_cache(maxsize=1)
def steps() -> Steps:
    """The tables, made once per worker."""
    return Steps()


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns as they are read, with the columns that order them and tell equal ones."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.md5(F.concat_ws("\0", conv, role, text)).alias("said"), text.alias("text"),
    )


ORDER = ["conv_id", "turn", "role", "start", "said"]


def kinds_of(marked: DataFrame) -> DataFrame:
    """Distinct turns with the kind of each (see ``KINDS``); ``kinds`` has one more letter for each copy."""
    said = F.rtrim("text", F.lit(SPACE))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    turns = work_table(
        marked.select(*ORDER, F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial)).alias("kind"))
        .groupBy(*ORDER, "kind").agg(F.count("*").alias("n")),
        "turns",
    )
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")  # turns without a number come first
    again = turns.groupBy("said").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("said", "first")
    first = F.col("first").isNull() | (F.col("first") == place)
    kind = F.when((F.col("kind") == "b") | first, F.col("kind")).otherwise("d")
    copies = F.when(F.col("kind") == "b", "b").otherwise("d")
    return join_hot(turns, again, "said", "turn").select(
        *ORDER, F.concat(kind, F.repeat(copies, (F.col("n") - 1).cast("int"))).alias("kinds")
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what each piece costs from every state to every other."""
    table = steps()
    for batch in batches:
        rows = []
        for kinds in batch["kinds"].to_pylist():
            kinds = [KINDS[k] for k in kinds]
            ends = [table.back(kinds, at) for at in table.exits]
            rows.append([min(c + total, NEVER) if c < NEVER else NEVER << 20 for at, total, _ in ends for c in table.costs[at]])
        yield batch.append_column("between", pa.array(rows, pa.list_(pa.int64())))


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted backward: adds the number of the costs behind each, and whether it is the last."""
    table, conv, costs = steps(), object(), END
    for batch in batches:
        behind, last = [], []
        for conv_id, between in zip(batch["conv_id"].to_pylist(), batch["between"].to_pylist(), strict=True):
            last.append(conv_id != conv)
            if conv_id != conv:
                conv, costs = conv_id, END
            behind.append(table.number[costs])
            ahead = [min(between[4 * q + s] + costs[q] for q in range(4)) for s in range(4)]
            costs = tuple(min(c - min(ahead), NEVER) for c in ahead)
        columns = {c: batch[c] for c in batch.schema.names if c != "between"}
        yield pa.RecordBatch.from_pydict(columns | {"behind": pa.array(behind, pa.int32()), "last": pa.array(last)})


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece for every state that it may start in, and the states that they lead to."""
    table = steps()
    for batch in batches:
        audits, states = [], []
        for kinds, at, last in zip(*(batch[c].to_pylist() for c in ("kinds", "behind", "last")), strict=True):
            kinds = [KINDS[k] for k in kinds]
            behind = table.back(kinds, at)[2]
            found = [table.trace(kinds, behind, state) for state in range(4)]
            while last and any(state not in ENDS for _, state in found):
                found = [(a, s) if s in ENDS else (a + "I", NEXT[s][1]) for a, s in found]
            audits.append([a for a, _ in found])
            states.append([s for _, s in found])
        columns = {c: batch[c] for c in [*ORDER, "kinds"]}
        yield pa.RecordBatch.from_pydict(columns | {"audits": pa.array(audits), "states": pa.array(states, pa.list_(pa.int32()))})


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns in order, each piece's edits before its turns: the turns with their edits."""
    names = ["conv_id", "turn", "edit", "fault", "old_role", "role", "text"]
    faults = {"b": "blank", "d": "duplicate"} | dict.fromkeys("SUAO", "truncated")
    conv, state, now, audit, kinds = object(), 0, 0, iter(""), iter("")
    out, chars = [], 0

    def put_in(edit: str) -> str:
        """Adds empty turns up to the next edit of a given one, which is returned."""
        nonlocal now
        while edit == "I":
            role, now = NEXT[now]
            out.append((conv, None, "I", None, None, role, ""))
            edit = next(audit, "")
        return edit

    def rows() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds_out, strict=True)], names)

    kinds_out = None
    for batch in batches:
        kinds_out = kinds_out or [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
        for conv_id, turn, role, text, audits, states, found in zip(
            *(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "audits", "states", "kinds")), strict=True
        ):
            if audits is not None:
                put_in(next(audit, ""))
                if conv_id != conv:
                    conv, state, now = conv_id, 0, 0
                audit, kinds, state = iter(audits[state]), iter(found), states[state]
                continue
            edit, fault = put_in(next(audit)), faults.get(next(kinds))
            new = role
            if edit != "D":
                new = role if edit == "K" else NEXT[now][0]
                now = 1 if now == 0 and new[0] == "s" else NEXT[now][1]
            out.append((conv, turn, edit, fault, role, new, text))
            chars += len(text) + 50
            if chars > FLUSH_CHARS:
                yield rows()
                out, chars = [], 0
    put_in(next(audit, ""))
    if out:
        yield rows()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the edit that each takes, and the turns put in.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one space. Turns
    are taken by number, those without one first, then by role and text. Returns ``conv_id``; ``turn``; ``edit``:
    ``K`` kept, ``R`` given another role, ``D`` deleted, ``I`` put in; ``fault``: ``blank``, ``duplicate`` (role
    and text came before in the conversation), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null;
    ``old_role`` and ``role``, before and after the edit; and ``text``. The rows of a conversation lie
    together and in order, also those that are deleted. No other column is read.
    """
    marked = marked_turns(turns)
    placed = work_table(
        kinds_of(marked).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id()), "placed-turns"
    )
    inner = F.array_sort(F.collect_list(F.struct("place", "kinds")))
    first = F.min(F.struct("place", *ORDER[1:])).alias("first")
    pieces = (
        placed.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
        .agg(first, F.array_join(F.transform(inner, lambda x: x["kinds"]), "").alias("kinds"))
        .select("conv_id", "piece", *[F.col(f"first.{c}").alias(c) for c in ORDER[1:]], "kinds")
    )
    of_piece = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, piece long, turn long, role string, start string, said string, kinds string"
    behind = (
        pieces.mapInArrow(_summed, f"{of_piece}, between array<long>")
        .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece")).mapInArrow(_followed, f"{of_piece}, behind int, last boolean")
    )
    audits = behind.repartition("conv_id", "piece").mapInArrow(
        _traced, f"{of_piece.replace('piece long, ', '')}, audits array<string>, states array<int>"
    )
    both = marked.withColumn("copy", F.lit(1)).unionByName(audits.withColumn("copy", F.lit(0)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(*ORDER, "copy").select(
        "conv_id", "turn", "role", "text", "audits", "states", "kinds"
    ).mapInArrow(_applied, f"{of_piece.split(',')[0]}, turn long, edit string, fault string, old_role string, role string, text string")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; only the current turn is held."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    conv, digest, kind = object(), None, None

    def fresh() -> dict:
        return dict.fromkeys(names[1:7], 0) | {"audit": [], "first": None, "last": None, "turns": 0, "before": None, "written": False}

    def row() -> list:
        gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
        return [conv, gaps, *[now[c] for c in names[2:7]], "".join(now["audit"]), digest.hexdigest()]

    now = fresh()
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        out = []
        for conv_id, turn, edit, fault, old, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conv:
                if digest:
                    out.append(row())
                conv, digest, now = conv_id, hashlib.sha256(), fresh()
            now["audit"].append(edit)
            now["cost"] += COST[edit] + UNFINISHED * (fault == "truncated" and edit != "D")
            if fault:
                now[fault] += 1
            if edit != "I":
                if now["before"] is not None:
                    now["illegal"] += now["before"] + old[:1] not in ("su", "ua", "au")
                now["before"] = old[:1]
                if turn is not None and turn != now["last"]:
                    now["first"] = turn if now["first"] is None else now["first"]
                    now["last"], now["turns"] = turn, now["turns"] + 1
            if edit != "D":
                digest.update(f"{chr(10) * now['written']}{role}:{text}".encode())
                now["written"] = True
        if out:
            yield _table(out, names, kind)
    if digest:
        yield _table([row()], names, kind)


def _table(rows: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, one row per ``conv_id``.

    Returns ``gaps``: numbers missing between the first and last turn; ``blank``, ``duplicate`` and ``truncated``:
    turns by their first fault; ``illegal``: neighbours whose roles cannot follow each other; ``cost`` of the
    repair; ``audit``: the initials of its edits in order (see :func:`repaired_turns`); ``repaired_sha256``:
    SHA-256 of what stays, written as ``role:text`` and joined by line ends. ``conversations`` names those
    (``conv_id``) to report, also without turns: zeros, no edits and the digest of nothing.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repaired_turns(turns).mapInArrow(
        _reported, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    )
    if conversations is None:
        return found
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    nothing = {c: F.lit(0).cast("long") for c in counts} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"), *[F.coalesce(c, value).alias(c) for c, value in nothing.items()]
    )
