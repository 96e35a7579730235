"""Align the tokens of two vocabularies: byte-level pairs and merge-type pieces of the same texts.

Both vocabularies cut a text into runs of bytes. Offsets at which a token of either ends cut it into groups,
the smallest runs that both write in whole tokens; two tokens are linked when they share a group.

A long text is cut into byte ranges, which different tasks take. A range yields a fragment: the tokens up to
its first common end (an open head), closed groups, and the tokens after its last common end (an open tail).
Fragments form a monoid: of two neighbours, the tail of the left and the head of the right close one more
group. So a tree of additions puts a text together whatever its length, and a text of one range is closed
from the start.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.tables import join_hot, small_or_shuffled
from ledgerlens.llm.token_trees import PATTERN
from ledgerlens.session import work_table

RANGE_BYTES = 1 << 16
FAN_IN = 8
ROW = 1 << 40

STATS = "n_a long, n_b long, n_groups long, n_links long, pairs array<long>, times array<long>, groups string"
OPEN = "same boolean, cut boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>"


class Vocabularies:
    """A byte-level vocabulary (A, a ``tokenizers`` file) and a piece vocabulary (B, a ``sentencepiece`` model)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as file:
            data = json.load(file)
        # bytes are written as visible characters: themselves if they are visible, else those from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in data["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.size_a, self.size_b = max(ranks.values()) + 1, self.b.get_piece_size()
        written = dict(map(reversed, ranks.items()))
        self.bytes_a = pa.array([written.get(i, b"") for i in range(self.size_a)], pa.large_binary())
        names = self.b.id_to_piece(list(range(self.size_b)))
        self.bytes_b = pa.array(
            [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
            pa.large_binary(),
        )
        marks = [(self.size_a, ","), (self.size_a, "|"), (self.size_b, ","), (self.size_b, ";")]
        self.names = pa.array([f"{i}{mark}" for size, mark in marks for i in range(size)], pa.large_string())


@lru_cache(maxsize=2)
def vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    """The vocabularies of two files, kept for later batches and tasks of a worker."""
    return Vocabularies(byte_level_file, piece_file)


def firsts(counts: np.ndarray) -> np.ndarray:
    """Where each run starts whose lengths are given, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their times."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(times, new) if len(new) else times


def linked(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, size_b: int) -> tuple[np.ndarray, ...]:
    """Group, pair (``a * size_b + b``) and number of links, from tokens sorted by group.

    Tokens that repeat in a group are counted before they are paired.
    """
    n = int(max(group_a.max(initial=-1), group_b.max(initial=-1))) + 1
    one = (np.bincount(group_a, minlength=n) == 1) & (np.bincount(group_b, minlength=n) == 1)
    single_a, single_b = one[group_a], one[group_b]
    sides = []
    for ids, group in ((a[~single_a], group_a[~single_a]), (b[~single_b], group_b[~single_b])):
        keys, times = summed(group << 32 | ids, np.ones(len(ids), np.int64))
        sides.append((keys >> 32, keys & 0xFFFFFFFF, times))
    (g, x, s), (h, y, t) = sides
    width = np.bincount(h, minlength=n)
    left = np.repeat(np.arange(len(g)), width[g])
    right = firsts(width)[g][left] + np.arange(len(left)) - firsts(width[g])[left]
    return (
        np.concatenate([group_a[single_a], g[left]]),
        np.concatenate([a[single_a] * size_b + b[single_b], x[left] * size_b + y[right]]),
        np.concatenate([np.ones(int(one.sum()), np.int64), s[left] * t[right]]),
    )


def joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary column in a row, and where each value starts and the last ends."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[: len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[: at[-1]] if at[-1] else np.zeros(0, np.uint8), at


def closed_groups(vocab: Vocabularies, a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, row: np.ndarray, rows: int) -> dict[str, pa.Array]:
    """What the groups of each row add up to. ``row`` says which row a group is of; all is sorted by group."""
    count_a, count_b = np.bincount(group_a, minlength=len(row)), np.bincount(group_b, minlength=len(row))
    group, pair, times = linked(a, group_a, b, group_b, vocab.size_b)
    domain = vocab.size_a * vocab.size_b
    keys, times = summed(row[group] * domain + pair, times)
    bounds = np.searchsorted(keys, np.arange(rows + 1) * domain).astype(np.int32)
    # the groups in writing: a1,a2|b1;a3|b2,b3;
    last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + firsts(count_b)[group_a]] = a + last_a * vocab.size_a
    codes[np.arange(len(b)) + firsts(count_a)[group_b + 1]] = b + 2 * vocab.size_a + last_b * vocab.size_b
    raw, at = joined(vocab.names.take(pa.array(codes)))
    ends = at[firsts(np.bincount(row, count_a + count_b, rows))].tolist()
    raw = raw.tobytes()
    return {
        "n_a": pa.array(np.bincount(row, count_a, rows).astype(np.int64)),
        "n_b": pa.array(np.bincount(row, count_b, rows).astype(np.int64)),
        "n_groups": pa.array(np.bincount(row, minlength=rows).astype(np.int64)),
        "n_links": pa.array(np.bincount(row, count_a * count_b, rows).astype(np.int64)),
        "pairs": pa.ListArray.from_arrays(bounds, keys % domain),
        "times": pa.ListArray.from_arrays(bounds, times),
        "groups": pa.array([raw[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
    }


def fragments(vocab: Vocabularies, texts: list[str], low: np.ndarray, high: np.ndarray) -> dict[str, pa.Array]:
    """A fragment per text, of the tokens that end after ``low`` and up to ``high`` bytes of a space and it.

    ``same`` is false where the tokens of either vocabulary don't write the text; such a text has no tokens.
    """
    rows = len(texts)
    written = [(" " + t).encode() if t else b"" for t in texts]
    size, whole = np.array([len(t) for t in written]), np.frombuffer(b"".join(written), np.uint8)
    found_a = [vocab.a.encode_to_numpy(" " + t if t else "", disallowed_special=()) for t in texts]
    found_b = vocab.b.encode(texts, num_threads=1)
    same, sides = np.ones(rows, bool), []
    for found, table in ((found_a, vocab.bytes_a), (found_b, vocab.bytes_b)):
        count = np.array([len(x) for x in found])
        if table is vocab.bytes_a:
            ids = np.concatenate(found).astype(np.int64)
        else:
            ids = np.fromiter(chain.from_iterable(found), np.int64, int(count.sum()))
        data, at = joined(table.take(pa.array(ids)))
        edge = at[firsts(count)]
        if not np.array_equal(data, whole) or not np.array_equal(np.diff(edge), size):
            same &= [data[i:j].tobytes() == t for i, j, t in zip(edge[:-1], edge[1:], written, strict=True)]
        row = np.repeat(np.arange(rows), count)
        sides.append((ids, row, at[1:] - edge[row]))
    kept = []
    for ids, row, end in sides:
        inside = same[row] & (end > low[row]) & (end <= high[row])
        kept.append((ids[inside], row[inside], (row * ROW + end)[inside]))
    common = np.intersect1d(kept[0][2], kept[1][2], assume_unique=True)
    of = common // ROW
    head = np.append(True, of[1:] != of[:-1])[: len(of)] & (low[of] > 0)
    number = np.append(np.cumsum(~head) - 1, 0)
    closed, opened = [], {}
    for side, (ids, row, end) in zip("ab", kept, strict=True):
        group = np.searchsorted(common, end)
        tail = np.append(of, -1)[group] != row
        first = ~tail & np.append(head, False)[group]
        rest = ~tail & ~first
        closed += [ids[rest], number[group[rest]]]
        for name, part in (("head", first), ("tail", tail)):
            bounds = firsts(np.bincount(row[part], minlength=rows)).astype(np.int32)
            opened[f"{name}_{side}"] = pa.ListArray.from_arrays(bounds, ids[part].astype(np.int32))
    cut = np.bincount(of, minlength=rows) > 0
    return closed_groups(vocab, *closed, of[~head], rows) | {"same": pa.array(same), "cut": pa.array(cut)} | opened


def one_group(vocab: Vocabularies, a: np.ndarray, b: np.ndarray) -> dict:
    """What a single group with these tokens adds to a text."""
    stats = closed_groups(vocab, a.astype(np.int64), np.zeros(len(a), int), b.astype(np.int64), np.zeros(len(b), int), np.zeros(1, int), 1)
    return row_of(stats, 0)


def row_of(columns: dict[str, pa.Array], i: int) -> dict:
    """One row, its lists as numpy arrays."""
    return {k: v[i].values.to_numpy(zero_copy_only=False) if pa.types.is_list(v.type) else v[i].as_py() for k, v in columns.items()}


def total(parts: list[dict]) -> dict:
    """The closed groups of some parts of a text, in order."""
    out = {name: sum(p[name] for p in parts) for name in ("n_a", "n_b", "n_groups", "n_links")}
    out["pairs"], out["times"] = summed(*(np.concatenate([p[name] for p in parts]) for name in ("pairs", "times")))
    return out | {"groups": "".join(p["groups"] for p in parts)}


def added(vocab: Vocabularies, x: dict, y: dict) -> dict:
    """Two neighbouring fragments as one. A fragment without a common end has all its tokens in the tail."""
    between = {side: np.append(x[f"tail_{side}"], y[f"head_{side}"]) for side in "ab"}
    none = {side: between[side][:0] for side in "ab"}
    head, tail, closed = {s: x[f"head_{s}"] for s in "ab"}, {s: y[f"tail_{s}"] for s in "ab"}, [x, y]
    if not y["cut"]:
        tail = {side: np.append(between[side], tail[side]) for side in "ab"}
    elif not x["cut"]:
        head = between
    elif len(between["a"]):
        closed.insert(1, one_group(vocab, between["a"], between["b"]))
    edges = {f"head_{s}": head.get(s, none[s]) for s in "ab"} | {f"tail_{s}": tail[s] for s in "ab"}
    return total(closed) | {"same": x["same"] and y["same"], "cut": x["cut"] or y["cut"]} | edges


def ranges(text: str, most: int) -> Iterator[tuple[int, str, int, int]]:
    """Ranges of ``most`` bytes of a long text: number, the text around it, and where it starts and ends in a space and that.

    No token of either vocabulary crosses from one visible ASCII character over a single space to the next, so
    the text around a range reaches from such a space to another. Ranges within a longer stretch without one
    are not parted.
    """
    data = f" {text}".encode()
    raw = np.frombuffer(data, np.uint8)
    seen = (raw > 32) & (raw < 127)
    spaces = np.concatenate([[0], np.flatnonzero((raw[1:-1] == 32) & seen[:-2] & seen[2:]) + 1, [len(raw)]])
    edges = np.arange(most, len(raw), most)
    before, after = np.searchsorted(spaces, edges, side="right") - 1, np.searchsorted(spaces, edges)
    near = spaces[after] - spaces[before] < most
    edges, before, after = edges[near], spaces[before[near]], spaces[after[near]]
    for i, (a, b, start, end) in enumerate(
        zip([0, *edges], [*edges, len(raw)], [0, *before], [*after, len(raw)], strict=True)
    ):
        yield i, data[start + 1 : end].decode(), int(a - start), int(b - start)


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The groups that two vocabularies cut each text into, one row per row of ``docs``.

    A space comes before every text. Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: tokens,
    groups, and pairs of an A and a B token that share a group; ``pairs`` and ``times``: each distinct pair as
    ``A id * size of B + B id``, and how often it is linked; ``groups``: the ids, written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that the tokens of either vocabulary don't write
    byte for byte, have no tokens. Repeated rows and ids are rows like any other. No other column is read.
    Both files must be readable on every executor. Texts over ``range_bytes`` are shared among tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    part = f"row long, doc_id {kind}, number int"
    names = [f.split()[0] for f in f"{part}, {STATS}, {OPEN}".split(", ")]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabularies(byte_level_file, piece_file)
        for batch in batches:
            for first, end, *_ in tb.blocks(batch["text"]):
                rows = batch.slice(first, end - first)
                low, high = (rows[c].to_numpy() for c in ("low", "high"))
                found = fragments(vocab, rows["text"].to_pylist(), low, high)
                yield pa.RecordBatch.from_pydict({c: found[c] if c in found else rows[c] for c in names})

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                number, around, low, high = zip(*ranges(text.as_py(), range_bytes), strict=True)
                same = pa.array([i] * len(number))
                columns = [batch["row"].take(same), batch["doc_id"].take(same), pa.array(number, pa.int32()), pa.array(around), pa.array(low), pa.array(high)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "number", "text", "low", "high"])

    def merged(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        vocab = vocabularies(byte_level_file, piece_file)
        rows = rows.sort_by("number").combine_chunks()
        columns = {c: rows[c].combine_chunks() for c in names[3:]}
        sum_ = row_of(columns, 0)
        for i in range(1, rows.num_rows):
            sum_ = added(vocab, sum_, row_of(columns, i))
        if key[2].as_py() and len(sum_["head_a"]):  # the text is whole, so its head is a group
            sum_ |= total([one_group(vocab, sum_["head_a"], sum_["head_b"]), sum_])
        number = pa.array([rows["number"][0].as_py() // FAN_IN], pa.int32())
        return pa.table({"row": rows["row"][:1], "doc_id": rows["doc_id"][:1], "number": number} | {c: pa.array([sum_[c]], columns[c].type) for c in names[3:]})

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    size = F.octet_length("text").cast("long") + 1
    short = texts.where(size <= range_bytes).select(
        "row", "doc_id", F.lit(0).alias("number"), "text", F.lit(0).cast("long").alias("low"), size.alias("high")
    )
    long = texts.where(size > range_bytes).mapInArrow(parted, f"{part}, text string, low long, high long")
    schema = f"{part}, {STATS}, {OPEN}"
    found = work_table(long.repartition("row", "number").mapInArrow(aligned, schema), "fragments")
    last = found.agg(F.max("number")).first()[0]
    while last is not None:
        last //= FAN_IN
        found = found.groupBy("row", F.floor(F.col("number") / FAN_IN).alias("next"), F.lit(last == 0).alias("whole")).applyInArrow(merged, schema)
        last = last or None
    closed = ["doc_id", *(f.split()[0] for f in STATS.split(", ")), "same"]
    both = short.mapInArrow(aligned, schema).select(closed).unionByName(found.select(closed))
    none = {"pairs": F.array().cast("array<long>"), "times": F.array().cast("array<long>"), "groups": F.lit("")}
    return both.select(
        "doc_id",
        *[F.when(F.col("same"), F.col(c)).otherwise(none.get(c, F.lit(0))).alias(c) for c in closed[1:-2]],
        F.when(F.col("same"), F.rtrim("groups", F.lit(";"))).otherwise("").alias("groups"),
    )


def link_counts(docs: DataFrame, byte_level_file: str, piece_file: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How common each text's links are among all texts, one row per row of ``docs``.

    The count of a pair of ids is the number of rows in which it is linked. To ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` and ``groups_sha256`` of :func:`align_texts` come ``n_best``, the links whose count
    is the highest that their A id has with any B id, and ``count_sum``, the sum of the counts of all links.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    texts = align_texts(docs, byte_level_file, piece_file, range_bytes).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"
    )
    texts = work_table(texts, "alignments")
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = links.groupBy("pairs").agg(F.count("*").alias("n")).withColumn("a", F.floor(F.col("pairs") / size_b))
    counts = work_table(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = work_table(counts.join(most, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best")), "link-counts")
    few = small_or_shuffled(counts)
    known = links.join(few, "pairs") if few is not counts else join_hot(links, counts, "pairs", "row", "inner")
    sums = known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
