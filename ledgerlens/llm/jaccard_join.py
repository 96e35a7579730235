"""Similarity join of documents on their word shingles, by partition signatures.

Two documents link when their sets of shingles have a Jaccard similarity of at least a given
percentage. Sets that link have similar sizes, so sizes are cut into bands, and for the pairs of a
band the number of shingles in which two linked sets can differ is bounded by some ``k``. The domain
of shingles is partitioned into more than ``k`` parts: linked sets then agree in some parts whole.
Each set gives a signature per part (small sets: per two parts), and linked sets share one.

Copies of a set count once. Of a very common signature each task sends on only the least set that it met, and the others
learn afterwards which one is the least of all, so that they never meet in one task. The sets that share a signature meet in the family of the least of them,
where exact intersections decide. A family too large for one task is dealt out in blocks, and each block meets
only the family's head and a few other members. As near copies of one text link with some of these, most of the
family is connected by then; only the sets that are not yet connected with the head still meet all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.tables import connected, join_hot, small_or_shuffled
from ledgerlens.session import work_table

PAIRED_PARTS = 3  # up to this many differences, signatures take two parts each
FLUSH = 1 << 20
CROWD = 32  # sets of one signature among ``FLUSH`` pairs from which on they learn of its least set by a join
FAMILY_SHINGLES = 4_000_000
PIVOTS = 8  # members of a large family that every block meets, about


def bands(percent: int, largest: int) -> np.ndarray:
    """First size of each band: a set links with none beyond the band after its own."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def differences(percent: int, starts: np.ndarray) -> np.ndarray:
    """The most shingles in which a set of each band and a linked one of at least its size differ."""
    top = starts[1:] - 1
    return (top + top * 100 // percent) * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the index of the set that each belongs to."""
    sizes = np.diff(bounds)
    starts = bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    most = differences(percent, starts)
    own = np.searchsorted(starts, sizes, side="right") - 1
    out, of = [], []
    for lower in (0, 1):  # as the smaller set of a pair, and as the larger one from the band above
        band = own - lower
        k = np.where((band >= 0) & (sizes > 0), most[np.maximum(band, 0)], 0)
        spare = np.where(k <= PAIRED_PARTS, 1, np.maximum(1, k // 8))
        parts = np.where(k > 0, k + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        row = np.repeat(np.arange(len(sizes)), np.where(k > 0, sizes, 0))
        taken = shingles[np.repeat(k > 0, sizes)]
        h = tb.mixed(taken + np.uint64(0x51ED270B))
        cell = first[row] + (((h >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(cell, minlength=first[-1])
        low = np.bincount(cell, (taken & np.uint64(0xFFFFFFFF)).astype(np.float64), first[-1])
        high = np.bincount(cell, (taken >> np.uint64(32)).astype(np.float64), first[-1])
        row = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(first[-1]) - first[:-1][row]
        label = (band[row] * (1 << 32) + place).astype(np.uint64)
        sums = tb.mixed(tb.mixed(low.astype(np.uint64) + label) + high.astype(np.uint64))
        wide = k[row] > PAIRED_PARTS
        # Linked sets agree in `spare + 1` parts or more, so one such part is left when each set drops
        # its `spare` last parts in an order that parts which agree share: those with fewest shingles.
        at = np.flatnonzero(wide)
        rank = at[np.lexsort((sums[at], -count[at], row[at]))]
        kept = rank[(np.arange(len(at)) - np.searchsorted(row[at], row[rank])) <= k[row[rank]]]
        out.append(sums[kept])
        of.append(row[kept])
        for n in range(1, PAIRED_PARTS + 1):
            some = np.flatnonzero(k == n)
            if len(some):
                grid = sums[first[some][:, None] + np.arange(n + 2)]
                for a, b in combinations(range(n + 2), 2):
                    out.append(tb.mixed(grid[:, a] * np.uint64(3) + grid[:, b]))
                    of.append(some)
    return np.concatenate(out), np.concatenate(of)


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key per set, equal for equal sets."""
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(tb.mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    return tb.mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes).view(np.int64)


def sets_of(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with the shingle sets of their texts, letters A to Z taken in lower case."""
    for first, end, data, at in tb.blocks(column):
        yield first, end, *tb.shingle_sets(tb.LOWER[data], at, words)


def _measured(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, shingles, bounds in sets_of(batch["text"], words):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], pa.array(np.diff(bounds)), pa.array(set_keys(shingles, bounds))],
                    ["doc_id", "n_shingles", "set_key"],
                )

    return run


OPEN, LEAST, WAITING = range(3)


def crowds(pairs: np.ndarray, crowd: int) -> np.ndarray:
    """For sorted pairs of signature and set: ``OPEN``, or of a signature with more than ``crowd`` sets, ``LEAST``
    for the first and ``WAITING`` for the others."""
    new = np.append(True, pairs[1:, 0] != pairs[:-1, 0])
    group = np.cumsum(new) - 1
    return np.where((np.bincount(group) <= crowd)[group], OPEN, np.where(new, LEAST, WAITING))


def _signed(words: int, percent: int, buckets: int, crowd: int):
    """Rows of (bucket, kind, packed pairs of signature and set key); waiting pairs are dealt out by their set."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate(parts)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))]  # copies of a text come once
        kind = crowds(pairs, crowd)
        place = ((np.where(kind == WAITING, pairs[:, 1], pairs[:, 0]) >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64) * 3 + kind
        order = np.argsort(place, kind="stable")
        pairs, place = pairs[order], place[order]
        edges = np.flatnonzero(np.diff(place, prepend=-1))
        ends = np.append(edges[1:], len(place))
        return pa.RecordBatch.from_arrays(
            [pa.array((place[edges] // 3).astype(np.int32)), pa.array((place[edges] % 3).astype(np.int32)),
             pa.array([pairs[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary())],
            ["bucket", "kind", "pairs"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, _, shingles, bounds in sets_of(batch["text"], words):
                keys = set_keys(shingles, bounds)
                found, of = signatures(shingles, bounds, percent)
                once = np.zeros(len(keys), dtype=bool)
                once[np.unique(keys, return_index=True)[1]] = True
                found, of = found[once[of]], of[once[of]]
                held.append(np.stack([found, keys[of].view(np.uint64)], axis=1))
                n += len(found)
                if n >= FLUSH:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    return run


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by bucket: every set that shares a signature, with the least set that has it.

    For a very common ``signature`` a row without ``set_key`` names the least set, and rows without ``head`` the
    sets that wait for it.
    """

    def met(parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
        opened, least, waiting = (np.frombuffer(b"".join(p for k, p in parts if k == kind), np.uint64).reshape(-1, 2) for kind in (OPEN, LEAST, WAITING))
        common, waiting = np.unique(least[:, 0]), waiting.view(np.int64)
        pairs = np.concatenate([opened, least])
        pairs = pairs[np.argsort(pairs[:, 0])]
        keys = pairs[:, 1].view(np.int64)
        starts = np.flatnonzero(np.append(True, pairs[1:, 0] != pairs[:-1, 0])[: len(pairs)])
        lows = np.minimum.reduceat(keys, starts) if len(starts) else keys
        head = np.repeat(lows, np.diff(np.append(starts, len(keys))))
        both = np.unique(np.stack([head, keys], axis=1)[head != keys], axis=0)
        named = np.isin(pairs[starts, 0], common)
        no_head, no_set, no_sign = (pa.nulls(n, pa.int64()) for n in (len(waiting), int(named.sum()), len(both)))
        columns = [
            [pa.array(both[:, 0]), pa.array(lows[named]), no_head],
            [pa.array(both[:, 1]), no_set, pa.array(waiting[:, 1])],
            [no_sign, pa.array(pairs[starts, 0][named].view(np.int64)), pa.array(waiting[:, 0])],
        ]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], ["head", "set_key", "signature"])

    bucket, held = None, []
    for batch in batches:
        for b, kind, pairs in zip(batch["bucket"].to_pylist(), batch["kind"].to_pylist(), batch["pairs"], strict=True):
            if b != bucket and held:
                yield met(held)
                held = []
            bucket = b
            held.append((kind, pairs.as_py()))
    if held:
        yield met(held)


def families(signed: DataFrame) -> DataFrame:
    """Distinct pairs of a family's ``head`` and another ``set_key`` in it."""
    met = work_table(signed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_families, "head long, set_key long, signature long"), "met")
    pairs = met.where("head is not null and set_key is not null").select("head", "set_key")
    heads = met.where("set_key is null").select("signature", "head")
    if not heads.isEmpty():
        waiting = met.where("head is null").select("signature", "set_key")
        pairs = pairs.unionByName(join_hot(waiting, heads, "signature", "set_key", "inner").where("head <> set_key").select("head", "set_key"))
    return work_table(pairs.distinct(), "families")


def forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the given sets that connect all that any links between them connect."""
    if len(sets) == 2:
        a, b = sets
        same = len(np.intersect1d(a, b, assume_unique=True))
        return [(0, 1)] if 100 * same >= percent * (len(a) + len(b) - same) else []
    sizes = np.array([len(x) for x in sets])
    known, ids = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sets = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    marked = np.zeros(len(known), dtype=bool)
    left, found, ready = np.arange(len(sets)), [], []
    flat, at = ids, bounds[:-1]
    while len(left):
        if not ready:
            ready.append(left[0])
            keep = np.ones(len(left), dtype=bool)
            keep[0] = False
        else:
            x = ready.pop()
            marked[sets[x]] = True
            same = np.add.reduceat(marked[flat], at, dtype=np.int64)
            marked[sets[x]] = False
            linked = 100 * same >= percent * (sizes[x] + sizes[left] - same)
            if not linked.any():
                continue
            found += [(int(x), int(y)) for y in left[linked]]
            ready += left[linked].tolist()
            keep = ~linked
        flat = flat[np.repeat(keep, sizes[left])]
        left = left[keep]
        at = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
    return found


def _shipped(words: int):
    """The shingle sets of texts that were asked for, if the text still is the one that has the key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["set_key"].to_numpy()
            for first, end, shingles, bounds in sets_of(batch["text"], words):
                good = np.flatnonzero(set_keys(shingles, bounds) == wanted[first:end])
                body = [shingles[bounds[i] : bounds[i + 1]].tobytes() for i in good]
                yield pa.RecordBatch.from_arrays(
                    [batch["set_key"][first:end].take(pa.array(good)), pa.array(body, pa.binary()), batch["cells"][first:end].take(pa.array(good))],
                    ["set_key", "shingles", "cells"],
                )

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}

        def links() -> pa.RecordBatch:
            keys = list(sets)
            pairs = forest(list(sets.values()), percent) if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([keys[a] for a, _ in pairs], pa.int64()), pa.array([keys[b] for _, b in pairs], pa.int64())], ["a", "b"]
            )

        found = []
        for batch in batches:
            for where, key, body in zip(
                zip(*(batch[c].to_pylist() for c in ("head", "i", "j")), strict=True), batch["set_key"].to_pylist(), batch["shingles"], strict=True
            ):
                if where != cell:
                    found.append(links())
                    cell, sets = where, {}
                    if len(found) > 5000:
                        yield from pa.Table.from_batches(found).combine_chunks().to_batches()
                        found = []
                sets[key] = np.frombuffer(body.as_py(), np.uint64)
        found.append(links())
        yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return run


def set_links(texts: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` among the sets that ``cells`` (``first_id``, ``set_key``, ``head``, ``i``, ``j``) brings together."""
    asked = work_table(cells.groupBy("first_id", "set_key").agg(F.collect_list(F.struct("head", "i", "j")).alias("cells")), "asked")
    return (
        texts.join(small_or_shuffled(asked.withColumnRenamed("first_id", "doc_id")), "doc_id")
        .mapInArrow(_shipped(words), "set_key long, shingles binary, cells array<struct<head:long,i:int,j:int>>")
        .select("set_key", "shingles", F.inline("cells"))
        .repartition("head", "i", "j").sortWithinPartitions("head", "i", "j", "set_key")
        .mapInArrow(_linked(percent), "a long, b long")
    )


def dealt(members: DataFrame, name: str) -> DataFrame:
    """Large families with the number of blocks that their ``members`` fill, ``name``, and of members, ``n``."""
    weights = members.groupBy("head").agg(F.sum("size").alias("weight"), F.count("*").alias("n"))
    return weights.select("head", F.ceil(F.col("weight") / (FAMILY_SHINGLES // 2)).cast("int").alias(name), "n", "weight")


def family_links(members: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all members of each family that any links between them connect.

    ``members`` has ``head``, ``set_key``, ``first_id`` and ``size``; ``links`` compares what shares a cell.
    """
    large = work_table(dealt(members, "blocks").where(F.col("weight") > FAMILY_SHINGLES).drop("weight"), "large-families")
    placed = join_hot(members, large, "head", "set_key")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot = (F.col("set_key") == F.col("head")) | (F.pmod(F.xxhash64("head", "set_key"), F.col("n")) < PIVOTS)
    first = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(pivot, every).otherwise(F.array(block))
    found = links(placed.withColumn("i", F.explode(first)).withColumn("j", F.lit(-1)))
    if large.isEmpty():
        return found
    found = work_table(found, "family-links")
    roots = connected(found, "a", "b").withColumnRenamed("node", "set_key")
    rooted = work_table(placed.where("blocks is not null").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")), "large-members")
    main = rooted.where("set_key = head").select("head", F.col("root").alias("main"))
    rest = work_table(join_hot(rooted, main, "head", "set_key", "inner").where("root <> main").drop("root", "main", "n"), "unconnected")
    if rest.isEmpty():
        return found
    parts = dealt(rest, "parts").select("head", "parts")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    asking = join_hot(rest, parts, "head", "set_key", "inner").withColumn("j", part).withColumn("i", F.explode(every))
    all_ = join_hot(rooted, parts, "head", "set_key", "inner").withColumn("i", block).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["first_id", "set_key", "head", "i", "j"]
    return found.unionByName(links(asking.select(columns).unionByName(all_.select(columns)).distinct()))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets link, directly or by way of others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the least ``doc_id`` that links reach, the document's own included.

    A shingle is ``words`` words in a row, in lower case; a shorter text is one shingle, and a null
    or empty one or one without words has none and links with nothing. Rows that repeat are copies
    like any other. Rows without ``doc_id`` are returned with their size and no component. No other
    column is read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = work_table(
        texts.mapInArrow(_measured(words), "doc_id long, n_shingles long, set_key long"), "shingle-sets"
    )
    named = measured.where("doc_id is not null and n_shingles > 0")
    sets = work_table(
        named.groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"), F.count("*").alias("copies")
        ),
        "distinct-sets",
    )
    buckets = min(1 << 16, max(64, sets.count() // 1000))
    signed = texts.where("doc_id is not null").select("text").mapInArrow(_signed(words, percent, buckets, CROWD), "bucket int, kind int, pairs binary")
    pairs = families(signed)
    members = pairs.unionByName(pairs.select("head", F.col("head").alias("set_key")).distinct())
    members = members.join(sets.select("set_key", "first_id", "size"), "set_key")
    found = family_links(members, lambda cells: set_links(texts, cells, words, percent))
    roots = connected(found, "a", "b")
    grouped = (
        sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    least = grouped.groupBy("root").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("n"))
    facts = grouped.join(least.where("n > 1"), "root").select("set_key", "group_id")
    return join_hot(measured, facts, "set_key", "doc_id").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
    )
