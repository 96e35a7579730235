"""Nearest neighbours by randomly rotated one-bit codes.

Every vector, less the mean of all, is rotated at random and kept as the signs of its coordinates. With
two correction scalars per vector, a code's agreement with a rotated query estimates their inner product,
and the error of that estimate has a known bound. Only vectors that may be among the nearest by this bound
are compared exactly. Candidates are dealt over blocks of bounded size, and each block sees all queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.session import work_table

BLOCK_ROWS = 8192
QUERY_ROWS = 256
ERROR_WIDTH = 4.0


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of the vectors of a block, with what is needed to estimate distances to them."""

    def __init__(self, vectors: np.ndarray, center: np.ndarray):
        self.turn, self.center = rotation(vectors.shape[1]), center
        turned = (vectors - center) @ self.turn
        self.norms = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        size = vectors.shape[1]
        overlap = np.abs(turned).sum(axis=1) / np.maximum(self.norms, 1e-300) / np.sqrt(size)
        self.overlap = np.where(self.norms > 0, overlap, 1.0)
        spread = np.sqrt(np.maximum(1 - self.overlap**2, 0)) / self.overlap
        self.error = ERROR_WIDTH * spread / np.sqrt(max(size - 1, 1)) + 1e-6

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance that a vector may have to each query."""
        turned = (queries - self.center) @ self.turn
        norms = np.linalg.norm(turned, axis=1)[:, None]
        size = turned.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=size).astype(np.float32) * 2 - 1
        inner = (turned.astype(np.float32) @ signs.T) / np.sqrt(size) / self.overlap * self.norms
        middle = norms**2 + self.norms**2 - 2 * inner
        width = 2 * norms * self.norms * self.error + 1e-5 * (norms**2 + self.norms**2)
        return middle - width, middle + width


def _searched(k: int, centers: dict[int, np.ndarray]):
    """From rows sorted by block, candidates first: the nearest of the block to every query."""

    def nearest(ids: np.ndarray, vectors: np.ndarray, codes: Codes, asked: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        low, high = codes.bounds(queries)
        own = ids[None, :] == asked[:, None]
        high[own] = np.inf
        low[own] = np.inf
        last = min(k, len(ids)) - 1
        limit = np.partition(high, last, axis=1)[:, last]
        out: list[tuple[np.ndarray, ...]] = []
        for q, id_ in enumerate(asked):
            may = np.flatnonzero((low[q] <= limit[q]) & ~own[q])
            far = np.sqrt(((vectors[may] - queries[q]) ** 2).sum(axis=1))
            best = np.lexsort((ids[may], far))[:k]
            out.append((np.full(len(best), id_), ids[may][best], far[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, codes = None, [], [], None
        for batch in batches:
            keys = list(zip(batch["size"].to_pylist(), batch["block"].to_pylist(), batch["asks"].to_pylist(), strict=True))
            row, flat = 0, batch["vector"].flatten().to_numpy()
            ends = np.cumsum([s for s, *_ in keys])
            while row < len(keys):
                end = row + 1
                while end < len(keys) and keys[end] == keys[row] and (not keys[row][2] or end - row < QUERY_ROWS):
                    end += 1
                size, at, asks = keys[row]
                some = flat[ends[row] - size : ends[end - 1]].reshape(-1, size)
                names = batch["vec_id"][row:end].to_numpy()
                if (size, at) != block:
                    block, ids, vectors, codes = (size, at), [], [], None
                if not asks:
                    ids.append(names)
                    vectors.append(some)
                elif ids:
                    if codes is None:
                        all_ids, first = np.unique(np.concatenate(ids), return_index=True)
                        all_vectors = np.concatenate(vectors)[first]
                        codes = Codes(all_vectors, centers[size])
                    yield nearest(all_ids, all_vectors, codes, names, some)
                row = end

    return run


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors to every vector for which the condition ``asks`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the Euclidean distance in double precision, nearest first and the smaller ``vec_id`` first
    among equals. A vector is no neighbour of its own, and one with fewer candidates than ``k`` gets all.
    Vectors take no part if they or their id are null, if all components are zero, or if one is null or not
    finite. Vectors are compared with those of their own length. A repeated id counts once, with its
    least vector.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = work_table(
        vectors.where("vec_id is not null and embedding is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("vector"), asks.alias("asks"), F.size("embedding").alias("size"))
        .where(fine & F.exists("vector", lambda x: x != 0)),
        "vectors",
    )
    sums = good.select("size", F.posexplode("vector")).groupBy("size", "pos").agg(F.avg("col").alias("mean"), F.count("*").alias("n")).orderBy("size", "pos").collect()
    centers: dict[int, list[float]] = {}
    for r in sums:
        centers.setdefault(r["size"], []).append(r["mean"])
    blocks = max(1, ceil(max((r["n"] for r in sums), default=0) / BLOCK_ROWS))
    dealt = good.select("vec_id", "vector", "size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"))
    asked = good.where("asks").select("vec_id", "vector", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"))
    found = (
        dealt.unionByName(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asks", "vec_id", "vector")
        .mapInArrow(_searched(k, {s: np.array(c) for s, c in centers.items()}), "query_id long, vec_id long, score double")
        .distinct()
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
