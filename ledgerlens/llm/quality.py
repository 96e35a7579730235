"""Score the quality of texts with a kernel ridge classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over statistics of a text's characters, words and
lines. Each partition adds up its part of the normal equations, whose size does not depend on the data;
their solution is a ridge score, which isotonic regression turns into a probability. The scores that it
is fitted to come from documents left out of the equations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.tables import small_or_shuffled
from ledgerlens.session import work_table

FEATURES = 384
RIDGE = 1e-3
WIDTH = 4.0
STEPS = 2000

_CLASSES = np.zeros((9, 256), dtype=bool)
for _i, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b" ", b"\n", b".,;:'\"?-()", b"!", b"|", range(128, 256))):
    _CLASSES[_i, list(_chars)] = True
_CLASSES = np.vstack([_CLASSES, ~_CLASSES.any(axis=0)])
_SMALL = _CLASSES[1] | _CLASSES[8]
_PLAIN = ~_CLASSES[[6, 7, 9]].any(axis=0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _new_share(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct keys of each row, as a share of its keys."""
    keys = keys.copy()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys))
    new[1:] = keys[1:] != keys[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = 1
    return _sums(new, bounds) / np.maximum(np.diff(bounds), 1)


def statistics(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of statistics per text: character classes, word lengths, shapes and repetition."""
    size = np.maximum(np.diff(at), 1)
    starts, ends, first = tb.word_bounds(data, at)
    words = np.maximum(np.diff(first), 1)
    length = (ends - starts).astype(np.float64)
    hashes = tb.word_hashes(data, starts, ends)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(at[:-1], at[1:], strict=True)] or [np.zeros(256)])[: len(size)]
    shares = counts @ _CLASSES.T / size[:, None]
    lower = np.concatenate([[0], np.cumsum(_SMALL[data], dtype=np.int32)])
    plain = np.concatenate([[0], np.cumsum(_PLAIN[data], dtype=np.int32)])
    again = np.zeros(len(starts))
    again[1:] = hashes[1:] == hashes[:-1]
    mean = _sums(length, first) / words
    pairs = hashes.copy()
    pairs[:-1] += hashes[1:] * np.uint64(3)
    columns = [np.log1p(np.diff(at)), np.log1p(np.diff(first))]
    columns += list(shares.T)
    columns += [
        np.log1p(mean),
        np.log1p(np.maximum(_sums(length**2, first) / words - mean**2, 0)),
        _sums(lower[ends] == lower[starts], first) / words,  # words without a small letter
        _sums(plain[ends] - plain[starts] < length, first) / words,  # words with a symbol
        _sums(again, first) / words,
        _new_share(hashes, first),
        _new_share(pairs, first),
        np.log1p(counts[:, 10]),
    ]
    return np.sqrt(np.abs(np.stack(columns, axis=1)))


@dataclass
class QualityModel:
    """A fitted classifier, of the same size whatever it was fitted to."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return fourier((x - self.center) / self.scale) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), self.scores, self.chances), 0.0, 1.0)


def fourier(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(7)
    turn = rng.normal(size=(x.shape[1], FEATURES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(np.clip(x, -8, 8) @ turn + shift), np.ones((len(x), 1))])


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence to ``values`` with these weights."""
    pools: list[list[float]] = []
    for v, n in zip(values, counts, strict=True):
        pools.append([v, n, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, n2, k2 = pools.pop()
            v1, n1, k1 = pools[-1]
            pools[-1] = [(v1 * n1 + v2 * n2) / (n1 + n2), n1 + n2, k1 + k2]
    return np.concatenate([np.full(int(k), v) for v, _, k in pools]) if pools else values


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, at in tb.blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], pa.array(list(statistics(data, at)))], ["doc_id", "x"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["x"].to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))


def fit_quality(docs: DataFrame, labels: DataFrame, learns: Column) -> QualityModel:
    """Fit to the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) rates and ``learns`` admits.

    ``learns`` is a condition on ``doc_id``. Ratings that are null are left out; repeated ones count
    once, by their mean. A fifth of the documents, by a hash of their id, serve to calibrate. Without any
    ratings every text scores one half.
    """
    rated = work_table(labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("y")), "ratings")
    texts = docs.where(learns).select("doc_id", F.col("text").cast("string").alias("text"))
    few = small_or_shuffled(rated)
    if few is not rated:  # else their statistics are cheaper to shuffle than the texts
        texts = texts.join(few, "doc_id", "left_semi")
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = work_table(
        texts.mapInArrow(_described, f"doc_id {kind}, x array<double>").join(rated, "doc_id")
        .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0),
        "rated-statistics",
    )
    width = statistics(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    moments = known.agg(
        F.count("*"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]
    ).first()
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    center = np.array(moments[1 : width + 1])
    scale = np.maximum(np.array(moments[width + 1 :]), 1e-6)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = fourier((_matrix(batch) - center) / scale)
                total += z.T @ np.column_stack([z, batch["y"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1)), pa.array(list(total))], ["i", "row"])

    def added(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.table({"i": [key[0].as_py()], "row": [np.sum(np.stack(rows["row"].to_numpy()), axis=0)]})

    rows = (
        known.where("not held").select("x", "y").mapInArrow(equations, "i long, row array<double>")
        .groupBy("i").applyInArrow(added, "i long, row array<double>").collect()
    )
    total = np.array([r.row for r in sorted(rows, key=lambda r: r.i)])
    n = max(total[-1, -2], 1.0)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])
    model = QualityModel(center, scale, weights, np.array([0.0]), np.array([0.5]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = np.round(np.clip(model.raw(_matrix(batch)), -0.5, 1.5) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch["y"]], ["step", "y"])

    steps = known.where("held").select("x", "y").mapInArrow(scored, "step long, y double").groupBy("step").agg(F.avg("y"), F.count("*")).orderBy("step").collect()
    if steps:
        at, mean, count = (np.array(c, dtype=np.float64) for c in zip(*steps, strict=True))
        level = isotonic(mean, count)
        pool = np.unique(level, return_inverse=True)[1]
        weight = np.bincount(pool, count)
        model.scores = np.bincount(pool, at * count) / weight / STEPS  # pools are joined by straight lines
        model.chances = np.bincount(pool, level * count) / weight
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance, from 0 to 1, that a text is of good quality. A null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.probability(statistics(data, at)) for *_, data, at in tb.blocks(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text.cast("string"))
