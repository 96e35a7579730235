"""Score the toxicity of texts with a sparse logistic regression on hashed word n-grams and skip-grams.

A text is described by the distinct words, word pairs and pairs with one word between them that it holds,
each hashed to one of ``BUCKETS`` coordinates. The weights are learnt by the FTRL-proximal method: every
coordinate has a learning rate of its own, which falls with the gradients it has seen, and an L1 penalty
keeps the weight of most coordinates at exactly zero. Parts of the rated texts learn side by side; a
coordinate's weight in the model is the mean of the parts' weights, by the gradients that each part saw
there. What is left is small whatever the model was fitted to, and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.tables import small_or_shuffled
from ledgerlens.session import work_table

BUCKETS = 1 << 20
BIAS = BUCKETS  # the coordinate that every text has
RATE, SMOOTH, L1, L2 = 3.0, 1.0, 10.0, 0.1
EPOCHS = 8  # fewer than L1, so what only one text holds never gets a weight
PART_BYTES = 32 << 20

_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all words, pairs and skip-grams of some texts, and the text that each is of."""
    data = _WORD_BYTES[data]
    starts, ends, first = tb.word_bounds(data, at)
    words = tb.word_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    found, of = [tb.mixed(words)], [row]
    for step in (1, 2):
        together = np.flatnonzero(row[step:] == row[:-step])
        found.append(tb.mixed(words[together] * np.uint64(2 * step + 1) + words[together + step]))
        of.append(row[together])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(of)


def lower_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as :func:`textblocks.blocks` gives them, letters in lower case."""
    return tb.blocks(pc.utf8_lower(texts))


def coordinates(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct coordinates of each text, that of the bias included."""
    for first, end, data, at in lower_blocks(texts):
        found, of = grams(data, at)
        found = found[np.argsort(of, kind="stable")]
        bounds = np.cumsum(np.bincount(of, minlength=end - first))
        for a, b in zip(np.append(0, bounds[:-1]), bounds, strict=True):
            yield np.append(np.unique(found[a:b]), np.int32(BIAS))


class Ftrl:
    """FTRL-proximal logistic regression on binary features."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Weights of some coordinates: zero until their gradients outweigh the L1 penalty."""
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTH + np.sqrt(self.n[at])) / RATE + L2)

    def learn(self, at: np.ndarray, y: float) -> None:
        """One step on a text with the given distinct coordinates."""
        w, n = self.weights(at), self.n[at]
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * w
        self.n[at] = n + g * g


@dataclass
class ToxicityModel:
    """The coordinates whose weight is not zero."""

    at: np.ndarray
    weight: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """The chance, from 0 to 1, that each text is toxic."""
        table = np.zeros(BUCKETS + 1)
        table[self.at] = self.weight
        out = [np.zeros(0)]
        for first, end, data, at in lower_blocks(texts):
            found, of = grams(data, at)
            hit = np.flatnonzero(table[found])
            once = np.unique(of[hit] * (BUCKETS + 1) + found[hit])
            total = table[BIAS] + np.bincount(once // (BUCKETS + 1), table[once % (BUCKETS + 1)], end - first)
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(out)


def _learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the rated texts of one part: weights that are not zero, with the gradients behind them."""
    texts = [(x, y) for batch in batches for x, y in zip(coordinates(batch["text"]), batch["y"].to_pylist(), strict=True)]
    model = Ftrl(BUCKETS + 1)
    for _ in range(EPOCHS):
        for x, y in texts:
            model.learn(x, y)
    at = np.flatnonzero(model.n)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(model.n[at]), pa.array(model.weights(at) * model.n[at])], ["i", "mass", "pull"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learns: Column) -> ToxicityModel:
    """Fit to the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) rates and ``learns`` admits.

    ``learns`` is a condition on ``doc_id``. Ratings that are null are left out; repeated ones count
    once, by their mean. Null and empty texts teach only the bias. Without any ratings every text scores
    one half. A document's part depends on its id, and the number of parts on the bytes of all rated
    texts, so the same tables give the same model however they are stored.
    """
    rated = work_table(labels.where("toxic is not null").groupBy("doc_id").agg(F.avg("toxic").alias("y")), "ratings")
    known = work_table(
        docs.where(learns).select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .join(small_or_shuffled(rated), "doc_id"),
        "rated-texts",
    )
    size = known.agg(F.sum(F.octet_length("text") + 64)).first()[0]
    if not size:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    parts = -(-size // PART_BYTES)
    sums = (
        known.repartition(parts, F.xxhash64("doc_id")).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .select("text", "y").mapInArrow(_learnt, "i long, mass double, pull double")
        .groupBy("i").agg((F.sum("pull") / F.sum("mass")).alias("weight")).where("weight <> 0")
        .toArrow()  # one row per coordinate at most
    )
    return ToxicityModel(sums["i"].to_numpy(), sums["weight"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic. A null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts))

    return score(F.coalesce(text.cast("string"), F.lit("")))
