import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity
from ledgerlens.llm.jobs import document_toxicity, fold, table
from ledgerlens.llm.toxicity import BIAS, Ftrl, coordinates, fit_toxicity, toxicity_score


def plain_ftrl(rows, epochs):
    """FTRL-proximal as it is defined, one coordinate at a time."""
    z, n, w = {}, {}, {}
    for _ in range(epochs):
        for x, y in rows:
            for i in x:
                zi, ni = z.get(i, 0), n.get(i, 0)
                w[i] = 0 if abs(zi) <= toxicity.L1 else -(zi - math.copysign(toxicity.L1, zi)) / ((toxicity.SMOOTH + ni**0.5) / toxicity.RATE + toxicity.L2)
            g = 1 / (1 + math.exp(-sum(w[i] for i in x))) - y
            for i in x:
                rate = ((n.get(i, 0) + g * g) ** 0.5 - n.get(i, 0) ** 0.5) / toxicity.RATE
                z[i] = z.get(i, 0) + g - rate * w[i]
                n[i] = n.get(i, 0) + g * g
    return {i: 0 if abs(zi) <= toxicity.L1 else -(zi - math.copysign(toxicity.L1, zi)) / ((toxicity.SMOOTH + n[i] ** 0.5) / toxicity.RATE + toxicity.L2) for i, zi in z.items()}


def test_same_weights_as_one_coordinate_at_a_time():
    rng = np.random.default_rng(1)
    rows = [(np.unique(rng.integers(0, 30, 6)), float(rng.random() < 0.4)) for _ in range(200)]
    model = Ftrl(30)
    for _ in range(3):
        for x, y in rows:
            model.learn(x, y)
    expected = plain_ftrl([(x.tolist(), y) for x, y in rows], 3)
    assert np.allclose(model.weights(), [expected.get(i, 0) for i in range(30)]) and np.count_nonzero(model.weights()) > 5


def test_coordinates_are_words_pairs_and_skips():
    a, b, c, empty = coordinates(pa.array(["One, two three!", "one two\nTHREE one two three", "three", ""]))
    assert len(a) == 3 + 2 + 1 + 1 and len(b) == 3 + 3 + 3 + 1 and set(a) <= set(b) and set(c) <= set(a) and empty.tolist() == [BIAS]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder).join(table(spark, folder, "labels"), "doc_id").join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(clean) < 0.005
    # toxic texts in other languages have words of their own, too few of each here to learn from
    assert np.mean([r.predicted for r in rows if r.toxic == 1 and r.lang == "en"]) > 0.8


def test_long_texts_repeated_and_odd_rows(spark):
    bad, good = "you vile creature ", "a fine day to walk "  # made up for the test
    texts = [(i, (bad if i % 2 else good) * (1 + i % 5)) for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, good * 200_000 + bad), (None, bad), (None, None), (7, texts[7][1])], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None), (3, 1), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, fold() != 0)
    again = fit_toxicity(docs.repartition(7), labels.repartition(3), fold() != 0)
    assert np.allclose(sorted(model.weight), sorted(again.weight)) and len(model.at) < 40
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] > 0.7) == bool(i % 2) for i in range(200))
    for labels in ([], [(1, None)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), fold() >= 0)
        assert {r[0] for r in docs.select(toxicity_score(F.col("text"), model)).collect()} == {0.5}
    assert fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), fold() >= 0).at.size == 0
