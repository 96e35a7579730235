import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import document_quality, fold, table
from ledgerlens.llm.quality import fit_quality, isotonic, quality_score


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_quality(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    y, p = np.array([r.quality for r in rows]), np.array([r.score for r in rows])
    better = (p[y == 1][:, None] > p[y == 0]).mean() + 0.5 * (p[y == 1][:, None] == p[y == 0]).mean()
    assert better > 0.98 and np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n"), (None, "word " * 50), (None, "word " * 50)], "doc_id long, text string").withColumn("score", F.lit("x"))
    for labels in ([], [(1, None)], [(1, 1), (1, 0), (2, 1), (9, 0), (None, 1)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), fold() >= 0)
        scores = [r[0] for r in docs.select(quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_isotonic():
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [0.0, 0.25, 0.25, 1.0]
