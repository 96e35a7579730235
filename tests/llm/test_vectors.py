import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import nearest_vectors


def brute(rows, k):
    rows = [(i, np.array(v, dtype=np.float64)) for i, v in rows]
    out = {}
    for q, v in rows:
        if q % 10 == 0:
            far = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in rows if i != q)[:k]
            out[q] = [i for _, i in far]
    return out


def test_recall_against_all_distances(spark, data_root, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.vectors.BLOCK_ROWS", 100)
    vectors = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    want, found = brute(rows, 10), {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    assert found.keys() == want.keys()
    assert np.mean([len(set(want[q]) & set(found[q])) / 10 for q in want]) >= 0.99


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (None, [1.0, 1.0]),
            (8, [4.0, 4.0]), (9, [1.0, 2.0, 3.0]), (10, [5.0, 5.0, 5.0]), (20, []), (30, [9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("block", F.lit("x"))
    found = nearest_vectors(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 8), (10, 1, 9)]
    assert found[2].score == 5.0
    assert nearest_vectors(vectors.limit(0), F.lit(True)).collect() == []
