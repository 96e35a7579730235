from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.jobs import table


def test_stages_keep_their_promises(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = first = table(spark, folder, "documents").cache()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == first.columns, name
        assert docs.exceptAll(docs.join(first, first.columns, "left_semi")).count() == 0
        sizes.append(docs.count())
        if name != "mixed sources":
            assert docs.select("doc_id").distinct().count() == sizes[-1] < sizes[-2]
    assert corpus_pipeline.encoded(spark, docs, folder).where("size(ids) = n_tokens").count() == sizes[-1]
    clean = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    kept = corpus_pipeline.good_quality(spark, first, folder).join(clean, "doc_id", "left_semi").count()
    assert kept >= 0.98 * first.join(clean, "doc_id", "left_semi").count()


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_near_copies_with_shared_or_missing_ids(spark):
    def text(name, end=""):
        return " ".join(f"{name}{i}" for i in range(60)) + end

    rows = [(1, text("a")), (2, text("a", " x")), (2, text("b")), (3, text("c")), (3, text("c", " x")), (None, text("d")), (None, text("d", " x")), (None, text("e")), (4, text("e", " x"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row_key": F.lit("own"), "row": F.lit(7)})
    kept = corpus_pipeline.dissimilar_texts(spark, docs, "").collect()
    assert {(r.row_key, r.row) for r in kept} == {("own", 7)}
    assert sorted((r.text[0], r.doc_id or 0) for r in kept) == [("a", 1), ("b", 2), ("c", 3), ("d", 0), ("e", 4)]
