import hashlib
import re

from pyspark.sql import functions as F

from ledgerlens.llm.content_sort import content_groups, without_copies

ROWS = [(5, "a b"), (3, "ab "), (9, "a  b"), (8, "a\vb "), (1, None), (2, ""), (4, " \t"), (7, "x"), (7, "x"), (None, "x"), (None, "q"), (10, "a b"), (11, "A b")]


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return {k: (min(g)[3], len(g)) for k, g in groups.items()}


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS * 3, "doc_id long, text string").withColumns({"id": F.lit(1), "row": F.lit("r"), "first": F.lit(None)}).repartition(5)
    groups = brute(ROWS * 3)
    found = content_groups(docs, ["doc_id", "text", "id"]).select("row.*", "text_sha256", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(ROWS) * 3
    for r in found:
        body = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        assert (r.keep_id, r.group_size) == groups[body] and r.text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    assert sorted((r.doc_id or 0) for r in found if r.kept) == sorted(k or 0 for k, _ in groups.values())
    kept = without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_a_text_with_most_copies_is_spread_over_partitions(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("same text")).otherwise(F.col("id").cast("string")).alias("text"))
    found = content_groups(docs, ["doc_id"])
    assert found.where("kept").count() == 4000 - 2666 + 1
    assert found.where("group_size = 2666 and keep_id = 1").count() == 2666


def test_no_rows(spark):
    assert without_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
