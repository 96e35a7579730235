"""Prepare a corpus for training: drop poor texts and copies, mix the sources, and encode what is left.

``run`` applies the stages to the ``documents`` of a folder of tables. Each stage works on all that the one
before kept, and its result is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.content_sort import without_copies
from ledgerlens.llm.jaccard_join import near_duplicates
from ledgerlens.llm.jobs import GOOD_QUALITY, fold, table, tokenizer
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.pieces import encode_documents
from ledgerlens.llm.quality import fit_quality, quality_score
from ledgerlens.llm.tables import small_or_shuffled
from ledgerlens.session import work_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted to the folder's ``labels``, does not reject."""
    model = fit_quality(docs, table(spark, folder, "labels"), fold() != 0)
    return docs.where(quality_score(F.col("text"), model) >= GOOD_QUALITY)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: that with the least id.

    Ids may repeat or be missing. Texts are distinct by now, so a hash of id and text stands for a row.
    """
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    groups = work_table(found.select(F.col("doc_id").alias("row_key"), "component_id"), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    stay = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first["row_key"].alias("row_key"))
    copies = work_table(groups.join(stay.select("row_key"), "row_key", "left_anti").select("row_key"), "near-copies")
    return keyed.join(small_or_shuffled(copies), "row_key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document of the mix."""
    return encode_documents(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("good quality", good_quality),
    ("distinct texts", distinct_texts),
    ("dissimilar texts", dissimilar_texts),
    ("mixed sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of the training corpus made from the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
