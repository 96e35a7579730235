"""One job per corpus operator: ``(spark, folder)`` to its result over the whole table it is meant for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment, archives, content_sort, jaccard_join, mixing, pieces, quality, repeats, secrets, token_trees, toxicity, vectors,
)
from ledgerlens.session import shared_dir

GOOD_QUALITY = 0.3
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts apart from white space, and which one stays."""
    return content_sort.content_groups(table(spark, folder, "documents"), ["doc_id"]).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after placeholders take the place of personal data."""
    return token_trees.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken")).drop("tree")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return vectors.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archives, and what reading these back finds of each."""
    target = shared_dir(spark, "archives", f"pages-{uuid.uuid4().hex}")
    archives.write_archives(table(spark, folder, "pages"), target)
    return archives.page_records(archives.read_archives(spark, target, with_data=False))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def fold(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """One of some parts of the documents, by a checksum of their id, so that one can be held out of learning."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from the rated ones not held out."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"), fold() != 0)
    scored = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur twice are removed."""
    return repeats.without_repeats(table(spark, folder, "documents"), length=200, with_text=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), with_ids=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the rated ones not held out."""
    docs, part = table(spark, folder, "documents"), fold(parts=3)
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), part != 1)
    held_out = F.coalesce(part == 1, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def vocabulary_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how common those matches are."""
    return alignment.link_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
