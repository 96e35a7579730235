"""Exact deduplication by sorting documents on their content.

Texts are compared without white space. Sampled splitters range-partition the normalised texts, each
partition is sorted outside memory where it must be, and equal texts become neighbours that are
compared in full. The order within equal texts is by preference, so the first of them is the one to
keep. The splitters also use that order, so a text with very many copies is spread over several
partitions; what each of them holds of it is then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_hot
from ledgerlens.session import work_table

WHITE_SPACE = " \t\n\v\f\r"


def normalised(text: Column) -> Column:
    """The text without white space; an empty one for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``first`` (differs from the row before) and ``alone`` (differs from both neighbours)."""
    part = TaskContext.get().partitionId()

    def marked(rows: pa.Table, first: np.ndarray, alone: np.ndarray) -> list[pa.RecordBatch]:
        body = rows.drop_columns(["body"])
        for name, values in (("first", pa.array(first)), ("alone", pa.array(alone)), ("part", pa.array(np.full(len(first), part, np.int32)))):
            body = body.append_column(name, values)
        return body.combine_chunks().to_batches()

    held, held_first, seen = None, True, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        digests, bodies = rows["text_sha256"].combine_chunks(), rows["body"]
        hashes = np.array(digests.to_pylist(), dtype="S64")
        first = np.ones(len(hashes), dtype=bool)
        first[0] = held_first
        for i in np.flatnonzero(hashes[1:] == hashes[:-1]) + 1:
            first[i] = bodies[i].as_py() != bodies[i - 1].as_py()
        alone = first[:-1] & first[1:]
        if not seen and len(alone):
            alone[0] = False  # its copies may end the partition before
            seen = True
        if len(alone):
            yield from marked(rows.slice(0, len(alone)), first[:-1], alone)
        held, held_first = rows.slice(len(alone)).combine_chunks(), bool(first[-1])
    if held is not None:
        yield from marked(held, np.array([held_first]), np.array([False]))


def content_groups(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of documents with equal texts, apart from white space; null counts as empty.

    Returns per row of ``docs`` a struct ``row`` of the given ``columns``, and ``text_sha256`` (of the
    normalised text), ``keep_id`` (``doc_id`` of the row that stays), ``group_size`` and ``kept``. Of
    equal texts, the one with the most characters as written stays, then that with the smallest
    ``doc_id``; rows without one come last. Of rows that repeat whole, exactly one stays.
    """
    body = normalised(F.col("text").cast("string"))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col("doc_id").alias("id"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
        body.alias("body"),
    ).withColumn("text_sha256", F.sha2("body", 256))
    order = [F.substring("body", 1, 16), "text_sha256", F.desc("n_points"), F.asc_nulls_last("id")]
    out = (
        keyed.schema["row"].dataType.simpleString()
    )
    kind = dict(keyed.dtypes)["id"]
    rows = work_table(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _neighbours, f"row {out}, id {kind}, n_points int, text_sha256 string, first boolean, alone boolean, part int"
        ),
        "content-sorted",
    )
    rank = F.struct(-F.col("n_points"), F.col("id").isNull(), "id", "part")
    groups = rows.where("not alone").groupBy("text_sha256").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("first"), rank)).alias("best")
    ).select("text_sha256", "n", F.col("best.id").alias("best_id"), F.col("best.part").alias("best_part"))
    shared = join_hot(rows.where("not alone"), groups, "text_sha256", "id")
    result = ["row", "text_sha256", "keep_id", "group_size", "kept"]
    return (
        rows.where("alone").select("row", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
        .unionByName(
            shared.select("row", "text_sha256", F.col("best_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("first") & (F.col("part") == F.col("best_part")) & F.col("id").eqNullSafe(F.col("best_id"))).alias("kept"))
        ).select(*result)
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns."""
    return content_groups(docs, docs.columns).where("kept").select("row.*")
