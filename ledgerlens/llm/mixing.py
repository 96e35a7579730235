"""Mix document sources to target weights by capped water-filling.

Every source has a weight, and the mix is as large as the whole corpus. A source can be repeated a
few times at most; what its weight would give it beyond that goes to the others by their weights,
until no source is above its cap. A source's target is then some whole number of repetitions of all
its documents and a seeded part of them once more.

That part is found without sorting: documents fall into hash buckets, whole buckets are taken as long
as they fit, and of the next one each document that still fits. What a long document left open there is
filled from the buckets that follow, in the same way, until no document fits any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_hot, small_or_shuffled
from ledgerlens.session import work_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCS = 256
MOST_BUCKETS = 1 << 20


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...], epochs: int) -> DataFrame:
    """Adds ``target`` to a table of one row per ``source`` with its ``source_size``.

    Weights go to sources in code-point order, null last, and repeat. Sources reach their caps in the
    order of cap to weight, so running sums over that order show where the others settle.
    """
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    total, order = W.partitionBy(), W.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = (
        sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("all", F.sum("source_size").over(total))
        .withColumn("level", (F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("capped", F.col("level") * F.col("weight") > F.col("cap"))
    )
    rest = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(total)["level"]
    return level.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", rest * F.col("weight")))).select(
        *sources.columns, "target"
    )


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.col("size"))


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Per source: its size and target, and which documents it repeats how often.

    ``sized`` has ``doc_id``, ``source`` and ``size``. Every document is taken ``whole`` times, and once
    more if its bucket is below ``edge`` or its draw is in the second table, of ``key`` and ``draw``.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    words, whole_size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    plan = work_table(
        targets(per_source, weights, epochs)
        .withColumn("whole", F.floor(words / whole_size).cast("int"))
        .withColumn("rest", words % whole_size)
        .withColumn("buckets", F.least(F.lit(MOST_BUCKETS), F.greatest(F.lit(1), F.col("n_docs") / BUCKET_DOCS)).cast("long"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
        "mix-targets",
    )
    drawn = (
        join_hot_or_small(sized, plan.select("key", "buckets")).withColumn("draw", _draw(seed))
        .withColumn("bucket", F.pmod("draw", "buckets"))
    )
    edges = work_table(_edges(drawn, plan.select("key", F.col("rest").alias("gap"))), "mix-edges")
    filled = work_table(_filled(drawn, edges), "mix-filled")
    picked = filled.select("key", F.explode("picked").alias("draw"))
    plan = plan.join(edges.select("key", "edge"), "key", "left")
    while True:
        left = work_table(
            drawn.join(F.broadcast(filled.select("key", "edge", "gap")), "key").where("bucket > edge and size > 0 and size <= gap")
            .groupBy("key", "gap", "bucket", "draw").agg(F.sum("size").alias("size")).where("size <= gap").drop("gap"),
            "mix-left",
        )
        if left.isEmpty():
            return work_table(plan, "mix-plan"), work_table(picked, "mix-picked")
        edges = work_table(_edges(left, filled.select("key", "gap")), "mix-edges")
        below = left.join(F.broadcast(edges), "key", "left").where("edge is null or bucket < edge")
        filled = work_table(_filled(left, edges), "mix-filled")
        picked = picked.unionByName(below.select("key", "draw")).unionByName(filled.select("key", F.explode("picked").alias("draw")))


def _edges(drawn: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per source the first bucket that does not fit its gap whole, and the gap that those before leave."""
    below = W.partitionBy("key").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    return (
        drawn.groupBy("key", "bucket").agg(F.sum("size").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
        .join(F.broadcast(gaps), "key")
        .where("before <= gap and before + n > gap")
        .select("key", F.col("bucket").alias("edge"), (F.col("gap") - F.col("before")).alias("gap"))
    )


def _filled(drawn: DataFrame, edges: DataFrame) -> DataFrame:
    """Draws ``picked`` one by one from the bucket at the edge as far as they fit, and the gap left then."""
    items = F.array_sort(F.collect_list(F.struct("draw", F.col("n").alias("size"))))
    start = F.struct(F.first("gap").alias("gap"), F.array().cast("array<bigint>").alias("picked"))
    return (
        drawn.join(F.broadcast(edges), "key").where("bucket = edge")
        .groupBy("key", "edge", "gap", "draw").agg(F.sum("size").alias("n"))
        .groupBy("key", "edge").agg(
            F.aggregate(
                items, start,
                lambda a, x: F.when(
                    x["size"] <= a["gap"],
                    F.struct((a["gap"] - x["size"]).alias("gap"), F.array_append(a["picked"], x["draw"]).alias("picked")),
                ).otherwise(a),
            ).alias("end")
        )
        .select("key", "edge", "end.gap", "end.picked")
    )


def join_hot_or_small(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join facts of sources, in ``key``, to rows with a ``source``, one of which may be very common."""
    keyed = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    small = small_or_shuffled(plan)
    return keyed.join(small, "key") if small is not plan else join_hot(keyed, plan, "key", "doc_id", "inner")


def with_copies(rows: DataFrame, plan: DataFrame, picked: DataFrame, seed: int = 11) -> DataFrame:
    """Adds ``copies``, how often the mix takes a document, and the columns of its source's plan."""
    placed = join_hot_or_small(rows, plan).withColumn("draw", _draw(seed))
    chosen = small_or_shuffled(picked.withColumn("chosen", F.lit(True)))
    more = F.coalesce(F.col("chosen"), F.pmod("draw", "buckets") < F.col("edge"), F.lit(False))
    return placed.join(chosen, ["key", "draw"], "left").withColumn(
        "copies", F.when(F.col("size") > 0, F.col("whole") + more.cast("int")).otherwise(0)
    )


def mix_report(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3, seed: int = 11) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``, ``size`` (words; 0 for a null or empty text), ``source_size``, ``target`` (both
    of its source; null is a source of its own) and ``taken``, words with their repeats. Rows that
    repeat are drawn together. Documents without words are never taken.
    """
    sized = work_table(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    plan, picked = mix_plan(sized, weights, epochs, seed)
    plan = plan.select("key", "source_size", "target", "whole", "buckets", "edge")
    return with_copies(sized, plan, picked, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), epochs: int = 3, seed: int = 11) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, each document as often as it is taken."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    plan, picked = mix_plan(work_table(rows.drop("row"), "sizes"), weights, epochs, seed)
    return (
        with_copies(rows, plan.select("key", "whole", "buckets", "edge"), picked, seed).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
    )
