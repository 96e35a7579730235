"""Joins and connected groups on tables whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_table

BROADCAST_BYTES = 64 << 20
SALTS = 16


def small_or_shuffled(small: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for a broadcast if its values were measured to take at most ``most`` bytes.

    Give it a table already written, so that measuring is cheap. A larger one is joined by a shuffle.
    """
    widths = F.lit(8)
    for name, kind in small.dtypes:
        if kind in ("string", "binary"):
            width = F.octet_length(name)
        else:
            width = F.size(name) * 16 if kind.startswith("array") else F.lit(8)
        widths += F.greatest(F.coalesce(width, F.lit(0)), F.lit(0))
    return F.broadcast(small) if (small.agg(F.sum(widths)).first()[0] or 0) <= most else small


def join_hot(rows: DataFrame, facts: DataFrame, key: str, spread: str, how: str = "left") -> DataFrame:
    """Join ``facts`` (one row per ``key``) to ``rows``, of which one key may have a large share.

    The rows of a key are spread over ``SALTS`` tasks by the column ``spread``, and its fact goes to
    each of them.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(SALTS)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links``; ``root`` is the least node reachable.

    Large-star and small-star steps alternate until no link changes: each points nodes at the least
    neighbour, first those above a node, then those below it. The number of steps grows with the
    logarithm of the longest chain, and only aggregated minima are shuffled by a node's key.
    """
    now = work_table(
        links.select(
            F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
        ).where("node > root").distinct(),
        "links",
    )
    before = None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        # a node without larger neighbours keeps its link to the least one
        large = large.where("node > root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        after = work_table(
            small.select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
                         F.col("low").alias("root"))
            .where("node > root").distinct(),
            "links",
        )
        state = after.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return after.unionByName(after.select(F.col("root").alias("node"), "root").distinct())
        now, before = after, state
