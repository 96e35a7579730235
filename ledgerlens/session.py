"""Where jobs keep tables that outlive one query: curated outputs, streaming state, work tables.

Jobs write under the shared folder named by the session's ``spark.checkpoint.dir`` (on a cluster, a
location every executor can reach). Only a local session without that setting gets a fresh folder of
its own, which is remembered under a key of this library for the rest of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SETTING = "ledgerlens.local.dir"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """``<spark.checkpoint.dir>/<parts...>``; a local session without the setting gets its own."""
    base = spark.conf.get(CHECKPOINT_SETTING, None) or spark.conf.get(LOCAL_SETTING, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a shared folder when running on {master}"
            )
        base = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set(LOCAL_SETTING, base)
    return "/".join([base.rstrip("/"), *parts])


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet to a fresh folder of the shared one, and reread.

    Later steps read the files, so they neither repeat the work nor depend on the executors that did
    it. The folder stays for as long as a result may read it.
    """
    path = shared_dir(df.sparkSession, "work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
