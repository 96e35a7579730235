"""Every version of a table's rows, kept as one export after another is taken in.

Each export adds a folder with the rows that it brought or changed, and counts once that folder is
complete. So a stopped run leaves the history as it was, and taking the export again finishes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.versions import latest_version, names_in, new_version
from ledgerlens.sources.tables import distinct_by_id


class RowHistory:
    """Versions of the rows of a table with a ``key``. One export at a time may be taken in."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id"):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def _taken(self) -> dict[dt.date, str]:
        """The complete folder of each export, by its date."""
        found = {name: latest_version(self.spark, f"{self.path}/{name}") for name in names_in(self.spark, self.path)}
        return {dt.date.fromisoformat(name): folder for name, folder in found.items() if folder}

    def _log(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("valid_from", T.DateType())])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def take(self, export: DataFrame, exported_on: dt.date) -> None:
        """Add a version of each row that is new in ``export`` or differs from its latest version.

        Rows that repeat in the export count once, and rows that it lacks keep their version. Exports
        come in by date. One that was taken before changes nothing; one with other content than the
        history has for its date raises ``ValueError``, since later versions may rest on that.
        """
        taken = self._taken()
        known = self._log([folder for day, folder in taken.items() if day <= exported_on])
        row = F.struct(*self.schema.fieldNames())
        latest = known.groupBy(self.key).agg(F.max_by(row, "valid_from").alias("_latest"))
        changed = (
            distinct_by_id(export.select(*self.schema.fieldNames()), key=self.key)
            .join(latest, self.key, "left")
            .where(~row.eqNullSafe(F.col("_latest")))
            .select(*self.schema.fieldNames(), F.lit(exported_on).alias("valid_from"))
        )
        if not taken or exported_on > max(taken):
            changed.write.parquet(new_version(f"{self.path}/{exported_on}"))
        elif not changed.isEmpty():
            raise ValueError(f"the export of {exported_on} differs from what is known; the last one taken is of {max(taken)}")

    def versions(self) -> DataFrame:
        """All versions, with the date of the export that brought each and of the next one's, if any."""
        by_date = Window.partitionBy(self.key).orderBy("valid_from")
        others = [c for c in self.schema.fieldNames() if c != self.key]
        return self._log(list(self._taken().values())).select(
            self.key, "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), *others
        )
