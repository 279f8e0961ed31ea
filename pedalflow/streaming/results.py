"""Results per ride in a plain Parquet table that only grows.

New results of a ride are appended beside the old ones, followed by a marker row for the ride. Readers take the rows of each
ride's newest marker. So a writer that dies half-way changes nothing, one that repeats its work gives the same table, and a
ride whose new result has no rows is gone. One writer at a time appends to a table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
BUCKETS_KEY = "spark.pedalflow.rideTable.buckets"
DEFAULT_BUCKETS = 256


def with_bucket(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add the partition column of stored input rows, a hash of the ride, so that a batch reads only its rides' buckets.

    There are ``buckets`` of them, by default the session setting ``spark.pedalflow.rideTable.buckets``, else 256."""
    count = buckets or int(df.sparkSession.conf.get(BUCKETS_KEY, None) or DEFAULT_BUCKETS)
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("ride_id"), F.lit(count)).cast("int"))


class RideResults:
    """The table at ``path``, with the columns of ``schema`` (``ride_id`` among them); created if it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.fields = StructType.fromDDL(schema).fields
        self.schema = StructType(list(self.fields)).add("_version", "long").add("_marker", "boolean")
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def _append(self, rows: DataFrame, version: int, marker: bool) -> None:
        columns = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in self.fields]
        (rows.select(*columns, F.lit(version).cast("long").alias("_version"), F.lit(marker).alias("_marker"))
         .write.mode("append").parquet(self.path))

    def replace(self, rides: DataFrame, rows: DataFrame) -> None:
        """Make ``rows`` the whole result of the rides in ``rides`` (a ride_id column)."""
        version = time.time_ns()
        self._append(rows, version, marker=False)
        self._append(rides.select("ride_id").distinct(), version, marker=True)

    def read(self) -> DataFrame:
        """The current rows of all rides."""
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        newest = stored.filter("_marker").groupBy("ride_id").agg(F.max("_version").alias("_version"))
        return (stored.filter("not _marker").join(newest, ["ride_id", "_version"], "left_semi")
                .select(*[f.name for f in self.fields]))
