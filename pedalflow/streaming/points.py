"""Keep the clean tracks, and tables derived from them per ride, current while the point feed arrives as a stream.

Every micro-batch of raw points is appended to the stored points. Clean tracks are read from these by the same rule as from
the whole feed: each ride's highest batch counts, with one row per (ride_id, seq). So a higher batch replaces the ride, late
rows of the current batch join it, and rows of an older batch or copies change nothing. Derived tables (trip figures, the
energy ledger) are recomputed for the rides of the micro-batch only, from all their points (see ``results``).

A repeated micro-batch stores copies of points, of which one counts, so a stopped or failed job resumes from the stream's
checkpoint without loss or doubling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pedalflow.functions.params import checked_broadcast
from pedalflow.operators.ride_figures import trip_figures
from pedalflow.plans.rides import LEDGER_COLUMNS, standard_ledger
from pedalflow.session import cut_lineage
from pedalflow.sources.points import RIDE_LIST_LIMIT, TRACK_COLUMNS, clean_tracks, stored_tracks
from pedalflow.streaming.results import BUCKET, RideResults, with_bucket

# Columns of the raw point feed (the track_points table).
POINT_SCHEMA = ("ride_id long, seq long, bike_id long, batch_id long, timestamp timestamp, received_at timestamp, "
                "lat double, lon double, ele double")
STORED_SCHEMA = ("ride_id long, seq long, bike_id long, batch_id long, timestamp timestamp, lat double, lon double, "
                 "ele double")
# Tasks that at most share a bucket when it is written, and consecutive rows of a long ride that one of them takes. Rides
# shorter than that go to one task per bucket, so that a micro-batch adds few files.
WRITERS_PER_BUCKET = 16
PART_ROWS = 1 << 16
TRIP_STATS_SCHEMA = ("ride_id long, point_count long, distance_km double, duration_s double, avg_speed_kmh double, "
                     "max_speed_kmh double")
LEDGER_SCHEMA = ", ".join(f"{c} {'long' if c in ('ride_id', 'seq') else 'double'}" for c in LEDGER_COLUMNS)

# A derived per-ride table: its row schema and how to compute its rows from clean tracks (with _chunk).
Derived = tuple[str, Callable[[DataFrame], DataFrame]]


def point_feed(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The raw point feed as a stream: Parquet files with the track_points columns arriving in ``landing``, taken
    oldest first, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(POINT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(landing))


def trip_stats_table() -> Derived:
    """Per-ride trip figures (trip_stats) as a derived table."""
    return TRIP_STATS_SCHEMA, trip_figures


def ledger_table(weather: DataFrame, packs: DataFrame, curves: DataFrame) -> Derived:
    """The standard energy ledger as a derived table; weather, packs and curves are static inputs."""
    return LEDGER_SCHEMA, lambda tracks: standard_ledger(tracks, weather, packs, curves).select(*LEDGER_COLUMNS)


class PointTables:
    """The points received so far, and derived per-ride tables, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, derived: Mapping[str, Derived] | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        none = spark.createDataFrame([], f"{STORED_SCHEMA}, {BUCKET} int")
        none.write.mode("ignore").partitionBy(BUCKET).parquet(f"{self.root}/points")
        self.derived = {name: (RideResults(spark, f"{self.root}/{name}", schema), fn)
                        for name, (schema, fn) in (derived or {}).items()}

    def _points(self) -> DataFrame:
        return self.spark.read.schema(f"{STORED_SCHEMA}, {BUCKET} int").parquet(f"{self.root}/points")

    def merge(self, points: DataFrame) -> None:
        """Add one batch of raw points (track_points columns) and bring the derived tables up to date."""
        new = with_bucket(points.select(*StructType.fromDDL(STORED_SCHEMA).fieldNames()), self.buckets)
        writer = F.pmod(F.floor(F.col("seq") / PART_ROWS), F.lit(WRITERS_PER_BUCKET))
        new.repartition(BUCKET, writer).write.mode("append").partitionBy(BUCKET).parquet(f"{self.root}/points")
        if not self.derived:
            return
        rides = cut_lineage(new.select("ride_id", BUCKET).distinct())
        buckets = [r[0] for r in rides.select(BUCKET).distinct().collect()]
        if not buckets:
            return
        # Points of other rides are dropped as they are read, before any of them is sent to another task.
        listed = checked_broadcast(rides.select("ride_id"), RIDE_LIST_LIMIT)
        stored = self._points().filter(F.col(BUCKET).isin(buckets)).join(listed, "ride_id", "left_semi").drop(BUCKET)
        current = stored_tracks(stored)
        for table, fn in self.derived.values():
            table.replace(rides, fn(current))

    def read(self, name: str = "tracks") -> DataFrame:
        """Current rows of a derived table, or the clean tracks of all points received so far."""
        if name == "tracks":
            return clean_tracks(self._points().drop(BUCKET)).select(*TRACK_COLUMNS)
        return self.derived[name][0].read()

    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Run the maintenance on a stream of raw points; progress is recorded in ``checkpoint`` (by default a
        folder beside the tables), so starting again with the same folder resumes where the last run stopped."""
        writer = (stream.writeStream.foreachBatch(lambda df, _batch_id: self.merge(df))
                  .option("checkpointLocation", checkpoint or f"{self.root}/_stream_checkpoint"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Process everything the stream holds now, then stop."""
        q = self.start(stream, checkpoint, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
