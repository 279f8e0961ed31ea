"""Keep the tracks of uploaded ride files, and the list of rejected files, current while their lines arrive as a stream.

Lines may come in any order and mixed with those of other files. Every micro-batch is added to the stored lines, then all
files of the rides that it touches are parsed again from all their lines so far, and both results replace those rides' rows.
A file whose header is still to come has no rows yet, and one that turns out bad late loses the rows that it had.

A repeated micro-batch stores copies of lines, of which one counts, so a stopped or failed job resumes from the stream's
checkpoint without loss or doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import cut_lineage
from pedalflow.sources.csv_files import REJECT_COLUMNS, TRACK_FILE_COLUMNS, file_ride_id, track_file_rows
from pedalflow.streaming.points import PART_ROWS, WRITERS_PER_BUCKET
from pedalflow.streaming.results import BUCKET, RideResults, with_bucket

LINE_SCHEMA = "file_path string, line_no long, line string"
TRACKS_SCHEMA = "ride_id long, seq long, timestamp timestamp, lat double, lon double, ele double"
REJECTS_SCHEMA = "ride_id long, file_path string, line_no long, value string, reason string"


def line_feed(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Lines of uploaded files as a stream: Parquet files with the columns of ``LINE_SCHEMA`` arriving in ``landing``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


class FileTables:
    """The stored lines, the tracks table and the rejects list under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.tracks = RideResults(spark, f"{self.root}/tracks", TRACKS_SCHEMA)
        self.rejects = RideResults(spark, f"{self.root}/rejects", REJECTS_SCHEMA)

    def merge(self, lines: DataFrame) -> None:
        """Add one batch of lines and bring both tables up to date."""
        keyed = lines.select("file_path", F.col("line_no").cast("long").alias("line_no"), "line",
                             file_ride_id(F.col("file_path")).alias("ride_id"))
        new = cut_lineage(with_bucket(keyed, self.buckets))
        buckets = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
        if not buckets:
            return
        writer = F.pmod(F.hash("file_path"), F.lit(WRITERS_PER_BUCKET))
        (new.repartition(BUCKET, writer, F.floor(F.col("line_no") / PART_ROWS))
         .write.mode("append").partitionBy(BUCKET).parquet(f"{self.root}/lines"))
        rides = new.select("ride_id").distinct()
        stored = (self.spark.read.schema(f"{LINE_SCHEMA}, ride_id long, {BUCKET} int").parquet(f"{self.root}/lines")
                  .filter(F.col(BUCKET).isin(buckets)).join(rides, "ride_id", "left_semi")
                  .dropDuplicates(["file_path", "line_no"]).select("file_path", "line_no", "line"))
        tracks, rejects = track_file_rows(cut_lineage(stored))
        self.rejects.replace(rides, rejects.withColumn("ride_id", file_ride_id(F.col("file_path"))))
        self.tracks.replace(rides, tracks)

    def run_available(self, stream: DataFrame) -> None:
        """Merge everything the stream holds now, then stop; the next run resumes where this one ended."""
        query = (stream.writeStream.foreachBatch(lambda lines, _: self.merge(lines))
                 .option("checkpointLocation", f"{self.root}/_stream_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def read_tracks(self) -> DataFrame:
        return self.tracks.read().select(*TRACK_FILE_COLUMNS)

    def read_rejects(self) -> DataFrame:
        return self.rejects.read().select(*REJECT_COLUMNS)
