"""The raw GPS point feed and its reduction to clean tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import nan_to_null
from pedalflow.operators.ordered import CHUNK, SEQ, SPLIT, chunk_window, with_chunk
from pedalflow.session import cut_lineage

KEYS = ["ride_id"]
# Lists of rides up to this many rows are broadcast to select the points of these rides.
RIDE_LIST_LIMIT = 1_000_000
TRACK_COLUMNS = ["ride_id", "seq", "bike_id", "timestamp", "lat", "lon", "ele"]


def stored_tracks(points: DataFrame, keep_batch: bool = False) -> DataFrame:
    """``clean_tracks``, stored once for jobs that read them several times, with a mark on rides of several chunks."""
    return cut_lineage(clean_tracks(points, keep_batch, mark_split=True))


def clean_tracks(points: DataFrame, keep_batch: bool = False, mark_split: bool = False) -> DataFrame:
    """One row per (ride_id, seq) from each ride's highest upload batch, exact copies counted once.

    Fields are copied unchanged except that NaN becomes NULL. Nothing is repaired or reordered. The result is
    partitioned by (ride_id, _chunk) and sorted by seq inside each chunk, the layout every ordered operator expects:
    the highest batch is found per chunk and then per ride on a small summary, so a ride with a third of all rows
    is still spread over many tasks. ``keep_batch`` keeps the ``batch_id`` column, which incremental maintenance
    needs to tell whether later rows replace a ride. ``mark_split`` adds ``_split``, which spares the ordered operators
    to look beyond the chunks of all other rides.
    """
    p = with_chunk(points.select(
        "ride_id", "seq", "bike_id", "batch_id", "timestamp",
        nan_to_null(F.col("lat")).alias("lat"), nan_to_null(F.col("lon")).alias("lon"),
        nan_to_null(F.col("ele")).alias("ele"),
    ))
    per_chunk = p.groupBy("ride_id", CHUNK).agg(F.max("batch_id").alias("_chunk_batch"))
    ride = Window.partitionBy("ride_id")
    latest = per_chunk.select("ride_id", CHUNK, F.max("_chunk_batch").over(ride).alias("_ride_batch"),
                              (F.count(F.lit(1)).over(ride) > 1).alias(SPLIT))
    marks = [SPLIT] if mark_split else []
    # ">=" against the ride's maximum means "equal", but unlike "==" it does not become a third join key, which
    # would re-partition the points away from (ride_id, _chunk).
    current = (p.join(latest.select("ride_id", CHUNK, "_ride_batch", *marks).hint("shuffle_hash"), ["ride_id", CHUNK])
               .filter(F.col("batch_id") >= F.col("_ride_batch")))
    w = chunk_window(KEYS)
    deduped = (current.withColumn("_copy", F.lag(SEQ).over(w) == F.col(SEQ))
               .filter(~F.coalesce(F.col("_copy"), F.lit(False))))
    return deduped.select(*TRACK_COLUMNS, *(["batch_id"] if keep_batch else []), CHUNK, *marks)


def latest_batch_rows(points: DataFrame) -> DataFrame:
    """Raw rows (copies included) of each ride's highest batch."""
    p = with_chunk(points)
    per_chunk = p.groupBy("ride_id", CHUNK).agg(F.max("batch_id").alias("_chunk_batch"))
    latest = per_chunk.withColumn("_ride_batch", F.max("_chunk_batch").over(Window.partitionBy("ride_id")))
    return (p.join(latest.select("ride_id", CHUNK, "_ride_batch").hint("shuffle_hash"), ["ride_id", CHUNK])
            .filter(F.col("batch_id") >= F.col("_ride_batch")).drop("_ride_batch"))
