"""Trip and height figures of every ride straight from its points; no point row is stored or sent to another task.

Each chunk of a ride is reduced to a summary of its own: totals, its first and last rows, and what depends on the rows before
it. Summaries of the chunks of a ride are then put together in order. The results equal those computed from the trajectory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import haversine_m
from pedalflow.operators.ordered import CHUNK, SEQ, chunk_window, with_chunk

KEYS = ["ride_id"]
_EDGE = 5  # rows at each end of a chunk that a centred mean of five heights and its predecessor can reach


def _segment(before: Column, here: Column) -> tuple[Column, Column, Column]:
    """Seconds, metres and the speed (null unless moving) from one point (timestamp, lat, lon) to the next."""
    seconds = F.coalesce((F.unix_micros(here["timestamp"]) - F.unix_micros(before["timestamp"])) / F.lit(1e6), F.lit(0.0))
    metres = haversine_m(before["lat"], before["lon"], here["lat"], here["lon"])
    return seconds, metres, F.when((seconds > 0) & (metres > 0), metres / seconds)


def trip_figures(tracks: DataFrame) -> DataFrame:
    """Point count, total km and seconds; mean and top km/h over the rows after the first, stops holding the last speed."""
    w = chunk_window(KEYS)
    point = F.struct("timestamp", "lat", "lon")
    rows = with_chunk(tracks).select(*KEYS, CHUNK, SEQ, point.alias("here"), F.lag(point).over(w).alias("before"))
    seconds, metres, speed = _segment(F.col("before"), F.col("here"))
    follows = F.col("before").isNotNull()
    rows = rows.select(*KEYS, CHUNK, SEQ, "here", follows.alias("follows"), F.when(follows, seconds).alias("seconds"),
                       F.when(follows, metres).alias("metres"), F.when(follows, speed).alias("speed"))
    held = F.last("speed", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunks = rows.withColumn("held", held).groupBy(*KEYS, CHUNK).agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"), F.sum("metres").alias("metres"),
        F.min_by("here", SEQ).alias("first"), F.max_by("here", SEQ).alias("last"),
        F.count_if(F.col("follows") & F.col("held").isNull()).alias("waiting"),  # rows at the speed of earlier chunks
        F.sum("held").alias("sum"), F.max("held").alias("top"), F.max_by("held", SEQ).alias("final"))

    ride = Window.partitionBy(*KEYS).orderBy(CHUNK)
    joined = chunks.withColumn("previous", F.lag("last").over(ride))
    seconds, metres, speed = _segment(F.col("previous"), F.col("first"))
    linked = F.col("previous").isNotNull()
    joined = joined.withColumns({"link_s": F.when(linked, seconds), "link_m": F.when(linked, metres),
                                 "link_speed": F.when(linked, speed), "linked": linked.cast("long")})
    earlier = F.last(F.coalesce("final", "link_speed"), ignorenulls=True).over(ride.rowsBetween(Window.unboundedPreceding, -1))
    joined = joined.withColumn("entry", F.coalesce("link_speed", earlier, F.lit(0.0)))
    at_entry = F.col("waiting") + F.col("linked")
    total = F.coalesce("sum", F.lit(0.0)) + at_entry * F.col("entry")
    kmh = F.lit(3.6)
    return joined.groupBy(*KEYS).agg(
        F.sum("n").alias("point_count"),
        ((F.coalesce(F.sum("metres"), F.lit(0.0)) + F.coalesce(F.sum("link_m"), F.lit(0.0))) / 1000).alias("distance_km"),
        (F.coalesce(F.sum("seconds"), F.lit(0.0)) + F.coalesce(F.sum("link_s"), F.lit(0.0))).alias("duration_s"),
        F.try_divide(kmh * F.sum(total), F.sum("n") - 1).alias("avg_speed_kmh"),
        (kmh * F.max(F.greatest("top", F.when(at_entry > 0, F.col("entry"))))).alias("max_speed_kmh"))


def _height_figures(rows: DataFrame, keys: list[str], counted: Column, climbs: Column) -> DataFrame:
    """Figures of the smoothed heights of ``counted`` rows and of the climb to ``climbs`` rows, over whole windows."""
    w = Window.partitionBy(*keys).orderBy(SEQ)
    smoothed = rows.withColumn("smoothed", F.avg("ele").over(w.rowsBetween(-2, 2)))
    risen = smoothed.withColumn("dh", F.col("smoothed") - F.lag("smoothed").over(w))
    dh = F.when(climbs, F.col("dh"))
    return risen.groupBy(*keys).agg(
        F.min(F.when(counted, F.col("smoothed"))).alias("low"), F.max(F.when(counted, F.col("smoothed"))).alias("high"),
        F.sum(F.when(dh > 0, dh)).alias("up"), F.sum(F.when(dh < 0, -dh)).alias("down"),
        *([F.filter(F.collect_list(F.when((F.col("rn") <= _EDGE) | (F.col("n") - F.col("rn") < _EDGE),
                                          F.struct(SEQ, "ele", "rn", "n"))), lambda e: e.isNotNull()).alias("edges")]
          if CHUNK in keys else []))


def elevation_figures(tracks: DataFrame) -> DataFrame:
    """Lowest and highest smoothed height, their range, total climb and total descent (a positive number)."""
    w = chunk_window(KEYS)
    rows = with_chunk(tracks).select(*KEYS, CHUNK, SEQ, "ele", F.row_number().over(w).alias("rn"),
                                     F.count(F.lit(1)).over(Window.partitionBy(*KEYS, CHUNK)).alias("n"))
    rn, left = F.col("rn"), F.col("n") - F.col("rn")
    # Near the ends of a chunk the mean needs rows of other chunks: those few rows are looked at again, side by side.
    inner = _height_figures(rows, [*KEYS, CHUNK], (rn > 2) & (left >= 2), (rn > 3) & (left >= 2))
    edges = inner.select(*KEYS, F.inline("edges"))
    outer = _height_figures(edges, KEYS, (rn <= 2) | (left < 2), (rn <= 3) | (left < 2))
    both = inner.drop("edges", CHUNK).unionByName(outer).groupBy(*KEYS).agg(
        F.min("low").alias("min_ele"), F.max("high").alias("max_ele"),
        F.coalesce(F.sum("up"), F.lit(0.0)).alias("ascent"), F.coalesce(F.sum("down"), F.lit(0.0)).alias("descent"))
    return both.select(*KEYS, "min_ele", "max_ele", (F.col("max_ele") - F.col("min_ele")).alias("ele_range"),
                       "ascent", "descent")
