"""Fleet analytics over many rides: per bike, per day, per grid cell, histograms, top lists, stops and feed quality.

Groupings whose key can be hot (one bike with a large share of all rides, one busy grid cell) reduce per ride or per
(key, ride) first and only then per key, so the final step sees small partial rows. Top-k lists take a local top-k
per (key, split) before the final ranking, so one key's candidates never land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import grid_cell, seconds_between, utc_date, utc_hour, utc_month
from pedalflow.operators.ordered import CHUNK, neighbours, scan, sequence_stats
from pedalflow.plans.summaries import elevation_stats, trip_stats

KEYS = ["ride_id"]
TOP_SPLITS = 64


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, split: Column,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order`` (which must end in a unique tie-break), ranked 1..k.

    A local top-k per (keys, split) runs first; the final ranking sees at most k rows per split."""
    local = df.withColumn("_split", split).withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys, "_split").orderBy(*order))).filter(F.col("_r") <= k)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (local.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
            .drop("_split", "_r"))


def bike_usage(traj: DataFrame) -> DataFrame:
    """Rides, points, km, moving seconds and first/last timestamp per bike (per bike_id on the ride's rows)."""
    per_ride = traj.groupBy("bike_id", "ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("distance_delta").alias("_m"),
        F.sum(F.when(F.col("moving"), F.col("delta_t"))).alias("_moving_s"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return per_ride.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("points").alias("points"),
        (F.coalesce(F.sum("_m"), F.lit(0.0)) / 1000).alias("distance_km"),
        F.coalesce(F.sum("_moving_s"), F.lit(0.0)).alias("moving_s"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))


def ride_start_times(traj: DataFrame) -> DataFrame:
    """Least non-null timestamp and the bike of every ride."""
    return sequence_stats(traj, KEYS, [F.min("timestamp").alias("start_ts"), F.max("bike_id").alias("bike_id")])


def fleet_daily(traj: DataFrame) -> DataFrame:
    """Rides, km and seconds per UTC start date; a ride counts wholly on the day it starts."""
    rides = ride_start_times(traj).join(trip_stats(traj), "ride_id")
    return rides.groupBy(utc_date(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("distance_km").alias("distance_km"),
        F.sum("duration_s").alias("duration_s"))


def cell_heatmap(tracks: DataFrame) -> DataFrame:
    """Points and distinct rides per weather grid cell and UTC month."""
    pts = tracks.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("timestamp").isNotNull())
    per_ride = pts.groupBy(grid_cell(F.col("lat")).alias("cell_lat"), grid_cell(F.col("lon")).alias("cell_lon"),
                           utc_month(F.col("timestamp")).alias("month"), "ride_id").agg(F.count(F.lit(1)).alias("n"))
    return per_ride.groupBy("cell_lat", "cell_lon", "month").agg(
        F.sum("n").alias("points"), F.count(F.lit(1)).alias("rides"))


def weather_gaps(tracks: DataFrame, weather: DataFrame) -> DataFrame:
    """Grid cells and UTC hours with points of ``tracks`` but without any weather row, with their rides and points."""
    pts = tracks.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("timestamp").isNotNull())
    place = ["cell_lat", "cell_lon", "hour"]
    per_ride = pts.groupBy(grid_cell(F.col("lat")).alias("cell_lat"), grid_cell(F.col("lon")).alias("cell_lon"),
                           utc_hour(F.col("timestamp")).alias("hour"), "ride_id").agg(F.count(F.lit(1)).alias("n"))
    per_place = per_ride.groupBy(*place).agg(F.count(F.lit(1)).alias("rides"), F.sum("n").alias("points"))
    return per_place.join(weather.select(*place), place, "left_anti")


def cell_ride_count_approx(tracks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rides (HyperLogLog++, mergeable partial sketches) and exact points per grid cell."""
    pts = tracks.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pts.groupBy(grid_cell(F.col("lat")).alias("cell_lat"), grid_cell(F.col("lon")).alias("cell_lon")).agg(
        F.approx_count_distinct("ride_id", rsd).alias("approx_rides"), F.count(F.lit(1)).alias("points"))


def stop_intervals(traj: DataFrame) -> DataFrame:
    """Maximal runs of consecutive non-moving rows (the first row of a ride excluded)."""
    starts_run = F.col("moving") | F.col("_first")
    runs = scan(traj.select("ride_id", "seq", CHUNK, "moving", "_first", "delta_t"), KEYS,
                sums={"_run": starts_run.cast("double")})
    stops = runs.filter(~F.col("moving") & ~F.col("_first"))
    return stops.groupBy("ride_id", "_run").agg(
        F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"), F.count(F.lit(1)).alias("rows"),
        F.sum("delta_t").alias("duration_s")).drop("_run")


def top_rides_per_bike(traj: DataFrame, k: int = 3) -> DataFrame:
    """Each bike's k longest rides by distance, ties by smaller ride_id."""
    rides = ride_start_times(traj).select("ride_id", "bike_id").join(trip_stats(traj), "ride_id")
    top = top_k(rides, ["bike_id"], [F.col("distance_km").desc_nulls_last(), F.col("ride_id")], k,
                F.pmod(F.xxhash64("ride_id"), F.lit(TOP_SPLITS)))
    return top.select("bike_id", F.col("rank").cast("int").alias("rank"), "ride_id", "distance_km")


def steepest_segments(traj: DataFrame, k: int = 5) -> DataFrame:
    """The k steepest moving segments of every ride by gradient, ties by smaller seq."""
    rows = traj.filter(F.col("moving") & F.col("gradient_percent").isNotNull())
    top = top_k(rows, KEYS, [F.col("gradient_percent").desc(), F.col("seq")], k, F.col(CHUNK))
    return top.select("ride_id", F.col("rank").cast("int").alias("rank"), "seq", "gradient_percent",
                      "distance_delta")


def speed_quantiles(traj: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of moving speed (km/h) per ride, from mergeable sketches."""
    kmh = F.lit(3.6) * F.col("speed")
    return traj.filter(F.col("moving")).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("moving_rows"),
        F.percentile_approx(kmh, [0.5, 0.95], accuracy).alias("_q"),
    ).select("ride_id", "moving_rows", F.col("_q")[0].alias("p50_kmh"), F.col("_q")[1].alias("p95_kmh"))


def speed_histogram(traj: DataFrame) -> DataFrame:
    """Moving segments and seconds per 1 km/h speed bin."""
    return traj.filter(F.col("moving")).groupBy(F.floor(F.lit(3.6) * F.col("speed")).cast("long").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("segments"), F.sum("delta_t").alias("seconds"))


def gradient_histogram(profile: DataFrame) -> DataFrame:
    """Segments and km per 1 % display-gradient bin (-15 to 15)."""
    return profile.groupBy(F.floor("display_gradient").cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("segments"), F.sum(F.col("end_km") - F.col("start_km")).alias("km"))


def bike_monthly_climb(traj: DataFrame) -> DataFrame:
    """Rides, climb and descent per bike and UTC start month."""
    rides = ride_start_times(traj).join(elevation_stats(traj), "ride_id")
    return rides.groupBy("bike_id", utc_month(F.col("start_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("ascent").alias("ascent"), F.sum("descent").alias("descent"))


def track_quality(points: DataFrame, tracks: DataFrame) -> DataFrame:
    """Fault counts per ride: raw rows, exact copies, batches; and on the clean points null fields and repeated or
    backward timestamps (compared with the previous clean row)."""
    per_key = points.groupBy("ride_id", "batch_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_key.groupBy("ride_id", "batch_id").agg(F.sum("n").alias("raw"), F.count(F.lit(1)).alias("once"))
    raw = per_batch.groupBy("ride_id").agg(
        F.sum("raw").alias("raw_rows"), (F.sum("raw") - F.sum("once")).alias("copies"),
        F.count(F.lit(1)).alias("batches"))
    n = neighbours(tracks, KEYS, before={"timestamp": 1})
    ts, prev = F.unix_micros("timestamp"), F.unix_micros("timestamp_p1")
    clean = sequence_stats(n, KEYS, [
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("timestamp").isNull()).alias("null_time"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("null_position"),
        F.count_if(F.col("ele").isNull()).alias("null_ele"),
        F.count_if(F.coalesce(ts == prev, F.lit(False))).alias("repeated_time"),
        F.count_if(F.coalesce(ts < prev, F.lit(False))).alias("backward_time"),
    ])
    return raw.join(clean, "ride_id", "left").select(
        "ride_id", "raw_rows", "copies", "batches",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["points", "null_time", "null_position", "null_ele", "repeated_time", "backward_time"]])


def arrival_delay(latest_rows: DataFrame) -> DataFrame:
    """Arrival span of each ride's current batch and the delay from its last recorded point to the last arrival."""
    stats = latest_rows.groupBy("ride_id").agg(
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.max("timestamp").alias("last_point_time"))
    return stats.withColumn("delay_s", seconds_between(F.col("last_received"), F.col("last_point_time")))


def headwind_share(traj_wind: DataFrame) -> DataFrame:
    """Moving segments, head- and tailwind segments and the share of moving time against the wind, per ride."""
    mv = F.col("moving")
    head = mv & (F.col("exposure") == "headwind")
    stats = sequence_stats(traj_wind, KEYS, [
        F.count_if(mv).alias("moving_segments"),
        F.count_if(head).alias("headwind"),
        F.count_if(mv & (F.col("exposure") == "tailwind")).alias("tailwind"),
        F.sum(F.when(head, F.col("delta_t")).otherwise(F.lit(0.0))).alias("_head_s"),
        F.sum(F.when(mv, F.col("delta_t")).otherwise(F.lit(0.0))).alias("_moving_s"),
    ])
    return stats.select("ride_id", "moving_segments", "headwind", "tailwind",
                        F.when(F.col("_moving_s") != 0, F.col("_head_s") / F.col("_moving_s"))
                        .alias("headwind_time_share"))


def capped_segments(dem: DataFrame) -> DataFrame:
    """Segments, capped segments (raw power above 500 W), their seconds and the peak raw power per ride."""
    seg = ~F.col("_first")
    capped = seg & (F.col("raw_power") > 500)
    return sequence_stats(dem, KEYS, [
        F.count_if(seg).alias("segments"), F.count_if(capped).alias("capped"),
        F.coalesce(F.sum(F.when(capped, F.col("delta_t"))), F.lit(0.0)).alias("capped_s"),
        F.max(F.when(seg, F.col("raw_power"))).alias("max_raw_power"),
    ])


def wind_coverage(wind: DataFrame, starts: DataFrame) -> DataFrame:
    """Rides per UTC start month, how many lack weather and how many start in calm."""
    w = wind.join(starts.select("ride_id", "start_time"), "ride_id")
    missing = F.col("wind_speed").isNull() | F.col("wind_direction").isNull()
    return w.groupBy(utc_month(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(missing).alias("without_weather"),
        F.count_if(F.coalesce(F.col("wind_speed") == 0, F.lit(False))).alias("calm"))


def charge_per_km(ledger: DataFrame, trips: DataFrame) -> DataFrame:
    """Amp-hours drawn per ride from the ledger current, per km of the ride."""
    ah = sequence_stats(ledger, KEYS, [
        F.sum(F.greatest(F.col("motor_current"), F.lit(0.0)) * F.col("delta_t") / 3600).alias("ah_drawn")])
    return ah.join(trips.select("ride_id", "distance_km"), "ride_id").select(
        "ride_id", "ah_drawn", "distance_km",
        F.when(F.col("distance_km") != 0, F.col("ah_drawn") / F.col("distance_km")).alias("ah_per_km"))
