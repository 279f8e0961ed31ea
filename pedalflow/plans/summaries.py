"""Per-ride summaries, the formatted report and the chart datasets (metric series, height profile, route)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.ordered import neighbours, per_sequence, sequence_stats

KEYS = ["ride_id"]

SUMMARY_COLUMNS = ["ride_id", "point_count", "distance_km", "duration_s", "avg_speed_kmh", "max_speed_kmh",
                   "min_ele", "max_ele", "ele_range", "ascent", "descent", "avg_power", "max_power", "avg_current",
                   "max_current", "final_soc_lipo_pct", "final_soc_nmc_pct", "wind_speed", "wind_direction"]

# Report layout: section, metric (a summary column) and unit, in report order. An empty unit marks a figure that
# is formatted without one (point count, duration).
REPORT_LAYOUT = [
    ("route", "point_count", ""), ("route", "distance_km", "km"), ("route", "duration_s", ""),
    ("route", "avg_speed_kmh", "km/h"), ("route", "max_speed_kmh", "km/h"),
    ("elevation", "min_ele", "m"), ("elevation", "max_ele", "m"), ("elevation", "ele_range", "m"),
    ("elevation", "ascent", "m"), ("elevation", "descent", "m"),
    ("motor", "avg_power", "W"), ("motor", "max_power", "W"), ("motor", "avg_current", "A"),
    ("motor", "max_current", "A"),
    ("battery", "final_soc_lipo_pct", "%"), ("battery", "final_soc_nmc_pct", "%"),
    ("weather", "wind_speed", "m/s"), ("weather", "wind_direction", "°"),
]


def trip_stats(traj: DataFrame) -> DataFrame:
    """Point count, total km and seconds; mean and top km/h over rows other than the first (plain, per row)."""
    kmh = F.when(~F.col("_first"), F.lit(3.6) * F.col("speed"))
    return sequence_stats(traj, KEYS, [
        F.count(F.lit(1)).alias("point_count"),
        (F.sum("distance_delta") / F.lit(1000.0)).alias("distance_km"),
        F.sum("delta_t").alias("duration_s"),
        F.avg(kmh).alias("avg_speed_kmh"),
        F.max(kmh).alias("max_speed_kmh"),
    ])


def elevation_stats(traj: DataFrame) -> DataFrame:
    """Height range of the smoothed heights, total climb and total descent (a positive number)."""
    dh = F.col("_dh")
    return sequence_stats(traj, KEYS, [
        F.min("ele_smoothed").alias("min_ele"),
        F.max("ele_smoothed").alias("max_ele"),
        F.coalesce(F.sum(F.when(dh > 0, dh)), F.lit(0.0)).alias("ascent"),
        F.coalesce(F.sum(F.when(dh < 0, -dh)), F.lit(0.0)).alias("descent"),
    ]).select("ride_id", "min_ele", "max_ele", (F.col("max_ele") - F.col("min_ele")).alias("ele_range"),
              "ascent", "descent")


def energy_stats(ledger: DataFrame) -> DataFrame:
    """Mean and peak power and current over the ledger rows; charge of both packs on the last row, in percent."""
    last = F.max_by(F.struct("soc_lipo", "soc_nmc"), F.col("seq"))
    return sequence_stats(ledger, KEYS, [
        F.avg("power").alias("avg_power"), F.max("power").alias("max_power"),
        F.avg("motor_current").alias("avg_current"), F.max("motor_current").alias("max_current"),
        last.alias("_last"),
    ]).select("ride_id", "avg_power", "max_power", "avg_current", "max_current",
              (F.col("_last.soc_lipo") * 100).alias("final_soc_lipo_pct"),
              (F.col("_last.soc_nmc") * 100).alias("final_soc_nmc_pct"))


def ride_summary(traj: DataFrame, ledger: DataFrame, default_wind: DataFrame) -> DataFrame:
    """The eighteen figures per ride; rides without ledger rows have null energy figures."""
    return (trip_stats(traj).join(elevation_stats(traj), "ride_id")
            .join(energy_stats(ledger), "ride_id", "left")
            .join(default_wind.select("ride_id", "wind_speed", "wind_direction"), "ride_id", "left")
            .select(*SUMMARY_COLUMNS))


def _duration_text(seconds):
    whole = F.abs(seconds).cast("long")
    text = F.format_string("%02d:%02d:%02d", F.floor(whole / 3600), F.floor(F.pmod(whole, F.lit(3600)) / 60),
                           F.pmod(whole, F.lit(60)))
    return F.when(seconds < 0, F.concat(F.lit("-"), text)).otherwise(text)


def ride_report(summary: DataFrame) -> DataFrame:
    """Long form of the summary: (ride_id, section, position, metric, value_text); null figures give no row.

    Values are rounded half away from zero to two decimals, followed by a space and the unit ('°' without space);
    point_count is a plain integer and duration_s is HH:MM:SS of whole seconds, hours not wrapped at 24."""
    rows = []
    position = {}
    for section, metric, unit in REPORT_LAYOUT:
        position[section] = position.get(section, 0) + 1
        v = F.col(metric)
        if metric == "point_count":
            text = v.cast("long").cast("string")
        elif metric == "duration_s":
            text = _duration_text(v)
        else:
            num = F.format_string("%.2f", F.round(v.cast("double"), 2) + F.lit(0.0))
            text = F.concat(num, F.lit(unit if unit == "°" else " " + unit))
        rows.append(F.struct(F.lit(section).alias("section"), F.lit(position[section]).alias("position"),
                             F.lit(metric).alias("metric"), F.when(v.isNotNull(), text).alias("value_text")))
    return (summary.select("ride_id", F.explode(F.array(*rows)).alias("r"))
            .select("ride_id", "r.section", "r.position", "r.metric", "r.value_text")
            .filter(F.col("value_text").isNotNull()))


def metric_series(ledger: DataFrame) -> DataFrame:
    """Five rows per ledger row: speed_kmh, power, motor_current, soc_lipo_pct and soc_nmc_pct."""
    wide = ledger.select("ride_id", "seq", "time",
                         (F.lit(3.6) * F.col("velocity")).alias("speed_kmh"), "power", "motor_current",
                         (F.col("soc_lipo") * 100).alias("soc_lipo_pct"), (F.col("soc_nmc") * 100).alias("soc_nmc_pct"))
    return wide.unpivot(["ride_id", "seq", "time"],
                        ["speed_kmh", "power", "motor_current", "soc_lipo_pct", "soc_nmc_pct"], "metric", "value")


def elevation_profile(traj: DataFrame) -> DataFrame:
    """Segments from every point to the next: km and smoothed height at both ends, and the start row's gradient
    (null as 0, infinities as +-15) with a display value limited to [-15, 15]."""
    n = neighbours(traj, KEYS, before={}, after={"distance": 1, "ele_smoothed": 1})
    g = F.col("gradient_percent")
    gradient = (F.when(g.isNull(), F.lit(0.0)).when(g == float("inf"), F.lit(15.0))
                .when(g == float("-inf"), F.lit(-15.0)).otherwise(g))
    return (n.filter(F.col("seq_n1").isNotNull())
            .select("ride_id", "seq", (F.col("distance") / 1000).alias("start_km"),
                    (F.col("distance_n1") / 1000).alias("end_km"), F.col("ele_smoothed").alias("start_ele"),
                    F.col("ele_smoothed_n1").alias("end_ele"), gradient.alias("gradient"))
            .withColumn("display_gradient", F.greatest(F.lit(-15.0), F.least(F.lit(15.0), F.col("gradient")))))


def route_segments(traj_wind: DataFrame) -> DataFrame:
    """Segments in local metres with the start row's wind component (km/h), first/last flags and the ride's box."""
    n = neighbours(traj_wind, KEYS, before={}, after={"east": 1, "north": 1, "ele_smoothed": 2})
    box = sequence_stats(traj_wind, KEYS, [
        F.min("east").alias("min_east"), F.max("east").alias("max_east"),
        F.min("north").alias("min_north"), F.max("north").alias("max_north"),
        F.min("ele_smoothed").alias("min_ele"), F.max("ele_smoothed").alias("max_ele"),
    ])
    n = per_sequence(n.filter(F.col("seq_n1").isNotNull()), KEYS, box,
                     ["min_east", "max_east", "min_north", "max_north", "min_ele", "max_ele"])
    return n.select(
        "ride_id", "seq", F.col("east").alias("start_east"), F.col("north").alias("start_north"),
        F.col("ele_smoothed").alias("start_ele"), F.col("east_n1").alias("end_east"),
        F.col("north_n1").alias("end_north"), F.col("ele_smoothed_n1").alias("end_ele"),
        F.col("effective_wind_kmh").alias("wind_kmh"), F.col("_first").alias("is_first"),
        F.col("seq_n2").isNull().alias("is_last"),
        "min_east", "max_east", "min_north", "max_north", "min_ele", "max_ele")
