"""Wind: the current hourly weather per grid cell, the wind at each ride's start, the two fallback policies and
the head- or tailwind component along every segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import grid_cell, utc_hour

# Fallback wind of the 'default' policy: 4.5 m/s from 240 degrees.
DEFAULT_WIND_SPEED = 4.5
DEFAULT_WIND_DIRECTION = 240.0
POLICIES = ("default", "calm")


def clean_weather(weather: DataFrame) -> DataFrame:
    """One row per (cell_lat, cell_lon, hour): the latest fetch, values copied unchanged (nulls included)."""
    latest = F.max_by(F.struct("wind_speed_10m", "wind_direction_10m", "fetched_at"), F.col("fetched_at"))
    return (weather.groupBy("cell_lat", "cell_lon", "hour").agg(latest.alias("_w"))
            .select("cell_lat", "cell_lon", "hour", "_w.wind_speed_10m", "_w.wind_direction_10m", "_w.fetched_at"))


def ride_wind(starts: DataFrame, weather_current: DataFrame) -> DataFrame:
    """Wind at each ride's first point: grid cell and UTC hour of that point, looked up in the current weather.

    Speeds are converted from km/h to m/s. Rides without a matching weather row get null wind.
    """
    keyed = starts.select("ride_id", grid_cell(F.col("start_lat")).alias("cell_lat"),
                          grid_cell(F.col("start_lon")).alias("cell_lon"),
                          utc_hour(F.col("start_time")).alias("hour"))
    w = weather_current.select("cell_lat", "cell_lon", "hour", "wind_speed_10m", "wind_direction_10m")
    return (keyed.join(w, ["cell_lat", "cell_lon", "hour"], "left")
            .select("ride_id", "cell_lat", "cell_lon", "hour",
                    (F.col("wind_speed_10m") / F.lit(3.6)).alias("wind_speed"),
                    F.col("wind_direction_10m").alias("wind_direction")))


def fill_wind(wind: DataFrame, policy: str) -> DataFrame:
    """Apply a fallback policy to the ride wind; speed and direction are always replaced together.

    - ``default``: missing wind (either value null) and a speed of exactly 0 become 4.5 m/s from 240 degrees.
    - ``calm``: missing wind becomes speed 0 from 0 degrees; a real calm stays.
    """
    missing = F.col("wind_speed").isNull() | F.col("wind_direction").isNull()
    if policy == "default":
        replace = missing | (F.col("wind_speed") == 0)
        speed, direction = F.lit(DEFAULT_WIND_SPEED), F.lit(DEFAULT_WIND_DIRECTION)
    elif policy == "calm":
        replace = missing
        speed, direction = F.lit(0.0), F.lit(0.0)
    else:
        raise ValueError(f"unknown wind policy {policy!r}; expected one of {POLICIES}")
    return wind.select(
        "ride_id", F.lit(policy).alias("policy"),
        F.when(replace, speed).otherwise(F.col("wind_speed")).alias("wind_speed"),
        F.when(replace, direction).otherwise(F.col("wind_direction")).alias("wind_direction"),
    )


def wind_exposure(df: DataFrame) -> DataFrame:
    """Component of the wind against the direction of travel: positive is headwind, negative tailwind.

    Needs ``heading``, ``wind_speed`` (m/s) and ``wind_direction`` (degrees the wind blows from)."""
    eff = F.col("wind_speed") * F.cos(F.radians(F.col("heading") - F.col("wind_direction")))
    return df.withColumn("effective_wind", eff).withColumns({
        "effective_wind_kmh": F.lit(3.6) * F.col("effective_wind"),
        "exposure": F.when(F.col("effective_wind") > 0, "headwind")
                     .when(F.col("effective_wind") < 0, "tailwind").otherwise("none"),
    })
