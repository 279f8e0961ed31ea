"""Rides cut into chunks give the same rows as whole ones; values at the edges of their range."""

import math

import pytest
from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.functions.geo import haversine_m
from pedalflow.operators.ordered import CHUNK_ROWS_KEY
from pedalflow.sources.csv_files import parse_timestamp
from tests.compare import assert_frames_match


@pytest.mark.parametrize("job,keys", [
    (jobs.elevation_profile, ["ride_id", "seq"]), (jobs.route_segments, ["ride_id", "seq"]),
    (jobs.gradient_histogram, None), (jobs.track_quality, ["ride_id"]), (jobs.trip_stats, ["ride_id"]),
    (jobs.elevation_stats, ["ride_id"]), (jobs.acceleration, ["ride_id", "seq"]), (jobs.local_coordinates, ["ride_id", "seq"]),
])
def test_chunks_change_nothing(spark, sf0001, job, keys):
    whole = job(spark, sf0001).toPandas()
    spark.conf.set(CHUNK_ROWS_KEY, "7")
    try:
        cut = job(spark, sf0001).toPandas()
    finally:
        spark.conf.unset(CHUNK_ROWS_KEY)
    assert len(cut) == len(whole) > 0
    assert_frames_match(cut, whole, keys or [whole.columns[0]], rel=1e-6, abs_tol=1e-6)


def test_distance_to_the_other_side_of_the_earth(spark):
    points = spark.createDataFrame([(float(a), float(b)) for a in range(-89, 90, 7) for b in range(-180, 1, 11)], "a double, b double")
    far = haversine_m(F.col("a"), F.col("b"), -F.col("a"), F.col("b") + 180)
    for row in points.select(far.alias("d")).collect():
        assert abs(row.d - math.pi * 6371000.0) < 1.0
    nothing = spark.range(1).select(haversine_m(F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0), F.lit(1.0)).alias("d"))
    assert nothing.first().d is None


def test_local_coordinates_need_both_coordinates(spark, odd):
    placed = jobs.Tables(spark, odd).tracks(materialise=False).select("ride_id", "seq", "lat", "lon")
    found = jobs.local_coordinates(spark, odd).join(placed, ["ride_id", "seq"])
    missing = found.filter("lat IS NULL OR lon IS NULL")
    assert missing.count() > 0
    assert missing.filter("east IS NOT NULL OR north IS NOT NULL").count() == 0


def test_long_timestamp_fractions_are_cut(spark):
    text = spark.createDataFrame([("2024-05-01T10:00:00.1234567890Z",), ("2024-05-01T10:00:00.5+02:00",)], "t string")
    assert [r[0] for r in text.select(F.unix_micros(parse_timestamp(F.col("t")))).collect()] == [
        1714557600123456, 1714550400500000]
