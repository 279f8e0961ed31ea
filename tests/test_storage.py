"""Jobs store no more than they need; measured in the checkpoint folder."""

import os

import pytest
from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.operators.ordered import CHUNK, SPLIT, crossing, scan
from pedalflow.session import checkpoint_dir, cut_lineage
from pedalflow.sources.points import stored_tracks
from pedalflow.streaming.points import POINT_SCHEMA, PointTables


def stored_bytes(spark, job, folder):
    root = checkpoint_dir(spark).removeprefix("file:")

    def size():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    before = size()
    job(spark, folder).write.format("noop").mode("overwrite").save()
    return size() - before


@pytest.mark.parametrize("job", [
    jobs.local_coordinates, jobs.trip_stats, jobs.elevation_stats, jobs.time_deltas, jobs.bike_usage, jobs.fleet_daily,
    jobs.speed_histogram, jobs.speed_quantiles, jobs.bike_monthly_climb, jobs.top_rides_per_bike])
def test_nothing_is_stored(spark, sf0001, job):
    assert stored_bytes(spark, job, sf0001) == 0


def test_only_the_needed_columns_are_stored(spark, sf001):
    whole = stored_bytes(spark, jobs.elevation_profile, sf001)
    for job in (jobs.ride_speed, jobs.heading, jobs.slope, jobs.acceleration, jobs.ride_progress):
        assert 0 < stored_bytes(spark, job, sf001) < whole / 4


def test_ledgers_store_less_than_a_trajectory(spark, sf001):
    whole = stored_bytes(spark, jobs.elevation_profile, sf001)
    assert 0 < stored_bytes(spark, jobs.energy_ledger, sf001) < whole
    # Five scenarios, each with its own capped rows.
    assert 0 < stored_bytes(spark, jobs.scenario_final_soc, sf001) < 1.5 * whole
    # The clean tracks, and what the ledger takes of every row of a day.
    assert 0 < stored_bytes(spark, jobs.bike_day_charge, sf001) < whole


def test_only_rides_of_several_chunks_are_summarised(spark):
    points = spark.range(200_000).selectExpr(
        "IF(id < 100000, 1, id) ride_id", "IF(id < 100000, id, 0L) seq", "1L bike_id", "1L batch_id",
        "timestamp_seconds(id) timestamp", "timestamp_seconds(id) received_at", "48D lat", "11D lon", "100D ele")
    tracks = stored_tracks(points)
    assert [r.ride_id for r in crossing(tracks).select("ride_id").distinct().collect()] == [1]
    counted = scan(tracks, ["ride_id"], sums={"n": F.lit(1.0)}, firsts={"from": F.col("timestamp")})
    assert counted.filter("n <> seq + 1").count() == 0
    assert counted.filter("ride_id = 1 AND unix_seconds(from) <> 0").count() == 0
    assert counted.filter("ride_id <> 1 AND from <> timestamp").count() == 0
    assert tracks.filter(F.col(CHUNK) > 0).count() == 100_000 - 65_536 and SPLIT in tracks.columns


def test_stored_steps_are_compiled(spark):
    """HotSpot interprets methods above 8,000 bytes; the step must ask Spark to split them, and restore the setting."""
    key = "spark.sql.codegen.hugeMethodLimit"
    before, seen = spark.conf.get(key), []

    class Watched:
        sparkSession = spark

        def checkpoint(self, eager):
            seen.append(spark.conf.get(key))

    cut_lineage(Watched())
    assert seen == ["8000"] and spark.conf.get(key) == before


def test_a_batch_of_short_rides_adds_one_file_per_bucket(spark, tmp_path):
    tables = PointTables(spark, str(tmp_path), buckets=3)
    points = spark.range(3000).selectExpr(
        "id % 100 ride_id", "id seq", "1L bike_id", "1L batch_id", "timestamp_seconds(id) timestamp",
        "timestamp_seconds(id) received_at", "48D lat", "11D lon", "100D ele")
    tables.merge(points.select(*[c.split()[0] for c in POINT_SCHEMA.split(", ")]))
    assert len(list(tmp_path.glob("points/bucket=*/*.parquet"))) == 3
    assert tables.read("tracks").count() == 3000
