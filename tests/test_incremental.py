"""Incremental tables: merging the point feed batch by batch, in any grouping and with replays, ends equal to the
batch result over all rows; a higher upload batch replaces a ride; a repeated summary merge writes nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pedalflow.jobs import Tables
from pedalflow.operators.ordered import with_chunk
from pedalflow.operators.trajectory import trajectory
from pedalflow.plans import summaries
from pedalflow.plans.merge import SummaryTarget
from pedalflow.plans.rides import ride_summaries
from pedalflow.sources.points import TRACK_COLUMNS, clean_tracks
from pedalflow.streaming.points import POINT_SCHEMA, PointTables, point_feed, trip_stats_table
from tests.compare import assert_frames_match

T0 = dt.datetime(2024, 5, 1, 8, 0, tzinfo=dt.timezone.utc)


def at(seconds, days=0):
    return T0 + dt.timedelta(seconds=seconds, days=days)


def point(ride, seq, batch, t, lat, lon, ele=100.0, received=0, bike=7):
    return (ride, seq, bike, batch, None if t is None else at(t), at(received), lat, lon, ele)


# Made-up rides: ride 1 arrives in two chunks with a retried (copied) row, then is uploaded again as batch 2 and
# later an old batch-1 row arrives days late; ride 2 is a single point; ride 3 has a null timestamp, a NaN height
# and a stop.
ARRIVALS = [
    [point(1, 0, 1, 0, 48.0, 11.0), point(1, 1, 1, 5, 48.0005, 11.0), point(1, 2, 1, 10, 48.001, 11.0),
     point(2, 0, 1, 0, 47.5, 10.5)],
    [point(1, 3, 1, 15, 48.0015, 11.0, received=60), point(1, 1, 1, 5, 48.0005, 11.0, received=61),
     point(3, 0, 1, 0, 46.0, 9.0), point(3, 1, 1, None, 46.0004, 9.0), point(3, 2, 1, 12, 46.0004, 9.0, float("nan")),
     point(3, 3, 1, 20, 46.0010, 9.0005)],
    [point(1, 0, 2, 0, 48.0, 11.0001, received=3600), point(1, 1, 2, 6, 48.0006, 11.0001, received=3600)],
    [point(1, 2, 1, 10, 48.001, 11.0, received=3600 * 24 * 3)],
]


def frame(spark, rows):
    return spark.createDataFrame(rows, POINT_SCHEMA)


def all_rows():
    return [r for batch in ARRIVALS for r in batch]


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="pedalflow-incr-")


def expected_tracks(spark):
    return clean_tracks(frame(spark, all_rows())).select(*TRACK_COLUMNS).toPandas()


def test_batches_end_equal_to_clean_tracks(spark, root):
    tables = PointTables(spark, root, {"trip_stats": trip_stats_table()}, buckets=4)
    for batch in ARRIVALS:
        tables.merge(frame(spark, batch))
    assert_frames_match(tables.read("tracks").toPandas(), expected_tracks(spark), ["ride_id", "seq"])
    stats = summaries.trip_stats(trajectory(with_chunk(clean_tracks(frame(spark, all_rows())))))
    assert_frames_match(tables.read("trip_stats").toPandas(), stats.toPandas(), ["ride_id"])
    # Ride 1 now holds only its two batch-2 rows.
    ride1 = tables.read("tracks").filter(F.col("ride_id") == 1).toPandas()
    assert sorted(ride1.seq) == [0, 1]


def test_no_points_yet(spark, root):
    tables = PointTables(spark, root, {"trip_stats": trip_stats_table()}, buckets=2)
    assert tables.read("tracks").count() == tables.read("trip_stats").count() == 0
    tables.merge(frame(spark, []))
    assert tables.read("tracks").count() == 0


def test_replayed_batch_changes_nothing(spark, root):
    tables = PointTables(spark, root, buckets=4)
    for batch in ARRIVALS:
        tables.merge(frame(spark, batch))
    before = tables.read("tracks").toPandas()
    tables.merge(frame(spark, ARRIVALS[1]))
    tables.merge(frame(spark, ARRIVALS[2]))
    assert_frames_match(tables.read("tracks").toPandas(), before, ["ride_id", "seq"])


def test_one_batch_equals_many(spark, root):
    tables = PointTables(spark, root, buckets=2)
    tables.merge(frame(spark, all_rows()))
    assert_frames_match(tables.read("tracks").toPandas(), expected_tracks(spark), ["ride_id", "seq"])


def test_stream_resumes_after_stop(spark, root):
    landing = os.path.join(root, "landing")
    tables = PointTables(spark, os.path.join(root, "tables"), {"trip_stats": trip_stats_table()}, buckets=4)
    for i, batch in enumerate(ARRIVALS[:2]):
        frame(spark, batch).coalesce(1).write.parquet(os.path.join(landing, f"{i:04d}"))
    tables.run_available(point_feed(spark, landing + "/*"))
    for i, batch in enumerate(ARRIVALS[2:], start=2):
        frame(spark, batch).coalesce(1).write.parquet(os.path.join(landing, f"{i:04d}"))
    tables.run_available(point_feed(spark, landing + "/*"))
    tables.run_available(point_feed(spark, landing + "/*"))
    assert_frames_match(tables.read("tracks").toPandas(), expected_tracks(spark), ["ride_id", "seq"])


def test_summary_merge_replaces_changed_rides_only(spark, root, odd):
    t = Tables(spark, odd)
    target = SummaryTarget(spark, root)
    first = frame(spark, ARRIVALS[0] + ARRIVALS[1])
    assert target.merge(first, t.weather_hourly, t.packs, t.ocv_curves) == 3
    assert target.merge(first, t.weather_hourly, t.packs, t.ocv_curves) == 0
    whole = frame(spark, all_rows())
    # Only ride 1 changed: its batch 2 arrived.
    assert target.merge(whole, t.weather_hourly, t.packs, t.ocv_curves) == 1
    assert target.merge(whole, t.weather_hourly, t.packs, t.ocv_curves) == 0
    expected = ride_summaries(with_chunk(clean_tracks(whole)), t.weather_hourly, t.packs, t.ocv_curves)
    assert_frames_match(target.read().toPandas(), expected.toPandas(), ["ride_id"], rel=1e-9, abs_tol=1e-9)
