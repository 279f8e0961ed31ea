"""Every query that has a DuckDB statement returns the same rows as DuckDB over the same tables."""

import pytest

from pedalflow import jobs
from pedalflow.duckdb_sql import QUERIES
from tests.compare import assert_frames_match, duckdb_result

KEYS = {
    "track_clean": ["ride_id", "seq"], "weather_clean": ["cell_lat", "cell_lon", "hour"],
    "ride_wind": ["ride_id"], "fill_wind": ["ride_id", "policy"], "trip_stats": ["ride_id"],
    "elevation_stats": ["ride_id"], "capped_segments": ["ride_id"], "headwind_share": ["ride_id"],
    "wind_coverage": ["month"], "bike_usage": ["bike_id"], "fleet_daily": ["day"],
    "cell_heatmap": ["cell_lat", "cell_lon", "month"], "stop_intervals": ["ride_id", "start_seq"],
    "top_rides_per_bike": ["bike_id", "rank"], "steepest_segments": ["ride_id", "rank"], "speed_histogram": ["bin"],
    "gradient_histogram": ["bin"], "bike_monthly_climb": ["bike_id", "month"], "track_quality": ["ride_id"],
    "arrival_delay": ["ride_id"],
}
JOB = {"fill_wind": jobs.fill_wind_policies}
BIG = {"gradient_percent": 1e15}


def run(spark, name, folder):
    job = JOB.get(name) or getattr(jobs, name)
    return job(spark, folder).toPandas()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_duckdb(spark, request, name, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_result(folder, QUERIES[name])
    actual = run(spark, name, folder)
    assert_frames_match(actual, expected, KEYS.get(name, ["ride_id", "seq"]), big=BIG)
