"""The Spark energy ledger against a row-by-row scan of the same recurrence, on normal and small packs, with the
default chunk size and with tiny chunks that split every ride."""

import pytest
from pedalflow import jobs
from pedalflow.plans.rides import demand, enriched, standard_ledger
from tests.compare import assert_frames_match
from tests.sequential import ledger, pack_params


@pytest.fixture
def tiny_chunks(spark):
    spark.conf.set("spark.pedalflow.chunkRows", "7")
    yield
    spark.conf.unset("spark.pedalflow.chunkRows")


def check(spark, folder, lead, second):
    t = jobs.Tables(spark, folder)
    dem = demand(enriched(t.tracks(), t.weather_hourly)).select(
        "ride_id", "seq", "raw_power", "raw_current", "speed", "delta_t").toPandas()
    packs, curves = t.packs.toPandas(), t.ocv_curves.toPandas()
    expected = ledger(dem, pack_params(packs, curves, lead), pack_params(packs, curves, second))
    expected = expected.rename(columns={"soc_lead": "soc_lipo", "soc_second": "soc_nmc",
                                        "voltage_lead": "voltage_lipo", "voltage_second": "voltage_nmc"})
    actual = standard_ledger(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves, lead=lead, second=second) \
        .select(*expected.columns).toPandas()
    assert_frames_match(actual, expected, ["ride_id", "seq"], rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("lead,second", [("lipo", "nmc"), ("lipo_small", "nmc_small"), ("lipo_tiny", "nmc_tiny")])
def test_ledger_matches_row_by_row_scan(spark, sf001, lead, second):
    check(spark, sf001, lead, second)


def test_ledger_on_odd_rows(spark, odd):
    check(spark, odd, "lipo_small", "nmc_small")


def test_ledger_with_rides_split_into_chunks(spark, sf0001, tiny_chunks):
    check(spark, sf0001, "lipo_small", "nmc_small")


def test_trajectory_does_not_depend_on_chunk_size(spark, odd):
    cols = ["ride_id", "seq", "delta_t", "ele_smoothed", "distance_delta", "moving", "speed", "acceleration",
            "slope_angle", "heading", "elapsed_time", "distance", "east", "north"]
    whole = jobs.enriched_track(spark, odd).select(*cols).toPandas()
    spark.conf.set("spark.pedalflow.chunkRows", "5")
    try:
        split = jobs.enriched_track(spark, odd).select(*cols).toPandas()
    finally:
        spark.conf.unset("spark.pedalflow.chunkRows")
    assert_frames_match(split, whole, ["ride_id", "seq"], rel=1e-9, abs_tol=1e-9)
