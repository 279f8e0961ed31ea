"""The ledger solver against the row-by-row scan on made-up rides whose capped segments sit near the pole of the
power cap, where the capped current jumps with the charge and many passes are needed; rides are also cut into many
chunks so that chunk offsets must settle too."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow.functions.params import packs_with_curves
from pedalflow.jobs import Tables
from pedalflow.plans.rides import two_pack_ledger
from tests.compare import assert_frames_match
from tests.sequential import ledger, pack_params


def made_up_demand(rides=3, segments=160, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for ride in range(1, rides + 1):
        for seq in range(segments):
            capped = seq % 10 == 5
            current = rng.uniform(1150, 1630) if capped else rng.uniform(5, 60)
            power = rng.uniform(600, 2000) if capped else rng.uniform(50, 480)
            rows.append((ride, seq, float(rng.uniform(0.5, 2.0)) if seq else 0.0, power, current,
                         float(rng.uniform(1, 9)), seq == 0))
    pdf = pd.DataFrame(rows, columns=["ride_id", "seq", "delta_t", "raw_power", "raw_current", "speed", "_first"])
    pdf["elapsed_time"] = pdf.groupby("ride_id").delta_t.cumsum()
    pdf["force"] = pdf.raw_power / pdf.speed
    pdf["torque"] = pdf.raw_current * 1.5
    pdf["distance"] = pdf.elapsed_time * 5.0
    return pdf


@pytest.fixture
def small_chunks(spark):
    spark.conf.set("spark.pedalflow.chunkRows", "53")
    yield
    spark.conf.unset("spark.pedalflow.chunkRows")


@pytest.mark.parametrize("lead,second", [("lipo_small", "nmc_small"), ("lipo", "nmc")])
def test_pole_rides_match_row_by_row_scan(spark, odd, small_chunks, lead, second):
    t = Tables(spark, odd)
    pdf = made_up_demand()
    dem = spark.createDataFrame(pdf).withColumn("seq", F.col("seq").cast("long"))
    packs = packs_with_curves(t.packs, t.ocv_curves)
    got = two_pack_ledger(dem, packs, lead=lead, second=second).select(
        "ride_id", "seq", "power", "motor_current", "soc_lipo", "soc_nmc", "voltage_lipo", "voltage_nmc").toPandas()
    pk, cv = t.packs.toPandas(), t.ocv_curves.toPandas()
    want = ledger(pdf, pack_params(pk, cv, lead), pack_params(pk, cv, second)).rename(columns={
        "soc_lead": "soc_lipo", "soc_second": "soc_nmc", "voltage_lead": "voltage_lipo",
        "voltage_second": "voltage_nmc"})
    assert (got.motor_current < 0).any() or lead == "lipo_small"
    assert_frames_match(got, want, ["ride_id", "seq"], rel=1e-9, abs_tol=1e-9)
