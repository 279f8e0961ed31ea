"""Properties of the energy ledger over the test rides: charge stays in [0, 1] and never rises, force is never
negative, power never exceeds the cap, and a ride's rows do not depend on the other rides in the input."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from pedalflow.jobs import Tables
from pedalflow.operators.energy import MAX_POWER
from pedalflow.plans.rides import standard_ledger
from tests.compare import assert_frames_match


def test_ledger_invariants(spark, sf0001):
    t = Tables(spark, sf0001)
    led = standard_ledger(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves, lead="lipo_small", second="nmc_small")
    w = Window.partitionBy("ride_id").orderBy("seq")
    checked = led.select(
        "soc_lipo", "soc_nmc", "force", "power",
        (F.col("soc_lipo") - F.lag("soc_lipo").over(w)).alias("d_lipo"),
        (F.col("soc_nmc") - F.lag("soc_nmc").over(w)).alias("d_nmc"))
    bad = checked.filter(
        (F.col("soc_lipo") < 0) | (F.col("soc_lipo") > 1) | (F.col("soc_nmc") < 0) | (F.col("soc_nmc") > 1)
        | (F.col("force") < 0) | (F.col("power") > MAX_POWER) | (F.col("d_lipo") > 0) | (F.col("d_nmc") > 0))
    assert bad.count() == 0
    assert checked.count() > 0


def test_ride_independent_of_other_rides(spark, odd):
    t = Tables(spark, odd)
    tracks = t.tracks()
    longest = tracks.groupBy("ride_id").count().orderBy(F.desc("count"), "ride_id").first()["ride_id"]
    cols = ["ride_id", "seq", "power", "motor_current", "soc_lipo", "soc_nmc", "voltage_lipo", "voltage_nmc"]
    fleet = standard_ledger(tracks, t.weather_hourly, t.packs, t.ocv_curves).filter(F.col("ride_id") == longest)
    alone = standard_ledger(tracks.filter(F.col("ride_id") == longest), t.weather_hourly, t.packs, t.ocv_curves)
    assert_frames_match(alone.select(*cols).toPandas(), fleet.select(*cols).toPandas(), ["ride_id", "seq"],
                        rel=1e-12, abs_tol=1e-12)
