"""Energy tables without a SQL statement, each against a direct pandas computation over the same demand rows:
uncapped charge and voltage per pack, the power cap, the fleet ledger with each ride's own pack and motor, and the
scenario series. Also the accuracy promises of the approximate queries, the report's number formats and the CSV
export round trip."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.operators import energy
from pedalflow.plans.rides import demand, enriched, with_wind
from pedalflow.plans.summaries import ride_report
from pedalflow.operators.trajectory import trajectory
from pedalflow.plans.rides import start_wind
from tests.compare import assert_frames_match
from tests.sequential import ledger, pack_params


@pytest.fixture(scope="module")
def setup(spark, odd):
    t = jobs.Tables(spark, odd)
    dem = demand(enriched(t.tracks(), t.weather_hourly)).select(
        "ride_id", "seq", "raw_power", "raw_current", "speed", "delta_t").toPandas()
    return t, dem.sort_values(["ride_id", "seq"]), t.packs.toPandas(), t.ocv_curves.toPandas()


def uncapped(dem, p):
    out = dem.copy()
    first = out.groupby("ride_id").cumcount() == 0
    used = np.where(first, 0.0, np.maximum(out.raw_current, 0) * out.delta_t / 3600)
    out["a"] = pd.Series(used, index=out.index).groupby(out.ride_id).cumsum()
    out["a_before"] = out.a - used
    out["soc"] = np.clip(p["s0"] - out.a / p["cap"], 0, 1)
    out["ocv"] = np.interp(out.soc, p["socs"], p["ocvs"])
    out["voltage"] = out.ocv - out.raw_current * p["r"]
    return out


def test_state_of_charge_and_voltage(spark, odd, setup):
    t, dem, packs, curves = setup
    want = []
    for pid in packs.pack_id:
        u = uncapped(dem, pack_params(packs, curves, pid)).assign(pack_id=pid)
        want.append(u[["ride_id", "pack_id", "seq", "soc", "ocv", "voltage"]])
    want = pd.concat(want)
    got = jobs.pack_voltage(spark, odd).join(jobs.state_of_charge(spark, odd), ["ride_id", "pack_id", "seq"])
    assert_frames_match(got.toPandas(), want, ["ride_id", "pack_id", "seq"], rel=1e-9, abs_tol=1e-9)


def test_power_cap(spark, odd, setup):
    t, dem, packs, curves = setup
    p = pack_params(packs, curves, "lipo")
    u = uncapped(dem, p)
    s_prev = np.clip(p["s0"] - u.a_before / p["cap"], 0, 1)
    v = np.interp(s_prev, p["socs"], p["ocvs"]) - u.raw_current * p["r"] + 0.1
    capped = u.raw_power > 500
    cut = np.where(v == 0, u.raw_current, np.minimum(u.raw_current, 500 / np.where(v == 0, 1, v)))
    u["current"] = np.where(capped & (u.speed > 0), cut, u.raw_current)
    u["power"] = np.where(capped, 500.0, u.raw_power)
    u["capped"] = capped
    want = u[u.groupby("ride_id").cumcount() > 0][["ride_id", "seq", "power", "current", "capped"]]
    assert_frames_match(jobs.power_cap(spark, odd).toPandas(), want, ["ride_id", "seq"], rel=1e-9, abs_tol=1e-9)


def test_fleet_ledger_uses_each_rides_pack_and_motor(spark, odd):
    t = jobs.Tables(spark, odd)
    params = jobs.er.ride_parameters(t.tracks(), t.rides, t.bikes, t.packs).toPandas()
    good = params[params.reason.isna()]
    enr = enriched(t.tracks(), t.weather_hourly).select("ride_id", "seq", "force", "speed", "delta_t").toPandas()
    packs, curves = t.packs.toPandas(), t.ocv_curves.toPandas()
    want = []
    for r in good.itertuples():
        e = enr[enr.ride_id == r.ride_id].sort_values("seq").copy()
        torque = e.force * r.wheel_inch * 0.0254 / 2
        e["raw_power"] = e.force * e.speed
        e["raw_current"] = np.maximum(0, torque / r.motor_constant)
        led = ledger(e, pack_params(packs, curves, r.pack_id), None)
        want.append(led.assign(pack_id=r.pack_id).rename(columns={"soc_lead": "soc", "voltage_lead": "voltage"}))
    want = pd.concat(want)[["ride_id", "seq", "pack_id", "power", "motor_current", "soc", "voltage"]]
    got = jobs.fleet_ledger(spark, odd).toPandas()
    assert_frames_match(got, want, ["ride_id", "seq"], rel=1e-9, abs_tol=1e-9)
    quarantined = set(params[params.reason.notna()].ride_id)
    assert quarantined and not quarantined & set(got.ride_id)


def test_scenario_series(spark, odd):
    t = jobs.Tables(spark, odd)
    tracks = t.tracks()
    base = with_wind(trajectory(tracks), start_wind(tracks, t.weather_hourly), "calm")
    packs, curves = t.packs.toPandas(), t.ocv_curves.toPandas()
    lead, second = pack_params(packs, curves, "lipo"), pack_params(packs, curves, "nmc")
    got = jobs.compare_scenarios(spark, odd).toPandas()
    for sc in t.scenarios.collect():
        dem = demand(energy.road_load(base, sc["total_mass"], sc["cr"])).select(
            "ride_id", "seq", "raw_power", "raw_current", "speed", "delta_t").toPandas()
        led = ledger(dem, lead, second).rename(columns={"soc_lead": "soc_lipo", "soc_second": "soc_nmc"})
        firsts = dem.sort_values("seq").groupby("ride_id").head(1)[["ride_id", "seq"]].assign(
            soc_lipo=lead["s0"], soc_nmc=second["s0"])
        want = pd.concat([firsts, led[["ride_id", "seq", "soc_lipo", "soc_nmc"]]])
        mine = got[got.scenario_id == sc["scenario_id"]][["ride_id", "seq", "soc_lipo", "soc_nmc"]]
        assert_frames_match(mine, want, ["ride_id", "seq"], rel=1e-9, abs_tol=1e-9)


def test_speed_quantiles_within_rank_error(spark, sf001):
    traj = jobs._traj(spark, sf001)
    exact = traj.filter("moving").select("ride_id", (F.col("speed") * 3.6).alias("v")).toPandas()
    got = jobs.speed_quantiles(spark, sf001).toPandas().set_index("ride_id")
    for ride, g in exact.groupby("ride_id"):
        v = np.sort(g.v.to_numpy())
        n = len(v)
        assert got.loc[ride, "moving_rows"] == n
        for q, col in [(0.5, "p50_kmh"), (0.95, "p95_kmh")]:
            ranks = np.nonzero(np.isclose(v, got.loc[ride, col], rtol=0, atol=1e-9))[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1, (ride, q)


def test_cell_ride_count_within_five_percent(spark, sf001):
    tracks = jobs.Tables(spark, sf001).tracks().filter("lat is not null and lon is not null")
    exact = tracks.groupBy(F.floor(F.col("lat") * 10 + 0.5).alias("cell_lat"),
                           F.floor(F.col("lon") * 10 + 0.5).alias("cell_lon")).agg(
        F.countDistinct("ride_id").alias("rides"), F.count(F.lit(1)).alias("n")).toPandas()
    got = jobs.cell_ride_count_approx(spark, sf001).toPandas()
    m = exact.merge(got, on=["cell_lat", "cell_lon"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert (m.points == m.n).all()
    assert (np.abs(m.approx_rides - m.rides) <= 0.05 * m.rides).all()


def test_report_formats(spark):
    # Made-up summary figures, chosen for rounding and duration edge cases.
    row = dict(ride_id=1, point_count=8, distance_km=0.056108, duration_s=90061.9, avg_speed_kmh=15.857,
               max_speed_kmh=20.015, min_ele=599.0, max_ele=602.2, ele_range=3.2, ascent=1.2, descent=3.205,
               avg_power=96.5383, max_power=500.0, avg_current=2.792, max_current=12.3169,
               final_soc_lipo_pct=99.9698, final_soc_nmc_pct=None, wind_speed=4.5, wind_direction=240.0)
    schema = ", ".join(["ride_id long", "point_count long"] + [f"{k} double" for k in row if k not in
                                                                ("ride_id", "point_count")])
    rep = {r["metric"]: r for r in ride_report(spark.createDataFrame([row], schema)).collect()}
    assert rep["point_count"]["value_text"] == "8"
    assert rep["duration_s"]["value_text"] == "25:01:01"
    assert rep["distance_km"]["value_text"] == "0.06 km"
    assert rep["descent"]["value_text"] == "3.21 m"
    assert rep["wind_direction"]["value_text"] == "240.00°"
    assert rep["wind_speed"]["value_text"] == "4.50 m/s"
    assert "final_soc_nmc_pct" not in rep
    assert (rep["max_current"]["section"], rep["max_current"]["position"]) == ("motor", 4)


def test_ledger_export_round_trip(spark, odd):
    exported = jobs.ledger_export(spark, odd).toPandas()
    direct = jobs.energy_ledger(spark, odd).toPandas()
    assert_frames_match(exported, direct, ["ride_id", "seq"], rel=1e-12, abs_tol=1e-12)
