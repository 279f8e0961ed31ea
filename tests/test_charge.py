"""Sag, range, day charge, own loads and weather gaps against direct pandas computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.functions.params import PackBook, packs_with_curves
from pedalflow.operators.trajectory import trajectory
from pedalflow.plans import charge
from pedalflow.plans.rides import demand, enriched, start_wind, with_wind
from pedalflow.session import cut_lineage
from tests.compare import assert_frames_match
from tests.sequential import ledger, pack_params

EXACT = {"rel": 1e-9, "abs_tol": 1e-9}


def moves(tracks, weather):
    rows = with_wind(trajectory(tracks), start_wind(tracks, weather), "default")
    return rows.select("ride_id", "seq", "timestamp", "delta_t", "distance_delta", "moving", "speed", "acceleration",
                       "slope_angle", "effective_wind").toPandas().sort_values(["ride_id", "seq"])


@pytest.fixture(scope="module")
def fleet(spark, odd):
    t = jobs.Tables(spark, odd)
    rows = moves(t.tracks(), t.weather_hourly)
    params = jobs.er.ride_parameters(t.tracks(), t.rides, t.bikes, t.packs).toPandas()
    return t, rows, params[params.reason.isna()], t.packs.toPandas(), t.ocv_curves.toPandas()


def demanded(rows, ride, mass=80.0, cr=0.004, cw=0.9, area=0.625, rho=1.225):
    """Force, power and current of one ride's rows."""
    e = rows[rows.ride_id == ride.ride_id].copy()
    air = np.maximum(0, e.speed + e.effective_wind)
    total = (0.5 * rho * cw * area * air ** 2 + mass * 9.81 * np.sin(e.slope_angle) + mass * e.acceleration
             + cr * mass * 9.81 * np.cos(e.slope_angle))
    e["force"] = np.where(e.moving & total.notna(), np.maximum(0, total), 0.0)
    e["raw_power"] = e.force * e.speed
    e["raw_current"] = e.force * ride.wheel_inch * 0.0254 / 2 / ride.motor_constant
    return e


def test_voltage_sag(spark, odd, fleet):
    t, _, _, packs, curves = fleet
    dem = demand(enriched(t.tracks(), t.weather_hourly)).select(
        "ride_id", "seq", "raw_power", "raw_current", "speed", "delta_t").toPandas()
    lead = pack_params(packs, curves, "lipo")
    led = ledger(dem, lead, dict(lead, s0=1.0, cap=1e12)).merge(dem[["ride_id", "seq", "delta_t"]])  # a pack that never empties
    used = np.maximum(led.motor_current, 0) * led.delta_t / 3600
    want = []
    for pack in packs.pack_id:
        p = pack_params(packs, curves, pack)
        soc = np.clip(p["s0"] - used.groupby(led.ride_id).cumsum() / p["cap"], 0, 1)
        volts = (np.interp(soc, p["socs"], p["ocvs"]) - led.motor_current * p["r"]).where(soc > 0)
        want.append(volts.groupby(led.ride_id).min().rename("min_voltage").reset_index().assign(pack_id=pack))
    got = jobs.voltage_sag(spark, odd).toPandas()
    assert got.seq.isna().equals(got.min_voltage.isna())
    assert_frames_match(got.drop(columns="seq"), pd.concat(want), ["ride_id", "pack_id"], **EXACT)


def test_pack_range(spark, odd, fleet):
    t, rows, params, packs, _ = fleet
    led = jobs.fleet_ledger(spark, odd).toPandas().merge(rows[["ride_id", "seq", "delta_t", "distance_delta"]])
    led = led[led.soc > 0]
    led["ah"] = np.maximum(led.motor_current, 0) * led.delta_t / 3600
    per = led.groupby(["ride_id", "pack_id"]).agg(ah=("ah", "sum"), m=("distance_delta", "sum")).reset_index()
    per = per[per.ah > 0].merge(params[["ride_id", "bike_id"]]).merge(packs)
    per["capacity"] = per.capacity_ah * per.cells_parallel
    per["one"] = per.m / 1000 * per.capacity / per.ah
    want = [dict(bike_id=b, pack_id=p, rides=len(g), range_km=g.m.sum() / 1000 * g.capacity.iloc[0] / g.ah.sum(),
                 min_range_km=g.one.min(), max_range_km=g.one.max()) for (b, p), g in per.groupby(["bike_id", "pack_id"])]
    assert_frames_match(jobs.pack_range_estimate(spark, odd).toPandas(), pd.DataFrame(want), ["bike_id", "pack_id"], **EXACT)


def test_bike_day_charge(fleet):
    t, _, params, packs, curves = fleet
    # Made up for the test: all rides start on one day, on one bike with a small or a normal pack.
    day = F.timestamp_micros(F.pmod(F.unix_micros("timestamp"), F.lit(86_400_000_000)))
    tracks = cut_lineage(t.tracks().withColumn("timestamp", day))
    own = {"bike_id": F.lit(int(params.bike_id.iloc[0])),
           "pack_id": F.when(F.col("ride_id") % 2 == 0, "lipo_small").otherwise("nmc")}
    registry = t.rides.withColumns(own)
    rows = moves(tracks, t.weather_hourly)
    params = jobs.er.ride_parameters(tracks, registry, t.bikes, t.packs).toPandas()
    params = params[params.reason.isna()]
    rides = rows.groupby("ride_id").agg(start=("timestamp", "min"), points=("seq", "size"), m=("distance_delta", "sum"))
    rides = params.merge(rides[(rides.points > 1) & rides.start.notna()].reset_index())
    want = []
    for (bike, pack, day), g in rides.groupby(["bike_id", "pack_id", rides.start.dt.date]):
        parts = []
        for ride in g.sort_values(["start", "ride_id"]).itertuples():
            e = demanded(rows, ride)
            e.loc[e.index[0], ["raw_power", "raw_current", "delta_t"]] = 0.0  # nothing is drawn before a ride's first segment
            parts.append(e)
        chain = pd.concat(parts).assign(ride=lambda d: d.ride_id, ride_id=0, seq=lambda d: range(len(d)))
        led = ledger(chain, pack_params(packs, curves, pack), None).merge(chain[["seq", "ride"]])
        empty = led[led.soc_lead == 0].ride
        want.append(dict(bike_id=bike, pack_id=pack, day=day, rides=len(g), distance_km=g.m.sum() / 1000,
                         final_soc=led.soc_lead.iloc[-1], emptied_ride_id=empty.iloc[0] if len(empty) else None))
    assert max(w["rides"] for w in want) > 1
    assert any(w["emptied_ride_id"] is not None for w in want)
    got = charge.bike_day_charge(tracks, t.weather_hourly, registry, t.bikes, t.packs, t.ocv_curves).toPandas()
    assert_frames_match(got, pd.DataFrame(want), ["bike_id", "pack_id", "day"], **EXACT)


def test_ride_registered_twice_counts_twice_in_its_day(fleet):
    t = fleet[0]
    once, twice = (charge.bike_day_charge(t.tracks(), t.weather_hourly, rides, t.bikes, t.packs, t.ocv_curves).select(
        "bike_id", "pack_id", "day", "rides", "distance_km").toPandas() for rides in (t.rides, t.rides.union(t.rides)))
    once[["rides", "distance_km"]] *= 2
    assert_frames_match(twice, once, ["bike_id", "pack_id", "day"], **EXACT)


def test_own_load_ledger(spark, odd, fleet):
    t, rows, params, packs, curves = fleet
    at = start_wind(t.tracks(), t.weather_hourly).select("ride_id", "cell_lat", "cell_lon", "hour").toPandas()
    air = t.air_hourly.toPandas().sort_values("fetched_at").drop_duplicates(["cell_lat", "cell_lon", "hour"], keep="last")
    per = (params.merge(at, how="left").merge(air, "left", ["cell_lat", "cell_lon", "hour"])
           .merge(t.ride_loads.toPandas(), "left", "ride_id").merge(t.bikes.toPandas()[["bike_id", "model"]], "left", "bike_id")
           .merge(t.bike_models.toPandas(), "left", "model"))
    per = per.fillna({"load_mass": 70, "bike_mass": 10, "cw": 0.9, "area": 0.625, "cr": 0.004})
    per["rho"] = (100 * per.surface_pressure / (287.05 * (per.temperature_2m + 273.15))).fillna(1.225)
    want = []
    for r in per.itertuples():
        e = demanded(rows, r, r.load_mass + r.bike_mass, r.cr, r.cw, r.area, r.rho)
        led = ledger(e, pack_params(packs, curves, r.pack_id), None)
        if len(led):
            want.append(led.merge(e[["ride_id", "seq", "force"]]).assign(
                pack_id=r.pack_id, total_mass=r.load_mass + r.bike_mass, rho=r.rho))
    want = pd.concat(want).rename(columns={"soc_lead": "soc", "voltage_lead": "voltage"})
    assert want.rho.nunique() > 1 and want.total_mass.nunique() > 1
    assert_frames_match(jobs.own_load_ledger(spark, odd).toPandas(), want, ["ride_id", "seq"], **EXACT)


def test_weather_gaps(spark, odd, fleet):
    columns = ["ride_id", "lat", "lon", "timestamp"]
    pts = pd.concat([f(spark, odd).select(*columns).toPandas() for f in (jobs.track_clean, jobs.track_file_ingest)]).dropna()
    pts = pts.assign(cell_lat=np.floor(pts.lat * 10 + 0.5).astype(int), cell_lon=np.floor(pts.lon * 10 + 0.5).astype(int),
                     hour=pts.timestamp.dt.floor("h"))
    place = ["cell_lat", "cell_lon", "hour"]
    want = pts.groupby(place).agg(rides=("ride_id", "nunique"), points=("ride_id", "size")).reset_index()
    known = fleet[0].weather_hourly.select(*place).distinct().toPandas()
    want = want.merge(known, "left", place, indicator=True).query("_merge == 'left_only'").drop(columns="_merge")
    assert len(want)
    assert_frames_match(jobs.weather_gaps(spark, odd).toPandas(), want, place)


def test_large_pack_catalogue_is_joined(fleet):
    t = fleet[0]
    packs = packs_with_curves(t.packs, t.ocv_curves)
    rides = t.rides.select("ride_id", F.col("pack_id").alias("pack"))
    small, large = (b.with_params(rides, "pack", "_").withColumn("ocv", b.ocv("_chem", "_s0")).select(
        "ride_id", "pack", "_s0", "_cap", "_r", "_chem", "ocv").toPandas() for b in (PackBook(packs), PackBook(packs, limit=2)))
    assert_frames_match(large, small, ["ride_id"])
