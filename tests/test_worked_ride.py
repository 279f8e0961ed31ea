"""A hand-worked eight-point ride through trajectory, wind, road load, the two-pack ledger and the summary, and edge
cases of the curve interpolation and the power cap. Expected numbers follow from the formulas by hand.

Row 1 hits the power cap, row 3 is a stop, row 5 repeats a timestamp and rows 4, 6 and 7 coast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.functions.params import PackBook, interpolate, interpolate_points, packs_with_curves
from pedalflow.operators import energy
from pedalflow.operators.trajectory import trajectory
from pedalflow.plans import summaries
from pedalflow.plans.rides import demand, two_pack_ledger, with_wind
from pedalflow.sources.points import clean_tracks

START = dt.datetime(2024, 5, 1, 10, 0, tzinfo=dt.timezone.utc)
# seq, seconds, lat, lon, ele
RIDE = [(0, 0, 47.0000, 11.0000, 600), (1, 2, 47.0001, 11.0000, 601), (2, 4, 47.0002, 11.0000, 602),
        (3, 6, 47.0002, 11.0000, 602), (4, 8, 47.0002, 11.0001, 603), (5, 8, 47.0002, 11.0002, 603),
        (6, 12, 47.0001, 11.0002, 598), (7, 14, 47.0001, 11.0001, 596)]
# seq: ele_smoothed, distance_delta, speed, acceleration, gradient_percent, heading, effective_wind, force
EXPECTED = {
    0: (601.00, 0, 0, 0, 0, 0, -2.2500, 0),
    1: (601.25, 11.1195, 5.5597, 2.7799, 2.2489, 0, -2.2500, 246.9471),
    2: (601.60, 11.1195, 5.5597, 0, 3.1492, 0, -2.2500, 31.6144),
    3: (602.20, 0, 5.5597, 0, 3.1492, 0, -2.2500, 0),
    4: (601.60, 7.5834, 3.7917, -0.8840, -7.9369, 90.0000, -3.8971, 0),
    5: (600.40, 7.5834, 3.7917, 0, -7.9369, 90.0000, -3.8971, 0),
    6: (600.00, 11.1195, 2.7799, -0.2530, -3.5996, 180.0000, 2.2500, 0),
    7: (599.00, 7.5835, 3.7917, 0.5059, -13.3028, 270.0000, 3.8971, 0),
}
COLUMNS = ["ele_smoothed", "distance_delta", "speed", "acceleration", "gradient_percent", "heading",
           "effective_wind", "force"]
# The standard pair and a tiny variant (capacity per parallel string in Ah), and their voltage curves.
PACKS = [("lipo", "lipo", 10, 3, 12.0, 0.008, 1.0), ("nmc", "nmc", 10, 3, 16.0, 0.007, 1.0),
         ("lipo_tiny", "lipo", 10, 3, 0.003, 0.008, 1.0), ("nmc_tiny", "nmc", 10, 3, 0.004, 0.007, 1.0)]
SOCS = [0.00, 0.04, 0.09, 0.13, 0.17, 0.21, 0.26, 0.30, 0.40, 0.52, 0.64, 0.76, 0.88, 1.00]
LIPO = [32.00, 35.87, 36.85, 37.56, 37.87, 38.28, 38.81, 39.05, 39.55, 40.27, 40.70, 41.16, 41.65, 42.00]
NMC = [32.00, 32.61, 33.17, 33.85, 34.24, 34.66, 35.39, 35.65, 36.65, 37.64, 38.91, 40.14, 41.08, 42.00]
# seq: power, torque, motor_current, soc_lipo, soc_nmc, voltage_lipo, voltage_nmc
LEDGER = {
    "standard": {1: (500, 84.6782, 12.3169, 0.999810, 0.999857, 41.6710, 41.7115),
                 2: (175.7678, 10.8406, 7.2270, 0.999698, 0.999774, 41.8064, 41.8296),
                 3: (0, 0, 0, 0.999698, 0.999774, 41.9991, 41.9983)},
    "tiny": {1: (500, 84.6782, 12.3169, 0.239697, 0.429773, 38.2663, 36.6082),
             2: (175.7678, 10.8406, 7.2270, 0, 0.095188, 0, 33.0896),
             3: (0, 0, 0, 0, 0.095188, 0, 33.2582)},
}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(1, seq, 9, 1, START + dt.timedelta(seconds=s), START, lat, lon, float(ele))
            for seq, s, lat, lon, ele in RIDE]
    points = spark.createDataFrame(rows, "ride_id long, seq long, bike_id long, batch_id long, timestamp timestamp, "
                                         "received_at timestamp, lat double, lon double, ele double")
    wind = spark.createDataFrame([(1, 4.5, 240.0)], "ride_id long, wind_speed double, wind_direction double")
    packs = spark.createDataFrame(PACKS, "pack_id string, chemistry string, cells_series int, cells_parallel int, "
                                         "capacity_ah double, r_cell double, initial_soc double")
    curves = spark.createDataFrame([("lipo", s, v) for s, v in zip(SOCS, LIPO)]
                                   + [("nmc", s, v) for s, v in zip(SOCS, NMC)],
                                   "chemistry string, soc double, ocv double")
    enriched = energy.road_load(with_wind(trajectory(clean_tracks(points)), wind, "default"))
    return enriched, packs_with_curves(packs, curves)


def test_trajectory_wind_and_force(tables):
    enriched, _ = tables
    got = {r["seq"]: r for r in enriched.collect()}
    for seq, values in EXPECTED.items():
        for c, want in zip(COLUMNS, values):
            assert got[seq][c] == pytest.approx(want, abs=1e-4), (seq, c)
    last = got[7]
    assert last["east"] == pytest.approx(7.5835, abs=1e-4)
    assert last["north"] == pytest.approx(11.1195, abs=1e-4)


def test_uncapped_demand_of_first_segment(tables):
    enriched, _ = tables
    row = demand(enriched).filter(F.col("seq") == 1).first()
    assert row["raw_power"] == pytest.approx(1372.9632, abs=1e-4)
    assert row["raw_current"] == pytest.approx(56.4521, abs=1e-4)


@pytest.mark.parametrize("variant,lead,second", [("standard", "lipo", "nmc"), ("tiny", "lipo_tiny", "nmc_tiny")])
def test_ledger(tables, variant, lead, second):
    enriched, packs = tables
    led = two_pack_ledger(demand(enriched), packs, lead=lead, second=second)
    got = {r["seq"]: r for r in led.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    cols = ["power", "torque", "motor_current", "soc_lipo", "soc_nmc", "voltage_lipo", "voltage_nmc"]
    for seq in range(1, 8):
        want = LEDGER[variant][min(seq, 3)]
        for c, w in zip(cols, want):
            tol = 1e-6 if c.startswith("soc") else 1e-4
            assert got[seq][c] == pytest.approx(w, abs=tol), (variant, seq, c)


def test_summary(tables):
    enriched, packs = tables
    led = two_pack_ledger(demand(enriched), packs)
    trip = summaries.trip_stats(enriched).first()
    assert trip["point_count"] == 8
    assert trip["distance_km"] * 1000 == pytest.approx(56.1088, abs=1e-4)
    assert trip["duration_s"] == pytest.approx(14.0)
    assert trip["avg_speed_kmh"] == pytest.approx(15.8576, abs=1e-4)
    assert trip["max_speed_kmh"] == pytest.approx(20.0151, abs=1e-4)
    ele = summaries.elevation_stats(enriched).first()
    assert (ele["min_ele"], ele["max_ele"]) == (pytest.approx(599.0), pytest.approx(602.2))
    assert ele["ascent"] == pytest.approx(1.2, abs=1e-9)
    assert ele["descent"] == pytest.approx(3.2, abs=1e-9)
    en = summaries.energy_stats(led).first()
    assert en["avg_power"] == pytest.approx(96.5383, abs=1e-4)
    assert en["max_power"] == pytest.approx(500.0)
    assert en["avg_current"] == pytest.approx(2.7920, abs=1e-4)
    assert en["max_current"] == pytest.approx(12.3169, abs=1e-4)


@pytest.mark.parametrize("soc,lipo,nmc", [(0.0, 32.0, 32.0), (0.02, 33.935, 32.305), (0.5, 40.15, 37.475),
                                          (1.0, 42.0, 42.0), (-0.5, 32.0, 32.0), (1.5, 42.0, 42.0)])
def test_curve_interpolation(spark, soc, lipo, nmc):
    df = spark.createDataFrame([(soc,)], "x double").select(
        interpolate_points("x", SOCS, LIPO).alias("a"), interpolate_points("x", SOCS, NMC).alias("b"),
        interpolate(F.col("x"), F.array(*map(F.lit, SOCS)), F.array(*map(F.lit, LIPO))).alias("c"))
    r = df.first()
    assert r["a"] == pytest.approx(lipo, abs=1e-9)
    assert r["b"] == pytest.approx(nmc, abs=1e-9)
    assert r["c"] == pytest.approx(lipo, abs=1e-9)


def test_pack_book_clamps_initial_charge(spark, tables):
    _, packs = tables
    odd = spark.createDataFrame([("low", "lipo", 10, 3, 12.0, 0.008, -0.1), ("high", "lipo", 10, 3, 12.0, 0.008, 1.2)],
                                "pack_id string, chemistry string, cells_series int, cells_parallel int, "
                                "capacity_ah double, r_cell double, initial_soc double")
    curves = spark.createDataFrame([("lipo", s, v) for s, v in zip(SOCS, LIPO)], "chemistry string, soc double, ocv double")
    book = PackBook(packs_with_curves(odd, curves))
    df = spark.createDataFrame([("low",), ("high",), ("none",), ("it's",)], "pack string")
    got = {r["pack"]: r["s0"] for r in df.select("pack", book.param("pack", "s0").alias("s0")).collect()}
    assert got == {"low": 0.0, "high": 1.0, "none": None, "it's": None}


@pytest.mark.parametrize("raw_power,raw_current,expected", [
    (500.0, 56.0, 56.0),             # exactly 500 W is not capped
    (1372.9632, 2000.0, -44.5104),   # beyond the pole the cap turns the current negative
])
def test_power_cap_edges(spark, raw_power, raw_current, expected):
    df = spark.createDataFrame([(raw_power, raw_current)], "p double, c double")
    r_pack = 0.008 * 10 / 3
    got = df.select(energy.capped_current(F.col("p"), F.lit(5.0), F.col("c"), F.lit(42.0), F.lit(r_pack))).first()[0]
    assert got == pytest.approx(expected, abs=1e-4)


def test_sql_literals_are_exact(spark):
    from pedalflow.functions.params import sql_double, sql_string
    values = [0.1, 1 / 3, 1e-300, -2.5e17, 5e-324, 42.0, -0.0, 0.04, 1.7976931348623157e308]
    row = spark.range(1).select(*[F.expr(sql_double(v)).alias(f"v{i}") for i, v in enumerate(values)],
                                F.expr(sql_string("it's a \\ pack")).alias("s")).first()
    for i, v in enumerate(values):
        assert row[f"v{i}"] == v and str(row[f"v{i}"]) == str(v), (v, row[f"v{i}"])
    assert row["s"] == "it's a \\ pack"
