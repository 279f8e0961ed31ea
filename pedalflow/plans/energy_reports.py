"""Energy tables beyond the standard ledger: the fleet's own packs and bikes, empty-pack events, scenario and wind
policy comparisons, and the uncapped charge, voltage and cap tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.params import PackBook, checked_broadcast, packs_with_curves
from pedalflow.operators import energy
from pedalflow.operators.ordered import CHUNK, SEQ, SPLIT, per_sequence
from pedalflow.operators.trajectory import MOTION_COLUMNS, ride_starts, trajectory
from pedalflow.operators.wind import fill_wind, wind_exposure
from pedalflow.plans.rides import demand, enriched, standard_ledger, start_wind, two_pack_ledger, with_wind
from pedalflow.session import cut_lineage

KEYS = ["ride_id"]


def uncapped_soc(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame) -> DataFrame:
    """Every clean point under every pack at the uncapped current: soc, ocv and terminal voltage."""
    dem = energy.uncapped_charge(demand(enriched(tracks, weather)), KEYS)
    pk = packs_with_curves(packs, curves)
    book = PackBook(pk)
    out = dem.crossJoin(checked_broadcast(pk.select("pack_id", "chemistry", "s0", "capacity", "r_pack")))
    out = out.withColumn("soc", energy.pack_state(F.col("_a"), F.col("s0"), F.col("capacity")))
    out = out.withColumn("ocv", book.ocv("chemistry", "soc"))
    return out.withColumn("voltage", F.col("ocv") - F.col("raw_current") * F.col("r_pack"))


def power_cap(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame,
              lead: str = energy.LEAD_PACK) -> DataFrame:
    """The 500 W cap with the lead pack's voltage at its uncapped charge before each segment."""
    dem = energy.uncapped_charge(demand(enriched(tracks, weather)), KEYS)
    book = PackBook(packs_with_curves(packs, curves).filter(F.col("pack_id") == lead))
    dem = book.with_params(dem.withColumn("_pack", F.lit(lead)), "_pack", "_")
    dem = dem.withColumn("_s_prev", energy.pack_state(F.col("_a_before"), F.col("_s0"), F.col("_cap")))
    current = energy.capped_current(F.col("raw_power"), F.col("speed"), F.col("raw_current"),
                                    book.ocv("_chem", "_s_prev"), F.col("_r"))
    return dem.filter(~F.col("_first")).select(
        "ride_id", "seq",
        F.when(F.col("raw_power") > energy.MAX_POWER, F.lit(energy.MAX_POWER)).otherwise(F.col("raw_power"))
        .alias("power"),
        current.alias("current"), (F.col("raw_power") > energy.MAX_POWER).alias("capped"))


def ride_parameters(tracks: DataFrame, rides: DataFrame, bikes: DataFrame, packs: DataFrame) -> DataFrame:
    """Per ride of the clean tracks: registered pack, wheel and motor constant, and a quarantine reason if the
    ledger cannot be computed (no registry row, no or unknown pack, missing or non-positive motor constant)."""
    ids = ride_starts(tracks).select("ride_id")
    reg = rides.select("ride_id", "pack_id", F.col("bike_id").alias("reg_bike_id"), F.lit(True).alias("_registered"))
    known = packs.select("pack_id", F.lit(True).alias("_known_pack"))
    p = (ids.join(reg, "ride_id", "left")
         .join(bikes.select(F.col("bike_id").alias("reg_bike_id"), "wheel_inch", "motor_constant"), "reg_bike_id",
               "left")
         .join(checked_broadcast(known), "pack_id", "left"))
    reason = (F.when(F.col("_registered").isNull(), F.lit("no_ride_row"))
              .when(F.col("pack_id").isNull(), F.lit("no_pack"))
              .when(F.col("_known_pack").isNull(), F.lit("unknown_pack"))
              .when(F.col("motor_constant").isNull() | (F.col("motor_constant") <= 0), F.lit("bad_motor_constant")))
    return p.select("ride_id", "pack_id", F.col("reg_bike_id").alias("bike_id"), "wheel_inch", "motor_constant",
                    reason.alias("reason"))


def fleet_demand(tracks: DataFrame, weather: DataFrame, params: DataFrame, loads: DataFrame | None = None,
                 wind: DataFrame | None = None, traj: DataFrame | None = None) -> DataFrame:
    """Power and current that each segment demands of the ride's own pack (``_lead_pack``), wheel and motor.

    ``params`` is ``ride_parameters`` output; quarantined rides are left out. ``loads`` has one row per ride with values
    for the parameters of ``energy.road_load``; without it the standard load applies. ``wind`` and ``traj`` may be passed
    in when already computed."""
    own = params.filter(F.col("reason").isNull()).select(
        "ride_id", F.col("pack_id").alias("_lead_pack"), F.col("wheel_inch").alias("_wheel"),
        F.col("motor_constant").alias("_k"))
    load = {}
    if loads is not None:
        own = own.join(loads, "ride_id")
        load = {c: F.col(c) for c in loads.columns if c != "ride_id"}
    rows = with_wind(traj if traj is not None else trajectory(tracks, columns=MOTION_COLUMNS, materialise=False),
                     wind if wind is not None else start_wind(tracks, weather), "default")
    rows = (per_sequence(rows, KEYS, own, [c for c in own.columns if c != "ride_id"])
            .filter(F.col("_lead_pack").isNotNull()))
    return energy.drive_demand(energy.road_load(rows, **load), F.col("_wheel"), F.col("_k"))


def fleet_ledger(tracks: DataFrame, weather: DataFrame, rides: DataFrame, bikes: DataFrame, packs: DataFrame,
                 curves: DataFrame, loads: DataFrame | None = None, wind: DataFrame | None = None,
                 extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The ledger of every ride with its own pack (lead and only pack), wheel and motor constant, and its own load
    if ``loads`` is given; ``extra`` names demand columns to add.

    Returns (ledger, quarantine); quarantined rides have no ledger rows."""
    params = ride_parameters(tracks, rides, bikes, packs)
    book = PackBook(packs_with_curves(packs, curves))
    columns = dict.fromkeys([*KEYS, SEQ, CHUNK, *energy.DEMAND_COLUMNS, *extra])
    rows = cut_lineage(fleet_demand(tracks, weather, params, loads, wind).select(*columns))  # the ledger reads them twice
    solved = energy.solve_ledger(rows, KEYS, book, carry=extra)
    out = energy.ledger_columns(solved, book, {"own": "_lead_pack"})
    ledger = out.filter(~F.col("_first")).select(
        "ride_id", "seq", F.col("_lead_pack").alias("pack_id"), "power", "motor_current",
        F.col("soc_own").alias("soc"), F.col("voltage_own").alias("voltage"), *extra)
    return ledger, params.filter(F.col("reason").isNotNull())


def pack_drain_by_pack(ledger: DataFrame) -> DataFrame:
    """Per pack type: rides, mean and least final charge (percent) and rides that ended empty."""
    finals = ledger.groupBy("ride_id", "pack_id").agg(F.max_by("soc", "seq").alias("final"))
    return finals.groupBy("pack_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(F.col("final") * 100).alias("avg_final_soc_pct"),
        F.min(F.col("final") * 100).alias("min_final_soc_pct"), F.count_if(F.col("final") == 0).alias("emptied"))


def pack_empty_events(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame,
                      lead: str = "lipo_small", second: str = "nmc_small") -> DataFrame:
    """First ledger row on which each of two small packs is empty, with elapsed time and distance there."""
    led = standard_ledger(tracks, weather, packs, curves, lead=lead, second=second)
    point = F.struct("seq", "time", "distance")
    ev = led.groupBy("ride_id").agg(
        F.min_by(point, F.when(F.col("soc_lipo") == 0, F.col("seq"))).alias(lead),
        F.min_by(point, F.when(F.col("soc_nmc") == 0, F.col("seq"))).alias(second))
    long = ev.unpivot(["ride_id"], [lead, second], "pack_id", "e").filter(F.col("e").isNotNull())
    return long.select("ride_id", "pack_id", F.col("e.seq").alias("seq"), F.col("e.time").alias("elapsed_time"),
                       F.col("e.distance").alias("distance"))


def scenario_final_soc(series: DataFrame, baseline: str = "standard") -> DataFrame:
    """Final charge of both packs per ride and scenario and the difference from the baseline scenario."""
    finals = series.groupBy("ride_id", "scenario_id").agg(
        F.max_by(F.struct("soc_lipo", "soc_nmc"), "seq").alias("_f")).select(
        "ride_id", "scenario_id", F.col("_f.soc_lipo").alias("final_soc_lipo"),
        F.col("_f.soc_nmc").alias("final_soc_nmc"))
    # Taken from the ride's other rows: a join would run the whole series a second time.
    ride = Window.partitionBy("ride_id")
    ref = {c: F.max(F.when(F.col("scenario_id") == baseline, F.col(c))).over(ride) for c in ("final_soc_lipo", "final_soc_nmc")}
    return finals.select(
        "ride_id", "scenario_id", "final_soc_lipo", "final_soc_nmc",
        (F.col("final_soc_lipo") - ref["final_soc_lipo"]).alias("lipo_vs_standard"),
        (F.col("final_soc_nmc") - ref["final_soc_nmc"]).alias("nmc_vs_standard"))


def wind_policy_gap(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame) -> DataFrame:
    """Final lead-pack charge of every ride under the 'default' and the 'calm' wind policy, in one ledger run
    keyed by (ride_id, policy)."""
    wind = start_wind(tracks, weather)
    both = fill_wind(wind, "default").unionByName(fill_wind(wind, "calm"))
    motion = trajectory(tracks.drop(SPLIT), columns=MOTION_COLUMNS, materialise=False)
    traj = motion.withColumn("policy", F.explode(F.array(F.lit("default"), F.lit("calm"))))
    keys = ["ride_id", "policy"]
    t = wind_exposure(per_sequence(traj, keys, both, ["wind_speed", "wind_direction"]))
    dem = demand(energy.road_load(t))
    led = two_pack_ledger(dem, packs_with_curves(packs, curves), keys=keys)
    finals = led.groupBy("ride_id").agg(
        F.max_by(F.when(F.col("policy") == "default", F.col("soc_lipo")),
                 F.when(F.col("policy") == "default", F.col("seq"))).alias("final_soc_default"),
        F.max_by(F.when(F.col("policy") == "calm", F.col("soc_lipo")),
                 F.when(F.col("policy") == "calm", F.col("seq"))).alias("final_soc_calm"))
    same = both.groupBy("ride_id").agg(
        (F.count_distinct("wind_speed", "wind_direction") == 1).alias("same_wind"))
    return finals.join(same, "ride_id", "left").select(
        "ride_id", "final_soc_default", "final_soc_calm",
        (F.col("final_soc_default") - F.col("final_soc_calm")).alias("gap"), "same_wind")


__all__ = ["uncapped_soc", "power_cap", "ride_parameters", "fleet_demand", "fleet_ledger", "pack_drain_by_pack",
           "pack_empty_events", "scenario_final_soc", "wind_policy_gap"]
