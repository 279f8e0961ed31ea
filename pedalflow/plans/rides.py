"""Compositions of the operators into the per-ride tables: enriched tracks, energy ledgers and scenario series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.params import PackBook, checked_broadcast, packs_with_curves
from pedalflow.operators import energy
from pedalflow.operators.ordered import CHUNK, SPLIT, per_sequence
from pedalflow.operators.trajectory import MOTION_COLUMNS, ride_starts, trajectory
from pedalflow.operators.wind import clean_weather, fill_wind, ride_wind, wind_exposure
from pedalflow.plans import summaries
from pedalflow.session import cut_lineage

KEYS = ["ride_id"]
# What the standard ledger takes from the enriched tracks; power, torque and current follow from force and speed.
LOAD_COLUMNS = ["ride_id", "seq", CHUNK, "_first", "delta_t", "speed", "force", "elapsed_time", "distance"]

LEDGER_COLUMNS = ["ride_id", "seq", "time", "force", "velocity", "power", "torque", "motor_current",
                  "soc_lipo", "soc_nmc", "voltage_lipo", "voltage_nmc"]

ENRICHED_COLUMNS = ["ride_id", "seq", "timestamp", "lat", "lon", "ele", "delta_t", "ele_smoothed", "distance_delta",
                    "moving", "speed", "acceleration", "slope_angle", "gradient_percent", "heading", "elapsed_time",
                    "distance", "east", "north", "effective_wind", "force"]


def start_wind(tracks: DataFrame, weather: DataFrame) -> DataFrame:
    """Wind at the start of every ride (ride_wind), from the raw weather rows."""
    return ride_wind(ride_starts(tracks), clean_weather(weather))


def with_wind(traj: DataFrame, wind: DataFrame, policy: str) -> DataFrame:
    """Trajectory rows with the ride's filled wind and the wind component along each segment."""
    filled = fill_wind(wind, policy)
    return wind_exposure(per_sequence(traj, KEYS, filled, ["wind_speed", "wind_direction"]))


def enriched(tracks: DataFrame, weather: DataFrame, policy: str = "default", wind: DataFrame | None = None,
             traj: DataFrame | None = None) -> DataFrame:
    """Every clean point with trajectory, wind and standard road-load columns (internal columns kept).

    ``wind`` (ride_wind rows) and ``traj`` (the trajectory of ``tracks``) may be passed in when already computed."""
    w = wind if wind is not None else start_wind(tracks, weather)
    t = traj if traj is not None else trajectory(tracks)
    return energy.road_load(with_wind(t, w, policy))


def demand(enr: DataFrame, wheel_inch=energy.WHEEL_INCH, motor_constant=energy.MOTOR_CONSTANT) -> DataFrame:
    return energy.drive_demand(enr, wheel_inch, motor_constant)


def two_pack_ledger(dem: DataFrame, packs: DataFrame, keys: Sequence[str] = KEYS,
                    lead: str = energy.LEAD_PACK, second: str = energy.SECOND_PACK,
                    keep_first: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The ledger recurrence with a lead and a second pack over every sequence of ``dem``.

    ``packs`` is ``packs_with_curves`` output. Columns soc_lipo / voltage_lipo describe the lead pack and soc_nmc /
    voltage_nmc the second, whatever their ids. The first row of each sequence is dropped unless ``keep_first``.
    """
    d = dem.withColumns({"_lead_pack": F.lit(lead), "_second_pack": F.lit(second)})
    base_carry = ["elapsed_time", "force", "torque", "_second_pack", "distance"]
    book = PackBook.of(packs)
    solved = energy.solve_ledger(d, keys, book, carry=[*base_carry, *carry])
    out = energy.ledger_columns(solved, book, {"lipo": "_lead_pack", "nmc": "_second_pack"})
    out = out.withColumns({"time": F.col("elapsed_time"), "velocity": F.col("speed")})
    if not keep_first:
        out = out.filter(~F.col("_first"))
    return out


def standard_ledger(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame,
                    lead: str = energy.LEAD_PACK, second: str = energy.SECOND_PACK, policy: str = "default",
                    wind: DataFrame | None = None, traj: DataFrame | None = None) -> DataFrame:
    """energy_ledger: standard scenario, 27-inch wheel, 1.5 Nm/A, the given wind policy.

    The ledger reads its rows twice. Unless ``traj`` is given, what it takes of them is stored in one pass over the tracks."""
    if traj is None:
        motion = trajectory(tracks, columns=MOTION_COLUMNS, materialise=False)
        loads = cut_lineage(enriched(tracks, weather, policy, wind, motion).select(*LOAD_COLUMNS))
    else:
        loads = enriched(tracks, weather, policy, wind, traj)
    return two_pack_ledger(demand(loads), packs_with_curves(packs, curves), lead=lead, second=second)


def scenario_series(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame,
                    scenarios: DataFrame, wind: DataFrame | None = None) -> DataFrame:
    """compare_scenarios: the trajectory once per ride, then every scenario's load, demand and ledger.

    The scenario table is small and fixed; it is broadcast after a size check, so the cross join keeps the points
    where they are. The first row of every ride is kept with time 0 and the packs' starting charge. Without the mark on long
    rides only the points' geometry is stored, which is smaller than their motion."""
    w = wind if wind is not None else start_wind(tracks, weather)
    base = with_wind(trajectory(tracks.drop(SPLIT), columns=MOTION_COLUMNS, materialise=False), w, "calm")
    sc = checked_broadcast(scenarios.select("scenario_id", "total_mass", "cr"))
    crossed = base.crossJoin(sc)
    loaded = energy.road_load(crossed, F.col("total_mass"), F.col("cr"))
    dem = demand(loaded)
    led = two_pack_ledger(dem, packs_with_curves(packs, curves), keys=["ride_id", "scenario_id"], keep_first=True)
    return led.select("ride_id", "scenario_id", "seq",
                      F.when(F.col("_first"), F.lit(0.0)).otherwise(F.col("time")).alias("time"),
                      "soc_lipo", "soc_nmc")


def ride_summaries(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame) -> DataFrame:
    """ride_summary: trip, height and energy figures of every ride of ``tracks`` and its 'default' start wind.

    The start wind and what is needed of the trajectory are computed once and shared by the ledger and the summaries."""
    traj = trajectory(tracks, columns=[*MOTION_COLUMNS, "ele_smoothed", "_dh"])
    wind = start_wind(tracks, weather)
    ledger = standard_ledger(tracks, weather, packs, curves, wind=wind, traj=traj)
    return summaries.ride_summary(traj, ledger, fill_wind(wind, "default"))
