"""Charge questions of a running fleet: how far packs sag, how far they reach, whether they last a day of rides, and
what each ride's own load and air change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import utc_date
from pedalflow.functions.params import PackBook, checked_broadcast, packs_with_curves
from pedalflow.operators import energy
from pedalflow.operators.ordered import CHUNK, SEQ, per_sequence, with_chunk
from pedalflow.operators.trajectory import MOTION_COLUMNS, trajectory
from pedalflow.plans.energy_reports import fleet_demand, ride_parameters
from pedalflow.plans.rides import KEYS, standard_ledger
from pedalflow.plans.summaries import trip_stats
from pedalflow.session import cut_lineage

# Load of a ride without a declared load, and resistance of a bike model that has not been measured.
LOAD_MASS, BIKE_MASS = 70.0, 10.0
# Specific gas constant of dry air, J/(kg K), and 0 degrees Celsius in kelvin.
DRY_AIR, FREEZING = 287.05, 273.15


def voltage_sag(tracks: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame) -> DataFrame:
    """Lowest terminal voltage of every pack on every ride under the standard ledger's capped current, and its row.

    Rows after which the pack is empty don't count; a pack without any other row has nulls."""
    table = packs_with_curves(packs, curves)
    rows = (standard_ledger(tracks, weather, packs, curves).select("ride_id", "seq", "_a", "_c")
            .crossJoin(checked_broadcast(table.select("pack_id", "chemistry", "s0", "capacity", "r_pack"))))
    rows = rows.withColumn("soc", energy.pack_state(F.col("_a"), F.col("s0"), F.col("capacity")))
    rows = rows.withColumn("voltage", PackBook(table).ocv("chemistry", "soc") - F.col("_c") * F.col("r_pack"))
    lowest = F.min(F.when((F.col("soc") > 0) & F.col("voltage").isNotNull(), F.struct("voltage", "seq")))
    return (rows.groupBy("ride_id", "pack_id").agg(lowest.alias("low"))
            .select("ride_id", "pack_id", F.col("low.voltage").alias("min_voltage"), F.col("low.seq").alias("seq")))


def ride_ranges(ledger: DataFrame, rides: DataFrame, packs: DataFrame) -> DataFrame:
    """Per ride that drew charge: km a full pack would last at the ride's consumption.

    ``ledger`` is the fleet ledger with ``delta_t`` and ``distance_delta``."""
    drawn = F.greatest(F.lit(0.0), F.col("motor_current")) * F.col("delta_t") / 3600
    used = ledger.filter("soc > 0").groupBy("ride_id", "pack_id").agg(
        F.sum(drawn).alias("ah"), (F.coalesce(F.sum("distance_delta"), F.lit(0.0)) / 1000).alias("km")).filter("ah > 0")
    full = packs.select("pack_id", (F.col("capacity_ah") * F.col("cells_parallel")).alias("capacity"))
    return (used.join(rides.select("ride_id", "bike_id"), "ride_id").join(checked_broadcast(full), "pack_id")
            .select("ride_id", "bike_id", "pack_id", "km", "ah", "capacity",
                    (F.col("km") * F.col("capacity") / F.col("ah")).alias("range_km")))


def pack_range(ranges: DataFrame) -> DataFrame:
    """Range of a full pack per bike and pack type from ``ride_ranges``; long rides weigh more."""
    return ranges.groupBy("bike_id", "pack_id").agg(
        F.count(F.lit(1)).alias("rides"), (F.sum("km") * F.max("capacity") / F.sum("ah")).alias("range_km"),
        F.min("range_km").alias("min_range_km"), F.max("range_km").alias("max_range_km"))


def bike_day_charge(tracks: DataFrame, weather: DataFrame, rides: DataFrame, bikes: DataFrame, packs: DataFrame,
                    curves: DataFrame) -> DataFrame:
    """Charge of every bike's pack after a day's rides without recharging, and the ride on which it ran empty.

    The rides of a day are laid end to end, so that the ledger runs over the whole day as one sequence."""
    traj = trajectory(tracks, columns=MOTION_COLUMNS, materialise=False)
    params = ride_parameters(tracks, rides, bikes, packs)
    times = (tracks.groupBy("ride_id").agg(F.min("timestamp").alias("start"), F.max("seq").alias("last"),
                                           F.count(F.lit(1)).alias("points"))
             .filter("start IS NOT NULL AND points > 1"))
    order = Window.partitionBy("bike_id", "pack_id", "day").orderBy("start", "ride_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (params.filter(F.col("reason").isNull()).join(times, "ride_id").withColumn("day", utc_date(F.col("start")))
              .select("ride_id", "bike_id", "pack_id", "day", F.first("ride_id").over(order).alias("_day"),
                      F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)).alias("_before")))
    placed = cut_lineage(placed)  # a row per ride, for the ledger's rows and for the totals of the day
    rows = fleet_demand(tracks, weather, params, traj=per_sequence(traj, KEYS, placed, ["_day", "_before"]))
    rows = rows.filter(F.col("_day").isNotNull()).withColumn("seq", F.col("seq") + F.col("_before")).drop(CHUNK)
    # The ledger reads its rows twice. They are stored by day, so that neither reading sends them to other tasks again.
    rows = with_chunk(rows).select("_day", "ride_id", SEQ, CHUNK, *energy.DEMAND_COLUMNS)
    rows = cut_lineage(rows.repartition("_day", CHUNK).sortWithinPartitions("_day", CHUNK, SEQ))
    book = PackBook(packs_with_curves(packs, curves))
    solved = energy.solve_ledger(rows, ["_day"], book, carry=["ride_id"])
    ends = energy.ledger_columns(solved, book, {"own": "_lead_pack"}).filter(~F.col("_first")).groupBy("_day").agg(
        F.max_by("soc_own", "seq").alias("final_soc"),
        F.min_by("ride_id", F.when(F.col("soc_own") == 0, F.col("seq"))).alias("emptied_ride_id"))
    days = placed.join(trip_stats(traj).select("ride_id", "distance_km"), "ride_id").groupBy(
        "_day", "bike_id", "pack_id", "day").agg(F.count(F.lit(1)).alias("rides"), F.sum("distance_km").alias("distance_km"))
    return days.join(ends, "_day").select("bike_id", "pack_id", "day", "rides", "distance_km", "final_soc",
                                          "emptied_ride_id")


def _number(value: Column, default: float) -> Column:
    """``value``, or ``default`` where it is null or NaN."""
    return F.coalesce(F.nanvl(value.cast("double"), F.lit(None).cast("double")), F.lit(default))


def own_loads(wind: DataFrame, rides: DataFrame, loads: DataFrame, bikes: DataFrame, models: DataFrame,
              air: DataFrame) -> DataFrame:
    """Per ride of ``wind`` (ride_wind rows) the values that road load takes: total mass and rolling resistance, drag
    coefficient and frontal area of the bike's model, and the air density at the ride's start."""
    place = ["cell_lat", "cell_lon", "hour"]
    current = air.groupBy(*place).agg(F.max_by(F.struct("temperature_2m", "surface_pressure"), "fetched_at").alias("air"))
    density = F.try_divide(100 * F.col("air.surface_pressure"), DRY_AIR * (F.col("air.temperature_2m") + FREEZING))
    density = _number(density, energy.RHO)
    measured = checked_broadcast(models.select("model", "bike_mass", "cw", "area", "cr"))
    return (wind.select("ride_id", *place).join(current, place, "left")
            .join(rides.select("ride_id", "bike_id"), "ride_id", "left")
            .join(loads.select("ride_id", "load_mass"), "ride_id", "left")
            .join(bikes.select("bike_id", "model"), "bike_id", "left").join(measured, "model", "left")
            .select("ride_id",
                    (_number(F.col("load_mass"), LOAD_MASS) + _number(F.col("bike_mass"), BIKE_MASS)).alias("total_mass"),
                    _number(F.col("cr"), energy.STANDARD_CR).alias("cr"), _number(F.col("cw"), energy.CW).alias("cw"),
                    _number(F.col("area"), energy.AREA).alias("area"),
                    F.when(density > 0, density).otherwise(energy.RHO).alias("rho")))
