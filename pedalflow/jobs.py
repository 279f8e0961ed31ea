"""Runnable jobs: each takes a SparkSession and the folder holding the Parquet tables, and returns its result.

The tables are: track_points, track_csv_lines, weather_hourly, air_hourly, rides, ride_loads, bikes, bike_models,
packs, ocv_curves and scenarios, one ``<name>.parquet`` each. Jobs that publish tables write them under the output root (``spark.pedalflow.output.dir``,
else a folder in the checkpoint directory) and return what they wrote; ``session.published`` finds the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import trajectory as trajectory_operators
from pedalflow.operators.ordered import per_sequence, with_chunk
from pedalflow.operators.ride_figures import elevation_figures, trip_figures
from pedalflow.operators.trajectory import point_geometry, ride_starts, trajectory
from pedalflow.operators.wind import clean_weather, fill_wind
from pedalflow.plans import charge
from pedalflow.plans import energy_reports as er
from pedalflow.plans import fleet, summaries
from pedalflow.plans.rides import (ENRICHED_COLUMNS, LEDGER_COLUMNS, demand, enriched, ride_summaries,
                                   scenario_series, standard_ledger, start_wind, with_wind)
from pedalflow.session import cut_lineage, publish, read_table
from pedalflow.sources.csv_files import rejected_files, track_file_rows
from pedalflow.sources.points import TRACK_COLUMNS, clean_tracks, latest_batch_rows, stored_tracks

KEYS = ["ride_id"]


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tracks = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def tracks(self, materialise: bool = True) -> DataFrame:
        """Clean tracks, materialised once in the checkpoint folder (unless ``materialise`` is false, for jobs that
        read them once).

        The trajectory, the ride starts and the chunk summaries all read the clean tracks; without this each of
        them would scan and shuffle the raw feed again. The checkpoint keeps the (ride_id, _chunk) partitioning and
        seq order, so the windows over it need no further exchange."""
        if not materialise:
            return self._tracks if self._tracks is not None else clean_tracks(self.track_points)
        if self._tracks is None:
            self._tracks = stored_tracks(self.track_points)
        return self._tracks


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as table ``name``, replacing earlier output, and return the table read back."""
    return spark.read.parquet(publish(df, name))


# ---------------------------------------------------------------------------------------------- sources and cleaning

def track_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tracks: each ride's highest upload batch, one row per (ride_id, seq); written as a table."""
    return write_table(spark, clean_tracks(Tables(spark, folder).track_points).select(*TRACK_COLUMNS), "tracks")


def weather_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Current weather: the latest fetch per grid cell and hour; written as a table."""
    return write_table(spark, clean_weather(Tables(spark, folder).weather_hourly), "weather")


# --------------------------------------------------------------------------------------------------- trajectory

def _traj(spark, folder):
    return trajectory(Tables(spark, folder).tracks())


def _columns(spark, folder, *columns):
    """Some trajectory columns of every clean point; only what they need is computed and stored."""
    return trajectory(Tables(spark, folder).tracks(materialise=False), columns=columns, materialise=False)


def _geometry(spark, folder):
    """What each point's neighbours give, without any running value of the ride."""
    return point_geometry(Tables(spark, folder).tracks(materialise=False))


def _moving(spark, folder):
    """The same with the speed of moving rows, for figures that leave stops out."""
    return _geometry(spark, folder).withColumn("speed", F.col("_speed_raw"))


def time_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from the previous point of the ride to each point (0 on the first row or a missing time)."""
    return _geometry(spark, folder).select("ride_id", "seq", "delta_t")


def smooth_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Centred five-point mean of the non-null heights around each point, within the ride."""
    return _geometry(spark, folder).select("ride_id", "seq", "ele_smoothed")


def segment_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle metres from the previous point to each point (0 on the first row)."""
    return _geometry(spark, folder).select("ride_id", "seq", "distance_delta")


def ride_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Moving flag and speed of each point; stops hold the last moving speed (0 before the first)."""
    return _columns(spark, folder, "moving", "speed")


def acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Change from the previous, possibly held, speed per second on moving rows; 0 elsewhere."""
    return _columns(spark, folder, "acceleration")


def slope(spark: SparkSession, folder: str) -> DataFrame:
    """Slope angle (asin of rise over run, smoothed heights) and gradient percent, held through stops."""
    return _columns(spark, folder, "slope_angle", "gradient_percent")


def heading(spark: SparkSession, folder: str) -> DataFrame:
    """Compass bearing of each moving segment (0 north, 90 east), held through stops."""
    return _columns(spark, folder, "heading")


def ride_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running elapsed seconds and metres along each ride."""
    return _columns(spark, folder, "elapsed_time", "distance")


def local_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """East and north metres of each point from the ride's first point."""
    return trajectory_operators.local_coordinates(Tables(spark, folder).tracks(materialise=False))


def enriched_track(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean point with all trajectory, wind and standard road-load columns; written as a table."""
    t = Tables(spark, folder)
    return write_table(spark, enriched(t.tracks(), t.weather_hourly).select(*ENRICHED_COLUMNS), "enriched_track")


# --------------------------------------------------------------------------------------------------------- wind

def ride_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Wind at each ride's start grid cell and UTC hour, in m/s and degrees; null without weather."""
    t = Tables(spark, folder)
    return start_wind(t.tracks(materialise=False), t.weather_hourly)


def fill_wind_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Both fallback policies applied to every ride's start wind."""
    w = ride_wind(spark, folder)
    return fill_wind(w, "default").unionByName(fill_wind(w, "calm"))


def wind_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Head- (positive) or tailwind (negative) component along each segment, default wind policy."""
    t = Tables(spark, folder)
    tw = with_wind(trajectory(t.tracks()), start_wind(t.tracks(), t.weather_hourly), "default")
    return tw.select("ride_id", "seq", "effective_wind", "effective_wind_kmh", "exposure")


# ------------------------------------------------------------------------------------------------------- energy

def road_load(spark: SparkSession, folder: str) -> DataFrame:
    """Drag, grade, inertia and rolling force of each segment and the motor's propulsive force."""
    t = Tables(spark, folder)
    return enriched(t.tracks(), t.weather_hourly).select(
        "ride_id", "seq", "drag", "grade_force", "inertia", "rolling", "force")


def drive_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Uncapped motor power, wheel torque and motor current each segment demands."""
    t = Tables(spark, folder)
    return demand(enriched(t.tracks(), t.weather_hourly)).select("ride_id", "seq", "raw_power", "torque",
                                                                   "raw_current")


def state_of_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Charge of every pack along every ride at the uncapped demanded current."""
    t = Tables(spark, folder)
    return er.uncapped_soc(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves).select(
        "ride_id", "pack_id", "seq", "soc")


def pack_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Open-circuit and terminal voltage of every pack along every ride at the uncapped current."""
    t = Tables(spark, folder)
    return er.uncapped_soc(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves).select(
        "ride_id", "pack_id", "seq", "ocv", "voltage")


def power_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Power limited to 500 W and the current cut from the lead pack's voltage, per segment."""
    t = Tables(spark, folder)
    return er.power_cap(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves)


def _ledger(spark, folder, **kw) -> DataFrame:
    t = Tables(spark, folder)
    return standard_ledger(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves, **kw)


def energy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per-segment power, current, charge and voltage of the lipo (lead) and nmc packs."""
    return _ledger(spark, folder).select(*LEDGER_COLUMNS)


def compare_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Charge series of both packs per ride under every load scenario (calm wind fallback); written as a table."""
    t = Tables(spark, folder)
    series = scenario_series(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves, t.scenarios)
    return write_table(spark, series, "scenario_series")


def scenario_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scenario study: clean tracks and weather, calm wind, trajectory once, every scenario's series."""
    t = Tables(spark, folder)
    tracks = t.tracks()  # read on from here: unlike the written table it is still partitioned by ride
    write_table(spark, tracks.select(*TRACK_COLUMNS), "tracks")
    weather = write_table(spark, clean_weather(t.weather_hourly), "weather")
    # Cleaning the weather again inside the series is a no-op on the cleaned table.
    series = scenario_series(tracks, weather, t.packs, t.ocv_curves,
                             t.scenarios)
    return write_table(spark, series, "scenario_series")


# ---------------------------------------------------------------------------------------------------- summaries

def trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Point count, km, seconds and mean and top km/h of every ride."""
    return trip_figures(Tables(spark, folder).tracks(materialise=False))


def elevation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Height range, total climb and total descent of every ride from smoothed heights."""
    return elevation_figures(Tables(spark, folder).tracks(materialise=False))


def energy_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak power and current and final charge of both packs, per ride."""
    return summaries.energy_stats(_ledger(spark, folder))


def _summary(t: Tables) -> DataFrame:
    return ride_summaries(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves)


def ride_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen figures of every ride in one row; written as a table."""
    return write_table(spark, _summary(Tables(spark, folder)), "ride_summary")


def ride_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted report lines of every ride; written as a table."""
    return write_table(spark, summaries.ride_report(_summary(Tables(spark, folder))), "ride_report")


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form speed, power, current and charge series of every ride, for charts."""
    return summaries.metric_series(_ledger(spark, folder))


def elevation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Height profile segments against km, with the start row's gradient and a display value."""
    return summaries.elevation_profile(_traj(spark, folder))


def route_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Route segments in local metres with the wind along them and the ride's bounding box."""
    t = Tables(spark, folder)
    tracks = t.tracks()
    tw = with_wind(trajectory(tracks), start_wind(tracks, t.weather_hourly), "default")
    return summaries.route_segments(tw)


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the energy ledger as headed CSV files and return the files read back with the ledger's types."""
    return export_ledger_csv(spark, _ledger(spark, folder).select(*LEDGER_COLUMNS))


def export_ledger_csv(spark: SparkSession, ledger: DataFrame, name: str = "energy_ledger_csv") -> DataFrame:
    """Publish ``ledger`` as headed CSV and return the files read back with its types."""
    path = publish(ledger.sortWithinPartitions("ride_id", "seq"), name, header="true")
    back = spark.read.csv(path, header=True)
    types = dict(ledger.dtypes)
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in ledger.columns])


def ride_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ride analysis: write clean tracks and weather, run the standard ledger, export it as CSV, write
    the summary and report tables; returns the summary."""
    t = Tables(spark, folder)
    tracks = t.tracks()
    write_table(spark, tracks.select(*TRACK_COLUMNS), "tracks")
    weather = write_table(spark, clean_weather(t.weather_hourly), "weather")
    wind = start_wind(tracks, weather)
    traj = trajectory(tracks)
    # The ledger feeds both the CSV export and the summary; materialise it once.
    ledger = cut_lineage(standard_ledger(tracks, weather, t.packs, t.ocv_curves, wind=wind, traj=traj).select(*LEDGER_COLUMNS))
    export_ledger_csv(spark, ledger)
    summary = write_table(spark, summaries.ride_summary(traj, ledger, fill_wind(wind, "default")), "ride_summary")
    write_table(spark, summaries.ride_report(summary), "ride_report")
    return summary


# ------------------------------------------------------------------------------------------------------ fleet

def fleet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of every ride with its registered pack and bike; quarantined rides are written with their reason."""
    t = Tables(spark, folder)
    ledger, quarantine = er.fleet_ledger(t.tracks(), t.weather_hourly, t.rides, t.bikes, t.packs, t.ocv_curves)
    write_table(spark, quarantine, "fleet_ledger_quarantine")
    return write_table(spark, ledger, "fleet_ledger")


def fleet_ledger_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rides of the clean tracks that the fleet ledger cannot compute, with their registered pack, bike, wheel and
    motor constant and the reason: no_ride_row, no_pack, unknown_pack or bad_motor_constant."""
    t = Tables(spark, folder)
    return er.ride_parameters(t.tracks(), t.rides, t.bikes, t.packs).filter(F.col("reason").isNotNull())


def pack_drain_by_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, mean and least final charge and emptied rides per pack type, from the fleet ledger."""
    t = Tables(spark, folder)
    ledger, _ = er.fleet_ledger(t.tracks(), t.weather_hourly, t.rides, t.bikes, t.packs, t.ocv_curves)
    return er.pack_drain_by_pack(ledger)


def pack_empty_events(spark: SparkSession, folder: str) -> DataFrame:
    """Where along each ride the small packs run empty: first empty row, time and distance."""
    t = Tables(spark, folder)
    return er.pack_empty_events(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves)


def voltage_sag(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest terminal voltage of every pack on every ride and where it occurs, to spot packs that sag too far."""
    t = Tables(spark, folder)
    return charge.voltage_sag(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves)


def pack_range_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Km a full pack lasts per bike and pack type; each ride's own estimate is written as a table."""
    t = Tables(spark, folder)
    ledger, _ = er.fleet_ledger(t.tracks(), t.weather_hourly, t.rides, t.bikes, t.packs, t.ocv_curves,
                                extra=["delta_t", "distance_delta"])
    return charge.pack_range(write_table(spark, charge.ride_ranges(ledger, t.rides, t.packs), "ride_ranges"))


def bike_day_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Charge left in every bike's pack after each day's rides without recharging, to see who must charge in between."""
    t = Tables(spark, folder)
    return charge.bike_day_charge(t.tracks(), t.weather_hourly, t.rides, t.bikes, t.packs, t.ocv_curves)


def own_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet ledger with each ride's declared load, its bike model's resistance and the air density at its start; the
    ledger and the quarantined rides are written as tables."""
    t = Tables(spark, folder)
    wind = start_wind(t.tracks(), t.weather_hourly)
    loads = charge.own_loads(wind, t.rides, t.ride_loads, t.bikes, t.bike_models, t.air_hourly)
    ledger, quarantine = er.fleet_ledger(t.tracks(), t.weather_hourly, t.rides, t.bikes, t.packs, t.ocv_curves, loads,
                                         wind, extra=["total_mass", "rho", "force"])
    write_table(spark, quarantine, "own_load_quarantine")
    return write_table(spark, ledger.select("ride_id", "seq", "pack_id", "total_mass", "rho", "force", "power",
                                            "motor_current", "soc", "voltage"), "own_load_ledger")


def scenario_final_soc(spark: SparkSession, folder: str) -> DataFrame:
    """Final charge of both packs per ride and scenario and the difference from 'standard'."""
    t = Tables(spark, folder)
    return er.scenario_final_soc(scenario_series(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves, t.scenarios))


def wind_policy_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Final lead-pack charge of each ride under both wind policies and their difference."""
    t = Tables(spark, folder)
    return er.wind_policy_gap(t.tracks(), t.weather_hourly, t.packs, t.ocv_curves)


def charge_per_km(spark: SparkSession, folder: str) -> DataFrame:
    """Amp-hours drawn per km on every ride, from the energy ledger."""
    t = Tables(spark, folder)
    tracks = t.tracks()
    traj = trajectory(tracks)
    ledger = standard_ledger(tracks, t.weather_hourly, t.packs, t.ocv_curves, traj=traj)
    return fleet.charge_per_km(ledger, summaries.trip_stats(traj))


def capped_segments(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how long each ride demanded more than 500 W."""
    t = Tables(spark, folder)
    return fleet.capped_segments(demand(enriched(t.tracks(), t.weather_hourly)))


def headwind_share(spark: SparkSession, folder: str) -> DataFrame:
    """Moving segments against and with the wind and the share of moving time against it, per ride."""
    t = Tables(spark, folder)
    tracks = t.tracks()
    return fleet.headwind_share(with_wind(trajectory(tracks), start_wind(tracks, t.weather_hourly), "default"))


def wind_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per start month lacking weather or starting in calm, to watch the wind lookup."""
    t = Tables(spark, folder)
    tracks = t.tracks()
    return fleet.wind_coverage(start_wind(tracks, t.weather_hourly), ride_starts(tracks))


def bike_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, points, km, moving seconds and first and last time of every bike."""
    return fleet.bike_usage(_moving(spark, folder))


def fleet_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, km and seconds per UTC start date."""
    return fleet.fleet_daily(_moving(spark, folder))


def cell_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Points and distinct rides per weather grid cell and UTC month."""
    return fleet.cell_heatmap(Tables(spark, folder).tracks(materialise=False))


def stop_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Stops of every ride: runs of consecutive non-moving segments with rows and seconds."""
    return fleet.stop_intervals(_traj(spark, folder)).select("ride_id", "start_seq", "end_seq", "rows", "duration_s")


def top_rides_per_bike(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's three longest rides by distance."""
    return fleet.top_rides_per_bike(_moving(spark, folder))


def steepest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The five steepest moving segments of every ride."""
    return fleet.steepest_segments(_traj(spark, folder))


def speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each ride's moving speed in km/h."""
    return fleet.speed_quantiles(_moving(spark, folder))


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells and hours that rides crossed without any fetched weather, to decide what to fetch first."""
    t = Tables(spark, folder)
    place = ["ride_id", "lat", "lon", "timestamp"]
    files, _ = track_file_rows(t.track_csv_lines)
    return fleet.weather_gaps(t.tracks(materialise=False).select(*place).unionByName(files.select(*place)), t.weather_hourly)


def cell_ride_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct rides (HyperLogLog) and exact points per weather grid cell."""
    return fleet.cell_ride_count_approx(Tables(spark, folder).tracks(materialise=False))


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Moving segments and seconds per 1 km/h speed bin, fleet-wide."""
    return fleet.speed_histogram(_moving(spark, folder))


def gradient_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Segments and km per 1 % display-gradient bin, fleet-wide."""
    return fleet.gradient_histogram(summaries.elevation_profile(_traj(spark, folder)))


def bike_monthly_climb(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, climb and descent per bike and UTC start month."""
    return fleet.bike_monthly_climb(_moving(spark, folder))


def track_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data faults per ride of the raw feed and the clean points, for monitoring."""
    t = Tables(spark, folder)
    return fleet.track_quality(t.track_points, t.tracks())


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late each ride's current points arrived after they were recorded."""
    return fleet.arrival_delay(latest_batch_rows(Tables(spark, folder).track_points))


# ------------------------------------------------------------------------------------------------ uploaded files

def track_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse uploaded ride files into track rows; writes the tracks table and the rejected files apart."""
    tracks, rejects = track_file_rows(Tables(spark, folder).track_csv_lines)
    write_table(spark, rejects, "track_file_rejects")
    return write_table(spark, tracks, "track_files")


def file_ride_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The ride analysis for uploaded ride files: sets unreadable files aside, runs the standard ledger, exports it as
    CSV, writes the summary and report tables; returns the summary. Files without a height column count as flat."""
    t = Tables(spark, folder)
    read = track_file_ingest(spark, folder)
    header = F.transform(F.split("line", "[,;]"), lambda name: F.lower(F.trim(name)))
    flat = (t.track_csv_lines.filter(F.col("line_no") == 1)
            .filter(~F.arrays_overlap(header, F.array(F.lit("ele"), F.lit("altitude"))))
            .select(F.regexp_extract("file_path", r"ride_(\d+)\.csv$", 1).cast("long").alias("ride_id"),
                    F.lit(True).alias("_flat")).distinct())
    marked = per_sequence(with_chunk(read), KEYS, flat, ["_flat"])
    tracks = cut_lineage(marked.withColumn("ele", F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col("ele"))).drop("_flat"))
    weather = clean_weather(t.weather_hourly)
    wind = start_wind(tracks, weather)
    traj = trajectory(tracks)
    ledger = cut_lineage(standard_ledger(tracks, weather, t.packs, t.ocv_curves, wind=wind, traj=traj).select(*LEDGER_COLUMNS))
    export_ledger_csv(spark, ledger, "file_energy_ledger_csv")
    summary = write_table(spark, summaries.ride_summary(traj, ledger, fill_wind(wind, "default")), "file_ride_summary")
    write_table(spark, summaries.ride_report(summary), "file_ride_report")
    return summary


def track_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded ride files that cannot be read, with the first offending line and the reason."""
    return rejected_files(Tables(spark, folder).track_csv_lines)
