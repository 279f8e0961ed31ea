"""Trajectory operators: time steps, smoothed height, segment length, speed, acceleration, slope, heading,
running totals and local coordinates of every point of every ride.

Row ``i`` of a ride also describes the segment from the previous point (next lower seq) to point ``i``; the first
row of a ride holds zeros. A row is *moving* when its time step and its segment length are both positive. Speed,
slope and heading are only measured on moving rows; other rows hold the latest moving value (0 before the first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_M, bearing_deg, haversine_m
from pedalflow.operators.ordered import CHUNK, SEQ, SPLIT, crossing, neighbours, per_sequence, scan
from pedalflow.session import cut_lineage

KEYS = ["ride_id"]

TRAJECTORY_COLUMNS = [
    "delta_t", "ele_smoothed", "distance_delta", "moving", "speed", "acceleration", "slope_angle",
    "gradient_percent", "heading", "elapsed_time", "distance", "east", "north",
]


def _mean_present(values: list[Column]) -> Column:
    """Mean of the non-null values; null if all are null."""
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
    return F.when(count > 0, total / count)


def _held(source: str) -> Column:
    """``source`` of the latest moving row before this one; 0 if none has moved yet."""
    return F.when(F.col("_moved").isNull(), F.lit(0.0)).otherwise(F.col(f"_moved.v.{source}"))


def point_geometry(tracks: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per-row quantities that need only the neighbouring rows: delta_t, distance_delta, moving, ele_smoothed, the
    previous row's smoothed height, and the raw speed, slope and heading of moving rows."""
    n = neighbours(tracks, keys, before={"timestamp": 1, "lat": 1, "lon": 1, "ele": 3}, after={"ele": 2})
    has_prev = F.col("seq_p1").isNotNull()
    us, us_prev = F.unix_micros("timestamp"), F.unix_micros("timestamp_p1")
    delta_t = F.coalesce((us - us_prev) / F.lit(1e6), F.lit(0.0))
    dist = F.when(has_prev, haversine_m(F.col("lat_p1"), F.col("lon_p1"), F.col("lat"), F.col("lon"))) \
        .otherwise(F.lit(0.0))
    smoothed = _mean_present([F.col("ele_p2"), F.col("ele_p1"), F.col("ele"), F.col("ele_n1"), F.col("ele_n2")])
    prev_smoothed = F.when(has_prev, _mean_present(
        [F.col("ele_p3"), F.col("ele_p2"), F.col("ele_p1"), F.col("ele"), F.col("ele_n1")]))
    g = n.withColumns({
        "delta_t": delta_t.cast("double"),
        "distance_delta": dist,
        "ele_smoothed": smoothed,
        "_ele_smoothed_prev": prev_smoothed,
        "_first": ~has_prev,
    })
    moving = F.coalesce((F.col("delta_t") > 0) & (F.col("distance_delta") > 0), F.lit(False))
    g = g.withColumn("moving", moving)
    dh = F.col("ele_smoothed") - F.col("_ele_smoothed_prev")
    ratio = dh / F.col("distance_delta")
    g = g.withColumns({
        "_dh": dh,
        "_speed_raw": F.when(F.col("moving"), F.col("distance_delta") / F.col("delta_t")),
        "_slope_raw": F.when(F.col("moving") & dh.isNotNull(),
                             F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))),
        "_heading_raw": F.when(F.col("moving"), bearing_deg(F.col("lat_p1"), F.col("lon_p1"),
                                                             F.col("lat"), F.col("lon"))),
    })
    helper = [c for c in g.columns if c.endswith(("_p1", "_p2", "_p3", "_n1", "_n2"))]
    return g.drop(*helper)


# What the motor's demand and the ledger take from the trajectory; the chunk keeps the rows where they are.
MOTION_COLUMNS = [CHUNK, "_first", "delta_t", "distance_delta", "moving", "speed", "acceleration", "slope_angle", "heading",
                  "elapsed_time", "distance"]

# What a trajectory column is computed from, beside the ride and seq: columns of the points or of their geometry.
_SOURCES = {
    "speed": {"moving", "_speed_raw"},
    "acceleration": {"moving", "_speed_raw", "delta_t"},
    "slope_angle": {"moving", "_slope_raw"},
    "gradient_percent": {"moving", "_slope_raw"},
    "heading": {"moving", "_heading_raw"},
    "elapsed_time": {"delta_t"},
    "distance": {"distance_delta"},
    CHUNK: set(),
    "east": {"lat", "lon"},
    "north": {"lat", "lon"},
}


def trajectory(tracks: DataFrame, keys: list[str] = KEYS, columns: Sequence[str] | None = None,
               materialise: bool = True) -> DataFrame:
    """Trajectory columns for every clean point.

    With ``columns``, only these are computed, in one pass if the tracks mark the rides of several chunks. Without, the result has all of them, the input columns, and the internal
    ``_dh`` (height change from the previous row's smoothed height), ``_first`` (the ride's first row) and ``_chunk``. Later
    tables read it several times (per-ride summaries, chunk lists, the ledger), so by default it is stored, which also cuts
    the lineage back to the raw feed."""
    wanted = set(TRAJECTORY_COLUMNS if columns is None else columns)
    sources = sorted(set().union(*(_SOURCES.get(c, {c}) for c in wanted)))

    def geometry(points: DataFrame) -> DataFrame:
        found = point_geometry(points, keys)
        return found if columns is None else found.select(*keys, SEQ, CHUNK, *sources)

    if columns is not None and SPLIT in tracks.columns:
        g, split = geometry(tracks), geometry(crossing(tracks))
    else:
        # The running scans read the geometry twice (the rows and their per-chunk summary); storing it once keeps the
        # neighbour windows from running twice. The checkpoint keeps the (ride, chunk) partitioning.
        g, split = cut_lineage(geometry(tracks)), None
    moving, zero = F.col("moving"), F.lit(0.0)
    sums, before, firsts = {}, {}, {}
    if "elapsed_time" in wanted:
        sums["elapsed_time"] = F.col("delta_t")
    if "distance" in wanted:
        sums["_distance_sum"] = F.coalesce(F.col("distance_delta"), zero)
    measured = {"speed": "_speed_raw", "slope_angle": "_slope_raw", "heading": "_heading_raw"}
    needed = {"speed": {"speed", "acceleration"}, "slope_angle": {"slope_angle", "gradient_percent"}, "heading": {"heading"}}
    measured = {name: raw for name, raw in measured.items() if wanted & needed[name]}
    if measured:
        before["_moved"] = (moving, F.struct(*measured.values()))
    if wanted & {"east", "north"}:
        firsts = {"_lat0": F.col("lat"), "_lon0": F.col("lon")}
    s = scan(g, keys, sums=sums, carries_before=before, firsts=firsts, split=split)
    if measured:
        s = s.withColumns({name: F.when(moving, F.col(raw)).otherwise(_held(raw)) for name, raw in measured.items()})
    derived = {
        "acceleration": lambda: F.when(moving, (F.col("speed") - _held("_speed_raw")) / F.col("delta_t")).otherwise(zero),
        "gradient_percent": lambda: F.lit(100.0) * F.tan("slope_angle"),
        "distance": lambda: F.when(F.col("distance_delta").isNotNull(), F.col("_distance_sum")),
        "east": lambda: local_metres()[0],
        "north": lambda: local_metres()[1],
    }
    s = s.withColumns({name: column() for name, column in derived.items() if name in wanted})
    if columns is not None:
        s = s.select(*keys, SEQ, *columns)
    else:
        s = s.drop(*before, *firsts, "_distance_sum", "_speed_raw", "_slope_raw", "_heading_raw", "_ele_smoothed_prev")
    return cut_lineage(s) if materialise else s


def local_metres(lat0: str = "_lat0", lon0: str = "_lon0") -> tuple[Column, Column]:
    """East and north metres of a point (lat, lon) from another one; null if a coordinate is missing."""
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col(lat0).isNotNull() & F.col(lon0).isNotNull()
    east = F.lit(EARTH_RADIUS_M) * (F.radians("lon") - F.radians(lon0)) * F.cos(F.radians(lat0))
    return F.when(placed, east), F.when(placed, F.lit(EARTH_RADIUS_M) * (F.radians("lat") - F.radians(lat0)))


def local_coordinates(tracks: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """East and north metres of every point from its ride's first point.

    The first points are joined to the others; nothing is stored."""
    east, north = local_metres("start_lat", "start_lon")
    points = per_sequence(tracks, keys, ride_starts(tracks, keys), ["start_lat", "start_lon"])
    return points.select(*keys, SEQ, east.alias("east"), north.alias("north"))


def ride_starts(tracks: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The first clean row of every ride: its seq, timestamp, lat and lon (one row per ride).

    Reduced per chunk first (no shuffle of points), then per ride over the small chunk table."""
    first = F.struct("seq", "timestamp", "lat", "lon")
    per_chunk = tracks.groupBy(*keys, CHUNK).agg(F.min_by(first, F.col("seq")).alias("_f"))
    return (per_chunk.groupBy(*keys).agg(F.min_by("_f", "_f.seq").alias("_f"))
            .select(*keys, F.col("_f.seq").alias("first_seq"), F.col("_f.timestamp").alias("start_time"),
                    F.col("_f.lat").alias("start_lat"), F.col("_f.lon").alias("start_lon")))
