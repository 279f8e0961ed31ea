"""DuckDB SQL that states what the row-level and per-ride queries return, over views named like the input tables.

It is written the direct way - one window partition per ride, self-joins for held values - and serves as an
independent statement of the definitions for the tests. The energy ledger's recurrence is checked against a
row-by-row scan in the tests instead.
"""

# Clean tracks, trajectory columns, current weather and the start wind of every ride.
TRAJECTORY_CTES = """
latest AS (SELECT ride_id, max(batch_id) AS b FROM track_points GROUP BY ride_id),
clean AS (
  SELECT DISTINCT p.ride_id, p.seq, p.bike_id, p.timestamp,
    CASE WHEN isnan(p.lat) THEN NULL ELSE p.lat END AS lat,
    CASE WHEN isnan(p.lon) THEN NULL ELSE p.lon END AS lon,
    CASE WHEN isnan(p.ele) THEN NULL ELSE p.ele END AS ele
  FROM track_points p JOIN latest l ON p.ride_id = l.ride_id AND p.batch_id = l.b),
geo AS (
  SELECT *, lag(timestamp) OVER w AS ts_p, lag(lat) OVER w AS lat_p, lag(lon) OVER w AS lon_p,
    lag(seq) OVER w AS seq_p,
    avg(ele) OVER (PARTITION BY ride_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS ele_smoothed
  FROM clean WINDOW w AS (PARTITION BY ride_id ORDER BY seq)),
geo2 AS (
  SELECT *,
    coalesce((epoch_us(timestamp) - epoch_us(ts_p)) / 1e6, 0.0) AS delta_t,
    CASE WHEN seq_p IS NULL THEN 0.0 ELSE 2 * 6371000.0 * atan2(sqrt(hv), sqrt(1 - hv)) END AS distance_delta,
    ele_smoothed - lag(ele_smoothed) OVER (PARTITION BY ride_id ORDER BY seq) AS dh
  FROM (SELECT *, pow(sin((radians(lat) - radians(lat_p)) / 2), 2)
                  + cos(radians(lat_p)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(lon_p)) / 2), 2) AS hv
        FROM geo)),
mv AS (SELECT *, coalesce(delta_t > 0 AND distance_delta > 0, false) AS moving FROM geo2),
raw AS (
  SELECT *,
    CASE WHEN moving THEN distance_delta / delta_t END AS speed_raw,
    CASE WHEN moving AND dh IS NOT NULL THEN asin(greatest(-1.0, least(1.0, dh / distance_delta))) END AS slope_raw,
    CASE WHEN moving THEN (degrees(atan2(
        sin(radians(lon) - radians(lon_p)) * cos(radians(lat)),
        cos(radians(lat_p)) * sin(radians(lat)) - sin(radians(lat_p)) * cos(radians(lat)) * cos(radians(lon) - radians(lon_p))
      )) + 360) % 360 END AS heading_raw
  FROM mv),
held AS (
  SELECT *,
    max(CASE WHEN moving THEN seq END) OVER (PARTITION BY ride_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mv_seq,
    max(CASE WHEN moving THEN seq END) OVER (PARTITION BY ride_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mv_seq_prev,
    sum(delta_t) OVER (PARTITION BY ride_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS elapsed_time,
    sum(distance_delta) OVER (PARTITION BY ride_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS dist_sum,
    first_value(lat) OVER (PARTITION BY ride_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lat0,
    first_value(lon) OVER (PARTITION BY ride_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lon0
  FROM raw),
traj0 AS (
  SELECT h.*, coalesce(m.speed_raw, 0.0) AS speed,
    CASE WHEN h.mv_seq IS NULL THEN 0.0 ELSE m.slope_raw END AS slope_angle,
    coalesce(m.heading_raw, 0.0) AS heading, coalesce(mp.speed_raw, 0.0) AS prev_speed
  FROM held h
  LEFT JOIN raw m ON m.ride_id = h.ride_id AND m.seq = h.mv_seq
  LEFT JOIN raw mp ON mp.ride_id = h.ride_id AND mp.seq = h.mv_seq_prev),
traj AS (
  SELECT ride_id, seq, bike_id, timestamp, lat, lon, ele, delta_t, ele_smoothed, distance_delta, moving, speed,
    CASE WHEN moving THEN (speed - prev_speed) / delta_t ELSE 0.0 END AS acceleration,
    slope_angle, 100 * tan(slope_angle) AS gradient_percent, heading, elapsed_time,
    CASE WHEN distance_delta IS NULL THEN NULL ELSE dist_sum END AS distance,
    CASE WHEN lat IS NOT NULL THEN 6371000.0 * (radians(lon) - radians(lon0)) * cos(radians(lat0)) END AS east,
    CASE WHEN lon IS NOT NULL AND lon0 IS NOT NULL THEN 6371000.0 * (radians(lat) - radians(lat0)) END AS north,
    dh, seq_p IS NULL AS is_first
  FROM traj0),
weather_cur AS (
  SELECT cell_lat, cell_lon, hour, wind_speed_10m, wind_direction_10m, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_lat, cell_lon, hour ORDER BY fetched_at DESC) AS rn
    FROM weather_hourly) WHERE rn = 1),
starts AS (SELECT ride_id, lat, lon, timestamp FROM traj WHERE is_first),
rwind AS (
  SELECT s.ride_id, s.cell_lat, s.cell_lon, s.hour, w.wind_speed_10m / 3.6 AS wind_speed,
         w.wind_direction_10m AS wind_direction, s.timestamp AS start_time
  FROM (SELECT ride_id, timestamp, CAST(floor(lat * 10 + 0.5) AS BIGINT) AS cell_lat,
               CAST(floor(lon * 10 + 0.5) AS BIGINT) AS cell_lon,
               to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour FROM starts) s
  LEFT JOIN weather_cur w ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon AND w.hour = s.hour),
filled AS (
  SELECT ride_id, 'default' AS policy,
    CASE WHEN wind_speed IS NULL OR wind_direction IS NULL OR wind_speed = 0 THEN 4.5 ELSE wind_speed END AS wind_speed,
    CASE WHEN wind_speed IS NULL OR wind_direction IS NULL OR wind_speed = 0 THEN 240.0 ELSE wind_direction END
      AS wind_direction
  FROM rwind
  UNION ALL
  SELECT ride_id, 'calm',
    CASE WHEN wind_speed IS NULL OR wind_direction IS NULL THEN 0.0 ELSE wind_speed END,
    CASE WHEN wind_speed IS NULL OR wind_direction IS NULL THEN 0.0 ELSE wind_direction END
  FROM rwind),
exposed AS (
  SELECT t.*, f.wind_speed * cos(radians(t.heading - f.wind_direction)) AS effective_wind
  FROM traj t JOIN filled f ON f.ride_id = t.ride_id AND f.policy = 'default'),
loaded AS (
  SELECT *,
    CASE WHEN moving THEN 0.5 * 1.225 * 0.9 * 0.625 * pow(greatest(0.0, speed + effective_wind), 2) ELSE 0.0 END AS drag,
    CASE WHEN moving THEN 80.0 * 9.81 * sin(slope_angle) ELSE 0.0 END AS grade_force,
    CASE WHEN moving THEN 80.0 * acceleration ELSE 0.0 END AS inertia,
    CASE WHEN moving THEN 0.004 * 80.0 * 9.81 * cos(slope_angle) ELSE 0.0 END AS rolling
  FROM exposed),
forced AS (
  SELECT *, CASE WHEN moving AND slope_angle IS NOT NULL
                 THEN greatest(0.0, drag + grade_force + inertia + rolling) ELSE 0.0 END AS force
  FROM loaded),
demand AS (
  SELECT *, force * speed AS raw_power, force * 27 * 0.0254 / 2 AS torque,
         greatest(0.0, force * 27 * 0.0254 / 2 / 1.5) AS raw_current
  FROM forced)
"""


def _q(select: str) -> str:
    return "WITH " + TRAJECTORY_CTES + select


TRACK_CLEAN = _q("SELECT ride_id, seq, bike_id, timestamp, lat, lon, ele FROM clean")
WEATHER_CLEAN = _q("SELECT * FROM weather_cur")
TIME_DELTAS = _q("SELECT ride_id, seq, delta_t FROM traj")
SMOOTH_ELEVATION = _q("SELECT ride_id, seq, ele_smoothed FROM traj")
SEGMENT_DISTANCE = _q("SELECT ride_id, seq, distance_delta FROM traj")
RIDE_SPEED = _q("SELECT ride_id, seq, moving, speed FROM traj")
ACCELERATION = _q("SELECT ride_id, seq, acceleration FROM traj")
SLOPE = _q("SELECT ride_id, seq, slope_angle, gradient_percent FROM traj")
HEADING = _q("SELECT ride_id, seq, heading FROM traj")
RIDE_PROGRESS = _q("SELECT ride_id, seq, elapsed_time, distance FROM traj")
LOCAL_COORDINATES = _q("SELECT ride_id, seq, east, north FROM traj")
RIDE_WIND = _q("SELECT ride_id, cell_lat, cell_lon, hour, wind_speed, wind_direction FROM rwind")
FILL_WIND = _q("SELECT ride_id, policy, wind_speed, wind_direction FROM filled")
WIND_EXPOSURE = _q("""SELECT ride_id, seq, effective_wind, 3.6 * effective_wind AS effective_wind_kmh,
  CASE WHEN effective_wind > 0 THEN 'headwind' WHEN effective_wind < 0 THEN 'tailwind' ELSE 'none' END AS exposure
  FROM exposed""")
ROAD_LOAD = _q("SELECT ride_id, seq, drag, grade_force, inertia, rolling, force FROM forced")
DRIVE_DEMAND = _q("SELECT ride_id, seq, raw_power, torque, raw_current FROM demand")
ENRICHED_TRACK = _q("""SELECT ride_id, seq, timestamp, lat, lon, ele, delta_t, ele_smoothed, distance_delta, moving,
  speed, acceleration, slope_angle, gradient_percent, heading, elapsed_time, distance, east, north, effective_wind,
  force FROM forced""")
TRIP_STATS = _q("""SELECT ride_id, count(*) AS point_count, sum(distance_delta) / 1000 AS distance_km,
  sum(delta_t) AS duration_s, avg(CASE WHEN NOT is_first THEN 3.6 * speed END) AS avg_speed_kmh,
  max(CASE WHEN NOT is_first THEN 3.6 * speed END) AS max_speed_kmh FROM traj GROUP BY ride_id""")
ELEVATION_STATS = _q("""SELECT ride_id, min(ele_smoothed) AS min_ele, max(ele_smoothed) AS max_ele,
  max(ele_smoothed) - min(ele_smoothed) AS ele_range,
  coalesce(sum(CASE WHEN dh > 0 THEN dh END), 0.0) AS ascent,
  coalesce(sum(CASE WHEN dh < 0 THEN -dh END), 0.0) AS descent FROM traj GROUP BY ride_id""")
CAPPED_SEGMENTS = _q("""SELECT ride_id, count(*) FILTER (WHERE NOT is_first) AS segments,
  count(*) FILTER (WHERE NOT is_first AND raw_power > 500) AS capped,
  coalesce(sum(delta_t) FILTER (WHERE NOT is_first AND raw_power > 500), 0.0) AS capped_s,
  max(raw_power) FILTER (WHERE NOT is_first) AS max_raw_power FROM demand GROUP BY ride_id""")
HEADWIND_SHARE = _q("""SELECT ride_id, count(*) FILTER (WHERE moving) AS moving_segments,
  count(*) FILTER (WHERE moving AND effective_wind > 0) AS headwind,
  count(*) FILTER (WHERE moving AND effective_wind < 0) AS tailwind,
  CASE WHEN coalesce(sum(delta_t) FILTER (WHERE moving), 0) = 0 THEN NULL
       ELSE coalesce(sum(delta_t) FILTER (WHERE moving AND effective_wind > 0), 0)
            / sum(delta_t) FILTER (WHERE moving) END AS headwind_time_share
  FROM exposed GROUP BY ride_id""")
WIND_COVERAGE = _q("""SELECT CAST(date_trunc('month', CAST(to_timestamp(floor(epoch_us(start_time) / 86400000000) * 86400)
    AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
  count(*) AS rides, count(*) FILTER (WHERE wind_speed IS NULL OR wind_direction IS NULL) AS without_weather,
  count(*) FILTER (WHERE wind_speed = 0) AS calm FROM rwind GROUP BY 1""")
BIKE_USAGE = _q("""SELECT bike_id, count(DISTINCT ride_id) AS rides, count(*) AS points,
  coalesce(sum(distance_delta), 0) / 1000 AS distance_km, coalesce(sum(delta_t) FILTER (WHERE moving), 0.0) AS moving_s,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM traj GROUP BY bike_id""")
FLEET_DAILY = _q("""SELECT day, count(*) AS rides, sum(distance_km) AS distance_km, sum(duration_s) AS duration_s
  FROM (SELECT ride_id, CAST(to_timestamp(floor(epoch_us(min(timestamp)) / 86400000000) * 86400) AT TIME ZONE 'UTC'
               AS DATE) AS day,
          sum(distance_delta) / 1000 AS distance_km, sum(delta_t) AS duration_s FROM traj GROUP BY ride_id)
  GROUP BY day""")
CELL_HEATMAP = _q("""SELECT CAST(floor(lat * 10 + 0.5) AS BIGINT) AS cell_lat, CAST(floor(lon * 10 + 0.5) AS BIGINT) AS cell_lon,
  CAST(date_trunc('month', CAST(to_timestamp(floor(epoch_us(timestamp) / 86400000000) * 86400) AT TIME ZONE 'UTC'
       AS DATE)) AS DATE) AS month,
  count(*) AS points, count(DISTINCT ride_id) AS rides
  FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3""")
STOP_INTERVALS = _q("""SELECT ride_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS rows,
  sum(delta_t) AS duration_s FROM (
    SELECT *, sum(CASE WHEN moving OR is_first THEN 1 ELSE 0 END) OVER (PARTITION BY ride_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM traj)
  WHERE NOT moving AND NOT is_first GROUP BY ride_id, run""")
TOP_RIDES_PER_BIKE = _q("""SELECT bike_id, CAST(rank AS INTEGER) AS rank, ride_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY distance_km DESC NULLS LAST, ride_id) AS rank FROM (
    SELECT ride_id, max(bike_id) AS bike_id, sum(distance_delta) / 1000 AS distance_km FROM traj GROUP BY ride_id))
  WHERE rank <= 3""")
STEEPEST_SEGMENTS = _q("""SELECT ride_id, CAST(rank AS INTEGER) AS rank, seq, gradient_percent, distance_delta FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY gradient_percent DESC, seq) AS rank
  FROM traj WHERE moving AND gradient_percent IS NOT NULL) WHERE rank <= 5""")
SPEED_HISTOGRAM = _q("""SELECT CAST(floor(3.6 * speed) AS BIGINT) AS bin, count(*) AS segments, sum(delta_t) AS seconds
  FROM traj WHERE moving GROUP BY 1""")
ELEVATION_PROFILE_CTE = """, profile AS (
  SELECT ride_id, seq, distance / 1000 AS start_km, lead(distance) OVER w / 1000 AS end_km,
    ele_smoothed AS start_ele, lead(ele_smoothed) OVER w AS end_ele,
    CASE WHEN gradient_percent IS NULL THEN 0.0 WHEN isinf(gradient_percent) AND gradient_percent > 0 THEN 15.0
         WHEN isinf(gradient_percent) THEN -15.0 ELSE gradient_percent END AS gradient,
    lead(seq) OVER w AS next_seq
  FROM traj WINDOW w AS (PARTITION BY ride_id ORDER BY seq))
"""
ELEVATION_PROFILE = _q(ELEVATION_PROFILE_CTE + """SELECT ride_id, seq, start_km, end_km, start_ele, end_ele, gradient,
  greatest(-15.0, least(15.0, gradient)) AS display_gradient FROM profile WHERE next_seq IS NOT NULL""")
GRADIENT_HISTOGRAM = _q(ELEVATION_PROFILE_CTE + """SELECT CAST(floor(greatest(-15.0, least(15.0, gradient))) AS BIGINT) AS bin,
  count(*) AS segments, sum(end_km - start_km) AS km FROM profile WHERE next_seq IS NOT NULL GROUP BY 1""")
BIKE_MONTHLY_CLIMB = _q("""SELECT bike_id, month, count(*) AS rides, sum(ascent) AS ascent, sum(descent) AS descent FROM (
  SELECT ride_id, max(bike_id) AS bike_id,
    CAST(date_trunc('month', CAST(to_timestamp(floor(epoch_us(min(timestamp)) / 86400000000) * 86400) AT TIME ZONE 'UTC'
         AS DATE)) AS DATE) AS month,
    coalesce(sum(CASE WHEN dh > 0 THEN dh END), 0.0) AS ascent,
    coalesce(sum(CASE WHEN dh < 0 THEN -dh END), 0.0) AS descent FROM traj GROUP BY ride_id)
  GROUP BY bike_id, month""")
TRACK_QUALITY = _q("""SELECT r.ride_id, r.raw_rows, r.copies, r.batches, q.points, q.null_time, q.null_position,
  q.null_ele, q.repeated_time, q.backward_time FROM (
    SELECT ride_id, count(*) AS raw_rows, count(*) - count(DISTINCT (batch_id, seq)) AS copies,
           count(DISTINCT batch_id) AS batches FROM track_points GROUP BY ride_id) r
  JOIN (
    SELECT ride_id, count(*) AS points, count(*) FILTER (WHERE timestamp IS NULL) AS null_time,
      count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_position,
      count(*) FILTER (WHERE ele IS NULL) AS null_ele,
      count(*) FILTER (WHERE timestamp = ts_p) AS repeated_time,
      count(*) FILTER (WHERE timestamp < ts_p) AS backward_time FROM geo GROUP BY ride_id) q
  ON q.ride_id = r.ride_id""")
ARRIVAL_DELAY = _q("""SELECT p.ride_id, min(received_at) AS first_received, max(received_at) AS last_received,
  max(timestamp) AS last_point_time,
  (epoch_us(max(received_at)) - epoch_us(max(timestamp))) / 1e6 AS delay_s
  FROM track_points p JOIN latest l ON p.ride_id = l.ride_id AND p.batch_id = l.b GROUP BY p.ride_id""")

QUERIES: dict[str, str] = {
    "track_clean": TRACK_CLEAN,
    "weather_clean": WEATHER_CLEAN,
    "time_deltas": TIME_DELTAS,
    "smooth_elevation": SMOOTH_ELEVATION,
    "segment_distance": SEGMENT_DISTANCE,
    "ride_speed": RIDE_SPEED,
    "acceleration": ACCELERATION,
    "slope": SLOPE,
    "heading": HEADING,
    "ride_progress": RIDE_PROGRESS,
    "local_coordinates": LOCAL_COORDINATES,
    "enriched_track": ENRICHED_TRACK,
    "ride_wind": RIDE_WIND,
    "fill_wind": FILL_WIND,
    "wind_exposure": WIND_EXPOSURE,
    "road_load": ROAD_LOAD,
    "drive_demand": DRIVE_DEMAND,
    "trip_stats": TRIP_STATS,
    "elevation_stats": ELEVATION_STATS,
    "capped_segments": CAPPED_SEGMENTS,
    "headwind_share": HEADWIND_SHARE,
    "wind_coverage": WIND_COVERAGE,
    "bike_usage": BIKE_USAGE,
    "fleet_daily": FLEET_DAILY,
    "cell_heatmap": CELL_HEATMAP,
    "stop_intervals": STOP_INTERVALS,
    "top_rides_per_bike": TOP_RIDES_PER_BIKE,
    "steepest_segments": STEEPEST_SEGMENTS,
    "speed_histogram": SPEED_HISTOGRAM,
    "elevation_profile": ELEVATION_PROFILE,
    "gradient_histogram": GRADIENT_HISTOGRAM,
    "bike_monthly_climb": BIKE_MONTHLY_CLIMB,
    "track_quality": TRACK_QUALITY,
    "arrival_delay": ARRIVAL_DELAY,
}
