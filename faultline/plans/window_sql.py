"""Reference SQL (DuckDB) for the window jobs, used to test them.

Each statement reads the stored tables registered as views under their own
names and states the job's result the plain way: windows come from a range
join of the spine with the catalog and gaps from ``lag`` inside each window,
so the statements share none of the index arithmetic of the Spark jobs.
Times are epoch microseconds internally and timestamps in the output.
"""

from __future__ import annotations

# Numbers in plain or exponent notation, after trimming.
NUMBER_SQL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DAY = 86_400_000_000


def number_sql(col: str) -> str:
    """Catalog text to a number: trimmed plain or exponent numbers, else null."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER_SQL_PATTERN}') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )


def ts_sql(us: str) -> str:
    """Epoch microseconds to a UTC timestamp."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({us}))"


CLEAN_ROWS_SQL = f"""
SELECT event_id, network, origin_time, latitude, longitude,
       {number_sql('depth_km')} AS depth_km,
       {number_sql('magnitude')} AS magnitude,
       NULLIF(trim(magnitude_type), '') AS magnitude_type,
       place
FROM quake_catalog
"""

REGION_CATALOG_CTE = f"""
region_catalog AS (
  SELECT *, epoch_us(origin_time) AS t
  FROM (
    SELECT event_id, network, origin_time, latitude, longitude,
           {number_sql('depth_km')} AS depth_km,
           {number_sql('magnitude')} AS magnitude,
           NULLIF(trim(magnitude_type), '') AS magnitude_type,
           place
    FROM (SELECT DISTINCT * FROM quake_catalog)
  )
  WHERE origin_time IS NOT NULL
    AND latitude BETWEEN 32e0 AND 42e0 AND longitude BETWEEN -125e0 AND -114e0
)"""

SPINE_CTE = f"""
bounds AS (SELECT min(t) AS t0, max(t) AS tmax FROM region_catalog),
spine AS (
  SELECT k AS window_idx, t0 + k * {7 * DAY} AS ws, t0 + k * {7 * DAY} + {90 * DAY} AS we
  FROM (
    SELECT t0, unnest(range(0::BIGINT, CASE WHEN tmax - t0 >= {120 * DAY}
                                            THEN (tmax - t0 - {120 * DAY}) // {7 * DAY} + 1
                                            ELSE 0 END)) AS k
    FROM bounds
  )
),
pairs AS (
  SELECT s.window_idx, s.ws, s.we, c.*
  FROM spine s JOIN region_catalog c ON c.t >= s.ws AND c.t < s.we
),
labels AS (
  SELECT s.window_idx,
         CASE WHEN EXISTS (SELECT 1 FROM region_catalog c
                           WHERE c.magnitude >= 6e0 AND c.t >= s.we AND c.t < s.we + {30 * DAY})
              THEN 1 ELSE 0 END AS label
  FROM spine s
)"""

REGIONAL_CTE = """
gaps AS (
  SELECT window_idx, (t - lag(t) OVER (PARTITION BY window_idx ORDER BY t)) / 1e6 AS gap FROM pairs
),
gap_stats AS (
  SELECT window_idx, avg(gap) AS mean_gap, stddev_pop(gap) AS std_gap FROM gaps GROUP BY window_idx
),
stats AS (
  SELECT window_idx, count(*) AS n,
         count_if(magnitude >= 2e0) AS n_complete,
         avg(magnitude) FILTER (WHERE magnitude >= 2e0) AS mean_complete,
         avg(magnitude) AS mean_m, stddev_samp(magnitude) AS std_m, max(magnitude) AS max_m,
         avg(depth_km) AS mean_d, stddev_samp(depth_km) AS std_d
  FROM pairs GROUP BY window_idx
),
regional AS (
  SELECT s.window_idx, s.ws, s.we,
         coalesce(st.n, 0)::BIGINT AS seismicity_rate_region,
         CASE WHEN st.n_complete >= 5 AND st.mean_complete - 2e0 > 0
              THEN log10(exp(1e0)) / (st.mean_complete - 2e0) END AS b_value_region,
         st.mean_m AS mean_magnitude_region,
         st.std_m AS std_magnitude_region,
         st.max_m AS max_magnitude_region,
         g.mean_gap AS mean_inter_event_time_region,
         CASE WHEN g.mean_gap > 0 THEN g.std_gap / g.mean_gap END AS cv_inter_event_time_region,
         st.mean_d AS mean_depth_region,
         st.std_d AS std_depth_region,
         l.label AS target_label
  FROM spine s
  LEFT JOIN stats st USING (window_idx)
  LEFT JOIN gap_stats g USING (window_idx)
  JOIN labels l USING (window_idx)
)"""

REGIONAL_COLUMNS_SQL = f"""{ts_sql('we')} AS window_end, seismicity_rate_region, b_value_region,
       mean_magnitude_region, std_magnitude_region, max_magnitude_region,
       mean_inter_event_time_region, cv_inter_event_time_region,
       mean_depth_region, std_depth_region"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


CATALOG_BOUNDS_SQL = f"""{_with(REGION_CATALOG_CTE)}
SELECT count(*)::BIGINT AS events, min(origin_time) AS first_time, max(origin_time) AS last_time
FROM region_catalog"""

WINDOW_SPINE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE)}
SELECT window_idx, {ts_sql('ws')} AS window_start, {ts_sql('we')} AS window_end FROM spine"""

ASSIGN_WINDOWS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE)}
SELECT window_idx, event_id, origin_time FROM pairs"""

LABEL_WINDOWS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE)}
SELECT s.window_idx, {ts_sql('s.we')} AS window_end, l.label
FROM spine s JOIN labels l USING (window_idx)"""

WINDOW_EVENT_COUNTS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT window_idx, {ts_sql('we')} AS window_end, seismicity_rate_region AS seismicity_rate FROM regional"""

WINDOW_B_VALUES_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT window_idx, {ts_sql('we')} AS window_end, b_value_region AS b_value FROM regional"""

MAGNITUDE_STATS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT window_idx, mean_magnitude_region AS mean_magnitude, std_magnitude_region AS std_magnitude,
       max_magnitude_region AS max_magnitude
FROM regional"""

INTER_EVENT_STATS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT window_idx, mean_inter_event_time_region AS mean_gap_s, cv_inter_event_time_region AS cv_gap
FROM regional"""

DEPTH_STATS_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT window_idx, mean_depth_region AS mean_depth, std_depth_region AS std_depth FROM regional"""

REGIONAL_FEATURES_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT {REGIONAL_COLUMNS_SQL} FROM regional"""

REGIONAL_FEATURE_TABLE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT {REGIONAL_COLUMNS_SQL}, target_label FROM regional WHERE b_value_region IS NOT NULL"""

MINIMAL_FEATURE_TABLE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT {ts_sql('we')} AS window_end, seismicity_rate_region AS seismicity_rate,
       b_value_region AS b_value, target_label
FROM regional WHERE seismicity_rate_region > 0 AND b_value_region IS NOT NULL"""

LABEL_BALANCE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT count(*)::BIGINT AS total,
       coalesce(sum(target_label), 0)::BIGINT AS positives,
       (count(*) - coalesce(sum(target_label), 0))::BIGINT AS negatives,
       CASE WHEN count(*) > 0 THEN 100e0 * sum(target_label) / count(*) END AS positive_pct
FROM regional WHERE b_value_region IS NOT NULL"""

TIME_SLICE_SQL = f"""{_with(REGION_CATALOG_CTE)}
SELECT event_id, origin_time, magnitude FROM region_catalog
WHERE origin_time >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND origin_time < TIMESTAMPTZ '2010-04-01 00:00:00+00'"""

LARGE_EVENTS_SQL = f"""{_with(REGION_CATALOG_CTE)}
SELECT event_id, origin_time, latitude, longitude, magnitude FROM region_catalog WHERE magnitude >= 6e0"""

CATALOG_PREVIEW_SQL = f"""{_with(REGION_CATALOG_CTE)}
SELECT origin_time, latitude, longitude, depth_km, magnitude FROM region_catalog
ORDER BY origin_time, event_id, magnitude NULLS LAST LIMIT 5"""

DAILY_EVENT_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(origin_time) // 86400000000 AS INTEGER) AS day,
       count(*)::BIGINT AS events
FROM (SELECT DISTINCT * FROM quake_catalog WHERE origin_time IS NOT NULL)
GROUP BY 1"""

SELECT_EVENTS_SQL = f"""
WITH box AS (SELECT * FROM seismic_regions WHERE region_id = 1),
rows AS (SELECT DISTINCT * FROM quake_catalog)
SELECT r.event_id, r.origin_time, r.latitude, r.longitude, {number_sql('r.magnitude')} AS magnitude
FROM rows r, box b
WHERE r.origin_time BETWEEN TIMESTAMPTZ '2005-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND r.latitude BETWEEN b.lat_min AND b.lat_max AND r.longitude BETWEEN b.lon_min AND b.lon_max
  AND {number_sql('r.magnitude')} >= 2e0"""

REGION_EVENTS_CTE = f"""
region_events AS (
  SELECT g.region_id, g.target_magnitude, g.m_min, g.window_days, g.step_days, g.horizon_days,
         c.*, epoch_us(c.origin_time) AS t
  FROM seismic_regions g
  JOIN (
    SELECT event_id, origin_time, latitude, longitude,
           {number_sql('depth_km')} AS depth_km, {number_sql('magnitude')} AS magnitude
    FROM (SELECT DISTINCT * FROM quake_catalog) WHERE origin_time IS NOT NULL
  ) c ON c.latitude BETWEEN g.lat_min AND g.lat_max AND c.longitude BETWEEN g.lon_min AND g.lon_max
)"""

REGION_EVENT_SUMMARY_SQL = f"""{_with(REGION_EVENTS_CTE)}
SELECT g.region_id, count(e.t)::BIGINT AS events, min(e.origin_time) AS first_time,
       max(e.origin_time) AS last_time, max(e.magnitude) AS max_magnitude,
       count_if(e.magnitude >= g.target_magnitude)::BIGINT AS large_events
FROM seismic_regions g LEFT JOIN region_events e USING (region_id)
GROUP BY g.region_id"""

MULTI_REGION_FEATURES_SQL = f"""{_with(REGION_EVENTS_CTE)},
rb AS (
  SELECT region_id, min(t) AS t0, max(t) AS tmax, any_value(window_days) * {DAY} AS w,
         any_value(step_days) * {DAY} AS s, any_value(horizon_days) * {DAY} AS h,
         any_value(m_min) AS m_min, any_value(target_magnitude) AS target
  FROM region_events GROUP BY region_id
),
rs AS (
  SELECT region_id, t0 + k * s AS ws, t0 + k * s + w AS we, h, m_min, target
  FROM (SELECT *, unnest(range(0::BIGINT, CASE WHEN tmax - t0 >= w + h THEN (tmax - t0 - w - h) // s + 1 ELSE 0 END)) AS k FROM rb)
),
rp AS (
  SELECT s.region_id, s.we, count(e.t) AS n,
         count_if(e.magnitude >= s.m_min) AS n_complete,
         avg(e.magnitude) FILTER (WHERE e.magnitude >= s.m_min) AS mean_complete,
         any_value(s.m_min) AS m_min
  FROM rs s LEFT JOIN region_events e ON e.region_id = s.region_id AND e.t >= s.ws AND e.t < s.we
  GROUP BY s.region_id, s.we
),
rl AS (
  SELECT s.region_id, s.we,
         CASE WHEN EXISTS (SELECT 1 FROM region_events e WHERE e.region_id = s.region_id
                           AND e.magnitude >= s.target AND e.t >= s.we AND e.t < s.we + s.h)
              THEN 1 ELSE 0 END AS label
  FROM rs s
)
SELECT rp.region_id, {ts_sql('rp.we')} AS window_end, rp.n::BIGINT AS seismicity_rate,
       CASE WHEN rp.n_complete >= 5 AND rp.mean_complete - rp.m_min > 0
            THEN log10(exp(1e0)) / (rp.mean_complete - rp.m_min) END AS b_value,
       rl.label
FROM rp JOIN rl USING (region_id, we)"""
