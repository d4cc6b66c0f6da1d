"""Reference SQL (DuckDB) for the feed jobs: what the streams must leave behind.

A stream's final tables equal a batch statement over the whole feed, because
every sink is idempotent and the merge does not depend on arrival order.
"""

from __future__ import annotations

from faultline.plans.feature_sql import cell_columns_sql

DAY = 86_400_000_000

MESSAGES_CTE = """
messages AS (
  SELECT * EXCLUDE (magnitude, magnitude_type),
         CASE WHEN isfinite(magnitude) OR isinf(magnitude) THEN magnitude END AS magnitude,
         NULLIF(trim(magnitude_type), '') AS magnitude_type
  FROM (SELECT DISTINCT * FROM event_feed)
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY version DESC, arrived_at DESC, seq DESC) AS rk
    FROM messages
  ) WHERE rk = 1 AND op <> 'delete'
)"""

STREAM_CATALOG_APPEND_SQL = f"""WITH {MESSAGES_CTE.strip()}
SELECT seq, event_id, op, version, arrived_at, origin_time, magnitude FROM messages"""

APPLY_FEED_UPSERTS_SQL = f"""WITH {MESSAGES_CTE.strip()}
SELECT event_id, origin_time, latitude, longitude, depth_km, magnitude, magnitude_type, version FROM winners"""

STREAM_RESTART_RECOVERY_SQL = f"""WITH {MESSAGES_CTE.strip()}
SELECT event_id, version, magnitude FROM winners"""

LATE_ARRIVAL_REPORT_SQL = """
WITH messages AS (SELECT DISTINCT * FROM event_feed),
per_event AS (
  SELECT event_id, min(arrived_at) AS first_arrival,
         arg_min(origin_time, (version, arrived_at)) AS origin_time
  FROM messages GROUP BY event_id
)
SELECT event_id, origin_time, first_arrival,
       (epoch_us(first_arrival) - epoch_us(origin_time)) / 1e6 AS delay_s
FROM per_event
WHERE (epoch_us(first_arrival) - epoch_us(origin_time)) / 1e6 > 604800"""

STREAM_WINDOW_FEATURES_SQL = f"""WITH {MESSAGES_CTE.strip()},
events AS (
  SELECT *, epoch_us(origin_time) AS t FROM winners
  WHERE origin_time IS NOT NULL AND latitude BETWEEN 32e0 AND 42e0 AND longitude BETWEEN -125e0 AND -114e0
),
bounds AS (SELECT min(t) AS t0, max(t) AS tmax FROM events),
spine AS (
  SELECT t0 + k * {7 * DAY} AS ws, t0 + k * {7 * DAY} + {90 * DAY} AS we
  FROM (SELECT t0, unnest(range(0::BIGINT, CASE WHEN tmax - t0 >= {120 * DAY}
                                                THEN (tmax - t0 - {120 * DAY}) // {7 * DAY} + 1
                                                ELSE 0 END)) AS k FROM bounds)
)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(s.we)) AS window_end,
       count(e.t)::BIGINT AS seismicity_rate,
       CASE WHEN count_if(e.magnitude >= 2e0) >= 5
                 AND avg(e.magnitude) FILTER (WHERE e.magnitude >= 2e0) - 2e0 > 0
            THEN log10(exp(1e0)) / (avg(e.magnitude) FILTER (WHERE e.magnitude >= 2e0) - 2e0) END AS b_value,
       max(e.magnitude) AS max_magnitude
FROM spine s LEFT JOIN events e ON e.t >= s.ws AND e.t < s.we
GROUP BY s.we"""

STREAM_CELL_FEATURES_SQL = f"""WITH {MESSAGES_CTE.strip()},
events AS (
  SELECT *, epoch_us(origin_time) AS t FROM winners
  WHERE origin_time IS NOT NULL AND latitude BETWEEN 32e0 AND 42e0 AND longitude BETWEEN -125e0 AND -114e0
),
bounds AS (SELECT min(t) AS t0, max(t) AS tmax FROM events),
spine AS (
  SELECT k, t0 + k * {7 * DAY} AS ws, t0 + k * {7 * DAY} + {90 * DAY} AS we
  FROM (SELECT t0, unnest(range(0::BIGINT, CASE WHEN tmax - t0 >= {120 * DAY}
                                                THEN (tmax - t0 - {120 * DAY}) // {7 * DAY} + 1
                                                ELSE 0 END)) AS k FROM bounds)
),
pairs AS (
  SELECT s.k, s.we, e.magnitude, {cell_columns_sql(0.5, 20, 22)}
  FROM spine s JOIN events e ON e.t >= s.ws AND e.t < s.we
)
SELECT k AS window_idx, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(we)) AS window_end,
       cell_i, cell_j, count(*)::BIGINT AS seismicity_rate,
       CASE WHEN count_if(magnitude >= 2e0) >= 5
                 AND avg(magnitude) FILTER (WHERE magnitude >= 2e0) - 2e0 > 0
            THEN log10(exp(1e0)) / (avg(magnitude) FILTER (WHERE magnitude >= 2e0) - 2e0) END AS b_value,
       avg(magnitude) AS mean_magnitude
FROM pairs WHERE cell_i IS NOT NULL
GROUP BY k, we, cell_i, cell_j HAVING count(*) >= 3"""
