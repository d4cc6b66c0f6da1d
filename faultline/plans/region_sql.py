"""Reference SQL (DuckDB) for the region nowcasts: which requests are scored, and what followed."""

from __future__ import annotations

from faultline.plans.window_sql import number_sql

_SCORED_CTE = f"""
first_requests AS (
  SELECT * FROM (
    SELECT q.*, row_number() OVER (
             PARTITION BY request_id
             ORDER BY requested_at, q.region_id, as_of, threshold ASC NULLS LAST) AS submission
    FROM nowcast_requests q
    WHERE as_of IS NOT NULL AND region_id IN (SELECT region_id FROM seismic_regions)
  ) WHERE submission = 1
),
region_events AS (
  SELECT r.region_id, c.origin_time, {number_sql('c.magnitude')} AS magnitude
  FROM (SELECT DISTINCT * FROM quake_catalog) c
  JOIN seismic_regions r ON c.latitude BETWEEN r.lat_min AND r.lat_max AND c.longitude BETWEEN r.lon_min AND r.lon_max
  WHERE c.origin_time IS NOT NULL
),
scored AS (
  SELECT q.request_id, q.region_id, q.as_of - to_days(any_value(r.window_days)) AS window_start,
         q.as_of AS window_end, count(*)::BIGINT AS events
  FROM first_requests q
  JOIN seismic_regions r ON r.region_id = q.region_id
  JOIN region_events e ON e.region_id = q.region_id
   AND e.origin_time BETWEEN q.as_of - to_days(r.window_days) AND q.as_of
  GROUP BY q.request_id, q.region_id, q.as_of
  HAVING count(*) >= any_value(r.min_cell_events)
)"""

REGION_REQUESTS_SQL = f"WITH {_SCORED_CTE.strip()} SELECT * FROM scored"

NOWCAST_OUTCOMES_SQL = f"""WITH {_SCORED_CTE.strip()},
followed AS (
  SELECT s.request_id, s.region_id, s.window_end, s.window_end + to_days(r.horizon_days) AS horizon_end,
         (SELECT min(e.origin_time) FROM region_events e
          WHERE e.region_id = s.region_id AND e.magnitude >= r.target_magnitude
            AND e.origin_time >= s.window_end AND e.origin_time < s.window_end + to_days(r.horizon_days)) AS first_large_event,
         (SELECT max(e.origin_time) FROM region_events e WHERE e.region_id = s.region_id) AS last_time
  FROM scored s JOIN seismic_regions r ON r.region_id = s.region_id
)
SELECT request_id, region_id, window_end,
       CASE WHEN first_large_event IS NOT NULL THEN 1 WHEN horizon_end <= last_time THEN 0 END AS outcome,
       first_large_event
FROM followed"""
