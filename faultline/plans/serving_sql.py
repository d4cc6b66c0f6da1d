"""Reference SQL (DuckDB) for the scoring-request features, used to test them."""

from __future__ import annotations

from faultline.plans.catalog_sql import FLATTENED_CTE, INGESTED_CTE
from faultline.plans.window_sql import REGION_CATALOG_CTE

DAY = 86_400_000_000

TRAILING_WINDOW_FEATURES_SQL = f"""WITH {REGION_CATALOG_CTE.strip()},
requests AS (
  SELECT request_id, as_of FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS rk
    FROM nowcast_requests WHERE as_of IS NOT NULL AND region_id = 1
  ) WHERE rk = 1
),
pairs AS (
  SELECT r.request_id, r.as_of, c.t, c.magnitude
  FROM requests r JOIN region_catalog c
    ON c.t >= epoch_us(r.as_of) - {90 * DAY} AND c.t <= epoch_us(r.as_of)
),
gaps AS (
  SELECT request_id, (t - lag(t) OVER (PARTITION BY request_id ORDER BY t)) / 1e6 AS gap FROM pairs
)
SELECT p.request_id, any_value(p.as_of) AS as_of, count(*)::BIGINT AS events,
       CASE WHEN count_if(p.magnitude >= 2e0) >= 5
                 AND avg(p.magnitude) FILTER (WHERE p.magnitude >= 2e0) - 2e0 > 0
            THEN log10(exp(1e0)) / (avg(p.magnitude) FILTER (WHERE p.magnitude >= 2e0) - 2e0) END AS b_value,
       avg(p.magnitude) AS mean_magnitude, max(p.magnitude) AS max_magnitude,
       (SELECT avg(g.gap) FROM gaps g WHERE g.request_id = p.request_id) AS mean_gap_s
FROM pairs p
GROUP BY p.request_id
HAVING count(*) >= 3"""

RECENT_EVENT_COUNT_SQL = f"""WITH {FLATTENED_CTE.strip()}, {INGESTED_CTE.strip()},
latest AS (SELECT max(chunk_end) AS as_of FROM service_events)
SELECT as_of - to_days(90) AS window_start, as_of AS window_end, count(*)::BIGINT AS events
FROM ingested, latest
WHERE origin_time BETWEEN as_of - to_days(90) AND as_of AND magnitude >= 2.0
  AND latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114
GROUP BY as_of HAVING count(*) >= 3"""
