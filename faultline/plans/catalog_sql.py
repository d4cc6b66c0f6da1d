"""Reference SQL (DuckDB) for the catalog jobs, used to test them."""

from __future__ import annotations

from faultline.plans.window_sql import CLEAN_ROWS_SQL, number_sql

CLEAN_CATALOG_SQL = CLEAN_ROWS_SQL

FLATTENED_CTE = """
flattened AS (
  SELECT event_id, chunk_start, fetched_at,
         coalesce(list_filter(origins, lambda o: o.id = preferred_origin_id)[1], origins[1]) AS o,
         coalesce(list_filter(magnitudes, lambda m: m.id = preferred_magnitude_id)[1], magnitudes[1]) AS m
  FROM service_events
)"""

FLAT_COLUMNS_SQL = """o."time" AS origin_time, o.latitude AS latitude, o.longitude AS longitude,
       o.depth / 1000e0 AS depth_km, m.mag AS magnitude, NULLIF(m.magnitude_type, '') AS magnitude_type"""

FLATTEN_EVENTS_SQL = f"""WITH {FLATTENED_CTE.strip()}
SELECT event_id, chunk_start, {FLAT_COLUMNS_SQL} FROM flattened"""

DROP_CHUNK_COPIES_SQL = """
SELECT event_id, count(*)::BIGINT AS copies, min(chunk_start) AS first_chunk_start,
       max(chunk_start) AS last_chunk_start
FROM service_events GROUP BY event_id"""

INGESTED_CTE = f"""
ingested AS (
  SELECT event_id, {FLAT_COLUMNS_SQL}
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY event_id
             ORDER BY chunk_start, fetched_at, o."time" ASC NULLS LAST, o.latitude ASC NULLS LAST,
                      o.longitude ASC NULLS LAST, o.depth / 1000e0 ASC NULLS LAST, m.mag ASC NULLS LAST,
                      NULLIF(m.magnitude_type, '') ASC NULLS LAST) AS copy
    FROM flattened
  ) WHERE copy = 1
)"""

INGEST_SERVICE_EVENTS_SQL = f"""WITH {FLATTENED_CTE.strip()}, {INGESTED_CTE.strip()}
SELECT * FROM ingested"""

LOAD_OR_INGEST_CATALOG_SQL = f"""WITH {FLATTENED_CTE.strip()}, {INGESTED_CTE.strip()},
stored AS (SELECT count(*) AS n FROM quake_catalog)
SELECT event_id, origin_time, latitude, longitude,
       {number_sql('depth_km')} AS depth_km, {number_sql('magnitude')} AS magnitude,
       NULLIF(trim(magnitude_type), '') AS magnitude_type, place
FROM quake_catalog WHERE (SELECT n FROM stored) > 0
UNION ALL
SELECT event_id, origin_time, latitude, longitude, depth_km, magnitude, magnitude_type,
       CAST(NULL AS VARCHAR) AS place
FROM ingested WHERE (SELECT n FROM stored) = 0"""

CATALOG_QUALITY_AUDIT_SQL = f"""
WITH tagged AS (
  SELECT q.*,
         EXISTS (SELECT 1 FROM seismic_regions b
                 WHERE q.latitude BETWEEN b.lat_min AND b.lat_max
                   AND q.longitude BETWEEN b.lon_min AND b.lon_max) AS inside
  FROM quake_catalog q
),
distinct_rows AS (
  SELECT network, count(*) AS n FROM (SELECT DISTINCT * FROM quake_catalog) GROUP BY network
)
SELECT t.network,
       count(*)::BIGINT AS rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       count_if(t.origin_time IS NULL)::BIGINT AS null_time,
       count_if(t.latitude IS NULL OR t.longitude IS NULL)::BIGINT AS null_coordinates,
       count_if({number_sql('t.magnitude')} IS NULL)::BIGINT AS bad_magnitude,
       count_if({number_sql('t.depth_km')} IS NULL)::BIGINT AS bad_depth,
       count_if(t.latitude IS NOT NULL AND t.longitude IS NOT NULL AND NOT t.inside)::BIGINT AS outside_regions
FROM tagged t JOIN distinct_rows d ON d.network = t.network
GROUP BY t.network"""

QUARANTINE_BAD_ROWS_SQL = """
SELECT event_id, network, origin_time, magnitude,
       CASE WHEN origin_time IS NULL THEN 'no_time' ELSE 'no_location' END AS reason
FROM quake_catalog
WHERE origin_time IS NULL OR latitude IS NULL OR longitude IS NULL"""

EXPORT_CATALOG_CSV_SQL = f"""
WITH cleaned AS (
  SELECT event_id, network, origin_time, latitude, longitude,
         {number_sql('depth_km')} AS depth_km, {number_sql('magnitude')} AS magnitude,
         NULLIF(trim(magnitude_type), '') AS magnitude_type, place
  FROM (SELECT DISTINCT * FROM quake_catalog)
)
SELECT (row_number() OVER (ORDER BY origin_time ASC NULLS LAST, event_id ASC NULLS LAST,
                                    magnitude ASC NULLS LAST, latitude ASC NULLS LAST,
                                    longitude ASC NULLS LAST, depth_km ASC NULLS LAST,
                                    magnitude_type ASC NULLS LAST, network ASC NULLS LAST,
                                    place ASC NULLS LAST) - 1)::BIGINT AS row_index,
       origin_time, latitude, longitude, depth_km, magnitude, magnitude_type, event_id
FROM cleaned"""

REFRESH_CATALOG_SQL = f"""WITH {FLATTENED_CTE.strip()}, {INGESTED_CTE.strip()}
SELECT event_id, origin_time, latitude, longitude,
       {number_sql('depth_km')} AS depth_km, {number_sql('magnitude')} AS magnitude,
       NULLIF(trim(magnitude_type), '') AS magnitude_type, place
FROM quake_catalog q
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT chunk_start, chunk_end FROM service_events) r
                  WHERE q.origin_time >= r.chunk_start AND q.origin_time < r.chunk_end)
UNION
SELECT event_id, origin_time, latitude, longitude, depth_km, magnitude,
       NULLIF(trim(magnitude_type), '') AS magnitude_type, CAST(NULL AS VARCHAR) AS place
FROM ingested"""

CATALOG_GAPS_SQL = """
WITH wanted AS (
  SELECT TIMESTAMP '1990-01-01' AS lo, max(chunk_end) AS hi FROM service_events
),
covered AS (
  SELECT DISTINCT greatest(chunk_start, lo) AS a, chunk_end AS b FROM service_events, wanted
  WHERE chunk_start < chunk_end AND chunk_end > lo
),
ends AS (
  SELECT lo AS t FROM wanted UNION SELECT b FROM covered
),
gaps AS (
  SELECT t AS gap_start, coalesce((SELECT min(a) FROM covered WHERE a > t), (SELECT hi FROM wanted)) AS gap_end
  FROM ends WHERE t < (SELECT hi FROM wanted) AND NOT EXISTS (SELECT 1 FROM covered WHERE a <= t AND t < b)
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 86400000000.0 AS days,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM quake_catalog) q
        WHERE q.origin_time >= gap_start AND q.origin_time < gap_end)::BIGINT AS stored_events
FROM gaps"""
