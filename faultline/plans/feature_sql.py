"""Reference SQL (DuckDB) for the grid-cell and feature-layout jobs, used to test them."""

from __future__ import annotations

from faultline.plans.window_sql import (
    REGION_CATALOG_CTE,
    REGIONAL_CTE,
    SPINE_CTE,
    ts_sql,
)

REGIONAL_NAMES = [
    "seismicity_rate_region",
    "b_value_region",
    "mean_magnitude_region",
    "std_magnitude_region",
    "max_magnitude_region",
    "mean_inter_event_time_region",
    "cv_inter_event_time_region",
    "mean_depth_region",
    "std_depth_region",
]


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


GRID_CELLS_SQL = """
WITH sizes AS (
  SELECT region_id, lat_min, lon_min, cell_deg,
         CAST(round((lat_max - lat_min) / cell_deg) AS BIGINT) AS n_lat,
         CAST(round((lon_max - lon_min) / cell_deg) AS BIGINT) AS n_lon
  FROM seismic_regions
),
cells AS (
  SELECT region_id, lat_min, lon_min, cell_deg, i, unnest(range(n_lon)) AS j
  FROM (SELECT *, unnest(range(n_lat)) AS i FROM sizes)
)
SELECT region_id, i::INTEGER AS cell_i, j::INTEGER AS cell_j,
       lat_min + i * cell_deg AS cell_lat_min, lat_min + i * cell_deg + cell_deg AS cell_lat_max,
       lon_min + j * cell_deg AS cell_lon_min, lon_min + j * cell_deg + cell_deg AS cell_lon_max,
       printf('lat%.1f_lon%.1f', lat_min + i * cell_deg, lon_min + j * cell_deg) AS cell_id
FROM cells"""


def cell_columns_sql(size: float, n_lat: int, n_lon: int) -> str:
    i = f"floor((latitude - 32e0) / {size}e0)"
    j = f"floor((longitude + 125e0) / {size}e0)"
    inside = f"({i} >= 0 AND {i} < {n_lat} AND {j} >= 0 AND {j} < {n_lon})"
    return (
        f"CASE WHEN {inside} THEN CAST({i} AS INTEGER) END AS cell_i, "
        f"CASE WHEN {inside} THEN CAST({j} AS INTEGER) END AS cell_j"
    )


ASSIGN_CELLS_SQL = f"""{_with(REGION_CATALOG_CTE)}
SELECT event_id, origin_time, {cell_columns_sql(0.5, 20, 22)} FROM region_catalog"""


def _cell_stats_cte(size: float, n_lat: int, n_lon: int, min_events: int) -> str:
    return f"""
cell_pairs AS (
  SELECT * FROM (SELECT window_idx, magnitude, {cell_columns_sql(size, n_lat, n_lon)} FROM pairs)
  WHERE cell_i IS NOT NULL
),
cells AS (
  SELECT window_idx, cell_i, cell_j, count(*)::BIGINT AS seismicity_rate,
         CASE WHEN count_if(magnitude >= 2e0) >= 5
                   AND avg(magnitude) FILTER (WHERE magnitude >= 2e0) - 2e0 > 0
              THEN log10(exp(1e0)) / (avg(magnitude) FILTER (WHERE magnitude >= 2e0) - 2e0) END AS b_value,
         avg(magnitude) AS mean_magnitude
  FROM cell_pairs GROUP BY window_idx, cell_i, cell_j HAVING count(*) >= {min_events}
)"""


FINE_CELLS_CTE = _cell_stats_cte(0.5, 20, 22, 3)

CELL_FEATURES_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, FINE_CELLS_CTE)}
SELECT window_idx, cell_i, cell_j, seismicity_rate, b_value, mean_magnitude FROM cells"""

CELL_FEATURES_COARSE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, _cell_stats_cte(1.0, 10, 11, 5))}
SELECT window_idx, cell_i, cell_j, seismicity_rate, b_value FROM cells"""

_REGIONAL_VOCAB = "\n    UNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS feature, NULL AS cell_i, NULL AS cell_j, NULL AS metric"
    for i, name in enumerate(REGIONAL_NAMES)
)

VOCABULARY_CTE = f"""
kept AS (SELECT * FROM regional WHERE b_value_region IS NOT NULL),
active AS (
  SELECT cell_i, cell_j, row_number() OVER (ORDER BY cell_i, cell_j) - 1 AS cell_rank
  FROM (SELECT DISTINCT cell_i, cell_j FROM cells WHERE window_idx IN (SELECT window_idx FROM kept))
),
metrics AS (
  SELECT * FROM (VALUES (0, 'seismicity_rate'), (1, 'b_value'), (2, 'mean_magnitude')) v(metric, metric_name)
),
vocabulary AS (
  {_REGIONAL_VOCAB}
  UNION ALL
  SELECT 9 + 3 * a.cell_rank + m.metric AS position,
         m.metric_name || '_' || printf('lat%.1f_lon%.1f', 32e0 + a.cell_i * 0.5e0, -125e0 + a.cell_j * 0.5e0) AS feature,
         a.cell_i, a.cell_j, m.metric
  FROM active a, metrics m
)"""

FEATURE_VOCABULARY_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE, FINE_CELLS_CTE, VOCABULARY_CTE)}
SELECT position::INTEGER AS position, feature FROM vocabulary"""

DROP_INCOMPLETE_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE)}
SELECT {ts_sql('we')} AS window_end, target_label FROM regional
WHERE b_value_region IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in REGIONAL_NAMES)}"""

_REGIONAL_VALUE = "CASE v.position " + " ".join(
    f"WHEN {i} THEN CAST(k.{name} AS DOUBLE)" for i, name in enumerate(REGIONAL_NAMES)
) + " END"

LONG_CTE = f"""
long_rows AS (
  SELECT k.window_idx, k.we, k.target_label, v.position, v.feature,
         CASE WHEN v.position < 9 THEN {_REGIONAL_VALUE}
              ELSE coalesce(CASE v.metric WHEN 0 THEN CAST(c.seismicity_rate AS DOUBLE)
                                          WHEN 1 THEN c.b_value
                                          ELSE c.mean_magnitude END, 0e0) END AS value
  FROM kept k CROSS JOIN vocabulary v
  LEFT JOIN cells c ON c.window_idx = k.window_idx AND c.cell_i = v.cell_i AND c.cell_j = v.cell_j
)"""

TRAINING_FEATURES_LONG_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE, FINE_CELLS_CTE, VOCABULARY_CTE, LONG_CTE)}
SELECT {ts_sql('we')} AS window_end, feature, value, target_label FROM long_rows"""

DESIGN_MATRIX_SQL = f"""{_with(REGION_CATALOG_CTE, SPINE_CTE, REGIONAL_CTE, FINE_CELLS_CTE, VOCABULARY_CTE, LONG_CTE)}
SELECT {ts_sql('any_value(l.we)')} AS window_end, list(l.value ORDER BY l.position) AS features,
       any_value(l.target_label)::INTEGER AS label
FROM long_rows l
WHERE l.window_idx IN (
  SELECT window_idx FROM kept WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REGIONAL_NAMES)}
)
GROUP BY l.window_idx"""
