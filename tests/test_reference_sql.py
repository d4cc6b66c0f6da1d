"""Every deterministic job against its reference SQL, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from compare import same_rows
from faultline.plans import (
    catalog_jobs,
    catalog_sql,
    feature_jobs,
    feature_sql,
    metric_jobs,
    metric_sql,
    serving_jobs,
    serving_sql,
    window_jobs,
    window_sql,
)

CASES = [
    (window_jobs.catalog_bounds, window_sql.CATALOG_BOUNDS_SQL),
    (window_jobs.window_spine, window_sql.WINDOW_SPINE_SQL),
    (window_jobs.assign_windows, window_sql.ASSIGN_WINDOWS_SQL),
    (window_jobs.label_windows, window_sql.LABEL_WINDOWS_SQL),
    (window_jobs.window_event_counts, window_sql.WINDOW_EVENT_COUNTS_SQL),
    (window_jobs.window_b_values, window_sql.WINDOW_B_VALUES_SQL),
    (window_jobs.magnitude_stats, window_sql.MAGNITUDE_STATS_SQL),
    (window_jobs.inter_event_stats, window_sql.INTER_EVENT_STATS_SQL),
    (window_jobs.depth_stats, window_sql.DEPTH_STATS_SQL),
    (window_jobs.regional_features, window_sql.REGIONAL_FEATURES_SQL),
    (window_jobs.regional_feature_table, window_sql.REGIONAL_FEATURE_TABLE_SQL),
    (window_jobs.minimal_feature_table, window_sql.MINIMAL_FEATURE_TABLE_SQL),
    (window_jobs.label_balance, window_sql.LABEL_BALANCE_SQL),
    (window_jobs.time_slice, window_sql.TIME_SLICE_SQL),
    (window_jobs.large_events, window_sql.LARGE_EVENTS_SQL),
    (window_jobs.catalog_preview, window_sql.CATALOG_PREVIEW_SQL),
    (window_jobs.daily_event_counts, window_sql.DAILY_EVENT_COUNTS_SQL),
    (window_jobs.select_events, window_sql.SELECT_EVENTS_SQL),
    (window_jobs.region_event_summary, window_sql.REGION_EVENT_SUMMARY_SQL),
    (window_jobs.multi_region_features, window_sql.MULTI_REGION_FEATURES_SQL),
    (catalog_jobs.clean_catalog, catalog_sql.CLEAN_CATALOG_SQL),
    (catalog_jobs.flatten_events, catalog_sql.FLATTEN_EVENTS_SQL),
    (catalog_jobs.drop_chunk_copies, catalog_sql.DROP_CHUNK_COPIES_SQL),
    (catalog_jobs.ingest_service_events, catalog_sql.INGEST_SERVICE_EVENTS_SQL),
    (catalog_jobs.load_or_ingest_catalog, catalog_sql.LOAD_OR_INGEST_CATALOG_SQL),
    (catalog_jobs.refresh_catalog, catalog_sql.REFRESH_CATALOG_SQL),
    (catalog_jobs.catalog_quality_audit, catalog_sql.CATALOG_QUALITY_AUDIT_SQL),
    (catalog_jobs.quarantine_bad_rows, catalog_sql.QUARANTINE_BAD_ROWS_SQL),
    (catalog_jobs.export_catalog_csv, catalog_sql.EXPORT_CATALOG_CSV_SQL),
    (feature_jobs.grid_cells, feature_sql.GRID_CELLS_SQL),
    (feature_jobs.assign_cells, feature_sql.ASSIGN_CELLS_SQL),
    (feature_jobs.cell_features, feature_sql.CELL_FEATURES_SQL),
    (feature_jobs.cell_features_coarse, feature_sql.CELL_FEATURES_COARSE_SQL),
    (feature_jobs.feature_vocabulary, feature_sql.FEATURE_VOCABULARY_SQL),
    (feature_jobs.drop_incomplete, feature_sql.DROP_INCOMPLETE_SQL),
    (feature_jobs.training_features_long, feature_sql.TRAINING_FEATURES_LONG_SQL),
    (feature_jobs.design_matrix, feature_sql.DESIGN_MATRIX_SQL),
    (metric_jobs.apply_threshold, metric_sql.APPLY_THRESHOLD_SQL),
    (metric_jobs.confusion_matrix, metric_sql.CONFUSION_MATRIX_SQL),
    (metric_jobs.classification_report, metric_sql.CLASSIFICATION_REPORT_SQL),
    (metric_jobs.pr_curve, metric_sql.PR_CURVE_SQL),
    (metric_jobs.threshold_sweep, metric_sql.THRESHOLD_SWEEP_SQL),
    (metric_jobs.auc_scores, metric_sql.AUC_SCORES_SQL),
    (metric_jobs.best_f1_threshold, metric_sql.BEST_F1_THRESHOLD_SQL),
    (metric_jobs.recall_floor_threshold, metric_sql.RECALL_FLOOR_THRESHOLD_SQL),
    (metric_jobs.precision_floor_threshold, metric_sql.PRECISION_FLOOR_THRESHOLD_SQL),
    (metric_jobs.threshold_report, metric_sql.THRESHOLD_REPORT_SQL),
    (serving_jobs.trailing_window_features, serving_sql.TRAILING_WINDOW_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale_matches_reference_sql(spark, small, job, sql):
    ok, msg = same_rows(job(spark, small), sql, small)
    assert ok, msg


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    ok, msg = same_rows(job(spark, odd), sql, odd)
    assert ok, msg
