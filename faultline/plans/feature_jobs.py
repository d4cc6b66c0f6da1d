"""Jobs over grid cells and the model's feature layout.

Cells are half-open boxes of a regular grid over the region; a window's cell
features are the count, b-value and mean magnitude of its events in that cell,
reported only for cells reaching the region's minimum event count.  The
feature vocabulary, the long and wide training tables and the design matrix
are all derived from the kept windows (those with a regional b-value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import tables
from faultline.config import COARSE_REGION, DEFAULT_REGION, RegionSettings
from faultline.operators import grid as G
from faultline.operators import vocabulary as V
from faultline.operators.features import REGIONAL_FEATURES, Windowed
from faultline.plans.catalog_jobs import stored_or_ingested
from faultline.plans.common import region_windowed, write_table
from faultline.sources.catalog import region_events


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every region's grid with its bounds and name."""
    regions = tables.seismic_regions(spark, root)
    cell_deg = F.col("cell_deg")
    settings = regions.select(
        "region_id",
        "lat_min",
        "lon_min",
        "cell_deg",
        F.round((F.col("lat_max") - F.col("lat_min")) / cell_deg).cast("int").alias("n_lat"),
        F.round((F.col("lon_max") - F.col("lon_min")) / cell_deg).cast("int").alias("n_lon"),
    )
    return G.grid_cells(settings)


def assign_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each region event with its half-open 0.5-degree cell (null on the north/east border)."""
    w = region_windowed(spark, root)
    return G.with_cells(w.with_bounds).select("event_id", "origin_time", "cell_i", "cell_j")


def _cells(w: Windowed) -> DataFrame:
    return w.cells().select(
        "window_idx", "cell_i", "cell_j", "seismicity_rate", "b_value", "mean_magnitude"
    )


def cell_features(spark: SparkSession, root: str) -> DataFrame:
    """Per window and 0.5-degree cell with at least 3 events: count, b-value, mean magnitude."""
    return _cells(region_windowed(spark, root, DEFAULT_REGION))


def cell_features_coarse(spark: SparkSession, root: str) -> DataFrame:
    """Per window and 1-degree cell with at least 5 events: count and b-value."""
    return _cells(region_windowed(spark, root, COARSE_REGION)).drop("mean_magnitude")


@dataclass
class TrainingTables:
    """The written regional table of kept windows, their cell rows and the vocabulary."""

    kept: DataFrame
    cells: DataFrame
    vocabulary: V.Vocabulary
    settings: RegionSettings


def training_tables(
    spark: SparkSession, root: str, settings: RegionSettings = DEFAULT_REGION
) -> TrainingTables:
    """Kept windows and their cells, written once so later steps reuse them.

    The catalog is the stored one, or an ingest of the service responses
    when it is missing or empty.

    Writing the two tables cuts the lineage before the vocabulary is fitted
    and before the design matrix is assembled from the same rows.
    """
    raw = stored_or_ingested(spark, root)
    events = write_table(region_events(raw, [settings]), "region_catalog")
    w = Windowed(events, [settings])
    kept = write_table(w.kept(), "kept_windows")
    cells = write_table(V.kept_cells(w.cells(), kept), "kept_window_cells")
    vocab = V.fit_vocabulary(cells, settings)
    return TrainingTables(kept, cells, vocab, settings)


def design_frame(t: TrainingTables, drop_incomplete: bool = True) -> DataFrame:
    """Per kept window: window_end, the dense feature array and the label."""
    regional = V.complete_regional(t.kept) if drop_incomplete else t.kept
    design = V.design_rows(regional, t.cells, t.vocabulary)
    return design.select(
        "window_idx",
        "window_end",
        "features",
        F.col("target_label").cast("int").alias("label"),
    )


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Ordered feature names: nine regional, then three per active cell."""
    t = training_tables(spark, root)
    return t.vocabulary.frame(spark)


def pivot_cells(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per kept window with a column per active cell and metric."""
    t = training_tables(spark, root)
    wide = V.wide_cells(t.cells, t.vocabulary, t.settings)
    return (
        t.kept.select("region_id", "window_idx", "window_end")
        .join(wide, ["region_id", "window_idx"], "left")
        .drop("region_id")
    )


def training_features_long(spark: SparkSession, root: str) -> DataFrame:
    """Every vocabulary feature of every kept window (cell gaps 0), with the label."""
    t = training_tables(spark, root)
    design = V.design_rows(t.kept, t.cells, t.vocabulary)
    long_rows = V.long_features(
        design.select("window_end", "features", F.col("target_label").cast("int").alias("target_label")),
        t.vocabulary,
    )
    table = long_rows.select("window_end", "feature", "value", "target_label")
    return write_table(table, "training_features_long")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Kept windows whose nine regional features are all present.

    Before dropping, the count of missing values per regional feature is
    written as the ``missing_feature_counts`` table.
    """
    w = region_windowed(spark, root)
    kept = write_table(w.kept(), "kept_windows")
    write_table(V.missing_counts(kept), "missing_feature_counts")
    return V.complete_regional(kept).select("window_end", "target_label")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model input: per complete kept window, features in vocabulary order and the label."""
    t = training_tables(spark, root)
    return design_frame(t).select("window_end", "features", "label")


__all__ = [
    "REGIONAL_FEATURES",
    "TrainingTables",
    "assign_cells",
    "cell_features",
    "cell_features_coarse",
    "design_frame",
    "design_matrix",
    "drop_incomplete",
    "feature_vocabulary",
    "grid_cells",
    "pivot_cells",
    "training_features_long",
    "training_tables",
]
