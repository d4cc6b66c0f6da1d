"""Jobs over the sliding windows of a region catalog.

The region is the monitored coastal fault belt (latitude 32 to 42, longitude
-125 to -114) with the default settings unless a job reads the settings
table.  Windows are 90 days, every 7 days from the first event, while a full
30-day horizon remains before the catalog ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import tables
from faultline.config import DEFAULT_REGION, load_regions
from faultline.operators import windows as W
from faultline.operators.features import Windowed
from faultline.plans.common import region_windowed, write_table
from faultline.sources.catalog import in_box, region_events


def _region_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned catalog rows of the default region."""
    return region_events(tables.quake_catalog(spark, root), [DEFAULT_REGION])


def catalog_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first and last origin time of the region catalog; one row, also without events."""
    return _region_catalog(spark, root).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("origin_time").alias("first_time"),
        F.max("origin_time").alias("last_time"),
    )


def window_spine(spark: SparkSession, root: str) -> DataFrame:
    """The sliding windows of the region: index, start and end."""
    return region_windowed(spark, root).spine().select("window_idx", "window_start", "window_end")


def assign_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every (event, window) pair with the event inside the half-open window."""
    return region_windowed(spark, root).pairs().select("window_idx", "event_id", "origin_time")


def label_windows(spark: SparkSession, root: str) -> DataFrame:
    """Label 1 for windows followed by a large event within the horizon."""
    return region_windowed(spark, root).labels().select("window_idx", "window_end", "label")


def window_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per window, including events without a magnitude; empty windows give 0."""
    reg = region_windowed(spark, root).regional(with_gaps=False, with_label=False)
    return reg.select(
        "window_idx", "window_end", F.col("seismicity_rate_region").alias("seismicity_rate")
    )


def window_b_values(spark: SparkSession, root: str) -> DataFrame:
    """Gutenberg-Richter b-value of each window."""
    reg = region_windowed(spark, root).regional(with_gaps=False, with_label=False)
    return reg.select("window_idx", "window_end", F.col("b_value_region").alias("b_value"))


def magnitude_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation and maximum magnitude per window."""
    reg = region_windowed(spark, root).regional(with_gaps=False, with_label=False)
    return reg.select(
        "window_idx",
        F.col("mean_magnitude_region").alias("mean_magnitude"),
        F.col("std_magnitude_region").alias("std_magnitude"),
        F.col("max_magnitude_region").alias("max_magnitude"),
    )


def inter_event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean gap between consecutive events and its coefficient of variation."""
    reg = region_windowed(spark, root).regional(with_label=False)
    return reg.select(
        "window_idx",
        F.col("mean_inter_event_time_region").alias("mean_gap_s"),
        F.col("cv_inter_event_time_region").alias("cv_gap"),
    )


def depth_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of depth per window."""
    reg = region_windowed(spark, root).regional(with_gaps=False, with_label=False)
    return reg.select(
        "window_idx",
        F.col("mean_depth_region").alias("mean_depth"),
        F.col("std_depth_region").alias("std_depth"),
    )


REGIONAL_COLUMNS = [
    "window_end",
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


def regional_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine regional statistics of every window, empty windows included."""
    return region_windowed(spark, root).regional(with_label=False).select(*REGIONAL_COLUMNS)


def minimal_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Smallest training table: count, b-value and 30-day label per valid window."""
    reg = region_windowed(spark, root).regional(with_gaps=False)
    table = reg.filter(
        (F.col("seismicity_rate_region") > 0) & F.col("b_value_region").isNotNull()
    ).select(
        "window_end",
        F.col("seismicity_rate_region").alias("seismicity_rate"),
        F.col("b_value_region").alias("b_value"),
        "target_label",
    )
    return write_table(table, "minimal_feature_table")


def regional_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Regional training table: nine statistics and the label, windows with a b-value."""
    table = region_windowed(spark, root).kept().select(*REGIONAL_COLUMNS, "target_label")
    return write_table(table, "regional_feature_table")


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative kept windows and the positive share."""
    reg = region_windowed(spark, root).regional(with_gaps=False)
    kept = reg.filter(F.col("b_value_region").isNotNull())
    return kept.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("target_label"), F.lit(0)).cast("long").alias("positives"),
    ).select(
        "total",
        "positives",
        (F.col("total") - F.col("positives")).alias("negatives"),
        F.when(F.col("total") > 0, F.col("positives") * 100.0 / F.col("total")).alias(
            "positive_pct"
        ),
    )


def time_slice(spark: SparkSession, root: str, start: str = "2010-01-01", end: str = "2010-04-01") -> DataFrame:
    """Region catalog events with start <= origin_time < end."""
    ev = _region_catalog(spark, root)
    kept = ev.filter(
        (F.col("origin_time") >= F.to_timestamp(F.lit(start + " 00:00:00+00:00")))
        & (F.col("origin_time") < F.to_timestamp(F.lit(end + " 00:00:00+00:00")))
    )
    return kept.select("event_id", "origin_time", "magnitude")


def large_events(spark: SparkSession, root: str) -> DataFrame:
    """Region catalog events at or above the large-event magnitude."""
    ev = _region_catalog(spark, root)
    return ev.filter(F.col("magnitude") >= DEFAULT_REGION.target_magnitude).select(
        "event_id", "origin_time", "latitude", "longitude", "magnitude"
    )


def multi_region_features(spark: SparkSession, root: str) -> DataFrame:
    """Window count, b-value and label for every region, each on its own settings."""
    regions = load_regions(tables.seismic_regions(spark, root))
    raw = tables.quake_catalog(spark, root)
    w = Windowed.for_catalog(raw, regions)
    reg = w.regional(with_gaps=False)
    return reg.select(
        "region_id",
        "window_end",
        F.col("seismicity_rate_region").alias("seismicity_rate"),
        F.col("b_value_region").alias("b_value"),
        F.col("target_label").alias("label"),
    )


def region_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: events, time span, largest magnitude and large-event count."""
    regions_df = tables.seismic_regions(spark, root)
    regions = load_regions(regions_df)
    raw = tables.quake_catalog(spark, root)
    ev = region_events(raw, regions)
    target = F.element_at(
        F.create_map(*[x for r in regions for x in (F.lit(r.region_id).cast("long"), F.lit(r.target_magnitude))]),
        F.col("region_id"),
    )
    stats = (
        ev.withColumn("target_magnitude", target)
        .groupBy("region_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("origin_time").alias("first_time"),
            F.max("origin_time").alias("last_time"),
            F.max("magnitude").alias("max_magnitude"),
            F.count_if(F.col("magnitude") >= F.col("target_magnitude")).alias("large_events"),
        )
    )
    return (
        regions_df.select("region_id")
        .join(stats, "region_id", "left")
        .select(
            "region_id",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
            "first_time",
            "last_time",
            "max_magnitude",
            F.coalesce("large_events", F.lit(0)).cast("long").alias("large_events"),
        )
    )


def select_events(
    spark: SparkSession,
    root: str,
    start: str = "2005-01-01",
    end: str = "2025-06-30",
    min_magnitude: float = 2.0,
    region_id: int = 1,
) -> DataFrame:
    """Events by time range, region box and magnitude floor, all bounds inclusive."""
    from faultline.config import region_by_id
    from faultline.sources.catalog import clean_events, distinct_events

    settings = region_by_id(tables.seismic_regions(spark, root), region_id)
    raw = tables.quake_catalog(spark, root)
    t0 = F.to_timestamp(F.lit(start + " 00:00:00+00:00"))
    t1 = F.to_timestamp(F.lit(end + " 00:00:00+00:00"))
    kept = raw.filter(F.col("origin_time").between(t0, t1) & in_box(settings))
    cleaned = clean_events(distinct_events(kept))
    return cleaned.filter(F.col("magnitude") >= min_magnitude).select(
        "event_id", "origin_time", "latitude", "longitude", "magnitude"
    )


def catalog_preview(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """The first events in time order (ties by id, then magnitude), first columns only."""
    ev = _region_catalog(spark, root)
    first = ev.orderBy(
        F.col("origin_time").asc(),
        F.col("event_id").asc(),
        F.col("magnitude").asc_nulls_last(),
    ).limit(rows)
    return first.select("origin_time", "latitude", "longitude", "depth_km", "magnitude")


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog events per UTC day, all regions: the input for sizing requests."""
    from faultline.sources.chunks import daily_counts
    from faultline.sources.catalog import distinct_events

    raw = tables.quake_catalog(spark, root)
    return daily_counts(distinct_events(raw.filter(F.col("origin_time").isNotNull())))
