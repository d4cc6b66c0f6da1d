"""Scoring jobs: trailing-window features, alignment, nowcasts and alert records.

A scoring request names a region and an as-of time; its window is the 90
days up to and including that time.  Windows with fewer than 3 events are not
scored.  Scoring conforms the request's features to the trained feature list
(unknown features dropped, absent ones 0, missing values 0), applies the
saved model, and classes the probability against the request's own
threshold or else the bundle's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import tables
from faultline.config import DAY_US, DEFAULT_REGION, RegionSettings, region_by_id
from faultline.functions.columns import floor_div, us
from faultline.operators import models as ML
from faultline.operators import serving as SV
from faultline.operators import vocabulary as V
from faultline.plans.common import write_table
from faultline.plans.feature_jobs import training_tables
from faultline.plans.model_jobs import stored_bundle, trained_bundle
from faultline.session import store_path, table_path
from faultline.sources import service
from faultline.sources.catalog import in_box, region_events


def _request_features(spark: SparkSession, root: str, settings: RegionSettings = DEFAULT_REGION):
    requests = SV.first_requests(tables.nowcast_requests(spark, root), [settings.region_id])
    events = region_events(tables.quake_catalog(spark, root), [settings])
    return SV.trailing_features(requests, events, settings)


def trailing_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Per request with at least 3 events in its trailing 90 days: count, b-value,
    mean and largest magnitude and mean gap."""
    regional, _ = _request_features(spark, root)
    return regional.select(
        "request_id",
        "as_of",
        F.col("seismicity_rate_region").alias("events"),
        F.col("b_value_region").alias("b_value"),
        F.col("mean_magnitude_region").alias("mean_magnitude"),
        F.col("max_magnitude_region").alias("max_magnitude"),
        F.col("mean_inter_event_time_region").alias("mean_gap_s"),
    )


def _aligned(spark: SparkSession, root: str, vocab: V.Vocabulary, settings: RegionSettings) -> DataFrame:
    regional, cells = _request_features(spark, root, settings)
    regional = write_table(regional, "request_statistics")  # read twice below
    long_rows = SV.long_request_features(regional, cells, settings)
    aligned = V.align_to_vocabulary(long_rows, ["request_id"], vocab.names)
    return regional.select("request_id", "as_of", "threshold", "window_start", "window_end").join(
        aligned, "request_id"
    )


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Each scored request's features conformed to the trained vocabulary, one row per feature."""
    t = training_tables(spark, root)
    aligned = _aligned(spark, root, t.vocabulary, t.settings)
    names = F.array(*[F.lit(n) for n in t.vocabulary.names])
    return aligned.select("request_id", F.posexplode("features").alias("pos", "value")).select(
        "request_id", F.element_at(names, F.col("pos") + 1).alias("feature"), "value"
    )


def score_requests(spark: SparkSession, root: str, bundle: ML.Bundle) -> DataFrame:
    """Probability and alert class of every request with enough events."""
    aligned = _aligned(spark, root, bundle.vocabulary, bundle.settings)
    scored = ML.score(bundle.model, aligned)
    threshold = F.coalesce(F.col("threshold"), F.lit(bundle.threshold))
    return scored.select(
        "request_id",
        "window_start",
        "window_end",
        "probability",
        (F.col("probability") >= threshold).cast("int").alias("prediction"),
    )


def nowcast_batch(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """Nowcasts of all requests with a saved bundle, written as the nowcasts table.

    ``bundle_path`` names a bundle that any earlier application saved; without it
    the one last trained on this catalog is used.
    """
    bundle = ML.load_bundle(spark, bundle_path) if bundle_path else trained_bundle(spark, root)[0]
    return write_table(score_requests(spark, root, bundle), "nowcasts")


def daily_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Nowcast of the latest 90 days of service responses with the stored bundle.

    Nothing is trained, and a missing bundle is an error.  The row (none with fewer
    than 3 events) is added to the ``nowcast_log`` that later runs extend.
    """
    bundle = stored_bundle(spark, root)
    settings = bundle.settings
    responses = tables.service_events(spark, root)
    now_us = responses.agg(F.max(us("chunk_end"))).first()[0]
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(settings.region_id).cast("long").alias("region_id"),
        F.timestamp_micros(F.lit(now_us).cast("long")).alias("as_of"),
        F.lit(bundle.threshold).alias("threshold"),
    )
    recent = us("origin_time").between(F.lit(now_us) - settings.window_us, F.lit(now_us))
    usable = recent & in_box(settings) & (F.col("magnitude") >= settings.m_min)
    events = service.ingest(responses).filter(usable)
    events = write_table(events.withColumn("region_id", F.lit(settings.region_id).cast("long")), "recent_events")
    regional, cells = SV.trailing_features(request, events, settings)
    rows = SV.long_request_features(regional, cells, settings)
    aligned = V.align_to_vocabulary(rows, ["request_id"], bundle.vocabulary.names)
    nowcast = ML.score(bundle.model, regional.join(aligned, "request_id")).select(
        "window_start",
        "window_end",
        F.col("seismicity_rate_region").alias("events"),
        "probability",
        (F.col("probability") >= F.col("threshold")).cast("int").alias("prediction"),
    )
    nowcast = write_table(nowcast, "daily_nowcast")
    nowcast.write.mode("append").parquet(store_path(spark, "nowcast_log"))
    return nowcast


def _utc_date_text(c: str) -> F.Column:
    day = F.date_from_unix_date(floor_div(us(c), F.lit(DAY_US)).cast("int"))
    return F.date_format(day, "yyyy-MM-dd")


def alert_records(nowcasts: DataFrame, settings: RegionSettings) -> DataFrame:
    """Alert text per nowcast: dates, 4-decimal probability, target, horizon, status."""
    return nowcasts.select(
        "request_id",
        _utc_date_text("window_start").alias("window_start"),
        _utc_date_text("window_end").alias("window_end"),
        F.format_string("%.4f", F.col("probability")).alias("probability_text"),
        F.lit(float(settings.target_magnitude)).alias("target_magnitude"),
        F.lit(int(settings.horizon_days)).alias("horizon_days"),
        F.when(F.col("prediction") == 1, "ALERT").otherwise("no alert").alias("alert"),
    )


def nowcast_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert records of the batch nowcasts, added to the alerts table that later runs extend."""
    settings = region_by_id(tables.seismic_regions(spark, root), DEFAULT_REGION.region_id)
    records = alert_records(nowcast_batch(spark, root), settings)
    records.write.mode("append").parquet(store_path(spark, "alerts"))
    return records
