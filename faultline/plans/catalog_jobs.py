"""Jobs that ingest, clean, validate and export the event catalog."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import tables
from faultline.config import DAY_US, DEFAULT_REGION, RegionSettings, load_regions
from faultline.functions.columns import floor_div, parse_number, timestamp_from_us, trimmed_type, us
from faultline.operators.coverage import activity_in_boxes, uncovered
from faultline.plans.common import write_table
from faultline.session import files_digest, new_version, publish, published, table_path
from faultline.sources import catalog as cat
from faultline.sources import chunks, service
from faultline.sources.catalog import in_box
from faultline.sources.event_service import Fetch, read_events
from faultline.sources.quakeml import read_quakeml

#: 1990-01-01, where the monitored catalogs begin.
FIRST_US = 631_152_000_000_000


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog with magnitude and depth read as numbers; no row lost."""
    return cat.clean_catalog(tables.quake_catalog(spark, root))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Each raw service row as catalog columns (preferred, else first, origin and magnitude)."""
    return service.flatten_events(tables.service_events(spark, root))


def drop_chunk_copies(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id with how many chunks returned it."""
    return service.drop_chunk_copies(tables.service_events(spark, root))


def ingest_service_events(spark: SparkSession, root: str) -> DataFrame:
    """Service responses to the stored catalog, one row per event id.

    Writes the catalog partitioned by UTC year of origin and a table of the
    request chunks that returned no rows.
    """
    raw = tables.service_events(spark, root)
    write_table(service.empty_chunks(raw), "empty_chunks")
    path = new_version(spark, _ingested_name(root))
    cat.write_catalog_parquet(service.ingest(raw), path, mode="errorifexists")
    publish(spark, _ingested_name(root), path)
    return cat.read_catalog_parquet(spark, path).select(*service.CATALOG_COLUMNS)


def _ingested_name(root: str) -> str:
    return "ingested_catalog-" + hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def _ingested_catalog(spark: SparkSession, root: str, force: bool) -> DataFrame:
    """What an earlier ingest of the same responses stored, else a new ingest."""
    path = None if force else published(spark, _ingested_name(root))
    if path:
        return cat.read_catalog_parquet(spark, path).select(*service.CATALOG_COLUMNS)
    return ingest_service_events(spark, root)


def _stored_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        df = tables.quake_catalog(spark, root)
        return None if df.isEmpty() else df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_or_ingest(
    spark: SparkSession, root: str, force: bool = False
) -> DataFrame:
    """The cleaned stored catalog, or a fresh ingest when it is missing or empty.

    ``force`` ingests even when a stored catalog exists.  Ingested rows have
    no place text and are written as the new stored catalog.
    """
    stored = None if force else _stored_catalog(spark, root)
    if stored is not None:
        return cat.clean_catalog(stored).select(
            "event_id",
            "origin_time",
            "latitude",
            "longitude",
            "depth_km",
            "magnitude",
            "magnitude_type",
            "place",
        )
    ingested = _ingested_catalog(spark, root, force)
    return ingested.withColumn("place", F.lit(None).cast("string"))


def stored_or_ingested(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """The catalog in its stored layout: the stored table, or a fresh ingest.

    When the stored catalog is missing or empty (or ``force`` is set) the
    service responses are ingested, written as the catalog table, and given
    the stored layout (numbers as text, no network or place), so every
    catalog job reads them the same way.
    """
    stored = None if force else _stored_catalog(spark, root)
    if stored is not None:
        return stored
    ingested = _ingested_catalog(spark, root, force)
    return ingested.select(
        "event_id",
        F.lit(None).cast("string").alias("network"),
        "origin_time",
        "latitude",
        "longitude",
        F.col("depth_km").cast("string").alias("depth_km"),
        F.col("magnitude").cast("string").alias("magnitude"),
        "magnitude_type",
        F.lit(None).cast("string").alias("place"),
    )


def load_or_ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_or_ingest(spark, root)


def import_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Take over a headed text catalog: every row, with readable numbers.

    The rows are stored as a table folder of their own (numbers as text, as in
    any stored catalog), so training jobs can be pointed at it; its path is
    published as ``imported_catalog``.
    """
    folder = new_version(spark, "imported_catalog")
    cat.read_catalog_text(spark, path).write.parquet(f"{folder}/quake_catalog.parquet")
    publish(spark, "imported_catalog", folder)
    return cat.clean_catalog(tables.quake_catalog(spark, folder)).select(
        "origin_time", "latitude", "longitude", "depth_km", "magnitude", "magnitude_type"
    )


def import_quakeml(spark: SparkSession, path: str) -> DataFrame:
    """Take over QuakeML files: one row per event element, with its preferred values.

    Like a text catalog, the events are stored as a table folder that training jobs
    can be pointed at, published as ``imported_catalog``.  An event's network is the
    authority in its id (``quakeml:authority/...``), or else unknown.
    """
    responses = read_quakeml(spark, path).withColumn("chunk_start", F.lit(None).cast("timestamp"))
    folder = new_version(spark, "imported_catalog")
    authority = F.regexp_extract("event_id", "^(?:quakeml|smi):([^/]+)/", 1)
    events = service.flatten_events(responses).drop("chunk_start")
    named = events.withColumn("network", F.when(authority != "", authority).otherwise("unknown"))
    stored = named.select(*(_stored_column(f, named.columns) for f in tables.CATALOG_SCHEMA))
    stored.write.parquet(f"{folder}/quake_catalog.parquet")
    publish(spark, "imported_catalog", folder)
    return cat.clean_catalog(tables.quake_catalog(spark, folder)).select(*service.CATALOG_COLUMNS)


def _stored_column(field: T.StructField, present: list[str]):
    value = F.col(field.name) if field.name in present else F.lit(None)
    return value.cast(field.dataType).alias(field.name)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog with the time ranges of new service responses replaced.

    Builds on the last refresh of this catalog, if there is one.  The result is a new version, published once it is complete: a refresh that
    fails leaves the previous catalog as it was.
    """
    responses = tables.service_events(spark, root)
    fresh = service.ingest(responses).withColumn("place", F.lit(None).cast("string"))
    fresh = fresh.withColumn("magnitude_type", trimmed_type("magnitude_type"))
    original = tables.quake_catalog(spark, root)
    name = f"refreshed_catalog-{files_digest(original)}"
    last = published(spark, name)
    stored = cat.read_catalog_parquet(spark, last) if last else cat.clean_catalog(original)
    stored = stored.select(*fresh.columns)
    path = new_version(spark, name)
    cat.write_catalog_parquet(cat.replace_covered(stored, fresh, responses), path)
    publish(spark, name, path)
    return cat.read_catalog_parquet(spark, path)


def fetch_catalog(
    spark: SparkSession, fetch: Fetch, start_us: int, end_us: int, settings: RegionSettings = DEFAULT_REGION
) -> DataFrame:
    """The region's complete events of a time range from the event service, stored as a new version."""
    wanted = in_box(settings) & (F.col("magnitude") >= settings.m_min)
    path = new_version(spark, "fetched_catalog")
    read_events(spark, fetch, start_us, end_us).where(wanted).write.parquet(path)
    publish(spark, "fetched_catalog", path)
    return spark.read.parquet(path)


def catalog_gaps(spark: SparkSession, root: str, start_us: int = FIRST_US) -> DataFrame:
    """Time ranges from 1990 on that no service response covers, with the events stored for them."""
    ranges = tables.service_events(spark, root).select(us("chunk_start").alias("start_us"), us("chunk_end").alias("end_us")).distinct()
    end_us = ranges.agg(F.max("end_us")).first()[0]
    gaps = uncovered(ranges, start_us, max(start_us, end_us or start_us)).checkpoint()
    day = F.explode(F.sequence(floor_div(F.col("start_us"), F.lit(DAY_US)), floor_div(F.col("end_us") - 1, F.lit(DAY_US))))
    by_day = gaps.withColumn("day", day)
    stored = tables.quake_catalog(spark, root).where("origin_time is not null").withColumn("at_us", us("origin_time"))
    held = stored.withColumn("day", floor_div(F.col("at_us"), F.lit(DAY_US))).join(by_day, "day")
    held = held.where("at_us >= start_us and at_us < end_us").drop("day", "at_us", "end_us")
    counts = held.distinct().groupBy("start_us").agg(F.count("*").alias("stored_events"))
    return gaps.join(counts, "start_us", "left").select(
        timestamp_from_us("start_us").alias("gap_start"),
        timestamp_from_us("end_us").alias("gap_end"),
        ((F.col("end_us") - F.col("start_us")) / F.lit(DAY_US)).alias("days"),
        F.coalesce("stored_events", F.lit(0)).alias("stored_events"),
    )


def site_activity(spark: SparkSession, root: str, sites: DataFrame, reach: float = 0.25) -> DataFrame:
    """Events within ``reach`` degrees to each side of every site (``site_id``, ``latitude``, ``longitude``)."""
    placed = tables.quake_catalog(spark, root).where("origin_time is not null and latitude is not null and longitude is not null")
    events = cat.clean_events(cat.distinct_events(placed))
    boxes = sites.select(
        "site_id",
        *[(F.col(c) + F.lit(side * reach)).alias(n) for c, n, side in (
            ("latitude", "lat_min", -1), ("latitude", "lat_max", 1), ("longitude", "lon_min", -1), ("longitude", "lon_max", 1)
        )],
    )
    return activity_in_boxes(events, boxes).select("site_id", "events", "max_magnitude", "last_event")


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Sorted, de-duplicated catalog with a fresh row index, as text and Parquet."""
    exported = cat.sorted_export(tables.quake_catalog(spark, root))
    stored = write_table(exported, "catalog_export_parquet_tmp")
    cat.write_catalog_text(stored, table_path(spark, "catalog_csv"), mode="overwrite")
    cat.write_catalog_parquet(stored, table_path(spark, "catalog_by_year"), mode="overwrite")
    return stored


def catalog_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per network: rows, repeats, missing times and coordinates, unreadable
    magnitudes and depths, and rows outside every region box."""
    raw = tables.quake_catalog(spark, root)
    regions = load_regions(tables.seismic_regions(spark, root))
    inside = None
    for r in regions:
        test = cat.in_box(r)
        inside = test if inside is None else (inside | test)
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_row = raw.select(
        "network",
        F.col("origin_time").isNull().alias("no_time"),
        (~has_coords).alias("no_coords"),
        parse_number("magnitude").isNull().alias("bad_mag"),
        parse_number("depth_km").isNull().alias("bad_depth"),
        (has_coords & ~F.coalesce(inside, F.lit(False))).alias("outside"),
    )
    counts = per_row.groupBy("network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("no_time").alias("null_time"),
        F.count_if("no_coords").alias("null_coordinates"),
        F.count_if("bad_mag").alias("bad_magnitude"),
        F.count_if("bad_depth").alias("bad_depth"),
        F.count_if("outside").alias("outside_regions"),
    )
    distinct_per_network = (
        cat.distinct_events(raw).groupBy("network").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return counts.join(distinct_per_network, "network").select(
        "network",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_time",
        "null_coordinates",
        "bad_magnitude",
        "bad_depth",
        "outside_regions",
    )


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cannot enter windows, with the first reason that applies.

    Writes the quarantine and the usable rows (cleaned) as the working catalog.
    """
    raw = tables.quake_catalog(spark, root)
    reason = F.when(F.col("origin_time").isNull(), F.lit("no_time")).when(
        F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_location")
    )
    tagged = raw.withColumn("reason", reason)
    usable = cat.clean_catalog(tagged.filter(F.col("reason").isNull()).drop("reason"))
    write_table(usable, "working_catalog")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "event_id", "network", "origin_time", "magnitude", "reason"
    )
    return write_table(bad, "quarantine")


def refine_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Request pieces under the row cap for the catalog's time range."""
    raw = tables.quake_catalog(spark, root)
    return chunks.refine_chunks(cat.distinct_events(raw.filter(F.col("origin_time").isNotNull())))
