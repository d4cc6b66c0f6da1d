"""Readers for the stored workload tables, always with explicit schemas.

A table set is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Reading with a fixed schema means a file with
drifted types fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("origin_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth_km", T.StringType()),
        T.StructField("magnitude", T.StringType()),
        T.StructField("magnitude_type", T.StringType()),
        T.StructField("place", T.StringType()),
    ]
)

ORIGIN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
    ]
)
MAGNITUDE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magnitude_type", T.StringType()),
    ]
)
SERVICE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("preferred_origin_id", T.StringType()),
        T.StructField("preferred_magnitude_id", T.StringType()),
        T.StructField("origins", T.ArrayType(ORIGIN)),
        T.StructField("magnitudes", T.ArrayType(MAGNITUDE)),
        T.StructField("chunk_start", T.TimestampType()),
        T.StructField("chunk_end", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("origin_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("magnitude_type", T.StringType()),
    ]
)

REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
        T.StructField("cell_deg", T.DoubleType()),
        T.StructField("min_cell_events", T.IntegerType()),
        T.StructField("m_min", T.DoubleType()),
        T.StructField("target_magnitude", T.DoubleType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("step_days", T.IntegerType()),
        T.StructField("horizon_days", T.IntegerType()),
        T.StructField("catalog_start", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

SCHEMAS = {
    "quake_catalog": CATALOG_SCHEMA,
    "service_events": SERVICE_SCHEMA,
    "event_feed": FEED_SCHEMA,
    "seismic_regions": REGIONS_SCHEMA,
    "nowcast_requests": REQUESTS_SCHEMA,
    "window_scores": SCORES_SCHEMA,
}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a table set with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))


def quake_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_catalog")


def service_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_events")


def event_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_feed")


def seismic_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seismic_regions")


def nowcast_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nowcast_requests")


def window_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_scores")
