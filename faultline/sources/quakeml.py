"""QuakeML files: the XML in which event services answer and observatories exchange catalogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import parse_number

_VALUE = "struct<value: string>"
#: The elements that are read; all others are skipped, in any order.
EVENT = f"""
    _publicID string, preferredOriginID string, preferredMagnitudeID string,
    origin array<struct<_publicID: string, time: {_VALUE}, latitude: {_VALUE}, longitude: {_VALUE}, depth: {_VALUE}>>,
    magnitude array<struct<_publicID: string, mag: {_VALUE}, type: string>>"""


def parse_time(text: Column) -> Column:
    """ISO 8601 text to a timestamp; a time without a zone is UTC, an unreadable one null."""
    zoned = F.when(text.rlike(r"T[0-9:.]+$"), F.concat(text, F.lit("Z"))).otherwise(text)
    return zoned.try_cast("timestamp")


def read_quakeml(spark: SparkSession, path: str) -> DataFrame:
    """One row per event element, shaped like a stored service response.

    Each file is read by one task, so a large catalog should come in several files, as
    event services answer.  Namespaces are ignored,
    and absent elements are null.
    """
    events = spark.read.format("xml").options(rowTag="event", ignoreNamespace=True).schema(EVENT).load(path)

    def origin(o: Column) -> Column:
        numbers = [parse_number(o[c]["value"]).alias(c) for c in ("latitude", "longitude", "depth")]
        return F.struct(o["_publicID"].alias("id"), parse_time(F.trim(o["time"]["value"])).alias("time"), *numbers)

    def magnitude(m: Column) -> Column:
        kind = F.trim(m["type"]).alias("magnitude_type")
        return F.struct(m["_publicID"].alias("id"), parse_number(m["mag"]["value"]).alias("mag"), kind)

    return events.select(
        F.col("_publicID").alias("event_id"),
        F.col("preferredOriginID").alias("preferred_origin_id"),
        F.col("preferredMagnitudeID").alias("preferred_magnitude_id"),
        F.transform("origin", origin).alias("origins"),
        F.transform("magnitude", magnitude).alias("magnitudes"),
    )
