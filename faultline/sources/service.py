"""Raw event-service responses to catalog rows.

A response row holds an event with lists of origins and magnitudes and,
optionally, the ids of the preferred ones.  Flattening takes the preferred
element, else the first, null-safe throughout: an empty list gives nulls and
never drops the row.  Requests cover 30-day chunks whose bounds are inclusive
at the service, so an event on a boundary comes back in two chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import DAY_US
from faultline.functions.columns import blank_to_null, floor_div, timestamp_from_us, us

CATALOG_COLUMNS = [
    "event_id",
    "origin_time",
    "latitude",
    "longitude",
    "depth_km",
    "magnitude",
    "magnitude_type",
]


def preferred_or_first(items: str, preferred_id: str) -> F.Column:
    """The element whose id equals the preferred id, else element 0, else null."""
    arr = F.col(items)
    pref = F.col(preferred_id)
    chosen = F.get(F.filter(arr, lambda x: x["id"] == pref), 0)
    return F.coalesce(chosen, F.get(arr, 0))


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One catalog row per response row; depth metres become kilometres.

    ``keep`` names further response columns to carry along.
    """
    o = preferred_or_first("origins", "preferred_origin_id")
    m = preferred_or_first("magnitudes", "preferred_magnitude_id")
    return raw.select(
        "event_id",
        "chunk_start",
        *keep,
        o["time"].alias("origin_time"),
        o["latitude"].alias("latitude"),
        o["longitude"].alias("longitude"),
        (o["depth"] / F.lit(1000.0)).alias("depth_km"),
        m["mag"].alias("magnitude"),
        blank_to_null(m["magnitude_type"]).alias("magnitude_type"),
    )


def drop_chunk_copies(raw: DataFrame) -> DataFrame:
    """One row per event id with its number of copies and chunk range.

    Map-side combining keeps this cheap even when one id repeats many times.
    """
    return raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("chunk_start").alias("first_chunk_start"),
        F.max("chunk_start").alias("last_chunk_start"),
    )


def dedupe_flattened(flat: DataFrame) -> DataFrame:
    """Keep one row per event id: the one from the earliest chunk.

    Copies from adjacent chunks hold the same event.  Should one id come back
    twice from the same chunk with different content, the earlier fetch wins,
    then the smaller values (missing values last), so the choice never
    depends on the order of the input.
    """
    values = [c for c in CATALOG_COLUMNS if c != "event_id"]
    order = F.struct(
        F.col("chunk_start"),
        F.col("fetched_at"),
        *[x for c in values for x in (F.col(c).isNull(), F.col(c))],
    )
    payload = F.struct(*values)
    first = flat.groupBy("event_id").agg(F.min_by(payload, order).alias("p"))
    return first.select("event_id", *[F.col("p")[c].alias(c) for c in values])


def ingest(raw: DataFrame) -> DataFrame:
    """Flattened catalog with chunk-boundary copies removed."""
    return dedupe_flattened(flatten_events(raw, keep=("fetched_at",)))


def empty_chunks(raw: DataFrame, chunk_days: int = 30) -> DataFrame:
    """Request chunks between the first and last chunk that returned no rows.

    Chunks are laid from the earliest ``chunk_start`` every ``chunk_days``,
    the last clipped at the latest ``chunk_end``.
    """
    step = chunk_days * DAY_US
    seen = raw.select(us("chunk_start").alias("start_us")).distinct()
    span = raw.agg(
        F.min(us("chunk_start")).alias("lo"), F.max(us("chunk_end")).alias("hi")
    ).filter(F.col("lo").isNotNull())
    n = floor_div(F.col("hi") - F.col("lo") + F.lit(step - 1), F.lit(step))
    expected = span.select(
        "lo", "hi", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("k")
    ).select(
        (F.col("lo") + F.col("k") * F.lit(step)).alias("start_us"),
        F.least(F.col("lo") + (F.col("k") + 1) * F.lit(step), F.col("hi")).alias("end_us"),
    )
    missing = expected.join(seen, "start_us", "left_anti")
    return missing.select(
        timestamp_from_us("start_us").alias("chunk_start"),
        timestamp_from_us("end_us").alias("chunk_end"),
    )


def read_landed_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed service responses (Parquet or JSON lines) with their nested schema."""
    from faultline.tables import SERVICE_SCHEMA

    return spark.read.schema(SERVICE_SCHEMA).format(fmt).load(path)
