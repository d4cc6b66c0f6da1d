"""The stored event catalog: cleaning, region selection, text and Parquet sinks.

The catalog arrives as a headed text file would load it: magnitude and depth
are text with varied spelling and junk.  ``clean_catalog`` coerces them to
numbers without losing rows; ``region_events`` keeps the distinct rows with a
time inside a region box, which is what every window operator consumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import DAY_US, DEFAULT_REGION, RegionSettings
from faultline.functions.columns import floor_div, parse_number, trimmed_type, us
from faultline.tables import CATALOG_SCHEMA

RAW_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("origin_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("magnitude_type", T.StringType()),
        T.StructField("place", T.StringType()),
    ]
)


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed text catalog with a fixed schema; magnitude and depth stay text.

    Columns are matched by the names in the header, in any order; those that the
    file lacks are null.  Origin times may have a space or a ``T`` between date and
    time, any number of fractional digits, and a zone (UTC without one).
    """
    text = spark.read.option("header", True).csv(path)

    def column(field: T.StructField):
        if field.name not in text.columns:
            value = F.lit(None)
        elif field.name in ("latitude", "longitude"):
            value = parse_number(field.name)
        elif field.name == "origin_time":
            time = F.trim(field.name)
            value = F.when(time.rlike(r"[T ][0-9:.]+$"), F.concat(time, F.lit("Z"))).otherwise(time)
        else:
            value = F.col(field.name)
        return value.try_cast(field.dataType).alias(field.name)

    return text.select(*map(column, CATALOG_SCHEMA.fields))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Coerce magnitude and depth text to numbers; every row is kept.

    Junk (empty text, words, NaN, comma decimals) becomes null.  The magnitude
    type is trimmed, with empty text as null and its case kept.
    """
    return raw.select(
        "event_id",
        "network",
        "origin_time",
        "latitude",
        "longitude",
        parse_number("depth_km").alias("depth_km"),
        parse_number("magnitude").alias("magnitude"),
        trimmed_type("magnitude_type").alias("magnitude_type"),
        "place",
    )


def in_box(settings: RegionSettings, lat="latitude", lon="longitude"):
    """Inclusive box test, the way the event service selects events."""
    return F.col(lat).between(settings.lat_min, settings.lat_max) & F.col(
        lon
    ).between(settings.lon_min, settings.lon_max)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated rows once (every stored column is compared)."""
    return raw.select(*RAW_COLUMNS).distinct()


EVENT_COLUMNS = [c for c in RAW_COLUMNS if c != "place"]


def distinct_events(raw: DataFrame) -> DataFrame:
    """Exact repeated rows once, without the free-text place.

    Place text can run to kilobytes, so the shuffle that finds repeats
    carries a 128-bit hash of it (two seeded 64-bit hashes and a null flag)
    instead of the text; every other stored column is compared as is.
    """
    place = F.col("place")
    hashed = raw.select(
        *EVENT_COLUMNS,
        F.xxhash64(F.lit(17), place).alias("_place_a"),
        F.xxhash64(F.lit(31), place).alias("_place_b"),
        place.isNull().alias("_place_null"),
    )
    return hashed.distinct().drop("_place_a", "_place_b", "_place_null")


def clean_events(raw: DataFrame) -> DataFrame:
    """``clean_catalog`` for rows without the place column."""
    return raw.select(
        "event_id",
        "network",
        "origin_time",
        "latitude",
        "longitude",
        parse_number("depth_km").alias("depth_km"),
        parse_number("magnitude").alias("magnitude"),
        trimmed_type("magnitude_type").alias("magnitude_type"),
    )


def region_catalog(raw: DataFrame, settings: RegionSettings = DEFAULT_REGION) -> DataFrame:
    """Distinct cleaned rows with a time inside the region box (bounds inclusive).

    The filter runs before the de-duplication, so it reaches the Parquet scan,
    and only rows of the region are shuffled.
    """
    kept = raw.filter(F.col("origin_time").isNotNull() & in_box(settings))
    return clean_events(distinct_events(kept))


def _tag_regions(df: DataFrame, regions: Sequence[RegionSettings]) -> DataFrame:
    """Tag rows with the id of every region box (inclusive) holding them."""
    if len(regions) == 1:
        return df.withColumn("region_id", F.lit(regions[0].region_id).cast("long"))
    boxes = F.array(
        *[
            F.struct(
                F.lit(r.region_id).cast("long").alias("id"),
                F.lit(r.lat_min).alias("a"),
                F.lit(r.lat_max).alias("b"),
                F.lit(r.lon_min).alias("c"),
                F.lit(r.lon_max).alias("d"),
            )
            for r in regions
        ]
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    hits = F.filter(boxes, lambda b: lat.between(b["a"], b["b"]) & lon.between(b["c"], b["d"]))
    return df.withColumn("region_id", F.explode(F.transform(hits, lambda b: b["id"])))


def _in_regions(raw: DataFrame, regions: Sequence[RegionSettings]) -> DataFrame:
    any_box = None
    for r in regions:
        test = in_box(r)
        any_box = test if any_box is None else (any_box | test)
    return raw.filter(F.col("origin_time").isNotNull() & any_box)


def region_events(raw: DataFrame, regions: Sequence[RegionSettings]) -> DataFrame:
    """Catalog events of one or more regions, tagged with ``region_id``.

    Distinct cleaned rows with a time inside a region box (bounds
    inclusive); an event inside several boxes belongs to each of them.  The
    region list becomes an array literal, so tagging is a projection and an
    explode rather than a join.  The box filter runs before the
    de-duplication, so it reaches the Parquet scan.
    """
    return _tag_regions(clean_events(distinct_events(_in_regions(raw, regions))), regions)


def region_rows(raw: DataFrame, regions: Sequence[RegionSettings]) -> DataFrame:
    """``region_id, origin_time`` of every stored row inside a region, repeats kept.

    Enough for a region's first and last time, which exact repeats cannot
    change, so no de-duplication shuffle is needed.
    """
    return _tag_regions(_in_regions(raw, regions).select("origin_time", "latitude", "longitude"), regions).select(
        "region_id", "origin_time"
    )


def region_magnitudes(raw: DataFrame, regions: Sequence[RegionSettings]) -> DataFrame:
    """``region_id, origin_time, magnitude`` of every stored row inside a region, repeats kept.

    Enough to find windows followed by a large event: a repeated row marks
    the same windows again, so no de-duplication shuffle is needed.
    """
    rows = _in_regions(raw, regions).select(
        "origin_time", "latitude", "longitude", parse_number("magnitude").alias("magnitude")
    )
    return _tag_regions(rows, regions).select("region_id", "origin_time", "magnitude")


def year_of(ts) -> F.Column:
    """UTC year of a timestamp, independent of the session time zone."""
    days = floor_div(us(ts), F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(days))


def sorted_export(raw: DataFrame) -> DataFrame:
    """Distinct cleaned rows in time order with a fresh 0-based ``row_index``.

    Null times sort last; ties go by event id, then magnitude with nulls last.
    The index is computed with a distributed ordered count, not a
    single-partition window.
    """
    from faultline.operators.ordering import dense_index

    cleaned = clean_catalog(distinct_rows(raw))
    keyed = cleaned.withColumn("_null_time", F.col("origin_time").isNull().cast("int"))
    indexed = dense_index(
        keyed,
        [],
        [
            F.col("_null_time").asc(),
            F.col("origin_time").asc(),
            F.col("event_id").asc(),
            F.col("magnitude").asc_nulls_last(),
            F.col("latitude").asc_nulls_last(),
            F.col("longitude").asc_nulls_last(),
            F.col("depth_km").asc_nulls_last(),
            F.col("magnitude_type").asc_nulls_last(),
            F.col("network").asc_nulls_last(),
            F.col("place").asc_nulls_last(),
        ],
        "row_index",
    )
    return indexed.select(
        "row_index",
        "origin_time",
        "latitude",
        "longitude",
        "depth_km",
        "magnitude",
        "magnitude_type",
        "event_id",
    )


def replace_covered(stored: DataFrame, fresh: DataFrame, ranges: DataFrame) -> DataFrame:
    """``stored`` with its rows inside the given time ranges replaced by ``fresh``.

    ``ranges`` holds ``chunk_start`` (inclusive) and ``chunk_end`` (exclusive).
    Stored rows outside every range, or without a time, stay; so do all fresh
    rows.  Equal rows appear once.  Each range is listed under the days it
    touches, so a row is compared only with the ranges of its own day.
    """
    day = lambda t: floor_div(us(t), F.lit(DAY_US))
    covered = ranges.select("chunk_start", "chunk_end").distinct().withColumn(
        "_day", F.explode(F.sequence(day("chunk_start"), day("chunk_end")))
    )
    inside = (day("origin_time") == F.col("_day")) & (F.col("origin_time") >= F.col("chunk_start"))
    kept = stored.join(covered, inside & (F.col("origin_time") < F.col("chunk_end")), "left_anti")
    return kept.unionByName(fresh).distinct()


def write_catalog_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed text files, range-partitioned by time so files are ordered."""
    (
        df.repartitionByRange("row_index" if "row_index" in df.columns else "origin_time")
        .sortWithinPartitions(*(["row_index"] if "row_index" in df.columns else ["origin_time"]))
        .write.mode(mode)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("origin_time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("magnitude_type", T.StringType()),
        T.StructField("event_id", T.StringType()),
    ]
)


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read headed text written by :func:`write_catalog_text` from an export, with its fixed schema."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def write_catalog_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the working copy as Parquet partitioned by UTC year of origin.

    Rows are range-partitioned on origin time first (the partitioner samples,
    so a year holding most of the events is split over many tasks) and each
    task writes its slice of one or two years, sorted by time.
    """
    (
        df.withColumn("year", year_of("origin_time"))
        .repartitionByRange("year", "origin_time")
        .sortWithinPartitions("origin_time")
        .write.mode(mode)
        .partitionBy("year")
        .parquet(path)
    )


def read_catalog_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("year")
