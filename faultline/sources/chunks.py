"""Request chunks for an event service with a row cap per request.

The service returns at most a fixed number of rows per request, so a catalog
fetch is cut into 365.25-day chunks, and a chunk holding more events than the
cap is split from its start into 30-day pieces, those into 7-day pieces and
those into 1-day pieces.  A 1-day piece still over the cap is flagged.

Sizing uses event counts, so it runs on the catalog (or on daily counts of a
previous fetch) as aggregates: one pass counts events per finest piece, a
rollup totals the coarser levels, and the small piece tables are generated
from those totals.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import DAY_US
from faultline.functions.columns import floor_div, timestamp_from_us, unix_day, us

YEAR_US = int(365.25 * DAY_US)
# Piece lengths of the refinement levels 1, 2 and 3: 30 days, 7 days, 1 day.
LEVEL_US = [30 * DAY_US, 7 * DAY_US, DAY_US]
DEFAULT_CAP = 20_000


def to_us(day: str) -> int:
    d = datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=timezone.utc)
    return int(d.timestamp()) * 1_000_000


def time_chunks(spark: SparkSession, start_us: int, end_us: int, step_us: int = YEAR_US) -> DataFrame:
    """Consecutive half-open chunks of ``step_us`` from start, the last clipped."""
    n = max(0, -(-(end_us - start_us) // step_us))
    return spark.range(n).select(
        F.col("id").alias("chunk"),
        (F.lit(start_us) + F.col("id") * F.lit(step_us)).alias("start_us"),
        F.least(F.lit(start_us) + (F.col("id") + 1) * F.lit(step_us), F.lit(end_us)).alias("end_us"),
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per UTC calendar day (days without events are absent)."""
    return (
        events.groupBy(unix_day("origin_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def refine_chunks(
    events: DataFrame,
    start: str = "1990-01-01",
    end: str = "2025-06-30",
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Final request pieces with their level, event count and over-cap flag."""
    spark = events.sparkSession
    s_us, e_us = to_us(start), to_us(end)
    t = us("origin_time")
    ev = events.filter(F.col("origin_time").isNotNull()).withColumn("t", t)
    ev = ev.filter((F.col("t") >= s_us) & (F.col("t") < e_us))

    c = floor_div(F.col("t") - F.lit(s_us), F.lit(YEAR_US))
    ev = ev.withColumn("c", c).withColumn("s0", F.lit(s_us) + F.col("c") * F.lit(YEAR_US))
    starts = "s0"
    keys = ["c"]
    for level, length in enumerate(LEVEL_US, start=1):
        p = floor_div(F.col("t") - F.col(starts), F.lit(length))
        ev = ev.withColumn(f"p{level}", p).withColumn(
            f"s{level}", F.col(starts) + F.col(f"p{level}") * F.lit(length)
        )
        starts = f"s{level}"
        keys.append(f"p{level}")

    finest = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    totals = [
        finest.groupBy(*keys[: level + 1]).agg(F.sum("rows").alias("rows"))
        for level in range(len(keys))
    ]

    pieces = time_chunks(spark, s_us, e_us).select(
        F.col("chunk").alias("c"), "start_us", "end_us"
    )
    pieces = pieces.join(totals[0], ["c"], "left").fillna(0, ["rows"])
    out = [_emit(pieces, 0, cap, final=False)]
    parent = pieces.filter(F.col("rows") > cap)
    parent_keys = ["c"]
    for level, length in enumerate(LEVEL_US, start=1):
        n_pieces = floor_div(F.col("end_us") - F.col("start_us") + F.lit(length - 1), F.lit(length))
        child = parent.select(
            *parent_keys,
            "start_us",
            "end_us",
            F.explode(F.sequence(F.lit(0).cast("long"), n_pieces - 1)).alias(f"p{level}"),
        ).select(
            *parent_keys,
            f"p{level}",
            (F.col("start_us") + F.col(f"p{level}") * F.lit(length)).alias("piece_start"),
            "end_us",
        ).select(
            *parent_keys,
            f"p{level}",
            F.col("piece_start").alias("start_us"),
            F.least(F.col("piece_start") + F.lit(length), F.col("end_us")).alias("end_us"),
        )
        parent_keys = parent_keys + [f"p{level}"]
        child = child.join(totals[level], parent_keys, "left").fillna(0, ["rows"])
        final = level == len(LEVEL_US)
        out.append(_emit(child, level, cap, final=final))
        parent = child.filter(F.col("rows") > cap)

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def _emit(pieces: DataFrame, level: int, cap: int, final: bool) -> DataFrame:
    kept = pieces if final else pieces.filter(F.col("rows") <= cap)
    return kept.select(
        timestamp_from_us("start_us").alias("chunk_start"),
        timestamp_from_us("end_us").alias("chunk_end"),
        F.lit(level).cast("int").alias("level"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") > cap).alias("over_cap"),
    )
