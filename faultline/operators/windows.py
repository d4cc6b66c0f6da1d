"""Sliding windows anchored on the data.

Window ``k`` of a region covers ``[t0 + k*S, t0 + k*S + W)`` where ``t0`` is
the region's first event; windows continue while ``t0 + k*S + W + H <= tmax``
so that every label horizon is fully observed.  All arithmetic is on integer
microseconds with floor division:

* last window ``k_max = floor((tmax - t0 - W - H) / S)``; none if negative;
* an event at offset ``d`` lies in windows ``floor((d - W) / S) + 1`` to
  ``floor(d / S)``, clipped to ``[0, k_max]``;
* a large event labels windows ``floor((d - W - H) / S) + 1`` to
  ``floor((d - W) / S)``.

So the range join of events to windows becomes an ``explode`` of a short
integer sequence followed by an equi-key aggregation, which Spark combines map
side.  The per-region bounds have one row per region, so they are computed
once, held on the driver and attached as literals: a projection, not a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import RegionSettings
from faultline.functions.columns import floor_div, timestamp_from_us, us
from faultline.operators.ordering import ordered_scan

# Maximum number of regions whose bounds are held on the driver.
MAX_REGIONS = 10_000


@dataclass(frozen=True)
class RegionBounds:
    """A region's settings with its first and last event time (microseconds)."""

    settings: RegionSettings
    t0_us: int
    tmax_us: int

    @property
    def k_max(self) -> int:
        """Index of the last window; negative when the catalog is too short."""
        s = self.settings
        return (self.tmax_us - self.t0_us - s.window_us - s.horizon_us) // s.step_us


def with_time_us(events: DataFrame) -> DataFrame:
    return events.withColumn("t_us", us("origin_time"))


def catalog_bounds(events: DataFrame) -> DataFrame:
    """Per region: row count and earliest and latest origin time."""
    return events.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("origin_time").alias("first_time"),
        F.max("origin_time").alias("last_time"),
    )


def fit_bounds(events: DataFrame, regions: Sequence[RegionSettings]) -> list[RegionBounds]:
    """First and last event time of every region that has events.

    One aggregate pass; the result has one row per region, a number fixed
    by the settings table and checked here.
    """
    if len(regions) > MAX_REGIONS:
        raise ValueError(f"{len(regions)} regions, more than {MAX_REGIONS}")
    rows = (
        events.groupBy("region_id")
        .agg(F.min("t_us").alias("t0"), F.max("t_us").alias("tmax"))
        .collect()
    )
    by_id = {r.region_id: r for r in regions}
    out = [
        RegionBounds(by_id[int(r["region_id"])], int(r["t0"]), int(r["tmax"]))
        for r in rows
        if r["t0"] is not None and int(r["region_id"]) in by_id
    ]
    return sorted(out, key=lambda b: b.settings.region_id)


def _per_region(bounds: Sequence[RegionBounds], value, dtype: str) -> Column:
    """A per-region constant: a literal for one region, else a map lookup by region."""
    if len(bounds) == 1:
        return F.lit(value(bounds[0])).cast(dtype)
    if not bounds:
        return F.lit(None).cast(dtype)
    pairs = [x for b in bounds for x in (F.lit(b.settings.region_id).cast("long"), F.lit(value(b)).cast(dtype))]
    return F.element_at(F.create_map(*pairs), F.col("region_id"))


BOUND_COLUMNS = {
    "lat_min": (lambda b: b.settings.lat_min, "double"),
    "lon_min": (lambda b: b.settings.lon_min, "double"),
    "cell_deg": (lambda b: b.settings.cell_deg, "double"),
    "n_lat": (lambda b: b.settings.n_lat, "int"),
    "n_lon": (lambda b: b.settings.n_lon, "int"),
    "min_cell_events": (lambda b: b.settings.min_cell_events, "int"),
    "m_min": (lambda b: b.settings.m_min, "double"),
    "target_magnitude": (lambda b: b.settings.target_magnitude, "double"),
    "w_us": (lambda b: b.settings.window_us, "long"),
    "s_us": (lambda b: b.settings.step_us, "long"),
    "h_us": (lambda b: b.settings.horizon_us, "long"),
    "t0_us": (lambda b: b.t0_us, "long"),
    "tmax_us": (lambda b: b.tmax_us, "long"),
    "k_max": (lambda b: b.k_max, "long"),
}


def attach_bounds(df: DataFrame, bounds: Sequence[RegionBounds]) -> DataFrame:
    """Add each row's region settings, anchor and last window as columns.

    A projection, not a join: the per-region values are literals.  Rows of
    regions without bounds are dropped.
    """
    ids = [b.settings.region_id for b in bounds]
    kept = df.filter(F.col("region_id").isin(ids)) if ids else df.limit(0)
    return kept.select(
        "*", *[_per_region(bounds, fn, dtype).alias(name) for name, (fn, dtype) in BOUND_COLUMNS.items()]
    )


def window_spine(spark: SparkSession, bounds: Sequence[RegionBounds]) -> DataFrame:
    """One row per region and window: ``window_idx``, start and end."""
    schema = "region_id long, t0_us long, s_us long, w_us long, k_max long"
    rows = [
        (b.settings.region_id, b.t0_us, b.settings.step_us, b.settings.window_us, b.k_max)
        for b in bounds
        if b.k_max >= 0
    ]
    spine = spark.createDataFrame(rows, schema).select(
        "region_id",
        "t0_us",
        "s_us",
        "w_us",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("k_max"))).alias("window_idx"),
    )
    start = F.col("t0_us") + F.col("window_idx") * F.col("s_us")
    return spine.select(
        "region_id",
        "window_idx",
        timestamp_from_us(start).alias("window_start"),
        timestamp_from_us(start + F.col("w_us")).alias("window_end"),
    )


def _explode_range(df: DataFrame, lo, hi, name: str = "window_idx") -> DataFrame:
    kept = df.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    return kept.withColumn(name, F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")


def first_window(t_us) -> F.Column:
    """Index of the first window holding an event at ``t_us``."""
    d = F.col(t_us) - F.col("t0_us") if isinstance(t_us, str) else t_us - F.col("t0_us")
    return F.greatest(F.lit(0).cast("long"), floor_div(d - F.col("w_us"), F.col("s_us")) + 1)


def last_window(t_us) -> F.Column:
    """Index of the last window holding an event at ``t_us``."""
    d = F.col(t_us) - F.col("t0_us") if isinstance(t_us, str) else t_us - F.col("t0_us")
    return F.least(F.col("k_max"), floor_div(d, F.col("s_us")))


def assign_windows(events_with_bounds: DataFrame) -> DataFrame:
    """Pair each event with every window that contains it (half-open)."""
    return _explode_range(events_with_bounds, first_window("t_us"), last_window("t_us"))


def labelled_windows(events_with_bounds: DataFrame) -> DataFrame:
    """(region_id, window_idx) of windows with a large event in their horizon."""
    large = events_with_bounds.filter(F.col("magnitude") >= F.col("target_magnitude"))
    d = F.col("t_us") - F.col("t0_us")
    lo = F.greatest(
        F.lit(0).cast("long"),
        floor_div(d - F.col("w_us") - F.col("h_us"), F.col("s_us")) + 1,
    )
    hi = F.least(F.col("k_max"), floor_div(d - F.col("w_us"), F.col("s_us")))
    return (
        _explode_range(large, lo, hi)
        .groupBy("region_id", "window_idx")
        .agg(F.lit(1).alias("label"))
    )


def label_windows(spine: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every window with label 1 when a large event follows within the horizon."""
    return spine.join(labelled, ["region_id", "window_idx"], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )


def distinct_times_with_previous(events: DataFrame) -> DataFrame:
    """Distinct event times per region with the previous distinct time.

    Events at one instant collapse to one row first (map-side combined), so a
    hot instant cannot skew the ordered pass that finds predecessors.
    """
    times = events.groupBy("region_id", "t_us").agg(F.count(F.lit(1)).alias("n_at"))
    return ordered_scan(times, ["region_id"], ["t_us"], previous=["t_us"]).withColumnRenamed(
        "prev_t_us", "prev_us"
    )


def instants(events: DataFrame, statistics: list) -> DataFrame:
    """Statistics per region and distinct event time (also ``t_first`` and ``t_last``),
    with the previous distinct time and no gaps (``g_``) yet."""
    times = events.groupBy("region_id", "t_us").agg(*statistics)
    scanned = ordered_scan(times, ["region_id"], ["t_us"], previous=["t_us"])
    none = F.lit(None).cast("double")
    return scanned.withColumnRenamed("prev_t_us", "prev_us").select(
        "*",
        F.col("t_us").alias("t_first"),
        F.col("t_us").alias("t_last"),
        F.lit(0).cast("long").alias("g_n"),
        F.lit(0.0).alias("g_sq"),
        none.alias("g_min"),
        none.alias("g_max"),
    )


def gap_groups(times_with_bounds: DataFrame) -> DataFrame:
    """Positive gaps between consecutive distinct times, as per-window partial moments.

    A gap between a time and its predecessor belongs to the windows that hold
    both, from the first window of the later time to the last window of the
    earlier one.  Gaps sharing that window range are summarised together
    (count, mean, second moment, in seconds) before being spread over their
    windows.  Repeated instants add gaps of zero, which are counted from the
    events instead: a window of ``n`` events has ``n - 1`` gaps.
    """
    gaps = times_with_bounds.filter(F.col("prev_us").isNotNull()).withColumn(
        "gap_s", (F.col("t_us") - F.col("prev_us")) / F.lit(1e6)
    )
    ranged = gaps.withColumn("_lo", first_window("t_us")).withColumn("_hi", last_window("prev_us"))
    partial = ranged.filter(F.col("_lo") <= F.col("_hi")).groupBy("region_id", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("g_n"),
        F.avg("gap_s").alias("g_mean"),
        (F.var_pop("gap_s") * F.count(F.lit(1))).alias("g_m2"),
    )
    return partial.withColumn("window_idx", F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")
