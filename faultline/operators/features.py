"""Regional and per-cell statistics of sliding windows.

One feature definition serves training, scoring and streaming:

* count of events (rows without a magnitude included);
* b-value over magnitudes at or above the completeness magnitude;
* mean, sample standard deviation and maximum of all magnitudes;
* mean gap between consecutive events inside the window and its coefficient
  of variation (population standard deviation over mean);
* mean and sample standard deviation of depth.

Events sharing a window range (the same first and last window; in effect a
pane of the timeline) are aggregated together first, one update per event,
and only those partial rows are spread over their windows.  Counts, sums,
extremes and time extents merge exactly; standard deviations merge from each
group's count, mean and second moment (Chan et al.'s parallel formula), with
deviations taken from the window mean in a second pass over the small
partial table, so windows of equal values keep a deviation of exactly 0.
Gaps between consecutive events are grouped the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import RegionSettings
from faultline.functions.columns import b_value_from_parts
from faultline.operators import windows as W

REGIONAL_FEATURES = [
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
CELL_METRICS = ["seismicity_rate", "b_value", "mean_magnitude"]


def b_value_col(prefix: str = "") -> F.Column:
    return b_value_from_parts(F.col(f"{prefix}n_complete"), F.col(f"{prefix}mean_excess"))


def _moment_aggs(x, name: str) -> list:
    """Count, mean and second moment of a value inside one group."""
    return [
        F.count(x).alias(f"{name}_n"),
        F.avg(x).alias(f"{name}_mean"),
        (F.var_pop(x) * F.count(x)).alias(f"{name}_m2"),
    ]


def range_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial statistics per (keys, first window, last window) of events.

    ``rows`` carry the region settings (from ``attach_bounds``).  The result
    has one row per group and window it belongs to.
    """
    m = F.col("magnitude")
    complete = m >= F.col("m_min")
    ranged = rows.withColumn("_lo", W.first_window("t_us")).withColumn("_hi", W.last_window("t_us"))
    partial = ranged.filter(F.col("_lo") <= F.col("_hi")).groupBy(*keys, "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("n_complete"),
        F.sum(F.when(complete, m - F.col("m_min"))).alias("sum_excess"),
        F.max(m).alias("max_m"),
        *_moment_aggs(m, "mag"),
        *_moment_aggs(F.col("depth_km"), "depth"),
        F.min("t_us").alias("t_first"),
        F.max("t_us").alias("t_last"),
    )
    return partial.withColumn("window_idx", F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")


def gap_columns(n="n", t_first="t_first", t_last="t_last", m2="gap_m2"):
    """Mean gap (s) and CV from the event count, time extent and the gaps' second moment.

    ``n`` events give ``n - 1`` gaps whose sum telescopes to the time extent;
    ``m2`` is the sum of squared deviations of the gaps from that mean.
    """
    cnt = (F.col(n) - 1).cast("double")
    total = (F.col(t_last) - F.col(t_first)) / F.lit(1e6)
    mean = F.when(F.col(n) >= 2, total / cnt)
    var = F.coalesce(F.col(m2), F.lit(0.0)) / cnt
    cv = F.when(mean > 0, F.sqrt(F.greatest(var, F.lit(0.0))) / mean)
    return mean, cv


def window_stats(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per window: every regional statistic from exploded range groups.

    ``groups`` holds event groups (from :func:`range_groups`) and, optionally,
    gap groups (from :func:`faultline.operators.windows.gap_groups`), both
    spread over their windows.  One window function partitioned by window
    supplies each row with its window's means; the aggregate that follows
    uses the same partitioning, so this is a single shuffle of small rows.
    """
    for c, t in (
        ("n", "long"), ("n_complete", "long"), ("sum_excess", "double"), ("max_m", "double"),
        ("mag_n", "long"), ("mag_mean", "double"), ("mag_m2", "double"),
        ("depth_n", "long"), ("depth_mean", "double"), ("depth_m2", "double"),
        ("t_first", "long"), ("t_last", "long"),
        ("g_n", "long"), ("g_mean", "double"), ("g_m2", "double"),
    ):
        if c not in groups.columns:
            groups = groups.withColumn(c, F.lit(None).cast(t))
    w = Window.partitionBy(*keys)

    def window_mean(name: str) -> F.Column:
        n, mean = F.col(f"{name}_n"), F.col(f"{name}_mean")
        return F.sum(F.when(n > 0, n * mean)).over(w) / F.sum(n).over(w)

    events = F.sum("n").over(w)
    span = (F.max("t_last").over(w) - F.min("t_first").over(w)) / F.lit(1e6)
    framed = (
        groups.withColumn("_mag_mu", window_mean("mag"))
        .withColumn("_depth_mu", window_mean("depth"))
        .withColumn("_gap_mu", F.when(events >= 2, span / (events - 1)))
    )

    def deviation(name: str, mu: str) -> F.Column:
        n, mean, m2 = F.col(f"{name}_n"), F.col(f"{name}_mean"), F.col(f"{name}_m2")
        return F.sum(F.when(n > 0, m2 + n * (mean - F.col(mu)) * (mean - F.col(mu))))

    out = framed.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("n_complete").alias("n_complete"),
        (F.sum("sum_excess") / F.sum("n_complete")).alias("mean_excess"),
        F.max("max_m").alias("max_m"),
        F.min("t_first").alias("t_first"),
        F.max("t_last").alias("t_last"),
        F.sum("mag_n").alias("_mag_count"),
        F.first("_mag_mu", ignorenulls=True).alias("mean_m"),
        deviation("mag", "_mag_mu").alias("_mag_dev"),
        F.sum("depth_n").alias("_depth_count"),
        F.first("_depth_mu", ignorenulls=True).alias("mean_depth"),
        deviation("depth", "_depth_mu").alias("_depth_dev"),
        F.first("_gap_mu", ignorenulls=True).alias("_gap_mu"),
        F.sum("g_n").alias("_gap_positive"),
        deviation("g", "_gap_mu").alias("_gap_dev"),
    )

    def sample_std(count: str, dev: str) -> F.Column:
        return F.when(
            F.col(count) >= 2, F.sqrt(F.greatest(F.col(dev), F.lit(0.0)) / (F.col(count) - 1))
        )

    zeros = F.col("n") - 1 - F.coalesce(F.col("_gap_positive"), F.lit(0))
    gap_m2 = F.coalesce(F.col("_gap_dev"), F.lit(0.0)) + zeros * F.col("_gap_mu") * F.col("_gap_mu")
    return out.select(
        *keys,
        "n",
        "n_complete",
        "mean_excess",
        "max_m",
        "t_first",
        "t_last",
        "mean_m",
        sample_std("_mag_count", "_mag_dev").alias("std_m"),
        "mean_depth",
        sample_std("_depth_count", "_depth_dev").alias("std_depth"),
        gap_m2.alias("gap_m2"),
    )


class Windowed:
    """A region-tagged catalog prepared for sliding-window work.

    ``events`` needs ``region_id``, ``origin_time``, ``latitude``,
    ``longitude``, ``magnitude`` and ``depth_km``.  Building it runs one
    aggregate pass for the regions' first and last event times, unless the
    caller already knows them (``bounds``).
    """

    def __init__(
        self,
        events: DataFrame,
        regions: Sequence[RegionSettings],
        bounds_from: DataFrame | None = None,
        bounds: Sequence[W.RegionBounds] | None = None,
        labels_from: DataFrame | None = None,
    ):
        self.regions = list(regions)
        self.events = W.with_time_us(events)
        self.labels_from = labels_from
        if bounds is None:
            source = self.events if bounds_from is None else W.with_time_us(bounds_from)
            bounds = W.fit_bounds(source, self.regions)
        self.bounds = list(bounds)
        self.with_bounds = W.attach_bounds(self.events, self.bounds)

    @staticmethod
    def of(events: DataFrame, regions: Sequence[RegionSettings]) -> "Windowed":
        return Windowed(events, regions)

    def within(self, lo_us: int, hi_us: int) -> "Windowed":
        """The same windows over only the events with ``lo_us <= t_us < hi_us``.

        Windows lying inside that span keep exactly their statistics; the
        bounds (anchor and last window) stay those of the whole catalog.
        """
        t = F.col("origin_time")
        keep = (t >= F.timestamp_micros(F.lit(lo_us))) & (t < F.timestamp_micros(F.lit(hi_us)))
        return Windowed(self.events.filter(keep), self.regions, bounds=self.bounds)

    @staticmethod
    def for_catalog(raw: DataFrame, regions: Sequence[RegionSettings]) -> "Windowed":
        """Windows over a stored catalog; the bounds and label passes skip the de-duplication."""
        from faultline.sources.catalog import region_events, region_magnitudes, region_rows

        return Windowed(
            region_events(raw, regions),
            regions,
            bounds_from=region_rows(raw, regions),
            labels_from=region_magnitudes(raw, regions),
        )

    def spine(self) -> DataFrame:
        return W.window_spine(self.events.sparkSession, self.bounds)

    def pairs(self) -> DataFrame:
        return W.assign_windows(self.with_bounds)

    def _labelled(self) -> DataFrame:
        """Windows followed by a large event, from the label rows when given."""
        if self.labels_from is None:
            return W.labelled_windows(self.with_bounds)
        return W.labelled_windows(W.attach_bounds(W.with_time_us(self.labels_from), self.bounds))

    def labels(self) -> DataFrame:
        return W.label_windows(self.spine(), self._labelled())

    def gap_groups(self) -> DataFrame:
        times = W.distinct_times_with_previous(self.events)
        return W.gap_groups(W.attach_bounds(times, self.bounds))

    def regional(
        self, with_gaps: bool = True, with_label: bool = True, windows: DataFrame | None = None
    ) -> DataFrame:
        """Nine regional statistics per window; empty windows included.

        ``windows`` (a ``window_idx`` column) limits the work to those
        windows.
        """
        keys = ["region_id", "window_idx"]
        spine = self.spine()
        groups = range_groups(self.with_bounds, ["region_id"])
        if with_gaps:
            groups = groups.unionByName(self.gap_groups(), allowMissingColumns=True)
        if windows is not None:
            only = windows.select("window_idx").distinct()
            groups = groups.join(only, "window_idx", "left_semi")
            spine = spine.join(only, "window_idx", "left_semi")
        stats = window_stats(groups, keys)
        if not with_gaps:
            stats = stats.withColumn("gap_m2", F.lit(None).cast("double"))
        out = spine.join(stats, keys, "left")
        mean_gap, cv_gap = gap_columns()
        out = out.select(
            "region_id",
            "window_idx",
            "window_start",
            "window_end",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("seismicity_rate_region"),
            b_value_col().alias("b_value_region"),
            F.col("mean_m").alias("mean_magnitude_region"),
            F.col("std_m").alias("std_magnitude_region"),
            F.col("max_m").alias("max_magnitude_region"),
            mean_gap.alias("mean_inter_event_time_region"),
            cv_gap.alias("cv_inter_event_time_region"),
            F.col("mean_depth").alias("mean_depth_region"),
            F.col("std_depth").alias("std_depth_region"),
        )
        if with_label:
            labelled = self._labelled()
            out = out.join(labelled, ["region_id", "window_idx"], "left").withColumn(
                "target_label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
            ).drop("label")
        return out

    def kept(self) -> DataFrame:
        """Windows that can train a model: they have a regional b-value."""
        return self.regional().filter(F.col("b_value_region").isNotNull())

    def cell_pairs(self) -> DataFrame:
        """(event, window) pairs of events that lie in a grid cell."""
        from faultline.operators.grid import with_cells

        return with_cells(self.pairs()).filter(F.col("cell_i").isNotNull())

    def cells(self, windows: DataFrame | None = None) -> DataFrame:
        """Per window and active cell: count, b-value and mean magnitude.

        Events are grouped by cell and window range before being spread over
        their windows, as for the regional statistics.  ``windows`` limits
        the work to those windows, as in :meth:`regional`.
        """
        from faultline.operators.grid import with_cells

        rows = with_cells(self.with_bounds).filter(F.col("cell_i").isNotNull())
        groups = range_groups(rows, ["region_id", "cell_i", "cell_j", "min_cell_events"])
        if windows is not None:
            groups = groups.join(windows.select("window_idx").distinct(), "window_idx", "left_semi")
        grouped = groups.groupBy("region_id", "window_idx", "cell_i", "cell_j", "min_cell_events").agg(
            F.sum("n").alias("seismicity_rate"),
            F.sum("n_complete").alias("n_complete"),
            (F.sum("sum_excess") / F.sum("n_complete")).alias("mean_excess"),
            (F.sum(F.when(F.col("mag_n") > 0, F.col("mag_n") * F.col("mag_mean"))) / F.sum("mag_n")).alias(
                "mean_magnitude"
            ),
        )
        return grouped.filter(F.col("seismicity_rate") >= F.col("min_cell_events")).select(
            "region_id",
            "window_idx",
            "cell_i",
            "cell_j",
            F.col("seismicity_rate").cast("long").alias("seismicity_rate"),
            b_value_col().alias("b_value"),
            "mean_magnitude",
        )
