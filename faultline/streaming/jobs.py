"""Feed jobs: the raw log, the merged catalog, live window features and nowcasts.

Each job replays the stored feed as arrival-ordered files through a
Structured Streaming query with a checkpoint, so the same code serves a live
landing folder: point ``source_folder`` at it instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import tables
from faultline.config import DEFAULT_REGION, RegionSettings
from faultline.functions.columns import timestamp_from_us
from faultline.operators import models as ML
from faultline.operators import serving as SV
from faultline.operators import vocabulary as V
from faultline.operators import windows as W
from faultline.operators.features import Windowed
from faultline.sources.catalog import in_box
from faultline.streaming import feed as FD

# Arrival periods of a replayed feed; each is one micro-batch.
REPLAY_PERIODS = 8


def replay_folder(spark: SparkSession, root: str, periods: int = REPLAY_PERIODS) -> tuple[str, int]:
    """Land the stored feed in arrival order: its folder and the files of a period."""
    folder = FD.stream_folder(spark, "feed-replay")
    feed = tables.event_feed(spark, root)
    # enough rows that no task is left without any, which would write no file
    files = max(1, min(spark.sparkContext.defaultParallelism, feed.count() // (periods * 10_000)))
    return FD.write_replay_files(feed, folder, periods, files), files


def _follow(spark: SparkSession, root: str, on_batch, checkpoint: str) -> None:
    folder, files = replay_folder(spark, root)
    FD.run_feed_job(spark, folder, on_batch, checkpoint, files)


def stream_catalog_append(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed log with every delivered message once, however often it arrived."""
    base = FD.stream_folder(spark, "raw-log")
    log = FD.RawLog(spark, f"{base}/table")
    _follow(spark, root, lambda df, _: log.append(df), f"{base}/checkpoint")
    return log.read().select(
        "seq", "event_id", "op", "version", "arrived_at", "origin_time", "magnitude"
    )


def apply_feed_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog of the feed: newest version per event, deleted events absent."""
    base = FD.stream_folder(spark, "catalog")
    state = FD.CatalogState(spark, f"{base}/state")
    _follow(spark, root, state.merge, f"{base}/checkpoint")
    return FD.current_catalog(state.read())


def region_feed_events(catalog: DataFrame, settings: RegionSettings) -> DataFrame:
    """Surviving feed events with a time inside the region box."""
    return catalog.filter(F.col("origin_time").isNotNull() & in_box(settings)).withColumn(
        "region_id", F.lit(settings.region_id).cast("long")
    )


def window_features_of(catalog: DataFrame, settings: RegionSettings) -> DataFrame:
    """Count, b-value and largest magnitude of every window of a merged catalog."""
    w = Windowed.of(region_feed_events(catalog, settings), [settings])
    reg = w.regional(with_gaps=False, with_label=False)
    return reg.select(
        "window_end",
        F.col("seismicity_rate_region").alias("seismicity_rate"),
        F.col("b_value_region").alias("b_value"),
        F.col("max_magnitude_region").alias("max_magnitude"),
    )


def cell_features_of(catalog: DataFrame, settings: RegionSettings) -> DataFrame:
    """Per window and active cell of a merged catalog: count, b-value and mean magnitude."""
    w = Windowed.of(region_feed_events(catalog, settings), [settings])
    cells = w.cells().select("window_idx", *CellFeatureTable.CELL_COLUMNS)
    if not w.bounds:
        return cells.withColumn("window_end", F.lit(None).cast("timestamp"))
    b = w.bounds[0]
    end = F.lit(b.t0_us) + F.col("window_idx") * F.lit(b.settings.step_us) + F.lit(b.settings.window_us)
    return cells.select("window_idx", timestamp_from_us(end).alias("window_end"), *CellFeatureTable.CELL_COLUMNS)


class WindowFeatureTable:
    """Window features of a merged feed catalog, refreshed where a batch changed events.

    Rows live in blocks of consecutive windows.  A batch recomputes only the
    windows holding a changed event (before or after its change), reading
    only events inside those windows' time span, and rewrites only their
    blocks; when the region's first event time moves, window indexes shift
    and every window is recomputed.  The region's time extent is carried
    from batch to batch rather than re-aggregated over the whole catalog.
    """

    BLOCK = 256
    EMPTY = "window_end timestamp, seismicity_rate long, b_value double, max_magnitude double"

    def __init__(self, spark: SparkSession, path: str, settings: RegionSettings):
        self.spark = spark
        self.path = path
        self.settings = settings
        self.bounds: tuple[int, int] | None = None
        self.extent: tuple[int, int] | None = None
        self.full_refreshes = 0
        self.partial_refreshes = 0
        self.extent_scans = 0
        self.written = False

    def _extent(self, events: DataFrame, changed: DataFrame | None) -> tuple[int, int] | None:
        """First and last event time (microseconds) of the region after a batch.

        Derived from the batch's changed events alone, unless one of them
        sat at the first or last time before the batch (it may have moved or
        gone), which takes one pass over the merged catalog.
        """
        if self.extent is not None and changed is not None:
            t0, tmax = self.extent
            live = region_feed_events(changed.filter(F.col("op") != "delete"), self.settings)
            t = F.unix_micros("origin_time")
            after = F.col("side") == "after"
            row = live.agg(
                F.count_if(~after & ((t <= F.lit(t0)) | (t >= F.lit(tmax)))).alias("edge"),
                F.min(F.when(after, t)).alias("lo"),
                F.max(F.when(after, t)).alias("hi"),
            ).collect()[0]
            if row["edge"] == 0:
                lo = t0 if row["lo"] is None else min(t0, int(row["lo"]))
                hi = tmax if row["hi"] is None else max(tmax, int(row["hi"]))
                return lo, hi
        self.extent_scans += 1
        found = W.fit_bounds(W.with_time_us(events), [self.settings])
        return (found[0].t0_us, found[0].tmax_us) if found else None

    def _features(self, w: Windowed, only: DataFrame | None = None) -> DataFrame:
        reg = w.regional(with_gaps=False, with_label=False, windows=only)
        return reg.select(
            "window_idx",
            "window_end",
            F.col("seismicity_rate_region").alias("seismicity_rate"),
            F.col("b_value_region").alias("b_value"),
            F.col("max_magnitude_region").alias("max_magnitude"),
        ).withColumn("block", F.floor(F.col("window_idx") / F.lit(self.BLOCK)).cast("long"))

    def _write(self, rows: DataFrame, batch_id: int, full: bool) -> None:
        staged = f"{self.path}_staging/batch={batch_id}"
        rows.write.mode("overwrite").parquet(staged)
        writer = self.spark.read.parquet(staged).repartition("block").write.mode("overwrite")
        if not full:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("block").parquet(self.path)
        self.written |= not self.spark.read.parquet(staged).isEmpty()

    def refresh(
        self,
        catalog: DataFrame,
        changed: DataFrame | None,
        batch_id: int,
        between: Callable[[int, int], DataFrame] | None = None,
    ) -> None:
        """Bring the table up to date after a batch changed ``changed`` events.

        ``between`` reads the catalog's events in a time span (us), where that is
        cheaper than to filter the whole ``catalog``.
        The new time range is remembered only once the rows are written, so a
        batch that is tried again finds the same windows to be missing.
        """
        events = region_feed_events(catalog, self.settings)
        extent = self._extent(events, changed)
        self.bounds = self._refresh(events, extent, changed, batch_id, between)
        self.extent = extent

    def _refresh(
        self,
        events: DataFrame,
        extent: tuple[int, int] | None,
        changed: DataFrame | None,
        batch_id: int,
        between: Callable[[int, int], DataFrame] | None,
    ) -> tuple[int, int] | None:
        """Write what changed; returns the first event time and the last window."""
        bounds = [] if extent is None else [W.RegionBounds(self.settings, *extent)]
        w = Windowed(events, [self.settings], bounds=bounds)
        now = (w.bounds[0].t0_us, w.bounds[0].k_max) if w.bounds else None
        before = self.bounds
        anchor_moved = now is None or before is None or now[0] != before[0]
        if anchor_moved or changed is None or now[1] < before[1] or before[1] < 0:
            self.full_refreshes += 1
            self._write(self._features(w), batch_id, full=True)
            return now
        moved = region_feed_events(changed.filter(F.col("origin_time").isNotNull()), self.settings)
        affected = W.assign_windows(W.attach_bounds(W.with_time_us(moved), w.bounds)).select("window_idx")
        if now[1] > before[1]:
            new_windows = self.spark.range(before[1] + 1, now[1] + 1).select(F.col("id").alias("window_idx"))
            affected = affected.unionByName(new_windows)
        affected = affected.distinct()
        span = affected.agg(
            F.count(F.lit(1)).alias("n"), F.min("window_idx").alias("lo"), F.max("window_idx").alias("hi")
        ).collect()[0]
        n = span["n"]
        if n == 0:
            return now
        self.partial_refreshes += 1
        # Only events inside the affected windows' time span can reach them.
        s = self.settings
        t0 = w.bounds[0].t0_us
        lo_us = t0 + int(span["lo"]) * s.step_us
        hi_us = t0 + int(span["hi"]) * s.step_us + s.window_us
        if between:
            w = Windowed(region_feed_events(between(lo_us, hi_us), s), [s], bounds=bounds)
        fresh = self._features(w.within(lo_us, hi_us), only=affected)
        # Every affected window has a fresh row, so its blocks are the ones rewritten.
        blocks = affected.select(F.floor(F.col("window_idx") / F.lit(self.BLOCK)).cast("long").alias("block")).distinct()
        kept = (
            self.spark.read.parquet(self.path)
            .join(blocks, "block", "left_semi")
            .join(affected, "window_idx", "left_anti")
        )
        self._write(kept.unionByName(fresh), batch_id, full=False)
        return now

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(
            "window_end", "seismicity_rate", "b_value", "max_magnitude"
        )


class CellFeatureTable(WindowFeatureTable):
    """Per-cell window features of a merged feed catalog, refreshed like the regional table.

    A refreshed window may lose all of its cells, so every window also
    stores one marker row without a cell: each rewritten block then holds
    rows, and a block whose cells all vanished is still replaced.
    """

    CELL_COLUMNS = ["cell_i", "cell_j", "seismicity_rate", "b_value", "mean_magnitude"]
    EMPTY = (
        "window_idx long, window_end timestamp, cell_i int, cell_j int, "
        "seismicity_rate long, b_value double, mean_magnitude double"
    )

    def _features(self, w: Windowed, only: DataFrame | None = None) -> DataFrame:
        cells = w.cells(windows=only).select("window_idx", *self.CELL_COLUMNS)
        spine = w.spine().select("window_idx")
        if only is not None:
            spine = spine.join(only.select("window_idx").distinct(), "window_idx", "left_semi")
        types = {f.name: f.dataType for f in cells.schema.fields}
        markers = spine.select("window_idx", *[F.lit(None).cast(types[c]).alias(c) for c in self.CELL_COLUMNS])
        b = w.bounds[0]
        start = F.lit(b.t0_us) + F.col("window_idx") * F.lit(b.settings.step_us)
        return (
            cells.unionByName(markers)
            .withColumn("window_end", timestamp_from_us(start + F.lit(b.settings.window_us)))
            .withColumn("block", F.floor(F.col("window_idx") / F.lit(self.BLOCK)).cast("long"))
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.path)
            .filter(F.col("cell_i").isNotNull())
            .select("window_idx", "window_end", *self.CELL_COLUMNS)
        )


def _run_feature_table(spark: SparkSession, root: str, table: WindowFeatureTable, base: str) -> None:
    """Follow the feed, merging each batch into the catalog state and refreshing ``table``."""
    state = FD.CatalogState(spark, f"{base}/state")

    def between(lo_us: int, hi_us: int) -> DataFrame:
        return FD.current_catalog(state.read_between(lo_us, hi_us))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = state.merge(batch, batch_id, track_changes=True)
        table.refresh(FD.current_catalog(state.read()), changed, batch_id, between)

    _follow(spark, root, on_batch, f"{base}/checkpoint")


def stream_cell_features(spark: SparkSession, root: str) -> DataFrame:
    """Per window and active 0.5-degree cell, kept current as the feed arrives.

    At the end it equals the batch cell features over the merged feed
    catalog: count, b-value and mean magnitude of every cell reaching the
    region's minimum event count.
    """
    base = FD.stream_folder(spark, "cell-features")
    table = CellFeatureTable(spark, f"{base}/features", DEFAULT_REGION)
    _run_feature_table(spark, root, table, base)
    return table.read() if table.written else spark.createDataFrame([], CellFeatureTable.EMPTY)


def stream_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Window features kept current as the feed arrives; equal to the batch result at the end."""
    base = FD.stream_folder(spark, "window-features")
    table = WindowFeatureTable(spark, f"{base}/features", DEFAULT_REGION)
    _run_feature_table(spark, root, table, base)
    return table.read() if table.written else spark.createDataFrame([], WindowFeatureTable.EMPTY)


NOWCASTS = "batch_id long, window_end timestamp, events long, probability double, prediction int"


def latest_nowcast(catalog: DataFrame, bundle: ML.Bundle, batch_id: int) -> DataFrame:
    """Score the trailing window ending at the latest surviving event of the region.

    Only the window's own events are read past the first aggregate, so the
    per-batch cost follows the window, not the whole merged catalog.
    """
    settings = bundle.settings
    events = region_feed_events(catalog, settings)
    spark = catalog.sparkSession
    as_of_us = events.select(F.max(F.unix_micros("origin_time")).alias("t")).collect()[0]["t"]
    if as_of_us is None:
        return spark.createDataFrame([], NOWCASTS)
    recent = events.filter(F.col("origin_time") >= F.timestamp_micros(F.lit(as_of_us - settings.window_us)))
    request = spark.createDataFrame(
        [(batch_id, settings.region_id, None)], "request_id long, region_id long, threshold double"
    ).withColumn("as_of", F.timestamp_micros(F.lit(as_of_us)))
    regional, cells = SV.trailing_features(request, recent, settings)
    long_rows = SV.long_request_features(regional, cells, settings)
    aligned = V.align_to_vocabulary(long_rows, ["request_id"], bundle.vocabulary.names)
    rows = regional.select("request_id", "window_end", F.col("seismicity_rate_region").alias("events")).join(
        aligned, "request_id"
    )
    scored = ML.score(bundle.model, rows)
    return scored.select(
        F.col("request_id").alias("batch_id"),
        "window_end",
        "events",
        "probability",
        (F.col("probability") >= F.lit(bundle.threshold)).cast("int").alias("prediction"),
    )


def nowcast_stream(spark: SparkSession, root: str) -> DataFrame:
    """Re-score the latest trailing window after every feed batch; the last nowcast.

    No row when the last window has too few events, whatever earlier ones gave.
    """
    from faultline.plans.model_jobs import trained_bundle

    _, path = trained_bundle(spark, root)
    bundle = ML.load_bundle(spark, path)
    base = FD.stream_folder(spark, "nowcasts")
    state = FD.CatalogState(spark, f"{base}/state")
    out = f"{base}/nowcasts"
    last = -1

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        last = batch_id
        state.merge(batch, batch_id)
        latest = latest_nowcast(FD.current_catalog(state.read()), bundle, batch_id)
        latest.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _follow(spark, root, on_batch, f"{base}/checkpoint")
    nowcasts = spark.read.schema(NOWCASTS).parquet(out)
    return nowcasts.filter(F.col("batch_id") == last).select("window_end", "events", "probability", "prediction")


class _StopAfter:
    """Batch handler that stops the query once, after a given batch has written its output."""

    def __init__(self, handler, stop_after: int):
        self.handler = handler
        self.stop_after = stop_after
        self.stopped = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.handler(batch, batch_id)
        if not self.stopped and batch_id >= self.stop_after:
            self.stopped = True
            raise RuntimeError(f"feed job stopped after batch {batch_id}")


def stream_restart_recovery(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Stop the feed job mid-stream, restart it from its checkpoint, and let it finish.

    The job is stopped after a batch has written its tables but before the
    batch is committed, the worst moment; the restart re-runs that batch, and
    the idempotent sinks absorb it.  The merged catalog equals one
    uninterrupted run.
    """
    base = FD.stream_folder(spark, "restart")
    log = FD.RawLog(spark, f"{base}/raw")
    state = FD.CatalogState(spark, f"{base}/state")
    source, files = replay_folder(spark, root)

    def both(batch: DataFrame, batch_id: int) -> None:
        log.append(batch)
        state.merge(batch, batch_id)

    first = _StopAfter(both, stop_after)
    try:
        FD.run_feed_job(spark, source, first, f"{base}/checkpoint", files)
    except Exception:
        if not first.stopped:
            raise
    FD.run_feed_job(spark, source, both, f"{base}/checkpoint", files)
    return FD.current_catalog(state.read()).select("event_id", "version", "magnitude")


def late_arrival_report(spark: SparkSession, root: str, step_days: int = 7) -> DataFrame:
    """Events whose first report arrived more than one step after their origin time."""
    msgs = tables.event_feed(spark, root).dropDuplicates(["seq"])
    per_event = msgs.groupBy("event_id").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.min_by(F.col("origin_time"), F.struct(F.col("version"), F.col("arrived_at"))).alias("origin_time"),
    )
    delay = (F.unix_micros("first_arrival") - F.unix_micros("origin_time")) / F.lit(1e6)
    return per_event.select(
        "event_id", "origin_time", "first_arrival", delay.alias("delay_s")
    ).filter(F.col("delay_s") > step_days * 86400)


def watermarked_window_counts(
    spark: SparkSession, root: str, delay: str = "7 days", settings: RegionSettings = DEFAULT_REGION
) -> DataFrame:
    """Events per 90-day window of the feed, closed on a watermark; later arrivals are dropped.

    Windows slide every 7 days from the region's catalog start.  A window is
    emitted once the watermark (latest origin time seen minus ``delay``)
    passes its end; events arriving after that do not count.
    """
    start_days = _catalog_start_offset_days(spark, root, settings)
    base = FD.stream_folder(spark, "watermarked")
    out = f"{base}/counts"
    folder, files = replay_folder(spark, root)
    window = F.window(
        "origin_time", f"{settings.window_days} days", f"{settings.step_days} days", f"{start_days} days"
    )
    # one row per event and window, kept until the window closes: revisions and
    # redelivered messages count once, and only closed windows turn events away
    events = (
        FD.read_feed_stream(spark, folder, files)
        .filter(F.col("origin_time").isNotNull() & in_box(settings) & (F.col("op") == "upsert"))
        .withWatermark("origin_time", delay)
        .select("event_id", window.alias("window"))
        .dropDuplicates(["event_id", "window"])
    )
    counts = events.groupBy("window").agg(F.count(F.lit(1)).alias("events"))
    query = (
        counts.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
        )
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, events long").parquet(out)


def _catalog_start_offset_days(spark: SparkSession, root: str, settings: RegionSettings) -> int:
    """Offset of the region's catalog start within the 7-day slide, in whole days."""
    from faultline.config import DAY_US

    row = (
        tables.seismic_regions(spark, root)
        .filter(F.col("region_id") == settings.region_id)
        .select(F.unix_micros("catalog_start").alias("us"))
        .collect()
    )
    if not row or row[0]["us"] is None:
        return 0
    return int((row[0]["us"] // DAY_US) % settings.step_days)
