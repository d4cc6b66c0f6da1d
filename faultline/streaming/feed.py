"""The live event feed as a Structured Streaming job.

Feed messages are event versions: ``upsert`` or ``delete``, with a version
number, an arrival time and a delivery number ``seq``.  Messages can be
redelivered (same ``seq``, identical row), arrive late, and revisions can
overtake older versions.  Every sink here is written with ``foreachBatch``
and is idempotent, so a batch retried after a failure leaves the same tables
as a batch run once:

* the raw log appends only messages whose ``seq`` it does not hold yet; the
  log is partitioned by arrival day and a batch compares only against the
  days it touches;
* the current catalog is a table per batch with the batch's newest versions,
  merged on reading and compacted now and then.  Deleted events stay as
  tombstones, so an older version arriving later cannot bring them back;
  readers filter them out.

Merging keeps, per event, the row with the highest version, then the later
arrival, then the higher ``seq``, which is the same whatever the order of
arrival.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.columns import nan_to_null, trimmed_type, unix_day, us
from faultline.session import checkpoint_dir, read_if_present
from faultline.tables import FEED_SCHEMA

STATE_COLUMNS = [
    "event_id",
    "op",
    "version",
    "arrived_at",
    "seq",
    "origin_time",
    "latitude",
    "longitude",
    "depth_km",
    "magnitude",
    "magnitude_type",
]


def write_replay_files(feed: DataFrame, folder: str, periods: int, files: int = 1) -> str:
    """Land a stored feed for replay: one arrival period after the other.

    A file stream takes files in the order they were written, so each period is
    complete before the next begins; with ``files`` files per batch, a batch is
    one period.  Every period has ``files`` files, written by as many tasks.
    """
    at = F.unix_micros("arrived_at")
    cuts = [i / periods for i in range(1, periods)]
    ends = feed.agg(F.percentile_approx(at, cuts, 10_000).alias("ends")).first()["ends"] if cuts else []
    ends = sorted(set(ends or []))
    for low, high in zip([None, *ends], [*ends, None]):
        rows = feed if low is None else feed.filter(F.col("arrived_at") > F.timestamp_micros(F.lit(low)))
        rows = rows if high is None else rows.filter(F.col("arrived_at") <= F.timestamp_micros(F.lit(high)))
        rows.repartition(files).sortWithinPartitions("arrived_at", "seq").write.mode("append").parquet(folder)
    return folder


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of messages, a fixed number of files per batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def normalized(messages: DataFrame) -> DataFrame:
    """Messages with NaN magnitudes as null and the magnitude type trimmed."""
    return messages.withColumn("magnitude", nan_to_null("magnitude")).withColumn(
        "magnitude_type", trimmed_type("magnitude_type")
    )


def _winner_order() -> F.Column:
    return F.struct(F.col("version"), us("arrived_at"), F.col("seq"))


def latest_versions(messages: DataFrame) -> DataFrame:
    """Per event, the winning message (deletes included, as tombstones)."""
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "event_id"])
    won = messages.groupBy("event_id").agg(F.max_by(payload, _winner_order()).alias("w"))
    return won.select("event_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def current_catalog(state: DataFrame) -> DataFrame:
    """Surviving events of a merged state: tombstones removed."""
    return state.filter(F.col("op") != "delete").select(
        "event_id",
        "origin_time",
        "latitude",
        "longitude",
        "depth_km",
        "magnitude",
        "magnitude_type",
        "version",
    )


def merge_feed(messages: DataFrame) -> DataFrame:
    """Batch form of the upsert job: the current catalog of a whole feed."""
    return current_catalog(latest_versions(normalized(messages.dropDuplicates(["seq"]))))


#: Most event ids that are sent to every task to select their versions.
BROADCAST_IDS = 1_000_000


class RawLog:
    """Append-once log of feed messages, partitioned by arrival day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._seen = False

    def _exists(self) -> bool:
        """Whether the log holds rows; listed only until it has been seen once."""
        if self._seen:
            return True
        self._seen = read_if_present(self.spark, self.path) is not None
        return self._seen

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def append(self, batch: DataFrame) -> None:
        rows = normalized(batch.dropDuplicates(["seq"])).withColumn(
            "arrival_day", unix_day("arrived_at")
        )
        if self._exists():
            days = [r["arrival_day"] for r in rows.select("arrival_day").distinct().collect()]
            if not days:
                return
            held = self.read().filter(F.col("arrival_day").isin(days)).select("arrival_day", "seq")
            rows = rows.join(held, ["arrival_day", "seq"], "left_anti")
        # Range partitioning keeps each task's days contiguous (about one
        # file per day and batch) and still splits a busy day over tasks.
        rows.repartitionByRange("arrival_day", "seq").write.mode("append").partitionBy("arrival_day").parquet(
            self.path
        )


class CatalogState:
    """The merged current catalog, kept as batches of winning versions.

    Every micro-batch adds a folder of its own and never touches another.  Folders
    are numbered by the state and named for the messages they hold, so a batch
    retried after a crash replaces only what it wrote itself, and a stream with
    a new checkpoint adds to what is there.  Reading merges the batches.  Every ``compact_every`` batches the merged catalog is
    written as one new table; it counts from the moment its record is added,
    after the table is complete.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self.spark = spark
        self.path = path
        self.compact_every = compact_every

    def _compacted(self) -> tuple[int, str] | None:
        """Last batch in the newest compacted table, and where it is."""
        records = read_if_present(self.spark, f"{self.path}/compacted")
        newest = records.agg(F.max(F.struct("upto", "table"))).first()[0] if records is not None else None
        return (newest["upto"], newest["table"]) if newest else None

    def _batches(self) -> DataFrame | None:
        schema = _state_schema().add("batch", "long").add("messages", "string")
        return read_if_present(self.spark, f"{self.path}/batches", schema)

    def _number(self, batch_id: int, won: DataFrame) -> tuple[int, str]:
        """The batch's place in the state, the same again when it is retried."""
        row = won.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("seq", "event_id")).alias("digest")).first()
        name = f"{batch_id}_{row['n']}_{row['digest']}"
        batches = self._batches()
        if batches is None:
            return 0, name
        same = F.max(F.when(F.col("messages") == name, F.col("batch")))
        known = batches.agg(same.alias("same"), F.max("batch").alias("last")).first()
        return (known["same"] if known["same"] is not None else (known["last"] or 0) + 1), name

    def read(self, before: int | None = None) -> DataFrame:
        """Newest version of every event; ``before`` leaves out that batch and later ones."""
        return latest_versions(self._versions(before))

    def read_between(self, lo_us: int, hi_us: int) -> DataFrame:
        """Newest version of the events whose origin time lies from ``lo_us`` to ``hi_us``.

        Such an event has a version in that span, which the files are searched for
        by time; only the versions of the events found are merged.
        """
        versions = self._versions()
        span = F.col("origin_time").between(*(F.timestamp_micros(F.lit(t)) for t in (lo_us, hi_us)))
        ids = versions.filter(span).select("event_id").distinct().checkpoint()
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        return latest_versions(versions.join(ids, "event_id", "left_semi")).filter(span)

    def _versions(self, before: int | None = None) -> DataFrame:
        """Every stored version since the last compaction, and the compacted catalog."""
        batches = self._batches()
        if batches is None:
            return self.spark.createDataFrame([], _state_schema())
        if before is not None:
            batches = batches.filter(F.col("batch") < before)
        done = self._compacted()
        if done and (before is None or done[0] < before):
            table = self.spark.read.schema(_state_schema()).parquet(done[1])
            later = batches.filter(F.col("batch") > done[0]).select(*STATE_COLUMNS)
            return table.unionByName(later)
        return batches.select(*STATE_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: int, track_changes: bool = False) -> DataFrame | None:
        """Add a batch of messages; its cost follows the batch, not the catalog.

        With ``track_changes``, returns the changed events before and after the
        merge (their time and place, and ``side`` 'before' or 'after');
        otherwise, or for an empty batch, returns None.
        """
        won = latest_versions(normalized(batch.dropDuplicates(["seq"])))
        if won.isEmpty():
            return None
        number, name = self._number(batch_id, won)
        target = f"{self.path}/batches/batch={number}/messages={name}"
        won.sortWithinPartitions("origin_time").write.mode("overwrite").parquet(target)
        written = self.spark.read.schema(_state_schema()).parquet(target)
        changed = None
        if track_changes:
            ids, where = written.select("event_id"), ["op", "origin_time", "latitude", "longitude"]
            held = latest_versions(self._versions(before=number).join(ids, "event_id", "left_semi"))
            after = latest_versions(held.unionByName(written))
            changed = (
                held.select(*where, F.lit("before").alias("side"))
                .unionByName(after.select(*where, F.lit("after").alias("side")))
                .checkpoint()
            )
        if (number + 1) % self.compact_every == 0:
            self._compact(number)
        return changed

    def _compact(self, upto: int) -> None:
        table = f"{self.path}/tables/{uuid.uuid4().hex}"
        self.read(before=upto + 1).repartitionByRange("origin_time").sortWithinPartitions("origin_time").write.parquet(table)
        record = self.spark.createDataFrame([(upto, table)], "upto long, table string")
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/compacted")


def _state_schema() -> T.StructType:
    fields = {f.name: f for f in FEED_SCHEMA.fields}
    return T.StructType([fields[c] for c in STATE_COLUMNS])


def stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one streaming job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:8]}"


def run_feed_job(
    spark: SparkSession,
    source_folder: str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Run the feed stream over everything available now, then stop.

    Offsets and commits go to ``checkpoint``; a restart with the same folder
    resumes after the last committed batch and re-runs an uncommitted one.
    """
    query = (
        read_feed_stream(spark, source_folder, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

