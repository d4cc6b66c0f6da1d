"""Feed streams: exactly-once sinks, order-free merging and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline import tables
from faultline.streaming import feed as FD
from faultline.streaming import jobs as SJ
from faultline.tables import FEED_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(seq, event, op, version, arrive_h, mag, mtype=" ml "):
    return (
        seq, event, "qa", op, version, T0 + dt.timedelta(hours=arrive_h), T0,
        34.0, -118.0, 5.0, mag, mtype,
    )


# Made-up feed: a redelivery, a revision overtaking its first report, a
# delete followed by a late old version, and a NaN magnitude.
FEED = [
    message(1, "a", "upsert", 1, 1, 2.0),
    message(1, "a", "upsert", 1, 1, 2.0),
    message(3, "b", "upsert", 2, 2, 3.5),
    message(2, "b", "upsert", 1, 3, 3.0),
    message(4, "c", "upsert", 1, 4, float("nan"), ""),
    message(5, "d", "upsert", 1, 5, 2.2),
    message(6, "d", "delete", 2, 6, None),
    message(7, "d", "upsert", 1, 7, 2.2),
    message(8, "a", "upsert", 2, 8, 2.4),
]


@pytest.fixture()
def feed_folder(spark):
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    return FD.write_replay_files(df, FD.stream_folder(spark, "test-feed"), 4)


def test_merge_is_order_free_and_applies_deletes(spark):
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    rows = {r["event_id"]: r for r in FD.merge_feed(df).collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert rows["a"]["version"] == 2 and rows["a"]["magnitude"] == 2.4
    assert rows["b"]["version"] == 2 and rows["b"]["magnitude"] == 3.5
    assert rows["c"]["magnitude"] is None and rows["c"]["magnitude_type"] is None
    reversed_rows = FD.merge_feed(spark.createDataFrame(list(reversed(FEED)), FEED_SCHEMA))
    assert sorted(map(tuple, reversed_rows.collect())) == sorted(map(tuple, FD.merge_feed(df).collect()))


def test_stream_upserts_equal_batch_merge(spark, feed_folder):
    base = FD.stream_folder(spark, "test-upserts")
    state = FD.CatalogState(spark, f"{base}/state")
    FD.run_feed_job(spark, feed_folder, state.merge, f"{base}/checkpoint")
    got = sorted(map(tuple, FD.current_catalog(state.read()).collect()))
    want = sorted(map(tuple, FD.merge_feed(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()))
    assert got == want


def test_raw_log_appends_once_even_when_a_batch_is_retried(spark):
    log = FD.RawLog(spark, FD.stream_folder(spark, "test-log") + "/table")
    batch = spark.createDataFrame(FEED, FEED_SCHEMA)
    log.append(batch)
    log.append(batch)
    seqs = [r["seq"] for r in log.read().collect()]
    assert sorted(seqs) == sorted({m[0] for m in FEED})


def test_restart_resumes_without_loss_or_double_application(spark, small):
    got = sorted(map(tuple, SJ.stream_restart_recovery(spark, small, stop_after=1).collect()))
    want = sorted(
        map(tuple, FD.merge_feed(tables.event_feed(spark, small)).select("event_id", "version", "magnitude").collect())
    )
    assert got == want


def test_live_window_features_refresh_partially_and_equal_batch(spark):
    import datetime as dt2

    from faultline.config import DEFAULT_REGION
    from faultline.streaming.jobs import WindowFeatureTable, window_features_of

    # Made-up feed: events every 2 days over a year, arriving in time order,
    # then a revision and a delete of older events.
    rows = []
    for i in range(180):
        t = T0 + dt2.timedelta(days=2 * i)
        rows.append((i + 1, f"e{i}", "qa", "upsert", 1, t + dt2.timedelta(hours=1), t, 34.0, -118.0, 5.0, 2.0 + (i % 7) / 3, "ml"))
    rows.append((500, "e50", "qa", "upsert", 2, T0 + dt2.timedelta(days=400), T0 + dt2.timedelta(days=100), 34.0, -118.0, 5.0, 4.4, "ml"))
    rows.append((501, "e60", "qa", "delete", 2, T0 + dt2.timedelta(days=401), T0 + dt2.timedelta(days=120), 34.0, -118.0, 5.0, None, "ml"))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    folder = FD.write_replay_files(feed, FD.stream_folder(spark, "test-live"), 5)
    base = FD.stream_folder(spark, "test-live-run")
    state = FD.CatalogState(spark, f"{base}/state")
    table = WindowFeatureTable(spark, f"{base}/features", DEFAULT_REGION)

    write, failed = table._write, []

    def write_or_fail(rows, batch_id, full):
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise OSError("made-up failure of a write")
        write(rows, batch_id, full)

    table._write = write_or_fail

    def on_batch(batch, batch_id):
        for _ in range(2):  # a failed batch is tried again on the same table
            changed = state.merge(batch, batch_id, track_changes=True)
            try:
                return table.refresh(FD.current_catalog(state.read()), changed, batch_id)
            except OSError:
                continue

    FD.run_feed_job(spark, folder, on_batch, f"{base}/checkpoint")
    assert failed == [2]
    assert table.partial_refreshes >= 1
    # Only the first batch scans the catalog for its time extent: later
    # changes all lie strictly inside it or extend it.
    assert table.extent_scans == 1
    got = sorted(map(tuple, table.read().collect()))
    want = sorted(map(tuple, window_features_of(FD.merge_feed(feed), DEFAULT_REGION).collect()))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and a[3] == b[3]
        assert (a[2] is None and b[2] is None) or abs(a[2] - b[2]) < 1e-9


def test_live_window_features_start_before_the_first_window_exists(spark):
    import datetime as dt2

    from faultline.config import DEFAULT_REGION
    from faultline.streaming.jobs import WindowFeatureTable, window_features_of

    # Made-up feed whose first file spans less than one window plus horizon.
    rows = []
    for i in range(100):
        t = T0 + dt2.timedelta(days=3 * i)
        rows.append((i + 1, f"e{i}", "qa", "upsert", 1, t, t, 34.0, -118.0, 5.0, 2.5, "ml"))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    base = FD.stream_folder(spark, "test-early")
    folder = f"{base}/feed"
    feed.filter("seq <= 20").coalesce(1).write.parquet(f"{folder}/a")
    feed.filter("seq > 20").coalesce(1).write.parquet(f"{folder}/b")
    state = FD.CatalogState(spark, f"{base}/state")
    table = WindowFeatureTable(spark, f"{base}/features", DEFAULT_REGION)

    def on_batch(batch, batch_id):
        changed = state.merge(batch, batch_id, track_changes=True)
        table.refresh(FD.current_catalog(state.read()), changed, batch_id)

    for part in ("a", "b"):
        FD.run_feed_job(spark, f"{folder}/{part}", on_batch, f"{base}/checkpoint-{part}")
    got = sorted(map(tuple, table.read().collect()))
    want = sorted(map(tuple, window_features_of(FD.merge_feed(feed), DEFAULT_REGION).collect()))
    assert got == want and len(got) > 0


def test_live_cell_features_drop_vanished_cells_and_equal_batch(spark):
    import datetime as dt2

    from faultline.config import DEFAULT_REGION
    from faultline.streaming.jobs import CellFeatureTable, cell_features_of

    # Made-up feed: two busy cells over a year; then every event of the
    # second cell in its first months is deleted (its windows there lose
    # the cell), and one event moves from the first cell to the second.
    rows = []
    for i in range(150):
        t = T0 + dt2.timedelta(days=2 * i)
        lat = 34.1 if i % 2 == 0 else 36.3
        rows.append((i + 1, f"e{i}", "qa", "upsert", 1, t + dt2.timedelta(hours=1), t, lat, -118.2, 5.0, 2.0 + (i % 5) / 2, "ml"))
    seq = 1000
    for i in range(1, 40, 2):
        seq += 1
        t = T0 + dt2.timedelta(days=2 * i)
        rows.append((seq, f"e{i}", "qa", "delete", 2, T0 + dt2.timedelta(days=400), t, 36.3, -118.2, 5.0, None, "ml"))
    rows.append((seq + 1, "e80", "qa", "upsert", 2, T0 + dt2.timedelta(days=401), T0 + dt2.timedelta(days=160), 36.3, -118.2, 5.0, 3.1, "ml"))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    folder = FD.write_replay_files(feed, FD.stream_folder(spark, "test-cells"), 5)
    base = FD.stream_folder(spark, "test-cells-run")
    state = FD.CatalogState(spark, f"{base}/state")
    table = CellFeatureTable(spark, f"{base}/features", DEFAULT_REGION)

    def on_batch(batch, batch_id):
        changed = state.merge(batch, batch_id, track_changes=True)
        table.refresh(FD.current_catalog(state.read()), changed, batch_id)

    FD.run_feed_job(spark, folder, on_batch, f"{base}/checkpoint")
    assert table.partial_refreshes >= 1
    got = sorted(map(tuple, table.read().collect()))
    want = sorted(map(tuple, cell_features_of(FD.merge_feed(feed), DEFAULT_REGION).collect()))
    assert len(got) == len(want) > 0
    assert {r[2] for r in got} == {4, 8}
    for a, b in zip(got, want):
        assert a[:5] == b[:5] and abs(a[6] - b[6]) < 1e-9
        assert (a[5] is None and b[5] is None) or abs(a[5] - b[5]) < 1e-9


def test_stream_cell_features_match_reference_sql(spark, small):
    from compare import same_rows

    from faultline.streaming.feed_sql import STREAM_CELL_FEATURES_SQL

    ok, msg = same_rows(SJ.stream_cell_features(spark, small), STREAM_CELL_FEATURES_SQL, small)
    assert ok, msg


def test_live_window_features_follow_a_deleted_last_event_and_a_moved_first_event(spark):
    import datetime as dt2

    from faultline.config import DEFAULT_REGION
    from faultline.streaming.jobs import WindowFeatureTable, window_features_of

    # Made-up feed: events every 3 days for 300 days, then the last event is
    # deleted and the first one is revised to a later time.
    rows = []
    for i in range(100):
        t = T0 + dt2.timedelta(days=3 * i)
        rows.append((i + 1, f"e{i}", "qa", "upsert", 1, t, t, 34.0, -118.0, 5.0, 2.0 + (i % 4) / 2, "ml"))
    late = T0 + dt2.timedelta(days=400)
    rows.append((200, "e99", "qa", "delete", 2, late, T0 + dt2.timedelta(days=297), 34.0, -118.0, 5.0, None, "ml"))
    rows.append((201, "e0", "qa", "upsert", 2, late + dt2.timedelta(hours=1), T0 + dt2.timedelta(days=4), 34.0, -118.0, 5.0, 3.0, "ml"))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    base = FD.stream_folder(spark, "test-edges")
    folder = f"{base}/feed"
    feed.filter("seq <= 100").coalesce(1).write.parquet(f"{folder}/a")
    feed.filter("seq = 200").coalesce(1).write.parquet(f"{folder}/b")
    feed.filter("seq = 201").coalesce(1).write.parquet(f"{folder}/c")
    state = FD.CatalogState(spark, f"{base}/state")
    table = WindowFeatureTable(spark, f"{base}/features", DEFAULT_REGION)

    def on_batch(batch, batch_id):
        changed = state.merge(batch, batch_id, track_changes=True)
        table.refresh(FD.current_catalog(state.read()), changed, batch_id)

    for part in ("a", "b", "c"):
        FD.run_feed_job(spark, f"{folder}/{part}", on_batch, f"{base}/checkpoint-{part}")
    assert table.extent_scans == 3
    got = sorted(map(tuple, table.read().collect()))
    want = sorted(map(tuple, window_features_of(FD.merge_feed(feed), DEFAULT_REGION).collect()))
    assert got == want and len(got) > 0


def test_stream_window_features_match_reference_sql(spark, small):
    from compare import same_rows

    from faultline.streaming.feed_sql import STREAM_WINDOW_FEATURES_SQL

    ok, msg = same_rows(SJ.stream_window_features(spark, small), STREAM_WINDOW_FEATURES_SQL, small)
    assert ok, msg


def test_watermarked_counts_are_the_same_every_time(spark, small):
    runs = [sorted(map(tuple, SJ.watermarked_window_counts(spark, small).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


def test_a_batch_interrupted_while_writing_loses_no_event(spark, monkeypatch):
    rows = spark.createDataFrame(FEED, FEED_SCHEMA).orderBy("arrived_at").collect()
    state = FD.CatalogState(spark, FD.stream_folder(spark, "test-crash") + "/state", compact_every=2)
    parts = [spark.createDataFrame(rows[i : i + 3], FEED_SCHEMA) for i in (0, 3, 6)]
    state.merge(parts[0], 0)
    with monkeypatch.context() as broken:
        broken.setattr(state, "_compact", lambda upto: (_ for _ in ()).throw(OSError("disk gone")))
        with pytest.raises(OSError):
            state.merge(parts[1], 1)
    for i in (1, 2):
        state.merge(parts[i], i)
    want = FD.merge_feed(spark.createDataFrame(FEED, FEED_SCHEMA))
    assert sorted(map(tuple, FD.current_catalog(state.read()).collect())) == sorted(map(tuple, want.collect()))


def test_a_read_error_is_not_an_empty_state(spark, tmp_path):
    (tmp_path / "state" / "batches" / "batch=0").mkdir(parents=True)
    (tmp_path / "state" / "batches" / "batch=0" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0"):
        FD.CatalogState(spark, f"file://{tmp_path}/state").read().collect()


def test_a_time_span_holds_the_newest_version_of_its_events(spark):
    # Made-up feed: events a day apart; later some move out of the span, some into it, one is deleted.
    def message(seq, event, op, version, day):
        time = T0 + dt.timedelta(days=day)
        return (seq, f"e{event}", "qa", op, version, T0, time, 34.0, -118.0, 5.0, 2.5, "ml")

    state = FD.CatalogState(spark, FD.stream_folder(spark, "test-span"), compact_every=2)
    assert state.read_between(0, 1).isEmpty()
    later = [message(50, 12, "upsert", 2, 90), message(51, 30, "upsert", 2, 13), message(52, 14, "delete", 2, 14)]
    moved_back = [message(60, 12, "upsert", 3, 11), message(61, 15, "upsert", 2, 70)]
    for number, batch in enumerate([[message(i, i, "upsert", 1, i) for i in range(40)], later, moved_back]):
        state.merge(spark.createDataFrame(batch, FEED_SCHEMA), number)
    low, high = T0 + dt.timedelta(days=10), T0 + dt.timedelta(days=20)
    whole = state.read().filter(F.col("origin_time").between(low, high))
    bounds = spark.createDataFrame([(low, high)], "lo timestamp, hi timestamp").select(F.unix_micros("lo"), F.unix_micros("hi"))
    found = sorted(map(tuple, FD.current_catalog(state.read_between(*bounds.first())).collect()))
    assert found == sorted(map(tuple, FD.current_catalog(whole).collect()))
    assert {row[0] for row in found} == {f"e{i}" for i in (10, 11, 12, 13, 16, 17, 18, 19, 20, 30)}
