"""Results that later calls and later applications find: ingested catalogs and model bundles."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from faultline.plans import catalog_jobs, model_jobs, serving_jobs, window_jobs
from faultline.session import STORE_CONF, files_digest, published, store_path
from faultline.sources.catalog import clean_catalog, read_catalog_text


@pytest.fixture()
def store(spark, tmp_path):
    spark.conf.set(STORE_CONF, f"file://{tmp_path}/store")
    yield
    spark.conf.unset(STORE_CONF)


def test_a_second_call_reads_the_ingested_catalog(spark, small, store, tmp_path, monkeypatch):
    shutil.copytree(small, tmp_path / "tables", ignore=shutil.ignore_patterns("quake_catalog*", "documents*", "pages*"))
    first = catalog_jobs.load_or_ingest_catalog(spark, str(tmp_path / "tables"))
    expected = first.count()
    monkeypatch.setattr(catalog_jobs, "ingest_service_events", None)
    assert catalog_jobs.load_or_ingest_catalog(spark, str(tmp_path / "tables")).count() == expected == first.count() > 0


def test_a_daily_nowcast_without_a_stored_bundle_is_an_error(spark, small, store):
    with pytest.raises(RuntimeError, match="no stored model bundle"):
        serving_jobs.daily_nowcast(spark, small)


def test_a_replaced_catalog_leads_to_a_new_fingerprint(spark, tmp_path):
    path = f"file://{tmp_path}/quake_catalog.parquet"
    spark.range(10).coalesce(1).write.parquet(path)
    (part,) = (tmp_path / "quake_catalog.parquet").glob("*.parquet")
    first = files_digest(spark.read.parquet(path))
    assert files_digest(spark.read.parquet(path)) == first
    spark.range(20).coalesce(1).write.parquet(f"file://{tmp_path}/other")
    (other,) = (tmp_path / "other").glob("*.parquet")
    shutil.copyfile(other, part)
    (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    assert files_digest(spark.read.parquet(path)) != first


def test_a_refresh_builds_on_the_last_one(spark, small, store):
    first = catalog_jobs.refresh_catalog(spark, small)
    path = published(spark, next(p.name for p in _stored(spark) if p.name.startswith("refreshed_catalog")))
    second = catalog_jobs.refresh_catalog(spark, small)
    assert published(spark, _stored(spark)[0].name) != path
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty() and not first.isEmpty()


def test_cross_validation_reports_each_fold(spark, small):
    rows = model_jobs.resampled_cross_validation(spark, small, rounds=1).collect()
    total = model_jobs.prepare(spark, small).train.count()
    assert [r["fold"] for r in rows] == list(range(5)) and sum(r["validation_rows"] for r in rows) == total
    assert all(r["fit_rows"] + r["validation_rows"] == total and r["synthetic_rows"] > 0 and 0 <= r["f1"] <= 1 for r in rows)


def _stored(spark):
    return sorted(Path(store_path(spark, "").removeprefix("file://")).iterdir())


def test_alerts_are_added_to_those_of_earlier_applications(spark, small, store, monkeypatch):
    rows = [(7, dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 31, 12), 0.12345, 1), (8, dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 31), 0.5, 0)]
    scored = spark.createDataFrame(rows, "request_id long, window_start timestamp, window_end timestamp, probability double, prediction int")
    monkeypatch.setattr(serving_jobs, "nowcast_batch", lambda spark, root: scored)
    for _ in range(2):
        serving_jobs.nowcast_alerts(spark, small)
    stored = sorted(map(tuple, spark.read.parquet(store_path(spark, "alerts")).collect()))
    assert stored[::2] == stored[1::2] == [
        (7, "2020-01-01", "2020-03-31", "0.1235", 6.0, 30, "ALERT"),
        (8, "2020-01-01", "2020-03-31", "0.5000", 6.0, 30, "no alert"),
    ]


def test_text_catalog_with_six_columns(spark, tmp_path):
    header = "origin_time,latitude,longitude,depth_km,magnitude,magnitude_type\n"
    (tmp_path / "catalog.csv").write_text(header + '2005-01-01 00:00:12.34,34.5,-118.25,7.1,"\t2.5\t",ml\n')
    row = clean_catalog(read_catalog_text(spark, f"file://{tmp_path}/catalog.csv")).first()
    assert row["origin_time"] == dt.datetime(2005, 1, 1, 0, 0, 12, 340_000)
    assert (row["latitude"], row["depth_km"], row["magnitude"], row["event_id"]) == (34.5, 7.1, 2.5, None)


def test_an_imported_catalog_keeps_every_row_and_can_be_trained_on(spark, store, tmp_path):
    (tmp_path / "catalog.csv").write_text(
        "note,magnitude,origin_time,latitude,longitude,depth_km,magnitude_type\n"
        'x,"2,5",2005-01-01T00:00:12,34.5,-118.25,7.1,\n'
        "x,2.5,2005-01-01 00:00:12,34.5,-118.25,abc,ML\n"
        "x,2.5,,34.5,-118.25,,ML\n"
    )
    rows = catalog_jobs.import_catalog(spark, f"file://{tmp_path}/catalog.csv").collect()
    time = dt.datetime(2005, 1, 1, 0, 0, 12)
    assert {tuple(r) for r in rows} == {
        (time, 34.5, -118.25, 7.1, None, None),
        (time, 34.5, -118.25, None, 2.5, "ML"),
        (None, 34.5, -118.25, None, 2.5, "ML"),
    }
    assert window_jobs.catalog_bounds(spark, published(spark, "imported_catalog")).first()["events"] == 2


def test_bounds_of_a_region_without_events(spark, small, tmp_path):
    spark.read.parquet(f"{small}/quake_catalog.parquet").limit(0).write.parquet(f"file://{tmp_path}/quake_catalog.parquet")
    assert [tuple(r) for r in window_jobs.catalog_bounds(spark, f"file://{tmp_path}").collect()] == [(0, None, None)]
