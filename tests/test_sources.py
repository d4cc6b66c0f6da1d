"""Sources and sinks: the text export round trip and landed service responses."""

from __future__ import annotations

from faultline import tables
from faultline.plans import catalog_jobs
from faultline.session import table_path
from faultline.sources import catalog as cat
from faultline.sources import service


def test_text_export_round_trip(spark, small):
    exported = catalog_jobs.export_catalog_csv(spark, small)
    back = cat.read_catalog_export(spark, table_path(spark, "catalog_csv"))
    key = "row_index"
    a = [tuple(r) for r in exported.orderBy(key).collect()]
    b = [tuple(r) for r in back.orderBy(key).collect()]
    assert a == b
    assert [r[0] for r in a] == list(range(len(a)))


def test_parquet_copy_is_partitioned_by_year(spark, small):
    catalog_jobs.export_catalog_csv(spark, small)
    by_year = spark.read.parquet(table_path(spark, "catalog_by_year"))
    assert "year" in by_year.columns
    bad = by_year.filter("origin_time IS NOT NULL AND year(origin_time) <> year").count()
    assert bad == 0


def test_landed_json_responses_read_back_with_the_nested_schema(spark, small, tmp_path):
    raw = tables.service_events(spark, small)
    folder = str(tmp_path / "landed")
    raw.write.json(folder)
    back = service.read_landed_responses(spark, folder, fmt="json")
    order = ["event_id", "chunk_start"]
    a = [tuple(r) for r in service.flatten_events(raw).orderBy(*order).collect()]
    b = [tuple(r) for r in service.flatten_events(back).orderBy(*order).collect()]
    assert a == b


def test_empty_chunks_are_reported(spark, small):
    raw = tables.service_events(spark, small)
    starts = [r[0] for r in raw.select("chunk_start").distinct().orderBy("chunk_start").collect()]
    dropped = raw.filter(raw.chunk_start != starts[1])
    missing = service.empty_chunks(dropped).collect()
    assert [r["chunk_start"] for r in missing] == [starts[1]]


def test_training_catalog_falls_back_to_an_ingest(spark, small, tmp_path):
    import os
    import shutil

    from faultline.plans.catalog_jobs import stored_or_ingested

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("service_events", "seismic_regions"):
        source = os.path.join(small, f"{name}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, folder / f"{name}.parquet")
        else:
            shutil.copy(source, folder / f"{name}.parquet")
    got = stored_or_ingested(spark, str(folder))
    assert got.columns == [f.name for f in tables.CATALOG_SCHEMA.fields]
    assert got.count() == tables.service_events(spark, small).select("event_id").distinct().count()
    stored = stored_or_ingested(spark, small)
    assert stored.count() == tables.quake_catalog(spark, small).count()
