"""The event service as a source: which requests are sent, and what comes back."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.config import DAY_US
from faultline.sources.event_service import Request, TooManyEvents, answers, read_events

UTC = dt.timezone.utc


def made_up_service(folder: str, limit: int = 1000):
    """One event every 6 hours from 1970 on; notes each request in a file of its own."""

    def fetch(request: Request) -> pa.Table:
        Path(folder, uuid.uuid4().hex).write_text(json.dumps([request.start_us, request.end_us, request.latitude, request.min_magnitude]))
        found = [i for i in range(400) if request.start_us <= i * DAY_US // 4 <= request.end_us]
        found = [i for i in found if request.latitude[0] <= 30 + i % 10 <= request.latitude[1] and i % 5 >= request.min_magnitude]
        if len(found) > limit:
            raise TooManyEvents
        return pa.table(
            {
                "event_id": [f"e{i}" for i in found],
                "origin_time": pa.array([dt.datetime.fromtimestamp(i * 21600, UTC) for i in found], pa.timestamp("us", "UTC")),
                "latitude": pa.array([30.0 + i % 10 for i in found], pa.float64()),
                "longitude": pa.array([0.0] * len(found), pa.float64()),
                "depth_km": pa.array([None] * len(found), pa.float64()),
                "magnitude": pa.array([float(i % 5) for i in found], pa.float64()),
                "magnitude_type": pa.array(["ml"] * len(found), pa.string()),
            }
        )

    return fetch


def requests(folder: Path) -> list:
    return sorted(json.loads(p.read_text()) for p in folder.iterdir())


def test_one_request_for_each_stretch(spark, tmp_path):
    events = read_events(spark, made_up_service(str(tmp_path)), 0, 100 * DAY_US - 1, days=40)
    assert sorted(r["event_id"] for r in events.collect()) == sorted(f"e{i}" for i in range(400))
    assert [r[:2] for r in requests(tmp_path)] == [
        [0, 40 * DAY_US - 1], [40 * DAY_US, 80 * DAY_US - 1], [80 * DAY_US, 100 * DAY_US - 1]
    ]


def test_filters_become_part_of_the_request(spark, tmp_path):
    events = read_events(spark, made_up_service(str(tmp_path)), 0, 100 * DAY_US - 1, days=40)
    since = F.timestamp_micros(F.lit(50 * DAY_US))
    wanted = events.where((F.col("origin_time") > since) & F.col("latitude").between(32, 34) & (F.col("magnitude") >= 3))
    expected = {f"e{i}" for i in range(201, 400) if 2 <= i % 10 <= 4 and i % 5 >= 3}
    assert {r["event_id"] for r in wanted.collect()} == expected
    assert requests(tmp_path) == [
        [50 * DAY_US, 90 * DAY_US - 1, [32.0, 34.0], 3.0], [90 * DAY_US, 100 * DAY_US - 1, [32.0, 34.0], 3.0]
    ]


def test_refused_requests_are_cut(spark, tmp_path):
    events = read_events(spark, made_up_service(str(tmp_path), limit=7), 0, 100 * DAY_US, days=100)
    assert sorted(r["event_id"] for r in events.collect()) == sorted(f"e{i}" for i in range(400))
    with pytest.raises(RuntimeError, match="single instant"):
        list(answers(made_up_service(str(tmp_path), limit=0), Request(0, DAY_US)))


def test_an_empty_time_range(spark, tmp_path):
    assert read_events(spark, made_up_service(str(tmp_path)), 10, 9).count() == 0
