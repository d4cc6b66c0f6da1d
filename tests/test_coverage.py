"""Gaps between time ranges and activity in boxes against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest

from compare import same_rows
from faultline.operators import coverage
from faultline.operators.coverage import activity_in_boxes, uncovered
from faultline.plans.catalog_jobs import catalog_gaps
from faultline.plans.catalog_sql import CATALOG_GAPS_SQL


@pytest.mark.parametrize("seed", range(4))
def test_gaps_between_ranges_of_any_length(spark, seed):
    rng = random.Random(seed)
    starts = [rng.randrange(-20, 300) for _ in range(seed * 12)]
    ranges = [(s, s + rng.choice([-3, 0, 1, 5, 30])) for s in starts] + [(5, None), (None, 9)]
    free = [all(a is None or b is None or not a <= t < b for a, b in ranges) for t in range(250)]
    expected = []
    for t in range(250):
        if free[t] and (t == 0 or not free[t - 1]):
            expected.append([t, t])
        if free[t]:
            expected[-1][1] = t + 1
    found = uncovered(spark.createDataFrame(ranges, "start_us long, end_us long"), 0, 250)
    assert sorted(map(list, found.collect())) == expected


def test_gaps_equal_their_sql(spark, small, odd):
    for root in (small, odd):
        ok, msg = same_rows(catalog_gaps(spark, root), CATALOG_GAPS_SQL, root)
        assert ok, msg


def test_boxes_and_events_crowded_in_one_square_are_not_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(coverage, "PLACES", 30_000)
    events = spark.range(90_000).selectExpr(
        "10 + (id % 300) / 1000D AS latitude", "20 + (id div 300) / 1000D AS longitude",
        "CAST(id % 7 AS double) AS magnitude", "timestamp_seconds(id) AS origin_time",
    )
    # every box holds 250 x 100 of these places, so all pairs would be half a billion
    boxes = spark.range(20_000).selectExpr(
        "id", "10.0245D AS lat_min", "10.2745D AS lat_max", "20.0995D - id / 1e9D AS lon_min", "20.1995D AS lon_max"
    )
    began = time.monotonic()
    found = activity_in_boxes(events, boxes).groupBy("events", "max_magnitude", "last_event").count().collect()
    last = dt.datetime.fromtimestamp(199 * 300 + 274)
    assert [tuple(r) for r in found] == [(25_000, 6.0, last, 20_000)]
    assert time.monotonic() - began < 60


def test_twenty_thousand_boxes(spark):
    rng = random.Random(1)
    times = [dt.datetime(2020, 1, 1) + dt.timedelta(hours=i) for i in range(300)]
    events = [(round(rng.uniform(-2, 2), 1), round(rng.uniform(178, 180), 1), rng.choice([None, 1.5, 4.0]), t) for t in times]
    boxes = []
    for i in range(20_000):
        a, b = round(rng.uniform(-2, 2), 1), round(rng.uniform(178, 180), 1)
        boxes.append((i, a, a + rng.choice([0.0, 0.3, 1.1]), b, b + 0.5))
    found = activity_in_boxes(
        spark.createDataFrame(events, "latitude double, longitude double, magnitude double, origin_time timestamp"),
        spark.createDataFrame(boxes, "site long, lat_min double, lat_max double, lon_min double, lon_max double"),
    )
    rows = {r["site"]: (r["events"], r["max_magnitude"], r["last_event"]) for r in found.collect()}
    assert len(rows) == len(boxes)
    for site, a, b, c, d in boxes:
        inside = [(m, t) for lat, lon, m, t in events if a <= lat <= b and c <= lon <= d]
        magnitudes = [m for m, _ in inside if m is not None]
        assert rows[site] == (len(inside), max(magnitudes, default=None), max((t for _, t in inside), default=None))
