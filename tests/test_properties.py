"""Properties: window features equal a brute force, training and serving agree, and sampling keeps its laws."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultline.config import DEFAULT_REGION
from faultline.operators import sampling as S
from faultline.operators.features import Windowed
from faultline.sources.catalog import region_events
from faultline.tables import CATALOG_SCHEMA

T0 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
DAY_S = 86400

# Made-up events: (seconds after T0, magnitude or None, depth or None).
events_strategy = st.lists(
    st.tuples(
        st.integers(0, 300 * DAY_S),
        st.one_of(st.none(), st.sampled_from([1.5, 2.0, 2.3, 2.7, 3.1, 4.4, 6.2])),
        st.one_of(st.none(), st.floats(-1.0, 30.0, allow_nan=False).map(lambda x: round(x, 3))),
    ),
    min_size=2,
    max_size=60,
)


def brute_force(events):
    """Regional count, b-value, mean gap and CV per window, straight from the definitions."""
    times = sorted(t for t, _, _ in events)
    t0, tmax = times[0], times[-1]
    w, s, h = 90 * DAY_S, 7 * DAY_S, 30 * DAY_S
    out = {}
    k = 0
    while t0 + k * s + w + h <= tmax:
        lo, hi = t0 + k * s, t0 + k * s + w
        inside = [(t, m, d) for t, m, d in events if lo <= t < hi]
        ts = sorted(t for t, _, _ in inside)
        gaps = np.diff(ts).astype(float)
        complete = [m for _, m, _ in inside if m is not None and m >= 2.0]
        b = None
        if len(complete) >= 5 and np.mean(complete) - 2.0 > 0:
            b = math.log10(math.e) / (np.mean(complete) - 2.0)
        mean_gap = float(gaps.mean()) if len(gaps) else None
        cv = float(gaps.std() / mean_gap) if mean_gap else None
        label = int(any(m is not None and m >= 6.0 and hi <= t < hi + h for t, m, _ in events))
        out[k] = (len(inside), b, mean_gap, cv, label)
        k += 1
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy)
def test_window_features_equal_brute_force(spark, events):
    # Equal generated tuples share an id, so they are exact repeat rows.
    ids = {e: f"e{n}" for n, e in enumerate(dict.fromkeys(events))}
    rows = [
        (ids[(t, m, d)], "tt", T0 + dt.timedelta(seconds=t), 34.0, -118.0, None if d is None else str(d),
         None if m is None else str(m), "ml", None)
        for t, m, d in events
    ]
    raw = spark.createDataFrame(rows, CATALOG_SCHEMA).repartition(3)
    w = Windowed.of(region_events(raw, [DEFAULT_REGION]), [DEFAULT_REGION])
    got = {
        r["window_idx"]: (
            r["seismicity_rate_region"],
            r["b_value_region"],
            r["mean_inter_event_time_region"],
            r["cv_inter_event_time_region"],
            r["target_label"],
        )
        for r in w.regional().collect()
    }
    # Exact repeats are removed before windowing, as they are in the catalog.
    expected = brute_force(list(dict.fromkeys(events)))
    assert set(got) == set(expected)
    for k, exp in expected.items():
        g = got[k]
        assert g[0] == exp[0] and g[4] == exp[4]
        for a, b in zip(g[1:4], exp[1:4]):
            if b is None:
                assert a is None
            else:
                assert a == pytest.approx(b, rel=1e-7, abs=1e-7)


def test_results_ignore_partitioning(spark, small):
    from faultline import tables

    raw = tables.quake_catalog(spark, small)

    def features(df):
        w = Windowed.of(region_events(df, [DEFAULT_REGION]), [DEFAULT_REGION])
        return sorted(tuple(r) for r in w.regional().select("window_idx", "seismicity_rate_region", "target_label").collect())

    assert features(raw.repartition(1)) == features(raw.repartition(7, "event_id"))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n0=st.integers(5, 80), n1=st.integers(2, 30))
def test_split_is_exact_disjoint_and_complete(spark, n0, n1):
    rows = [(i, 1 if i < n1 else 0) for i in range(n0 + n1)]
    df = spark.createDataFrame(rows, "key long, label int")
    split = S.stratified_split(df, "key", 0.3, 42).collect()
    assert sorted(r["key"] for r in split) == list(range(n0 + n1))
    test = [r for r in split if r["split"] == "test"]
    assert len(test) == math.ceil(0.3 * (n0 + n1) - 1e-9)
    for label, n in ((0, n0), (1, n1)):
        k = sum(1 for r in test if r["label"] == label)
        assert math.floor(0.3 * n) <= k <= math.ceil(0.3 * n)


def test_folds_are_balanced_per_class(spark):
    df = spark.createDataFrame([(i, 1 if i % 9 == 0 else 0) for i in range(203)], "key long, label int")
    folds = S.stratified_folds(df, "key", 5, 42).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_smote_laws(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=3)], 1 if i < 9 else 0) for i in range(40)]
    train = spark.createDataFrame(rows, "key long, features array<double>, label int")
    out = S.smote(train, "key", 42).collect()
    real = [r for r in out if not r["synthetic"]]
    synth = [r for r in out if r["synthetic"]]
    assert sorted((tuple(r["features"]), r["label"]) for r in real) == sorted(
        (tuple(f), lbl) for _, f, lbl in rows
    )
    assert sum(1 for r in out if r["label"] == 1) == sum(1 for r in out if r["label"] == 0) == 31
    minority = np.array([f for _, f, lbl in rows if lbl == 1])
    for r in synth:
        z = np.array(r["features"])
        assert r["label"] == 1
        on_segment = False
        for a in range(len(minority)):
            for b in range(len(minority)):
                if a == b:
                    continue
                d = minority[b] - minority[a]
                u = float(np.dot(z - minority[a], d) / np.dot(d, d))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(minority[a] + u * d, z, atol=1e-9):
                    on_segment = True
        assert on_segment


def test_exact_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(60, 4))
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, features array<double>")
    got = S.nearest_neighbours(df, 3, 60, block_rows=16).collect()
    by_x = {}
    for r in got:
        by_x.setdefault(r["x_id"], []).append((r["rank"], r["y_id"]))
    for i in range(60):
        d = np.linalg.norm(pts - pts[i], axis=1)
        d[i] = np.inf
        assert [y for _, y in sorted(by_x[i])] == list(np.argsort(d, kind="stable")[:3])


def test_no_python_udf_or_cartesian_product_in_window_features(spark, small):
    from faultline.plans.window_jobs import regional_features

    plan = regional_features(spark, small)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # A single-partition exchange may only carry the ordered scan's per-slice
    # totals (one row per shuffle partition), never the events themselves.
    at = plan.find("Exchange SinglePartition")
    while at >= 0:
        assert "_slice" in plan[at : at + 400]
        at = plan.find("Exchange SinglePartition", at + 1)


def test_scan_is_pruned_and_filtered(spark, small):
    from faultline.plans.window_jobs import window_event_counts

    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        window_event_counts(spark, small).explain("formatted")
    plan = buf.getvalue()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("IsNotNull(origin_time)" in p and "GreaterThanOrEqual(latitude,32.0)" in p for p in pushed)
    # Repeats are found on a hash of the free text, so it is not shuffled.
    for section in plan.split("\n\n"):
        if ") Exchange" in section.split("\n")[0]:
            assert not re.search(r"(?<![\w])place#", section), section


def test_labels_read_few_columns_and_skip_the_repeat_removal(spark, small):
    from faultline.plans.window_jobs import label_windows

    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        label_windows(spark, small).explain("formatted")
    schemas = [line for line in buf.getvalue().splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "magnitude" in line or "origin_time" in line
        assert "event_id" not in line and "place" not in line, line


def test_gap_sums_survive_a_hot_instant(spark):
    rows = [(f"h{i}", "tt", T0, 34.0, -118.0, "5", "2.5", "ml", None) for i in range(300)]
    rows += [(f"t{i}", "tt", T0 + dt.timedelta(days=i), 34.0, -118.0, "5", "2.5", "ml", None) for i in range(1, 200)]
    w = Windowed.of(region_events(spark.createDataFrame(rows, CATALOG_SCHEMA), [DEFAULT_REGION]), [DEFAULT_REGION])
    first = [r for r in w.regional().collect() if r["window_idx"] == 0][0]
    n = first["seismicity_rate_region"]
    assert n == 300 + 89
    assert first["mean_inter_event_time_region"] == pytest.approx(89 * DAY_S / (n - 1))


def test_approximate_neighbours_stay_close(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(0, 1, size=(40, 3)), rng.normal(8, 1, size=(40, 3))])
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id long, features array<double>")
    got = S.approximate_neighbours(df, 3, len(pts), block_rows=16).collect()
    by_x = {}
    for r in got:
        by_x.setdefault(r["x_id"], []).append(r)
    assert sorted(by_x) == list(range(len(pts)))
    for i, rows in by_x.items():
        assert len(rows) == 3 and all(r["y_id"] != i for r in rows)
        d = np.sort(np.delete(np.linalg.norm(pts - pts[i], axis=1), i))
        assert all(r["dist"] <= 2 * d[2] + 1e-9 for r in rows)


def test_dense_index_is_dense_after_a_shuffle(spark):
    from pyspark.sql import functions as F

    from faultline.operators.ordering import dense_index

    df = (
        spark.range(0, 20000)
        .repartition(13)
        .withColumn("g", (F.col("id") % 3).cast("int"))
        .withColumn("k", F.xxhash64("id"))
    )
    rows = dense_index(df, ["g"], ["k", "id"], "rank").select("g", "rank").collect()
    for g in range(3):
        ranks = sorted(r["rank"] for r in rows if r["g"] == g)
        assert ranks == list(range(len(ranks)))


def test_walk_forward_split_never_overlaps(spark):
    import datetime as dt2

    day = 86_400_000_000
    rows = [(T0 + dt2.timedelta(days=7 * k), k % 5 == 0) for k in range(200)]
    df = spark.createDataFrame(rows, "window_end timestamp, flag boolean")
    out = S.walk_forward_split(df, "window_end", 90 * day, 30 * day, 0.3).collect()
    test = sorted(r["window_end"] for r in out if r["split"] == "test")
    train = sorted(r["window_end"] for r in out if r["split"] == "train")
    assert len(test) == 60 and len(out) == 200
    first_test_start = test[0] - dt2.timedelta(days=90)
    assert all(t + dt2.timedelta(days=30) <= first_test_start for t in train)
    assert len(train) + len(test) + sum(1 for r in out if r["split"] == "gap") == 200
