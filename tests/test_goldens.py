"""Small hand-checked cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest
from pyspark.sql import functions as F

from faultline.config import DEFAULT_REGION
from faultline.functions.columns import b_value_from_parts, parse_number
from faultline.operators import metrics as M
from faultline.operators import sampling as S
from faultline.operators import vocabulary as V
from faultline.operators.features import Windowed
from faultline.sources import chunks, service
from faultline.sources.catalog import region_events
from faultline.tables import CATALOG_SCHEMA, SERVICE_SCHEMA

T0 = dt.datetime(2000, 3, 1, tzinfo=dt.timezone.utc)

# A made-up boundary catalog: (id, day, latitude, longitude, depth_km, magnitude).
BOUNDARY = [
    (1, 0, 34.0, -118.0, "5", "2.0"),
    (2, 1, 34.1, -117.9, "10", "2.5"),
    (3, 3, 34.2, -117.8, None, "3.0"),
    (4, 7, 34.5, -118.0, "15", "2.5"),
    (5, 7, 42.0, -120.0, "10", "4.0"),
    (6, 20, 36.0, -120.0, "5", None),
    (7, 50, 36.1, -119.9, "10", "1.5"),
    (8, 89, 36.2, -119.8, "5", "3.0"),
    (9, 90, 36.3, -119.7, "8", "6.0"),
    (10, 95, 36.4, -119.6, "12", "2.0"),
    (11, 127, 38.0, -122.0, "6", "6.5"),
    (12, 134, 38.0, -122.0, "7", "2.2"),
]


def boundary_catalog(spark):
    rows = [
        (str(i), "tt", T0 + dt.timedelta(days=day), lat, lon, depth, mag, "ml", None)
        for i, day, lat, lon, depth, mag in BOUNDARY
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def boundary(spark):
    raw = boundary_catalog(spark)
    return Windowed.of(region_events(raw, [DEFAULT_REGION]), [DEFAULT_REGION])


def test_boundary_windows_and_labels(boundary):
    reg = {r["window_idx"]: r for r in boundary.regional().collect()}
    assert sorted(reg) == [0, 1, 2]
    w0, w1 = reg[0], reg[1]
    expected0 = [8, 0.521153, 2.642857, 0.801784, 4.0, 1098514.285714, 1.143421, 8.571429, 3.779645, 1]
    expected1 = [7, 0.289530, 3.166667, 1.632993, 6.0, 1267200.0, 1.013341, 9.285714, 3.638419, 0]
    cols = [
        "seismicity_rate_region",
        "b_value_region",
        "mean_magnitude_region",
        "std_magnitude_region",
        "max_magnitude_region",
        "mean_inter_event_time_region",
        "cv_inter_event_time_region",
        "mean_depth_region",
        "std_depth_region",
        "target_label",
    ]
    for row, expected in ((w0, expected0), (w1, expected1)):
        for c, e in zip(cols, expected):
            assert row[c] == pytest.approx(e, rel=1e-6, abs=1e-6), c
    # Window 2 has 5 events but only 3 complete magnitudes: no b-value, not kept.
    assert reg[2]["seismicity_rate_region"] == 5
    assert reg[2]["b_value_region"] is None
    assert sorted(r["window_idx"] for r in boundary.kept().collect()) == [0, 1]


def test_boundary_cells_and_vocabulary(boundary):
    kept = boundary.kept()
    cells = V.kept_cells(boundary.cells(), kept)
    got = {(r["window_idx"], r["cell_i"], r["cell_j"]): r for r in cells.collect()}
    assert set(got) == {(0, 4, 14), (0, 8, 10), (1, 8, 10)}
    assert got[(0, 4, 14)]["seismicity_rate"] == 3 and got[(0, 4, 14)]["mean_magnitude"] == pytest.approx(2.5)
    assert got[(0, 8, 10)]["mean_magnitude"] == pytest.approx(2.25)
    assert got[(1, 8, 10)]["seismicity_rate"] == 5 and got[(1, 8, 10)]["mean_magnitude"] == pytest.approx(3.125)
    assert all(r["b_value"] is None for r in got.values())
    vocab = V.fit_vocabulary(cells, DEFAULT_REGION)
    assert len(vocab.names) == 15
    assert vocab.names[9:12] == [
        "seismicity_rate_lat34.0_lon-118.0",
        "b_value_lat34.0_lon-118.0",
        "mean_magnitude_lat34.0_lon-118.0",
    ]
    design = {r["window_idx"]: r["features"] for r in V.design_rows(kept, cells, vocab).collect()}
    assert design[0][9:15] == [3.0, 0.0, 2.5, 3.0, 0.0, 2.25]
    assert design[1][9:15] == [0.0, 0.0, 0.0, 5.0, 0.0, 3.125]


def test_north_border_event_counts_regionally_but_has_no_cell(boundary):
    from faultline.operators.grid import with_cells

    cells = {r["event_id"]: (r["cell_i"], r["cell_j"]) for r in with_cells(boundary.with_bounds).collect()}
    assert cells["5"] == (None, None)
    assert cells["1"] == (4, 14)


@pytest.mark.parametrize(
    "mags,expected",
    [([2.5] * 5, 0.868589), ([2.5] * 4, None), ([2.0] * 5, None)],
)
def test_b_value_small_cases(spark, mags, expected):
    df = spark.createDataFrame([(m,) for m in mags], "m double")
    row = df.agg(
        F.count_if(F.col("m") >= 2.0).alias("n"),
        F.avg(F.when(F.col("m") >= 2.0, F.col("m") - 2.0)).alias("x"),
    ).select(b_value_from_parts("n", "x").alias("b")).collect()[0]
    if expected is None:
        assert row["b"] is None
    else:
        assert row["b"] == pytest.approx(expected, abs=1e-6)


def test_five_events_at_one_instant_have_zero_mean_gap_and_no_cv(spark):
    rows = [(str(i), "tt", T0, 34.0, -118.0, "5", "2.5", "ml", None) for i in range(5)]
    rows.append(("x", "tt", T0 + dt.timedelta(days=200), 34.0, -118.0, "5", "2.5", "ml", None))
    w = Windowed.of(region_events(spark.createDataFrame(rows, CATALOG_SCHEMA), [DEFAULT_REGION]), [DEFAULT_REGION])
    first = [r for r in w.regional().collect() if r["window_idx"] == 0][0]
    assert first["mean_inter_event_time_region"] == 0.0
    assert first["cv_inter_event_time_region"] is None


def test_no_windows_for_a_short_catalog(spark):
    rows = [
        ("a", "tt", T0, 34.0, -118.0, "5", "2.5", "ml", None),
        ("b", "tt", T0 + dt.timedelta(days=119), 34.0, -118.0, "5", "2.5", "ml", None),
    ]
    w = Windowed.of(region_events(spark.createDataFrame(rows, CATALOG_SCHEMA), [DEFAULT_REGION]), [DEFAULT_REGION])
    assert w.spine().count() == 0


def test_number_parsing_keeps_rows(spark):
    texts = ["2.5", "", "abc", "NaN", " 2.50 ", "2,5", "1e1", None, "-", "n/a", "-3.2E-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [2.5, None, None, None, 2.5, None, 10.0, None, None, None, -0.032]


def test_flatten_prefers_then_falls_back(spark):
    def o(i, lat, depth):
        return (i, T0, lat, -118.0, depth)

    rows = [
        ("e1", "e1/o1", None, [o("e1/o0", 34.0, 5000.0), o("e1/o1", 35.0, 0.0)], [("m0", 2.5, "ml")], T0, T0, T0),
        ("e2", None, "nope", [o("e2/o0", 36.0, -1000.0)], [("m0", 3.0, "")], T0, T0, T0),
        ("e3", "x", "y", [], [], T0, T0, T0),
    ]
    df = spark.createDataFrame(rows, SERVICE_SCHEMA)
    got = {r["event_id"]: r for r in service.flatten_events(df).collect()}
    assert got["e1"]["latitude"] == 35.0 and got["e1"]["depth_km"] == 0.0
    assert got["e2"]["latitude"] == 36.0 and got["e2"]["depth_km"] == -1.0
    assert got["e2"]["magnitude"] == 3.0 and got["e2"]["magnitude_type"] is None
    assert got["e3"]["origin_time"] is None and got["e3"]["magnitude"] is None


def test_yearly_chunks(spark):
    start, end = chunks.to_us("2005-01-01"), chunks.to_us("2008-01-01")
    got = [
        dt.datetime.fromtimestamp(r["start_us"] / 1e6, dt.timezone.utc)
        for r in chunks.time_chunks(spark, start, end).orderBy("start_us").collect()
    ]
    assert got == [
        dt.datetime(2005, 1, 1, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2006, 1, 1, 6, tzinfo=dt.timezone.utc),
        dt.datetime(2007, 1, 1, 12, tzinfo=dt.timezone.utc),
    ]


def test_refined_chunks(spark):
    day0 = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame(
        [(day0 + dt.timedelta(days=d, hours=1),) for d in (1, 2, 10, 40)], "origin_time timestamp"
    )
    out = chunks.refine_chunks(events, "2001-01-01", "2001-03-02", cap=2).collect()
    naive0 = day0.replace(tzinfo=None)
    got = sorted(((r["chunk_start"] - naive0).days, r["level"]) for r in out)
    assert got == [(0, 2), (7, 2), (14, 2), (21, 2), (28, 2), (30, 1)]
    assert sum(r["rows"] for r in out) == 4


@pytest.mark.parametrize(
    "minority,expected",
    [(0, None), (1, None), (2, 1), (4, 3), (6, 5), (32, 5)],
)
def test_neighbour_counts(minority, expected):
    plan = S.neighbour_plan({0: 100, 1: minority})
    assert plan.k == expected
    assert plan.skip == (expected is None)


def test_split_quotas_and_weights():
    assert S.test_quotas({0: 452, 1: 46}, 0.3) == {0: 136, 1: 14}
    n = 316 + 32
    assert n / (2 * 316) == pytest.approx(0.550633, abs=1e-6)
    assert n / (2 * 32) == pytest.approx(5.4375)


def test_balanced_weights_sum_to_rows(spark):
    df = spark.createDataFrame([(i, 1 if i < 32 else 0) for i in range(348)], "id long, label int")
    w = {r["label"]: r["weight"] for r in S.balanced_weights(df).select("label", "weight").distinct().collect()}
    assert w[0] == pytest.approx(0.550633, abs=1e-6) and w[1] == pytest.approx(5.4375)


def test_alignment_drops_adds_and_zero_fills(spark):
    rows = spark.createDataFrame(
        [(1, "c", 2.0), (1, "a", None), (1, "z", 9.0)], "request_id long, feature string, value double"
    )
    got = V.align_to_vocabulary(rows, ["request_id"], ["a", "b", "c"]).collect()[0]["features"]
    assert got == [0.0, 0.0, 2.0]


# Made-up scores: (probability, label).
SCORED = [(0.9, 1), (0.9, 0), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 1), (0.4, 0), (0.3, 0), (0.2, 1), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("r", lbl, p) for p, lbl in SCORED], "run_id string, label int, probability double")


def test_areas(scored):
    row = M.auc_scores(scored).collect()[0]
    assert row["roc_auc"] == pytest.approx(0.66)
    assert row["pr_auc"] == pytest.approx(0.640556, abs=1e-6)


def test_sweep_table(scored):
    sweep = {r["threshold"]: r for r in M.threshold_sweep(scored).collect()}
    expected = {
        0.9: (1, 1, 0.5, 0.2, 0.285714),
        0.8: (2, 1, 0.666667, 0.4, 0.5),
        0.7: (3, 1, 0.75, 0.6, 0.666667),
        0.6: (3, 2, 0.6, 0.6, 0.6),
        0.5: (4, 2, 0.666667, 0.8, 0.727273),
        0.4: (4, 3, 0.571429, 0.8, 0.666667),
        0.3: (4, 4, 0.5, 0.8, 0.615385),
        0.2: (5, 4, 0.555556, 1.0, 0.714286),
        0.1: (5, 5, 0.5, 1.0, 0.666667),
    }
    for t, (tp, fp, p, r, f1) in expected.items():
        row = sweep[t]
        assert (row["tp"], row["fp"]) == (tp, fp)
        assert (row["precision"], row["recall"], row["f1"]) == pytest.approx((p, r, f1), abs=1e-6)


def test_threshold_choices(scored):
    sweep = M.threshold_sweep(scored)
    assert M.best_f1(sweep).collect()[0]["threshold"] == 0.5
    rec = M.recall_floor(sweep).collect()[0]
    assert rec["found"] and rec["threshold"] == 0.5
    prec = M.precision_floor(sweep).collect()[0]
    assert not prec["found"] and prec["threshold"] is None
    assert prec["precision"] == 0.5 and prec["max_precision"] == 0.75
    assert M.precision_floor(sweep, 0.65).collect()[0]["threshold"] == 0.5


def test_default_class_rule_is_strict_and_thresholds_inclusive(scored):
    strict = M.confusion(scored, 0.5, strict=True).collect()[0]
    inclusive = M.confusion(scored, 0.5).collect()[0]
    assert strict["tp"] == 3 and inclusive["tp"] == 4
    assert math.isclose(sum(inclusive[c] for c in ("tn", "fp", "fn", "tp")), 10)


def test_aligning_many_long_rows_takes_seconds(spark):
    names = [f"f{i}" for i in range(1200)]
    every_other = F.explode(F.sequence(F.lit(0), F.lit(1200), F.lit(2))).alias("i")  # f1200 is unknown
    rows = spark.range(2000).select(F.col("id").alias("request_id"), every_other)
    rows = rows.select("request_id", F.concat(F.lit("f"), "i").alias("feature"), (F.col("i") + F.col("request_id")).alias("value"))
    start = time.monotonic()
    aligned = V.align_to_vocabulary(rows, ["request_id"], names)
    expected = F.transform(F.sequence(F.lit(0), F.lit(1199)), lambda i: F.when(i % 2 == 0, i + F.col("request_id")).otherwise(0))
    assert aligned.where(F.col("features") == expected.cast("array<double>")).count() == 2000
    assert time.monotonic() - start < 60
