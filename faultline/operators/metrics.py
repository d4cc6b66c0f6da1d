"""Evaluation of scored windows and alert-threshold selection.

Every function takes ``scored(run_id, label, probability)`` rows and works per
run, so any model's output can be evaluated and several runs at once.  Rows
without a probability are not scored.  A threshold ``t`` predicts class 1 when
``probability >= t``; repeated probabilities are ties and share one point of
the curve.

The curve is built from one aggregate per (run, distinct probability) and a
running sum in descending probability.  The running sum uses the distributed
ordered scan, so a run with millions of distinct scores is still spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.ordering import ordered_scan


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows with a probability, as ``run_id, label, probability``."""
    return scores.filter(F.col("probability").isNotNull()).select(
        "run_id", F.col("label").cast("int").alias("label"), F.col("probability").cast("double")
    )


def apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Class 1 when the probability is at or above the threshold."""
    return scored.withColumn(
        "prediction", (F.col("probability") >= F.lit(threshold)).cast("int")
    )


def run_totals(scored: DataFrame) -> DataFrame:
    """Per run: rows, positives and negatives."""
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") != 1).alias("negatives"),
    )


def confusion(scored: DataFrame, threshold: float, strict: bool = False) -> DataFrame:
    """Per run: tn, fp, fn, tp at a threshold (``>``, if ``strict``); empty cells are 0."""
    p = F.col("probability")
    pred = (p > F.lit(threshold)) if strict else (p >= F.lit(threshold))
    pos = F.col("label") == 1
    return scored.groupBy("run_id").agg(
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    )


def _safe_div(a, b) -> F.Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    cm = confusion(scored, threshold)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    base = cm.select(
        "run_id",
        p0.alias("p0"),
        r0.alias("r0"),
        p1.alias("p1"),
        r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"),
        (F.col("tp") + F.col("fn")).alias("s1"),
        _safe_div(tp + tn, tp + tn + fp + fn).alias("acc"),
    )

    def f(p, r):
        return _safe_div(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    base = base.withColumn("f0", f("p0", "r0")).withColumn("f1", f("p1", "r1"))
    n = F.col("s0") + F.col("s1")

    def w(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    def row(name, p, r, f1, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.alias("precision"),
            r.alias("recall"),
            f1.alias("f1"),
            support.cast("long").alias("support"),
        )

    c = F.col
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, n),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), n),
        row("accuracy", c("acc"), c("acc"), c("acc"), n),
    )
    return base.select("run_id", F.inline(rows)).select(
        "run_id",
        "row_name",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("long"),
    )


def curve(scored: DataFrame) -> DataFrame:
    """Per run and distinct probability ``t``: tp and fp at ``>= t``, plus the run totals."""
    points = scored.groupBy("run_id", F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos_at"),
        F.count_if(F.col("label") != 1).alias("neg_at"),
    )
    points = points.withColumn("_desc", -F.col("threshold"))
    scanned = ordered_scan(points, ["run_id"], ["_desc"], sums=["pos_at", "neg_at"])
    totals = run_totals(scored).select("run_id", "positives", "negatives")
    return scanned.join(totals, "run_id").select(
        "run_id",
        "threshold",
        "pos_at",
        "neg_at",
        F.col("cum_pos_at").alias("tp"),
        F.col("cum_neg_at").alias("fp"),
        "positives",
        "negatives",
    )


def _precision():
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    c = curve(scored)
    points = c.select(
        "run_id",
        "threshold",
        "tp",
        "fp",
        _precision().alias("precision"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("recall"),
    )
    ends = run_totals(scored).select(
        "run_id",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 at every distinct score (0 recall and F1 without positives)."""
    c = curve(scored)
    pos = F.col("positives")
    return c.select(
        "run_id",
        "threshold",
        _precision().alias("precision"),
        F.when(pos > 0, F.col("tp") / pos).otherwise(F.lit(0.0)).alias("recall"),
        F.when(pos > 0, 2 * F.col("tp") / (F.col("tp") + F.col("fp") + pos))
        .otherwise(F.lit(0.0))
        .alias("f1"),
        "tp",
        "fp",
        (pos - F.col("tp")).alias("fn"),
        (F.col("negatives") - F.col("fp")).alias("tn"),
    )


def auc_scores(scored: DataFrame) -> DataFrame:
    """ROC area (ties count half) and trapezoidal precision-recall area per run.

    ROC: each positive at score ``t`` beats the negatives below ``t`` and ties
    with those at ``t``.  PR: trapezoids between consecutive curve points in
    descending threshold, starting at (recall 0, precision 1).
    """
    c = curve(scored)
    pos, neg = F.col("positives"), F.col("negatives")
    roc_terms = c.select(
        "run_id",
        (F.col("pos_at") * (neg - F.col("fp") + 0.5 * F.col("neg_at"))).alias("wins"),
        (pos * neg).alias("pairs"),
    )
    roc = roc_terms.groupBy("run_id").agg(
        F.sum("wins").alias("wins"), F.first("pairs").alias("pairs")
    ).select(
        "run_id", F.when(F.col("pairs") > 0, F.col("wins") / F.col("pairs")).alias("roc_auc")
    )
    pts = c.filter(pos > 0).select(
        "run_id",
        F.col("threshold"),
        (F.col("tp") / pos).alias("r"),
        _precision().alias("p"),
    ).withColumn("_desc", -F.col("threshold"))
    scanned = ordered_scan(pts, ["run_id"], ["_desc"], previous=["r", "p"])
    trap = scanned.select(
        "run_id",
        (
            (F.col("r") - F.coalesce(F.col("prev_r"), F.lit(0.0)))
            * (F.col("p") + F.coalesce(F.col("prev_p"), F.lit(1.0)))
            / 2
        ).alias("area"),
    )
    pr = trap.groupBy("run_id").agg(F.sum("area").alias("pr_auc"))
    runs = run_totals(scored).select("run_id")
    return runs.join(roc, "run_id", "left").join(pr, "run_id", "left").select(
        "run_id", F.col("roc_auc").cast("double"), F.col("pr_auc").cast("double")
    )


def best_f1(sweep: DataFrame) -> DataFrame:
    """Per run the threshold with the highest F1; ties go to the lowest threshold."""
    key = F.struct(F.col("f1"), -F.col("threshold"))
    best = sweep.groupBy("run_id").agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), key).alias("b")
    )
    return best.select("run_id", "b.threshold", "b.precision", "b.recall", "b.f1")


def recall_floor(sweep: DataFrame, floor: float = 0.8) -> DataFrame:
    """Per run the highest threshold with recall at or above the floor.

    When none reaches it, ``found`` is false and ``recall`` is the largest
    recall of the run; the other columns are null.
    """
    ok = F.col("recall") >= F.lit(floor)
    row = F.struct("threshold", "precision", "recall", "f1", "tp", "fp", "fn", "tn")
    agg = sweep.groupBy("run_id").agg(
        F.max_by(F.when(ok, row), F.when(ok, F.col("threshold"))).alias("b"),
        F.max("recall").alias("max_recall"),
    )
    found = F.col("b").isNotNull()
    return agg.select(
        "run_id",
        found.alias("found"),
        F.col("b.threshold").alias("threshold"),
        F.col("b.precision").alias("precision"),
        F.when(found, F.col("b.recall")).otherwise(F.col("max_recall")).alias("recall"),
        F.col("b.f1").alias("f1"),
        F.col("b.tp").cast("long").alias("tp"),
        F.col("b.fp").cast("long").alias("fp"),
        F.col("b.fn").cast("long").alias("fn"),
        F.col("b.tn").cast("long").alias("tn"),
    )


def precision_floor(sweep: DataFrame, floor: float = 0.9) -> DataFrame:
    """Per run the lowest threshold with precision at or above the floor.

    Precision need not be monotone in the threshold, so every point is
    tested.  When none qualifies, ``found`` is false and ``precision`` is the
    precision at the highest threshold; ``max_precision`` is always the
    largest precision of the run.
    """
    ok = F.col("precision") >= F.lit(floor)
    row = F.struct("threshold", "precision", "recall", "tp", "fp")
    agg = sweep.groupBy("run_id").agg(
        F.min_by(F.when(ok, row), F.when(ok, F.col("threshold"))).alias("b"),
        F.max_by("precision", "threshold").alias("top_precision"),
        F.max("precision").alias("max_precision"),
    )
    found = F.col("b").isNotNull()
    return agg.select(
        "run_id",
        found.alias("found"),
        F.col("b.threshold").alias("threshold"),
        F.when(found, F.col("b.precision")).otherwise(F.col("top_precision")).alias("precision"),
        F.col("b.recall").alias("recall"),
        F.col("b.tp").cast("long").alias("tp"),
        F.col("b.fp").cast("long").alias("fp"),
        F.col("max_precision").cast("double").alias("max_precision"),
    )


def threshold_report(scored: DataFrame) -> DataFrame:
    """Per run: best-F1, recall-floor and precision-floor thresholds, and both areas."""
    sweep = threshold_sweep(scored)
    b = best_f1(sweep).select("run_id", F.col("threshold").alias("best_f1"))
    r = recall_floor(sweep).select("run_id", F.col("threshold").alias("recall_08"))
    p = precision_floor(sweep).select("run_id", F.col("threshold").alias("precision_09"))
    a = auc_scores(scored)
    return (
        b.join(r, "run_id", "left")
        .join(p, "run_id", "left")
        .join(a, "run_id", "left")
        .select("run_id", "best_f1", "recall_08", "precision_09", "roc_auc", "pr_auc")
    )
