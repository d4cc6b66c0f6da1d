"""Jobs that evaluate stored model scores and pick alert thresholds.

They read the ``window_scores`` table (one scored window per row, grouped in
runs) and evaluate every run separately.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import tables
from faultline.operators import metrics as M
from faultline.operators.models import Bundle
from faultline.session import new_version, publish, published

# Alert threshold used by the scoring job when a request gives none.
DEFAULT_ALERT_THRESHOLD = 0.3593
# Default class rule for reports: class 1 from probability 0.5.
REPORT_THRESHOLD = 0.5


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_rows(tables.window_scores(spark, root))


def apply_threshold(spark: SparkSession, root: str, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Class per scored row: 1 when the probability is at or above the threshold."""
    scores = tables.window_scores(spark, root).filter("probability IS NOT NULL")
    return M.apply_threshold(scores, threshold).select("score_id", "prediction")


def confusion_matrix(spark: SparkSession, root: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Per run: tn, fp, fn and tp at the threshold."""
    return M.confusion(_scored(spark, root), threshold)


def classification_report(spark: SparkSession, root: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Per run: precision, recall, F1 and support per class and their means."""
    return M.classification_report(_scored(spark, root), threshold)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per run: precision and recall at every distinct score, plus the end point."""
    return M.pr_curve(_scored(spark, root))


def auc_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per run: ROC area and trapezoidal precision-recall area."""
    return M.auc_scores(_scored(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Per run: precision, recall and F1 at every distinct score."""
    return M.threshold_sweep(_scored(spark, root)).select(
        "run_id", "threshold", "precision", "recall", "f1"
    )


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the threshold with the highest F1 (lowest on ties)."""
    return M.best_f1(M.threshold_sweep(_scored(spark, root)))


def recall_floor_threshold(spark: SparkSession, root: str, floor: float = 0.8) -> DataFrame:
    """Per run: the highest threshold keeping recall at or above the floor."""
    return M.recall_floor(M.threshold_sweep(_scored(spark, root)), floor)


def precision_floor_threshold(spark: SparkSession, root: str, floor: float = 0.9) -> DataFrame:
    """Per run: the lowest threshold reaching the precision floor."""
    return M.precision_floor(M.threshold_sweep(_scored(spark, root)), floor)


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the three alert thresholds and both areas.

    The report is stored beside the model bundles, where :func:`with_threshold`
    finds it.
    """
    report = M.threshold_report(_scored(spark, root))
    path = new_version(spark, "threshold_report")
    report.write.parquet(path)
    publish(spark, "threshold_report", path)
    return spark.read.parquet(path)


def with_threshold(spark: SparkSession, bundle: Bundle, run_id: str, choice: str = "best_f1") -> Bundle:
    """The bundle with an alert threshold of the stored report: ``best_f1``, ``recall_08`` or ``precision_09``."""
    path = published(spark, "threshold_report")
    row = spark.read.parquet(path).where(F.col("run_id") == run_id).select(choice).first() if path else None
    if row is None or row[0] is None:
        raise RuntimeError(f"no stored {choice} threshold for run {run_id}")
    return replace(bundle, threshold=row[0])
