"""Walk-forward validation: train on the past only, score the windows that follow.

Sliding windows overlap, so a random split puts near-copies of a test window into
the training set.  Here every fold trains on windows whose label was known before
its test block began, and feature list and synthetic rows come from them alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import us
from faultline.operators import metrics as M
from faultline.operators import models as ML
from faultline.operators import sampling as S
from faultline.operators import vocabulary as V
from faultline.operators.ordering import dense_index
from faultline.plans.common import write_table
from faultline.plans.feature_jobs import TrainingTables, design_frame, training_tables
from faultline.plans.model_jobs import SEED

BLOCKS = 5


def walk_forward_validation(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every window in five consecutive test blocks, the latest 5/6 of all windows.

    Both areas over all test windows are written as ``walk_forward_areas``.  A fold
    whose training windows hold a single class has null probabilities.
    """
    t = training_tables(spark, root)
    windows = V.complete_regional(t.kept)
    size = windows.count() // (BLOCKS + 1)
    first = windows.count() - BLOCKS * size
    block = F.floor((F.col("_pos") - first) / F.lit(max(size, 1))).cast("int") + 1
    ordered = dense_index(windows, [], ["window_end"], "_pos").withColumn(
        "fold", F.when((F.col("_pos") >= first) & F.lit(size > 0), block)
    )
    ordered = write_table(ordered.drop("_pos"), "walk_forward_windows")
    starts = ordered.filter("fold IS NOT NULL").groupBy("fold").agg(F.min(us("window_end")).alias("start_us")).collect()

    def run_fold(fold: int, start_us: int) -> DataFrame:
        known = ordered.filter(us("window_end") + t.settings.horizon_us <= start_us)
        cells = t.cells.join(known.select("window_idx"), "window_idx", "left_semi")
        vocabulary = V.fit_vocabulary(cells, t.settings)

        def design(rows: DataFrame) -> DataFrame:
            return design_frame(TrainingTables(rows.drop("fold"), t.cells, vocabulary, t.settings))

        train = write_table(design(known), "walk_forward_train")
        test = design(ordered.filter(F.col("fold") == fold))
        counts = S.class_counts(train)
        if len(counts) < 2:
            scored = test.withColumn("probability", F.lit(None).cast("double"))
        else:
            resampled = write_table(S.smote(train, "window_end", SEED), "walk_forward_resampled")
            scored = ML.score(ML.boosted(SEED).fit(ML.for_fitting(resampled)), test)
        result = scored.select(
            "window_end",
            F.lit(fold).alias("fold"),
            "label",
            F.lit(sum(counts.values())).cast("long").alias("train_windows"),
            "probability",
        )
        return write_table(result, "walk_forward_fold")

    if not starts:
        return spark.createDataFrame(
            [], "window_end timestamp, fold int, label int, train_windows long, probability double"
        )
    with ThreadPoolExecutor(BLOCKS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(lambda r: run_fold(r["fold"], r["start_us"]), starts))
    run = scores.filter("probability IS NOT NULL").select(F.lit("test").alias("run_id"), "label", "probability")
    write_table(M.auc_scores(run), "walk_forward_areas")
    return scores
