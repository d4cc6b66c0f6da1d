"""Training jobs: split, resampling, tree ensembles, the bundle and its evaluation.

The training rows are the design matrix of the region catalog: one row per
kept window with complete regional features, features in vocabulary order.
The split, the resampled set, the fitted bundle and the test scores are
written as tables, so the later steps of a job read them instead of
recomputing the features, and a lost executor costs only its tasks.

Within one Spark application a prepared table set is reused by every job on
the same input folder, and a bundle trained once is loaded by the scoring
jobs from where it was saved, also in later applications when
``spark.faultline.store.dir`` names a durable folder.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import RegionSettings
from faultline.operators import metrics as M
from faultline.operators import models as ML
from faultline.operators import sampling as S
from faultline.plans.catalog_jobs import stored_or_ingested
from faultline.plans.common import write_table
from faultline.plans.feature_jobs import TrainingTables, design_frame, training_tables
from faultline.session import files_digest, new_version, publish, published, table_path

SEED = 42
TEST_SHARE = 0.3
N_FOLDS = 5


@dataclass
class Prepared:
    tables: TrainingTables
    design: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.design.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.design.filter(F.col("split") == "test")


_PREPARED: dict[tuple[str, str], Prepared] = {}
_BOOSTED: dict[tuple[str, str], tuple] = {}


def _inputs(spark: SparkSession, root: str) -> str:
    """Digest of the catalog's files, so that new data never meets an old result."""
    return files_digest(stored_or_ingested(spark, root))


def _key(spark: SparkSession, root: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, _inputs(spark, root))


def _bundle_name(spark: SparkSession, root: str) -> str:
    return f"nowcast_bundle-{_inputs(spark, root)}"


def prepare(spark: SparkSession, root: str) -> Prepared:
    """Design matrix with its seeded stratified split, written once per input."""
    key = _key(spark, root)
    if key not in _PREPARED:
        t = training_tables(spark, root)
        split = S.stratified_split(design_frame(t), "window_end", TEST_SHARE, SEED)
        _PREPARED[key] = Prepared(t, write_table(split, "design_split"))
    return _PREPARED[key]


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Each design window with 'train' or 'test' (30% test, exact counts per class)."""
    return prepare(spark, root).design.select("window_end", "label", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Each training window with a stratified fold 0 to 4."""
    p = prepare(spark, root)
    return S.stratified_folds(p.train, "window_end", N_FOLDS, SEED).select("window_end", "label", "fold")


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each training window with its inverse class-frequency weight."""
    p = prepare(spark, root)
    return S.balanced_weights(p.train).select("window_end", "label", "weight")


def smote_neighbour_count(spark: SparkSession, root: str) -> DataFrame:
    """Minority class, its size and the oversampler's neighbour count (or skip)."""
    p = prepare(spark, root)
    plan = S.neighbour_plan(S.class_counts(p.train))
    return spark.createDataFrame(
        [(plan.minority_label, plan.minority_rows, plan.k, plan.skip)],
        "minority_label int, minority_rows long, k int, skip boolean",
    )


def _resampled(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    return write_table(S.smote(p.train, "window_end", SEED), "resampled_train")


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training windows plus synthetic minority rows, until the classes are equal."""
    return _resampled(spark, root)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and shares of the training, test and resampled sets."""
    p = prepare(spark, root)
    sets = (
        p.train.select(F.lit("train").alias("set"), "label")
        .unionByName(p.test.select(F.lit("test").alias("set"), "label"))
        .unionByName(_resampled(spark, root).select(F.lit("resampled").alias("set"), "label"))
    )
    counts = sets.groupBy("set", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("set").agg(F.sum("rows").alias("_n"))
    return counts.join(totals, "set").select(
        "set", "label", "rows", (F.col("rows") / F.col("_n")).alias("share")
    )


def _test_scores(model, test: DataFrame) -> DataFrame:
    return ML.score(model, test).select("window_end", "label", "probability")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted forest of 100 trees; probabilities of the test windows."""
    p = prepare(spark, root)
    model = ML.forest(SEED).fit(ML.for_fitting(S.balanced_weights(p.train)))
    return _test_scores(model, p.test)


def fit_boosted(spark: SparkSession, root: str):
    """Boosted trees on the oversampled training set, with test scores.

    The fit is made once per input in an application and then reused.
    """
    key = _key(spark, root)
    if key not in _BOOSTED:
        p = prepare(spark, root)
        model = ML.boosted(SEED).fit(ML.for_fitting(_resampled(spark, root)))
        scores = write_table(_test_scores(model, p.test), "boosted_test_scores")
        _BOOSTED[key] = (model, scores)
    return _BOOSTED[key]


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on oversampled windows; the model is saved with its feature list."""
    p = prepare(spark, root)
    model, scores = fit_boosted(spark, root)
    bundle = ML.Bundle(model, p.tables.vocabulary, p.tables.settings, _best_threshold(scores))
    ML.save_bundle(spark, bundle, table_path(spark, "boosted_bundle"))
    return scores


def _best_threshold(scores: DataFrame) -> float:
    run = scores.select(F.lit("test").alias("run_id"), "label", "probability")
    best = M.best_f1(M.threshold_sweep(run)).collect()
    return float(best[0]["threshold"]) if best and best[0]["threshold"] is not None else 0.5


def train_nowcast_model(spark: SparkSession, root: str) -> DataFrame:
    """The whole training job; returns the test windows' probabilities.

    Writes the feature table, the resampled training set, the bundle (model,
    ordered feature list, settings and the best-F1 threshold), the test
    scores, the confusion counts and the threshold report.
    """
    p = prepare(spark, root)
    write_table(p.tables.kept, "feature_table")
    model, scores = fit_boosted(spark, root)
    threshold = _best_threshold(scores)
    path = new_version(spark, _bundle_name(spark, root))
    ML.save_bundle(spark, ML.Bundle(model, p.tables.vocabulary, p.tables.settings, threshold), path)
    run = scores.select(F.lit("test").alias("run_id"), "label", "probability")
    write_table(M.confusion(run, 0.5, strict=True), "test_confusion")
    write_table(M.threshold_report(run), "test_threshold_report")
    publish(spark, _bundle_name(spark, root), path)
    return scores


def stored_bundle(spark: SparkSession, root: str) -> ML.Bundle:
    """The bundle last trained on this input; an error if none is stored."""
    path = published(spark, _bundle_name(spark, root))
    if path is None:
        raise RuntimeError("no stored model bundle for this catalog: run train_nowcast_model first")
    return ML.load_bundle(spark, path)


def trained_bundle(spark: SparkSession, root: str) -> tuple[ML.Bundle, str]:
    """The bundle last trained on this input, by any application that shares the
    store folder; trained now if there is none."""
    path = published(spark, _bundle_name(spark, root))
    if path is None:
        train_nowcast_model(spark, root)
        path = published(spark, _bundle_name(spark, root))
    return ML.load_bundle(spark, path), path


def region_bundle(spark: SparkSession, root: str, settings: RegionSettings) -> ML.Bundle | None:
    """The stored bundle of one region, trained with its own settings if there is none yet.

    None for a region whose training windows do not hold both classes.
    """
    digest = hashlib.sha256(settings.to_json().encode()).hexdigest()[:16]
    name = f"region_bundle-{settings.region_id}-{digest}-{_inputs(spark, root)}"
    path = published(spark, name)
    if path is None:
        t = training_tables(spark, root, settings)
        design = write_table(design_frame(t), "region_design")
        if len(S.class_counts(design)) < 2:
            return None
        split = write_table(S.stratified_split(design, "window_end", TEST_SHARE, SEED), "region_split")
        train = split.filter(F.col("split") == "train")
        if len(S.class_counts(train)) < 2:
            return None
        resampled = write_table(S.smote(train, "window_end", SEED), "region_resampled_train")
        model = ML.boosted(SEED).fit(ML.for_fitting(resampled))
        threshold = _best_threshold(_test_scores(model, split.filter(F.col("split") == "test")))
        path = new_version(spark, name)
        ML.save_bundle(spark, ML.Bundle(model, t.vocabulary, settings, threshold), path)
        publish(spark, name, path)
    return ML.load_bundle(spark, path)


def _saved_test_scores(spark: SparkSession, root: str) -> DataFrame:
    bundle, _ = trained_bundle(spark, root)
    return _test_scores(bundle.model, prepare(spark, root).test)


def evaluate_test_set(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts at ``p > 0.5`` and both areas on the held-out windows."""
    run = _saved_test_scores(spark, root).select(F.lit("test").alias("run_id"), "label", "probability")
    cm = M.confusion(run, 0.5, strict=True)
    auc = M.auc_scores(run)
    return cm.join(auc, "run_id").select("tn", "fp", "fn", "tp", "roc_auc", "pr_auc")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The trained model's importances by feature name, largest first."""
    bundle, _ = trained_bundle(spark, root)
    return ML.importances(bundle.model, bundle.vocabulary, spark)


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Test scores before saving and after reloading the bundle; they must agree."""
    p = prepare(spark, root)
    bundle, _ = trained_bundle(spark, root)
    path = table_path(spark, "roundtrip_bundle")
    ML.save_bundle(spark, bundle, path)
    reloaded = ML.load_bundle(spark, path)
    before = _test_scores(bundle.model, p.test)
    after = _test_scores(reloaded.model, p.test).select(
        "window_end", F.col("probability").alias("probability_reloaded")
    )
    return before.join(after, "window_end").select("window_end", "probability", "probability_reloaded")


def _with_folds(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    return write_table(S.stratified_folds(p.train, "window_end", N_FOLDS, SEED), "train_folds")


def grid_search_forest(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """Forest search by 5-fold positive-class F1; the best refit on all training rows."""
    folds = S.balanced_weights(_with_folds(spark, root))
    cv = ML.grid_search(ML.forest(SEED), grid or ML.FOREST_GRID, folds, n_folds=N_FOLDS)
    return _search_report(spark, root, cv)


def grid_search_boosted(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """Boosted-tree search by 5-fold F1; every fit balances its own training rows first.

    The best combination is fitted again on all training rows, likewise balanced.
    """
    search = ML.Oversampled(ML.boosted(SEED), "window_end", SEED)
    cv = ML.grid_search(search, grid or ML.BOOSTED_GRIDS["fine_cells"], _with_folds(spark, root), n_folds=N_FOLDS)
    return _search_report(spark, root, cv)


def _search_report(spark: SparkSession, root: str, cv) -> DataFrame:
    """One row per combination: its parameters, mean F1, and for the best, test areas."""
    p = prepare(spark, root)
    run = _test_scores(cv.bestModel, p.test).select(F.lit("test").alias("run_id"), "label", "probability")
    auc = M.auc_scores(run).collect()[0]
    metrics = list(cv.avgMetrics)
    best_i = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = []
    for i, (pm, f1) in enumerate(zip(cv.getEstimatorParamMaps(), metrics)):
        params = ", ".join(f"{k.name}={v}" for k, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        rows.append(
            (i, params, float(f1), i == best_i, auc["roc_auc"] if i == best_i else None, auc["pr_auc"] if i == best_i else None)
        )
    return spark.createDataFrame(
        rows,
        "combination int, params string, mean_f1 double, best boolean, test_roc_auc double, test_pr_auc double",
    )


def resampled_cross_validation(spark: SparkSession, root: str, rounds: int | None = None) -> DataFrame:
    """Cross-validation with oversampling inside each training fold only.

    The folds are fitted concurrently.  One row per fold: sizes and positive-class
    F1 at the default class rule.  ``rounds`` of boosting, as many as in training by
    default.
    """
    folds = _with_folds(spark, root)
    inner = ML.boosted(SEED, **({"maxIter": rounds} if rounds else {}))

    def run_fold(f: int) -> tuple:
        fit_rows = folds.filter(F.col("fold") != f)
        held = folds.filter(F.col("fold") == f)
        search = ML.Oversampled(inner, "window_end", SEED + f)
        balanced = search.balanced(ML.as_vectors(fit_rows)).coalesce(1).checkpoint()
        run = _test_scores(inner.fit(balanced), held).select(F.lit("v").alias("run_id"), "label", "probability")
        cm = M.confusion(run, 0.5, strict=True).collect()[0]
        tp, fp, fn = cm["tp"], cm["fp"], cm["fn"]
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        return (f, fit_rows.count(), balanced.filter("synthetic").count(), held.count(), float(f1))

    with ThreadPoolExecutor(max_workers=N_FOLDS) as pool:
        rows = list(pool.map(run_fold, range(N_FOLDS)))
    return spark.createDataFrame(
        rows, "fold int, fit_rows long, synthetic_rows long, validation_rows long, f1 double"
    )


def smote_approximate(spark: SparkSession, root: str) -> DataFrame:
    """Oversampling with approximate neighbours (random-projection hashing) for large minorities."""
    p = prepare(spark, root)
    return S.smote(p.train, "window_end", SEED, neighbours=S.approximate_neighbours)


def walk_forward_split(spark: SparkSession, root: str) -> DataFrame:
    """Design windows split by time: latest 30% test, overlapping training windows purged."""
    p = prepare(spark, root)
    s = p.tables.settings
    split = S.walk_forward_split(p.design.drop("split"), "window_end", s.window_us, s.horizon_us, TEST_SHARE)
    return split.select("window_end", "label", "split")
