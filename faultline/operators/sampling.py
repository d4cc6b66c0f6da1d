"""Splits, folds, class weights and synthetic minority oversampling.

Random choices come from seeded hashes of a row key rather than ``rand()``, so
they are reproducible and survive task retries: a recomputed partition makes
exactly the same draws.

Exact counts (a 30% test share per class, equal fold sizes) come from ranking
rows inside their class by such a hash.  The ranking uses the distributed
ordered scan, so a large class is spread over many tasks.

Oversampling (Chawla et al. 2002) adds ``x + u * (y - x)`` rows, ``y`` one of
the ``k`` nearest other minority rows of ``x``.  Exact neighbours are found
block against block: the minority rows are cut into blocks of bounded size,
every pair of blocks is one group, and each group returns only its ``k`` best
candidates per row.  No group grows with the data and no pair of rows is
written out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.ordering import dense_index

# Largest number of classes collected with their counts.
MAX_CLASSES = 1_000
# Rows per block in the exact neighbour search.
NEIGHBOUR_BLOCK_ROWS = 2_048
# Largest neighbour count of the oversampler.
SMOTE_MAX_K = 5
_UNIT = float(2**53)


def seeded_uniform(seed: int, *cols) -> F.Column:
    """A reproducible uniform draw in [0, 1) from a seed and row values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (the class list is small and checked)."""
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError("too many classes")
    return {int(r[label]): int(r["count"]) for r in rows}


def test_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: ``ceil(share * n)`` in all, by largest remainder.

    Every class gets the floor of ``share * count``; the rows still needed go
    to the classes with the largest remainders (ties to the smaller label).
    """
    n = sum(counts.values())
    total = math.ceil(test_share * n - 1e-9)
    exact = {c: test_share * k for c, k in counts.items()}
    quota = {c: min(counts[c], math.floor(v + 1e-9)) for c, v in exact.items()}
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    need = total - sum(quota.values())
    for c in order:
        if need <= 0:
            break
        if quota[c] < counts[c]:
            quota[c] += 1
            need -= 1
    return quota


def _ranked(df: DataFrame, key: str, seed: int, label: str) -> DataFrame:
    keyed = df.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))
    return dense_index(keyed, [label], ["_draw", key], "_rank").drop("_draw")


def stratified_split(
    df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42, label: str = "label"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test counts."""
    quotas = test_quotas(class_counts(df, label), test_share)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = _ranked(df, key, seed, label)
    is_test = F.col("_rank") < F.element_at(quota, F.col(label))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_rank")


def stratified_folds(
    df: DataFrame, key: str, n_folds: int = 5, seed: int = 42, label: str = "label"
) -> DataFrame:
    """Add ``fold`` (0 .. n_folds - 1); per class, fold sizes differ by at most one."""
    ranked = _ranked(df, key, seed + 1, label)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(n_folds)).cast("int")).drop("_rank")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight = n / (n_classes * n_class)``; the weights sum to ``n``."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    weights = F.create_map(
        *[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))]
    )
    return df.withColumn("weight", F.element_at(weights, F.col(label)))


@dataclass(frozen=True)
class NeighbourPlan:
    """The oversampler's choice: minority class, its size and ``k`` (None to skip)."""

    minority_label: int | None
    minority_rows: int
    k: int | None

    @property
    def skip(self) -> bool:
        return self.k is None


def neighbour_plan(counts: dict[int, int]) -> NeighbourPlan:
    """Minority is the smaller of classes 0 and 1 (1 on a tie); ``k = min(5, max(1, m - 1))``.

    Oversampling is skipped (``k`` None) when the minority has at most one row.
    """
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    minority = 1 if n1 <= n0 else 0
    m = min(n0, n1)
    k = None if m <= 1 else min(SMOTE_MAX_K, max(1, m - 1))
    return NeighbourPlan(minority, m, k)


def _top_k_in_block(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = pdf[pdf["is_x"]]
        ys = pdf[~pdf["is_x"]]
        if xs.empty or ys.empty:
            return pd.DataFrame({"x_id": [], "y_id": [], "dist": []})
        x = np.vstack(xs["features"].to_numpy()).astype(np.float64)
        y = np.vstack(ys["features"].to_numpy()).astype(np.float64)
        x_id = xs["id"].to_numpy()
        y_id = ys["id"].to_numpy()
        d2 = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * (x @ y.T)
        d2 = np.maximum(d2, 0.0)
        d2[x_id[:, None] == y_id[None, :]] = np.inf
        out_x, out_y, out_d = [], [], []
        take = min(k, y.shape[0])
        for r in range(x.shape[0]):
            row = d2[r]
            cand = np.argpartition(row, take - 1)[:take] if take < row.size else np.arange(row.size)
            cand = cand[np.isfinite(row[cand])]
            out_x.extend([x_id[r]] * len(cand))
            out_y.extend(y_id[cand].tolist())
            out_d.extend(np.sqrt(row[cand]).tolist())
        return pd.DataFrame({"x_id": out_x, "y_id": out_y, "dist": out_d})

    return run


def nearest_neighbours(rows: DataFrame, k: int, n_rows: int, block_rows: int = NEIGHBOUR_BLOCK_ROWS) -> DataFrame:
    """Exact ``k`` nearest other rows of every row (Euclidean, ties by id).

    ``rows`` has ``id long`` and ``features array<double>``.  Output
    ``x_id, y_id, dist, rank`` (rank 1 is the nearest).
    """
    n_blocks = max(1, math.ceil(n_rows / block_rows))
    blocked = rows.withColumn("_blk", F.pmod(F.xxhash64(F.col("id")), F.lit(n_blocks)))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
    as_x = blocked.select(
        F.col("_blk").alias("bx"), all_blocks.alias("by"), "id", "features", F.lit(True).alias("is_x")
    )
    as_y = blocked.select(
        all_blocks.alias("bx"), F.col("_blk").alias("by"), "id", "features", F.lit(False).alias("is_x")
    )
    cands = as_x.unionByName(as_y).groupBy("bx", "by").applyInPandas(
        _top_k_in_block(k), "x_id long, y_id long, dist double"
    )
    order = Window.partitionBy("x_id").orderBy("dist", "y_id")
    return cands.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _blocked_pairs(rows: DataFrame, group_cols: list[str], k: int, block_rows: int) -> DataFrame:
    """Exact top-``k`` candidates of every row inside each group, block against block.

    ``rows`` has ``id``, ``features``, the group columns and ``_n`` (the
    group's size), which sets the group's number of blocks.
    """
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("long")
    blocked = rows.withColumn("_nb", n_blocks).withColumn(
        "_blk", F.pmod(F.xxhash64(F.col("id")), F.col("_nb"))
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nb") - 1))
    as_x = blocked.select(*group_cols, F.col("_blk").alias("bx"), every.alias("by"), "id", "features", F.lit(True).alias("is_x"))
    as_y = blocked.select(*group_cols, every.alias("bx"), F.col("_blk").alias("by"), "id", "features", F.lit(False).alias("is_x"))
    return as_x.unionByName(as_y).groupBy(*group_cols, "bx", "by").applyInPandas(
        _top_k_in_block(k), "x_id long, y_id long, dist double"
    )


def approximate_neighbours(
    rows: DataFrame,
    k: int,
    n_rows: int,
    num_tables: int = 4,
    bucket_scale: float = 1.0,
    block_rows: int = NEIGHBOUR_BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Approximate ``k`` nearest other rows by random-projection hashing.

    Rows sharing a bucket in any of ``num_tables`` hash tables are
    candidates; each bucket is searched exactly, block against block, so a
    crowded bucket is split rather than sent to one task.  Rows left with
    fewer than ``k`` candidates get the exact search.  Output as
    :func:`nearest_neighbours`.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector, vector_to_array

    spread = rows.select(F.posexplode("features").alias("d", "v")).groupBy("d").agg(
        F.var_pop("v").alias("var")
    ).agg(F.sum("var").alias("total")).collect()[0]["total"] or 0.0
    bucket_length = max(math.sqrt(2.0 * spread) * bucket_scale, 1e-9)
    vec = rows.withColumn("vec", array_to_vector("features"))
    lsh = BucketedRandomProjectionLSH(
        inputCol="vec", outputCol="hashes", bucketLength=bucket_length, numHashTables=num_tables, seed=seed
    ).fit(vec)
    hashed = lsh.transform(vec).select(
        "id",
        "features",
        F.posexplode(F.transform(F.col("hashes"), lambda h: F.get(vector_to_array(h), 0))).alias("table", "bucket"),
    )
    sizes = hashed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("_n"))
    sized = hashed.join(sizes, ["table", "bucket"])
    cands = _blocked_pairs(sized, ["table", "bucket"], k, block_rows)
    best = cands.dropDuplicates(["x_id", "y_id"])
    order = Window.partitionBy("x_id").orderBy("dist", "y_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    short = ranked.groupBy("x_id").agg(F.count(F.lit(1)).alias("_found")).filter(F.col("_found") >= k)
    lacking = rows.join(short.select(F.col("x_id").alias("id")), "id", "left_anti")
    exact = _exact_for(lacking, rows, k, block_rows)
    return ranked.join(lacking.select(F.col("id").alias("x_id")), "x_id", "left_anti").unionByName(exact)


def _exact_for(xs: DataFrame, ys: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Exact ``k`` nearest rows of ``ys`` for each row of ``xs``, block against block."""
    nx = xs.count()
    ny = ys.count()
    if nx == 0:
        return xs.sparkSession.createDataFrame([], "x_id long, y_id long, dist double, rank int")
    bx_n = max(1, math.ceil(nx / block_rows))
    by_n = max(1, math.ceil(ny / block_rows))
    as_x = xs.select(
        F.pmod(F.xxhash64(F.col("id")), F.lit(bx_n)).alias("bx"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(by_n - 1).cast("long"))).alias("by"),
        "id",
        "features",
        F.lit(True).alias("is_x"),
    )
    as_y = ys.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bx_n - 1).cast("long"))).alias("bx"),
        F.pmod(F.xxhash64(F.col("id")), F.lit(by_n)).alias("by"),
        "id",
        "features",
        F.lit(False).alias("is_x"),
    )
    cands = as_x.unionByName(as_y).groupBy("bx", "by").applyInPandas(
        _top_k_in_block(k), "x_id long, y_id long, dist double"
    )
    order = Window.partitionBy("x_id").orderBy("dist", "y_id")
    return cands.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def smote(
    train: DataFrame,
    key: str,
    seed: int = 42,
    label: str = "label",
    neighbours=None,
) -> DataFrame:
    """Balance classes with synthetic minority rows.

    Returns ``features, label, synthetic``: every real row (``synthetic``
    false) and ``majority - minority`` synthetic rows.  Each minority row
    seeds an equal share of the synthetic rows (the remainder goes to rows
    picked by a seeded hash); each synthetic row takes a seeded neighbour
    among the ``k`` nearest and a seeded ``u`` in [0, 1).
    ``neighbours`` may replace the exact search (``(rows, k, n) -> x_id, y_id, rank``).
    """
    counts = class_counts(train, label)
    plan = neighbour_plan(counts)
    real = train.select("features", F.col(label).cast("int").alias("label"), F.lit(False).alias("synthetic"))
    if plan.skip:
        return real
    majority = max(counts.values())
    n_new = majority - plan.minority_rows
    if n_new <= 0:
        return real
    minority = train.filter(F.col(label) == plan.minority_label).select(
        F.xxhash64(F.lit(seed), F.col(key)).alias("id"), "features"
    )
    minority = dense_index(minority, [], ["id"], "idx")
    search = neighbours or (lambda rows, k, n: nearest_neighbours(rows, k, n))
    nn = search(minority.select("id", "features"), plan.k, plan.minority_rows).select(
        "x_id", "y_id", "rank"
    )
    m = plan.minority_rows
    base, extra = divmod(n_new, m)
    copies = F.lit(base) + F.when(F.col("idx") < F.lit(extra), 1).otherwise(0)
    seeds = (
        minority.withColumn("copies", copies)
        .filter(F.col("copies") > 0)
        .select("id", "features", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("j"))
    )
    seeds = seeds.withColumn(
        "rank", (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("j")), F.lit(plan.k)) + 1).cast("int")
    ).withColumn("u", seeded_uniform(seed + 7, "id", "j"))
    paired = seeds.join(nn, (seeds["id"] == nn["x_id"]) & (seeds["rank"] == nn["rank"])).select(
        seeds["features"].alias("x"), "y_id", "u"
    )
    ys = minority.select(F.col("id").alias("y_id"), F.col("features").alias("y"))
    synth = paired.join(ys, "y_id").select(
        F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a)).alias("features"),
        F.lit(plan.minority_label).cast("int").alias("label"),
        F.lit(True).alias("synthetic"),
    )
    return real.unionByName(synth)


def walk_forward_split(
    df: DataFrame,
    time_col: str,
    window_us: int,
    horizon_us: int,
    test_share: float = 0.3,
) -> DataFrame:
    """Time-ordered split: the latest windows are the test set.

    Sliding windows overlap, so a random split puts near-copies on both
    sides.  Here the last ``ceil(test_share * n)`` windows by ``time_col``
    (the window end) are 'test'; a training window whose features or label
    horizon reach past the start of the first test window is 'gap' and
    used for neither.  The order is taken with the distributed ordered scan.
    """
    n = df.count()
    n_test = math.ceil(test_share * n - 1e-9)
    t = F.unix_micros(F.col(time_col))
    ranked = dense_index(df.withColumn("_t", t), [], ["_t"], "_pos")
    is_test = F.col("_pos") >= F.lit(n - n_test)
    first_test = ranked.filter(is_test).agg(F.min("_t").alias("first_end")).collect()[0]["first_end"]
    if first_test is None:
        return ranked.withColumn("split", F.lit("train")).drop("_t", "_pos")
    test_start = first_test - window_us
    gap = F.col("_t") + F.lit(horizon_us) > F.lit(test_start)
    split = F.when(is_test, "test").when(gap, "gap").otherwise("train")
    return ranked.withColumn("split", split).drop("_t", "_pos")
