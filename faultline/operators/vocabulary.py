"""The fitted feature vocabulary and the design matrix built from it.

A model is trained on a fixed, ordered list of feature names: the nine
regional statistics, then three statistics (count, b-value, mean magnitude)
for every grid cell that was active (reached its minimum event count) in at
least one kept window.  The list is learned from the training windows, stored
with the model, and every later feature row is conformed to it.

Cell features stay long (one row per window and cell) until the very end; the
dense array of a window is built by looking its cells up by position, so no
wide pivot is needed and the number of cells never becomes a column count.
The vocabulary itself is bounded by the grid (at most ``n_lat * n_lon`` cells
per region), so it is small enough to hold on the driver and to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import RegionSettings
from faultline.operators.features import CELL_METRICS, REGIONAL_FEATURES
from faultline.operators.grid import cell_label


@dataclass(frozen=True)
class Vocabulary:
    """Ordered feature names: the regional nine, then three per active cell."""

    cells: tuple[tuple[int, int], ...] = field(default_factory=tuple)
    cell_names: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        out = list(REGIONAL_FEATURES)
        for cid in self.cell_names:
            out.extend(f"{m}_{cid}" for m in CELL_METRICS)
        return out

    def __len__(self) -> int:
        return len(REGIONAL_FEATURES) + len(CELL_METRICS) * len(self.cells)

    def frame(self, spark: SparkSession) -> DataFrame:
        """``position int, feature string`` rows."""
        rows = list(enumerate(self.names))
        schema = T.StructType(
            [T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())]
        )
        return spark.createDataFrame(rows, schema)

    def cell_frame(self, spark: SparkSession) -> DataFrame:
        """``cell_i, cell_j, cell_pos``: position of each active cell."""
        schema = T.StructType(
            [
                T.StructField("cell_i", T.IntegerType()),
                T.StructField("cell_j", T.IntegerType()),
                T.StructField("cell_pos", T.IntegerType()),
            ]
        )
        rows = [(i, j, p) for p, (i, j) in enumerate(self.cells)]
        return spark.createDataFrame(rows, schema)

    def to_json(self) -> dict:
        return {"cells": [list(c) for c in self.cells], "cell_names": list(self.cell_names)}

    @staticmethod
    def from_json(d: dict) -> "Vocabulary":
        return Vocabulary(
            cells=tuple((int(i), int(j)) for i, j in d["cells"]),
            cell_names=tuple(d["cell_names"]),
        )


def kept_cells(cells: DataFrame, kept: DataFrame) -> DataFrame:
    """Cell feature rows of kept windows only."""
    return cells.join(kept.select("region_id", "window_idx"), ["region_id", "window_idx"], "left_semi")


def fit_vocabulary(cells_of_kept: DataFrame, settings: RegionSettings) -> Vocabulary:
    """Active cells in ``(cell_i, cell_j)`` order.

    The distinct cells are aggregated on the executors; at most
    ``n_lat * n_lon`` rows come back, which is checked.
    """
    bound = settings.n_lat * settings.n_lon
    active = cells_of_kept.select("cell_i", "cell_j").distinct()
    rows = active.orderBy("cell_i", "cell_j").limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError("more active cells than the grid holds; check the cell settings")
    cells = tuple((int(r["cell_i"]), int(r["cell_j"])) for r in rows)
    names = tuple(
        f"lat{settings.lat_min + i * settings.cell_deg:.1f}_lon{settings.lon_min + j * settings.cell_deg:.1f}"
        for i, j in cells
    )
    return Vocabulary(cells, names)


def regional_array() -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in REGIONAL_FEATURES])


def _spread(entries: str, length: int, absent: F.Column) -> F.Column:
    """Array of ``length`` with each value ``v`` at its ``pos`` and ``absent`` elsewhere.

    ``entries`` names an array of both, sorted by ``pos``.  Only the gaps between
    neighbours are filled, so the time is in proportion to the length.
    """

    def after_gap(entry: F.Column, i: F.Column) -> F.Column:
        previous = F.when(i > 0, F.get(entries, i - 1)["pos"]).otherwise(-1)
        return F.concat(F.array_repeat(absent, entry["pos"] - previous - 1), F.array(entry["v"]))

    rest = F.array_repeat(absent, F.lit(length - 1) - F.element_at(entries, -1)["pos"])
    return F.concat(F.flatten(F.transform(entries, after_gap)), rest)


def cell_arrays(cells: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per window: the cell part of the feature array, in vocabulary order.

    Each window's active cells (at most one row per vocabulary cell) are
    put in order, with zeros between them; null b-values become 0.
    """
    spark = cells.sparkSession
    positions = F.broadcast(vocab.cell_frame(spark))
    placed = cells.join(positions, ["cell_i", "cell_j"])
    entry = F.struct(
        F.col("cell_pos").alias("pos"),
        F.array(
            F.col("seismicity_rate").cast("double"),
            F.coalesce(F.col("b_value"), F.lit(0.0)),
            F.coalesce(F.col("mean_magnitude").cast("double"), F.lit(0.0)),
        ).alias("v"),
    )
    per_window = placed.groupBy("region_id", "window_idx").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    n = len(vocab.cells)
    zeros = F.array(*[F.lit(0.0)] * len(CELL_METRICS))
    if n == 0:
        return per_window.select("region_id", "window_idx", F.array().cast("array<double>").alias("cell_values"))
    dense = F.flatten(_spread("entries", n, zeros))
    return per_window.select("region_id", "window_idx", dense.alias("cell_values"))


def design_rows(regional: DataFrame, cells: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per window: the full feature array (regional values may be null).

    ``regional`` has one row per window with the nine regional columns;
    ``cells`` holds the long cell rows of those windows.
    """
    arrays = cell_arrays(cells, vocab)
    n = len(vocab.cells)
    empty = F.array_repeat(F.lit(0.0), len(CELL_METRICS) * n)
    joined = regional.join(arrays, ["region_id", "window_idx"], "left")
    return joined.withColumn(
        "features", F.concat(regional_array(), F.coalesce(F.col("cell_values"), empty))
    ).drop("cell_values")


def complete_regional(df: DataFrame) -> DataFrame:
    """Rows whose nine regional features are all present."""
    cond = None
    for c in REGIONAL_FEATURES:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.filter(cond)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per regional feature with the count of missing values."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REGIONAL_FEATURES])
    stacked = ", ".join(f"'{c}', `{c}`" for c in REGIONAL_FEATURES)
    return counts.select(
        F.expr(f"stack({len(REGIONAL_FEATURES)}, {stacked}) as (feature, missing)")
    )


def long_features(design: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Explode dense feature arrays to ``(feature, value)`` rows in vocabulary order."""
    names = F.array(*[F.lit(n) for n in vocab.names])
    exploded = design.select("*", F.posexplode("features").alias("position", "value"))
    return exploded.withColumn("feature", F.element_at(names, F.col("position") + 1)).drop(
        "features"
    )


def align_to_vocabulary(long_rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Conform sparse ``(keys, feature, value)`` rows to the vocabulary.

    Features outside the vocabulary are dropped, absent ones are added as 0,
    and null values become 0.  The values of a key are put in vocabulary order, with
    zeros between them, so a row takes time in proportion to its length.
    """
    places = long_rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, pos int")
    entry = F.struct("pos", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("v"))
    placed = long_rows.join(F.broadcast(places), "feature")
    per_key = placed.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return per_key.select(*keys, _spread("entries", len(names), F.lit(0.0)).alias("features"))


def wide_cells(cells: DataFrame, vocab: Vocabulary, settings: RegionSettings) -> DataFrame:
    """One wide row per window: a column per active cell and metric.

    Meant for export only; models use the dense arrays.  Pivot values are
    given explicitly, so Spark skips the pass that would discover them.
    """
    named = cells.withColumn(
        "cell_id",
        cell_label("cell_i", "cell_j", settings.lat_min, settings.lon_min, settings.cell_deg),
    )
    stacked = named.select(
        "region_id",
        "window_idx",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.concat(F.lit(f"{m}_"), F.col("cell_id")).alias("name"),
                        F.col(m).cast("double").alias("value"),
                    )
                    for m in CELL_METRICS
                ]
            )
        ).alias("kv"),
    ).select("region_id", "window_idx", "kv.name", "kv.value")
    cell_feature_names = vocab.names[len(REGIONAL_FEATURES):]
    return (
        stacked.groupBy("region_id", "window_idx")
        .pivot("name", cell_feature_names)
        .agg(F.first("value"))
    )
