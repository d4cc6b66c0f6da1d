"""Distributed ordered computations: running sums, dense indexes and lags.

A window such as ``Window.partitionBy(region).orderBy(time)`` puts a whole
group into one task, and a group may hold a third of all rows.  These helpers
give the same results in a way that spreads any group across tasks:

1. range-partition the rows on (group, order); the partitioner samples the
   keys, so even one huge group is split into balanced slices.  The
   partitioned rows are checkpointed: the partitioner's sample depends on
   the order in which shuffled rows arrive, so the later steps must all read
   the same materialized slices rather than recompute them;
2. compute running sums and lags inside each slice;
3. total each (slice, group) into a small table with one row per slice and
   group, and turn it into per-slice offsets;
4. join the offsets back and add them.

The order must be unique within a group for deterministic output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import checkpoint_dir


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum) and ``prev_<c>`` (value of the
    previous row) within each group in the given order."""
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    order_cols = _as_cols(order)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols)
    ranged = ranged.withColumn("_slice", F.spark_partition_id())
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)

    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for c in sums:
        local = local.withColumn(f"_local_{c}", F.sum(c).over(upto))
    for c in previous:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(in_slice))
        local = local.withColumn(
            f"_first_{c}", F.row_number().over(in_slice) == 1
        )

    if previous:
        if not all(isinstance(o, str) for o in order):
            raise ValueError("lags need plain ascending column names as the order")
        order_key = F.struct(*[F.col(o) for o in order])
    totals = ranged.groupBy("_slice", *group_cols).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        *[F.max_by(c, order_key).alias(f"_last_{c}") for c in previous],
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        *group_cols,
        *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.lag(f"_last_{c}").over(before).alias(f"_carry_{c}") for c in previous],
    )
    out = local.join(offsets, ["_slice", *group_cols], "left")
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_local_{c}") + F.col(f"_off_{c}"))
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col(f"_first_{c}"), F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    scratch = ("_slice", "_local_", "_lag_", "_first_", "_tot_", "_last_", "_off_", "_carry_")
    helper = [c for c in out.columns if c.startswith(scratch)]
    return out.drop(*helper)


def dense_index(
    df: DataFrame, group_cols: Sequence[str], order: Sequence, name: str = "idx"
) -> DataFrame:
    """0-based position of each row within its group in the given order."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    out = ordered_scan(counted, group_cols, order, sums=["_one"])
    return out.withColumn(name, F.col("cum__one") - 1).drop("cum__one", "_one")
