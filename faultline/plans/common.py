"""Shared pieces of the jobs: the region catalog and table writes."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from faultline import tables
from faultline.config import DEFAULT_REGION, RegionSettings
from faultline.operators.features import Windowed
from faultline.session import table_path

_VERSIONS = itertools.count()


def region_windowed(
    spark: SparkSession, root: str, settings: RegionSettings = DEFAULT_REGION
) -> Windowed:
    """Distinct cleaned catalog rows of one region, ready for windowing."""
    return Windowed.for_catalog(tables.quake_catalog(spark, root), [settings])


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table (Parquet) in this run's folder and read it back.

    Every call writes a new version folder, so a DataFrame still reading an
    earlier version of the same table is never overwritten under it.  The
    returned DataFrame reads the written files, which cuts the lineage.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{name}/v{next(_VERSIONS)}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
