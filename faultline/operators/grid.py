"""Regular latitude-major grids over region boxes.

A cell is a pair of integers ``(cell_i, cell_j)`` counted from the south-west
corner; its name (``lat34.0_lon-118.0``) is only a label, so joins always use
the integers.  Cells are half-open: events on the north or east border of a
region belong to no cell but still count regionally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import cell_name


def _index(coord: str, lo: str, n: str) -> F.Column:
    i = F.floor((F.col(coord) - F.col(lo)) / F.col("cell_deg")).cast("int")
    return F.when((i >= 0) & (i < F.col(n)), i)


def with_cells(df: DataFrame) -> DataFrame:
    """Add ``cell_i`` and ``cell_j`` (both null outside the grid).

    ``df`` must carry the region settings columns ``lat_min``, ``lon_min``,
    ``cell_deg``, ``n_lat`` and ``n_lon``.
    """
    i = _index("latitude", "lat_min", "n_lat")
    j = _index("longitude", "lon_min", "n_lon")
    inside = i.isNotNull() & j.isNotNull()
    return df.withColumn("cell_i", F.when(inside, i)).withColumn("cell_j", F.when(inside, j))


def grid_cells(settings: DataFrame) -> DataFrame:
    """Every cell of every region with its bounds and name.

    The grid is generated from each region's settings row with two explodes,
    so its size follows the settings, not the catalog.
    """
    cells = settings.select(
        "region_id",
        "lat_min",
        "lon_min",
        "cell_deg",
        F.explode(F.sequence(F.lit(0), F.col("n_lat") - 1)).alias("cell_i"),
        "n_lon",
    ).select(
        "region_id",
        "lat_min",
        "lon_min",
        "cell_deg",
        "cell_i",
        F.explode(F.sequence(F.lit(0), F.col("n_lon") - 1)).alias("cell_j"),
    )
    lat_lo = F.col("lat_min") + F.col("cell_i") * F.col("cell_deg")
    lon_lo = F.col("lon_min") + F.col("cell_j") * F.col("cell_deg")
    return cells.select(
        "region_id",
        F.col("cell_i").cast("int").alias("cell_i"),
        F.col("cell_j").cast("int").alias("cell_j"),
        lat_lo.alias("cell_lat_min"),
        (lat_lo + F.col("cell_deg")).alias("cell_lat_max"),
        lon_lo.alias("cell_lon_min"),
        (lon_lo + F.col("cell_deg")).alias("cell_lon_max"),
        cell_name(lat_lo, lon_lo).alias("cell_id"),
    )


def cell_label(cell_i, cell_j, lat_min: float, lon_min: float, cell_deg: float) -> F.Column:
    """Cell name from integer indexes and the region's grid origin."""
    ci = F.col(cell_i) if isinstance(cell_i, str) else cell_i
    cj = F.col(cell_j) if isinstance(cell_j, str) else cell_j
    return cell_name(F.lit(lat_min) + ci * F.lit(cell_deg), F.lit(lon_min) + cj * F.lit(cell_deg))
