"""What is covered: gaps between time ranges, and events in many overlapping boxes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import timestamp_from_us, us
from faultline.operators.ordering import ordered_scan
from faultline.session import checkpoint_dir

#: Side of the grid squares, in degrees, under which boxes are listed.
SQUARE = 0.5
#: Places that are searched together, about.
PLACES = 200_000
SIDES = ["lat_min", "lat_max", "lon_min", "lon_max"]


def uncovered(ranges: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Longest stretches of ``[start_us, end_us)`` that no range covers.

    ``ranges`` has ``start_us`` (included) and ``end_us`` (excluded), of any length
    and overlap; empty ones and nulls cover nothing.  Each range counts one up at
    its start and one down at its end, so a stretch is free where the running sum
    is zero.
    """
    spark = ranges.sparkSession
    clipped = ranges.select(
        F.greatest("start_us", F.lit(start_us)).alias("a"), F.least("end_us", F.lit(end_us)).alias("b")
    ).where("start_us is not null and end_us is not null and a < b")
    edges = F.array(*[F.struct(F.col(c).alias("at_us"), F.lit(n).cast("long").alias("step")) for c, n in (("a", 1), ("b", -1))])
    bounds = spark.createDataFrame([(start_us, 0), (end_us, 0)], "at_us long, step long")
    steps = clipped.select(F.inline(edges)).unionByName(bounds).groupBy("at_us").agg(F.sum("step").alias("step"))
    scanned = ordered_scan(steps, [], ["at_us"], sums=["step"], previous=["at_us"])
    free = (F.col("cum_step") - F.col("step") == 0) & F.col("prev_at_us").isNotNull()
    return scanned.where(free).select(F.col("prev_at_us").alias("start_us"), F.col("at_us").alias("end_us"))


def _square(degrees: str | F.Column) -> F.Column:
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / SQUARE)


def _range_activity(places: pa.Table, boxes: pa.Table) -> pa.Table:
    """Number, largest magnitude and last time of the places in each box.

    Places in order of latitude are cut into blocks of 1, 2, 4, ...; a box covers at
    most two blocks of each size.  Inside a block places go by longitude, so those in
    the box are neighbours, whose extremes come from two overlapping stretches.
    """
    at = {c: places[c].to_numpy() for c in places.column_names}
    side = {c: boxes[c].to_numpy() for c in SIDES}
    order = np.argsort(at["latitude"], kind="stable")
    latitude, n = at["latitude"][order], len(order)
    low = np.searchsorted(latitude, side["lat_min"], "left")
    high = np.maximum(low, np.searchsorted(latitude, side["lat_max"], "right"))
    # longitudes by their place among all, so that block and longitude make one number
    longitudes = np.sort(at["longitude"])
    rank = np.searchsorted(longitudes, at["longitude"][order], "left")
    west = np.searchsorted(longitudes, side["lon_min"], "left")
    east = np.searchsorted(longitudes, side["lon_max"], "right")
    found = np.zeros(len(low), np.int64)
    largest, last = np.full(len(low), -np.inf), np.full(len(low), np.iinfo(np.int64).min)
    size = 1
    while (low < high).any():
        key = np.arange(n) // size * (n + 1) + rank
        by_key = np.argsort(key, kind="stable")
        key, now = key[by_key], order[by_key]
        asked = []
        for block, odd in ((low, low % 2 == 1), (high - 1, high % 2 == 1)):
            box = np.flatnonzero(odd & (low < high))
            start, end = (np.searchsorted(key, block[box] * (n + 1) + edge[box], "left") for edge in (west, east))
            some = start < end
            asked.append((box[some], start[some], end[some]))
        box, start, end = (np.concatenate(x) for x in zip(*asked))
        counts = np.concatenate([[0], np.cumsum(at["n"][now])])
        np.add.at(found, box, counts[end] - counts[start])
        reach = np.frexp(end - start)[1] - 1  # the longest power of two that fits
        top, late = at["largest"][now], at["last"][now]
        for k in range(reach.max(initial=-1) + 1):
            mine = reach == k
            for edge in (start[mine], end[mine] - (1 << k)):
                np.maximum.at(largest, box[mine], top[edge])
                np.maximum.at(last, box[mine], late[edge])
            step = 1 << k
            top, late = (np.maximum(x[:-step], x[step:]) if step < len(x) else x for x in (top, late))
        low, high, size = (low + 1) // 2, high // 2, size * 2
    hit = found > 0
    columns = {c: side[c][hit] for c in SIDES}
    return pa.table({**columns, "n": found[hit], "largest": largest[hit], "last": last[hit]})


def activity_in_boxes(events: DataFrame, boxes: DataFrame) -> DataFrame:
    """Number, largest magnitude and last time of the events in each of any number of boxes.

    ``boxes`` has ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``, all included;
    every row is returned with ``events``, ``max_magnitude`` and ``last_event``.
    Boxes are listed under the grid squares they touch and meet only the events
    there, without comparing each with each.  Equal boxes are looked at once, and so
    are events of one place.  Squares with many places are dealt into several parts.
    """
    none = float("-inf")
    checkpoint_dir(events.sparkSession)
    places = events.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n"),
        F.coalesce(F.max("magnitude"), F.lit(none)).alias("largest"),
        F.max(us("origin_time")).alias("last"),
    )
    square = ["i", "j"]
    places = places.withColumns({"i": _square("latitude"), "j": _square("longitude")}).checkpoint()
    parts = places.groupBy(square).agg(F.ceil(F.count("*") / PLACES).alias("parts"))
    dealt = places.join(F.broadcast(parts), square).withColumn(
        "part", F.pmod(F.xxhash64("latitude", "longitude"), "parts")
    )
    listed = (
        boxes.select(*SIDES)
        .distinct()
        .withColumn("i", F.explode(F.sequence(_square("lat_min"), _square("lat_max"))))
        .withColumn("j", F.explode(F.sequence(_square("lon_min"), _square("lon_max"))))
        .join(F.broadcast(parts), square)
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    cell = [*square, "part"]
    columns = ", ".join(f"{c} double" for c in SIDES)
    found = (
        dealt.select(*cell, "latitude", "longitude", "n", "largest", "last")
        .groupBy(cell)
        .cogroup(listed.select(*cell, *SIDES).groupBy(cell))
        .applyInArrow(_range_activity, f"{columns}, n long, largest double, last long")
        .groupBy(SIDES)
        .agg(
            F.sum("n").alias("events"),
            F.nullif(F.max("largest"), F.lit(none)).alias("max_magnitude"),
            timestamp_from_us(F.max("last")).alias("last_event"),
        )
    )
    return boxes.join(found, SIDES, "left").withColumn("events", F.coalesce("events", F.lit(0)))
