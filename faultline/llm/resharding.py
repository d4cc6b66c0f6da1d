"""Move documents between shards so that new capacities are met with little copying.

Shards and capacities form a small flow network: each old shard supplies its
bytes, each new shard takes its capacity, staying is free and moving costs one
per byte.  The cheapest flow says how many bytes go from which shard to which.
Documents are then cut into those transfers along a fixed order, and only
shards whose content changes are written anew.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultline.session import table_path

#: Bytes that a document takes beside its text.
OVERHEAD = 8
#: Groups that each old shard's documents are dealt into; a shard is never
#: handled as one group.
BLOCKS = 256


class Transfer(NamedTuple):
    source: int
    target: int
    size: int


def cheapest_transfers(sizes: dict[int, int], capacities: dict[int, int]) -> list[Transfer]:
    """Minimum-cost flow from old shard sizes to new capacities.

    Moving a byte costs 1, leaving it in its shard 0.  Each round sends as much
    as fits along the cheapest path of the residual network; ties go to the
    smallest shards, so the result is repeatable.  Made for hundreds of shards.
    """
    left, room, flow = dict(sizes), dict(capacities), defaultdict(int)
    if sum(room.values()) < sum(left.values()):
        raise ValueError("the capacities are smaller than the data")
    while any(left.values()):
        cost = {("old", s): 0 for s in sorted(left) if left[s]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        queue = list(cost)
        for node in queue:
            side, shard = node
            if side == "old":
                steps = [(("new", t), int(t != shard)) for t in sorted(room)]
            else:
                steps = [(("old", s), -int(s != shard)) for s in sorted(left) if flow[s, shard]]
            for other, price in steps:
                if cost[node] + price < cost.get(other, float("inf")):
                    cost[other], came[other] = cost[node] + price, node
                    queue.append(other)
        end = min((cost["new", t], t) for t in room if room[t] and ("new", t) in cost)[1]
        path = [("new", end)]
        while path[-1] in came:
            path.append(came[path[-1]])
        hops = list(zip(path[1:], path))
        back = [flow[b[1], a[1]] for a, b in hops if a[0] == "new"]
        sent = min([left[path[-1][1]], room[end], *back])
        left[path[-1][1]] -= sent
        room[end] -= sent
        for a, b in hops:
            if a[0] == "old":
                flow[a[1], b[1]] += sent
            else:
                flow[b[1], a[1]] -= sent
    return [Transfer(s, t, n) for (s, t), n in sorted(flow.items()) if n]


def equal_capacities(total: int, shards: int) -> dict[int, int]:
    """``total`` bytes over ``shards`` shards, at most one byte apart."""
    return {s: total // shards + (s < total % shards) for s in range(shards)}


def document_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of the text (null: none) and the fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def _intervals(transfers: list[Transfer]) -> list[tuple[int, int, int, int]]:
    """Where each transfer lies in its old shard: what stays first, then by target."""
    rows, ends = [], defaultdict(int)
    for source, target, size in sorted(transfers, key=lambda t: (t.source, t.target != t.source, t.target)):
        rows.append((source, ends[source], ends[source] + size, target))
        ends[source] += size
    return rows


def reshard(documents: DataFrame, current: Column, shards: int, path: str | None = None) -> DataFrame:
    """Spread documents over ``shards`` shards of equal bytes, moving the fewest bytes.

    ``current`` gives each row's present shard (an integer; null counts as 0).
    Shards whose content changes are written to ``path`` (by default a new
    folder among the job's tables) as one folder per shard; the others are left
    as they are.  Returns ``doc_id``, ``text``, ``size``, ``shard``, and ``slot``,
    the gapless position in the shard.

    A document goes where its middle byte falls, so a shard misses its capacity
    by less than one document.  A null text takes only the overhead; an empty
    table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(
        "doc_id",
        "text",
        document_size().alias("size"),
        F.coalesce(current.cast("int"), F.lit(0)).alias("origin"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    blocks = rows.groupBy("origin", "block").agg(F.sum("size").alias("bytes")).checkpoint()
    sizes = {r["origin"]: r["bytes"] for r in blocks.groupBy("origin").agg(F.sum("bytes").alias("bytes")).collect()}
    transfers = cheapest_transfers(sizes, equal_capacities(sum(sizes.values()), shards))
    moving = {s for t in transfers if t.source != t.target for s in (t.source, t.target)}

    before = W.partitionBy("origin").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    offsets = blocks.select("origin", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    intervals = spark.createDataFrame(_intervals(transfers), "origin int, low long, high long, shard int")
    order = W.partitionBy("origin", "block").orderBy("doc_id", "size")
    middle = F.col("offset") + F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size") / 2
    placed = (
        rows.join(F.broadcast(offsets), ["origin", "block"])
        .select("*", middle.alias("middle"), F.row_number().over(order).alias("place"))
        .join(F.broadcast(intervals), "origin")
        .where("middle >= low and middle < high")
        .select("doc_id", "text", "size", "origin", "block", "place", "shard")
    )
    path = path or table_path(spark, f"shards-{uuid.uuid4().hex[:12]}")
    placed.where(F.col("shard").isin(*moving)).write.partitionBy("shard").parquet(path)
    files = spark.read.schema(placed.schema).parquet(path)
    return _slotted(files.unionByName(placed.where(~F.col("shard").isin(*moving))) if set(sizes) - moving else files)


def _slotted(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard.  A block's rows in a shard follow each other,
    so a row's slot is its distance from the first of them, after earlier blocks."""
    parts = placed.groupBy("shard", "origin", "block").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = W.partitionBy("shard").orderBy("origin", "block").rowsBetween(W.unboundedPreceding, -1)
    bases = parts.select("shard", "origin", "block", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    slot = F.col("base") + F.col("place") - F.col("first")
    # at most one row per block and transfer, whatever the number of documents
    return placed.join(F.broadcast(bases), ["shard", "origin", "block"]).select(
        "doc_id", "text", "size", "shard", slot.cast("long").alias("slot")
    )
