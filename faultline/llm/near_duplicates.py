"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document keeps its ``SKETCH`` smallest.
Inverted lists of the smallest few bring together documents that share one, the
sketches' union estimates how similar two of them are, and likely pairs are
confirmed on their full shingle sets.

Documents with equal sets are one text here.  Long lists, as common lines and
large groups of near copies make them, are sorted by a second hash of the
sketches and compared with close entries only, a second time in a new order
between documents not yet connected.  What these comparisons leave out is made up
for between the groups found so far, on wide sketches: a document takes part only
if others hold as many of its values as a link needs, and meets those with which it
shares one of the rarest, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.words import SLICE_BYTES, as_array, mixed, slices, split_words, windows, word_hashes

#: Words per shingle, and least percentage of shared shingles.
WIDTH, PERCENT = 5, 75
#: Smallest hashes kept per document, and how many of them are looked up.  A pair
#: at the limit shares none of 8 with a chance of 0.25 ** 8.
SKETCH, LISTED = 48, 8
#: Least estimate that is confirmed: 4.6 standard deviations below the limit.
LIKELY = 0.46
#: Entries of a sorted list that each entry is compared with.  Shorter lists are
#: compared in full; longer ones give at most ``CLOSEST`` pairs per entry and order.
REACH, CLOSEST = 32, 2
#: Shingles on each side of a cell of compared documents, the least number that a
#: document counts for, and how many distinct shingles are compared at once.
CELL, LEAST_COUNTED, COLUMNS = 250_000, 250, 4096
#: Smallest hashes compared between the documents of long lists.
WIDE = 256
#: Most ids that are sent to every task to select rows; more are shuffled.
BROADCAST_IDS = 2_000_000

SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, listed array<long>, sketch binary"
ENTRIES = "value long, rank long, doc_id long, n_shingles long, root long, sketch binary"
PAIRS = "a long, b long"
CHECKED = "a long, b long, linked boolean"


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and each text's offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes, owner = word_hashes(words.values), words.owners()
    starts, found = windows(words, width, hashes)
    owners, values = [owner[starts]], [found]
    for few in range(1, width):  # a text with fewer words is one shingle
        starts, found = windows(words, few, hashes)
        whole = words.counts[owner[starts]] == few
        owners.append(owner[starts][whole])
        values.append(mixed(found[whole] + np.uint64(few)))
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, offsets = shingle_sets(as_array(part.column("text")))
            sizes = np.diff(offsets)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))[offsets]
            other = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)))[offsets]
            spans = [(o, min(o + SKETCH, e)) for o, e in zip(offsets, offsets[1:])]
            high = (values >> np.uint64(32)).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(np.diff(total).view(np.int64)),
                    "set_b": pa.array(np.diff(other).view(np.int64)),
                    "listed": pa.array([values[o : min(o + LISTED, e)].view(np.int64) for o, e in spans], pa.list_(pa.int64())),
                    "sketch": pa.array([high[o:e].tobytes() for o, e in spans], pa.binary()),
                }
            )


def _sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows; missing places hold the largest value."""
    rows = np.full((len(sketches), SKETCH), 0xFFFFFFFF, np.uint32)
    for row, sketch in zip(rows, sketches):
        row[: len(sketch) // 4] = np.frombuffer(sketch, "<u4")
    return rows


def _ranks(sketches: np.ndarray, order: int) -> np.ndarray:
    """A sort key that puts similar sketches close together: four small minimum hashes."""
    key = np.zeros(len(sketches), np.uint64)
    for i in range(4):
        salt = mixed(np.array([1 + 4 * order + i], np.uint64))[0]
        hashed = mixed(sketches.astype(np.uint64) ^ salt)
        hashed[sketches == 0xFFFFFFFF] = ~np.uint64(0)
        key = key << np.uint64(16) | mixed(hashed.min(axis=1)) >> np.uint64(48)
    return key.view(np.int64)


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of two sets of rows, from the smallest hashes of each union."""
    union = np.sort(np.concatenate((a, b), axis=1), axis=1)
    same = np.zeros(union.shape, bool)
    same[:, 1:] = union[:, 1:] == union[:, :-1]
    real = union != 0xFFFFFFFF
    distinct = np.cumsum(~same & real, axis=1)
    inside = (distinct <= SKETCH) & real
    return (same & inside).sum(axis=1) / np.maximum((~same & inside).sum(axis=1), 1)


def _entries(order: int):
    """List entries of each sketch: one per looked-up hash."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("listed")
            owner = pc.list_parent_indices(listed)
            ranks = pa.array(_ranks(_sketch_matrix(batch.column("sketch").to_pylist()), order))
            columns = {c: batch.column(c).take(owner) for c in ("doc_id", "n_shingles", "root", "sketch")}
            yield pa.record_batch({"value": listed.flatten(), "rank": ranks.take(owner), **columns})

    return entries


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs among entries of one list that are close to each other."""
    kept = None
    for batch in batches:
        old = kept.num_rows if kept is not None else 0
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]).combine_chunks() if old else table
        value, doc, size, root = (table[c].to_numpy() for c in ("value", "doc_id", "n_shingles", "root"))
        sketches = _sketch_matrix(table["sketch"].to_pylist())
        found = []
        for step in range(1, REACH + 1):
            left = np.arange(max(0, old - step), len(value) - step)
            right = left + step
            near = (value[left] == value[right]) & (root[left] != root[right])
            if not near.any():
                continue
            small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
            near &= 100 * small >= PERCENT * large
            left, right = left[near], right[near]
            likeness = estimated(sketches[left], sketches[right])
            likely = likeness >= LIKELY
            found.append((left[likely], right[likely], likeness[likely]))
        left, right, likeness = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        _, inverse, length = np.unique(value, return_inverse=True, return_counts=True)
        order = np.lexsort((-likeness, left))
        left, right = left[order], right[order]
        place = np.arange(len(left)) - np.searchsorted(left, left)
        few = (place < CLOSEST) | (length[inverse][left] <= REACH)
        pairs = np.unique(np.sort(np.stack([doc[left[few]], doc[right[few]]], axis=1), axis=1), axis=0)
        yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
        kept = table.slice(max(0, table.num_rows - REACH))


def _shares_enough(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each pair shares enough of its full shingle sets."""
    for batch in batches:
        for part in slices(batch, "text_a", SLICE_BYTES // 2):
            texts = pa.concat_arrays([as_array(part.column("text_a")), as_array(part.column("text_b"))])
            coded = texts.dictionary_encode()
            values, offsets = shingle_sets(coded.dictionary)
            sets = [values[o:e] for o, e in zip(offsets, offsets[1:])]
            place = coded.indices.to_numpy()
            linked = [_shares_enough(sets[i], sets[j]) for i, j in zip(place[: part.num_rows], place[part.num_rows :])]
            yield pa.record_batch({"a": part.column("a"), "b": part.column("b"), "linked": pa.array(linked, pa.bool_())})


def small(ids: DataFrame) -> DataFrame:
    """A table of ids, marked for sending to every task if it is short enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirm or reject pairs, fetching only the texts that occur in one."""
    pairs = pairs.distinct().checkpoint()
    ids = small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint())
    texts = texts.join(ids, "doc_id", "left_semi")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirm, CHECKED).checkpoint()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(times > 1) - 1)[place]
    owner, column = owner[times[place] > 1], column[times[place] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int((times > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (begin, begin + COLUMNS)))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[part], column[part] - begin] = 1
        shared += held @ held.T
    return shared


def least_shared(sizes: np.ndarray) -> np.ndarray:
    """Fewest values that the wide sketches of two linked documents share, from one's size.

    Sets of up to three quarters of ``WIDE`` values are kept whole, and so are
    those of their partners, so the bound is exact there.  For larger sets it is
    4.5 standard deviations below the mean.
    """
    kept = np.minimum(sizes, WIDE)
    unseen = np.maximum(0, 1 - PERCENT / 100 * WIDE / np.maximum(sizes, 1))
    spread = np.sqrt(WIDE * PERCENT / 100 * (1 - PERCENT / 100) * unseen)
    return np.ceil(PERCENT * kept / 100 - 4.5 * spread).astype(np.int64)


def _wide_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, offsets = shingle_sets(as_array(part.column("text")))
            sizes = np.diff(offsets)
            spans = [(o, min(o + WIDE, e)) for o, e in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "root": part.column("root"),
                    "least": pa.array(least_shared(sizes)),
                    "values": pa.array([values[o:e].view(np.int64) for o, e in spans], pa.list_(pa.int64())),
                }
            )


def _likely_in_cell(cell: pa.Table) -> pa.Table:
    """Documents of a cell that are likely linked with one of another group."""
    size, root = (cell[c].to_numpy() for c in ("n_shingles", "root"))
    sketches = [np.frombuffer(one, "<u4") for one in cell["sketch"].to_pylist()]
    held = np.minimum(size, SKETCH)
    likely = overlaps(sketches) >= LIKELY * np.maximum(held[:, None], held)
    likely &= 100 * np.minimum(size[:, None], size) >= PERCENT * np.maximum(size[:, None], size)
    likely &= root[:, None] != root
    return cell.select(["cell", "doc_id", "root"]).filter(pa.array(likely.any(axis=1)))


def _links_in_cell(cell: pa.Table) -> pa.Table:
    """Links that connect all groups of a cell that have one."""
    doc, group = cell["doc_id"].to_numpy(), cell["root"].to_numpy().copy()
    sets = [np.frombuffer(one, "<u8") for one in cell["shingles"].to_pylist()]
    size, shared = np.array([len(one) for one in sets]), overlaps(sets)
    linked = 100.0 * shared >= PERCENT * (size[:, None] + size - shared.astype(float))
    found = []
    for i in range(len(doc)):
        while len(others := np.flatnonzero(linked[i] & (group != group[i]))):
            found.append((doc[i], doc[others[0]]))
            group[group == group[others[0]]] = group[i]
    return pa.table({c: pa.array([f[k] for f in found], pa.int64()) for k, c in enumerate("ab")})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, offsets = shingle_sets(as_array(part.column("text")))
            sets = pa.array([values[o:e].tobytes() for o, e in zip(offsets, offsets[1:])], pa.binary())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "shingles": sets})


def _rare_values(texts: DataFrame) -> DataFrame:
    """``value``, ``doc_id``: entries in which links between groups meet.

    ``texts`` holds ``doc_id``, ``root`` and ``text``.  Two linked documents share
    ``least`` values at least.  So in any common order, they share one that has
    fewer than that many after it.  Rare values come first here; those of a single
    group link nothing, and documents left with fewer than ``least`` values, as
    those that have only a passage in common, meet nobody.
    """
    sketches = texts.mapInArrow(_wide_sketches, "doc_id long, root long, least long, values array<long>").checkpoint()
    values = sketches.select("doc_id", "root", "least", F.explode("values").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("n"), F.min("root").alias("first"), F.max("root").alias("last"))
    shared = small(counts.where("first != last").select("value", "n").checkpoint())
    held = values.join(shared, "value").groupBy("doc_id", "least").agg(
        F.array_sort(F.collect_set(F.struct("n", "value"))).alias("held")
    )
    first = F.slice("held", F.lit(1), (F.size("held") - F.col("least") + 1).cast("int"))
    return held.where("size(held) >= least").select(F.explode(first["value"]).alias("value"), "doc_id").distinct()


def _joined_lists(entries: DataFrame) -> DataFrame:
    """Lists whose document with the smallest hash is the same, made one.

    Near copies share many values, whose lists hold nearly the same documents.
    """
    first = entries.groupBy("value").agg(F.min(F.xxhash64("doc_id")).alias("first"))
    return entries.join(first, "value").select(F.col("first").alias("value"), "doc_id").distinct()


def _cells(entries: DataFrame) -> DataFrame:
    """``cell`` and ``doc_id``: every two documents of different groups with a common value meet.

    Lists are cut into parts of about ``CELL`` shingles, and a cell is two parts.  A
    group that fills parts of its own is not compared with itself.
    """
    counted = entries.withColumn("counted", F.greatest("n_shingles", F.lit(LEAST_COUNTED)))
    per_group = counted.groupBy("value", "root").agg(F.sum("counted").alias("own")).checkpoint()
    lists = per_group.groupBy("value").agg(
        F.count("*").alias("groups"), F.sum(F.when(F.col("own") <= CELL, F.col("own"))).alias("mixed")
    ).where("groups > 1")
    large = per_group.where(F.col("own") > CELL).select("value", "root", "own")
    placed = counted.join(small(lists.checkpoint()), "value").join(small(large), ["value", "root"], "left")
    parts = F.ceil(F.coalesce("own", "mixed") / CELL)
    alone = F.when(F.col("own").isNotNull(), F.col("root"))
    placed = placed.select("value", "doc_id", alone.alias("alone"), F.pmod(F.xxhash64("doc_id"), parts).alias("number"))
    placed = placed.withColumn("part", F.xxhash64("value", "number", F.col("alone").isNull(), "alone")).checkpoint()
    cut = placed.select("value", "part", "alone").distinct()
    other = cut.select("value", F.col("part").alias("other"), F.col("alone").alias("other_alone"))
    pairs = cut.join(other, "value").where("part <= other and (alone is null or other_alone is null or alone != other_alone)")
    cells = pairs.select(F.xxhash64("part", "other").alias("cell"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    return cells.join(placed.select("part", "doc_id"), "part").select("cell", "doc_id")


def _remaining_links(rooted: DataFrame, texts: DataFrame, long_lists: DataFrame) -> DataFrame:
    """Links between groups whose documents share one of the ``long_lists``."""
    listed = rooted.select("doc_id", F.explode("listed").alias("value")).join(small(long_lists), "value", "left_semi")
    rooted = rooted.join(small(listed.select("doc_id").distinct().checkpoint()), "doc_id", "left_semi").drop("listed").checkpoint()
    entries = _joined_lists(_rare_values(texts.join(small(rooted.select("doc_id", "root")), "doc_id")).checkpoint())
    sized = entries.join(rooted.select("doc_id", "root", "n_shingles"), "doc_id").checkpoint()
    met = _cells(sized).join(rooted, "doc_id").select("cell", "doc_id", "root", "n_shingles", "sketch")
    likely = met.groupBy("cell").applyInArrow(_likely_in_cell, "cell long, doc_id long, root long").checkpoint()
    needed = small(likely.select("doc_id").distinct().checkpoint())
    sets = texts.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingles, "doc_id long, shingles binary")
    return likely.join(sets, "doc_id").groupBy("cell").applyInArrow(_links_in_cell, PAIRS)


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents connected by links of at least 75 % shared shingles.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of its group) and ``kept``, true for that one.  A text of fewer than
    five words is one shingle; a null or empty text, or one without words, is
    linked with nothing.  Rows repeated with one ``doc_id`` are in one group; other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(_sketch, SKETCHES).checkpoint()
    sets = ["n_shingles", "set_a", "set_b"]
    worded = sketches.where("n_shingles > 0")
    classes = worded.groupBy(*sets).agg(F.min("doc_id").alias("doc_id"))
    distinct = worded.join(classes, [*sets, "doc_id"]).dropDuplicates(["doc_id"]).checkpoint()

    values = distinct.select(F.explode("listed").alias("value")).groupBy("value").count()
    long_lists = values.where(F.col("count") > REACH).select("value").checkpoint()

    rooted = distinct.withColumn("root", F.col("doc_id"))
    checked = _checked(_candidates(rooted, 0), texts)
    roots = connected_components(checked.where("linked").select("a", "b"))
    if not long_lists.isEmpty():
        rooted = _rooted(distinct, roots)
        checked = checked.unionByName(_checked(_candidates(rooted, 1, long_lists), texts))
        links = checked.where("linked").select("a", "b")
        rooted = _rooted(distinct, connected_components(links)).select("doc_id", "n_shingles", "listed", "sketch", "root").checkpoint()
        roots = connected_components(links.unionByName(_remaining_links(rooted, texts, long_lists)))

    grouped = classes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *sets, F.coalesce("root", "doc_id").alias("group")
    )
    return (
        sketches.join(grouped, sets, "left")
        .withColumn("component_id", F.coalesce("group", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _rooted(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Sketches with the ``root`` of their group so far."""
    known = sketches.join(small(roots.withColumnRenamed("node", "doc_id")), "doc_id", "left")
    return known.withColumn("root", F.coalesce("root", "doc_id"))


def _candidates(sketches: DataFrame, order: int, lists: DataFrame | None = None) -> DataFrame:
    """Likely pairs from all inverted lists, or from the given ones."""
    columns = ["doc_id", "n_shingles", "root", "listed", "sketch"]
    entries = sketches.select(columns).mapInArrow(_entries(order), ENTRIES)
    if lists is not None:
        entries = entries.join(small(lists), "value", "left_semi")
    parts = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.repartitionByRange(parts, "value", "rank").sortWithinPartitions("value", "rank", "doc_id")
    return dealt.mapInArrow(_close_pairs, PAIRS)


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, with all its columns."""
    others = group_near_duplicates(documents).where("not kept").select("doc_id").distinct().checkpoint()
    return documents.join(small(others), "doc_id", "left_anti").select(*documents.columns)
