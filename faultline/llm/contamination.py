"""Find benchmark items copied into documents, also with a few words changed.

A random walk (the CGK embedding) turns word sequences that are close in edit
distance into sequences that are close position by position.  Sampling a few
positions then makes a key that near copies share with some probability, and
enough independent walks find them with the wanted recall.  Every window of an
item's length is a candidate; matches of keys are confirmed by edit distance.

A window within ``d`` edits of an item has at most ``d`` words that occur in no
item.  That exact condition leaves out most windows before any walk is made.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import as_array, mixed, slices, split_words, word_hashes

#: Words changed, added or left out per word of an item, at most.
EDITS = 0.1
#: Items with fewer words do not condemn a document: it can hold them by chance.
TELLING_WORDS = 5
#: Positions of the embedding in one key (fewer for items of one word), and wanted recall.
SAMPLED, RECALL = 4, 0.95
#: Words of benchmark items that are sent to every task at once; larger
#: benchmarks are searched in blocks of this size.
BLOCK_WORDS = 1_000_000
FOUND = "doc_id long, item_id long, start int, edits int"


def _lower_words(column) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(as_array(column)))
    return word_hashes(words.values), words.offsets


class Walk:
    """One random walk over word codes, sampled at a few steps."""

    def __init__(self, seed: int, length: int, vocabulary: np.ndarray):
        rng = np.random.default_rng([seed, length])
        # an early first sample, at another step in each walk, leaves out most windows at once
        first = seed % 4
        later = np.arange(first + 1, max(2 * length, first + 2))
        self.steps = np.append(first, np.sort(rng.choice(later, min(SAMPLED - 1, len(later)), replace=False)))
        salts = rng.integers(1, 1 << 63, self.steps[-1] // 64 + 1, dtype=np.uint64)
        #: Per code (the last is the end of the window) 64 coin flips a column.
        self.flips = np.stack([mixed(np.append(vocabulary, np.uint64(0)) ^ s) for s in salts], axis=1)

    def keys(self, codes: np.ndarray, starts: np.ndarray, length: int, allowed=None) -> tuple[np.ndarray, np.ndarray]:
        """Sampled symbols of each window, and which windows are left.

        ``allowed`` has, per sample, the symbols that some item shows there;
        windows that show another one cannot match and are dropped on the way.
        """
        end = len(self.flips) - 1
        rows, at, stop = np.arange(len(starts)), starts.copy(), starts + length
        keys = np.zeros((len(starts), len(self.steps)), np.int64)
        sample = 0
        for step in range(self.steps[-1] + 1):
            symbol = np.where(at < stop, codes[np.minimum(at, len(codes) - 1)], end)
            if step == self.steps[sample]:
                keys[:, sample] = symbol
                if allowed is not None:
                    fits = np.zeros(end + 1, bool)
                    fits[allowed[:, sample]] = True
                    fits = fits[symbol]
                    rows, at, stop, keys, symbol = rows[fits], at[fits], stop[fits], keys[fits], symbol[fits]
                sample += 1
            at += (self.flips[symbol, step // 64] >> np.uint64(step % 64) & np.uint64(1)).astype(at.dtype)
        return keys, rows


def edit_distances(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Edits from each item to the best beginning of its window, row by row."""
    across = np.arange(windows.shape[1] + 1)
    row = np.tile(across, (len(items), 1))
    for i in range(items.shape[1]):
        change = row[:, :-1] + (windows != items[:, i : i + 1])
        after = np.minimum(row[:, 1:] + 1, change)
        row = np.concatenate((row[:, :1] + 1, after), axis=1)
        row = np.minimum.accumulate(row - across, axis=1) + across
    return row.min(axis=1)


class ItemIndex:
    """Items by length, with enough walks for the wanted recall."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, edits: float = EDITS):
        self.vocabulary = np.unique(hashes)
        codes = np.searchsorted(self.vocabulary, hashes)
        by_length = defaultdict(list)
        for item, begin, end in zip(ids, offsets, offsets[1:]):
            if end > begin:
                by_length[end - begin].append((item, codes[begin:end]))
        self.groups = {}
        for length, items in sorted(by_length.items()):
            words = np.stack([w for _, w in items])
            most = int(edits * length)
            self.groups[length] = (np.array([i for i, _ in items]), words, most, self._walks(words, most))

    def _walks(self, words: np.ndarray, most: int) -> list[tuple[Walk, np.ndarray]]:
        """Add walks until edited copies of the items are found often enough."""
        n, length = words.shape
        rng = np.random.default_rng(length)
        copies = []
        for word in np.repeat(words, math.ceil(200 / n), axis=0):
            copy = list(word)
            for _ in range(most):
                at, kind = rng.integers(len(copy)), rng.integers(3)
                copy[at : at + (kind != 1)] = [rng.choice(words.ravel())] if kind != 2 else []
            copies.append((copy + [len(self.vocabulary)] * length)[:length])
        copies, origin = np.array(copies), np.repeat(np.arange(n), math.ceil(200 / n))
        found, walks = np.zeros(len(copies), bool), []
        while not walks or most and found.mean() < RECALL:
            walk = Walk(len(walks), length, np.append(self.vocabulary, np.uint64(1)))
            keys, _ = walk.keys(words.ravel(), np.arange(n) * length, length)
            near, _ = walk.keys(copies.ravel(), np.arange(len(copies)) * length, length)
            found |= (near == keys[origin]).all(axis=1)
            walks.append((walk, keys))
        return walks

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(text, item id, start, edits)``: the best match of every item in every text."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        codes = np.where(known, place, len(self.vocabulary)).astype(np.int32)
        seen = np.concatenate(([0], np.cumsum(known, dtype=np.int32)))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        text_end, at = offsets[owner + 1].astype(np.int32), np.arange(len(codes), dtype=np.int32)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        foreign = np.append(at[~known], np.full(1 + max(g[2] for g in self.groups.values()), len(codes), np.int32))
        loosest, near = -1, at
        for length, (ids, items, most, walks) in self.groups.items():
            if most != loosest:
                # starts with at most this many foreign words before the shortest such window ends
                next_one_too_many = foreign[at - seen[:-1] + most]
                near, loosest = at[next_one_too_many >= np.minimum(at + np.int32(length), text_end)], most
            starts = near[seen[np.minimum(near + np.int32(length), text_end[near])] - seen[near] >= length - most]
            pairs = set()
            for walk, keys in walks:
                found, rows = walk.keys(codes, starts, length, keys)
                for i, key in enumerate(keys):
                    pairs.update((i, s) for s in starts[rows[(found == key).all(axis=1)]].tolist())
            if not pairs:
                continue
            which, start = np.array(sorted(pairs)).T
            span = start[:, None] + np.arange(length + most)
            inside = span < offsets[owner[start] + 1][:, None]
            window = np.where(inside, codes[np.minimum(span, len(codes) - 1)], -1)
            for i, s, d in zip(which, start, edit_distances(items[which], window)):
                key = (int(owner[s]), int(ids[i]))
                if d <= most and (int(d), int(s)) < best.get(key, (most + 1, 0)):
                    best[key] = (int(d), int(s))
        return [(text, item, start - int(offsets[text]), d) for (text, item), (d, start) in sorted(best.items())]


def find_copied_items(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents.

    Returns one row per document and item: the word where the best match
    ``start``s and its number of ``edits`` (words changed, added or left out, at
    most ``edits`` per word of the item).  Case is ignored.  Unchanged copies are
    always found, also of items of a single word.  Null or empty texts match nothing; without usable items the
    result is empty; other columns are ignored.
    """
    found = documents.sparkSession.createDataFrame([], FOUND)
    for index in _indexes(benchmark, edits):
        found = found.unionByName(
            documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_searcher(index), FOUND)
        )
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns.

    Items of fewer than ``TELLING_WORDS`` words are left out, as are those without an
    id or text.  Null and empty texts stay; repeated rows are judged alike.
    """
    telling = F.size(F.split(F.trim("text"), r"\s+")) >= TELLING_WORDS
    for index in _indexes(benchmark.where(telling), edits):
        documents = documents.where(_holds_none(index)("text"))
    return documents


def _indexes(benchmark: DataFrame, edits: float) -> Iterator[Broadcast[ItemIndex]]:
    """Usable items as broadcast indexes of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_WORDS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        index = ItemIndex(part["item_id"].to_numpy(), *_lower_words(pa.array(part["text"], pa.string())), edits)
        if index.groups:
            yield benchmark.sparkSession.sparkContext.broadcast(index)


def _searcher(index: Broadcast[ItemIndex]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = index.value.search(*_lower_words(part.column("text")))
                text, item, start, edits = zip(*rows) if rows else ([], [], [], [])
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(text, pa.int64())),
                        "item_id": pa.array(item, pa.int64()),
                        "start": pa.array(start, pa.int32()),
                        "edits": pa.array(edits, pa.int32()),
                    }
                )

    return search


def _holds_none(index: Broadcast[ItemIndex]):
    @F.pandas_udf("boolean")
    def holds_none(texts: pd.Series) -> pd.Series:
        table = pa.table({"text": pa.array(texts, pa.string(), from_pandas=True)})
        clean, done = np.ones(len(texts), bool), 0
        for part in slices(table, "text"):
            clean[[done + row[0] for row in index.value.search(*_lower_words(part["text"]))]] = False
            done += part.num_rows
        return pd.Series(clean)

    return holds_none
