"""Find and collapse stretches of text that repeat with a fixed period.

Generated and broken pages often say one phrase over and over.  A run is a longest
stretch of words in which words one period apart are the same.

The words of a slice of texts are recompressed into a run-length grammar: rounds
that join repeats of a symbol into one block take turns with rounds that join
pairs of neighbours.  Equal stretches are joined alike except near their edges, so
the grammar tells in a few steps how far two positions go on alike.  Candidates
come from a harmonic grid: of all positions that are a multiple of three periods, a
run of four periods holds one whose next period repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import Words, as_array, mixed, slices, split_words

#: A run has at least this many periods and this many words.
PERIODS, LEAST_WORDS = 4, 6
#: Grid positions that are looked at together.
CANDIDATES = 1 << 20
#: A level with fewer symbols is not compressed further.
TOP = 32

RUNS = "doc_id long, n_words long, text string, runs array<struct<start: long, length: long, period: long>>"


class Grammar(NamedTuple):
    """Symbols of all levels in one sequence; those of a level stand side by side.

    ``first`` and ``last`` are a symbol's children, ``parent`` is -1 at the top, and
    ``size`` counts its words.  ``repeats`` tells that a symbol's neighbours under
    the same parent equal it.
    """

    symbol: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    size: np.ndarray
    repeats: np.ndarray


def _block_starts(symbols: np.ndarray) -> np.ndarray:
    """Where a new block of equal symbols starts."""
    return np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])


def _pair_starts(symbols: np.ndarray, level: int) -> np.ndarray:
    """Where a symbol or pair starts: symbols of one random half join followers of the other."""
    left = mixed(symbols.astype(np.uint64) ^ mixed(np.array([level + 1], np.uint64))) & np.uint64(1) == 0
    joined = np.r_[False, left[:-1] & ~left[1:]]
    return np.flatnonzero(~joined)


def compress(words: np.ndarray) -> Grammar:
    """Recompress a sequence of numbers."""
    levels = [(words.astype(np.int64), np.ones(len(words), np.int64))]
    first, last = [np.full(len(words), -1)], [np.full(len(words), -1)]
    parent, repeats = [], []
    offset, blocks, stuck = 0, True, 0
    while len(levels[-1][0]) > TOP and stuck < 8:
        symbols, sizes = levels[-1]
        starts = _block_starts(symbols) if blocks else _pair_starts(symbols, len(levels))
        ends = np.r_[starts[1:], len(symbols)]
        # a block is named by its symbol and length, a pair by its two symbols
        other = ends - starts if blocks else np.where(ends - starts == 2, symbols[ends - 1] + 1, 0)
        _, names = np.unique(symbols[starts] * (int(max(other.max(), symbols.max())) + 2) + other, return_inverse=True)
        parent.append(np.repeat(np.arange(len(starts)), ends - starts) + offset + len(symbols))
        repeats.append(np.full(len(symbols), blocks))
        first.append(starts + offset)
        last.append(ends - 1 + offset)
        levels.append((names, np.add.reduceat(sizes, starts)))
        stuck = 0 if len(starts) < len(symbols) else stuck + 1
        offset, blocks = offset + len(symbols), not blocks
    top = len(levels[-1][0])
    parent.append(np.full(top, -1))
    repeats.append(np.zeros(top, bool))
    symbols, sizes = ([level[k] for level in levels] for k in (0, 1))
    return Grammar(*map(np.concatenate, (symbols, parent, first, last, sizes, repeats)))


def common_extension(grammar: Grammar, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """Equal words from positions ``a`` and ``b`` onwards, to the right (``step`` 1) or left (-1).

    As long as both symbols are equal and begin their parents, the parents are
    compared.  Once two differ, the difference lies in their first children or
    right behind them, so the way down takes a few steps a level.  The sequence
    must begin and end with words found nowhere else, which stop every comparison.
    """
    near, far = (grammar.first, grammar.last) if step > 0 else (grammar.last, grammar.first)
    total = np.zeros(len(a), np.int64)
    query, rising = np.arange(len(a)), np.ones(len(a), bool)
    while len(query):
        equal = grammar.symbol[a] == grammar.symbol[b]
        over, under = grammar.parent[a], grammar.parent[b]
        up = equal & rising & (over >= 0) & (near[over] == a) & (near[under] == b)
        along = equal & ~up
        # equal neighbours are passed at once
        left = np.minimum(np.abs(far[over] - a), np.abs(far[under] - b))
        count = np.where(grammar.repeats[a], left, 0) + 1
        total[query[along]] += (count * grammar.size[a])[along]
        a = np.where(up, over, np.where(along, a + step * count, near[a]))
        b = np.where(up, under, np.where(along, b + step * count, near[b]))
        going = a >= 0  # below single words, there is nothing to compare
        query, a, b, rising = query[going], a[going], b[going], (rising & equal)[going]
    return total


def _grid(total: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to look at, for all periods up to ``longest``."""
    begin = 1
    while begin <= longest:
        periods = np.arange(begin, min(longest, begin + CANDIDATES) + 1)
        counts = -(-total // ((PERIODS - 1) * periods))
        taken = max(1, int(np.searchsorted(np.cumsum(counts), CANDIDATES, side="right")))
        periods, counts = periods[:taken], counts[:taken]
        period = np.repeat(periods, counts)
        number = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
        position = number * (PERIODS - 1) * period
        inside = (position > 0) & (position + period < total)
        yield position[inside], period[inside]
        begin += taken


def find_runs(texts: Words) -> np.ndarray:
    """Text, start, length and period of every run, ordered by these."""
    coded = texts.values.dictionary_encode().indices.to_numpy()
    # every text stands between two words found nowhere else
    bounds = texts.offsets + np.arange(len(texts.offsets))
    words = np.empty(len(coded) + len(bounds), np.int64)
    words[bounds] = len(coded) + np.arange(len(bounds))
    words[np.arange(len(coded)) + texts.owners() + 1] = coded
    grammar, found = None, [np.zeros((3, 0), np.int64)]
    for position, period in _grid(len(words), int(texts.counts.max(initial=0)) // PERIODS):
        same = words[position] == words[position + period]
        position, period = position[same], period[same]
        if not len(position):
            continue
        grammar = grammar or compress(words)
        start = position - common_extension(grammar, position - 1, position + period - 1, -1)
        end = position + period + common_extension(grammar, position, position + period, 1)
        enough = end - start >= np.maximum(LEAST_WORDS, PERIODS * period)
        found.append(np.stack([start, end, period])[:, enough])
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)  # multiples of a run's period find the same stretch
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    start, end, period = runs[:, new]
    owner = np.searchsorted(bounds, start) - 1
    found = np.stack([owner, start - bounds[owner] - 1, end - start, period])
    return found[:, np.lexsort((found[3], found[1], found[0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = split_words(as_array(part.column("text")))
            owner, start, length, period = find_runs(texts)
            change = np.zeros(len(texts.values) + 1, np.int64)
            np.add.at(change, texts.offsets[owner] + start + period, 1)
            np.add.at(change, texts.offsets[owner] + start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_before = np.r_[0, np.cumsum(kept)][texts.offsets]
            lists = pa.LargeListArray.from_arrays(pa.array(kept_before), texts.values.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            per_text = np.searchsorted(owner, np.arange(part.num_rows + 1))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array(texts.counts, pa.int64()),
                    "text": pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                    "runs": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), runs),
                }
            )


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Find all runs of each text, and keep only the first period of each.

    Returns per row ``doc_id``, ``n_words``, the kept words joined by one space as
    ``text``, and ``runs``: number of the first word, length and smallest period of
    every stretch that repeats itself four times or more over at least six words.
    A word in several runs goes if any of them drops it.  A null or empty text, or
    one without words, has no runs and an empty text.  Repeated rows are treated
    alike, an empty table gives an empty result, and other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_collapse, RUNS)
