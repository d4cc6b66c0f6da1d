"""Words of a batch of texts as numpy arrays, and rolling hashes over them.

A word is a run of characters other than ASCII white space.  A batch is split
and dictionary-encoded by Arrow, so Python touches only arrays; hashes are
computed once per distinct word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of a batch: text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def as_array(column) -> pa.Array:
    """One large-string array without nulls (null becomes empty).

    Joining copies the column's own bytes, so that they start at 0: some Arrow
    string functions misread the rest of a slice otherwise.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [chunk.cast(pa.large_string()) for chunk in chunks]
    return pc.fill_null(pa.concat_arrays([*parts, *[pa.array([], pa.large_string())] * 2]), "")


def slices(table, column: str, limit: int = SLICE_BYTES) -> Iterator:
    """Cut a batch or table into row ranges holding about ``limit`` text bytes.

    A single longer text is a slice of its own; no text is cut.
    """
    if not table.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < table.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield table.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system: Python workers live on between jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def split_words(texts: pa.Array) -> Words:
    """Split every text into its words."""
    lists = pc.ascii_split_whitespace(texts)
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    full = np.asarray(pc.binary_length(values)) > 0
    if not full.all():
        before = np.concatenate(([0], np.cumsum(full)))
        values, offsets = values.filter(pa.array(full)), before[offsets]
    return Words(values, offsets)


def word_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not len(values):
        return np.zeros(0, np.uint64)
    coded = values.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = hashes.copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive elements.

    Running sums of ``x[t] * BASE**t`` give each window's polynomial in one
    subtraction; the inverse power moves it to a common origin.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    powers, back = np.full(n, BASE, np.uint64), np.full(n - width + 1, BASE_INVERSE, np.uint64)
    powers[0] = back[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(powers), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * np.cumprod(back))


def windows(words: Words, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every window of ``width`` words inside one text."""
    hashes = word_hashes(words.values) if hashes is None else hashes
    rolled = rolling_hashes(hashes, width)
    owner = words.owners()
    inside = owner[: len(rolled)] == owner[width - 1 :] if len(rolled) else np.zeros(0, bool)
    return np.flatnonzero(inside), rolled[inside]
