"""Delete passages that occur more than once anywhere in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Hashes are
counted across the whole corpus, and the windows that repeat are merged into
maximal intervals of words to remove.

Counting moves packed sorted hashes instead of one row per window: documents
are dealt into blocks of bounded size, each block sends its distinct hashes by
hash range, and each range answers every block with the hashes that occur
elsewhere too.  A window held by a third of all documents therefore arrives
once per block, whatever its number of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import Words, as_array, split_words, windows

#: Bytes of text that are worked on together, and whose hashes travel together.
BLOCK_BYTES = 8 << 20
HASHES = "range long, block long, hashes binary, again binary"
CLEANED = (
    "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: int, end: int>>"
)


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, high bytes first, so that shuffles compress them."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window beginning at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def _block_hashes(width: int, ranges: int):
    edges = (np.arange(1, ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64)

    def block_hashes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, hashes = windows(split_words(as_array(table["text"])), width)
        distinct, counts = np.unique(hashes, return_counts=True)
        cuts = np.concatenate(([0], np.searchsorted(distinct, edges), [len(distinct)]))
        parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table(
            {
                "range": pa.array([i for i, _ in parts], pa.int64()),
                "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                "hashes": pa.array([pack(distinct[s]) for _, s in parts], pa.binary()),
                "again": pa.array([pack(distinct[s][counts[s] > 1]) for _, s in parts], pa.binary()),
            }
        )

    return block_hashes


def _shared_hashes(table: pa.Table) -> pa.Table:
    """For each block of one hash range, its hashes that occur more than once in all."""
    held = [unpack(x) for x in table["hashes"].to_pylist()]
    again = [unpack(x) for x in table["again"].to_pylist()]
    ordered = np.sort(np.concatenate(held + again))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return pa.table(
        {
            "block": table["block"],
            "hashes": pa.array([pack(x[_is_in(x, repeated)]) for x in held], pa.binary()),
        }
    )


def _remove(width: int):
    def remove(documents: pa.Table, shared: pa.Table) -> pa.Table:
        words = split_words(as_array(documents["text"]))
        starts, hashes = windows(words, width)
        repeated = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(unpack, shared["hashes"].to_pylist())]))
        gone = covered(starts[_is_in(hashes, repeated)], width, len(words.values))
        return pa.table({"doc_id": documents["doc_id"], **_cleaned(words, gone)})

    return remove


def _cleaned(words: Words, gone: np.ndarray) -> dict[str, pa.Array]:
    """Texts without the words marked ``gone``, and the removed intervals."""
    kept_before = np.concatenate(([0], np.cumsum(~gone)))[words.offsets]
    kept = pa.LargeListArray.from_arrays(pa.array(kept_before), words.values.filter(pa.array(~gone)))
    owner, at = words.owners(), np.arange(len(gone))
    first, last = np.zeros(len(gone), bool), np.zeros(len(gone), bool)
    if len(gone):
        edge = np.r_[True, owner[1:] != owner[:-1]]
        first = gone & (edge | ~np.r_[False, gone[:-1]])
        last = gone & (np.r_[edge[1:], True] | ~np.r_[gone[1:], False])
    begin = words.offsets[owner[first]]
    runs = pa.StructArray.from_arrays(
        [pa.array(at[first] - begin, pa.int32()), pa.array(at[last] + 1 - begin, pa.int32())], ["start", "end"]
    )
    runs_before = np.concatenate(([0], np.cumsum(first)))[words.offsets]
    return {
        "n_words": pa.array(words.counts, pa.int64()),
        "n_removed": pa.array(words.counts - np.diff(kept_before), pa.int64()),
        "text": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        "removed": pa.ListArray.from_arrays(pa.array(runs_before, pa.int32()), runs),
    }


def remove_repeated_windows(
    documents: DataFrame,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    width: int = 35,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also starts somewhere else.

    Windows are judged on the input, copies inside one document count, and all
    copies go.  Returns per row: ``doc_id``, ``n_words``, ``n_removed``, the kept
    words joined by one space as ``text``, and the ``removed`` word intervals.
    A null or empty text has no words; a text shorter than ``width`` is kept;
    rows repeated in the input are copies of each other; an empty table gives
    an empty result.  Other columns are ignored, whatever their names.

    Equal windows always get equal hashes.  Two different windows of a corpus
    of ``n`` windows share one with probability below ``n / 2**64`` each.
    """
    rows = documents.select(
        F.col(doc_id).alias("doc_id") if isinstance(doc_id, str) else doc_id.alias("doc_id"),
        F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition(blocks, "block")
    hashes = dealt.groupBy("block").applyInArrow(_block_hashes(width, blocks), HASHES)
    shared = hashes.groupBy("range").applyInArrow(_shared_hashes, "block long, hashes binary")
    return dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_remove(width), CLEANED)
