"""Delete runs of lines that already occurred earlier in the corpus.

Each document's lines are hashed, and winnowing picks the smallest hash in
every window of consecutive lines as a fingerprint.  Equal windows pick the
same line, so two documents that share a long enough run are sure to share a
fingerprint.  Only around shared fingerprints are matches extended to both
sides, window by window, and every window but its first occurrence is deleted.
Fewer lines that hold many words, as whole passages on one line do, count as a run
too; each is a fingerprint of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import as_array, rolling_hashes, slices, split_words, word_hashes

#: Fewest consecutive lines that count as a repeated run.
RUN = 3
#: Words from which fewer consecutive lines count as well.
RUN_WORDS = 50
MARKS = "doc_id long, fingerprint long, runs array<struct<start: int, length: int, run: long>>"


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or the first longer variant that no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _fingerprints(run: int, run_words: int):
    """One row per fingerprint: its hash, and the windows of lines that picked it."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = pc.split_pattern(as_array(part.column("text")), "\n")
                offsets = np.asarray(lines.offsets)
                flat = lines.flatten()
                hashes = word_hashes(flat)
                words = np.concatenate(([0], np.cumsum(split_words(flat).counts)))
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                for length in range(1, run + 1):
                    rolled = rolling_hashes(hashes, length)
                    inside = owner[: len(rolled)] == owner[length - 1 :] if len(rolled) else np.zeros(0, bool)
                    if length < run:
                        inside &= words[length:][: len(rolled)] - words[: len(rolled)] >= run_words
                    starts = np.flatnonzero(inside)
                    if length < run:
                        first, marks = np.arange(len(starts)), rolled[starts]
                    else:
                        picked = starts + hashes[starts[:, None] + np.arange(run)].argmin(axis=1)
                        first = np.flatnonzero(np.diff(picked, prepend=-1))
                        marks = hashes[picked[first]]
                    windows = pa.StructArray.from_arrays(
                        [
                            pa.array(starts - offsets[owner[starts]] + offsets[0], pa.int32()),
                            pa.array(np.full(len(starts), length), pa.int32()),
                            pa.array(rolled[starts].view(np.int64)),
                        ],
                        ["start", "length", "run"],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": part.column("doc_id").take(pa.array(owner[starts[first]])),
                            "fingerprint": pa.array(marks.view(np.int64)),
                            "runs": pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)), pa.int32()), windows),
                        }
                    )

    return fingerprints


def repeated_lines(documents: DataFrame, run: int = RUN, run_words: int = RUN_WORDS) -> DataFrame:
    """Line numbers (from 0) that lie in a run of ``run`` lines or ``run_words`` words seen earlier.

    Returns ``doc_id`` and ``lines``, sorted, for documents that have any.
    Earlier means a smaller ``doc_id``, or an earlier line of the same document.
    """
    marks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints(run, run_words), MARKS)
    shared = marks.groupBy("fingerprint").agg(F.count("*").alias("times")).where("times > 1").select("fingerprint")
    windows = marks.join(shared, "fingerprint").select("doc_id", F.inline("runs"))
    first = windows.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
    later = windows.join(first.where("times > 1"), "run").where(F.struct("doc_id", "start") != F.col("first"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))))
    return later.groupBy("doc_id").agg(covered.alias("lines"))


def delete_repeated_lines(documents: DataFrame, run: int = RUN, run_words: int = RUN_WORDS) -> DataFrame:
    """Delete later repeats of runs of at least ``run`` lines or ``run_words`` words, keeping all columns.

    The first occurrence stays.  A document left without any line is dropped; a
    document whose text is null, empty or shorter than a run stays as it is.
    Repeated rows with one ``doc_id`` count as one document.  Empty lines take
    part like any others.
    """
    lines, key = unused(documents, "repeated_lines"), unused(documents, "repeated_in")
    repeats = repeated_lines(documents, run, run_words).select(F.col("doc_id").alias(key), F.col("lines").alias(lines))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lines, i))
    joined = documents.join(repeats, documents["doc_id"] == F.col(key), "left")
    whole = F.col(lines).isNull()
    return (
        joined.where(whole | (F.size(F.split("text", "\n")) > F.size(lines)))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*documents.columns)
    )
