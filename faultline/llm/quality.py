"""Quality rules: document statistics, fixed limits, and boosted trees over them.

Statistics cover whole texts and are computed batch by batch with array
operations.  The trees are trained on a bounded sample of labelled documents
and then score every document from flat node arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.boosting import Forest, fit_boosted_trees
from faultline.llm.repeated_windows import covered
from faultline.llm.words import as_array, mixed, slices, split_words, windows, word_hashes

#: Counts of a document, in output order.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Model features and the direction in which each may move the quality
#: probability: -1 can only lower it, 0 is free.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "distinct_words": 0,
    "upper_case": 0,
    "digits": 0,
    "marks_per_word": 0,
    "words_per_line": 0,
}
#: Most labelled documents used for training; chosen by a hash of their id.
SAMPLE = 20_000
#: Fixed limits: fewest words, and the largest share of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 0.2
SCORED = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean"


def _per_text(marked: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, weights=marked, minlength=texts).astype(np.int64)


def _repeated(keys: np.ndarray) -> np.ndarray:
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] > 1


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns of ``COUNTS``) and features (``FEATURES``) of each text."""
    n = len(texts)
    words = split_words(texts)
    owner, hashes = words.owners(), word_hashes(words.values)
    salt = mixed(np.arange(n, dtype=np.uint64) + np.uint64(1))

    starts, grams = windows(words, 5, hashes)
    in_repeats = covered(starts[_repeated(grams ^ salt[owner[starts]])], 5, len(owner))

    lines = pc.split_pattern(texts, "\n")
    at_line = np.repeat(np.arange(n), np.diff(np.asarray(lines.offsets)))
    worded = np.asarray(pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]"))
    line_keys = word_hashes(lines.flatten().filter(pa.array(worded))) ^ salt[at_line[worded]]
    _, first = np.unique(line_keys, return_index=True)
    later = np.ones(len(line_keys), bool)
    later[first] = False

    n_words = words.counts
    count = lambda pattern: np.asarray(pc.count_substring_regex(texts, pattern), dtype=np.int64)
    lengths = np.asarray(pc.utf8_length(words.values), dtype=np.int64)
    counts = np.stack(
        [
            n_words,
            _per_text(lengths, owner, n),
            count(r"[#*$%&|<>]"),
            _per_text(later, at_line[worded], n),
            _per_text(in_repeats, owner, n),
        ],
        axis=1,
    )
    _, once = np.unique(hashes ^ salt[owner], return_index=True)
    distinct = np.bincount(owner[once], minlength=n)
    n_lines = np.bincount(at_line[worded], minlength=n)
    w, chars = np.maximum(n_words, 1), np.maximum(counts[:, 1], 1)
    features = np.stack(
        [
            np.log1p(n_words),
            counts[:, 1] / w,
            counts[:, 2] / w,
            counts[:, 3] / np.maximum(n_lines, 1),
            counts[:, 4] / w,
            distinct / w,
            count(r"\p{Lu}") / chars,
            count(r"[0-9]") / chars,
            count(r"[!?.,;:]") / w,
            n_words / np.maximum(n_lines, 1),
        ],
        axis=1,
    )
    return counts, features


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in windows that repeat in the text."""
    return (counts[:, 0] < LEAST_WORDS) | (counts[:, 4] > MOST_REPEATED * counts[:, 0])


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Forest:
    """Train on at most ``sample`` labelled documents (``labels``: doc_id, quality 0/1).

    Rows without a label, text or match are skipped; with no usable row every
    document counts as good.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, features = statistics(as_array(part.column("text")))
                yield pa.record_batch({"label": part.column("label"), "features": pa.array(list(features))})

    rows = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(measure, "label double, features array<double>")
        .toPandas()
    )
    if not len(rows):
        return fit_boosted_trees(np.zeros((1, len(FEATURES))), np.ones(1), [0] * len(FEATURES))
    x = np.stack(rows["features"].to_numpy())
    order = np.lexsort((rows["label"].to_numpy(), *x.T))
    return fit_boosted_trees(x[order], rows["label"].to_numpy()[order], list(FEATURES.values()))


def score_quality(documents: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed`` is the verdict of the fixed limits; ``kept`` also needs a
    quality probability of at least ``threshold``.  A null or empty text has no
    words and fails.  Repeated rows are scored alike; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, features = statistics(as_array(part.column("text")))
                failed, quality = base_failed(counts), model.probability(features)
                columns = {"doc_id": part.column("doc_id")}
                columns |= {c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}
                columns |= {"base_failed": pa.array(failed), "quality": pa.array(quality)}
                yield pa.record_batch(columns | {"kept": pa.array(~failed & (quality >= threshold))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORED)


def keep_good_documents(documents: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """The documents that pass the limits and the model, with all their columns."""

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        table = pa.table({"text": pa.array(texts, pa.string(), from_pandas=True)})
        verdicts = [np.zeros(0, bool)]
        for part in slices(table, "text"):
            counts, features = statistics(as_array(part["text"]))
            verdicts.append(~base_failed(counts) & (model.probability(features) >= threshold))
        return pd.Series(np.concatenate(verdicts))

    return documents.where(passes("text"))
