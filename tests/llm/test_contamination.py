"""Copies of benchmark items of any length are found, also with a tenth of the words changed."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from faultline.llm.contamination import ItemIndex, drop_contaminated, find_copied_items
from faultline.llm.words import word_hashes

# Made-up words and texts.
WORDS = [f"w{i}" for i in range(3000)]


def _edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.choice(["change", "add", "leave out"])
        words[at : at + (kind != "add")] = [] if kind == "leave out" else [rng.choice(WORDS)]
    return words


@pytest.mark.parametrize("length", [20, 100, 500])
def test_edited_copies_are_found_with_the_wanted_recall(length):
    rng = random.Random(length)
    items = [[rng.choice(WORDS) for _ in range(length)] for _ in range(30)]
    hashes = word_hashes(pa.array([w for item in items for w in item]))
    index = ItemIndex(np.arange(30), hashes, np.arange(31) * length)
    copies = [_edited(rng, item, length // 10) for item in items for _ in range(5)]
    texts = [[rng.choice(WORDS) for _ in range(20)] + copy + [rng.choice(WORDS) for _ in range(20)] for copy in copies]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = {(text, item) for text, item, _, _ in index.search(word_hashes(pa.array([w for t in texts for w in t])), offsets)}
    assert found <= {(i, i // 5) for i in range(150)}
    assert len(found) >= 0.9 * 150  # 0.95 is aimed at; 150 copies leave some room for chance


def test_exact_copies_of_short_items_are_found(spark):
    items = [(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(1, 12)]
    documents = spark.createDataFrame([(n, f"before {text.upper()} after") for n, text in items] + [(99, "before after")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_copied_items(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in found} == {(n, n, 1, 0) for n, _ in items}
    # an item of a few words alone does not condemn a document
    assert {r["doc_id"] for r in drop_contaminated(documents, benchmark).collect()} == {1, 2, 3, 4, 99}
