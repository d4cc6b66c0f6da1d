"""Periodic runs against a search of every stretch, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from faultline.llm import periodic_runs
from faultline.llm.periodic_runs import collapse_periodic_runs, common_extension, compress


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(11)
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(1, 200):
            phrase = [rng.choice("abcde") for _ in range(rng.choice([1, 1, 2, 3, 7, 20]))]
            words += (phrase * rng.choice([1, 1, 2, 5, 9]))[: rng.randrange(1, 150)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CANDIDATES", 1 << 12)
    texts = [*made_up_texts(400), None, "", " \n ", "a", "a " * 5, "a " * 6, "a b c " * 5000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r["doc_id"]: r for r in collapse_periodic_runs(table.repartition(3)).collect()}
    assert len(rows) == len(texts)
    n_runs = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words) if i < len(texts) - 1 else [(0, 15000, 3)]
        assert [tuple(r) for r in rows[i]["runs"]] == expected
        gone = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert rows[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i]["n_words"] == len(words)
        n_runs += len(expected)
    assert n_runs > 300


def test_empty_table(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_extensions_of_any_two_positions():
    rng = np.random.default_rng(2)
    words = np.r_[[100], np.tile(rng.integers(0, 3, 40), 8), rng.integers(0, 2, 200), [1] * 90, [101]]
    a, b = rng.integers(1, len(words) - 1, (2, 3000))
    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
    grammar = compress(words)
    right, left = common_extension(grammar, a, b, 1), common_extension(grammar, a, b, -1)
    for i, j, after, before in zip(a, b, right, left):
        assert (words[i : i + after] == words[j : j + after]).all() and words[i + after] != words[j + after]
        assert (words[i - before + 1 : i + 1] == words[j - before + 1 : j + 1]).all() and words[i - before] != words[j - before]
