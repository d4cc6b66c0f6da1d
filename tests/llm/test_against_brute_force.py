"""Corpus jobs against plain versions of what they compute, on stored and made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from faultline.llm.boosting import fit_boosted_trees
from faultline.llm.bpe import TrieEncoder, encode_documents
from faultline.llm.components import connected_components
from faultline.llm.contamination import find_copied_items
from faultline.llm.disclosure import find_identifiers, mark_private
from faultline.llm.line_runs import delete_repeated_lines
from faultline.llm.near_duplicates import CELL, _cells, _rare_values, group_near_duplicates
from faultline.llm.page_text import LAYOUTS, Page, train
from faultline.llm.quality import COUNTS, FEATURES, score_quality
from faultline.llm.repeated_windows import remove_repeated_windows
from faultline.llm.resharding import cheapest_transfers, equal_capacities, reshard
from faultline.llm.token_files import count_document_tokens


@pytest.fixture(scope="module")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def covered_by_repeats(tokens: list[str], width: int, counts: Counter) -> list[bool]:
    gone = [False] * len(tokens)
    for i in range(len(tokens) - width + 1):
        if counts[tuple(tokens[i : i + width])] > 1:
            gone[i : i + width] = [True] * width
    return gone


def test_repeated_windows(documents, texts):
    width = 12
    split = {i: words(t) for i, t in texts.items()}
    counts = Counter(tuple(w[i : i + width]) for w in split.values() for i in range(len(w) - width + 1))
    results = remove_repeated_windows(documents, width=width, block_bytes=50_000).collect()
    assert len(results) == len(texts)
    for row in results:
        gone = covered_by_repeats(split[row["doc_id"]], width, counts)
        assert row["text"] == " ".join(w for w, g in zip(split[row["doc_id"]], gone) if not g)
        assert row["n_removed"] == sum(gone) == sum(r["end"] - r["start"] for r in row["removed"])


def test_quality_statistics(documents, texts):
    model = fit_boosted_trees(np.zeros((1, len(FEATURES))), np.ones(1), [0] * len(FEATURES))
    for row in score_quality(documents, model).collect():
        text, tokens = texts[row["doc_id"]], words(texts[row["doc_id"]])
        counts = Counter(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))
        lines = [line for line in text.split("\n") if words(line)]
        expected = [
            len(tokens),
            sum(map(len, tokens)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            sum(covered_by_repeats(tokens, 5, counts)),
        ]
        assert [row[c] for c in COUNTS] == expected


def test_boosted_trees_learn_and_keep_their_constraint():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] - np.abs(x[:, 1]) + 0.3 * rng.normal(size=3000) > 0).astype(float)
    forest = fit_boosted_trees(x[:2000], y[:2000], [1, 0, 0])
    assert ((forest.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    rows = np.repeat(rng.normal(size=(50, 3)), 40, axis=0)
    rows[:, 0] = np.tile(np.linspace(-3, 3, 40), 50)
    assert (np.diff(forest.probability(rows).reshape(50, 40), axis=1) >= -1e-12).all()


def test_encoding_equals_the_library(documents):
    source = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")
    library = TrieEncoder(source).library
    for row in encode_documents(documents, source).collect():
        text = documents.where(f"doc_id = {row['doc_id']}").first()["text"] if row["doc_id"] % 50 == 0 else None
        if text is not None:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], "<u4").tolist() == ids
            assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_trie_encodes_any_word_like_the_library():
    encoder = TrieEncoder((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8"))
    rng = random.Random(2)
    made = ["".join(rng.choices("aaabehinorst", k=rng.randint(1, 14))) for _ in range(3000)]
    made += ["don't <|endoftext|>x", "É è İstanbul ΣΑΣ ß ﬁ \x1c \x85 日本語 😀😀 ½", "౜᡹", "_-_ ''' 's", "<|endoftext|"]
    expected = encoder.library.encode_batch(made, add_special_tokens=False)
    for (ids, _), right in zip(encoder.encode_texts(made), expected):
        assert np.frombuffer(ids, "<u4").tolist() == right.ids


def _groups(nodes, linked) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == _groups(nodes, links)


def test_near_duplicates(spark, texts):
    rng = random.Random(4)
    rows = dict(texts)
    for i in range(60):  # one large group of near copies, longer than a fully compared list
        copy = [f"w{k}" for k in range(120)]
        for at in rng.sample(range(120), 1 + i % 4):
            copy[at] = f"x{i}-{at}"
        rows[100_000 + i] = " ".join(copy)
    sets = {}
    for i, text in rows.items():
        w = words(text.lower() if text.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = _groups(sets, linked)
    results = group_near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in results} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }


def test_large_groups_joined_by_one_pair(spark):
    def text(family: int, changed: int, own: int) -> str:
        """A family's text with its first words changed, and a last word that no other text has."""
        return " ".join([f"v{family}-{k}" for k in range(changed)] + [f"w{family}-{k}" for k in range(changed, 399)] + [f"x{own}"])

    # 45 changed words leave 0.78 of the shingles in common, 90 leave 0.6
    rows, joined = [], range(1, 100)
    for family in range(100):
        first = 1000 * family
        changed = [45] * (family in joined) + [0] * 45 + [135] * 45 + [90] * (family in joined)
        rows += [(first + i, text(family, n, first + i)) for i, n in enumerate(changed)]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r["component_id"] for r in found}
    assert groups == {1000 * f for f in range(100)} | {45}


def test_long_documents_are_compared_in_small_cells(spark):
    rows = [(1, i, i, CELL // 5) for i in range(60)]
    cells = _cells(spark.createDataFrame(rows, "value long, doc_id long, root long, n_shingles long")).collect()
    held = {}
    for row in cells:
        held.setdefault(row["cell"], set()).add(row["doc_id"])
    assert max(map(len, held.values())) <= 30
    assert {p for docs in held.values() for p in itertools.combinations(sorted(docs), 2)} == set(itertools.combinations(range(60), 2))


def test_documents_sharing_only_a_passage_are_not_compared(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, i, f"{passage} " + " ".join(f"w{i}x{j}" for j in range(40))) for i in range(300)]
    near = " ".join(f"n{j}" for j in range(100))
    rows += [(1000 + i, 1000 + i, f"{near} e{i}") for i in range(50)]
    entries = _rare_values(spark.createDataFrame(rows, "doc_id long, root long, text string"))
    assert {r["doc_id"] for r in entries.collect()} == set(range(1000, 1050))


def test_repeated_lines(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        gone = [False] * len(lines)
        for k, length in itertools.product(range(len(lines)), (1, 2, 3)):
            run = tuple(lines[k : k + length])
            if len(run) < length or length < 3 and sum(len(words(line)) for line in run) < 50:
                continue
            if run in seen:
                gone[k : k + length] = [True] * length
            seen.add(run)
        if not all(gone):
            expected[i] = "\n".join(line for line, g in zip(lines, gone) if not g)
    assert {r["doc_id"]: r["text"] or "" for r in delete_repeated_lines(documents).collect()} == expected


def test_long_passages_on_few_lines_are_repeats(spark):
    long, half = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 50), ("b", 25)))
    rows = [(1, f"{long}\none\n{half}\n{half}."), (2, f"two\n{long}\nthree"), (3, f"{half}\n{half}.\nfour"), (4, f"{half}\nfive")]
    found = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "two\nthree", 3: "four", 4: rows[3][1]}


def test_copied_items_are_found_with_edits(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(60)]
    rows = []
    for i, text in items:
        copy = text.split()
        for at in rng.sample(range(40), 3 if i % 2 else 0):
            copy[at] = "changed"
        around = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(2)]
        rows += [(i, f"{around[0]} {' '.join(copy).upper()} {around[1]}"), (1000 + i, " ".join(rng.choices(vocabulary, k=90)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_copied_items(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["doc_id"] == r["item_id"] and r["edits"] == (3 if r["item_id"] % 2 else 0) for r in found)
    assert {r["doc_id"] for r in found} >= set(range(0, 60, 2))
    assert len(found) >= 55


def test_transfers_move_the_fewest_bytes(spark, documents):
    rng = random.Random(7)
    for _ in range(50):
        sizes = {s: rng.randrange(50) for s in range(rng.randint(1, 6))}
        capacities = equal_capacities(sum(sizes.values()), rng.randint(1, 6))
        transfers = cheapest_transfers(sizes, capacities)
        staying = sum(min(n, capacities.get(s, 0)) for s, n in sizes.items())
        assert sum(t.size for t in transfers if t.source != t.target) == sum(sizes.values()) - staying
        for s, n in sizes.items():
            assert sum(t.size for t in transfers if t.source == s) == n
        for s, n in capacities.items():
            assert sum(t.size for t in transfers if t.target == s) == n


def test_resharding_leaves_even_shards_alone(spark):
    rows = [(i, "x" * 92, i % 2 if i < 400 else 2 + (i % 5 > 0)) for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, now int")
    result = reshard(documents, documents["now"], 4).collect()
    placed = {r["doc_id"]: r["shard"] for r in result}
    assert Counter(placed.values()) == {s: 200 for s in range(4)}
    assert all(placed[i] == now for i, _, now in rows if now < 3)
    for shard in range(4):
        assert sorted(r["slot"] for r in result if r["shard"] == shard) == list(range(200))


def test_layouts_of_pages_without_article_markup():
    model = train([])
    for html in LAYOUTS:
        page = Page(html)
        marked = {at for at, _ in page.runs if page.blocks[at].marked and page.blocks[at].length}
        belief = model.marginals(page)
        kept = {at for at, _ in page.runs if belief[at][2] > belief[at][0] and page.blocks[at].length}
        assert kept == {at for at in marked if "share" not in page.blocks[at].names}


def test_tokens_are_counted_across_blocks(spark, tmp_path):
    rng, end = random.Random(8), 50256
    lengths = [[rng.choice([0, 1, 3, 700, 5000]) for _ in range(40)] for _ in range(3)]
    for i, documents in enumerate(lengths):
        ids = [x for n in documents for x in [*([7] * n), end]]
        ids = ids[: -1 if documents[-1] else None]  # the last document may lack its separator
        (tmp_path / f"{i}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    found = count_document_tokens(spark, f"file://{tmp_path}", end, block_bytes=1000).orderBy("file", "document").collect()
    assert [r["n_tokens"] for r in found] == [n for documents in lengths for n in documents]


def test_identifiers_match_the_plain_patterns(documents, texts):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    for row in find_identifiers(documents).collect():
        expected = [(m.start(), m.end()) for m in re.finditer(email, texts[row["doc_id"]])]
        assert [(s["start"], s["end"]) for s in row["email"]] == expected


def test_words_that_disclose_an_identifier_are_marked(spark):
    # made-up people and addresses
    rng = random.Random(9)
    filler = ["".join(rng.choices("abdeiklmnorst", k=5)) for _ in range(1500)]
    rows = [(i, " ".join(rng.choices(filler, k=30))) for i in range(300)]
    rows += [(300 + i, f"{' '.join(rng.choices(filler, k=20))} Zebulon zeb@example.com {rng.choice(filler)}") for i in range(12)]
    marked = mark_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {s["value"] for r in marked for s in r["term"]} == {"Zebulon"}
    assert all(not r["term"] for r in marked if r["doc_id"] < 300)


def test_common_words_do_not_hide_evidence(spark):
    # made-up people and addresses
    rng = random.Random(10)
    common = ["".join(rng.choices("abdeiklmnorst", k=4)) for _ in range(30)]

    def text() -> str:
        return " ".join(rng.sample(common, 30))

    rows = [(i, text()) for i in range(300)]
    rows += [(300 + i, f"{text()} Zebulon zeb@example.com {text()}") for i in range(12)]
    copied = text()
    rows += [(400 + i, f"{copied} Wilhelmina wil@example.com {copied} {i}") for i in range(12)]
    marked = mark_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {s["value"] for r in marked for s in r["term"]} == {"Zebulon"}
