"""Packed sequences hold every token once, in order and without padding."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faultline.llm.packing import Plan, WordIds, pack_documents, pack_lengths


@pytest.fixture(scope="module")
def source():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")


def check_sequences(pieces, capacity):
    """Pieces of each sequence follow each other; all but powers of two are full."""
    sequences = defaultdict(list)
    for _, _, length, sequence, offset in pieces:
        sequences[sequence].append((offset, length))
    shorter = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        shorter += [end] if end < capacity else []
    assert sorted(set(sequences)) == list(range(len(sequences)))
    assert len(set(shorter)) == len(shorter) and all(n & (n - 1) == 0 for n in shorter)


@pytest.mark.parametrize("seed", range(30))
def test_plans_place_every_document_once(seed):
    rng = random.Random(seed)
    capacity = 64
    counts = {rng.randrange(1, capacity): rng.choice([1, 2, 3, 50, 400]) for _ in range(rng.randrange(12))}
    patterns = pack_lengths(counts, capacity)
    placed = defaultdict(int)
    for packs, fill, parts in patterns:
        assert packs > 0 and fill == sum(n * copies for n, copies in parts) <= capacity
        for length, copies in parts:
            placed[length] += packs * copies
    assert placed == counts
    plan, pieces = Plan(counts, capacity), []
    for length, n in counts.items():
        found = list(zip(*map(np.ndarray.tolist, plan.locate(length, np.arange(n)))))
        for rank in range(n):
            own = sorted(f[1:3] for f in found if f[0] == rank)
            assert own[0][0] == 0 and [a + n for a, n in own] == [*[a for a, _ in own[1:]], length]
        pieces += found
    check_sequences(pieces, capacity)


def test_ids_equal_the_tokenizer(spark, small, source, tmp_path):
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "a b <|endoftext|>c D́ e Σ"), (-4, "word " * 9000), (-5, "it's  I'LL\n\n 12 ..."), (-5, "twice")]
    rows = stored.unionByName(spark.createDataFrame(odd, stored.schema)).repartition(5).cache()
    packed = pack_documents(rows.selectExpr("*", "1 as rest", "2 as rank"), source, f"{tmp_path}/ids").collect()
    tokenizer = Tokenizer.from_str(source)
    documents = defaultdict(list)
    for piece in packed:
        assert len(piece["ids"]) == 4 * piece["length"]
        documents[piece["doc_id"], piece["doc_tokens"]].append((piece["start"], bytes(piece["ids"])))
    expected = defaultdict(list)
    for row in rows.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected[row["doc_id"], len(ids)].append(np.array(ids, "<u4").tobytes())
    assert {k: b"".join(x for _, x in sorted(v)) for k, v in documents.items()} == {k: v[0] for k, v in expected.items()}
    check_sequences([(0, p["start"], p["length"], p["sequence_id"], p["offset"]) for p in packed], 4096)


def test_letters_and_signs_are_encoded_once(source, monkeypatch):
    texts = ["Word word, WORD! Éte éte. ÉTE", "word. naïve, it's İstanbul <|endoftext|> x<pad> ªb !! 12, Ǆ ß\u0301a", "", "Word,"]  # made up
    encoder, tokenizer = WordIds(source), Tokenizer.from_str(source)
    learnt = []
    encode = WordIds._encode
    monkeypatch.setattr(WordIds, "_encode", staticmethod(lambda t, batch: learnt.extend(" ".join(batch).split()) or encode(t, batch)))
    for _ in range(2):
        found = encoder.encode(pa.array(texts, pa.large_string()), 2)
        assert [ids.tolist() for ids in found] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert len(learnt) == len(set(learnt)) and learnt.count("word") == learnt.count("éte") == 1
    assert not {"Word", "WORD!", "word,", "ÉTE"} & set(learnt)


def test_words_stay_whole_where_added_tokens_may_stand(source):
    spec = json.loads(source)
    spec["added_tokens"].append({**spec["added_tokens"][0], "id": 5, "content": "d!", "special": False})
    text = "word! word, d! D!"
    found = WordIds(json.dumps(spec)).encode(pa.array([text], pa.large_string()), 2)[0]
    assert found.tolist() == [*Tokenizer.from_str(json.dumps(spec)).encode(text, add_special_tokens=False).ids, 2]


def test_empty_table(spark, source, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(table, source, f"{tmp_path}/none").count() == 0
