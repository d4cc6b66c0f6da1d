"""Every corpus job on rows that real tables hold: nulls, empty and very long texts,
repeated rows, no rows at all, and columns whose names a job might use itself."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline.llm.boosting import fit_boosted_trees
from faultline.llm.bpe import encode_documents
from faultline.llm.contamination import drop_contaminated, find_copied_items
from faultline.llm.disclosure import mark_private, sanitised, span_list
from faultline.llm.line_runs import delete_repeated_lines
from faultline.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from faultline.llm.page_text import extract_main_text, fit_page_model
from faultline.llm.quality import FEATURES, fit_quality_model, keep_good_documents, score_quality
from faultline.llm.repeated_windows import remove_repeated_windows
from faultline.llm.resharding import reshard
from faultline.llm.token_files import count_document_tokens, write_token_files

SENTENCE = "the quick brown fox jumps over the lazy dog and runs home "
ROWS = [
    (1, SENTENCE * 8),
    (1, SENTENCE * 8),
    (2, SENTENCE * 8),
    (3, None),
    (4, ""),
    (5, " \n\t\n "),
    (6, "one"),
    (7, "a line\nb line\nc line\nd line"),
    (8, "a line\nb line\nc line\nd line\nmore"),
    (9, " ".join(f"w{i}" for i in range(40_000))),
    (None, "a text without an id"),
]
CLASHING = ["shard", "size", "block", "root", "value", "start", "label", "word", "term", "repeated_lines", "repeated_in"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    return rows.withColumns({name: F.lit("taken") for name in CLASHING})


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, SENTENCE * 2), (2, None), (3, "short")]
    return spark.createDataFrame(rows, "item_id long, text string").withColumn("doc_id", F.lit(5))


def _labels(spark):
    return spark.createDataFrame([(1, 1), (6, 0), (7, None), (99, 1)], "doc_id long, quality int")


def _tokenizer() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")


PER_ROW = {
    "reshard": lambda s, d: reshard(d, F.lit(None), 4),
    "private": lambda s, d: sanitised(mark_private(d)),
    "quality": lambda s, d: score_quality(d, fit_quality_model(d, _labels(s))),
    "groups": lambda s, d: group_near_duplicates(d),
    "windows": lambda s, d: remove_repeated_windows(d),
    "encoding": lambda s, d: encode_documents(d, _tokenizer()),
}


@pytest.mark.parametrize("job", PER_ROW)
def test_every_row_gets_a_result(spark, documents, job):
    assert PER_ROW[job](spark, documents).count() == len(ROWS)
    assert PER_ROW[job](spark, documents.limit(0)).count() == 0


def test_filters_keep_all_columns(spark, documents, items):
    constant = fit_boosted_trees(*_one_class())
    results = {
        "lines": delete_repeated_lines(documents),
        "groups": keep_one_of_each_group(documents),
        "items": drop_contaminated(documents, items),
        "quality": keep_good_documents(documents, constant),
    }
    for result in results.values():
        assert result.columns == documents.columns
    ids = {k: sorted(r["doc_id"] or 0 for r in v.select("doc_id").collect()) for k, v in results.items()}
    assert ids["lines"] == [0, 1, 1, 3, 4, 5, 6, 7, 8, 9]  # 2 is a copy of 1, on one long line
    assert ids["groups"] == [0, 1, 1, 3, 4, 5, 6, 7, 9]
    assert ids["items"] == [0, 3, 4, 5, 6, 7, 8, 9]
    assert ids["quality"] == [9]
    assert {r["text"] for r in results["lines"].where("doc_id = 8").collect()} == {"more"}
    for job in (delete_repeated_lines, keep_one_of_each_group):
        assert job(documents.limit(0)).count() == 0
    assert drop_contaminated(documents, items.limit(0)).count() == len(ROWS)
    assert find_copied_items(documents.limit(0), items).count() == 0


def _one_class():
    import numpy as np

    return np.zeros((1, len(FEATURES))), np.ones(1), [0] * len(FEATURES)


def test_pages_without_html(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "no tags"), (3, "u", "no tags"), (None, "u", "<p>&lt;b&gt; &amp; <")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    texts = extract_main_text(pages, fit_page_model(pages)).collect()
    assert len(texts) == 5
    assert {r["text"] for r in texts if r["page_id"] in (1, 2)} == {""}
    assert extract_main_text(pages.limit(0), fit_page_model(pages.limit(0))).count() == 0


def test_token_files_of_odd_documents(spark, documents, tmp_path):
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_text("ascii")
    write_token_files(documents, f"file://{tmp_path}/tokens", ranks, 50256)
    counts = [r["n_tokens"] for r in count_document_tokens(spark, f"file://{tmp_path}/tokens", 50256).collect()]
    assert len(counts) == len(ROWS) and counts.count(0) == 2


def test_spans_are_listed_by_kind(spark):
    # made-up contact details
    text = "mail ann@example.com or +1 (555) 010-9999, card 4465758382889437, from 10.0.0.1 or 10.0.0.999"
    marked = mark_private(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    kinds = ("email", "ip", "card", "phone")
    assert marked.select(span_list(*kinds)).first()[0] == "email:5:20,ip:71:79,card:48:64,phone:24:41"
    assert sanitised(marked).first()["text"] == "mail <email> or <phone>, card <card>, from <ip> or 10.0.0.999"
