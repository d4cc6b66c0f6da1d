"""Corpus jobs over the stored tables, each a thin use of one operator."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.bpe import encode_documents
from faultline.llm.contamination import find_copied_items
from faultline.llm.disclosure import mark_private, span_list
from faultline.llm.line_runs import delete_repeated_lines
from faultline.llm.near_duplicates import group_near_duplicates
from faultline.llm.packing import pack_documents
from faultline.llm.page_text import extract_main_text, fit_page_model
from faultline.llm.quality import fit_quality_model, score_quality
from faultline.llm.repeated_windows import remove_repeated_windows
from faultline.llm.resharding import reshard
from faultline.session import table_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word passages that repeat anywhere; digest what each document keeps."""
    cleaned = remove_repeated_windows(_documents(spark, sf_dir), width=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with rules and a model trained on the labelled ones."""
    documents = _documents(spark, sf_dir)
    model = fit_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(documents, model)


def encode_texts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and digest its ids and decoded text.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    encoded = encode_documents(_documents(spark, sf_dir), (folder / "word_bpe_49k.json").read_text("utf-8"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def delete_repeated_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the runs of three lines or 50 words that an earlier document has."""
    return delete_repeated_lines(_documents(spark, sf_dir))


def find_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate personal data, and words that disclose it, in every document."""
    kinds = ["email", "ip", "card", "phone"]
    return mark_private(_documents(spark, sf_dir)).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(F.encode(span_list(*kinds), "UTF-8"), 256).alias("base_sha256"),
        span_list(*kinds, "term").alias("spans"),
    )


def balance_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread documents, now kept by source, over 24 shards of near-equal bytes."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(16))
    return reshard(_documents(spark, sf_dir), by_source, 24).select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, unchanged or with few edits."""
    return find_copied_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts and comments."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, fit_page_model(pages))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return group_near_duplicates(_documents(spark, sf_dir))


def pack_sequences(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens; digest the ids of each piece.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    source = (Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")
    path = table_path(spark, f"token-ids-{uuid.uuid4().hex[:12]}")
    return pack_documents(_documents(spark, sf_dir), source, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
