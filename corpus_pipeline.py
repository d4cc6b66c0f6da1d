"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the other tables.  Its result is written before the next
stage starts, so a lost executor never reaches back over a stage.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.bpe import encode_documents
from faultline.llm.contamination import drop_contaminated
from faultline.llm.line_runs import delete_repeated_lines
from faultline.llm.near_duplicates import keep_one_of_each_group
from faultline.llm.quality import fit_quality_model, keep_good_documents
from faultline.session import table_path


def quality_rules(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the model of labelled quality."""
    model = fit_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good_documents(documents, model)


def repeated_lines(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier document has."""
    return delete_repeated_lines(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(documents)


def benchmark_copies(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return encode_documents(documents, tokenizer.read_text("utf-8"))


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark copies", benchmark_copies),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = table_path(spark, f"corpus-{uuid.uuid4().hex[:12]}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
