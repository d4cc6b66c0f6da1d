"""Flat token files: write them, and count each document's tokens without an index.

A token file is nothing but little-endian 16- or 32-bit token ids, one document
after another, each closed by an end-of-document id.  Counting cuts files into
blocks, finds the separators of a block in one array comparison, and joins
blocks by a running maximum over the separators before them, so a document may
span any number of blocks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultline.llm.words import as_array, slices

#: Bytes per block, and most documents per written file.
BLOCK_BYTES = 4 << 20
FILE_DOCUMENTS = 10_000
#: How byte-level vocabularies of this kind split texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def write_token_files(documents: DataFrame, path: str, ranks: str, separator: int, width: int = 2) -> None:
    """Encode every text and write flat token files to the new folder ``path``.

    ``ranks`` is the text of a rank file (token and rank per line); ``separator``
    is an id that no token has.  Ids take ``width`` bytes.  A null or empty text
    is a document without tokens.

    Spark's text writer puts the separator after each row: with a one-byte
    character set, any two or four bytes can be a line end.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = as_array(part.column("text")).to_pylist()
                ids = (encoding.encode_to_numpy(t, disallowed_special=()) for t in texts)
                yield pa.record_batch({"tokens": pa.array([i.astype(f"<u{width}").tobytes() for i in ids], pa.binary())})

    (
        documents.select("text")
        .mapInArrow(encode, "tokens binary")
        .select(F.col("tokens").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", separator.to_bytes(width, "little").decode("latin-1"))
        .option("maxRecordsPerFile", FILE_DOCUMENTS)
        .text(path)
    )


def _opened(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(name)


def _separators(separator: int, width: int, block_bytes: int):
    """Read each listed block from its file, and find where its documents end."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _opened(row["file"]) as file:
                    tokens = file.read_at(min(block_bytes, row["length"] - row["begin"]), row["begin"])
                ids = np.frombuffer(tokens, f"<u{width}", len(tokens) // width)
                ends = np.flatnonzero(ids == separator)
                last = row["begin"] + block_bytes >= row["length"]
                if last and len(ids) and ids[-1] != separator:  # a file may end inside a document
                    ends = np.append(ends, len(ids))
                at = pa.array([row["begin"] // width], pa.int64())
                yield pa.record_batch({"file": [row["file"]], "at": at, "ends": pa.array([ends], pa.list_(pa.int32()))})

    return find


def count_document_tokens(
    spark: SparkSession, path: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokens of every document in the token files under ``path``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (its
    first token's position) and ``n_tokens``, without the separator.  Two
    separators in a row are an empty document; tokens after the last separator
    are a document; an empty file has none.  Only paths and lengths are listed by
    Spark; each task opens the files itself and holds one block at a time, so files
    may have any size.
    """
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    begins = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = files.withColumn("begin", F.explode(begins)).repartition(tasks, "file", "begin")
    ends = blocks.mapInArrow(_separators(separator, width, block_bytes), "file string, at long, ends array<int>")
    earlier = W.partitionBy("file").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    stitched = ends.select(
        "file",
        F.transform("ends", lambda e: F.col("at") + e).alias("ends"),
        F.coalesce(F.max(F.col("at") + F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
    )
    return (
        stitched.select("file", "documents", "before", "ends", F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("ends", F.col("i") - 1)) + 1)
        .select("file", (F.col("documents") + F.col("i")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    )
