"""Session helpers: shared folders for checkpoints and written tables.

On a cluster, lineage cuts and job outputs go to the shared folder named by
``spark.checkpoint.dir``.  Only a local session without that setting (tests,
notebooks) gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder for what must outlive an application: ingested catalogs and model
# bundles.  Without it they are kept with the run's own tables.
STORE_CONF = "spark.faultline.store.dir"
TABLES_CONF = "spark.faultline.tables.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="faultline-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_RUN_FOLDERS: dict[int, str] = {}


def tables_dir(spark: SparkSession) -> str:
    """Folder for tables written by this run.

    Each Spark application gets a fresh sub-folder, so a job only ever
    overwrites tables that it wrote itself earlier in the same run.
    """
    key = id(spark.sparkContext)
    if key not in _RUN_FOLDERS:
        base = spark.conf.get(TABLES_CONF, None)
        if not base:
            base = checkpoint_dir(spark).rstrip("/") + "/tables"
        app = spark.sparkContext.applicationId
        _RUN_FOLDERS[key] = f"{base.rstrip('/')}/{app}-{uuid.uuid4().hex[:8]}"
    return _RUN_FOLDERS[key]


def table_path(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet table, or None when its folder does not exist; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def files_digest(df: DataFrame) -> str:
    """Fingerprint of the files behind a table; new content gives another one."""
    files = df.inputFiles()
    if not files:
        return hashlib.sha256(b"").hexdigest()[:16]
    listed = df.sparkSession.read.format("binaryFile").load(files)
    mark = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    row = listed.agg(F.count("*").alias("n"), F.bit_xor(mark).alias("mark")).first()
    return hashlib.sha256(f"{row['n']} {row['mark']}".encode()).hexdigest()[:16]


def store_path(spark: SparkSession, name: str) -> str:
    """Where a result of this name is kept for later applications."""
    base = spark.conf.get(STORE_CONF, None) or tables_dir(spark)
    return f"{base.rstrip('/')}/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """A path for the next version of a stored result; earlier versions stay readable."""
    return f"{store_path(spark, name)}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make a completely written version the current one."""
    row = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{store_path(spark, name)}/published")


def published(spark: SparkSession, name: str) -> str | None:
    """Path of the current version, if there is one."""
    rows = read_if_present(spark, f"{store_path(spark, name)}/published")
    return rows.agg(F.max_by("path", "published_at")).first()[0] if rows is not None else None
