"""Sinks and working folders.

Jobs that write (table loads, exports, streaming state) need a shared
folder that every executor can reach.  On a cluster that is the folder
named by ``spark.checkpoint.dir``; the library reads it from the session
and only creates a private one when Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder (``spark.checkpoint.dir``).

    In local mode without a configured folder, a new private folder is
    created and registered as the checkpoint directory.  On a cluster an
    unset folder is an error: a machine-local path would not be visible
    to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="pollcount-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared working folder."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def save_new_table(df: DataFrame, name: str) -> None:
    """Create table ``name`` from ``df``; fail without writing if it exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def write_new_files(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; fail without writing if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


_VERSIONS = "version string, written_at double"


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    """The log of a versioned table; None for a new target.  A folder without a log is refused."""
    try:
        return spark.read.schema(_VERSIONS).parquet(f"{target}/_versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    try:
        spark.read.format("binaryFile").load(target)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    raise FileExistsError(f"{target} holds files that are not versions of a table")


def save_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``target`` and read it back.

    Each version is a folder of its own, and a log names those written in full.
    Readers see the old version until the new one is complete, so ``df`` may read
    the table it replaces, and a failed run changes nothing.  Old versions stay.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    _versions(spark, target)
    version = uuid.uuid4().hex
    write_new_files(df, f"{target}/version={version}", partition_by)
    row = spark.createDataFrame([(version, time.time())], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{target}/_versions")
    return read_version(spark, target, df.schema)


def read_version(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The latest complete version of a table that ``save_version`` writes."""
    log = _versions(spark, target.rstrip("/"))
    if log is None:
        raise FileNotFoundError(target)
    version = log.orderBy(F.desc("written_at"), "version").first().version
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/version={version}")
