"""Exactly-once folder sinks for ``foreachBatch`` streams.

Structured Streaming replays a micro-batch after a failure until its commit
is logged.  Each attempt at a batch writes its rows to a new folder
``batch_id=<n>/attempt=<token>`` and then appends one row to the commit
log (``_commits``).  Readers keep, per batch, the first committed attempt,
so an attempt cut short by a failure and a replayed batch are both
harmless, and no output is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH = "batch_id"
ATTEMPT = "attempt"
_COMMITS = T.StructType([T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType()),
                         T.StructField("committed_at", T.DoubleType())])


class BatchFolders:
    """A table stored as one folder per micro-batch attempt under ``path``."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch into a new attempt folder, then log the attempt as committed."""
        attempt = f"a{uuid.uuid4().hex}"
        rows = df.select(*self.schema.fieldNames())
        rows.write.mode("errorifexists").parquet(f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        spark = df.sparkSession
        (spark.createDataFrame([(batch_id, attempt, time.time())], _COMMITS)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/_commits"))

    def _committed(self, spark: SparkSession) -> DataFrame:
        """``batch_id, attempt``: the first committed attempt of each batch."""
        log = spark.read.schema(_COMMITS).parquet(f"{self.path}/_commits")
        return log.groupBy(BATCH).agg(F.min_by(ATTEMPT, F.struct("committed_at", ATTEMPT)).alias(ATTEMPT))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Every committed row with its ``batch_id``; only batches below ``before`` if given."""
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType()),
                                                    T.StructField(ATTEMPT, T.StringType())])
        try:
            stored = spark.read.schema(schema).parquet(self.path)
            df = (stored.join(self._committed(spark), [BATCH, ATTEMPT], "left_semi")
                  .select(*self.schema.fieldNames(), BATCH))
        except AnalysisException as missing:
            # Nothing is there before the first batch; later on, lost counts must not pass for zero.
            if before or missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            df = spark.createDataFrame([], T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())]))
        if before is not None:
            df = df.where(F.col(BATCH) < before)
        return df

    def version(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the latest committed batch alone, for tables that each batch writes anew."""
        try:
            log = self._committed(spark)
            last = (log if before is None else log.where(F.col(BATCH) < before)).orderBy(F.desc(BATCH)).first()
        except AnalysisException as missing:
            if before or missing.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={last[BATCH]}/{ATTEMPT}={last[ATTEMPT]}")

    def rows(self, spark: SparkSession) -> DataFrame:
        """The stored rows without the batch column."""
        return self.read(spark).drop(BATCH)

    def latest(self, spark: SparkSession, keys: list[str], before: int | None = None) -> DataFrame:
        """For each key, the row written by the latest batch (a table of running results)."""
        changes = self.read(spark, before)
        values = [c for c in self.schema.fieldNames() if c not in keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
        return changes.groupBy(*keys).agg(newest).select(*keys, "_v.*")


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
