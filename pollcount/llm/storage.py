"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollcount.sources.sinks import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps start from these files, so a lost executor costs no more than
    its own tasks, and the planner knows the table's true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
