"""Readers for the election tables.

Tables are read with their declared schemas (``pollcount.sources.schemas``),
so Catalyst can prune columns and push filters into the Parquet scan.  A
table may be stored as one Parquet file or as a folder of Parquet files;
both are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollcount.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one election table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern that a file stream source accepts for table ``name``.

    A file stream needs a folder or a glob; the brace glob matches the
    table whether it is a single file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one election table as a stream of appended files."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(base_dir, name))


class ElectionTables:
    """Lazy handles on every table of one election data folder.

    ``ElectionTables(spark, "/data/election").votoapurado`` reads the table
    on first use; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.base_dir, name)
        setattr(self, name, df)
        return df
