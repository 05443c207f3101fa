"""Storing the election tables in a catalog, bucketed on their join keys.

The one join of two fact tables in the tallies is selections
(``votoapuradoporchapa.idvoto``) to counted ballots (``votoapurado.id``).
When both tables are saved bucketed on those columns with the same number
of buckets, Spark reads matching buckets together and joins them without
shuffling either table; the other tables are saved as plain tables.  A
data team loads the tables once after the count closes and runs every
report on the catalog tables (``CatalogTables``) instead of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollcount.sources.schemas import TABLES
from pollcount.sources.tables import read_table

# Fact tables and the column each is bucketed and sorted on.
BUCKET_KEYS = {"votoapurado": "id", "votoapuradoporchapa": "idvoto"}


def save_bucketed_tables(spark: SparkSession, data_dir: str, database: str, buckets: int) -> None:
    """Save every election table of ``data_dir`` into ``database``.

    The tables of ``BUCKET_KEYS`` are bucketed and sorted on their key into
    ``buckets`` buckets; choose it so that one bucket of the larger table
    fits a task (for example total size / 256 MB).  Fails without writing
    over a table that already exists.
    """
    for name in TABLES:
        writer = read_table(spark, data_dir, name).write.mode("errorifexists")
        key = BUCKET_KEYS.get(name)
        if key is not None:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")


class CatalogTables:
    """Lazy handles on the election tables saved in a catalog database.

    Has the same attributes as ``ElectionTables``, so every report in
    ``pollcount.plans`` runs on it unchanged.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        df = self.spark.table(f"{self.database}.{name}")
        setattr(self, name, df)
        return df
