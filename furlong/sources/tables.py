"""Reading the landed and stored tables with their declared schemas.

A table called ``name`` lives at ``<root>/<name>.parquet`` (a Parquet file or a
folder of them). Reading with the declared schema means no inference pass and
a stable column order; Catalyst still prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong import schemas

ALL_TABLES = {**schemas.RAW_TABLES, **schemas.LANDING_TABLES}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only as a pattern."""
    return table_path(root, name)[:-1] + "[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one raw or landing table under ``root``."""
    schema = ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
