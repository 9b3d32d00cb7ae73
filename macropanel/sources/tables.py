"""Loading landed tables and master sheets stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one landed table or master sheet.

    Parquet keeps column pruning and filter pushdown available to every
    query that starts here.
    """
    return spark.read.parquet(table_path(data_dir, name))
