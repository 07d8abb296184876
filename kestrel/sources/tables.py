"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Expose the folder's tables to SQL and to ``spark.read.table`` under their own names.

    They are registered as session views, replacing earlier views of the same
    name, so a job always reads the folder it was given.
    """
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
