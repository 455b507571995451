"""Named tables stored as Parquet under one folder."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accident records table."""
    return read_table(spark, tables_dir, "accidents")


def weather_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather vocabulary table."""
    return read_table(spark, tables_dir, "weather_groups")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export lines table."""
    return read_table(spark, tables_dir, "accident_export_lines")
