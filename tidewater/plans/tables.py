"""Where the named tables live inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import sources


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_messages(spark, table_path(tables_dir, "user_messages"))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_responses(spark, table_path(tables_dir, "response_batches"))


def progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_progress(spark, table_path(tables_dir, "stream_progress"))
