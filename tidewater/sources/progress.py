"""Committed start positions per output, topic and partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

PROGRESS = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

EARLIEST = -2
LATEST = -1


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROGRESS).parquet(path)
