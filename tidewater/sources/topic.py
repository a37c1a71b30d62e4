"""The keyed message log in Spark's topic source layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.paths import stream_path
from tidewater.schemas import ENVELOPE
from tidewater.settings import Settings


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed message log at ``path`` (Parquet in the envelope layout)."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE.names)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed message log as a file stream; each new file is new input."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path)).select(*ENVELOPE.names)


def kafka_options(settings: Settings) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to the topic."""
    opts = {
        "kafka.bootstrap.servers": settings.bootstrap_servers,
        "subscribe": settings.topic,
        "startingOffsets": settings.starting_offsets,
        "failOnDataLoss": "true",
    }
    if settings.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(settings.max_offsets_per_trigger)
    if settings.min_partitions:
        opts["minPartitions"] = str(settings.min_partitions)
    return opts


def stream_topic(spark: SparkSession, settings: Settings, path: str | None = None) -> DataFrame:
    """The topic as a stream: from the broker, or from landed files at ``path``."""
    if settings.source_format == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(settings)).load()
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    return stream_messages(spark, path, settings.max_files_per_trigger)
