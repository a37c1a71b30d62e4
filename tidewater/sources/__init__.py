"""Readers for the message log, landed API responses and committed positions."""

from tidewater.sources.topic import kafka_options, read_messages, stream_messages, stream_topic
from tidewater.sources.progress import read_progress

__all__ = ["kafka_options", "read_messages", "stream_messages", "stream_topic", "read_progress"]
