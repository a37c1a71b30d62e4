"""Start positions for the broker, and delays between fetch and message."""

from __future__ import annotations

import json
import os

from tidewater.plans import streams
from tidewater.settings import OUTPUTS, Settings
from tidewater.sources.topic import kafka_options


def test_every_partition_has_a_start(spark):
    progress = spark.createDataFrame([("mongodb_raw", "users", 0, 7), ("mongodb_raw", "users", 4, -1), ("mongodb_raw", "other", 9, 3)],
                                     "sink string, topic string, partition int, next_offset long")
    log = spark.createDataFrame([("users", 0), ("users", 1), ("users", 1)], "topic string, partition int")
    got = {r.sink: json.loads(r.starting_offsets) for r in streams.starting_offsets(progress, log).collect()}
    assert got == {o: {"users": {"0": -2, "1": -2, "4": -2}} for o in OUTPUTS} | {"mongodb_raw": {"users": {"0": 7, "1": -2, "4": -1}}}
    assert kafka_options(Settings(min_partitions=12))["minPartitions"] == "12"
