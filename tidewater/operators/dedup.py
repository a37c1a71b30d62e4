"""De-duplication of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def drop_retried_sends(df: DataFrame) -> DataFrame:
    """Keep the lowest offset of every (topic, partition, key, value, timestamp).

    A resend repeats key, value and timestamp at a higher offset of the same
    partition. Grouping treats NULL as equal to NULL, as wanted. The grouping
    includes the partition and timestamp, so even a key that is sent again
    and again spreads over many groups; partial aggregation folds resends
    that sit in one task before the shuffle.
    """
    return (
        df.groupBy("topic", "partition", "key", "value", "timestamp")
        .agg(F.min("offset").alias("offset"))
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )
