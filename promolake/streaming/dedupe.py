"""Dropping repeated rows from a stream, across batches and restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def drop_repeats(stream: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row once, NULL equal to NULL, whichever batch it arrives in.

    The state store remembers every distinct row seen; it is partitioned by the
    row's hash across the shuffle partitions, so it spreads over executors.
    (With a bound on how late a repeat can arrive, ``dropDuplicatesWithinWatermark``
    on a TIMESTAMP event-time column would let old state expire; the sales'
    update times are TIMESTAMP_NTZ, which watermarks do not accept.)
    """
    return stream.dropDuplicates(list(columns) if columns else None)


def write_distinct(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                   columns: Sequence[str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each row the first time it is seen to a Parquet folder (exactly once)."""
    writer = (
        drop_repeats(stream, columns)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
