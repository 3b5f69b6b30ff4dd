"""Applying streamed promotion versions to a current-promotions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from promolake.operators.promotions import merge_promotion_versions
from promolake.sources.versioned import read_latest, write_version


def upsert_promotions(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of promotion versions into the current-promotions table.

    The table holds one row per promotion, its current version; an older version
    arriving late never replaces a newer one. Each batch reads the latest table
    version before this batch, merges, and writes this batch's version (numbered by batch id), so the
    lineage is cut at every batch and a retried batch rewrites its own version.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(spark, table_root, before=batch_id)
        if current is None:
            current = spark.createDataFrame([], batch.schema)
        write_version(spark, merge_promotion_versions(current, batch), table_root, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
