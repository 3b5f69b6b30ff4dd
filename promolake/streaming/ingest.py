"""Continuous ingestion of new source rows into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from promolake.plans.ingest import raise_flag
from promolake.schema import UPDATE_COLUMN
from promolake.sources.rawzone import Commit, RawZone


def read_landing(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None):
    """New Parquet files arriving in a landing folder, as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def append_micro_batch(zone: RawZone, table: str, rows: DataFrame, name: str) -> None:
    """Commit a micro-batch to the raw zone under a name of its own, unless it is there already."""
    if zone.has_location(table, name):
        return
    batch, previous = zone.next_batch(table), zone.mark(table)
    count, newest = zone.stage(table, rows, batch, UPDATE_COLUMN, location=name)
    if count:
        raise_flag(zone)
        # Rows may arrive late; the mark never goes back.
        mark = max((m for m in (previous, newest) if m is not None), default=None)
        zone.commit(table, [Commit(batch, "delta", count, previous, mark, name)])


def ingest_to_raw(zone: RawZone, table: str, landing: str, schema, checkpoint: str, stream: str = "stream",
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every new landing file's rows to a table of the raw zone, where refreshes see them.

    The checkpoint records which files were consumed. A micro-batch that is run again after
    a stop finds its own commit and adds nothing. ``stream`` names the query in the zone;
    a query with another checkpoint needs another name. With ``available_now`` the query
    processes what has arrived and stops.
    """
    writer = read_landing(zone.spark, landing, schema, files_per_batch).writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(lambda rows, number: append_micro_batch(zone, table, rows, f"{stream}={number}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
