"""Running aggregates over streaming sales, kept in Spark's state store.

Fact rows arrive as streams; calendar and stores are read whole and joined to each
micro-batch, so only the aggregate's groups are kept as state. Sums are published by
``foreachBatch`` as numbered versions of a table (see ``promolake.sources.versioned``),
keyed by the micro-batch id, so a retried batch rewrites the same version. Promotions
are joined when a published table is read: a changed cost, or a promotion that arrives
after its sales, shows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolake.operators.cleanse import promoted_sales
from promolake.operators.daysplit import day_split_state
from promolake.operators.facts import union_fact_years
from promolake.operators.ranking import top_with_ties
from promolake.schema import UPDATE_COLUMN
from promolake.sources.versioned import write_version


def weekday_weekend_state(fact_streams: Sequence[DataFrame], calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Running weekday and weekend sums per promotion, region, year and month.

    ``merged_rows(with_current_costs(published, promotion))`` of
    ``promolake.operators.daysplit`` gives the aggregate as of now.
    """
    return day_split_state(promoted_sales(calendar, store, *fact_streams))


def region_promotion_totals(fact_streams: Sequence[DataFrame], calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Running total of promoted sales on named days per (region, promotion), non-NULL regions only."""
    return (
        promoted_sales(calendar, store, *fact_streams)
        .where(F.col("the_day").isNotNull() & F.col("region_id").isNotNull())
        .groupBy("region_id", "promotion_id")
        .agg(F.coalesce(F.sum("store_sales"), F.lit(0)).cast("decimal(38,4)").alias("total_sales"))
    )


def hourly_update_counts(tagged_streams: dict[str, DataFrame]) -> DataFrame:
    """Rows and summed amounts per table and hour of last_update_date (undated rows left out).

    No watermark: a late row still updates its hour, so the state holds one row
    per table and hour, which grows with time, not with the number of rows.
    (Watermarks also need a TIMESTAMP event time; update times are TIMESTAMP_NTZ.)
    """
    tagged = [
        union_fact_years(df).select(F.lit(name).alias("table_name"), UPDATE_COLUMN, "store_sales")
        for name, df in tagged_streams.items()
    ]
    rows = tagged[0]
    for t in tagged[1:]:
        rows = rows.unionByName(t)
    hour = F.window(F.col(UPDATE_COLUMN), "1 hour")
    return (
        rows.where(F.col(UPDATE_COLUMN).isNotNull())
        .groupBy("table_name", hour.alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("store_sales").cast("decimal(20,4)").alias("store_sales"))
        .select(
            "table_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rows",
            "store_sales",
        )
    )


def publish_versions(spark: SparkSession, state: DataFrame, table_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish each micro-batch's result
    as a new version of a table."""
    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_version(spark, batch, table_root, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def best_promotion_of_totals(totals: DataFrame, promotion: DataFrame) -> DataFrame:
    """Per region, the known promotions whose running total is the largest; ties kept."""
    known = totals.join(promotion, "promotion_id", "left_semi")
    return top_with_ties(known, ["region_id"], "total_sales").select("region_id", "promotion_id", "total_sales")
