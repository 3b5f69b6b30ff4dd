"""Data-quality checks on the source tables, run before anything is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_copies(left: DataFrame, right: DataFrame, left_copies: str, right_copies: str) -> DataFrame:
    """The distinct rows of two tables, with how often each table holds them.

    NULLs compare equal and text exactly. Copies are counted in each task before the shuffle.
    """
    keys = left.columns
    tagged = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*keys).agg(
        F.sum("_l").cast("bigint").alias(left_copies), F.sum("_r").cast("bigint").alias(right_copies)
    )


def copies_apart(left: DataFrame, right: DataFrame, left_copies: str, right_copies: str) -> DataFrame:
    """The distinct rows that two tables hold in different numbers, with both numbers."""
    counted = count_copies(left, right, left_copies, right_copies)
    return counted.where(F.col(left_copies) != F.col(right_copies))


def sales_match_counts(facts: dict[str, DataFrame], calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Fact rows per table, promotion (NULL if not promoted) and what day and store say of them.

    ``reason`` is unknown_day, unknown_store, null_day, else kept. Only three key columns
    are read from each fact table; the dimensions are joined with left outer joins, so
    every fact row is counted exactly once. Counts over disjoint rows merge by adding
    (``merge_match_counts``), whatever becomes of the promotions.
    """
    days = calendar.select("time_id", "the_day").withColumn("_known_day", F.lit(True))
    stores = store.select("store_id").distinct().withColumn("_known_store", F.lit(True))
    reason = (
        F.when(F.col("_known_day").isNull(), "unknown_day")
        .when(F.col("_known_store").isNull(), "unknown_store")
        .when(F.col("the_day").isNull(), "null_day")
        .otherwise("kept")
    )
    promoted = F.when(F.col("promotion_id") > 0, F.col("promotion_id"))
    per_table = []
    for name, fact in facts.items():
        counted = (
            fact.select("promotion_id", "time_id", "store_id")
            .join(days, "time_id", "left")
            .join(stores, "store_id", "left")
            .groupBy(promoted.alias("promotion_id"), reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "promotion_id", "reason", "rows")
        )
        per_table.append(counted)
    return reduce(DataFrame.unionByName, per_table)


def merge_match_counts(*counts: DataFrame) -> DataFrame:
    """Add ``sales_match_counts`` of disjoint rows."""
    combined = reduce(DataFrame.unionByName, counts)
    return combined.groupBy("table_name", "promotion_id", "reason").agg(F.sum("rows").alias("rows"))


def audit_of_counts(counts: DataFrame, promotion: DataFrame) -> DataFrame:
    """The audit of dropped sales (see ``unmatched_sales_audit``) as of these promotions."""
    known = promotion.select("promotion_id").distinct().withColumn("_known_promotion", F.lit(True))
    reason = (
        F.when(F.col("promotion_id").isNull(), "not_promoted")
        .when(F.col("_known_promotion").isNull(), "unknown_promotion")
        .otherwise(F.col("reason"))
    )
    judged = counts.join(known, "promotion_id", "left").select("table_name", reason.alias("reason"), "rows")
    return judged.groupBy("table_name", "reason").agg(F.sum("rows").alias("rows"))


def unmatched_sales_audit(facts: dict[str, DataFrame], promotion: DataFrame, calendar: DataFrame,
                          store: DataFrame) -> DataFrame:
    """Per fact table, how many rows the promotion aggregate keeps and why the others drop.

    Each row takes the first reason that applies: not_promoted, unknown_promotion,
    unknown_day, unknown_store, null_day, else kept.
    """
    return audit_of_counts(sales_match_counts(facts, calendar, store), promotion)


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: the table's row count and the column's NULLs.

    Each table is scanned once: a single global aggregate computes every column's
    NULL count, and the one-row result is unpivoted into rows.
    """
    profiles = []
    for name, df in tables.items():
        columns = df.columns
        sums = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
        one_row = df.agg(F.count(F.lit(1)).alias("rows"), *sums)
        pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}" for i, c in enumerate(columns))
        profiles.append(
            one_row.selectExpr(
                f"'{name}' AS table_name", "rows",
                f"stack({len(columns)}, {pairs}) AS (column_name, null_values)",
            ).select("table_name", "column_name", "rows", F.col("null_values").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, profiles)


def duplicate_sales_rows(facts: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows occurring two or more times in their table, with the number of copies.

    NULL equals NULL and text compares exactly; store_sales is shown as text (a
    decimal amount is rendered with its four decimals).

    One scan and one shuffle per table; copies of a row collapse in each task first.
    """
    per_table = []
    for name, fact in facts.items():
        cols = [F.col(c).cast("string").alias(c) if c == "store_sales" else F.col(c) for c in columns]
        per_table.append(
            fact.select(*cols)
            .groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), *columns, "copies")
        )
    return reduce(DataFrame.unionByName, per_table)


def late_arriving_sales(facts: dict[str, DataFrame], calendar: DataFrame, days: int = 30) -> DataFrame:
    """Per table, year and month: dated rows, and rows written more than ``days`` days
    after midnight of their sale day. Rows without a calendar day or update time are left out."""
    cal = calendar.select("time_id", "the_date", "the_year", "the_month")
    per_table = []
    for name, fact in facts.items():
        deadline = F.col("the_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
        per_table.append(
            fact.select("time_id", "last_update_date")
            .where(F.col("last_update_date").isNotNull())
            .join(cal, "time_id", "inner")
            .groupBy("the_year", "the_month")
            .agg(
                F.count(F.lit(1)).alias("all_rows"),
                F.count_if(F.col("last_update_date") > deadline).alias("late_rows"),
            )
            .select(F.lit(name).alias("table_name"), "the_year", "the_month", "all_rows", "late_rows")
        )
    return reduce(DataFrame.unionByName, per_table)


def store_sales_gaps(store: DataFrame, calendar: DataFrame, *facts: DataFrame) -> DataFrame:
    """Each store's longest runs of successive calendar dates without any sale.

    Returns (store_id, gap_start, gap_end, days). A store that never sold has one gap over the
    whole calendar, one that sold every day has none. Only the distinct selling days of each
    store are compared, at most one for each calendar date.
    """
    # The calendar has a fixed size, so one task may number its dates.
    dates = calendar.select("the_date").where(F.col("the_date").isNotNull()).distinct()
    dates = dates.withColumn("number", F.row_number().over(Window.orderBy("the_date")))
    days = calendar.select("time_id", "the_date").join(dates, "the_date").select("time_id", "number")
    sold = reduce(DataFrame.unionByName, [f.select("store_id", "time_id").distinct() for f in facts])
    stores = store.select("store_id").distinct()
    selling = sold.join(days, "time_id").join(stores, "store_id", "left_semi").select("store_id", "number").distinct()
    # Every store also "sells" just before the calendar starts and just after it ends.
    borders = dates.agg(F.array(F.lit(0), F.coalesce(F.max("number"), F.lit(0)) + 1)).scalar()
    selling = selling.unionByName(stores.select("store_id", F.explode(borders).alias("number")))
    following = F.lead("number").over(Window.partitionBy("store_id").orderBy("number"))
    gaps = selling.withColumn("next", following).where("next > number + 1")
    first, last = (dates.select(F.col("number").alias(n), F.col("the_date").alias(d)) for n, d in
                   (("first", "gap_start"), ("last", "gap_end")))
    return (
        gaps.select("store_id", (F.col("number") + 1).alias("first"), (F.col("next") - 1).alias("last"))
        .join(first, "first").join(last, "last")
        .select("store_id", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).cast("bigint").alias("days"))
    )


def sales_outside_promotion_run(cleansed_with_run: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per promotion: promoted sales on calendar days, how many fall outside the current
    version's planned run (before its start day or after its end day), and how many
    have no planned run to compare with (NULL start or end).

    ``cleansed_with_run`` is the cleansed zone carrying the current version's
    ``start_date`` and ``end_date``.
    """
    dated = cleansed_with_run.join(calendar.select("time_id", "the_date"), "time_id")
    start, end = F.to_date("start_date"), F.to_date("end_date")
    unknown = F.col("start_date").isNull() | F.col("end_date").isNull()
    outside = ~unknown & ((F.col("the_date") < start) | (F.col("the_date") > end))
    return dated.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(outside).alias("outside_rows"),
        F.count_if(unknown).alias("no_run_rows"),
    )
