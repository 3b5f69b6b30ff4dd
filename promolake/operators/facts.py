"""Yearly fact tables: combining them, reading text amounts, and filtering promoted sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from promolake.functions.amounts import amount_from_text, is_valid_amount
from promolake.schema import FACT_SCHEMA


def normalize_facts(facts: DataFrame) -> DataFrame:
    """Select the fact columns by name in canonical order and types.

    ``store_sales`` stored as text is trimmed and read as an exact decimal (NULL
    unless a plain number that fits); stored as a number it is cast.
    """
    types = dict(facts.dtypes)
    cols = []
    for name, dtype in FACT_SCHEMA:
        if name == "store_sales" and isinstance(facts.schema[name].dataType, StringType):
            cols.append(amount_from_text(name).alias(name))
        elif types.get(name) == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return facts.select(*cols)


def union_fact_years(*facts: DataFrame) -> DataFrame:
    """All rows of the yearly fact tables, matched by column name, repeats kept.

    The year of a sale is never taken from its table; it comes from the calendar.
    """
    if not facts:
        raise ValueError("union_fact_years needs at least one fact table")
    return reduce(DataFrame.unionByName, (normalize_facts(f) for f in facts))


def filter_promoted(sales: DataFrame) -> DataFrame:
    """Sales made under a promotion: promotion_id above 0 (0, negatives and NULL dropped).

    The comparison is on the bare column, so it reaches the Parquet or JDBC scan.
    """
    return sales.where(F.col("promotion_id") > 0)


def sales_amount_texts(sales_1998: DataFrame) -> DataFrame:
    """One row per distinct store_sales text with its exact value (NULL if unreadable)
    and the number of rows carrying it."""
    return (
        sales_1998.groupBy(F.col("store_sales").alias("store_sales_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("store_sales_text", amount_from_text("store_sales_text").alias("amount"), "rows")
    )


def malformed_amount(text_column: str = "store_sales"):
    """Condition for rows whose amount text is present but not a readable number."""
    return F.col(text_column).isNotNull() & ~is_valid_amount(text_column)


def split_malformed_sales(sales: DataFrame, text_column: str = "store_sales") -> tuple[DataFrame, DataFrame]:
    """Split sales with a text amount into (quarantined rows as stored, readable rows
    with the amount parsed). NULL amounts are not quarantined."""
    bad = malformed_amount(text_column)
    quarantined = sales.where(bad)
    kept = sales.where(~bad).withColumn(text_column, amount_from_text(text_column))
    return quarantined, kept
