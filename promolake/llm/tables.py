"""Reading corpus tables and saving intermediate results for all executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.settings import new_run_folder

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table: page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to the cluster's shared folder and read from there.

    Steps that read a result more than once must see the same rows each time, and
    a lost executor must not force the work before it to be done again.
    """
    path = new_run_folder(df.sparkSession, f"llm/{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (runs of anything but blanks) as an array; empty for null."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.split(bare, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def utf8_bytes(text: Column) -> Column:
    """Length of a text in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
