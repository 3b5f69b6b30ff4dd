"""High-water marks saved as text, one folder per table.

Each table's mark lives in ``<root>/table_name=<table>/`` as a one-line
comma-separated file holding ``yyyy-MM-dd HH:mm:ss.ffffff``; saving a new mark
replaces only that table's folder (dynamic partition overwrite). The text
``\\N`` means the table has no mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.marks import format_mark, parse_mark

# Text written for a table without a mark.
_NO_MARK = "\\N"


def latest_marks(tables: dict[str, DataFrame], column: str = "last_update_date") -> DataFrame:
    """Each table's newest non-NULL update time (NULL when it has no dated rows).

    One small aggregate per table; the column comparison is all that is read.
    """
    parts = [
        df.agg(F.max(column).alias("mark")).select(F.lit(name).alias("table_name"), "mark")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_marks(marks: DataFrame, root: str) -> None:
    """Save (table_name, mark) rows as text with microseconds, replacing each table's old mark."""
    (
        marks.select("table_name", format_mark("mark").alias("mark"))
        .repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "false")
        .option("nullValue", _NO_MARK)
        .partitionBy("table_name")
        .csv(root)
    )


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    """Read saved marks back as (table_name, mark TIMESTAMP_NTZ)."""
    raw = (
        spark.read.schema("mark STRING, table_name STRING")
        .option("header", "false")
        .option("nullValue", _NO_MARK)
        .csv(root)
    )
    return raw.select("table_name", parse_mark("mark").alias("mark"))


def parse_saved_marks(load_marks: DataFrame) -> DataFrame:
    """Parse a saved-marks table of (table_name, mark text): whole seconds or a fraction
    of up to six digits; NULL text is no mark and any other text is an error."""
    return load_marks.select("table_name", parse_mark("mark").alias("mark"))


def saved_marks_as_text(load_marks: DataFrame) -> dict[str, str | None]:
    """Saved marks as canonical text keyed by table name, for use as filter literals.

    The marks table holds one row per source table, so it is safe to bring to
    the driver.
    """
    rows = parse_saved_marks(load_marks).select("table_name", format_mark("mark").alias("mark")).collect()
    return {r["table_name"]: r["mark"] for r in rows}
