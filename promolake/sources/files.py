"""File sinks and readers for the raw (Avro), cleansed (Parquet) and curated (CSV) zones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from promolake.schema import CURATED_COLUMNS, CURATED_DDL
from promolake.settings import new_run_folder

# Spark's built-in Avro file format, addressed by class name so no extra package is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

#: How files of the raw format are compressed. They hold whole rows of all tables.
AVRO_OPTIONS = {"compression": "zstandard"}


def write_raw(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows to a raw-zone folder in the row-oriented raw format.

    ``mode`` is a Spark save mode: ``overwrite`` replaces the folder, ``append``
    adds files beside the existing ones, ``errorifexists`` refuses an existing folder.
    """
    df.write.mode(mode).format(AVRO).options(**AVRO_OPTIONS).save(path)


def append_raw_delta(delta: DataFrame, path: str) -> None:
    """Append a delta to a raw-zone folder; earlier files are untouched, repeats kept."""
    write_raw(delta, path, mode="append")


def read_raw(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read every file of a raw-zone folder (snapshot plus appended deltas) as one table."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_cleansed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the cleansed zone as Parquet; by default replacing the previous zone."""
    df.write.mode(mode).parquet(path)


def write_curated_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the curated aggregate as comma-separated files without a header.

    Columns are positional, so the writer projects the curated column order first;
    reader and writer share ``CURATED_DDL``.
    """
    df.select(*CURATED_COLUMNS).write.mode(mode).option("header", "false").csv(path)


def read_curated_csv(spark: SparkSession, path: str, schema: str = CURATED_DDL,
                     fail_on_malformed: bool = True) -> DataFrame:
    """Read curated files by position with a declared schema.

    With ``fail_on_malformed`` a line that doesn't fit the schema fails the read
    instead of turning into NULLs or being dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST" if fail_on_malformed else "PERMISSIVE")
        .option("enforceSchema", "true")
        .csv(path)
    )


def limit_files(df: DataFrame, max_files: int, *order: str) -> DataFrame:
    """Bound the number of files a write produces without changing the rows.

    One task writes a file and has to read all its rows. So all tasks first store the rows in
    compressed columns, which take a fraction of shuffled rows, and ``max_files`` tasks then
    copy those. Sorted by columns whose values repeat (``order``), they take the least; rows
    are rebalanced for that, so that no task sorts many at once.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    path = new_run_folder(df.sparkSession, "file-parts")
    rows = df.hint("rebalance", order[0]).sortWithinPartitions(*order) if order else df
    rows.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).coalesce(max_files)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep so many files open at once.

    By default a task has one open file, so Spark sorts all its rows by partition first,
    which takes memory in proportion to them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)
