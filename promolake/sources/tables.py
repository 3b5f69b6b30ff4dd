"""Source tables: the operational tables the loads copy from.

A source is anything with a ``table(name) -> DataFrame`` method. Two are provided:
``FileSources`` for tables exported as Parquet files under one folder, and
``JdbcSources`` for a live database read in parallel ranges of an integer column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class FileSources:
    """Source tables stored as Parquet under one folder, by default as
    ``<folder>/<name>.parquet`` (a file or a folder of files); ``layout`` changes
    the name pattern and ``schemas`` declares a table's schema instead of
    trusting its files."""

    spark: SparkSession
    folder: str
    schemas: dict[str, str] = field(default_factory=dict)
    layout: str = "{name}.parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{self.layout.format(name=name)}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(self.path(name))


@dataclass
class RangePartitioning:
    """Split a JDBC read into ``num_partitions`` ranges of a column.

    The column is an integer (bounds as numbers) or a date or timestamp (bounds
    as text such as ``1998-06-30 00:00:00``), for example ``last_update_date``
    to spread a large delta. Rows outside [lower, upper] and NULLs still load:
    Spark's first and last ranges are open-ended and the first one also takes
    NULLs.
    """

    column: str
    lower: int | str
    upper: int | str
    num_partitions: int


@dataclass
class JdbcSources:
    """Source tables in a database reached through Spark's JDBC data source.

    Connection options (url, driver, user, password, ...) are supplied by the
    caller; nothing is hard-coded. ``partitioning`` maps a table name to the
    ranges it is read in; other tables are read in one partition.
    """

    spark: SparkSession
    url: str
    options: dict[str, str] = field(default_factory=dict)
    partitioning: dict[str, RangePartitioning] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", name)
            .option("fetchsize", str(self.fetch_size))
            .options(**self.options)
        )
        if name in self.schemas:
            reader = reader.option("customSchema", self.schemas[name])
        ranges = self.partitioning.get(name)
        if ranges is not None:
            reader = (
                reader.option("partitionColumn", ranges.column)
                .option("lowerBound", str(ranges.lower))
                .option("upperBound", str(ranges.upper))
                .option("numPartitions", str(ranges.num_partitions))
            )
        return reader.load()


def read_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Parquet table with a declared schema instead of trusting the files' own.

    Columns are matched by name and must have the declared types; Spark splits the
    files into tasks by ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.schema(ddl).parquet(path)
