"""Small records kept beside the data: commits, versions, flags."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def rows_if_present(read: Callable[[], DataFrame]) -> list[Row]:
    """The rows of a read, or none if its path does not exist; any other error is raised."""
    try:
        return read().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_records(spark: SparkSession, folder: str, ddl: str) -> list[Row]:
    """All JSON records below a folder. A record that cannot be read fails the call."""
    reader = spark.read.schema(ddl).option("recursiveFileLookup", "true").option("mode", "FAILFAST")
    return rows_if_present(lambda: reader.json(folder))
