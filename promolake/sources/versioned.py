"""A table kept as numbered versions: each write goes to a new folder and then a
small record names it, so readers always see a whole version.

Layout: ``<root>/version=<n>/`` data (Parquet) and ``<root>/_versions/<n>/``
records. Rewriting version ``n`` (a retried batch) replaces the same folder, so
a retry is idempotent. Versions that newer ones have replaced can be expired: their files
give way to empty ones, and their records say that nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolake.sources.records import read_records


_RECORD_DDL = "version BIGINT, expired BOOLEAN, made_from STRING"


def _read(spark: SparkSession, root: str) -> dict[int, str | None]:
    """What each version was made from, for those still stored."""
    rows = read_records(spark, f"{root}/_versions", _RECORD_DDL)
    return {r["version"]: r["made_from"] for r in rows if not r["expired"]}


def _records(spark: SparkSession, root: str) -> list[int]:
    return sorted(_read(spark, root))


def _record(spark: SparkSession, root: str, version: int, expired: bool, made_from: str | None = None) -> None:
    spark.createDataFrame([(version, expired, made_from)], _RECORD_DDL).coalesce(1).write.mode("overwrite").json(
        f"{root}/_versions/{version:012d}"
    )


def version_made_from(spark: SparkSession, root: str, made_from: str) -> int | None:
    """The newest version, if it was written with this ``made_from``."""
    found = _read(spark, root)
    newest = max(found, default=None)
    return newest if newest is not None and found[newest] == made_from else None


def write_version(spark: SparkSession, df: DataFrame, root: str, version: int, made_from: str | None = None) -> None:
    """Write ``df`` as version ``version`` and then record it, with what it was made from."""
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    _record(spark, root, version, expired=False, made_from=made_from)


def expire_versions(spark: SparkSession, root: str, before: int) -> list[int]:
    """Free the storage of all versions below ``before``; returns their numbers.

    Files go first: a run that stops in between finds the record again and repeats itself.
    """
    old = [version for version in _records(spark, root) if version < before]
    for version in old:
        path = f"{root}/version={version}"
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
        _record(spark, root, version, expired=True)
    return old


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest recorded version number (below ``before`` when given)."""
    if before is not None and before <= 0:
        return None
    found = [v for v in _records(spark, root) if before is None or v < before]
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str, schema: str | None = None,
                before: int | None = None) -> DataFrame | None:
    """The newest recorded version (below ``before`` when given), or None when there is none."""
    version = latest_version(spark, root, before)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root}/version={version}")
