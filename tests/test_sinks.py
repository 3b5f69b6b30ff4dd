"""Zone writers and readers: replace, append, refuse, bound the files, round-trip types."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from promolake import jobs
from promolake.functions.amounts import amount_from_text, is_valid_amount
from promolake.sources import files
from promolake.sources.records import read_records
from promolake.sources.tables import FileSources
from tests.compare import normalized
from tests.conftest import data_dir


def test_raw_snapshot_replaces_and_refuses_in_fail_mode(spark, scratch_dir):
    promotion = FileSources(spark, data_dir("odd")).table("promotion")
    path = f"{scratch_dir}/promotion"
    files.write_raw(promotion, path)
    files.write_raw(promotion, path)
    with pytest.raises(AnalysisException):
        files.write_raw(promotion, path, mode="errorifexists")
    back = files.read_raw(spark, path)
    assert back.schema == promotion.schema
    assert normalized(back.collect()) == normalized(promotion.collect())


def test_append_keeps_earlier_files_and_repeats(spark, scratch_dir):
    facts = FileSources(spark, data_dir("odd")).table("sales_fact_1997")
    path = f"{scratch_dir}/sales"
    files.write_raw(facts, path)
    before = set(glob.glob(f"{path}/*.avro"))
    files.append_raw_delta(facts, path)
    assert before < set(glob.glob(f"{path}/*.avro"))
    assert files.read_raw(spark, path).count() == 2 * facts.count()


@pytest.mark.parametrize("limit", [1, 2, 5])
def test_file_limit_bounds_data_files(spark, scratch_dir, limit):
    cleansed = jobs.cleansed_sales(FileSources(spark, data_dir("sf0.01")))
    path = f"{scratch_dir}/out"
    files.write_cleansed(files.limit_files(cleansed, limit), path)
    assert 1 <= len(glob.glob(f"{path}/*.parquet")) <= limit
    assert normalized(spark.read.parquet(path).collect()) == normalized(cleansed.collect())


def test_limited_files_are_copied_from_sorted_columns(spark):
    mixed = spark.range(0, 100_000, 1, 4).selectExpr("pmod(hash(id), 10) as a")
    limited = files.limit_files(mixed, 2, "a")
    read = [path.removeprefix("file:").replace("///", "/") for path in limited.inputFiles()]
    assert read and sum(os.path.getsize(path) for path in read) < 10_000
    assert normalized(limited.groupBy("a").count().collect()) == normalized(mixed.groupBy("a").count().collect())


@pytest.mark.parametrize("ending", ["\n", "\r", "\u0085", "\u2028"])
def test_an_amount_with_a_line_break_is_no_amount(spark, ending):
    row = spark.createDataFrame([(f"12.5{ending}",)], "t string").select(is_valid_amount("t"), amount_from_text("t")).first()
    assert tuple(row) == (False, None)


def test_unreadable_records_are_not_taken_for_missing_ones(spark, scratch_dir):
    assert read_records(spark, f"{scratch_dir}/none", "version BIGINT") == []
    with open(f"{scratch_dir}/one.json", "w") as f:
        f.write("{broken")  # made-up damaged record
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_records(spark, scratch_dir, "version BIGINT")


def test_a_task_with_enough_open_files_does_not_sort_its_rows(spark):
    spark.sql("CREATE TABLE sales_in_parts (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)")

    def plan() -> str:
        return spark.sql("EXPLAIN INSERT INTO sales_in_parts SELECT id, id % 3 FROM range(9)").first()[0]

    try:
        assert "Sort" in plan()
        with pytest.raises(ZeroDivisionError), files.open_files(spark, 3):
            assert "Sort" not in plan()
            1 / 0
        assert "Sort" in plan()
    finally:
        spark.sql("DROP TABLE sales_in_parts")
