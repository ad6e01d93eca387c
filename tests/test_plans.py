"""Plan shapes: no Python in the hot path, one shuffle to net usage, pushdown."""

import datetime as dt
import re

import pytest
from conftest import data_dir
from importpulse.operators import reports as P
from importpulse.plans import extraction as X
from importpulse.plans import trends as T
from importpulse.plans import usage as U
from importpulse.sources import warehouse as W
from importpulse.sources.tables import NET_USAGE


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    """Spark cuts long filters in the text of a plan."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_net_usage_has_one_shuffle_and_no_python(spark):
    text = plan(U.run_daily_import_usage(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "InPandas"):
        assert node not in text


def test_extraction_parses_each_line_once(spark):
    text = plan(X.run_extract_import_changes(spark, data_dir("sf0.01")))
    assert text.count("parseJson") == 1
    assert "Exchange" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(U.run_daily_import_usage(spark, data_dir("sf0.01")))
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "line_no" not in read_schema and "line_id" not in read_schema


def test_serving_filters_reach_partitions(spark, scratch):
    d1 = dt.date(2024, 3, 1)
    W.write_daily_partition(spark.createDataFrame([(d1, "Python", "a", 1)], NET_USAGE), scratch)
    stored = W.read_stored(spark, scratch, "commits")
    text = plan(P.filter_usage(stored, "Python", ["a"], "2024-03-01", "2024-03-02"))
    partition_filters = re.search(r"PartitionFilters: \[([^\]]*)\]", text).group(1)
    pushed = re.search(r"PushedFilters: \[([^\]]*)", text).group(1)
    assert "commit_date" in partition_filters and ">= 2024-03-01" in partition_filters
    assert "EqualTo(language_name,Python)" in pushed


@pytest.mark.parametrize(
    "job",
    [U.run_top_imports, U.run_list_imports, U.run_new_imports, U.run_dashboard_day_view, T.run_week_over_week_gainers, T.run_import_usage_trend_slope],
)
def test_range_reports_read_only_their_dump_files(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(file_name,commits_", text)


def test_rank_changes_mine_the_dump_once(spark):
    assert "dump_lines" not in plan(U.run_daily_rank_changes(spark, data_dir("sf0.01")))


def test_late_usage_is_found_by_commit_day(spark, scratch):
    day = dt.date(2024, 3, 1)
    late = spark.createDataFrame([(day, day, "Python", "a", 1, "b1")], W.RECEIVED_TABLE)
    W.write_partitions(late, scratch, "received_commits")
    text = plan(W.read_days(spark, scratch, "received_commits", [day]))
    assert "commit_date" in re.search(r"PartitionFilters: \[([^\]]*)\]", text).group(1)
