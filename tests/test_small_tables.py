"""Rollups, merges, rankings and serving on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from importpulse.operators import merge as M
from importpulse.operators import reports as P
from importpulse.operators import rollups as R
from importpulse.sources.tables import NET_USAGE

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def usage(spark, rows):
    return spark.createDataFrame([(d, "Python", i, int(n)) for d, i, n in rows], NET_USAGE)


def as_dict(df, key="import_name", value="usage_count"):
    return {r[key]: r[value] for r in df.collect()}


def test_net_sums_keep_zero_and_negative(spark):
    records = spark.createDataFrame(
        [(D1, "Python", i, n) for i, n in [("a", 1), ("a", 1), ("a", -1), ("b", 1), ("b", -1), ("c", -1)]],
        "commit_date date, language_name string, import_name string, usage_count int",
    )
    assert as_dict(R.daily_import_usage(records)) == {"a": 1, "b": 0, "c": -1}


def test_new_imports_is_an_anti_join(spark):
    day = usage(spark, [(D1, "a", 1), (D1, "b", 1)])
    catalog = spark.createDataFrame([("Python", "a"), ("Python", "z"), ("Python", "a")], "language_name string, import_name string")
    assert [r.import_name for r in R.new_imports(day, catalog).collect()] == ["b"]


def test_additive_and_replacing_upserts(spark):
    stored = usage(spark, [(D1, "a", 5), (D1, "z", 1)])
    arriving = usage(spark, [(D1, "a", -2), (D1, "b", 3)])
    assert as_dict(M.merge_received_usage(stored, arriving)) == {"a": 3, "b": 3, "z": 1}
    assert as_dict(M.upsert_by_key(stored, arriving)) == {"a": -2, "b": 3, "z": 1}


def test_merge_sums_repeated_keys(spark):
    stored = usage(spark, [(D1, "a", 5)])
    arriving = usage(spark, [(D1, "a", 1), (D1, "a", 1), (D1, "", 4)])
    assert as_dict(M.merge_received_usage(stored, arriving)) == {"a": 7, "": 4}


def test_top_n_breaks_ties_by_name(spark):
    day = usage(spark, [(D1, "a", 3), (D1, "b", 3), (D1, "c", 5)])
    top = R.daily_import_summary(day, n=2)
    assert [r.import_name for r in top.orderBy(F.desc("usage_count"), "import_name").collect()] == ["c", "a"]


def test_top_5000_keeps_exactly_5000_per_group(spark):
    big = spark.range(12000).select(
        F.lit(D1).alias("commit_date"),
        F.when(F.col("id") % 2 == 0, "Python").otherwise("Java").alias("language_name"),
        F.format_string("i%05d", "id").alias("import_name"),
        (F.col("id") % 97).cast("bigint").alias("usage_count"),
    )
    counts = {r.language_name: r["count"] for r in R.daily_import_summary(big, 5000).groupBy("language_name").count().collect()}
    assert counts == {"Python": 5000, "Java": 5000}
    plan = R.daily_import_summary(big, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_trend_fills_gaps_and_omits_empty_days(spark):
    rows = usage(spark, [(D1, "a", 2), (D2, "z", 9), (D3, "b", -1)])
    got = P.import_trend(rows, "Python", ["a", "b"], D1, D3)
    assert sorted((r.commit_date, r.import_name, r.usage_count) for r in got.collect()) == [
        (D1, "a", 2), (D1, "b", 0), (D3, "a", 0), (D3, "b", -1),
    ]


def test_trend_keeps_names_differing_in_case_and_dots(spark):
    rows = usage(spark, [(D1, "a.b", 1), (D1, "X", 2), (D1, "x", 3)])
    wide = P.import_trend_wide(rows, "Python", ["a.b", "X", "x"], D1, D1).collect()
    assert [tuple(r) for r in wide] == [(D1, 1, 2, 3)]


def test_empty_import_list_is_rejected(spark):
    rows = usage(spark, [(D1, "a", 1)])
    with pytest.raises(ValueError):
        P.filter_usage(rows, "Python", [], D1, D1)


def test_repeated_names_change_nothing(spark):
    rows = usage(spark, [(D1, "a", 1), (D1, "b", 2)])
    once = P.filter_usage(rows, "Python", ["a"], D1, D1).collect()
    twice = P.filter_usage(rows, "Python", ["a", "a"], D1, D1).collect()
    assert once == twice


def test_language_share_of_positive_totals(spark):
    totals = spark.createDataFrame(
        [(D1, "A", 3), (D1, "B", 1), (D1, "C", -2), (D1, "D", 0)],
        "commit_date date, language_name string, total_daily_usage bigint",
    )
    shares = {r.language_name: r.share for r in R.language_share(totals).collect()}
    assert shares == {"A": 0.75, "B": 0.25, "C": None, "D": None}


def test_repartitioning_changes_nothing(spark):
    rows = usage(spark, [(D1, f"i{k % 7}", k % 5 - 2) for k in range(200)])
    a = sorted(R.daily_import_usage(rows.withColumn("usage_count", F.col("usage_count").cast("int"))).collect())
    b = sorted(R.daily_import_usage(rows.repartition(13).withColumn("usage_count", F.col("usage_count").cast("int"))).collect())
    assert a == b
