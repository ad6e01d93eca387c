"""Repositories, replayed lines, rule coverage and dashboard charts on small made-up rows."""

import datetime as dt
import re

from helpers import canonical_rows, dump, wrap
from importpulse.operators import adoption as A
from importpulse.operators import quality as Q
from importpulse.operators import requests as Rq
from importpulse.plans import loads as L
from importpulse.sources import warehouse as W
from importpulse.sources.tables import TREND_REQUESTS


def commit(url, patch, name="a.py"):
    return wrap({"url": url, "files": [{"filename": name, "patch": patch}]})


def test_inventory_counts_replayed_lines_once(spark):
    first, twice = commit("https://x/repos/a/b/commits/1", "+import os\n+import re"), commit("https://x/repos/a/b/commits/2", "-import os")
    others = [commit("https://x/repos//commits/3", "+import os"), commit(None, "+import os"), "{cut off", "", commit("/repos/c/d/commits/4", "+import os")]
    lines = A.line_imports(dump(spark, [first, twice, twice, *others]))
    day = dt.date(2024, 3, 12)
    got = {tuple(r) for r in A.repository_import_inventory(lines).collect()}
    assert got == {("a/b", "Python", "re", 1, day, day), ("c/d", "Python", "os", 1, day, day)}
    breadth = {tuple(r) for r in A.import_adoption_breadth(lines).collect()}
    assert breadth == {("Python", "os", 2, 1), ("Python", "re", 1, 0)}
    assert A.import_adoption_breadth(lines.limit(0)).count() == 0


def test_repair_changes_only_replayed_days(spark, scratch):
    twice = wrap({"files": [{"filename": "a.py", "patch": "+import os"}]})
    lines = dump(spark, [twice, twice, twice.replace("os", "re")]).unionByName(dump(spark, [twice], "2024-03-13"))
    L.load_usage(spark, lines, scratch)
    L.daily_rollups(spark, scratch, ["2024-03-12", "2024-03-13"])
    tables = ("commits", "daily_import_summary", "daily_language_totals")
    other = [canonical_rows(W.read_days(spark, scratch, t, ["2024-03-13"]).toPandas()) for t in tables]
    assert [tuple(r)[1:] for r in L.repair_replayed_days(spark, lines, scratch).collect()] == [("Python", "os", 2, 1)]
    assert [canonical_rows(W.read_days(spark, scratch, t, ["2024-03-13"]).toPandas()) for t in tables] == other
    (total,) = W.read_days(spark, scratch, "daily_language_totals", ["2024-03-12"]).collect()
    assert total.total_daily_usage == 2
    files = sorted(W.read_stored(spark, scratch, "commits").inputFiles())
    assert L.repair_replayed_days(spark, lines, scratch).count() == 0
    assert sorted(W.read_stored(spark, scratch, "commits").inputFiles()) == files


def test_mended_file_leaves_quarantine(spark, scratch):
    bad, good = dump(spark, ["{cut off"]), dump(spark, [wrap({"files": []})])
    other = dump(spark, ["{cut off too"], "2024-03-13")
    for lines in (bad.unionByName(other), good):
        L.store_quarantine(Q.quarantine_bad_lines(lines), scratch, lines)
    assert [r.file_name for r in W.read_stored(spark, scratch, "quarantine").collect()] == ["commits_2024-03-13.json"]


def test_charts_come_from_the_summary(spark):
    day, asked = dt.date(2024, 3, 12), dt.datetime(2024, 3, 13, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, asked, "Python", [], None, None), (2, asked, "Python", ["a"], day, day), (3, asked, "python", ["a"], None, None), (4, asked, "Python", ["a"], None, dt.date(2024, 1, 1))], TREND_REQUESTS
    )
    summary = spark.createDataFrame([(day, "Python", name, n) for name, n in [("b", 2), ("a", 2), ("c", 9)]], W.TABLES["daily_import_summary"][1])
    totals = spark.createDataFrame([("Python", day, 13), ("Rust", day, -1)], W.TABLES["daily_language_totals"][1])
    got = {tuple(r) for r in Rq.serve_dashboard_panels(requests, summary, totals, k=2).collect()}
    top = {(i, "top_imports", name, day, n) for i in (1, 2) for name, n in [("c", 9), ("a", 2)]}
    assert got == top | {(i, "language_totals", name, day, n) for i in (1, 2, 3) for name, n in [("Python", 13), ("Rust", -1)]}
    assert Rq.requested_import_lists(requests, summary).count() == 3
