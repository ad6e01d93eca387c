"""Warehouse loads: reruns, backfills, empty days, late batches and streams."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import canonical_rows, dump, wrap
from conftest import data_dir
from importpulse.operators import quality as Q
from importpulse.plans import loads as L
from importpulse.sources import warehouse as W
from importpulse.sources.tables import NET_USAGE, read_table
from importpulse.streaming import ingest as S

TABLES = ["commits", "imports", "daily_import_summary", "daily_language_totals"]


def snapshot(spark, warehouse):
    return {t: canonical_rows(W.read_stored(spark, warehouse, t).toPandas()) for t in TABLES}


def small_dump(spark):
    """Made-up dump lines over three days, one of them repeated."""
    rows = []
    days = {
        "2024-03-01": ["+import os\n+import sys", "-import os"],
        "2024-03-02": ["+import numpy", "+from pandas import DataFrame"],
        "2024-03-03": ["+import os"],
    }
    for day, patches in days.items():
        for patch in patches:
            rows.append((day, wrap({"files": [{"filename": "a.py", "patch": patch}]})))
    rows.append(("2024-03-03", "{cut off"))
    frames = [dump(spark, [v], day).withColumn("line_id", F.lit(i)) for i, (day, v) in enumerate(rows)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_refresh_day_twice_equals_once(spark, scratch):
    lines = small_dump(spark)
    L.refresh_day(spark, lines, scratch, "2024-03-01")
    first = snapshot(spark, scratch)
    result = L.refresh_day(spark, lines, scratch, "2024-03-01")
    assert snapshot(spark, scratch) == first
    assert {(r.import_name, r.usage_count) for r in result.usage.collect()} == {("os", 0), ("sys", 1)}
    assert result.metrics == {"lines": 2, "dropped_lines": 0}


@pytest.mark.parametrize("bad", [(), ("2024-03-01", "2024-03-02"), ("2024-3-1",), ("2024-02-30",), (None,)])
def test_refresh_day_needs_one_valid_date(spark, scratch, bad):
    with pytest.raises(ValueError):
        L.refresh_day(spark, small_dump(spark), scratch, *bad)


def test_backfill_equals_refreshing_each_day(spark, scratch):
    lines = small_dump(spark)
    one = os.path.join(scratch, "one")
    each = os.path.join(scratch, "each")
    result = L.backfill_days(spark, lines, one, "2024-03-01", "2024-03-04")
    for day in ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]:
        L.refresh_day(spark, lines, each, day)
    assert snapshot(spark, one) == snapshot(spark, each)
    assert result.metrics == {"lines": 6, "dropped_lines": 1}
    L.backfill_days(spark, lines, one, "2024-03-01", "2024-03-04")
    assert snapshot(spark, one) == snapshot(spark, each)


def test_empty_day_clears_old_rows(spark, scratch):
    lines = small_dump(spark)
    L.refresh_day(spark, lines, scratch, "2024-03-02")
    assert W.read_days(spark, scratch, "commits", ["2024-03-02"]).count() == 2
    L.refresh_day(spark, lines.where(F.col("file_name") != "commits_2024-03-02.json"), scratch, "2024-03-02")
    for table in ("commits", "daily_import_summary", "daily_language_totals"):
        assert W.read_days(spark, scratch, table, ["2024-03-02"]).count() == 0


def test_replacing_one_day_leaves_others(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = spark.createDataFrame([(d1, "Python", "a", 1), (d2, "Python", "b", 2)], NET_USAGE)
    W.write_daily_partition(rows, scratch)
    W.write_daily_partition(spark.createDataFrame([(d2, "Python", "c", 5)], NET_USAGE), scratch, [d2])
    assert sorted((r.commit_date, r.import_name) for r in W.read_stored(spark, scratch, "commits").collect()) == [
        (d1, "a"), (d2, "c"),
    ]
    W.write_daily_partition(spark.createDataFrame([], NET_USAGE), scratch, [d2])
    assert [r.import_name for r in W.read_stored(spark, scratch, "commits").collect()] == ["a"]


def test_catalog_extension_appends_once(spark, scratch):
    lines = small_dump(spark)
    catalog = spark.createDataFrame([("Python", "os"), ("Python", "os")], "language_name string, import_name string")
    L.seed_warehouse(scratch, catalog=catalog)
    L.backfill_days(spark, lines, scratch, "2024-03-01", "2024-03-03")
    stored = W.read_stored(spark, scratch, "imports")
    added = {(r.import_name, r.batch) for r in stored.where("batch != 'seed'").collect()}
    assert added == {("sys", "2024-03-01"), ("numpy", "2024-03-02"), ("pandas", "2024-03-02")}
    before = stored.count()
    L.refresh_day(spark, lines, scratch, "2024-03-02")
    assert W.read_stored(spark, scratch, "imports").count() == before


def late(spark, *rows):
    """Made-up late usage of Python imports: (arrival day, commit day, import, count), days of March 2024."""
    return spark.createDataFrame(
        [(dt.date(2024, 3, r), dt.date(2024, 3, c), "Python", name, n) for r, c, name, n in rows],
        "received_date date, commit_date date, language_name string, import_name string, usage_count int",
    )


def served(spark, warehouse):
    return {(r.commit_date.day, r.import_name): r.usage_count for r in W.read_stored(spark, warehouse, "commits").collect()}


def test_late_batches_count_once_each(spark, scratch):
    L.seed_warehouse(scratch, spark.createDataFrame([(dt.date(2024, 3, 1), "Python", "a", 5)], NET_USAGE))
    for _ in range(2):
        L.merge_late_batches(spark, late(spark, (3, 1, "a", 2), (3, 1, "b", 1)), scratch, "day 3: first")
    assert served(spark, scratch) == {(1, "a"): 7, (1, "b"): 1}
    L.merge_late_batches(spark, late(spark, (3, 1, "a", 10)), scratch, "day 3: second")
    assert served(spark, scratch) == {(1, "a"): 17, (1, "b"): 1}
    # The first batch is corrected: its rows arrive on another day and belong to another day.
    L.merge_late_batches(spark, late(spark, (4, 2, "a", 2)), scratch, "day 3: first")
    assert served(spark, scratch) == {(1, "a"): 15, (2, "a"): 2}
    totals = W.read_stored(spark, scratch, "daily_language_totals").collect()
    assert {(t.commit_date.day, t.total_daily_usage) for t in totals} == {(1, 15), (2, 2)}


def test_reloaded_day_keeps_late_usage(spark, scratch):
    lines = small_dump(spark)
    L.refresh_day(spark, lines, scratch, "2024-03-02")
    L.merge_late_batches(spark, late(spark, (3, 2, "numpy", 10)), scratch, "b")
    L.refresh_day(spark, lines.union(lines), scratch, "2024-03-02")
    assert served(spark, scratch) == {(2, "numpy"): 12, (2, "pandas"): 2}


def test_late_files_read_again_count_once(spark, scratch):
    landing, wh = os.path.join(scratch, "landing"), os.path.join(scratch, "wh")
    for n in (1, 10, 100):
        late(spark, (3, 1, "a", n)).coalesce(1).write.parquet(os.path.join(scratch, f"staged-{n}"))
        (name,) = [f for f in os.listdir(os.path.join(scratch, f"staged-{n}")) if f.startswith("part-")]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(scratch, f"staged-{n}", name), os.path.join(landing, f"received_usage-{n}.parquet"))
    for files in (1, 2):
        S.stream_received_merge(S.received_stream(spark, landing, files), wh, os.path.join(scratch, f"ck-{files}"))
        assert served(spark, wh) == {(1, "a"): 111}


def test_days_get_few_files(spark, scratch):
    usage = spark.range(20_000).selectExpr("date_add(date'2024-03-01', cast(id % 20 as int)) commit_date", "'Python' language_name", "cast(id as string) import_name", "id usage_count")
    W.write_daily_partition(usage.repartition(16), scratch)
    files = W.read_stored(spark, scratch, "commits").inputFiles()
    assert len(files) <= 20 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_quarantine_keeps_every_bad_line(spark, scratch):
    lines = small_dump(spark)
    bad = Q.quarantine_bad_lines(lines)
    assert [(r.value, r.reason) for r in bad.collect()] == [("{cut off", "broken_json")]
    L.store_quarantine(bad, scratch, lines)
    counts = L.quarantined_per_file(spark, scratch).collect()
    assert [(r.file_name, r.reason, r.lines) for r in counts] == [("commits_2024-03-03.json", "broken_json", 1)]


def write_text_dumps(spark, lines, folder, days):
    """Stage dump days as text files commits_<day>.json, as the load receives them."""
    for day in days:
        part = lines.where(F.col("file_name") == f"commits_{day}.json").select("value")
        tmp = os.path.join(folder, "_staging", day)
        part.coalesce(1).write.mode("overwrite").text(tmp)
        (name,) = [n for n in os.listdir(tmp) if n.startswith("part-")]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"commits_{day}.json"))


def test_stream_restart_equals_backfill(spark, scratch):
    lines = small_dump(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    wh, ck = os.path.join(scratch, "wh"), os.path.join(scratch, "ck")
    write_text_dumps(spark, lines, landing, ["2024-03-03", "2024-03-01"])
    S.ingest_new_dumps(spark, S.dump_text_stream(spark, landing), wh, ck)
    write_text_dumps(spark, lines, landing, ["2024-03-02"])
    S.ingest_new_dumps(spark, S.dump_text_stream(spark, landing), wh, ck)
    S.ingest_new_dumps(spark, S.dump_text_stream(spark, landing), wh, ck)
    expected = os.path.join(scratch, "expected")
    L.backfill_days(spark, lines, expected, "2024-03-01", "2024-03-03")
    got = canonical_rows(W.read_stored(spark, wh, "commits").toPandas())
    assert got == canonical_rows(W.read_stored(spark, expected, "commits").toPandas())


def test_stream_totals_and_alerts_survive_restart(spark, scratch):
    lines = small_dump(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    wh = os.path.join(scratch, "wh")
    catalog = spark.createDataFrame([("Python", "os")], "language_name string, import_name string")
    L.seed_warehouse(wh, catalog=catalog)
    write_text_dumps(spark, lines, landing, ["2024-03-02"])
    S.stream_language_totals(S.dump_text_stream(spark, landing), wh, os.path.join(scratch, "ck1"))
    S.stream_new_import_alerts(S.dump_text_stream(spark, landing), wh, os.path.join(scratch, "ck2"))
    write_text_dumps(spark, lines, landing, ["2024-03-01", "2024-03-03"])
    S.stream_language_totals(S.dump_text_stream(spark, landing), wh, os.path.join(scratch, "ck1"))
    S.stream_new_import_alerts(S.dump_text_stream(spark, landing), wh, os.path.join(scratch, "ck2"))
    totals = {(r.commit_date.isoformat(), r.total_daily_usage) for r in W.read_stored(spark, wh, W.STREAM_TOTALS).collect()}
    assert totals == {("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-03", 1)}
    stored = W.read_stored(spark, wh, W.ALERTS).collect()
    assert sorted(r.import_name for r in stored) == ["numpy", "pandas", "sys"]
    alerts = {(r.import_name, r.first_date.isoformat()) for r in S.import_alerts(spark, wh).collect()}
    assert alerts == {("sys", "2024-03-01"), ("numpy", "2024-03-02"), ("pandas", "2024-03-02")}
    appended = W.read_stored(spark, wh, "imports").where(F.col("batch").startswith("alert-"))
    assert sorted(r.import_name for r in appended.collect()) == ["numpy", "pandas", "sys"]


def test_pair_in_three_files_is_alerted_once_with_its_first_day(spark, scratch):
    landing, wh, ck = (os.path.join(scratch, n) for n in ("landing", "wh", "ck"))
    os.makedirs(landing)
    days = ["2024-03-03", "2024-03-02", "2024-03-01"]
    for run in (days[:2], days[2:]):
        for day in run:
            write_text_dumps(spark, dump(spark, [wrap({"files": [{"filename": "a.py", "patch": "+import os"}]})], day), landing, [day])
        S.stream_new_import_alerts(S.dump_text_stream(spark, landing), wh, ck)
    assert W.read_stored(spark, wh, W.ALERTS).count() == 1
    assert [(r.import_name, r.first_date.day) for r in S.import_alerts(spark, wh).collect()] == [("os", 1)]


def test_registered_refresh_day_on_tables(spark):
    folder = data_dir("sf0.001")
    got = L.run_refresh_day(spark, folder)
    assert got.count() > 0
    assert got.columns == ["commit_date", "language_name", "import_name", "usage_count"]
    assert read_table(spark, folder, "dump_lines").count() > 0


def test_authored_batches_replace_their_earlier_delivery(spark, scratch):
    """A made-up dump is converted again: one commit has moved to another day, one has no real date."""

    def converted(*dates):
        rows = [(i, "commits_2024-03-05.json", i, json.dumps({"commit": {"author": {"date": d}}, "files": [{"filename": "a.py", "patch": "+import os"}]})) for i, d in enumerate(dates)]
        return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")

    def stored():
        return {(r.commit_date.isoformat(), r.usage_count) for r in W.read_stored(spark, scratch, "authored_usage").collect()}

    L.load_authored_batches(spark, converted("2024-03-01T10:00:00Z", "2024-03-02T10:00:00Z", "2024-02-30T10:00:00Z"), scratch)
    assert stored() == {("2024-03-01", 1), ("2024-03-02", 1), ("2024-03-05", 1)}
    L.load_authored_batches(spark, converted("2024-03-02T10:00:00Z", "2024-03-02T11:00:00Z"), scratch)
    assert stored() == {("2024-03-02", 2)}
