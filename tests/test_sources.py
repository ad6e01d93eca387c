"""Reading raw dump files, quarantine of bad lines, and request checks."""

import datetime as dt
import os
from pathlib import Path

from conftest import data_dir
from importpulse.operators import extract as E
from importpulse.operators import quality as Q
from importpulse.operators import requests as Rq
from importpulse.plans import checks as C
from importpulse.plans import extraction as X
from importpulse.plans import loads as L
from importpulse.session import shared_dir
from importpulse.sources import warehouse as W
from importpulse.sources.tables import TREND_REQUESTS, read_dump_text


def test_text_dump_is_dated_by_file_name(spark, scratch):
    # Made-up dump file: one document, one empty line, one cut-off line.
    with open(os.path.join(scratch, "commits_2024-03-05.json"), "w") as f:
        f.write('{"_id": ObjectId( "ab" ), "files": [{"filename": "a.py", "patch": "+import os"}]}\n')
        f.write("\n")
        f.write('{"files": [\n')
    lines = read_dump_text(spark, scratch)
    rows = sorted((r.file_name, r.commit_date, r.value) for r in lines.collect())
    assert [r[2] for r in rows] == ["", '{"_id": ObjectId( "ab" ), "files": [{"filename": "a.py", "patch": "+import os"}]}', '{"files": [']
    assert {r[1] for r in rows} == {dt.date(2024, 3, 5)}
    records = E.import_records(lines.withColumn("line_id", lines.value.isNull().cast("long")))
    assert [(r.commit_date, r.import_name, r.usage_count) for r in records.collect()] == [
        (dt.date(2024, 3, 5), "os", 1)
    ]


def test_quarantine_is_exactly_the_unparsed_lines(spark):
    folder = data_dir("odd")
    bad = C.run_quarantine_bad_lines(spark, folder)
    parsed = X.run_parse_commits(spark, folder).select("line_id")
    every = X.run_scan_commit_dump(spark, folder).select("line_id")
    assert sorted(r.line_id for r in bad.collect()) == sorted(
        r.line_id for r in every.join(parsed, "line_id", "left_anti").collect()
    )
    assert {r.reason for r in bad.collect()} <= {"empty_line", "unrepaired_wrapper", "broken_json"}


def test_duplicate_lines_are_counted_per_file(spark):
    rows = [(1, "commits_2024-03-01.json", 1, "x"), (2, "commits_2024-03-01.json", 2, "x"),
            (3, "commits_2024-03-01.json", 3, "X"), (4, "commits_2024-03-02.json", 1, "x")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")
    got = {(r.file_name, r.lines, r.distinct_lines, r.repeated_lines) for r in Q.duplicate_line_report(lines).collect()}
    assert got == {("commits_2024-03-01.json", 3, 2, 1), ("commits_2024-03-02.json", 1, 1, 0)}


def test_request_validation_reasons(spark):
    at = dt.datetime(2024, 3, 14, 9, 0, tzinfo=dt.timezone.utc)
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 5)
    # Made-up dashboard requests.
    rows = [
        (1, at, "Python", [], None, None),
        (2, at, "Python", ["os"], d2, d1),
        (3, at, "python", ["os"], None, None),
        (4, at, " Python", ["os"], d1, d2),
        (5, at, "Python", ["os", "os", "OS"], d1, d2),
        (6, at, "Java", [], d2, d1),
    ]
    requests = spark.createDataFrame(rows, TREND_REQUESTS)
    got = {r.request_id: r.reason for r in Rq.validate_trend_requests(requests).collect()}
    assert got == {1: "empty_list", 2: "begin_after_end", 3: "unknown_language", 4: "unknown_language", 6: "empty_list"}
    assert Rq.rejected_request_count(requests).first().rejected_empty == 2


def test_rejected_requests_are_stored_once_per_day(spark, scratch):
    at = dt.datetime(2024, 3, 14, 9, 0, tzinfo=dt.timezone.utc)
    # Made-up dashboard requests.
    requests = spark.createDataFrame([(1, at, "Python", [], None, None), (2, at, "Go", ["fmt"], None, None)], TREND_REQUESTS)
    rejected = Rq.validate_trend_requests(requests)
    L.store_rejected_requests(rejected, scratch, "2024-03-14")
    L.store_rejected_requests(rejected, scratch, "2024-03-14")
    stored = W.read_stored(spark, scratch, W.REJECTED_REQUESTS).collect()
    assert sorted((r.request_id, r.reason) for r in stored) == [(1, "empty_list"), (2, "unknown_language")]


def test_request_begins_a_week_before_its_own_end(spark):
    at = dt.datetime(2024, 3, 14, 12)
    # Made-up dashboard requests: only the begin is missing; a very wide range.
    rows = [(1, at, "Python", ["os"], None, dt.date(2024, 3, 11)), (2, at, "Python", ["os", "re"], dt.date(1, 1, 1), dt.date(9999, 1, 1))]
    requests = spark.createDataFrame(rows, TREND_REQUESTS)
    usage = spark.createDataFrame([(dt.date(2024, 3, d), "Python", "os", 5) for d in (3, 4, 11, 12)], "commit_date date, language_name string, import_name string, usage_count long")
    got = {(r.request_id, r.commit_date.day, r.import_name, r.usage_count) for r in Rq.serve_trend_requests(requests, usage).collect()}
    assert got == {(1, 4, "os", 5), (1, 11, "os", 5)} | {(2, d, i, n) for d in (3, 4, 11, 12) for i, n in (("os", 5), ("re", 0))}


def test_parse_job_stores_dropped_lines_of_each_file(spark):
    folder = data_dir("odd")
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("dropped-lines-*"))
    X.run_parse_commits(spark, folder)
    (stored,) = set(Path(shared_dir(spark).removeprefix("file:")).glob("dropped-lines-*")) - before
    report = C.run_dump_quality_report(spark, folder).select("file_name", "commit_date", "lines", "dropped_lines")
    assert set(spark.read.parquet(str(stored)).collect()) == set(report.collect())
