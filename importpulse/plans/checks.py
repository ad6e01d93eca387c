"""Jobs that check the dump and the dashboard request log.

Dump checks report what the load would drop or count twice; request checks
validate, profile and answer the logged trend requests. The *_SQL constants
are DuckDB oracles over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from importpulse.operators import extract as E
from importpulse.operators import quality as Q
from importpulse.operators import requests as Rq
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import dump_lines, mined_once, stored_usage
from importpulse.plans import loads as L
from importpulse.session import new_workspace
from importpulse.sources import warehouse as W
from importpulse.sources.tables import read_table


def run_quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines that can't be parsed, and how many each file has, and return the lines from there."""
    warehouse = new_workspace(spark, "quarantine")
    lines = dump_lines(spark, folder)
    bad = Q.quarantine_bad_lines(lines)
    L.store_quarantine(bad, warehouse, lines)
    L.quarantined_per_file(spark, warehouse).write.parquet(f"{warehouse}/quarantined_per_file")
    return W.read_stored(spark, warehouse, "quarantine").select(bad.columns)


def run_quarantine_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines set aside per dump file and reason, to track dump quality over time."""
    return Q.quarantine_counts_per_file(Q.quarantine_bad_lines(dump_lines(spark, folder)))


def run_dump_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dump_quality_report(dump_lines(spark, folder))


def run_dump_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of each day's commit documents, since imports vanish when one changes."""
    return Q.dump_field_profile(dump_lines(spark, folder))


def run_duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_line_report(dump_lines(spark, folder))


def run_commit_import_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.commit_import_stats(dump_lines(spark, folder))


def run_usage_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    files = E.changed_files(dump_lines(spark, folder))
    return Q.usage_by_extension(files).select(
        "commit_date", "extension", "language_name", "files", "import_changes"
    )


def run_validate_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rejected requests in their own table and return them from there."""
    warehouse = new_workspace(spark, "rejected-requests")
    rejected = Rq.validate_trend_requests(read_table(spark, folder, "trend_requests"))
    L.store_rejected_requests(rejected, warehouse, dt.date.today().isoformat())
    return W.read_stored(spark, warehouse, W.REJECTED_REQUESTS).select(rejected.columns)


def run_requested_imports_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return Rq.requested_imports_popularity(read_table(spark, folder, "trend_requests"))


def run_import_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many import statements the rules miss in each language, to tell how far its counts can be trusted."""
    return Q.import_rule_coverage(E.changed_files(dump_lines(spark, folder)))


def run_serve_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of all requests; how many were rejected for an empty list is stored as `rejected-request-count-*`."""
    requests = read_table(spark, folder, "trend_requests")
    Rq.rejected_request_count(requests).write.parquet(new_workspace(spark, "rejected-request-count"))
    return Rq.serve_trend_requests(requests, mined_once(stored_usage(spark, folder, *Rq.requested_days(requests))))


def run_outdated_trend_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that late batches changed after they were shown, so that their readers can be told."""
    requests = read_table(spark, folder, "trend_requests")
    usage = stored_usage(spark, folder, *Rq.requested_days(requests))
    return Rq.outdated_trend_answers(requests, usage, read_table(spark, folder, "received_usage"))


# ---------------------------------------------------------------------------
# DuckDB oracles.
# ---------------------------------------------------------------------------

_RULE_LANGUAGE_LIST = "'C#', 'F#', 'Haskell', 'Java', 'JavaScript', 'Kotlin', 'Python', 'Rust', 'Scala', 'Swift', 'TypeScript'"

# Each rule's matches get a mark in front, in one column per rule; Python alone has a second rule.
IMPORT_RULE_COVERAGE_SQL = with_extraction(
    """
SELECT language_name, COUNT(*) AS import_lines, COUNT(*) FILTER (WHERE NOT (starts_with(a, chr(57344)) OR starts_with(b, chr(57344)))) AS missed_lines
FROM (SELECT language_name, unnest(string_split(patch, chr(10))) AS line,
             unnest(string_split(regexp_replace(patch, first_rule, chr(57344) || '\\0', 'g'), chr(10))) AS a,
             unnest(string_split(regexp_replace(patch, last_rule, chr(57344) || '\\0', 'g'), chr(10))) AS b
      FROM (SELECT language_name, replace(patch, chr(57344), chr(57345)) AS patch FROM files_lang)
      JOIN (SELECT language_name, MIN(rx) AS first_rule, MAX(rx) AS last_rule FROM rules GROUP BY ALL) USING (language_name))
WHERE regexp_matches(line, '^[+-][ \\t]*' || CASE language_name WHEN 'Python' THEN '(import|from)' WHEN 'C#' THEN 'using'
                            WHEN 'Rust' THEN 'use' WHEN 'F#' THEN 'open' ELSE 'import' END || '[ \\t]')
GROUP BY ALL
"""
)

QUARANTINE_COUNTS_PER_FILE_SQL = with_extraction(
    """
SELECT file_name, CASE WHEN regexp_full_match(repaired, '[ \\t\\n\\x0B\\f\\r]*') THEN 'empty_line'
                       WHEN regexp_matches(repaired, 'ObjectId\\s*\\(\\s*"[0-9A-Za-z]+"\\s*\\)') THEN 'unrepaired_wrapper'
                       ELSE 'broken_json' END AS reason, commit_date, COUNT(*) AS lines
FROM lines WHERE NOT json_valid(repaired) GROUP BY ALL
"""
)

OUTDATED_TREND_ANSWERS_SQL = with_extraction(
    """
SELECT request_id, commit_date, import_name, CAST(coalesce(SUM(usage_count) FILTER (WHERE received_date IS NULL OR received_date < asked), 0) AS BIGINT) AS shown_usage,
       CAST(SUM(usage_count) AS BIGINT) AS current_usage
FROM asked JOIN (SELECT *, CAST(NULL AS DATE) AS received_date FROM u
                 UNION ALL SELECT commit_date, language_name, import_name, usage_count, received_date FROM received_usage) USING (language_name, import_name)
WHERE commit_date BETWEEN b AND e
GROUP BY ALL HAVING shown_usage <> current_usage
""",
    """
asked AS (
  SELECT DISTINCT request_id, language_name, unnest(import_names) AS import_name, CAST(timezone('UTC', requested_at) AS DATE) AS asked,
         coalesce(begin_date, coalesce(end_date, CAST(timezone('UTC', requested_at) AS DATE) - 1) - 7) AS b,
         coalesce(end_date, CAST(timezone('UTC', requested_at) AS DATE) - 1) AS e
  FROM trend_requests
)
""",
)

DUMP_FIELD_PROFILE_SQL = with_extraction("""
SELECT commit_date, path, json_type, COUNT(DISTINCT line_id) AS documents, COUNT(*) AS occurrences
FROM (
  WITH RECURSIVE nodes(line_id, commit_date, path, kind, value) AS (
    SELECT line_id, commit_date, '', json_type(doc), doc FROM docs
    UNION ALL
    SELECT n.line_id, n.commit_date,
           CASE WHEN n.kind = 'ARRAY' THEN n.path || '[]' WHEN n.path = '' THEN e.key ELSE n.path || '.' || e.key END,
           e.type, e.value
    FROM nodes n, json_each(n.value) e
    WHERE n.kind IN ('ARRAY', 'OBJECT')
  )
  SELECT line_id, commit_date, path,
         CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('ARRAY', 'OBJECT', 'BOOLEAN', 'NULL') THEN lower(kind) ELSE 'number' END AS json_type
  FROM nodes
)
GROUP BY ALL
""")

DUPLICATE_LINE_REPORT_SQL = """
SELECT file_name, COUNT(*) AS lines, COUNT(DISTINCT value) AS distinct_lines,
       COUNT(*) - COUNT(DISTINCT value) AS repeated_lines
FROM dump_lines GROUP BY file_name
"""

COMMIT_IMPORT_STATS_SQL = with_extraction(
    f"""
SELECT d.line_id, d.commit_date,
       (SELECT COUNT(*) FROM files f WHERE f.line_id = d.line_id) AS changed_files,
       (SELECT COUNT(*) FROM files_lang f WHERE f.line_id = d.line_id
          AND f.language_name IN ({_RULE_LANGUAGE_LIST})) AS rule_files,
       (SELECT COUNT(*) FROM changes c WHERE c.line_id = d.line_id AND c.sign = '+') AS additions,
       (SELECT COUNT(*) FROM changes c WHERE c.line_id = d.line_id AND c.sign = '-') AS removals
FROM docs d
"""
)

DUMP_QUALITY_REPORT_SQL = with_extraction(
    f"""
SELECT l.file_name, any_value(l.commit_date) AS commit_date, COUNT(*) AS lines,
       COUNT(d.line_id) AS parsed_lines, COUNT(*) - COUNT(d.line_id) AS dropped_lines,
       CAST(coalesce(SUM(s.changed_files), 0) AS BIGINT) AS changed_files,
       CAST(coalesce(SUM(s.rule_files), 0) AS BIGINT) AS rule_files,
       CAST(coalesce(SUM(s.additions), 0) AS BIGINT) AS additions,
       CAST(coalesce(SUM(s.removals), 0) AS BIGINT) AS removals
FROM lines l LEFT JOIN docs d USING (line_id) LEFT JOIN stats s USING (line_id)
GROUP BY l.file_name
""",
    f"""
stats AS (
  SELECT d.line_id,
         (SELECT COUNT(*) FROM files f WHERE f.line_id = d.line_id) AS changed_files,
         (SELECT COUNT(*) FROM files_lang f WHERE f.line_id = d.line_id
            AND f.language_name IN ({_RULE_LANGUAGE_LIST})) AS rule_files,
         (SELECT COUNT(*) FROM changes c WHERE c.line_id = d.line_id AND c.sign = '+') AS additions,
         (SELECT COUNT(*) FROM changes c WHERE c.line_id = d.line_id AND c.sign = '-') AS removals
  FROM docs d
)
""",
)

USAGE_BY_EXTENSION_SQL = with_extraction(
    """
SELECT f.commit_date, f.extension, f.language_name, COUNT(*) AS files,
       CAST(SUM((SELECT COUNT(*) FROM changes c WHERE c.line_id = f.line_id
                 AND c.file_index = f.file_index)) AS BIGINT) AS import_changes
FROM files_lang f GROUP BY ALL
"""
)

VALIDATE_TREND_REQUESTS_SQL = f"""
SELECT request_id, reason FROM (
  SELECT request_id,
         CASE WHEN coalesce(len(import_names), 0) = 0 THEN 'empty_list'
              WHEN begin_date IS NOT NULL AND end_date IS NOT NULL AND begin_date > end_date
                THEN 'begin_after_end'
              WHEN language_name NOT IN ({_RULE_LANGUAGE_LIST}) THEN 'unknown_language'
         END AS reason
  FROM trend_requests) WHERE reason IS NOT NULL
"""

REQUESTED_IMPORTS_POPULARITY_SQL = """
SELECT language_name, import_name, COUNT(*) AS requests,
       MIN(requested_at) AS first_requested, MAX(requested_at) AS last_requested
FROM (SELECT DISTINCT request_id, language_name, requested_at, unnest(import_names) AS import_name
      FROM trend_requests)
GROUP BY ALL
"""

SERVE_TREND_REQUESTS_SQL = with_extraction(
    """
SELECT c.request_id, c.commit_date, c.import_name, coalesce(x.usage_count, 0) AS usage_count
FROM cells c
LEFT JOIN u x ON x.commit_date = c.commit_date AND x.language_name = c.language_name
             AND x.import_name = c.import_name
WHERE (c.request_id, c.commit_date) IN (
  SELECT c2.request_id, c2.commit_date FROM cells c2 JOIN u y
    ON y.commit_date = c2.commit_date AND y.language_name = c2.language_name
   AND y.import_name = c2.import_name)
""",
    """
req AS (
  SELECT request_id, language_name, import_names,
         coalesce(begin_date, coalesce(end_date, CAST(timezone('UTC', requested_at) AS DATE) - 1) - 7) AS b,
         coalesce(end_date, CAST(timezone('UTC', requested_at) AS DATE) - 1) AS e
  FROM trend_requests WHERE len(import_names) > 0
),
names AS (SELECT DISTINCT request_id, language_name, b, e, unnest(import_names) AS import_name FROM req),
cells AS (
  SELECT request_id, language_name, import_name, CAST(d AS DATE) AS commit_date
  FROM names, LATERAL (SELECT unnest(generate_series(b, e, INTERVAL 1 DAY)) AS d)
  WHERE b <= e
)
""",
)
