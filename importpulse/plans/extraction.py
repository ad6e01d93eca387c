"""Jobs for each step of the extraction, from raw dump lines to import records.

Each `run_*` function reads the tables stored in `folder` and returns a lazy
DataFrame. The DuckDB SQL constants state the same results independently
(DuckDB's JSON reader and RE2 regular expressions, with Java's white-space and
dot classes spelled out) and are used by the tests as oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.functions.extract import dump_date
from importpulse.functions.languages import EXTENSIONS
from importpulse.operators import extract as E
from importpulse.operators import quality as Q
from importpulse.plans.inputs import dump_lines
from importpulse.session import new_workspace


def run_scan_commit_dump(spark: SparkSession, folder: str) -> DataFrame:
    return E.scan_commit_dump(dump_lines(spark, folder))


def run_repair_mongo_json(spark: SparkSession, folder: str) -> DataFrame:
    lines = dump_lines(spark, folder).select("line_id", "value")
    return E.repair_mongo_json(lines)


def run_parse_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed documents; how many lines of each dump file were dropped is stored as `dropped-lines-*`."""
    docs = E.parse_documents(E.repair_mongo_json(dump_lines(spark, folder)))
    path = new_workspace(spark, "checked-lines")
    parsed = F.col("doc").isNotNull().alias("parsed")
    E.files_kind(docs).select("line_id", "file_name", dump_date("file_name").alias("commit_date"), "files_kind", parsed).write.parquet(path)
    checked = spark.read.parquet(path)
    Q.dropped_lines_per_file(checked).write.parquet(new_workspace(spark, "dropped-lines"))
    return checked.where("parsed").select("line_id", "commit_date", "files_kind")


def run_explode_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    lines = E.repair_mongo_json(E.scan_commit_dump(dump_lines(spark, folder)))
    files = E.explode_changed_files(E.parse_documents(lines))
    return files.select("line_id", "file_index", "commit_date", "filename", "patch")


def run_detect_language(spark: SparkSession, folder: str) -> DataFrame:
    files = E.changed_files(dump_lines(spark, folder))
    return files.select("line_id", "file_index", "filename", "language_name")


def run_extract_import_changes(spark: SparkSession, folder: str) -> DataFrame:
    changes = E.import_changes(dump_lines(spark, folder))
    return changes.select("line_id", "file_index", "language_name", "import_name", "usage_count")


def run_project_import_records(spark: SparkSession, folder: str) -> DataFrame:
    return E.import_records(dump_lines(spark, folder))


def language_import_records(spark: SparkSession, folder: str, language: str) -> DataFrame:
    """Cut import records of one language's files only."""
    return E.import_records(dump_lines(spark, folder), languages=[language])


def run_imports_python(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Python")


def run_imports_scala(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Scala")


def run_imports_haskell(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Haskell")


def run_imports_java(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Java")


def run_imports_csharp(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "C#")


def run_imports_rust(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Rust")


def run_imports_javascript(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "JavaScript")


def run_imports_kotlin(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Kotlin")


def run_imports_typescript(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "TypeScript")


def run_imports_swift(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "Swift")


def run_imports_fsharp(spark: SparkSession, folder: str) -> DataFrame:
    return language_import_records(spark, folder, "F#")


# ---------------------------------------------------------------------------
# DuckDB oracle SQL. Views are named after the tables (dump_lines, ...).
# Java's \s is [ \t\n\x0B\f\r]; Java's . excludes \n \r U+0085 U+2028 U+2029.
# ---------------------------------------------------------------------------

_S = r"[ \t\n\x0B\f\r]"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"

# Import rules in RE2 form: sign group 1, name group 2.
_RULES_RE2 = [
    ("Python", rf"([+-]){_S}*import{_S}+([0-9a-zA-Z]+)"),
    ("Python", rf"([+-]){_S}*from{_S}+(\w+?){_S}+import{_S}+(?:[0-9a-zA-Z])"),
    ("Scala", rf"([+-]){_S}*import{_S}+([0-9a-zA-Z.]*[0-9a-zA-Z]+)"),
    ("Haskell", rf"([+-]){_S}*import{_S}+(?:qualified|){_S}*([0-9a-zA-Z]+)"),
    ("Java", rf"([+-]){_S}*import{_S}+(?:static|){_S}*([0-9a-zA-Z.]*[0-9a-zA-Z]+)"),
    ("C#", rf"([+-]){_S}*using{_S}+(?:static|[a-zA-Z0-9]+{_S}*={_S}*|){_S}*([0-9a-zA-Z.]*[0-9a-zA-Z])"),
    ("Rust", rf"([+-]){_S}*use{_S}+([a-zA-Z0-9]+)::{_DOT}+?;"),
    ("JavaScript", rf"([+-]){_S}*import{_DOT}*?(?:\"|')({_DOT}*?)(?:\"|')"),
    ("Kotlin", rf"([+-]){_S}*import{_S}+([0-9a-zA-Z.]*[0-9a-zA-Z]+)"),
    ("TypeScript", rf"([+-]){_S}*import{_S}+{_DOT}*(?:\"|')(?:\./)?([.\w/\-_]+)(?:\"|')"),
    ("Swift", rf"([+-]){_S}*import{_S}+(?:[.\w/\-_]+{_S})?([.\w/\-_]+)"),
    ("F#", rf"([+-]){_S}*open{_S}+([.\w/\-_]+)"),
]


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_EXT_VALUES = ",\n    ".join(f"({_sql_str(k)}, {_sql_str(v)})" for k, v in sorted(EXTENSIONS.items()))
_RULE_VALUES = ",\n    ".join(f"({_sql_str(lang)}, {_sql_str(rx)})" for lang, rx in _RULES_RE2)

# CTEs shared by the oracles: lines, docs, files, changes, records, n.
EXTRACTION_CTES = f"""
ext(extension, language_name) AS (VALUES
    {_EXT_VALUES}
),
rules(language_name, rx) AS (VALUES
    {_RULE_VALUES}
),
lines AS (
  SELECT line_id, file_name,
         CAST(regexp_extract(file_name, 'commits_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS commit_date,
         value,
         regexp_replace(value, 'ObjectId\\({_S}("[0-9a-z]*"){_S}\\)', '\\1') AS repaired
  FROM dump_lines
),
docs AS (
  SELECT line_id, file_name, commit_date, CAST(repaired AS JSON) AS doc
  FROM lines WHERE json_valid(repaired)
),
arrays AS (
  SELECT line_id, file_name, commit_date,
         CASE WHEN json_type(doc, '$.files') = 'ARRAY'
              THEN CAST(json_extract(doc, '$.files') AS JSON[]) END AS arr
  FROM docs
),
elements AS (
  SELECT line_id, file_name, commit_date,
         unnest(arr) AS element, unnest(generate_series(0, len(arr) - 1)) AS file_index
  FROM arrays WHERE arr IS NOT NULL AND len(arr) > 0
),
files AS (
  SELECT line_id, file_name, commit_date, CAST(file_index AS INTEGER) AS file_index,
         CASE WHEN json_type(element, '$.filename') = 'VARCHAR'
              THEN json_extract_string(element, '$.filename') ELSE '' END AS filename,
         CASE WHEN json_type(element, '$.patch') = 'VARCHAR'
              THEN json_extract_string(element, '$.patch') ELSE '' END AS patch
  FROM elements
),
files_lang AS (
  SELECT f.*, regexp_extract(f.filename, '\\.([a-zA-Z0-9]+)', 1) AS extension,
         coalesce(e.language_name, '') AS language_name
  FROM files f LEFT JOIN ext e ON e.extension = regexp_extract(f.filename, '\\.([a-zA-Z0-9]+)', 1)
),
changes AS (
  SELECT line_id, file_name, file_index, commit_date, language_name,
         unnest(regexp_extract_all(patch, rx, 2)) AS import_name,
         unnest(regexp_extract_all(patch, rx, 1)) AS sign
  FROM files_lang JOIN rules USING (language_name)
),
records AS (
  SELECT line_id, file_name, file_index, commit_date, substr(language_name, 1, 64) AS language_name,
         substr(import_name, 1, 1024) AS import_name,
         CAST(CASE WHEN sign = '+' THEN 1 ELSE -1 END AS INTEGER) AS usage_count
  FROM changes
),
n AS (
  SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
  FROM records GROUP BY ALL
),
u AS (
  SELECT commit_date, language_name, import_name, CAST(usage_count AS BIGINT) AS usage_count
  FROM usage_history
  UNION ALL
  SELECT * FROM n
)
"""


def with_extraction(select: str, extra_ctes: str = "") -> str:
    """A DuckDB query that can use the extraction CTEs (and optional extra ones)."""
    ctes = EXTRACTION_CTES.strip()
    if extra_ctes.strip():
        ctes += ",\n" + extra_ctes.strip()
    return f"WITH {ctes}\n{select.strip()}\n"


SCAN_COMMIT_DUMP_SQL = with_extraction("SELECT line_id, commit_date, value FROM lines")

REPAIR_MONGO_JSON_SQL = with_extraction("SELECT line_id, repaired AS value FROM lines")

PARSE_COMMITS_SQL = with_extraction(
    """
SELECT line_id, commit_date,
       CASE WHEN json_type(doc, '$.files') IS NULL THEN 'missing'
            WHEN json_type(doc, '$.files') = 'ARRAY' THEN 'array'
            WHEN json_type(doc, '$.files') = 'OBJECT' THEN 'object'
            WHEN json_type(doc, '$.files') = 'VARCHAR' THEN 'string'
            WHEN json_type(doc, '$.files') = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(doc, '$.files') = 'NULL' THEN 'null'
            ELSE 'number' END AS files_kind
FROM docs
"""
)

EXPLODE_CHANGED_FILES_SQL = with_extraction(
    "SELECT line_id, file_index, commit_date, filename, patch FROM files"
)

DETECT_LANGUAGE_SQL = with_extraction(
    "SELECT line_id, file_index, filename, language_name FROM files_lang"
)

EXTRACT_IMPORT_CHANGES_SQL = with_extraction(
    "SELECT line_id, file_index, language_name, import_name, "
    "CAST(CASE WHEN sign = '+' THEN 1 ELSE -1 END AS INTEGER) AS usage_count FROM changes"
)

PROJECT_IMPORT_RECORDS_SQL = with_extraction(
    "SELECT commit_date, language_name, import_name, usage_count FROM records"
)


def imports_of_language_sql(language: str) -> str:
    """Oracle for the import records of one language."""
    return with_extraction(
        "SELECT commit_date, language_name, import_name, usage_count FROM records "
        f"WHERE language_name = {_sql_str(language)}"
    )


IMPORTS_PYTHON_SQL = imports_of_language_sql("Python")
IMPORTS_SCALA_SQL = imports_of_language_sql("Scala")
IMPORTS_HASKELL_SQL = imports_of_language_sql("Haskell")
IMPORTS_JAVA_SQL = imports_of_language_sql("Java")
IMPORTS_CSHARP_SQL = imports_of_language_sql("C#")
IMPORTS_RUST_SQL = imports_of_language_sql("Rust")
IMPORTS_JAVASCRIPT_SQL = imports_of_language_sql("JavaScript")
IMPORTS_KOTLIN_SQL = imports_of_language_sql("Kotlin")
IMPORTS_TYPESCRIPT_SQL = imports_of_language_sql("TypeScript")
IMPORTS_SWIFT_SQL = imports_of_language_sql("Swift")
IMPORTS_FSHARP_SQL = imports_of_language_sql("F#")

DAILY_IMPORT_USAGE_SQL = with_extraction("SELECT * FROM n")
