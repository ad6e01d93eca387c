"""From dump lines to import records, one DataFrame step at a time.

scan -> repair -> parse -> explode files -> detect language -> extract
imports -> project records. Each step is narrow (no shuffle); the whole chain
runs as one pipelined stage over the scanned lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from importpulse.functions import extract as X
from importpulse.functions.languages import EXTENSIONS, IMPORT_PATTERNS


def scan_commit_dump(dump_lines: DataFrame) -> DataFrame:
    """Stamp every dump line with the load date named by its file.

    Keeps every line as read, repeated, empty and unparsable ones included.
    """
    return dump_lines.select(
        "line_id", X.dump_date("file_name").alias("commit_date"), "value"
    )


def repair_mongo_json(lines: DataFrame) -> DataFrame:
    """Unwrap the first ObjectId( "id" ) wrapper of each line's value."""
    return lines.withColumn("value", X.repair_mongo_json("value"))


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse repaired lines as JSON into `doc` (a variant, null when unparsable).

    Keeps every line, so the parse runs once per line; exploding the files of a
    null document gives no rows.
    """
    return lines.withColumn("doc", X.parse_document("value")).drop("value")


def parse_commits(lines: DataFrame) -> DataFrame:
    """Parse repaired lines as JSON documents; lines that fail give no row."""
    return parse_documents(lines).where(F.col("doc").isNotNull())


def files_kind(docs: DataFrame) -> DataFrame:
    """JSON type of each document's top-level files field."""
    return docs.withColumn("files_kind", X.json_kind(X.files_field(F.col("doc"))))


def explode_changed_files(docs: DataFrame) -> DataFrame:
    """One row per element of a document's files array, with filename and patch.

    Non-array files give no rows; a missing or non-string field becomes ''.
    """
    keep = [c for c in docs.columns if c != "doc"]
    exploded = docs.select(
        *keep, F.posexplode(X.files_array(F.col("doc"))).alias("file_index", "element")
    )
    return exploded.select(
        *keep,
        "file_index",
        X.string_field(F.col("element"), "filename").alias("filename"),
        X.string_field(F.col("element"), "patch").alias("patch"),
    )


def detect_language(
    files: DataFrame, extensions: Mapping[str, str] = EXTENSIONS
) -> DataFrame:
    """Add language_name: the language of each file's first extension run, or ''."""
    return files.withColumn("language_name", X.language_of("filename", extensions))


def extract_import_changes(
    files: DataFrame, patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS
) -> DataFrame:
    """One row per import match in each file's whole patch (+1 or -1).

    Files of languages without rules give nothing. Names are not cut yet.
    """
    keep = [c for c in files.columns if c not in ("patch", "filename")]
    return files.select(
        *keep, F.inline(X.import_matches("language_name", "patch", patterns))
    )


def project_import_records(changes: DataFrame) -> DataFrame:
    """Flat records cut to storage widths: commit_date, language, import, ±1."""
    return changes.select(
        "commit_date",
        X.cut_language("language_name").alias("language_name"),
        X.cut_import("import_name").alias("import_name"),
        "usage_count",
    )


def changed_files(dump_lines: DataFrame) -> DataFrame:
    """Dump lines to changed files with their language.

    Columns: line_id, commit_date, file_index, filename, patch, language_name.
    """
    lines = repair_mongo_json(scan_commit_dump(dump_lines))
    return detect_language(explode_changed_files(parse_documents(lines)))


def import_changes(
    dump_lines: DataFrame,
    languages: Sequence[str] | None = None,
    patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS,
) -> DataFrame:
    """Import changes of the dump lines, optionally for some languages only.

    Columns: line_id, commit_date, file_index, language_name, import_name
    (uncut), usage_count.
    """
    if languages is not None:
        patterns = {k: v for k, v in patterns.items() if k in set(languages)}
    return extract_import_changes(changed_files(dump_lines), patterns)


def import_records(
    dump_lines: DataFrame,
    languages: Sequence[str] | None = None,
    patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS,
) -> DataFrame:
    """Import records of the dump lines, cut to storage widths."""
    return project_import_records(import_changes(dump_lines, languages, patterns))


def authored_records(dump_lines: DataFrame) -> DataFrame:
    """Import records with the dump's day as received_date and the day the commit was written as commit_date.

    A commit without a real date and time counts on its dump's day.
    """
    docs = parse_documents(repair_mongo_json(dump_lines.select(X.dump_date("file_name").alias("received_date"), "value")))
    written = F.coalesce(X.authored_date(F.col("doc")), F.col("received_date")).alias("commit_date")
    return docs.select("received_date", written, F.inline(X.document_imports(F.col("doc"))))
