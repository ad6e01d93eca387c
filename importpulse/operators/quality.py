"""Checks on the raw dump: unparsable lines, repeated lines, per-line and
per-file counts of files and import changes.

Per-line counts are computed with higher-order array functions over each
document's files array, so they need no explode and no shuffle; per-file
reports are then one small aggregation.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from importpulse.functions import extract as X
from importpulse.functions.languages import IMPORT_PATTERNS


# A database id that is still wrapped, so that the line is no JSON.
_WRAPPER = r'ObjectId\s*\(\s*"[0-9A-Za-z]+"\s*\)'


def bad_line_reason(repaired: Column) -> Column:
    """A short reason why a line does not parse as a commit document."""
    return (
        F.when(repaired.rlike(r"\A\s*\z"), F.lit("empty_line"))
        .when(repaired.rlike(_WRAPPER), F.lit("unrepaired_wrapper"))
        .otherwise(F.lit("broken_json"))
    )


def quarantine_bad_lines(dump_lines: DataFrame) -> DataFrame:
    """Every line that gives no commit document, kept as read, with a reason."""
    repaired = X.repair_mongo_json("value")
    return (
        dump_lines.withColumn("_repaired", repaired)
        .where(X.parse_document("_repaired").isNull())
        .select(
            "line_id",
            "file_name",
            "value",
            bad_line_reason(F.col("_repaired")).alias("reason"),
        )
    )


def quarantine_counts_per_file(bad_lines: DataFrame) -> DataFrame:
    """How many lines of each dump file were set aside, by reason."""
    counts = bad_lines.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("file_name", "reason", X.dump_date("file_name").alias("commit_date"), "lines")


# JSON type of each Python type that the JSON reader returns.
_JSON_TYPES = {list: "array", dict: "object", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def json_values(document: str) -> Counter[tuple[str, str]]:
    """How many values of each (path, type) a JSON document holds, at any depth, itself included."""
    found, open_ = Counter(), [("", json.loads(document))]
    while open_:
        path, value = open_.pop()
        found[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, list):
            open_ += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            open_ += [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
    return found


def dump_field_profile(dump_lines: DataFrame) -> DataFrame:
    """Documents and values of every path and JSON type, per dump day.

    The path of a patch is `files[].patch`. Documents may nest to any depth, which
    no built-in function walks in one pass, so Python reads them. Each batch sends
    on only its counts, however many documents it has.
    """
    docs = dump_lines.select(X.dump_date("file_name").alias("commit_date"), X.parse_document(X.repair_mongo_json("value")).alias("doc"))
    docs = docs.where(F.col("doc").isNotNull()).select("commit_date", F.to_json("doc").alias("doc"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents, values = Counter(), Counter()
            for day, doc in zip(batch.commit_date, batch.doc, strict=True):
                for (path, kind), n in json_values(doc).items():
                    documents[day, path, kind] += 1
                    values[day, path, kind] += n
            yield pd.DataFrame([(*key, n, values[key]) for key, n in documents.items()], columns=["commit_date", "path", "json_type", "documents", "occurrences"])

    counts = docs.mapInPandas(count, "commit_date date, path string, json_type string, documents long, occurrences long")
    return counts.groupBy("commit_date", "path", "json_type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def line_stats(
    dump_lines: DataFrame, patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS
) -> DataFrame:
    """Per dump line: parsed flag, changed files, files with rules, +1 and -1 changes."""
    doc = X.parse_document(X.repair_mongo_json("value"))
    files = X.files_array(F.col("doc"))
    languages = F.transform(files, lambda e: X.language_of(X.string_field(e, "filename")))
    changes = F.flatten(
        F.transform(
            files,
            lambda e: X.import_matches(
                X.language_of(X.string_field(e, "filename")), X.string_field(e, "patch"), patterns
            ),
        )
    )
    rule_langs = list(patterns)
    return dump_lines.select(
        "line_id", "file_name", X.dump_date("file_name").alias("commit_date"), doc.alias("doc")
    ).withColumn("changes", changes).select(
        "line_id",
        "file_name",
        "commit_date",
        F.col("doc").isNotNull().alias("parsed"),
        F.coalesce(F.size(files), F.lit(0)).cast("bigint").alias("changed_files"),
        F.coalesce(F.size(F.filter(languages, lambda l: l.isin(rule_langs))), F.lit(0))
        .cast("bigint")
        .alias("rule_files"),
        F.coalesce(F.size(F.filter("changes", lambda c: c["usage_count"] == 1)), F.lit(0))
        .cast("bigint")
        .alias("additions"),
        F.coalesce(F.size(F.filter("changes", lambda c: c["usage_count"] == -1)), F.lit(0))
        .cast("bigint")
        .alias("removals"),
    )


def commit_import_stats(dump_lines: DataFrame) -> DataFrame:
    """Per parsed commit document: changed files, rule files, additions, removals."""
    return (
        line_stats(dump_lines)
        .where("parsed")
        .select("line_id", "commit_date", "changed_files", "rule_files", "additions", "removals")
    )


def dump_quality_report(dump_lines: DataFrame) -> DataFrame:
    """Per dump file: lines, parsed and dropped lines, files, rule files, +1 and -1."""
    stats = line_stats(dump_lines)
    return stats.groupBy("file_name").agg(
        F.first("commit_date").alias("commit_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("parsed").alias("parsed_lines"),
        F.count_if(~F.col("parsed")).alias("dropped_lines"),
        F.sum("changed_files").cast("bigint").alias("changed_files"),
        F.sum("rule_files").cast("bigint").alias("rule_files"),
        F.sum("additions").cast("bigint").alias("additions"),
        F.sum("removals").cast("bigint").alias("removals"),
    )


def dropped_lines_per_file(checked: DataFrame) -> DataFrame:
    """Per dump file, how many lines did not parse (the load drops them).

    `checked` holds file_name, commit_date and the flag parsed for every line.
    """
    return checked.groupBy("file_name", "commit_date").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("parsed")).alias("dropped_lines"))


def duplicate_line_report(dump_lines: DataFrame) -> DataFrame:
    """Per dump file: lines, distinct line texts, and repeated lines.

    Line texts are compared by their SHA-256 digests, so no text is shuffled.
    """
    digest = F.sha2("value", 256).alias("digest")
    per_text = dump_lines.select("file_name", digest).groupBy("file_name", "digest").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    )


def import_rule_coverage(files: DataFrame) -> DataFrame:
    """Per language, the import statements in changed lines and those that its rules miss.

    `files` are changed files with patch and language_name.
    """
    counts = files.where(F.col("language_name").isin(list(IMPORT_PATTERNS))).select(
        "language_name", X.import_line_counts(F.col("language_name"), F.col("patch")).alias("n")
    )
    totals = counts.groupBy("language_name").agg(
        F.sum("n.import_lines").cast("bigint").alias("import_lines"), F.sum("n.missed_lines").cast("bigint").alias("missed_lines")
    )
    return totals.where("import_lines > 0")


def usage_by_extension(files: DataFrame) -> DataFrame:
    """Changed files and import changes per dump day and file extension.

    `files` are changed files with filename, patch and language_name.
    """
    per_file = files.select(
        "commit_date",
        X.extension_of("filename").alias("extension"),
        "language_name",
        F.size(X.import_matches("language_name", "patch")).alias("changes"),
    )
    return per_file.groupBy("commit_date", "extension", "language_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("changes").cast("bigint").alias("import_changes"),
    )
