"""Who uses an import: usage per repository, with replayed dump lines told apart.

A dump line is mined into one row that holds all of its imports. Copies of a
line therefore meet by the digest of their text, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from importpulse.functions import extract as X
from importpulse.sources.tables import KEY, PAIR


def line_imports(dump_lines: DataFrame) -> DataFrame:
    """One row per dump line: file_name, commit_date, digest, repository and imports.

    `imports` holds (language_name, import_name, usage_count) for every import
    change, names cut to their storage widths. `repository` is empty when the line
    names none. A line that can't be parsed has neither.
    """
    docs = dump_lines.select(
        "file_name",
        X.dump_date("file_name").alias("commit_date"),
        F.sha2("value", 256).alias("digest"),
        X.parse_document(X.repair_mongo_json("value")).alias("doc"),
    )
    return docs.select("file_name", "commit_date", "digest", X.repository_of(F.col("doc")).alias("repository"), X.document_imports(F.col("doc")).alias("imports"))


def count_lines_once(lines: DataFrame) -> DataFrame:
    """`lines` with one row for all lines of a file that have the same text."""
    return lines.dropDuplicates(["file_name", "digest"])


def import_rows(lines: DataFrame) -> DataFrame:
    """One row per import change of `lines`, with the line's other columns."""
    return lines.select("file_name", "commit_date", "repository", F.inline("imports"))


def replayed_files(dump_lines: DataFrame) -> DataFrame:
    """Names of the dump files in which some line stands more than once."""
    texts = dump_lines.groupBy("file_name", F.sha2("value", 256).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return texts.where("copies > 1").select("file_name").distinct()


def usage_corrections(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows whose stored usage differs from the corrected one; a missing row counts as 0."""
    ours = stored.select(*KEY, F.col("usage_count").alias("stored_usage"))
    right = corrected.select(*KEY, F.col("usage_count").alias("corrected_usage"))
    both = ours.join(right, KEY, "full").select(*KEY, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored_usage", "corrected_usage")))
    return both.where("stored_usage <> corrected_usage")


def repository_import_inventory(lines: DataFrame) -> DataFrame:
    """Imports that each repository has added more often than removed, and when it added them.

    `lines` are those of `line_imports`; copies of a line within a file count once.
    """
    changes = import_rows(count_lines_once(lines.where("repository <> ''")))
    added = F.when(F.col("usage_count") > 0, F.col("commit_date"))
    totals = changes.groupBy("repository", *PAIR).agg(F.sum("usage_count").alias("net_usage"), F.min(added).alias("first_added"), F.max(added).alias("last_added"))
    return totals.where("net_usage > 0")


def import_adoption_breadth(lines: DataFrame) -> DataFrame:
    """How many different repositories add and remove each import.

    Each repository is first reduced to one row per import, so the count of a
    popular import is spread over all tasks and copies of a line change nothing.
    """
    used = import_rows(lines.where("repository <> ''")).groupBy(*PAIR, "repository").agg(
        F.max(F.when(F.col("usage_count") > 0, 1).otherwise(0)).alias("adds"), F.max(F.when(F.col("usage_count") < 0, 1).otherwise(0)).alias("removes")
    )
    return used.groupBy(*PAIR).agg(F.sum("adds").alias("adding_repositories"), F.sum("removes").alias("removing_repositories"))
