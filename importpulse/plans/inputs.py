"""Shared inputs of the jobs: the dump's import records and the stored usage.

A job over some days names the first and the last one. They are compared with the
stored columns, so Parquet skips the row groups of all other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.operators import extract as E
from importpulse.operators import rollups as R
from importpulse.session import new_workspace
from importpulse.sources.tables import read_table


def dump_lines(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Dump lines, optionally only of the files named after the days `first` to `last`."""
    lines = read_table(spark, folder, "dump_lines")
    if first and last:
        lines = lines.where(F.col("file_name").between(f"commits_{first}.json", f"commits_{last}.json"))
    return lines


def import_records(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Cut import records of the dump lines (commit_date, language, import, ±1)."""
    return E.import_records(dump_lines(spark, folder, first, last))


def dump_net_usage(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Net usage of the dump days."""
    return R.daily_import_usage(import_records(spark, folder, first, last))


def stored_usage(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Stored net usage of earlier days plus the net usage of the dump days."""
    history = read_table(spark, folder, "usage_history")
    if first and last:
        history = history.where(F.col("commit_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return R.stored_usage(history, dump_net_usage(spark, folder, first, last))


def mined_once(usage: DataFrame) -> DataFrame:
    """`usage` written to the shared work folder and read back, for jobs that use it more than once."""
    path = new_workspace(usage.sparkSession, "usage")
    usage.write.parquet(path)
    return usage.sparkSession.read.schema(usage.schema).parquet(path)
