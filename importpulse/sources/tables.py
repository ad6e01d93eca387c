"""Declared schemas of the warehouse tables and readers for them.

Every read declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from importpulse.functions.extract import dump_date

DUMP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RECEIVED_USAGE = T.StructType(
    [
        T.StructField("received_date", T.DateType()),
        T.StructField("commit_date", T.DateType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("import_name", T.StringType()),
        T.StructField("usage_count", T.IntegerType()),
    ]
)

NET_USAGE = T.StructType(
    [
        T.StructField("commit_date", T.DateType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("import_name", T.StringType()),
        T.StructField("usage_count", T.LongType()),
    ]
)

IMPORT_CATALOG = T.StructType(
    [
        T.StructField("language_name", T.StringType()),
        T.StructField("import_name", T.StringType()),
    ]
)

TREND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("import_names", T.ArrayType(T.StringType())),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

IMPORT_SUMMARY = T.StructType(
    [
        T.StructField("summary_date", T.DateType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("import_name", T.StringType()),
        T.StructField("usage_count", T.LongType()),
    ]
)

LANGUAGE_TOTALS = T.StructType(
    [
        T.StructField("language_name", T.StringType()),
        T.StructField("commit_date", T.DateType()),
        T.StructField("total_daily_usage", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "dump_lines": DUMP_LINES,
    "received_usage": RECEIVED_USAGE,
    "usage_history": NET_USAGE,
    "import_catalog": IMPORT_CATALOG,
    "trend_requests": TREND_REQUESTS,
}

KEY = ["commit_date", "language_name", "import_name"]
PAIR = ["language_name", "import_name"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw dump files line by line: file_name, value, commit_date.

    The date comes from each file's name, never from its content. Lines are
    kept exactly as read, empty ones included.
    """
    df = spark.read.format("text").load(paths)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value"),
    ).withColumn("commit_date", dump_date("file_name"))
