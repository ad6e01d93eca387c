"""The warehouse: date-partitioned Parquet tables in one folder.

Layout under a warehouse folder:

    loaded_usage/commit_date=D/             net usage of the dumps, as loaded
    received_commits/commit_date=D/received_date=R/batch_id=I/   late batches as they arrive
    commits/commit_date=D/                  net usage as served: both of the above added up
    imports/batch=B/                        catalog pairs; B is the load day that
                                            added them, or "seed" for the start
    daily_import_summary/summary_date=D/    top imports per language and day
    daily_language_totals/commit_date=D/    net totals per language and day
    quarantine/file_name=F/                 dump lines that could not be parsed
    rejected_requests/checked_date=D/       dashboard requests that cannot be served
    authored_batches/received_date=R/       net usage of a dump by the day its commits were written
    authored_usage/commit_date=D/           the same, summed over all dumps

Every write replaces whole partitions, so repeating a load gives the same
tables instead of adding rows twice. A replaced day that comes out empty is
cleared rather than left with its old rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from importpulse.sources.tables import (
    IMPORT_CATALOG,
    IMPORT_SUMMARY,
    LANGUAGE_TOTALS,
    NET_USAGE,
    RECEIVED_USAGE,
)

CATALOG_SEED = "seed"

CATALOG_TABLE = T.StructType([*IMPORT_CATALOG.fields, T.StructField("batch", T.StringType())])
RECEIVED_TABLE = T.StructType([*RECEIVED_USAGE.fields, T.StructField("batch_id", T.StringType())])
AUTHORED_BATCHES = T.StructType([T.StructField("received_date", T.DateType()), *NET_USAGE.fields])
QUARANTINE_TABLE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Table name -> (partition columns, schema including them).
TABLES: dict[str, tuple[list[str], T.StructType]] = {
    "loaded_usage": (["commit_date"], NET_USAGE),
    "commits": (["commit_date"], NET_USAGE),
    "imports": (["batch"], CATALOG_TABLE),
    "daily_import_summary": (["summary_date"], IMPORT_SUMMARY),
    "daily_language_totals": (["commit_date"], LANGUAGE_TOTALS),
    "received_commits": (["commit_date", "received_date", "batch_id"], RECEIVED_TABLE),
    "authored_batches": (["received_date"], AUTHORED_BATCHES),
    "authored_usage": (["commit_date"], NET_USAGE),
    "quarantine": (["file_name"], QUARANTINE_TABLE),
}

# Tables of the streaming loads.
FILE_USAGE = "file_usage"  # net usage per day and source file
ALERTS = "import_alerts"  # one row per pair missing from the catalog, by the micro-batch that met it first
EARLIER_DAYS = "import_alert_days"  # earlier first days that later files brought for alerted pairs
STREAM_TOTALS = "stream_language_totals"  # current language totals of a stream
TABLES[FILE_USAGE] = (
    ["commit_date", "source_file"],
    T.StructType(
        [
            T.StructField("language_name", T.StringType()),
            T.StructField("import_name", T.StringType()),
            T.StructField("usage_count", T.LongType()),
            T.StructField("commit_date", T.DateType()),
            T.StructField("source_file", T.StringType()),
        ]
    ),
)
TABLES[ALERTS] = (
    ["epoch"],
    T.StructType(
        [
            T.StructField("language_name", T.StringType()),
            T.StructField("import_name", T.StringType()),
            T.StructField("first_date", T.DateType()),
            T.StructField("epoch", T.LongType()),
        ]
    ),
)
TABLES[EARLIER_DAYS] = TABLES[ALERTS]
TABLES[STREAM_TOTALS] = ([], LANGUAGE_TOTALS)

# Dashboard requests that cannot be served, by the day they were validated.
REJECTED_REQUESTS = "rejected_requests"
TABLES[REJECTED_REQUESTS] = (
    ["checked_date"],
    T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("checked_date", T.DateType()),
        ]
    ),
)


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema; empty if never written."""
    _, schema = TABLES[name]
    columns = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).parquet(table_path(warehouse, name)).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Characters that Spark writes as %XX in the folder name of a partition.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(column: str, value: str) -> str:
    return f"{column}=" + _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value)


def _partition_value(value: object) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def write_partitions(
    df: DataFrame,
    warehouse: str,
    name: str,
    replace: Iterable[Sequence[object]] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the partitions of table `name` that `df` holds rows for.

    `replace` lists further partitions (values of the partition columns) that
    must be replaced even when `df` holds no rows for them: those that come out
    empty are cleared, so an empty replacement leaves them empty. To find them,
    `df` is kept (memory and disk) and only its distinct partition values,
    one row per partition, reach the driver.
    """
    parts, schema = TABLES[name]
    spark = df.sparkSession
    path = table_path(warehouse, name)
    out = df.select(*[f.name for f in schema.fields])
    replace = [tuple(_partition_value(v) for v in values) for values in replace]
    kept = None
    if replace:
        kept = out.persist(StorageLevel.MEMORY_AND_DISK)
        present = {
            tuple(_partition_value(v) for v in row) for row in kept.select(*parts).distinct().collect()
        }
        data_schema = T.StructType([f for f in schema.fields if f.name not in parts])
        for values in replace:
            if values in present:
                continue
            sub = "/".join(partition_folder(c, v) for c, v in zip(parts, values, strict=True))
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{sub}")
        out = kept
    # Each partition goes to few tasks, so it gets few files; the further columns split a large one.
    others = [f.name for f in schema.fields if f.name not in parts]
    out = out.repartitionByRange(*parts, *(sort_by or others[:2]))
    if sort_by:
        out = out.sortWithinPartitions(*parts, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    if kept is not None:
        kept.unpersist()


def write_daily_partition(
    df: DataFrame, warehouse: str, days: Sequence[str | dt.date] = (), name: str = "commits"
) -> None:
    """Store net usage so each day can be read or replaced alone.

    Rows are sorted by language and import inside each day, so a filter on
    them skips row groups. Days listed in `days` are replaced even when empty.
    """
    write_partitions(
        df, warehouse, name, [(d,) for d in days], sort_by=["language_name", "import_name"]
    )


def read_days(
    spark: SparkSession, warehouse: str, name: str, days: Sequence[str | dt.date]
) -> DataFrame:
    """Read some days of a date-partitioned table (partition pruning)."""
    df = read_stored(spark, warehouse, name)
    col = TABLES[name][0][0]
    return df.where(F.col(col).isin([F.lit(d).cast("date") for d in days]))


def read_partitions(
    spark: SparkSession, warehouse: str, name: str, column: str, values: Sequence[object]
) -> DataFrame:
    """Read the partitions of a table whose `column` is one of `values`."""
    return read_stored(spark, warehouse, name).where(F.col(column).isin(list(values)))
