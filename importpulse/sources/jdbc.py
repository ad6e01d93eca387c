"""Relational database tables: read the catalog, export net usage and new pairs.

Connection settings (URL, user, password, driver) always come from the caller.
Column types are declared on create, so the text columns fit their storage
widths (language 64, import 1024 characters).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.operators.rollups import new_imports
from importpulse.sources.tables import IMPORT_CATALOG, KEY, PAIR

USAGE_COLUMN_TYPES = "language_name VARCHAR(64), import_name VARCHAR(1024)"
CATALOG_COLUMN_TYPES = "language_name VARCHAR(64), import_name VARCHAR(1024)"


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a table or a query result; optionally in parallel ranges of a column."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    if num_partitions and partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> None:
    """Append rows with at most `num_partitions` parallel connections."""
    writer = (
        df.coalesce(num_partitions)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def load_catalog_jdbc(
    spark: SparkSession, url: str, table: str = "imports", properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Every stored catalog row, repeated rows included, names unchanged."""
    rows = jdbc_scan(spark, url, table=table, properties=properties)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in IMPORT_CATALOG.fields])


def export_usage_jdbc(
    spark: SparkSession,
    usage: DataFrame,
    url: str,
    properties: Mapping[str, str] | None = None,
    usage_table: str = "commits",
    catalog_table: str = "imports",
) -> DataFrame:
    """Write net usage and the catalog pairs not yet stored; return what is stored.

    Keys already stored for the days being written are skipped, so rerunning
    a day does not duplicate its rows; new catalog pairs are compared with the
    stored catalog first, so a rerun appends none.
    """
    try:
        stored = jdbc_scan(spark, url, table=usage_table, properties=properties).select(*KEY)
        fresh = usage.join(stored, KEY, "left_anti")
    except Exception as err:
        if "does not exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
        fresh = usage
    jdbc_append(fresh.select(*KEY, "usage_count"), url, usage_table, properties, USAGE_COLUMN_TYPES)
    try:
        catalog = load_catalog_jdbc(spark, url, catalog_table, properties)
        pairs = new_imports(usage, catalog)
    except Exception as err:
        if "does not exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
        pairs = usage.select(*PAIR).distinct()
    jdbc_append(pairs, url, catalog_table, properties, CATALOG_COLUMN_TYPES)
    return jdbc_scan(spark, url, table=usage_table, properties=properties)
