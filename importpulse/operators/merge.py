"""Keyed merges of net usage: additive and replacing upserts.

Parquet has no keys or MERGE statement, so both are pure functions from the
stored rows and the update rows to the new table. Storing the result is the
job of the warehouse layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from importpulse.sources.tables import KEY


def sum_by_key(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key with the BIGINT sum of usage_count (repeats all count)."""
    return rows.groupBy(*keys).agg(F.sum("usage_count").cast("bigint").alias("usage_count"))


def merge_received_usage(
    stored: DataFrame, received: DataFrame, received_date: str | None = None
) -> DataFrame:
    """Additive upsert: stored keys get old + new, new keys are inserted.

    `received` may repeat a key; all its rows are summed. With `received_date`
    only that arrival day's rows are merged.
    """
    if received_date is not None:
        received = received.where(F.col("received_date") == F.lit(received_date).cast("date"))
    cols = [*KEY, F.col("usage_count").cast("bigint").alias("usage_count")]
    return sum_by_key(stored.select(*cols).unionByName(received.select(*cols)))


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Replacing upsert: update rows overwrite stored rows with the same key.

    Stored rows whose key has no update are kept; nothing is deleted.
    """
    cols = list(target.columns)
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*cols))
