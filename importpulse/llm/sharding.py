"""Shards whose number can grow without dealing everything out anew.

Jump consistent hashing gives a key its shard from the key and the number of
shards alone, without a table. With one more shard, only the share of rows that
the new one needs moves, all of it there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from importpulse.llm.common import read, stored

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number from 0 for each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    jumping = np.arange(len(keys))
    while len(jumping):  # a key jumps ahead about ln(shards) times
        shard[jumping] = ahead[jumping]
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1
        ahead[jumping] = ((shard[jumping] + 1) * (2.0**31 / draw)).astype(np.int64)
        jumping = jumping[ahead[jumping] < shards]
    return shard


def shard_of(shards: int, *key: Column | str) -> Column:
    """The shard, 0 to shards - 1, of the rows with this key. A null key has a shard too."""

    @F.pandas_udf("int")
    def jumped(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards), hashes.index, np.int32)

    return jumped(F.xxhash64(*key))


def number_rows(rows: DataFrame, group: str, slot: str) -> DataFrame:
    """`rows` with a column `slot` that numbers those of each `group` from 0 without gaps.

    The rows of a group are first numbered in each part of the stored table, then
    moved up by the number of those in the parts before, so a large group is
    never ranked in one task. Repeated rows get numbers of their own.
    """
    kept = stored(rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), rows[group].alias("group"), F.monotonically_increasing_id().alias("id")), "unnumbered-rows")
    parted = kept.withColumn("part", F.shiftright("id", 33))
    sizes = parted.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("group").alias("g"), F.col("part").alias("p"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("group", "part").orderBy("id")) - 1
    numbered = parted.withColumn("inside", inside).join(offsets, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return numbered.select(*(F.col("row")[c].alias(c) for c in rows.columns), (F.col("offset") + F.col("inside")).cast("long").alias(slot))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write every row of `docs` to the folder of its shard under a new `path`, `<column>=<shard>`.

    The column is called shard, with underscores behind it if `docs` has one of
    that name. Each task writes its own file for a shard, so no shard passes
    through one task.
    """
    column = "shard"
    while column.lower() in map(str.lower, docs.columns):
        column += "_"
    docs.withColumn(column, shard_of(shards, docs[key])).write.partitionBy(column).parquet(path)


def shard_digest(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of `docs`, its size, the shard and slot it gets by doc_id, and its shard if one more is appended.

    size is the number of bytes of the text plus 1. A null text counts as an
    empty one. Rows with the same doc_id, null included, share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(shards, "doc_id").alias("shard"), shard_of(shards + 1, "doc_id").alias("grown_shard"),
    )
    return number_rows(rows, "shard", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the documents in `folder`."""
    return shard_digest(read(spark, folder, "documents"))
