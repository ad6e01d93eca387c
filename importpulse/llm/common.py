"""Helpers shared by the text operators.

Documents are rows of (doc_id, text, lang, source, n_chars). A null text counts
as an empty one throughout the package.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from importpulse.session import ensure_window_group_limit, new_workspace

# Rows of a few small columns that every executor can hold in memory at once.
BROADCAST_ROWS = 500_000
# Texts that a Python worker holds at once; long ones would fill it at Spark's default of 10000.
BATCH_KEY, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 500


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` stored as `<folder>/<name>.parquet`."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's batches for Python workers to at most BATCH_ROWS rows."""
    if not 0 < int(spark.conf.get(BATCH_KEY)) <= BATCH_ROWS:
        spark.conf.set(BATCH_KEY, str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back, which cuts its lineage."""
    bound_batches(df.sparkSession)
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint if it has at most `rows` rows, else unchanged, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most `per_class` (doc_id, label) rows of every label, those with the smallest id hashes.

    Hashes are spread evenly, so a class's size tells below which hash about twice
    as many rows as needed lie. Only those are ranked.
    """
    ensure_window_group_limit(rows.sparkSession, per_class)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    known = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    sizes = known.groupBy(label).agg(F.approx_count_distinct("doc_id").alias("size"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # from 0 to 1
    near = known.join(sizes, label).where(place * F.col("size") <= 2 * per_class + 100).select("doc_id", label)
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class).drop("rank")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node of its component.

    Each pass gives a node the smallest label among its neighbours and then the
    label of that label, until nothing changes; labels only shrink.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        nearer = labels.join(near, labels.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        onward = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = stored(nearer.join(onward, "root").select("node", "old", F.least("root", "next").alias("root")), "labels")
        labels = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            return labels


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


BLOCK = 1 << 20
BASE = 0x5851F42D4C957F2D
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]  # A-Z hash like a-z
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 4096), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of `text`: runs without ASCII white space, with A-Z lower-cased.

    A word's hash is a difference of running polynomial sums, so no Python
    object is made per word. Long texts are taken in blocks that end at white space.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found, start = [], 0
    while start < len(data):
        end = start + BLOCK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        block = data[start:end]
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = ~_SPACE[block]
        edges = np.flatnonzero(np.diff(inside))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTES[block] * _powers(BASE, len(block)), out=sums[1:])
        first, last = edges[::2], edges[1::2]
        found.append(mix((sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), len(block))[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` words; of the whole sequence if it is shorter; none without words."""
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    hashes = words[:count].copy()
    for i in range(1, width):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + words[i : i + count]
    return mix(hashes + np.uint64(width))
