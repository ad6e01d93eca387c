"""Near-duplicate documents by min-max hashing.

Each document is the set of its word shingles. Every hash function yields two
signature values, the set's smallest and largest hash, so half as many hash
evaluations fill the signature; bands of values bucket similar sets. Documents
with equal sets are one class from the start, so copies cost nothing later.

Buckets are not expanded into all pairs. Every member is compared with its
bucket's most central member, the one that shares most buckets with others;
buckets of up to ALL_PAIRS members are compared in full. That links most large
buckets into one group. What stands apart from a bucket's largest group is then
compared with all other members, whole sets in blocks of bounded size, which
gives only one link for each two groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.llm.common import components, mix, read, shingle_hashes, small, stored, word_hashes

# With 24 bands of 5 values, a pair of similarity 0.85 shares no band once in
# a million; at 0.8 once in ten thousand.
BANDS, VALUES = 24, 5
ALL_PAIRS = 12
BLOCK = 1 << 19  # shingles of a bucket that a task compares at once
_FACTORS = mix(np.arange(1, BANDS * VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = np.random.default_rng(7).permutation(BANDS * VALUES).reshape(BANDS, VALUES)
_STEP = 8192


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature of a non-empty set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(_FACTORS), np.uint64)
    for i in range(0, len(shingles), _STEP):
        hashes = shingles[i : i + _STEP] * _FACTORS[:, None]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in np.concatenate([low, high])[_PLACES].T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _set_of(text: str | None, width: int) -> tuple[np.ndarray, bytes]:
    shingles = np.unique(shingle_hashes(word_hashes(text), width))
    return shingles, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signature(width: int):
    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles, digest = _set_of(text, width)
            rows.append((len(shingles), digest, _bands(shingles)) if len(shingles) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return signature


def _shingle_set(width: int):
    @F.pandas_udf("digest binary, shingles array<long>")
    def shingle_set(texts: pd.Series) -> pd.DataFrame:
        sets = [_set_of(text, width) for text in texts]
        return pd.DataFrame({"digest": [d for _, d in sets], "shingles": [s.view(np.int64) for s, _ in sets]})

    return shingle_set


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare, from bucket entries (key, digest, n_shingles, members)."""
    weight = entries.groupBy("digest").agg(F.sum("members").alias("weight"))
    central = (
        entries.join(weight, "digest")
        .groupBy("key")
        .agg(F.max(F.struct("weight", "digest", "n_shingles")).alias("top"))
        .select("key", F.col("top.digest").alias("b"), F.col("top.n_shingles").alias("n_b"))
    )
    member = entries.select("key", F.col("digest").alias("a"), F.col("n_shingles").alias("n_a"), "members")
    few = entries.where(F.col("members") <= ALL_PAIRS).select("key", F.col("digest").alias("b"), F.col("n_shingles").alias("n_b"))
    to_centre = member.join(central, "key").where("a <> b").drop("members")
    among_few = member.where(F.col("members") <= ALL_PAIRS).drop("members").join(few, "key").where("a < b")
    return _distinct_pairs(to_centre.unionByName(among_few))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("n_a", "n_b").alias("fewer"), F.greatest("n_a", "n_b").alias("more")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are at least `percent` per cent alike."""
    possible = pairs.where(F.col("fewer") * 100 >= F.col("more") * percent)
    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    compared = possible.join(left, "a").join(right, "b").select("a", "b", "fewer", "more", common.alias("common"))
    return compared.where(F.col("common") * 100 >= (F.col("fewer") + F.col("more") - F.col("common")) * percent).select("a", "b")


def _links_between_groups(entries: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between `groups` (node, root) that still stand apart in a large bucket.

    Members outside the largest group of a bucket are its probes. Probes and
    members are dealt into blocks, and each block of probes meets each of members.
    """
    large = entries.where(F.col("members") > ALL_PAIRS).join(groups, entries.doc_id == groups.node, "left")
    large = large.select("key", "digest", "n_shingles", F.coalesce("root", "doc_id").alias("root"))
    sizes = large.groupBy("key", "root").agg(F.struct(F.count("*"), "root", F.sum("n_shingles").alias("size")).alias("group"))
    split = sizes.groupBy("key").agg(F.max("group").alias("main"), F.sum("group.size").alias("size")).where("size > main.size")
    split = split.select("key", F.col("main.root").alias("main"), F.ceil((F.col("size") - F.col("main.size")) / BLOCK).alias("probe_blocks"), F.ceil(F.col("size") / BLOCK).alias("blocks"))

    def dealt(rows: DataFrame, probe: bool, own: str, other: str) -> DataFrame:
        mine, met = ("i", "j") if probe else ("j", "i")
        place = F.pmod(F.xxhash64("digest"), F.col(own)).alias(mine)
        return rows.select("key", "digest", "root", F.lit(probe).alias("probe"), place, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(met))

    members = stored(large.join(split, "key"), "split-buckets")
    probes = dealt(members.where("root <> main"), True, "probe_blocks", "blocks")
    rows = probes.unionByName(dealt(members, False, "blocks", "probe_blocks"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(sorted(_alike(block[block.probe], block[~block.probe], percent)), columns=["a", "b"])

    id_type = entries.schema["doc_id"].dataType.simpleString()
    return rows.join(sets, "digest").drop("digest").groupBy("key", "i", "j").applyInPandas(compare, f"a {id_type}, b {id_type}").distinct()


def _alike(probes: pd.DataFrame, members: pd.DataFrame, percent: int) -> set[tuple[int, int]]:
    """Pairs of different roots with a probe and a member that are at least `percent` per cent alike."""
    if probes.empty or members.empty:
        return set()
    sizes = members.shingles.map(len).to_numpy()
    order = np.argsort(sizes, kind="stable")
    sizes, roots = sizes[order], members.root.to_numpy()[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    known, codes = np.unique(np.concatenate(members.shingles.to_numpy()[order]), return_inverse=True)
    held, found = np.zeros(len(known), bool), set()
    for root, shingles in zip(probes.root, probes.shingles, strict=True):
        n = len(shingles)
        low, high = np.searchsorted(sizes * 100, n * percent), np.searchsorted(sizes * percent, n * 100, "right")
        if low == high:
            continue
        at = np.searchsorted(known, shingles)
        at = at[known[np.minimum(at, len(known) - 1)] == shingles]
        held[at] = True
        common = np.add.reduceat(held[codes[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        held[at] = False
        near = common * 100 >= (n + sizes[low:high] - common) * percent
        found.update((min(root, other), max(root, other)) for other in np.unique(roots[low:high][near]) if other != root)
    return found


def _with_members(entries: DataFrame) -> DataFrame:
    """`entries` of the buckets that hold more than one set, with the number of members."""
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return entries.join(small(stored(shared, "buckets")), "key")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    Documents are linked if their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100. component_id is the smallest doc_id
    reached over links, and the row that bears it is kept. A text without words
    is linked with nothing. A row without doc_id takes no part in links: its
    component_id is null and it is kept. Rows that repeat a doc_id get one
    component when their texts are alike.
    """
    texts = docs.select("doc_id", "text")
    seen = stored(texts.select("doc_id", _signature(width)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    usable = seen.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = usable.join(classes.select("digest", "first_id"), "digest").where("doc_id = first_id").select("digest", "n_shingles", "doc_id", F.explode("bands").alias("key"))
    entries = stored(_with_members(firsts.distinct()), "entries")

    wanted = small(entries.select("doc_id").distinct())
    sets = texts.join(wanted, "doc_id", "left_semi").select(_shingle_set(width)("text").alias("s")).select("s.*")
    sets = stored(sets.dropDuplicates(["digest"]), "sets")
    links = stored(_links(_candidates(entries), sets, percent), "links")

    ids = classes.select("digest", "first_id")
    edges = links.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    groups = components(edges.where("a <> b"))
    joined = components(_links_between_groups(entries, groups, sets, percent)).toDF("root", "joined")
    alone = joined.join(groups, joined.root == groups.node, "left_anti")
    roots = groups.join(small(joined), "root", "left").select("node", F.coalesce("joined", "root").alias("root")).union(alone)
    of_class = ids.join(roots, ids.first_id == roots.node, "left").select("digest", F.coalesce("root", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        seen.select("doc_id", "n_shingles", "digest")
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near duplicates; repeated rows stay once."""
    found = stored(near_duplicates(docs).select("doc_id", "kept"), "kept")
    repeated = found.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).where("n > 1 or not kept")
    set_apart = stored(repeated, "set-apart")
    alone = docs.join(small(set_apart.select("doc_id")), "doc_id", "left_anti")
    again = docs.join(small(set_apart.where("kept").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(again).select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents in `folder`, on 3-word shingles at 0.85."""
    return near_duplicates(read(spark, folder, "documents"), width=3, percent=85)
