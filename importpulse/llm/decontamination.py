"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of four words at fixed distances; the words between them may
differ, so a passage is found although words were replaced. Both the benchmark
and the documents are read at every word. SHAPES are chosen so that any stretch
of nine or more words of which ALIKE are the same holds at least one seed,
wherever the replaced words stand. Around a hit, the words of both texts are
compared at that alignment.

Every shape has two adjacent words. Where a small benchmark lacks a document's
pair of adjacent words, no seed is made around it.

The seeds of a small benchmark are sent to every task. Those of a large one are
joined by a shuffle, after a Bloom filter has set apart the document seeds that
the benchmark lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.llm.common import BROADCAST_ROWS, read, small, stored

# 1: the word counts; 0: it may differ.
SHAPES = ("1111", "11101", "111001", "1110001", "11100001", "11011", "110101", "1101001", "110011", "10111", "101101", "1011001", "101011", "100111", "1000111")
SHORTEST = 4  # words of the shortest item that is sought: shorter ones are everyday phrases
TOLERANT = 9  # words of the shortest item of which some may differ
STRETCH = 13  # words of the shortest part that gives a longer item away
ALIKE = 0.6
ITEM_WORDS = 2_000_000  # words of all items that every executor can hold in memory
# The Bloom filter has at most 2 ** FILTER_BITS numbers of 64 bits (128 MB), sent in rows of ROW numbers.
FILTER_BITS, ROW = 24, 1024


def words(text: str | Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hashed(text: str) -> Column:
    """Hashes of the words of the column `text`."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _pairs(texts: DataFrame, key: str) -> DataFrame:
    """(key, words, start, pair) of every two adjacent words of the array column `words`: pair is their hash.

    A plain posexplode would add a filter on the array's size, for which Spark splits every text a second time.
    """
    starts = texts.select(key, "words", F.posexplode_outer("words").alias("start", "word")).where(F.col("start") + 1 < F.size("words"))
    return starts.select(key, "words", "start", F.xxhash64("word", F.get("words", F.col("start") + 1)).alias("pair"))


def _seeds(pairs: DataFrame, key: str) -> DataFrame:
    """(key, start, seed) of every shape around every row of `pairs`, which stands for the first two adjacent words of the shape."""
    places = [[i - shape.index("11") for i, c in enumerate(shape) if c == "1"] for shape in SHAPES]
    others = [[i for i in at if i not in (0, 1)] for at in places]
    shapes = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in others))
    placed = pairs.select(key, "words", "start", "pair", F.explode(shapes).alias("at"))
    first, last = F.col("start") + F.col("at.a"), F.col("start") + F.col("at.b")
    seed = F.xxhash64("pair", "at.a", "at.b", F.get("words", first), F.get("words", last))
    return placed.where((first >= 0) & (last < F.size("words"))).select(key, "start", seed.alias("seed"))


def _known_seeds(seeds: DataFrame, index: DataFrame, n_index: int) -> DataFrame:
    """The rows of `seeds` whose seed is in `index`, and about one in a hundred of the others.

    A seed sets three bits of one number of the filter, which has a number for
    every four of the `n_index` seeds, up to its largest size.
    """
    bits = min(max((n_index // 4).bit_length(), ROW.bit_length()), FILTER_BITS)
    place = F.shiftrightunsigned("seed", 64 - bits)
    mask = F.expr("(1L << int(seed & 63)) | (1L << int((seed >> 6) & 63)) | (1L << int((seed >> 12) & 63))")
    empty = index.sparkSession.range(1 << bits).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("mask"))
    numbers = index.select(place.alias("place"), mask.alias("mask")).unionByName(empty).groupBy("place").agg(F.bit_or("mask").alias("mask"))
    rows = numbers.groupBy(F.floor(F.col("place") / ROW).alias("row")).agg(F.sort_array(F.collect_list(F.struct("place", "mask")))["mask"].alias("masks"))
    held = F.get("masks", F.pmod(place, F.lit(ROW)).cast("int"))
    return seeds.join(F.broadcast(rows), (F.floor(place / ROW) == F.col("row")) & (held.bitwiseAND(mask) == mask), "left_semi")


def _overlap(same: Column, size: Column, alike: float) -> Column:
    """(n_matched, share) of the whole item if enough of it is the same, else of its longest part that is; null without one.

    `same` are the places of an item's `size` words that the document holds. A
    part begins and ends with such a place and spans at least STRETCH words.
    """

    def part(n: Column, length: Column) -> Column:
        return F.struct(length.alias("length"), n.alias("n_matched"), (n / length).alias("share"))

    def longest_from(place: Column, i: Column) -> Column:
        ends = F.transform(F.slice(same, i + 1, F.size(same)), lambda end, k: part(k + 1, end - place + 1))
        return F.array_max(F.filter(ends, lambda p: (p["length"] >= STRETCH) & (p["share"] >= alike)))

    whole = part(F.size(same), size)
    return F.when(whole["share"] >= F.when(size < TOLERANT, 1.0).otherwise(alike), whole).when(F.size(same) >= alike * STRETCH, F.array_max(F.transform(same, longest_from)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, alike: float = ALIKE) -> DataFrame:
    """(doc_id, item_id, start_word, n_matched, share) for every benchmark item found in a document.

    An item is found if the document holds at least `alike` of its words at one
    alignment, or of a part of at least STRETCH words; n_matched and share tell
    how many words of the item or part are the same. start_word is where the item
    begins at the best alignment, and negative if its beginning is cut off. Items
    of fewer than TOLERANT words are found word for word; those of fewer than
    SHORTEST words and null or empty texts match nothing. Documents without doc_id
    aren't searched.
    """
    items = stored(benchmark.select("item_id", _hashed("text").alias("words")).where(F.size("words") >= SHORTEST).distinct(), "items")
    item_pairs = _pairs(items.select(F.struct("item_id", F.size("words").alias("size")).alias("item"), "words"), "item")
    index = _seeds(item_pairs, "item").select("item", F.col("start").alias("item_start"), "seed")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    pairs = _pairs(texts.select("doc_id", _hashed("text").alias("words")), "doc_id")
    n_index = n_words * len(SHAPES)
    if n_index <= BROADCAST_ROWS:
        known = pairs.join(F.broadcast(item_pairs.select("pair").distinct()), "pair", "left_semi")
        index, seeds = F.broadcast(index), _seeds(known, "doc_id")
    else:
        index = stored(index, "benchmark-seeds")
        seeds = _known_seeds(_seeds(pairs, "doc_id"), index, n_index)
    hits = seeds.join(index, "seed").select("doc_id", "item.item_id", "item.size", (F.col("start") - F.col("item_start")).alias("start_word"))
    hits = stored(hits.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "size", "start_word")).alias("hits")), "hits")

    # Only the words beside the item go on, so a long document isn't copied for each of its hits.
    before = F.least("hit.start_word", F.lit(0))
    beside = F.slice("words", F.greatest("hit.start_word", F.lit(0)) + 1, F.col("hit.size") + before)
    near = texts.join(hits, "doc_id").select("doc_id", _hashed("text").alias("words"), "hits")
    near = near.select("doc_id", "words", F.explode("hits").alias("hit"))
    near = near.select("doc_id", "hit.item_id", "hit.size", "hit.start_word", before.alias("before"), beside.alias("beside"))
    item = items.select("item_id", F.col("words").alias("item"), F.size("words").alias("size"))
    same = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.get("beside", i + F.col("before")) == F.get("item", i))
    compared = near.join(F.broadcast(item) if n_words <= ITEM_WORDS else item, ["item_id", "size"]).select("doc_id", "item_id", "size", "start_word", same.alias("same"))
    checked = compared.select("doc_id", "item_id", "start_word", _overlap(F.col("same"), F.col("size"), alike).alias("o")).where("o is not null")
    best = F.max(F.struct("o.n_matched", "o.share", (-F.col("start_word")).alias("before"))).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_matched", "best.share")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    leaking = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking")
    return docs.join(small(leaking), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table that the documents in `folder` hold."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
