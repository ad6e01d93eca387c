"""Text operators on small made-up rows: odd inputs, brute force and exact round trips."""

import os
import random
import re

import numpy as np
import pytest
from importpulse.llm import decontamination, language_id, license_scan, near_duplicates, quality, sketches, source_mixing, toxicity
from importpulse.llm.common import sample_per_class
from importpulse.session import WINDOW_GROUP_LIMIT_KEY
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, key string"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n)]


LONG = " ".join(words(1, 300))
NEAR = " ".join([*words(1, 300)[:-3], "other", "last", "words"])
QUOTE = " ".join(words(2, 70))
# Made-up rows with nulls, empty texts, copies, repeated rows and columns named like internal ones.
ROWS = [
    (1, LONG, "en", "a", 1, 0, "k"),
    (2, LONG, "en", "a", 1, 0, "k"),
    (3, NEAR, "en", None, 1, 0, "k"),
    (3, NEAR, "en", None, 1, 0, "k"),
    (4, None, None, "b", None, None, None),
    (5, "", "de", "b", 0, 0, ""),
    (None, "words without an id", "en", "b", 0, 0, ""),
    (7, " ".join(words(3, 80)) + " " + QUOTE, "de", "b", 0, 0, ""),
    (8, QUOTE + " " + " ".join(words(4, 90)), "de", "b", 0, 0, ""),
    (9, "MIT License. CC-BY 😀 cc by", "de", "b", 0, 0, ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), (None, None, True)} | {(i, i, True) for i in (4, 5, 7, 8, 9)}
    assert near_duplicates.near_duplicates(none).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9]


def test_near_duplicates_in_large_buckets_equal_brute_force(spark, monkeypatch):
    """Edits at both ends of one text give many groups that share buckets; small blocks make them meet piecewise."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 1000)
    base, draw = words(11, 120), random.Random(12)
    texts = []
    for i in range(150):
        head, tail = draw.randint(0, 16), draw.randint(0, 16)
        texts.append([*words(100 + i, head), *base[head : 120 - tail], *words(500 + i, tail)])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    near = [[b for b in range(150) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(150)]
    root = list(range(150))
    for _ in texts:
        root = [min(root[b] for b in near[a]) for a in range(150)]
    assert len(set(root)) > 1
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()} == dict(enumerate(root))


def test_leaks_tolerate_replaced_words(spark, docs, none):
    item = QUOTE.split()
    item[5::12] = ["replaced"] * len(item[5::12])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(words(9, 40)))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(7, 1, 80), (8, 1, 0)}
    assert decontamination.drop_leaks(docs, benchmark).count() == len(ROWS) - 2
    assert decontamination.find_leaks(none, benchmark).count() == 0


def test_leaks_with_few_or_scattered_replaced_words(spark):
    """Short items with replaced words, parts of long items and items with an added word are found; chance likeness isn't."""
    item, long_item, around = words(21, 16), words(22, 59), words(23, 40)
    texts = [[*around, *item[:7], "replaced", *item[8:], *around]]
    texts += [[*around[:k], *(w if i % 5 in (0, 2, 3) else "replaced" for i, w in enumerate(item)), *around] for k in range(4)]
    texts += [[*around, *long_item[10:45], *around], [*around, *long_item[:30], "added", *long_item[30:], *around]]
    texts += [[*around, *long_item[10:18], *around], [*long_item[::-1], *item[::-1]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_matched) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): (40, 15)} | {(k + 1, 1): (k, 10) for k in range(4)} | {(5, 2): (30, 35), (6, 2): (40, 30)}


def test_short_leaks_are_found_word_for_word(spark):
    around = words(31, 40)
    texts = [[*around, *"what is the capital of France".split()], [*around, *"what is the capital of Spain".split()], ["the", "capital", "of"], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = [(1, "What is the capital of France?"), (2, "the capital of"), (3, "is the capital of")]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 1, 40), (0, 3, 41), (1, 3, 41)}


def test_every_shape_finds_its_four_words(spark):
    """Texts that share only the words of one shape, up to both their ends, share a seed at the right distance."""
    shapes = list(enumerate(decontamination.SHAPES))
    items = [(i, [10 * k + 1 if c == "1" else 10 * k + 2 for k, c in enumerate(shape)]) for i, shape in shapes]
    texts = [(i, [7, 8, 9, *(10 * k + 1 if c == "1" else 10 * k + 3 for k, c in enumerate(shape))]) for i, shape in shapes]
    item, text = (decontamination._seeds(decontamination._pairs(spark.createDataFrame(rows, "id int, words array<long>"), "id"), "id") for rows in (items, texts))
    hits = text.join(item.withColumnRenamed("start", "item_start"), ["id", "seed"])
    assert {(r.id, r.start - r.item_start) for r in hits.collect()} == {(i, 3) for i, _ in shapes}


def test_leak_search_splits_each_text_once(spark, docs, monkeypatch):
    """Words are split once to look for seeds, and then only in documents with a hit; odd rows match nothing."""
    plans, stored = {}, decontamination.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(decontamination, "stored", noted)
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(1, QUOTE), (1, QUOTE), (2, ""), (None, LONG)], "item_id long, text string"))
    assert plans["hits"].count("split(") == 1
    assert "LeftSemi" in plans["hits"]
    last = leaks._jdf.queryExecution().optimizedPlan().toString()
    assert last.index("split(") < last.index("Join Inner, (doc_id")
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_matched) for r in leaks.collect()) == [(7, 1, 80, 70), (8, 1, 0, 70)]


def test_large_benchmark_gives_the_same_leaks(spark, monkeypatch):
    """Beyond the size that is sent to every task, few seeds that the benchmark lacks are shuffled, and no leak is lost."""
    items = [words(100 + i, 20 + i) for i in range(60)]
    texts = [[*words(300 + i, 50), *item[: 15 + i % 9], *words(400 + i, 50)] for i, item in enumerate(items)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    want = sorted(decontamination.find_leaks(docs, benchmark).collect())
    assert {r.doc_id for r in want} == set(range(60))
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 10)
    assert sorted(decontamination.find_leaks(docs, benchmark).collect()) == want

    index = spark.range(100_000).select(F.xxhash64("id").alias("seed"))
    others = spark.range(100_000, 200_000).select(F.xxhash64("id").alias("seed"))
    assert decontamination._known_seeds(index, index, 100_000).count() == 100_000
    assert decontamination._known_seeds(others, index, 100_000).count() < 3000


def test_license_digest(docs, none):
    row = license_scan.license_digest(docs.where("doc_id = 9")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (7, 2, 2, 5, "cc-by", "cc-by,mit")
    assert license_scan.license_digest(docs).count() == len(ROWS) and license_scan.license_digest(none).count() == 0


def test_license_inside_a_longer_name_is_suppressed(spark):
    text = "GNU Lesser General Public License v2.1 or the GNU General Public License v3"
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.label for r in rows] == ["lgpl-2.1", "gpl-3.0"]


def spelled_out(pattern):
    """Texts that a license pattern matches, one for each choice of its groups."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        choices = [*group[1].split("|"), *([""] if group[2] else [])]
        return [text for choice in choices for text in spelled_out(pattern[: group.start()] + choice + pattern[group.end() :])]
    return [re.sub(r"\[(.)[^]]*\]|\\(.)|(.)\?", lambda m: m[1] or m[2] or m[3], pattern)]


def test_every_license_rule_is_reached(spark):
    rows = []
    for label, spdx, name, _ in license_scan.LICENSES:
        rows += [(label, f"SPDX-License-Identifier: {text}") for text in spelled_out(spdx)] + [(label, text) for text in spelled_out(name)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, label string, text string")
    found = {(r.doc_id, r.label) for r in license_scan.scan_licenses(table).collect()}
    assert [row for i, row in enumerate(rows) if (i, row[0]) not in found] == []


def test_licenses_are_known_by_their_texts(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the Software), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
        "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "": "With permission of the authors, who are not liable, copies were permitted.",
    }
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts.items())], "doc_id long, label string, text string")
    assert {r.doc_id: r.labels for r in license_scan.license_digest(table).collect()} == dict(enumerate(texts))


def test_fingerprints(docs, none):
    rows = {r.doc_id: r for r in sketches.fingerprints(docs).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint != rows[7].fingerprint
    assert rows[2].near_next == 1.0 and rows[4].fingerprint == "" and 0.1 < rows[7].near_edited < 0.7
    assert sketches.fingerprints(none).count() == 0


def test_sketches_merge_and_estimate_containment():
    part, whole = " ".join(words(5, 900)), " ".join(words(5, 900) + words(6, 20_000))
    a, b, rest = map(sketches.sketch, (part, whole, " ".join(words(6, 20_000))))
    assert sketches.containment(a, b) > 0.97 and sketches.containment(b, a) < 0.15
    assert len(np.setxor1d(sketches.merge(a, rest), b)) <= 3


def test_mixture_follows_the_weights(spark, none):
    rows = spark.range(6000).selectExpr("id doc_id", "cast(id as string) text", "if(id % 6 = 0, 'small', 'large') source")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(rows, weights)
    counts = dict(mixed.groupBy("source").count().collect())
    assert all(abs(n - 3000) < 250 for n in counts.values()) and mixed.agg({"copy": "max"}).first()[0] > 4
    assert source_mixing.mix_sources(none, weights).count() == 0


def test_mixing_keeps_other_columns(spark):
    rows = spark.range(200).selectExpr("id doc_id", "cast(id as string) text", "if(id % 9 = 0, null, 's') source", "-id times", "-id place", "-id rate", "-id goal", "-id row", "-id n")
    mixed = source_mixing.mix_sources(rows, source_mixing.size_weights(rows))
    assert mixed.columns == [*rows.columns, "copy"] and mixed.where("source is null").count() > 0
    assert mixed.where("times + doc_id <> 0 or place <> times or rate <> times or goal <> times or row <> times or n <> times").count() == 0


def test_samples_hold_the_smallest_hashes_of_each_class(spark):
    rows = spark.range(30_000).selectExpr("id doc_id", "if(id % 100 = 0, 'rare', 'common') label")
    hashed = rows.select("label", "doc_id", F.xxhash64("doc_id").alias("h")).collect()
    for label in ("rare", "common"):
        want = {i for _, i in sorted((r.h, r.doc_id) for r in hashed if r.label == label)[:500]}
        assert {r.doc_id for r in sample_per_class(rows, "label", 500).where(F.col("label") == label).collect()} == want


def test_large_means_are_drawn_whole(spark):
    counts = spark.range(400).select(source_mixing.repetitions(F.lit(2000.0), 1, "id").alias("n"))
    mean, spread = counts.agg(F.avg("n"), F.stddev("n")).first()
    assert abs(mean - 2000) < 10 and abs(spread - 2000**0.5) < 8


def test_hidden_letters_count_in_every_block(monkeypatch):
    # Made-up insults with digits and signs in place of letters.
    assert toxicity.measures("you st0pid b@stard", frozenset())[-1] == 0.5
    monkeypatch.setattr(toxicity, "BLOCK", 10)
    assert toxicity.measures("a st0pid  plain one b@d", frozenset())[-1] > toxicity.measures("a st0pid  plain one bad", frozenset())[-1] > 0


def test_quality_cut_follows_the_rejected_share_of_the_corpus():
    """Labels are half rejected, the corpus a tenth; the classes overlap."""
    draw = np.random.default_rng(3)
    good, bad = draw.normal(2, 1, 4000), draw.normal(-2, 1, 4000)
    at = quality.dividing_score(good, bad)
    corpus = np.concatenate([draw.normal(2, 1, 90_000), draw.normal(-2, 1, 10_000)])
    assert abs(quality.rejected_share(good, bad, at, (corpus < at).mean()) - 0.1) < 0.01


def test_samples_are_cut_before_the_shuffle(spark):
    limit = spark.conf.get(WINDOW_GROUP_LIMIT_KEY)
    spark.conf.set(WINDOW_GROUP_LIMIT_KEY, "1000")
    try:
        sample = sample_per_class(spark.range(20_000).selectExpr("id doc_id", "id % 2 label"), "label", 6000)
        assert "WindowGroupLimit" in sample._jdf.queryExecution().toString()
    finally:
        spark.conf.set(WINDOW_GROUP_LIMIT_KEY, limit)


def test_classifiers_on_held_out_rows(spark, docs):
    # Made-up texts: prose or strings of signs; some with insults.

    rows = [(i, " ".join(w + ("" if i % 3 else "%%%") for w in words(i, 60)) + (" you idiot moron" if i % 4 == 0 else ""), int(i % 3 > 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    held = table.where("doc_id >= 300")
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = score(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", label)).join(held, "doc_id")
        assert got.where(f"predicted = {label}").count() >= 95
        assert score(docs, table.select("doc_id", label).limit(0)).count() == len(ROWS)


def test_language_families_and_unknown_texts(spark, docs):
    # Made-up texts over letters typical of each language.
    letters = {"en": "theway", "de": "schußü", "fr": "éèaouq"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(letters[lang], k=5)) for k in range(30)), lang) for i in range(90) for lang in [list(letters)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(table, table.where("doc_id < 60")).join(table, "doc_id")
    assert got.where("lang_pred = lang").count() == 90
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, table).collect()}
    assert odd[4] == odd[5] == "und" and odd[1] in letters


def test_token_counts_equal_the_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    from importpulse.llm.token_counts import TokenCounter

    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    counter, short = TokenCounter(definition), TokenCounter(definition, chunk=120, overlap=8)
    for text in [LONG, "x" * 900, "It's é ß İ 12a <|endoftext|>, don't!! " * 30, "a\x1cb   c", "", " ", "中文 字符。" * 90, "中文字符，没有空格。" * 90, "aGVsbG8/d29ybGQ+Zm9v" * 60, "e\u0301a\u0308<|endoftext|>b2" * 70]:
        expected = len(counter.tokenizer.encode(text, add_special_tokens=False))
        assert counter.count(text) == short.count(text) == expected
