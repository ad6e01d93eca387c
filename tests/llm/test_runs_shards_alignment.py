"""Periodic runs, shards and token alignment against brute force, on made-up rows."""

import gc
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from importpulse.llm import periodic_runs, sharding
from pyspark.sql import functions as F

ODD = "doc_id long, text string, runs string, row string, shard int, pair long"
# Made-up rows: nulls, empty texts, repeated rows, and columns named like internal ones.
ROWS = [(1, None, "a", "b", 7, 1), (2, "", "a", "b", 7, 1), (3, "héllo 中文  x\n", "a", None, 7, 1), (3, "héllo 中文  x\n", "a", None, 7, 1), (None, "a b", None, "b", None, 1), (6, "\t \x0b", "a", "b", 7, 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, ODD)


def runs_by_hand(words, shortest):
    """Every maximal stretch with a period, tried one period after the other."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(shortest, 2 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(600):
        n, letters = draw.randint(0, 150), draw.choice([1, 2, 3, 9])
        words = [draw.randrange(letters) for _ in range(n)]
        for _ in range(draw.randint(0, 3)):
            if n > 4:
                period, first = draw.randint(1, n // 3 + 1), draw.randrange(n)
                for i in range(first + period, draw.randint(first, n)):
                    words[i] = words[i - period]
        shortest = draw.choice([2, 5, 12])
        assert periodic_runs.find_runs(np.array(words, np.int64), shortest).tolist() == [list(r) for r in runs_by_hand(words, shortest)]


def test_long_texts_are_searched_like_short_ones(monkeypatch):
    draw = np.random.default_rng(2)
    words = np.concatenate([draw.integers(0, 40, 300), np.tile(draw.integers(0, 40, 25), 9), draw.integers(0, 2, 400), np.zeros(60, np.int64)])
    expected = periodic_runs.find_runs(words).tolist()
    assert expected == [list(r) for r in runs_by_hand(words.tolist(), 12)]
    monkeypatch.setattr(periodic_runs, "SHORT", 10)
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 100)
    assert periodic_runs.find_runs(words).tolist() == expected


def test_repetitions_are_collapsed(spark, odd):
    text = "x  " + "A a b\n" * 6 + "y"
    row = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 18, 3)] and row.collapsed == "x A a b y"
    got = Counter((r.doc_id, len(r.runs), r.collapsed) for r in periodic_runs.periodic_runs(odd).collect())
    assert got == Counter([(1, 0, ""), (2, 0, ""), (3, 0, "héllo 中文 x"), (3, 0, "héllo 中文 x"), (None, 0, "a b"), (6, 0, "")])
    assert periodic_runs.collapse_runs(odd.limit(0)).count() == 0


def jump_by_hand(key, shards):
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_shards_grow_into_the_new_one_only():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    before = sharding.jump_hash(keys, 1)
    for shards in (2, 3, 8, 9, 100, 101):
        after = sharding.jump_hash(keys, shards)
        assert after[:200].tolist() == [jump_by_hand(int(k), shards) for k in keys[:200]]
        assert np.bincount(after, minlength=shards).min() > 0.6 * len(keys) / shards
        if shards - before.max() == 2:
            assert set(after[after != before]) == {shards - 1}
        before = after
    with pytest.raises(ValueError):
        sharding.jump_hash(keys, 0)


def test_slots_have_no_gaps(spark, odd):
    many = spark.range(0, 5000, 1, 13).selectExpr("if(id % 3 = 0, 0, id) doc_id", "repeat('é', cast(id % 4 as int)) text")
    slots = defaultdict(list)
    for r in sharding.shard_digest(many).collect():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, sharding.SHARDS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 5000
    assert sorted((r.doc_id or 0, r["size"]) for r in sharding.shard_digest(odd).collect()) == [(0, 4), (1, 1), (2, 1), (3, 18), (3, 18), (6, 4)]
    assert sharding.shard_digest(odd.limit(0)).count() == 0


def test_written_shards_hold_every_row(spark, odd, scratch):
    sharding.write_shards(odd, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter(map(tuple, back.select(odd.columns).collect())) == Counter(ROWS)
    assert back.where(F.col("shard_") != sharding.shard_of(sharding.SHARDS, "doc_id")).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_by_hand(aligner, text):
    """Groups from both encodings of the whole text, by the ends of the tokens' bytes alone."""
    if not text:
        return []
    ids = [aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)]
    spelled = [[table[i] for i in some] for table, some in zip((aligner.a_bytes, aligner.b_bytes), ids)]
    if {b"".join(s) for s in spelled} != {(" " + text).encode()}:
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((ids[0][i:k], ids[1][j:m]))
        i, j = k, m
    return groups


TEXTS = [
    None, "", " ", "a  b\n\nc  ", "\nabc", "a ", "x▁y", "𓀀𓀀 é́ñ 中文字。 </s><|endoftext|> <0x0A>", "\x00\x01 \x1c a\u3000 b", "\u00a0a \u180e  b",
    "====== ======= -- " * 9, "x" * 2000, "ab" * 300 + "é" * 200, "🤦🏽‍♂️ " * 5, "'s 're don't  'll\t\tif x:\r\n\t\treturn  1", "the cat and the hat", "the cat and the hat",
]


def test_alignment_equals_brute_force(spark, vocabularies, monkeypatch):
    from importpulse.llm import token_alignment

    aligner = token_alignment.TokenAligner(*vocabularies)
    groups = [aligned_by_hand(aligner, text) for text in TEXTS]
    assert not groups[6] and all(groups[7:])
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    docs = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    expected = {
        i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), n.total(), sum(k for p, k in n.items() if docs[p] == highest[p[0]]), sum(docs[p] * k for p, k in n.items()))
        for i, (g, n) in enumerate(zip(groups, links))
    }
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, row int, pairs string")
    rows = token_alignment.alignment_digest(table, *vocabularies).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == expected
    listed = {r.doc_id: r.groups for r in token_alignment.align_tokens(table, *vocabularies).collect()}
    assert listed == {i: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for i, g in enumerate(groups)}
    # With room for ten pairs only, the others are joined by a shuffle.
    aligned = token_alignment.align_tokens(table, *vocabularies).withColumn("row", F.col("doc_id"))
    support = token_alignment.link_support(aligned, token_alignment.link_counts(aligned), rows=10).collect()
    assert {r.row: (r.n_best, r.count_sum) for r in support} == {i: e[4:] for i, e in expected.items() if e[0]}
    assert token_alignment.alignment_digest(table.limit(0), *vocabularies).count() == 0


def test_alignment_by_parts_equals_whole_texts(vocabularies):
    """Random strings of letters, signs, white space and rare characters, made up for the test."""
    from importpulse.llm.token_alignment import TokenAligner

    draw = random.Random(5)
    texts = ["".join(draw.choices("ab Ze.,'t!_\n\n  \r\t²é́ñ1$-≮😀語 ", k=draw.randint(1, 60))) for _ in range(1500)]
    by_part, whole = TokenAligner(*vocabularies), TokenAligner(*vocabularies)
    assert by_part.by_part
    whole.by_word = whole.by_part = False
    for ours, theirs in zip(by_part.align(texts), whole.align(texts), strict=True):
        assert ";".join(p.groups for p in ours) == ";".join(p.groups for p in theirs)
        assert (sum(p.n_a for p in ours), sum(p.n_b for p in ours)) == (sum(p.n_a for p in theirs), sum(p.n_b for p in theirs))
        assert b"".join(p.links for p in ours) == b"".join(p.links for p in theirs)


def test_words_keep_the_space_before_them():
    """Texts are split at single spaces; uneven white space, made up for the test, stays with the word before it."""
    from importpulse.llm import token_alignment

    assert token_alignment._words(" a b,\nc d") == [" a", " b,\nc", " d"]
    draw = random.Random(7)
    for text in [" ", "  ", " a ", *(" " + "".join(draw.choices("ab \n\0\x1c\u3000", k=draw.randint(1, 12))) for _ in range(3000))]:
        assert token_alignment._words(text) == token_alignment._WORD.split(text)


def test_remembered_words_are_left_out_of_garbage_collection(vocabularies):
    from importpulse.llm import token_alignment

    draw = random.Random(6)
    texts = pd.Series([" ".join("".join(draw.choices("abcdefghij", k=8)) for _ in range(100)) for _ in range(300)])
    aligner = token_alignment.TokenAligner(*vocabularies)
    gc.collect()
    before = gc.get_stats()
    try:
        token_alignment._linked(aligner, texts)
        assert gc.isenabled() and gc.get_stats()[1:] == before[1:]
        assert len(aligner.recent) > 20_000 and len(gc.get_objects()) < 20_000
    finally:
        gc.unfreeze()
