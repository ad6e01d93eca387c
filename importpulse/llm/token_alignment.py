"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

A text is encoded twice, by a byte-level vocabulary (A) and by a sentencepiece
model with byte fallback (B). The spans that both libraries report are coarse
cuts: wherever both begin a token at the same character, the text falls apart.
Tokens that hold only part of a character share its span; there the decoded
bytes tell where they end. What lies between two cuts is a group, and every
token of A in it is linked with every token of B in it.

No token of either vocabulary crosses from a word into the white space after
it, so both encodings of a text are those of its words, one after the other. Nor
does one cross from a letter into a sign after it, which splits new words into
parts that are often known. A worker remembers the words and parts it has aligned.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from importpulse.llm.common import BROADCAST_ROWS, read, stored
from importpulse.llm.token_counts import TokenCounter

REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
_WORD = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
# White space before a space or at the end, where words can't be told by their spaces alone.
_UNEVEN = re.compile(r"\s(?: |\Z)")
_PART = re.compile(r"(?<=[A-Za-z])(?=[!-/:-@\[-^`{-~])|(?<=[!-~])(?=\n.)", re.DOTALL)
# Stands before a part that begins inside a word, because an encoded text begins with a space.
_LEAD = " a"
# An id pair is stored as one number: the id of A above these bits, that of B in them.
ID_BITS = 24


class Aligned(NamedTuple):
    """A piece of text: token counts, groups as text, and its linked id pairs, each followed by a number of links."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class TokenAligner:
    """Aligns texts by the JSON text of a byte-level tokenizer file and the bytes of a sentencepiece model."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        definition = json.loads(byte_level_json)
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = {c: b for b, c in TokenCounter._byte_letters().items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        splits = (definition.get("pre_tokenizer") or {}).get("use_regex", False)
        self.by_word = splits and not any("▁" in p.lstrip("▁") for p in pieces)
        spelled = [p for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        self.by_part = self.by_word and not any(_PART.search(p) or "\n" in p for p in spelled)
        # Every id with each sign that can follow it in the text of a group.
        self.written = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for sign in ",|;"]
        self.recent: dict[str, Aligned | None] = {}
        self.earlier: dict[str, Aligned | None] = {}

    def align(self, texts: Sequence[str | None]) -> list[list[Aligned]]:
        """The aligned pieces of each text; none for an empty text or one that a tokenizer changes."""
        split = [(_words(" " + text) if self.by_word else [" " + text]) if text else [] for text in texts]
        known = self._known(set(chain.from_iterable(split)))
        found = [list(map(known.__getitem__, pieces)) for pieces in split]
        return [[] if None in pieces else pieces for pieces in found] if None in known.values() else found

    def _known(self, pieces: set[str]) -> dict[str, Aligned | None]:
        if len(self.recent) > REMEMBERED:
            self.earlier, self.recent = self.recent, {}
        known, new = self._remembered(pieces)
        parts = {piece: _PART.split(piece) if self.by_part and not piece[1:].isalnum() else [piece] for piece in new}
        of_part, new = self._remembered({part for some in parts.values() for part in some})
        # New parts are encoded together, except the ends of texts that end with white space.
        alone = [part for part in new if part[-1].isspace()] if self.by_word else new
        joined = [part for part in new if not part[-1].isspace()] if self.by_word else []
        for some in [*([part] for part in alone), *(joined[at : at + 1000] for at in range(0, len(joined), 1000))]:
            of_part.update(zip(some, self._aligned(some), strict=True))
        known.update((piece, of_part[some[0]] if len(some) == 1 else _joined([of_part[part] for part in some])) for piece, some in parts.items())
        self.recent.update((piece, found[piece]) for found, some in ((of_part, new), (known, parts)) for piece in some if len(piece) <= LONGEST_REMEMBERED)
        return known

    def _remembered(self, pieces: set[str]) -> tuple[dict[str, Aligned | None], list[str]]:
        """The pieces aligned before, and the others."""
        known = {piece: self.recent[piece] for piece in self.recent.keys() & pieces}
        again = {piece: self.earlier[piece] for piece in self.earlier.keys() & pieces.difference(known)}
        self.recent.update(again)
        known.update(again)
        return known, list(pieces.difference(known))

    def _aligned(self, pieces: list[str]) -> list[Aligned | None]:
        """The pieces aligned one by one; None where the tokens don't spell a piece."""
        led = [part for piece in pieces for part in ((piece,) if piece[0] == " " else (_LEAD, piece))]
        text = "".join(led)
        data = text.encode("utf-8", "replace")
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        spans = np.array([number for token in b for number in (token.id, token.begin, token.end)]).reshape(-1, 3)
        a_ids, b_ids = a.ids, spans[:, 0].tolist()
        if b"".join([self.a_bytes[i] for i in a_ids]) != data or b"".join([self.b_bytes[i] for i in b_ids]) != data:
            half = len(pieces) // 2
            return [*self._aligned(pieces[:half]), *self._aligned(pieces[half:])] if half else [None]
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        a_spans = at[np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)]  # A counts characters, B bytes
        # B was given the text without its first space, which it adds itself.
        b_spans = spans[:, 1:] + 1
        b_spans[0, 0] = 0
        a_whole, b_whole = _whole_starts(a_spans), _whole_starts(b_spans)
        _, i, j = np.intersect1d(a_spans[a_whole, 0], b_spans[b_whole, 0], assume_unique=True, return_indices=True)
        cuts = np.stack([a_whole[i], b_whole[j]], axis=1)
        if len(a_whole) < len(a_ids) or len(b_whole) < len(b_ids):
            cuts = self._refined(cuts, a_ids, b_ids)
        cuts = np.concatenate([cuts, [(len(a_ids), len(b_ids))]])
        begins = a_spans[cuts[:-1, 0], 0]
        firsts = np.append(np.searchsorted(begins, at[np.cumsum([0, *map(len, led[:-1])])]), len(begins))
        written, links, ends = self._groups(cuts, np.array(a_ids), spans[:, 0])
        at_cut = cuts[firsts]
        places, ends = at_cut.sum(axis=1).tolist(), ends[firsts].tolist()
        found = []
        for (n_a, n_b), i, j, low, high in zip(np.diff(at_cut, axis=0).tolist(), places, places[1:], ends, ends[1:]):
            found.append(Aligned(n_a, n_b, "".join(written[i:j])[:-1], links[low:high]))
        return found if len(led) == len(pieces) else [aligned for aligned, follower in zip(found, [*led[1:], " "]) if follower[0] == " "]

    def _refined(self, cuts: np.ndarray, a_ids: list[int], b_ids: list[int]) -> np.ndarray:
        """`cuts` and those inside characters, found by the decoded bytes of the tokens between them."""
        found, ends = [], np.concatenate([cuts[1:], [(len(a_ids), len(b_ids))]])
        several = (ends - cuts > 1).all(axis=1)
        for i, j, k, m in np.concatenate([cuts, ends], axis=1)[several].tolist():
            places = dict(zip(accumulate(len(self.b_bytes[x]) for x in b_ids[j : m - 1]), range(j + 1, m)))
            inner = accumulate(len(self.a_bytes[x]) for x in a_ids[i : k - 1])
            found += [(n, places[end]) for n, end in enumerate(inner, i + 1) if end in places]
        return np.unique(np.concatenate([cuts, found]), axis=0) if found else cuts

    def _groups(self, cuts: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[list[str], bytes, np.ndarray]:
        """The ids of all groups as text, each with the sign after it, the links of all groups, and where those of each group begin."""
        starts, widths = cuts[:-1], np.diff(cuts, axis=0)
        # A group's ids of A stand before those of B; the last of each have signs of their own.
        numbers = np.arange(len(widths))
        signs = np.zeros(len(a_ids) + len(b_ids), np.int64)
        signs[cuts[1:, 0] + starts[:, 1] - 1], signs[cuts[1:].sum(axis=1) - 1] = 1, 2
        signs[np.arange(len(a_ids)) + starts[np.repeat(numbers, widths[:, 0]), 1]] += 3 * a_ids
        signs[np.arange(len(b_ids)) + cuts[np.repeat(numbers, widths[:, 1]) + 1, 0]] += 3 * b_ids
        larger, sizes = {}, widths.prod(axis=1)
        for g in np.flatnonzero(sizes >= 100).tolist():  # equal ids are linked many times
            (i, j), (k, m) = cuts[g : g + 2].tolist()
            theirs = Counter(b_ids[j:m].tolist()).items()
            larger[g] = [(x << ID_BITS | y, n * times) for x, n in Counter(a_ids[i:k].tolist()).items() for y, times in theirs]
            sizes[g] = len(larger[g])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        group = np.repeat(numbers, sizes)
        ours, theirs = np.divmod(np.arange(ends[-1]) - ends[group], widths[group, 1])
        links = np.ones((ends[-1], 2), np.int64)
        links[:, 0] = a_ids[starts[group, 0] + ours] << ID_BITS | b_ids[starts[group, 1] + theirs]
        for g, some in larger.items():
            links[ends[g] : ends[g + 1]] = some
        return list(map(self.written.__getitem__, signs.tolist())), links.tobytes(), ends * links.itemsize * 2


def _words(text: str) -> list[str]:
    """The words of `text`, which begins with a space, each with the space before it."""
    if "\0" in text or _UNEVEN.search(text):
        return _WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


def _joined(parts: list[Aligned | None]) -> Aligned | None:
    if None in parts:
        return None
    n_a, n_b, groups, links = zip(*parts)
    return Aligned(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))


def _whole_starts(spans: np.ndarray) -> np.ndarray:
    """Numbers of the tokens that begin a place of their own, which no token before them reaches into."""
    reached = np.concatenate([[0], np.maximum.accumulate(spans[:-1, 1])])
    return np.flatnonzero((spans[:, 0] >= reached) & np.concatenate([[True], spans[1:, 0] != spans[:-1, 0]]))


_ALIGNERS: dict[str, TokenAligner] = {}


def _linked(aligner: TokenAligner, texts: pd.Series) -> pd.DataFrame:
    """Token counts, groups, distinct id pairs and their numbers of links for each text.

    Remembered words hold no cycles, and the garbage collector would go through
    them again and again. So it rests meanwhile and leaves them out afterwards.
    """
    rows = []
    gc.disable()
    try:
        for at in range(0, len(texts), 250):
            for pieces in aligner.align(texts.iloc[at : at + 250].tolist()):
                n_a, n_b, groups, links = zip(*pieces) if pieces else ((),) * 4
                links = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2)
                pairs, where = np.unique(links[:, 0], return_inverse=True)
                times = np.zeros(len(pairs), np.int64)
                np.add.at(times, where, links[:, 1])
                rows.append((sum(n_a), sum(n_b), ";".join(groups), pairs, times))
    finally:
        gc.freeze()
        gc.enable()
    return pd.DataFrame(rows, columns=["n_a", "n_b", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, groups, pairs and times for every row of `docs`.

    `groups` lists the groups in order as `a1,a2|b1;a3|b2,b3`, by token ids of the
    text with a space before it. `pairs` holds the distinct linked ids, as
    `a << ID_BITS | b`, and `times` how often each is linked. A null or empty
    text has no tokens, nor has one whose tokens of either kind don't spell it,
    because a tokenizer replaced some of it. Strings of special tokens are text.
    """
    sources = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    @F.pandas_udf("n_a long, n_b long, groups string, pairs array<long>, times array<long>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        name = hashlib.sha256(sources.value[0].encode() + sources.value[1]).hexdigest() if not _ALIGNERS else next(iter(_ALIGNERS))
        if name not in _ALIGNERS:
            _ALIGNERS[name] = TokenAligner(*sources.value)
        return _linked(_ALIGNERS[name], texts)

    return docs.select("doc_id", aligned("text").alias("t")).select("doc_id", "t.*")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best) for every id pair: in how many rows of `aligned` it is linked.

    `best` marks the pairs with the highest count of their id of A, ties included.
    """
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")), "link-counts")
    # One row for each id of a vocabulary, so this side stays small.
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n_docs").alias("highest"))
    marked = counts.join(F.broadcast(highest), F.shiftright("pair", ID_BITS) == F.col("a"))
    return marked.select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """(row, n_best, count_sum) for the rows of `aligned` that have links.

    n_best is the number of links whose pair is `best`, count_sum the sum of
    n_docs over the links. Pairs in many documents are looked up in a table of at
    most `rows` rows that every task holds. The others are joined by a shuffle,
    in which no pair is frequent.
    """
    counts = stored(counts, "marked-links")
    by_size = counts.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("power")).count().collect()
    least, held = 64, 0
    for power, n in sorted(((r["power"], r["count"]) for r in by_size), reverse=True):
        held += n
        if held > rows:
            break
        least = power
    frequent, rare = counts.where(F.col("n_docs") >= F.lit(2.0) ** least), counts.where(F.col("n_docs") < F.lit(2.0) ** least)
    links = aligned.select("row", F.explode(F.arrays_zip(F.col("pairs").alias("pair"), "times")).alias("l")).select("row", "l.pair", "l.times")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))

    support = summed(links.join(F.broadcast(frequent), "pair"))
    if held > rows:
        others = summed(links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair"))
        support = support.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return support


def alignment_digest(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """One row per document: token, group and link counts, their support in the corpus, and a hash of the groups.

    Repeated rows count as documents of their own. Without tokens all counts are
    zero and groups_sha256 is empty.
    """
    aligned = align_tokens(docs, byte_level_json, piece_model).select(
        "doc_id", "n_a", "n_b",
        F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1).cast("long").alias("n_groups"),
        F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_links"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "pairs", "times", F.monotonically_increasing_id().alias("row"),
    )
    aligned = stored(aligned, "aligned-tokens")
    support = link_support(aligned, link_counts(aligned))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the documents in `folder` between the two vocabularies in $TOKENIZER_DIR."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(vocabularies, "piece_bpe_32k.model"), "rb") as b:
        return alignment_digest(read(spark, folder, "documents"), a.read(), b.read())
