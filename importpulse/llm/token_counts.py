"""Token counts of whole documents, exactly as a tokenizer file defines them.

A huge text is encoded in overlapping chunks with token offsets. Inside the
overlap of two chunks the counts are spliced at a boundary that is stable: the end
of white space, or of letters before a digit or sign, which the pre-tokenizer
never matches across, where both encodings begin the same tokens. If an overlap
has none, it is widened, and then the chunk is doubled.

The words of ordinary texts recur constantly, so each worker remembers their
counts. White space separates them in any text, which makes the sum exact.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from importpulse.llm.common import read

CHUNK, OVERLAP = 65_536, 512
REMEMBERED = 500_000
# Pre-tokenizer of the vocabularies that keep a run of letters in one piece.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# str.split() takes these for white space; tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Places where a piece of the pre-tokenizer ends whatever stands before.
_BREAK = re.compile(r"\s+(?=\S)|(?<=[^\W\d_])(?=\d|[^\w\s])")
_WORD = re.compile(r"([^\W\d_]+)([.,;:!?)]*)")


class TokenCounter:
    """Counts the tokens of texts for one tokenizer, given as the JSON text of its file."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        steps = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = (json.loads(definition).get("normalizer") or {}).get("normalizers") or []
        self.by_word = steps[0].get("pattern") == {"Regex": LETTER_RUNS} and [step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"]
        self.bytes = self._byte_letters()
        self.counts: dict[str, int] = {}

    @staticmethod
    def _byte_letters() -> dict[int, str]:
        """The printable character that stands for each byte in byte-level vocabularies."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > self.chunk or not self.by_word or _SEPARATORS.search(text):
            return self._spliced(text)
        counts, total = self.counts, 0
        for word in text.split():
            n = counts.get(word)
            if n is None:
                if len(counts) >= REMEMBERED:
                    counts.clear()
                n = counts[word] = self._word(word)
            total += n
        return total

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _word(self, word: str) -> int:
        """Tokens of a word; letters with closing punctuation go straight to the model."""
        parts = _WORD.fullmatch(word)
        if not parts:
            return len(self._encode(word))
        letters = "".join(c.lower() for c in unicodedata.normalize("NFC", parts[1]))
        if not letters.isalpha():
            return len(self._encode(word))
        pieces = [letters.encode().decode("latin-1").translate(self.bytes), parts[2]]
        return sum(len(self.tokenizer.model.tokenize(piece)) for piece in pieces if piece)

    def _spliced(self, text: str) -> int:
        total, start, skip = 0, 0, 0  # tokens before `skip` were counted in the chunk before
        while True:
            end = min(start + self.chunk, len(text))
            offsets = self._encode(text[start:end]).offsets
            if end == len(text):
                return total + sum(start + a >= skip for a, _ in offsets)
            overlap = self.overlap
            while True:
                back = end - overlap
                if back <= max(start, skip):  # no stable boundary: take a longer chunk
                    end = min(2 * end - start, len(text))
                    offsets, overlap = self._encode(text[start:end]).offsets, self.overlap
                    if end == len(text):
                        return total + sum(start + a >= skip for a, _ in offsets)
                    continue
                cut = self._boundary(text, back, end, {start + a for a, _ in offsets})
                if cut is not None:
                    break
                overlap *= 2
            total += sum(skip <= start + a < cut for a, _ in offsets)
            start, skip = back, cut

    def _boundary(self, text: str, back: int, end: int, starts: set[int]) -> int | None:
        """A position in text[back:end] at a break from which both encodings agree.

        What stands before the first and after the last break may be cut, so it doesn't count.
        """
        breaks = [m.end() for m in _BREAK.finditer(text[back:end])]
        if len(breaks) < 2:
            return None
        again = {back + a for a, _ in self._encode(text[back:end]).offsets}
        low, high = back + breaks[0], back + breaks[-1]
        agreed = {a for a in again if low <= a < high} == {a for a in starts if low <= a < high}
        return low if agreed and low in again else None


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`.

    `tokenizer_json` is the content of a tokenizer file. Nothing is truncated or
    padded and no special tokens are added; special strings inside a text count
    as the tokenizer treats them. A null text has no bytes and no tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        key = hash(definition.value)
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(definition.value)
        return texts.map(_COUNTERS[key].count)

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents in `folder`, by the vocabulary in $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return count_tokens(read(spark, folder, "documents"), file.read())
