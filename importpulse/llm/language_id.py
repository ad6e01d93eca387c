"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for every two classes, over
hashed character trigrams. Related languages are thus told apart by machines
that saw nothing but them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from importpulse.llm.common import fold, mix, read, sample_per_class

SAMPLE = 1500  # documents of each language that the machines are fitted on
SIZE = 1024
BLOCK = 1 << 20
# ISO 639-1 codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt", "am"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def trigrams(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed trigram counts over the whole text."""
    counts = np.zeros(SIZE)
    for start in range(0, len(text), BLOCK):
        points = np.frombuffer(f" {text[start : start + BLOCK].lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        grams = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
        counts += np.bincount((mix(grams) & np.uint64(SIZE - 1)).astype(np.int64), minlength=SIZE)
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-9)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _vectors(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: trigrams(text or "").astype(np.float32))


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss for labels -1 and 1, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ weights) < 1
        part = x[active]
        new = np.linalg.solve(part.T @ part + np.eye(len(weights)) / cost, part.T @ y[active])
        done = np.abs(new - weights).max() < 1e-6
        weights = new
        if done:
            break
    return weights


class OneVersusOne:
    """Machines for every two classes; the class with most votes wins, then the larger margin."""

    def __init__(self, x: np.ndarray, classes: np.ndarray):
        self.names = sorted(set(classes))
        self.pairs = list(combinations(range(len(self.names)), 2))
        self.weights = np.zeros((x.shape[1], len(self.pairs)))
        for k, (i, j) in enumerate(self.pairs):
            first, second = classes == self.names[i], classes == self.names[j]
            either = first | second
            self.weights[:, k] = fit_machine(x[either], np.where(first[either], 1.0, -1.0))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class and a score from 0 to 1 for one vector."""
        if not self.pairs:
            return self.names[0], 1.0
        margins = x @ self.weights
        votes = np.zeros(len(self.names))
        least = np.full(len(self.names), np.inf)
        for margin, (i, j) in zip(margins, self.pairs, strict=True):
            votes[i if margin >= 0 else j] += 1
            least[i], least[j] = min(least[i], margin), min(least[j], -margin)
        best = max(range(len(votes)), key=lambda i: (votes[i], least[i]))
        return self.names[best], float(1 / (1 + np.exp(-4 * np.clip(least[best], -9, 9))))


class LanguageModel:
    """Family machines, and language machines for each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([_FAMILY.get(lang, lang) for lang in langs])
        self.family = OneVersusOne(x, families)
        self.within = {f: OneVersusOne(x[families == f], langs[families == f]) for f in self.family.names}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        x = trigrams(text)
        family, sure = self.family.predict(x)
        lang, surer = self.within[family].predict(x)
        return lang, sure * surer


def identify(docs: DataFrame, known: DataFrame, per_class: int = SAMPLE) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, learned from `known` (doc_id, text, lang).

    At most `per_class` documents of each non-null lang are fitted. A text that
    is null or has no letter is `und` with score 0, as is every text if nothing
    is known.
    """
    sample = F.broadcast(sample_per_class(known, "lang", per_class).select("doc_id"))
    rows = known.where("lang is not null").join(sample, "doc_id", "left_semi").select("lang", _vectors("text").alias("x")).toPandas()
    if not len(rows):
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(np.stack(rows.x).astype(float), rows.lang.to_numpy(str)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents in `folder`; one fold in four is held out from learning."""
    docs, held_out = read(spark, folder, "documents"), fold("doc_id", 4) == 2
    return identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
