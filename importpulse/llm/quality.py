"""Document quality learned from preferences between pairs of documents.

Under the Bradley-Terry model, the chance that one document is preferred to
another is the logistic function of the difference of their scores. Scores are
linear in a few measures of the text's form, fitted by logistic loss on feature
differences of preferred and rejected documents. A quantile of the scores of
the whole corpus gives the cut: the share of rejected documents, estimated for
the corpus because labels may cover it unevenly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from importpulse.llm.common import fold, read, sample_per_class, small, stored, word_hashes

SAMPLE = 4000  # labelled documents of each class that the model is fitted on
ROUNDS = 8  # opponents that each preferred document meets
CUT = 0.3  # score that the quantile of rejected documents is mapped to
_KINDS = np.full(256, 5)  # other signs
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 0
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 4


def measures(text: str | None) -> list[float]:
    """Shares of capitals, digits, white space, punctuation and other signs; words: number, length, repetition; sentence ends."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.zeros(6)
    for start in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KINDS[data[start : start + (1 << 20)]], minlength=6)
    words = word_hashes(text)
    n, size = max(len(words), 1), max(len(data), 1)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    share = kinds[1:] / size
    signs = kinds[5] / n
    return [*share, min(signs, 3.0), np.log1p(len(words)), min(size / n, 40) / 10, 1 - len(np.unique(words)) / n, 1 - len(np.unique(pairs)) / max(len(pairs), 1), float(kinds[1] > kinds[0]), float(signs > 0.5)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _measures(texts: pd.Series) -> pd.Series:
    return texts.map(measures)


def fit_preferences(good: np.ndarray, bad: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights for which each good row scores above the bad rows it meets, by Newton's method."""
    meets = [(np.arange(len(good)), (np.arange(len(good)) * 7 + r * 101) % len(bad)) for r in range(ROUNDS)]
    gaps = np.concatenate([good[i] - bad[j] for i, j in meets])
    weights = np.zeros(gaps.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ lost / len(gaps) - penalty * weights
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / len(gaps) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def dividing_score(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best divides the labelled classes: most rejected and fewest good ones lie below it."""
    scores = np.unique(np.concatenate([good, bad]))
    middles = (scores[:-1] + scores[1:]) / 2 if len(scores) > 1 else scores
    gains = np.searchsorted(np.sort(bad), middles) / len(bad) - np.searchsorted(np.sort(good), middles) / len(good)
    best = np.flatnonzero(gains == gains.max())
    return float(middles[best[len(best) // 2]])


def rejected_share(good: np.ndarray, bad: np.ndarray, at: float, below: float) -> float:
    """Share of rejected documents in a corpus of which the share `below` scores less than `at`.

    The share below is a mixture of what both labelled classes have there, so it
    is solved for the part of the rejected class.
    """
    missed, found = float((good < at).mean()), float((bad < at).mean())
    return min(max((below - missed) / (found - missed), 0.0), 1.0) if found > missed else below


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`, learned from `labels` (doc_id, quality 0 or 1).

    At most `per_class` labelled documents of each class are fitted. The share
    of rejected documents in `docs`, taken as a quantile of all scores, is where
    predicted turns from 0 to 1; score is 0.3 there. Null and empty
    texts are scored like any other. If labels of one class are missing, every
    score is 0.5.
    """
    measured = stored(docs.select("doc_id", _measures("text").alias("x")), "measures")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = F.broadcast(sample_per_class(known, "quality", per_class))
    rows = measured.join(sample, "doc_id").select("quality", "x").toPandas()
    good, bad = (np.array(rows.x[rows.quality == q].tolist()) for q in (1, 0))
    if not len(good) or not len(bad):
        return measured.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    everyone = np.concatenate([good, bad])
    spread = everyone.std(axis=0) + 1e-6
    weights = fit_preferences(good / spread, bad / spread) / spread
    raw = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    scored = measured.select("doc_id", raw.alias("raw"))

    good, bad = good @ weights, bad @ weights
    at = dividing_score(good, bad)
    below = scored.agg(F.avg((F.col("raw") < at).cast("int"))).first()[0] or 0.0
    cut = scored.agg(F.percentile_approx("raw", rejected_share(good, bad, at, below), 10_000)).first()[0] or 0.0
    score = 1 / (1 + F.exp(-(F.col("raw") - F.lit(cut)) - F.lit(float(np.log(CUT / (1 - CUT))))))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the documents in `folder`; every fifth fold of ids is held out from learning."""
    held_out = fold("doc_id", 5) == 0
    labels = read(spark, folder, "labels").where(~held_out)
    return score_quality(read(spark, folder, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the classifier doesn't reject."""
    rejected = stored(score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct(), "rejected")
    return docs.join(small(rejected), "doc_id", "left_anti").select(docs.columns)
