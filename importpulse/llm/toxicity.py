"""Toxicity scores by gradient-boosted trees over a few dense measures of a text.

The measures are the density of listed and learned abusive terms, how often they
stand near a second-person pronoun, capitals, punctuation, and letters hidden
behind signs or digits. Isotonic regression turns the trees' output into
probabilities; it is fitted on documents that neither the terms nor the trees
were learned from.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.llm.common import fold, read, sample_per_class, stored

SAMPLE = 6000  # labelled documents of each class that are learned from
TERMS = 1000  # learned terms, those with the largest surplus of toxic documents
PARTS = 4  # one in so many of these documents is kept for calibration
CUT = 0.7
STEM = 5
BLOCK = 1 << 20
# Common English insults; labels add the terms of other languages and communities.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown", "dumb", "imbecile", "filth", "vermin")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine tu te toi ton vous votre tú ti usted ustedes vosotros".split())
_WORDS = re.compile(r"\w+")
_HIDDEN = re.compile(r"[^\W\d_]+[*@$#!0-9]+[^\W\d_]+")
_HIDING = re.compile(r"[*@$#!0-9]")  # every match of _HIDDEN holds one


def measures(text: str | None, terms: frozenset[str]) -> list[float]:
    """Dense measures of a text, which is read in blocks."""
    text = text or ""
    n = hits = near = capitals = signs = hidden = 0
    kinds: set[str] = set()
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK]
        words = _WORDS.findall(block.lower())
        found = [i for i, word in enumerate(words) if word in terms or word[:STEM] + "*" in terms]
        n += len(words)
        hits += len(found)
        kinds.update(words[i] for i in found)
        near += sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in found)
        capitals += sum(map(block.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        signs += sum(map(block.count, "!?*#$%&"))
        hidden += len(_HIDDEN.findall(block)) if _HIDING.search(block) else 0
    n, size = max(n, 1), max(len(text), 1)
    return [hits / n, math.log1p(hits), math.log1p(len(kinds)), near / n, capitals / size, signs / size, hidden / n]


def learn_terms(texts: DataFrame, surprise: float = 4.0, most: int = TERMS) -> list[str]:
    """Words, and stems marked with *, that toxic texts (toxic = 1) hold far more often than others.

    A term counts if the difference of its document counts, scaled to classes of
    equal size, exceeds `surprise` standard deviations and five in six of the
    documents with it are toxic. At most `most` terms are learned.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    sizes = dict(texts.groupBy("toxic").count().collect())
    scale = sizes.get(1, 0) / max(sizes.get(0, 0), 1)
    counted = (
        texts.select("toxic", F.explode(F.concat(words, stems)).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), (F.sum(1 - F.col("toxic")) * scale).alias("good"))
        .where((F.col("bad") - F.col("good")) / F.sqrt(F.col("bad") + F.col("good") + 1) > surprise)
        .where("bad > 5 * good and length(term) > 2")
    )
    return [row.term for row in counted.orderBy(F.desc(F.col("bad") - F.col("good")), "term").limit(most).collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`, learned from `labels` (doc_id, toxic 0 or 1).

    At most `per_class` labelled documents of each class are learned from; a
    quarter of them only calibrates the scores, unless it lacks a class.
    predicted is 1 from a score of 0.7 on. Null and empty texts are scored like
    any other. If labels of one class are missing, every score is 0.
    """
    known = stored(sample_per_class(labels.where("toxic in (0, 1)"), "toxic", per_class), "toxic-sample")
    texts = docs.join(F.broadcast(known), "doc_id").select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
    if texts.select("toxic").distinct().count() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(PARTS)), F.lit(PARTS)) == 0
    apart = texts.groupBy(calibrating).agg(F.count_distinct("toxic").alias("classes")).where("classes = 2").count() == 2
    fitting = ~calibrating if apart else F.lit(True)
    terms = frozenset([*INSULTS, *learn_terms(texts.where(fitting))])

    @F.pandas_udf("array<double>")
    def measured(column: pd.Series) -> pd.Series:
        return column.map(lambda text: measures(text, terms))

    rows = stored(docs.select("doc_id", measured("text").alias("x")), "toxic-measures")
    sample = rows.join(F.broadcast(known), "doc_id").select("doc_id", array_to_vector("x").alias("features"), F.col("toxic").cast("double").alias("label"))
    sample = stored(sample, "toxic-features").coalesce(4)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(sample.where(fitting))
    margin = vector_to_array("rawPrediction")[1]
    scale = IsotonicRegression(featuresCol="margin").fit(trees.transform(sample.where(calibrating) if apart else sample).select(margin.alias("margin"), "label"))
    scored = trees.transform(rows.select("doc_id", array_to_vector("x").alias("features"))).select("doc_id", margin.alias("margin"))
    scored = scale.transform(scored).select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents in `folder`; one fold in three is held out from learning."""
    held_out = fold("doc_id", 3) == 1
    labels = read(spark, folder, "labels").where(~held_out)
    return score_toxicity(read(spark, folder, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
