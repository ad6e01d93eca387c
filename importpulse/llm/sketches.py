"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Such sketches grow with their documents, so containment can be estimated between
very unequal ones, and the sketch of a union is the union of the sketches.
Shingles are runs of 16 characters. A document with few hashes below the
fraction keeps its FLOOR smallest ones, which makes sketches of short texts
exact; two sketches are compared up to the smaller of their limits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from importpulse.llm.common import mix, read

WIDTH = 16
FLOOR = 16
FRACTION = 1 / 64
LIMIT = np.uint64(int(FRACTION * (1 << 64)))
BLOCK = 1 << 20
_ALL = np.uint64(np.iinfo(np.uint64).max)


def _block_hashes(points: np.ndarray) -> np.ndarray:
    """Hashes of all runs of WIDTH characters, by doubling the run's length four times."""
    hashes, step = mix(points.astype(np.uint64) + np.uint64(1)), 1
    while step < WIDTH:
        hashes = (hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[step:] + np.uint64(step))
        hashes ^= hashes >> np.uint64(31)
        step *= 2
    return mix(hashes)


def sketch(text: str | None) -> np.ndarray:
    """Sorted sketch of a text; a text shorter than a shingle is padded to one; none if empty."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint64)
    points = np.pad(points, (0, max(0, WIDTH - len(points))))
    kept = []
    for start in range(0, len(points) - WIDTH + 1, BLOCK):
        hashes = _block_hashes(points[start : start + BLOCK + WIDTH - 1])
        low = np.unique(hashes[hashes < LIMIT])
        kept.append(low if len(low) >= FLOOR else np.unique(hashes)[:FLOOR])
    return _trim(np.unique(np.concatenate(kept)))


def _trim(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(FLOOR, int(np.searchsorted(hashes, LIMIT)))]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two documents taken together."""
    return _trim(np.union1d(a, b))


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Hashes of a, of b, and of both, up to the limit to which both sketches are complete."""
    limit = min(_ALL if len(s) < FLOOR else max(s[-1], LIMIT) for s in (a, b))
    a, b = a[a <= limit], b[b <= limit]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two empty texts."""
    n_a, n_b, both = _common(a, b)
    return both / (n_a + n_b - both) if n_a + n_b else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of `a` that `b` holds; 1 if `a` is empty."""
    n_a, _, both = _common(a, b)
    return both / n_a if n_a else 1.0


def _to_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def _from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def with_next(docs: DataFrame, columns: list[str], partitions: int) -> DataFrame:
    """`docs` with `next_<column>` of the following row by descending doc_id; the last row is followed by the first.

    Ids are cut into ranges at existing ids. The row at a cut is dealt to its
    own range and, as successor only, to the range above it, so one shuffle is
    enough and no task sees more than a range. Rows without doc_id come last;
    rows that repeat an id are ordered by their values.
    """
    shares = [i / partitions for i in range(1, partitions + 1)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * partitions)).first()[0] or []))
    if not cuts:
        cuts = [0]
    at = F.array(*map(F.lit, cuts))
    own = F.coalesce(F.least(F.size(F.filter(at, lambda cut: cut < F.col("doc_id"))), F.lit(len(cuts) - 1)), F.lit(0))
    dealt = F.when(F.array_contains(at, F.col("doc_id")), F.array(F.struct(own.alias("range"), F.lit(False).alias("extra")), F.struct(((own + 1) % len(cuts)).alias("range"), F.lit(True).alias("extra"))))
    dealt = F.coalesce(dealt, F.array(F.struct(own.alias("range"), F.lit(False).alias("extra"))))
    order = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last("doc_id"), *columns)
    rows = docs.select("*", F.explode(dealt).alias("to")).select("*", "to.*").drop("to")
    for column in columns:
        rows = rows.withColumn(f"next_{column}", F.lead(column).over(order))
    return rows.where("not extra").drop("range", "extra")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each.

    The edited copy of a text has its second half replaced by the beginning of
    the next document's text, by descending doc_id. Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next); the
    last two are the fingerprint's likeness to the edited copy's and to the next
    document's. Null texts count as empty; the fingerprint of an empty text is
    empty.
    """

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _to_text(sketch(text)))

    @F.pandas_udf("double")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(_from_text(x), _from_text(y)) for x, y in zip(a, b, strict=True)], dtype="float64")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next(rows, ["text"], min(partitions, 4000))
        .select("doc_id", "text", "next_text", n.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumns({"fingerprint": printed("text"), "next_fingerprint": printed("next_text"), "edited_fingerprint": printed("edited")})
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", near("fingerprint", "edited_fingerprint").alias("near_edited"), near("fingerprint", "next_fingerprint").alias("near_next"))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents in `folder`."""
    return fingerprints(read(spark, folder, "documents"))
