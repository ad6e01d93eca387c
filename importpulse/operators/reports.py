"""Serving queries over stored net usage: filters, trends, top lists, shares.

Each takes the stored tables as DataFrames and plain arguments, and builds one
lazy plan. User-supplied values are passed as Column literals, never as SQL
text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from importpulse.operators.rollups import language_share, rank_desc, top_n_per_group

# The trend chart's default range: the day before today and the 7 days before it.
DEFAULT_TREND_DAYS = 7


def _distinct_names(imports: Sequence[str]) -> list[str]:
    names = list(dict.fromkeys(imports))
    if not names:
        raise ValueError("an empty import list cannot be served")
    return names


def default_range(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The default trend range: yesterday and the 7 days before it."""
    end = (today or dt.date.today()) - dt.timedelta(days=1)
    return end - dt.timedelta(days=DEFAULT_TREND_DAYS), end


def filter_usage(
    usage: DataFrame,
    language: str | None = None,
    imports: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Rows of one language, a list of imports and an inclusive date range.

    Equality, IN and BETWEEN on stored columns, so Parquet can skip row groups
    and date partitions. An empty import list is rejected.
    """
    cond = F.lit(True)
    if language is not None:
        cond = cond & (F.col("language_name") == F.lit(language))
    if imports is not None:
        cond = cond & F.col("import_name").isin(_distinct_names(imports))
    if start is not None:
        cond = cond & (F.col("commit_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("commit_date") <= F.lit(end).cast("date"))
    return usage.where(cond)


def import_trend_wide(
    usage: DataFrame,
    language: str,
    imports: Sequence[str],
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """commit_date plus one column per import, in request order; gaps are 0.

    Days on which none of the imports has a row are omitted. Each column is a
    conditional sum in one aggregation, aliased by position so that names that
    differ only in case or contain dots stay separate.
    """
    names = _distinct_names(imports)
    if start is None and end is None:
        start, end = default_range()
    rows = filter_usage(usage, language, names, start, end)
    sums = [
        F.sum(F.when(F.col("import_name") == F.lit(n), F.col("usage_count")).otherwise(0))
        .cast("bigint")
        .alias(f"import_{i}")
        for i, n in enumerate(names)
    ]
    return rows.groupBy("commit_date").agg(*sums).orderBy("commit_date")


def import_trend(
    usage: DataFrame,
    language: str,
    imports: Sequence[str],
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Long form of the trend: commit_date, import_name, usage_count."""
    names = _distinct_names(imports)
    wide = import_trend_wide(usage, language, names, start, end)
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias("import_name"), F.col(f"import_{i}").alias("usage_count"))
            for i, n in enumerate(names)
        ]
    )
    return wide.select("commit_date", F.inline(pairs))


def top_k(usage: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest usage_count, ties by import_name, with rank.

    Sort-and-limit is planned as a partial top-k in every task, so only k rows
    per task reach the final merge; the rank is numbered over those k rows.
    """
    top = usage.orderBy(*rank_desc("usage_count", "import_name")).limit(k)
    w = Window.orderBy(*rank_desc("usage_count", "import_name"))
    return top.withColumn("rank", F.row_number().over(w))


def top_imports(usage: DataFrame, language: str, day: str, k: int = 10) -> DataFrame:
    """The k most used imports of a language on a day: rank, import_name, usage_count."""
    rows = filter_usage(usage, language, None, day, day)
    return top_k(rows, k).select("rank", "import_name", "usage_count")


def list_imports(usage: DataFrame, language: str, day: str, k: int = 5000) -> DataFrame:
    """Up to k import names of a language on a day by descending net usage."""
    rows = filter_usage(usage, language, None, day, day)
    return top_k(rows, k).select("rank", "import_name")


def distinct_languages(catalog: DataFrame) -> DataFrame:
    """Languages present in the import catalog, compared exactly."""
    return catalog.select(F.col("language_name").alias("language")).distinct()


def dashboard_day_view(day_usage: DataFrame, k: int = 10) -> DataFrame:
    """Top k imports of every language on one day with the language's total and share."""
    totals = day_usage.groupBy("commit_date", "language_name").agg(
        F.sum("usage_count").cast("bigint").alias("total_daily_usage")
    )
    shares = language_share(totals)
    top = top_n_per_group(day_usage, ["commit_date", "language_name"], k)
    return top.join(shares, ["commit_date", "language_name"]).select(
        "language_name",
        F.col("rank").cast("int").alias("rank"),
        "import_name",
        "usage_count",
        F.col("total_daily_usage").alias("language_total"),
        "share",
    )
