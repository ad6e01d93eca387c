"""Aggregations over import records and stored net usage.

All sums are BIGINT. Aggregations run as partial (map-side) plus final hash
aggregates, so a popular import is pre-summed in every task before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from importpulse.session import ensure_window_group_limit
from importpulse.sources.tables import KEY, PAIR


def daily_import_usage(records: DataFrame) -> DataFrame:
    """Net usage per (commit_date, language, import): additions minus removals.

    Zero and negative sums are kept.
    """
    return records.groupBy(*KEY).agg(F.sum("usage_count").cast("bigint").alias("usage_count"))


def stored_usage(history: DataFrame, net_usage: DataFrame) -> DataFrame:
    """Stored net usage: earlier days plus the dump days (their days do not overlap)."""
    cols = [*KEY, F.col("usage_count").cast("bigint").alias("usage_count")]
    return history.select(*cols).unionByName(net_usage.select(*cols))


def distinct_imports(usage: DataFrame) -> DataFrame:
    """Every (language, import) pair with a row, whatever its sums."""
    return usage.select(*PAIR).distinct()


def daily_language_totals(usage: DataFrame, day: str | None = None) -> DataFrame:
    """Net usage per language and day, summed over all of its imports."""
    if day is not None:
        usage = usage.where(F.col("commit_date") == F.lit(day).cast("date"))
    return usage.groupBy("language_name", "commit_date").agg(
        F.sum("usage_count").cast("bigint").alias("total_daily_usage")
    )


def received_language_totals(received: DataFrame, received_date: str | None = None) -> DataFrame:
    """Per arrival day, the partial net usage per language and commit date it carries."""
    if received_date is not None:
        received = received.where(F.col("received_date") == F.lit(received_date).cast("date"))
    return received.groupBy("received_date", "language_name", "commit_date").agg(
        F.sum("usage_count").cast("bigint").alias("total_daily_usage")
    )


def new_imports(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct pairs not yet in the catalog (exact, case-sensitive match).

    A left anti join: catalog duplicates change nothing and no catalog row is
    carried through.
    """
    return pairs.select(*PAIR).distinct().join(catalog.select(*PAIR), PAIR, "left_anti")


def rank_desc(order_col: str, tie_col: str) -> list[Column]:
    """Ordering by a count descending, ties by a name ascending in code points."""
    return [F.col(order_col).desc(), F.col(tie_col).asc()]


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    n: int,
    order_col: str = "usage_count",
    tie_col: str = "import_name",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep ranks 1..n per group by `order_col` desc, ties by `tie_col` asc.

    Spark plans this as a partial top-n in every task before the shuffle
    (WindowGroupLimit), so a large group sends at most n rows per task.
    """
    ensure_window_group_limit(df.sparkSession, n)
    w = Window.partitionBy(*group_cols).orderBy(*rank_desc(order_col, tie_col))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def daily_import_summary(usage: DataFrame, n: int = 5000, day: str | None = None) -> DataFrame:
    """Top n imports per language and day by net usage (rank not returned)."""
    if day is not None:
        usage = usage.where(F.col("commit_date") == F.lit(day).cast("date"))
    ranked = top_n_per_group(usage, ["commit_date", "language_name"], n)
    return ranked.select(
        F.col("commit_date").alias("summary_date"), "language_name", "import_name", "usage_count"
    )


def language_share(totals: DataFrame) -> DataFrame:
    """Add share = total / sum of the day's positive totals; null unless positive.

    The day's positive sum is a grouped aggregate joined back on the date,
    which stays parallel when one day holds most rows.
    """
    positive = totals.groupBy("commit_date").agg(
        F.sum(F.when(F.col("total_daily_usage") > 0, F.col("total_daily_usage"))).alias(
            "_positive"
        )
    )
    return totals.join(positive, "commit_date").select(
        *totals.columns,
        F.when(
            F.col("total_daily_usage") > 0,
            F.col("total_daily_usage").cast("double") / F.col("_positive"),
        ).alias("share"),
    )
