"""Adoption analytics over stored net usage and import records.

Everything here is grouped aggregation or a window over one import's own days,
so the work per task is bounded by the number of days, not by the number of
rows. Approximate answers use Spark's mergeable sketches (HyperLogLog++,
frequent-items, quantile summaries), which combine partial results before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from importpulse.operators.rollups import top_n_per_group
from importpulse.sources.tables import PAIR


def _day_number(col: str = "commit_date") -> Column:
    return F.unix_date(F.col(col))


def import_lifetime_stats(usage: DataFrame) -> DataFrame:
    """First and last day, active and positive days, total and peak per import.

    The peak day is the earliest day carrying the largest net usage, found in
    the same aggregation with max_by over (usage, earlier day first).
    """
    order = F.struct(F.col("usage_count"), (-_day_number()).alias("earlier"))
    return usage.groupBy(*PAIR).agg(
        F.min("commit_date").alias("first_date"),
        F.max("commit_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("usage_count") > 0).alias("positive_days"),
        F.sum("usage_count").cast("bigint").alias("total_usage"),
        F.max("usage_count").cast("bigint").alias("peak_usage"),
        F.max_by("commit_date", order).alias("peak_date"),
    )


def cumulative_usage(usage: DataFrame) -> DataFrame:
    """Running total of net usage per import over its days."""
    w = Window.partitionBy(*PAIR).orderBy("commit_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return usage.select(
        "commit_date", *PAIR, "usage_count", F.sum("usage_count").over(w).cast("bigint").alias("running_total")
    )


def moving_week_usage(usage: DataFrame, days: int = 7) -> DataFrame:
    """Trailing `days`-day net usage per import and day (days without rows add 0)."""
    w = Window.partitionBy(*PAIR).orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return usage.select(
        "commit_date", *PAIR, F.sum("usage_count").over(w).cast("bigint").alias("week_usage")
    )


def week_over_week_gainers(
    usage: DataFrame, prev_start: str, this_start: str, k: int = 10, days: int = 7
) -> DataFrame:
    """Per language, the k imports whose net usage grew most from one week to the next."""
    p0 = dt.date.fromisoformat(prev_start)
    t0 = dt.date.fromisoformat(this_start)
    p1, t1 = p0 + dt.timedelta(days=days - 1), t0 + dt.timedelta(days=days - 1)
    d = F.col("commit_date")
    in_prev = d.between(F.lit(p0), F.lit(p1))
    in_this = d.between(F.lit(t0), F.lit(t1))
    weeks = usage.where(in_prev | in_this).groupBy(*PAIR).agg(
        F.sum(F.when(in_prev, F.col("usage_count")).otherwise(0)).cast("bigint").alias("prev_week"),
        F.sum(F.when(in_this, F.col("usage_count")).otherwise(0)).cast("bigint").alias("this_week"),
    )
    deltas = weeks.withColumn("delta", F.col("this_week") - F.col("prev_week"))
    ranked = top_n_per_group(deltas, ["language_name"], k, order_col="delta")
    return ranked.select(
        "language_name",
        F.col("rank").cast("int").alias("rank"),
        "import_name",
        "prev_week",
        "this_week",
        "delta",
    )


def approx_distinct_imports(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct imports per language and day."""
    return usage.groupBy("commit_date", "language_name").agg(
        F.approx_count_distinct("import_name", rsd=rsd).alias("approx_imports")
    )


def approx_top_imports(records: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """Approximate k most added imports per language (frequent-items sketch).

    The sketch tracks `tracked` items; its count error stays below about
    3.5 / tracked of the language's additions.
    """
    added = records.where(F.col("usage_count") == 1)
    sketches = added.groupBy("language_name").agg(
        F.expr(f"approx_top_k(import_name, {int(k)}, {int(tracked)})").alias("top")
    )
    return sketches.select("language_name", F.inline("top")).select(
        "language_name",
        F.col("item").alias("import_name"),
        F.col("count").cast("bigint").alias("approx_additions"),
    )


def approx_usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily net usage per language."""
    q = F.percentile_approx("usage_count", [0.5, 0.9, 0.99], accuracy)
    return usage.groupBy("language_name").agg(q.alias("q")).select(
        "language_name",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def _line_fit(usage: DataFrame, start: dt.date, n_days: int) -> DataFrame:
    """Per import: rows, sum of y and sum of t*y over days t = 0..n_days-1."""
    t = (_day_number() - F.lit((start - dt.date(1970, 1, 1)).days)).cast("long")
    end = start + dt.timedelta(days=n_days - 1)
    window = usage.where(F.col("commit_date").between(F.lit(start), F.lit(end)))
    return window.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("usage_count").cast("double").alias("sum_y"),
        F.sum(t * F.col("usage_count")).cast("double").alias("sum_ty"),
    )


def _ols(n: int) -> tuple[float, float]:
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    return sum_t, n * sum_tt - sum_t * sum_t


def import_usage_trend_slope(usage: DataFrame, start: str, n_days: int = 42, min_days: int = 14) -> DataFrame:
    """Least-squares line through each import's daily usage (0 on days without a row)."""
    first = dt.date.fromisoformat(start)
    sum_t, denom = _ols(n_days)
    fit = _line_fit(usage, first, n_days).where(F.col("active_days") >= min_days)
    slope = (F.lit(float(n_days)) * F.col("sum_ty") - F.lit(sum_t) * F.col("sum_y")) / F.lit(denom)
    intercept = (F.col("sum_y") - slope * F.lit(sum_t)) / F.lit(float(n_days))
    return fit.select(*PAIR, "active_days", slope.alias("slope"), intercept.alias("intercept"))


def forecast_import_usage(
    usage: DataFrame, last_day: str, history_days: int = 28, horizon: int = 7, min_days: int = 7
) -> DataFrame:
    """Forecast each import's net usage for the `horizon` days after `last_day`.

    A least-squares line over the trailing `history_days` days (0 on days
    without a row), extended forward. Imports with fewer than `min_days`
    active days in the window are not forecast.
    """
    end = dt.date.fromisoformat(last_day)
    start = end - dt.timedelta(days=history_days - 1)
    sum_t, denom = _ols(history_days)
    fit = _line_fit(usage, start, history_days).where(F.col("active_days") >= min_days)
    slope = (F.lit(float(history_days)) * F.col("sum_ty") - F.lit(sum_t) * F.col("sum_y")) / F.lit(denom)
    intercept = (F.col("sum_y") - slope * F.lit(sum_t)) / F.lit(float(history_days))
    lines = fit.select(*PAIR, slope.alias("slope"), intercept.alias("intercept"))
    ahead = lines.select(*PAIR, "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        *PAIR,
        F.date_add(F.lit(end), F.col("h")).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * (F.col("h") + F.lit(history_days - 1))).alias(
            "forecast_usage"
        ),
        "slope",
        "intercept",
    )


def usage_spike_days(
    usage: DataFrame, baseline_days: int = 14, threshold: float = 3.0, min_usage: int = 10
) -> DataFrame:
    """Days on which an import's net usage jumps far above its recent level.

    The baseline is the previous `baseline_days` calendar days (days without a
    row count as 0). A day is a spike when its usage is at least `min_usage`
    and more than `threshold` standard deviations above the baseline mean (or
    above a flat baseline).
    """
    w = Window.partitionBy(*PAIR).orderBy(_day_number()).rangeBetween(-baseline_days, -1)
    s = F.coalesce(F.sum("usage_count").over(w), F.lit(0)).cast("double")
    ss = F.coalesce(F.sum(F.col("usage_count") * F.col("usage_count")).over(w), F.lit(0)).cast("double")
    stats = usage.select(
        "commit_date", *PAIR, "usage_count", (s / baseline_days).alias("mean"), (ss / baseline_days).alias("mean_sq")
    )
    std = F.sqrt(F.greatest(F.col("mean_sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    scored = stats.select(
        "commit_date",
        *PAIR,
        "usage_count",
        F.col("mean").alias("baseline_mean"),
        std.alias("baseline_std"),
    ).withColumn(
        "z_score",
        F.when(
            F.col("baseline_std") > 0,
            (F.col("usage_count") - F.col("baseline_mean")) / F.col("baseline_std"),
        ),
    )
    jump = F.when(F.col("baseline_std") > 0, F.col("z_score") > threshold).otherwise(
        F.col("usage_count") > F.col("baseline_mean")
    )
    return scored.where((F.col("usage_count") >= min_usage) & jump)


# Parts into which the imports of one component are dealt.
LABEL_PARTS = 64


def cooccurrence_components(incidence: DataFrame) -> DataFrame:
    """Connected components of imports linked by being added in the same commit.

    `incidence` holds (line_id, language_name, import_name) rows. Each import
    starts as its own label; every round, each commit takes the smallest
    label of its imports, each import the smallest label of its commits, and
    then the label of its label (pointer jumping, which shortens long chains
    of labels quickly). Labels only shrink, so the rounds stop when none
    changes. Working on the
    commit-import incidence never pairs imports with each other. Each round's
    labels are stored with checkpoint() in the session's checkpoint folder,
    which cuts lineage, so a lost executor repeats at most one round.
    """
    edges = incidence.select("line_id", F.struct(*PAIR).alias("node")).distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        line_label = edges.join(labels, "node").groupBy("line_id").agg(F.min("label").alias("label"))
        offered = edges.join(line_label, "line_id").select("node", "label")
        spread = (
            offered.unionByName(labels.select("node", "label"))
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        # Pointer jumping: take the label of one's label. A label is always a
        # node of the same component, so this only shortens label chains. A giant
        # component's label is looked up once for each part of its imports, and
        # handed out part by part, so no task gets all of them.
        spread = spread.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(LABEL_PARTS)))
        via = spread.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        looked_up = spread.select("label", "part").distinct().join(via, "label")
        new = (
            spread.join(looked_up, ["label", "part"], "left")
            .select("node", F.coalesce("label_of_label", "label").alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    return labels.select(
        F.col("node.language_name").alias("language_name"),
        F.col("node.import_name").alias("import_name"),
        F.col("label.language_name").alias("root_language"),
        F.col("label.import_name").alias("root_import"),
    )
