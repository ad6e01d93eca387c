"""Adoption analytics jobs: lifetimes, running and moving totals, weekly
gainers, approximate sketches, trend lines, forecasts, spikes and clusters of
imports adopted together.

"Stored usage" is usage_history plus the net usage of the dump days. The
*_SQL constants are DuckDB oracles for the results that are stated exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.operators import analytics as A
from importpulse.functions import extract as X
from importpulse.operators import extract as E
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import dump_lines, dump_net_usage, import_records, mined_once, stored_usage
from importpulse.session import shared_dir

# Weeks compared by the gainers report, and the window of the trend lines.
PREV_WEEK_START, THIS_WEEK_START = "2024-03-11", "2024-03-18"
SLOPE_START, SLOPE_DAYS, SLOPE_MIN_DAYS = "2024-02-16", 42, 14


def days_after(day: str, n: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=n)).isoformat()


def run_import_lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.import_lifetime_stats(stored_usage(spark, folder))


def run_cumulative_usage(spark: SparkSession, folder: str) -> DataFrame:
    return A.cumulative_usage(stored_usage(spark, folder))


def run_moving_week_usage(spark: SparkSession, folder: str) -> DataFrame:
    return A.moving_week_usage(stored_usage(spark, folder))


def run_week_over_week_gainers(spark: SparkSession, folder: str) -> DataFrame:
    usage = stored_usage(spark, folder, PREV_WEEK_START, days_after(THIS_WEEK_START, 6))
    return A.week_over_week_gainers(usage, PREV_WEEK_START, THIS_WEEK_START)


def run_approx_distinct_imports(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_imports(dump_net_usage(spark, folder))


def run_approx_top_imports(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_top_imports(import_records(spark, folder))


def run_approx_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_usage_quantiles(stored_usage(spark, folder))


def run_import_usage_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    usage = stored_usage(spark, folder, SLOPE_START, days_after(SLOPE_START, SLOPE_DAYS - 1))
    return A.import_usage_trend_slope(usage, SLOPE_START, SLOPE_DAYS, SLOPE_MIN_DAYS)


def last_stored_day(usage: DataFrame) -> str:
    """The latest day with stored usage (one value reaches the driver); today if there is none."""
    return usage.agg(F.coalesce(F.max("commit_date"), F.current_date())).first()[0].isoformat()


def run_forecast_import_usage(spark: SparkSession, folder: str) -> DataFrame:
    usage = mined_once(stored_usage(spark, folder))
    return A.forecast_import_usage(usage, last_stored_day(usage))


def run_usage_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.usage_spike_days(stored_usage(spark, folder))


def added_import_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, language, import) for every +1 change, names cut to storage width."""
    changes = E.import_changes(dump_lines(spark, folder))
    return changes.where(F.col("usage_count") == 1).select(
        "line_id",
        X.cut_language("language_name").alias("language_name"),
        X.cut_import("import_name").alias("import_name"),
    )


def run_import_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return A.cooccurrence_components(added_import_incidence(spark, folder))


IMPORT_LIFETIME_STATS_SQL = with_extraction(
    """
SELECT language_name, import_name, MIN(commit_date) AS first_date, MAX(commit_date) AS last_date,
       COUNT(*) AS active_days, COUNT(*) FILTER (WHERE usage_count > 0) AS positive_days,
       CAST(SUM(usage_count) AS BIGINT) AS total_usage, MAX(usage_count) AS peak_usage,
       arg_min(commit_date, (-usage_count, commit_date)) AS peak_date
FROM u GROUP BY language_name, import_name
"""
)

CUMULATIVE_USAGE_SQL = with_extraction(
    """
SELECT commit_date, language_name, import_name, usage_count,
       CAST(SUM(usage_count) OVER (PARTITION BY language_name, import_name ORDER BY commit_date) AS BIGINT)
         AS running_total
FROM u
"""
)

MOVING_WEEK_USAGE_SQL = with_extraction(
    """
SELECT a.commit_date, a.language_name, a.import_name, CAST(SUM(b.usage_count) AS BIGINT) AS week_usage
FROM u a JOIN u b ON a.language_name = b.language_name AND a.import_name = b.import_name
  AND b.commit_date BETWEEN a.commit_date - 6 AND a.commit_date
GROUP BY a.commit_date, a.language_name, a.import_name
"""
)

WEEK_OVER_WEEK_GAINERS_SQL = with_extraction(
    f"""
SELECT language_name, rank, import_name, prev_week, this_week, delta FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY language_name
                 ORDER BY delta DESC, import_name COLLATE "C") AS INTEGER) AS rank
  FROM (SELECT language_name, import_name,
               CAST(SUM(CASE WHEN commit_date BETWEEN DATE '{PREV_WEEK_START}' AND DATE '{PREV_WEEK_START}' + 6
                        THEN usage_count ELSE 0 END) AS BIGINT) AS prev_week,
               CAST(SUM(CASE WHEN commit_date BETWEEN DATE '{THIS_WEEK_START}' AND DATE '{THIS_WEEK_START}' + 6
                        THEN usage_count ELSE 0 END) AS BIGINT) AS this_week,
               CAST(SUM(CASE WHEN commit_date BETWEEN DATE '{THIS_WEEK_START}' AND DATE '{THIS_WEEK_START}' + 6
                        THEN usage_count ELSE 0 END) -
                    SUM(CASE WHEN commit_date BETWEEN DATE '{PREV_WEEK_START}' AND DATE '{PREV_WEEK_START}' + 6
                        THEN usage_count ELSE 0 END) AS BIGINT) AS delta
        FROM u WHERE commit_date BETWEEN DATE '{PREV_WEEK_START}' AND DATE '{THIS_WEEK_START}' + 6
        GROUP BY ALL))
WHERE rank <= 10
"""
)

IMPORT_USAGE_TREND_SLOPE_SQL = with_extraction(
    f"""
SELECT language_name, import_name, active_days,
       ({SLOPE_DAYS} * sum_ty - s_t * sum_y) / ({SLOPE_DAYS} * s_tt - s_t * s_t) AS slope,
       (sum_y - ({SLOPE_DAYS} * sum_ty - s_t * sum_y) / ({SLOPE_DAYS} * s_tt - s_t * s_t) * s_t) / {SLOPE_DAYS}
         AS intercept
FROM (SELECT language_name, import_name, COUNT(*) AS active_days,
             CAST(SUM(usage_count) AS DOUBLE) AS sum_y,
             CAST(SUM((commit_date - DATE '{SLOPE_START}') * usage_count) AS DOUBLE) AS sum_ty,
             (SELECT SUM(t) FROM range({SLOPE_DAYS}) r(t))::DOUBLE AS s_t,
             (SELECT SUM(t * t) FROM range({SLOPE_DAYS}) r(t))::DOUBLE AS s_tt
      FROM u WHERE commit_date BETWEEN DATE '{SLOPE_START}' AND DATE '{SLOPE_START}' + {SLOPE_DAYS - 1}
      GROUP BY language_name, import_name)
WHERE active_days >= {SLOPE_MIN_DAYS}
"""
)
