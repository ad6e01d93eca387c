"""Jobs over net usage: daily sums, catalog checks, summaries, merges and
serving queries.

"Stored usage" is the net usage of earlier days (usage_history) plus the net
usage extracted from the dump days; their days do not overlap. Reports on
a day or a range read only its files. The *_SQL constants are DuckDB oracles over views named after
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from importpulse.operators import merge as M
from importpulse.operators import reports as P
from importpulse.operators import rollups as R
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import dump_net_usage, import_records, mined_once, stored_usage
from importpulse.sources.tables import KEY, PAIR, read_table

# Parameters of the standing reports: the day the dashboard shows, the arrival
# day merged on its own, the trend range and the languages of the top lists.
REPORT_DAY = "2024-03-12"
TREND_START, TREND_END = "2024-03-05", "2024-03-12"
TREND_LANGUAGE = "Python"
TOP_LANGUAGE, LIST_LANGUAGE = "Python", "Java"


def run_daily_import_usage(spark: SparkSession, folder: str) -> DataFrame:
    return dump_net_usage(spark, folder)


def run_distinct_imports(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_imports(dump_net_usage(spark, folder))


def run_daily_language_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_language_totals(dump_net_usage(spark, folder))


def run_received_language_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.received_language_totals(read_table(spark, folder, "received_usage"))


def run_new_imports(spark: SparkSession, folder: str) -> DataFrame:
    day = dump_net_usage(spark, folder, REPORT_DAY, REPORT_DAY)
    return R.new_imports(day, read_table(spark, folder, "import_catalog"))


def run_daily_import_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_import_summary(stored_usage(spark, folder), n=10)


def run_merge_received_usage(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "usage_history")
    received = read_table(spark, folder, "received_usage")
    return M.merge_received_usage(history, received, REPORT_DAY)


def run_upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "usage_history")
    received = read_table(spark, folder, "received_usage")
    day = received.where(F.col("received_date") == F.lit(REPORT_DAY).cast("date"))
    return M.upsert_by_key(history.select(*KEY, "usage_count"), M.sum_by_key(day))


def most_used_imports(usage: DataFrame, language: str, k: int) -> list[str]:
    """Names of a language's k imports with the largest total usage (ties by name).

    Returns k names to the driver; they parameterise the trend queries.
    """
    totals = (
        usage.where(F.col("language_name") == F.lit(language))
        .groupBy("import_name")
        .agg(F.sum("usage_count").alias("usage_count"))
    )
    return [r.import_name for r in P.top_k(totals, k).orderBy("rank").collect()]


def run_filter_usage(spark: SparkSession, folder: str) -> DataFrame:
    usage = mined_once(stored_usage(spark, folder).where(F.col("language_name") == TREND_LANGUAGE))
    names = most_used_imports(usage, TREND_LANGUAGE, 3)
    return P.filter_usage(usage, TREND_LANGUAGE, names, TREND_START, TREND_END)


def run_import_trend(spark: SparkSession, folder: str) -> DataFrame:
    usage = mined_once(stored_usage(spark, folder).where(F.col("language_name") == TREND_LANGUAGE))
    names = most_used_imports(usage, TREND_LANGUAGE, 3)
    return P.import_trend(usage, TREND_LANGUAGE, names, TREND_START, TREND_END)


def run_distinct_languages(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_languages(read_table(spark, folder, "import_catalog"))


def run_language_share(spark: SparkSession, folder: str) -> DataFrame:
    totals = R.daily_language_totals(stored_usage(spark, folder))
    return R.language_share(totals).select("commit_date", "language_name", "total_daily_usage", "share")


def run_top_imports(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_imports(stored_usage(spark, folder, REPORT_DAY, REPORT_DAY), TOP_LANGUAGE, REPORT_DAY, 10)


def run_list_imports(spark: SparkSession, folder: str) -> DataFrame:
    return P.list_imports(stored_usage(spark, folder, REPORT_DAY, REPORT_DAY), LIST_LANGUAGE, REPORT_DAY, 5000)


def run_dashboard_day_view(spark: SparkSession, folder: str) -> DataFrame:
    day = dump_net_usage(spark, folder, REPORT_DAY, REPORT_DAY)
    return P.dashboard_day_view(day, 10)


def run_language_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    totals = R.daily_language_totals(stored_usage(spark, folder))
    w = Window.partitionBy("commit_date").orderBy(*R.rank_desc("total_daily_usage", "language_name"))
    return totals.select(
        "commit_date",
        F.row_number().over(w).alias("rank"),
        "language_name",
        "total_daily_usage",
    )


def run_language_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's leaderboard with the places that a language rose or fell since the day before.

    The leaderboard has one row per language and day, so the second use of it is small.
    """
    today = mined_once(run_language_leaderboard(spark, folder))
    before = today.select(F.date_add("commit_date", 1).alias("commit_date"), "language_name", F.col("rank").alias("prev_rank"))
    return today.join(before, ["commit_date", "language_name"], "left").select(
        "commit_date", "language_name", "rank", "total_daily_usage", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def run_distinct_imports_per_language_day(spark: SparkSession, folder: str) -> DataFrame:
    usage = stored_usage(spark, folder)
    return usage.groupBy("commit_date", "language_name").agg(
        F.count(F.lit(1)).alias("imports"),
        F.count_if(F.col("usage_count") > 0).alias("gaining"),
        F.count_if(F.col("usage_count") < 0).alias("losing"),
    )


def run_late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    received = read_table(spark, folder, "received_usage")
    lag = F.datediff("received_date", "commit_date").cast("int")
    keyed = received.withColumn("lag_days", lag)
    # Exact distinct keys per group: dedupe first (a partial aggregate), then count.
    keys = keyed.select("received_date", "lag_days", *KEY).distinct()
    distinct_keys = keys.groupBy("received_date", "lag_days").agg(F.count(F.lit(1)).alias("distinct_keys"))
    sums = keyed.groupBy("received_date", "lag_days").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("usage_count").cast("bigint").alias("usage_sum"),
    )
    return sums.join(distinct_keys, ["received_date", "lag_days"]).select(
        "received_date", "lag_days", "row_count", "usage_sum", "distinct_keys"
    )


def run_received_vs_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    received = read_table(spark, folder, "received_usage")
    recv = received.groupBy("commit_date", "language_name").agg(
        F.sum("usage_count").cast("bigint").alias("received_total")
    )
    stored = (
        stored_usage(spark, folder)
        .join(recv.select("commit_date", "language_name"), ["commit_date", "language_name"], "left_semi")
        .groupBy("commit_date", "language_name")
        .agg(F.sum("usage_count").cast("bigint").alias("stored_total"))
    )
    joined = recv.join(stored, ["commit_date", "language_name"], "left")
    stored_total = F.coalesce(F.col("stored_total"), F.lit(0).cast("bigint"))
    return joined.select(
        "commit_date",
        "language_name",
        stored_total.alias("stored_total"),
        "received_total",
        (stored_total + F.col("received_total")).alias("merged_total"),
    )


def run_daily_rank_changes(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Ranks 1..n of every dump day, with the rank of the previous calendar day."""
    history = read_table(spark, folder, "usage_history").select(*KEY, "usage_count")
    dump = mined_once(dump_net_usage(spark, folder))
    usage = R.stored_usage(history, dump)
    dump_days = dump.select("commit_date").distinct()
    previous_days = dump_days.select(F.date_sub("commit_date", 1).alias("commit_date"))
    group = ["commit_date", "language_name"]
    current = R.top_n_per_group(dump, group, n)
    before = R.top_n_per_group(usage.join(previous_days, "commit_date", "left_semi"), group, n)
    prev = before.select(
        F.date_add("commit_date", 1).alias("commit_date"),
        "language_name",
        "import_name",
        F.col("rank").alias("prev_rank"),
    )
    return current.join(prev, ["commit_date", "language_name", "import_name"], "left").select(
        "commit_date",
        "language_name",
        "import_name",
        F.col("rank").cast("int").alias("rank"),
        "usage_count",
        F.col("prev_rank").cast("int").alias("prev_rank"),
    )


def run_catalog_replay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs each dump day adds to the catalog when days are loaded in order.

    A pair is added on the first day it appears, unless the catalog already
    held it, so the replay is one grouped minimum and one anti join.
    """
    first_seen = dump_net_usage(spark, folder).groupBy(*PAIR).agg(F.min("commit_date").alias("added_date"))
    catalog = read_table(spark, folder, "import_catalog")
    return first_seen.join(catalog.select(*PAIR), PAIR, "left_anti").select("added_date", *PAIR)


def run_dropped_imports(spark: SparkSession, folder: str) -> DataFrame:
    counts = import_records(spark, folder).groupBy(*PAIR).agg(
        F.count_if(F.col("usage_count") > 0).alias("additions"),
        F.count_if(F.col("usage_count") < 0).alias("removals"),
    )
    return counts.where(F.col("removals") > F.col("additions")).select(
        *PAIR, "additions", "removals", (F.col("additions") - F.col("removals")).alias("net")
    )


# ---------------------------------------------------------------------------
# DuckDB oracles.
# ---------------------------------------------------------------------------

_TOP3 = f"""
top3 AS (
  SELECT import_name FROM u WHERE language_name = '{TREND_LANGUAGE}'
  GROUP BY import_name ORDER BY SUM(usage_count) DESC, import_name LIMIT 3
)"""

DAILY_IMPORT_USAGE_SQL = with_extraction("SELECT * FROM n")

DISTINCT_IMPORTS_SQL = with_extraction("SELECT DISTINCT language_name, import_name FROM n")

DAILY_LANGUAGE_TOTALS_SQL = with_extraction(
    "SELECT language_name, commit_date, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage "
    "FROM n GROUP BY ALL"
)

RECEIVED_LANGUAGE_TOTALS_SQL = """
SELECT received_date, language_name, commit_date, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage
FROM received_usage GROUP BY ALL
"""

NEW_IMPORTS_SQL = with_extraction(
    f"""
SELECT DISTINCT language_name, import_name FROM n
WHERE commit_date = DATE '{REPORT_DAY}'
  AND NOT EXISTS (SELECT 1 FROM import_catalog c
                  WHERE c.language_name = n.language_name AND c.import_name = n.import_name)
"""
)

DAILY_IMPORT_SUMMARY_SQL = with_extraction(
    """
SELECT commit_date AS summary_date, language_name, import_name, usage_count FROM (
  SELECT *, row_number() OVER (PARTITION BY commit_date, language_name
                               ORDER BY usage_count DESC, import_name COLLATE "C") AS rn
  FROM u) WHERE rn <= 10
"""
)

MERGE_RECEIVED_USAGE_SQL = f"""
SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
FROM (
  SELECT commit_date, language_name, import_name, usage_count FROM usage_history
  UNION ALL
  SELECT commit_date, language_name, import_name, usage_count FROM received_usage
  WHERE received_date = DATE '{REPORT_DAY}'
) GROUP BY ALL
"""

UPSERT_BY_KEY_SQL = f"""
WITH upd AS (
  SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
  FROM received_usage WHERE received_date = DATE '{REPORT_DAY}' GROUP BY ALL
)
SELECT * FROM upd
UNION ALL
SELECT h.commit_date, h.language_name, h.import_name, CAST(h.usage_count AS BIGINT)
FROM usage_history h
WHERE NOT EXISTS (SELECT 1 FROM upd WHERE upd.commit_date = h.commit_date
                  AND upd.language_name = h.language_name AND upd.import_name = h.import_name)
"""

FILTER_USAGE_SQL = with_extraction(
    f"""
SELECT * FROM u WHERE language_name = '{TREND_LANGUAGE}'
  AND import_name IN (SELECT import_name FROM top3)
  AND commit_date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}'
""",
    _TOP3,
)

IMPORT_TREND_SQL = with_extraction(
    f"""
SELECT d.commit_date, t.import_name, coalesce(x.usage_count, 0) AS usage_count
FROM (SELECT DISTINCT commit_date FROM u
      WHERE language_name = '{TREND_LANGUAGE}' AND import_name IN (SELECT import_name FROM top3)
        AND commit_date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}') d
CROSS JOIN top3 t
LEFT JOIN u x ON x.commit_date = d.commit_date AND x.language_name = '{TREND_LANGUAGE}'
             AND x.import_name = t.import_name
""",
    _TOP3,
)

DISTINCT_LANGUAGES_SQL = "SELECT DISTINCT language_name AS language FROM import_catalog"

LANGUAGE_SHARE_SQL = with_extraction(
    """
SELECT commit_date, language_name, total_daily_usage,
       CASE WHEN total_daily_usage > 0 THEN total_daily_usage /
            SUM(CASE WHEN total_daily_usage > 0 THEN total_daily_usage END) OVER (PARTITION BY commit_date)
       END AS share
FROM (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage
      FROM u GROUP BY ALL)
"""
)

TOP_IMPORTS_SQL = with_extraction(
    f"""
SELECT CAST(row_number() OVER (ORDER BY usage_count DESC, import_name COLLATE "C") AS INTEGER) AS rank,
       import_name, usage_count
FROM u WHERE language_name = '{TOP_LANGUAGE}' AND commit_date = DATE '{REPORT_DAY}'
QUALIFY rank <= 10
"""
)

LIST_IMPORTS_SQL = with_extraction(
    f"""
SELECT CAST(row_number() OVER (ORDER BY usage_count DESC, import_name COLLATE "C") AS INTEGER) AS rank,
       import_name
FROM u WHERE language_name = '{LIST_LANGUAGE}' AND commit_date = DATE '{REPORT_DAY}'
QUALIFY rank <= 5000
"""
)

DASHBOARD_DAY_VIEW_SQL = with_extraction(
    f"""
SELECT r.language_name, r.rank, r.import_name, r.usage_count, s.language_total, s.share
FROM ranked r JOIN shr s USING (language_name) WHERE r.rank <= 10
""",
    f"""
day AS (SELECT * FROM n WHERE commit_date = DATE '{REPORT_DAY}'),
tot AS (SELECT language_name, CAST(SUM(usage_count) AS BIGINT) AS language_total FROM day GROUP BY ALL),
shr AS (SELECT language_name, language_total,
               CASE WHEN language_total > 0 THEN language_total /
                    SUM(CASE WHEN language_total > 0 THEN language_total END) OVER () END AS share
        FROM tot),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY language_name
                   ORDER BY usage_count DESC, import_name COLLATE "C") AS INTEGER) AS rank FROM day)
""",
)

LANGUAGE_LEADERBOARD_SQL = with_extraction(
    """
SELECT commit_date,
       CAST(row_number() OVER (PARTITION BY commit_date ORDER BY total_daily_usage DESC,
                               language_name COLLATE "C") AS INTEGER) AS rank,
       language_name, total_daily_usage
FROM (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage
      FROM u GROUP BY ALL)
"""
)

LANGUAGE_RANK_CHANGES_SQL = with_extraction(
    """
SELECT t.commit_date, t.language_name, t.rank, t.total_daily_usage, b.rank AS prev_rank, b.rank - t.rank AS rank_change
FROM ranked t LEFT JOIN ranked b ON b.language_name = t.language_name AND b.commit_date = t.commit_date - 1
""",
    """
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY commit_date ORDER BY total_daily_usage DESC,
                                             language_name COLLATE "C") AS INTEGER) AS rank
           FROM (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage
                 FROM u GROUP BY ALL))
""",
)

DISTINCT_IMPORTS_PER_LANGUAGE_DAY_SQL = with_extraction(
    """
SELECT commit_date, language_name, COUNT(*) AS imports,
       COUNT(*) FILTER (WHERE usage_count > 0) AS gaining,
       COUNT(*) FILTER (WHERE usage_count < 0) AS losing
FROM u GROUP BY ALL
"""
)

LATE_ARRIVAL_PROFILE_SQL = """
SELECT received_date, CAST(received_date - commit_date AS INTEGER) AS lag_days,
       COUNT(*) AS row_count, CAST(SUM(usage_count) AS BIGINT) AS usage_sum,
       COUNT(DISTINCT (commit_date, language_name, import_name)) AS distinct_keys
FROM received_usage GROUP BY ALL
"""

RECEIVED_VS_STORED_TOTALS_SQL = with_extraction(
    """
SELECT r.commit_date, r.language_name, coalesce(s.stored_total, 0) AS stored_total, r.received_total,
       coalesce(s.stored_total, 0) + r.received_total AS merged_total
FROM r LEFT JOIN s USING (commit_date, language_name)
""",
    """
r AS (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS received_total
       FROM received_usage GROUP BY ALL),
s AS (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS stored_total
      FROM u GROUP BY ALL)
""",
)

DAILY_RANK_CHANGES_SQL = with_extraction(
    """
SELECT c.commit_date, c.language_name, c.import_name, c.rank, c.usage_count, p.rank AS prev_rank
FROM ranked c
LEFT JOIN ranked p ON p.commit_date = c.commit_date - 1 AND p.language_name = c.language_name
                  AND p.import_name = c.import_name AND p.rank <= 100
WHERE c.rank <= 100 AND c.commit_date IN (SELECT DISTINCT commit_date FROM n)
""",
    """
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY commit_date, language_name
                 ORDER BY usage_count DESC, import_name COLLATE "C") AS INTEGER) AS rank FROM u)
""",
)

CATALOG_REPLAY_BY_DAY_SQL = with_extraction(
    """
SELECT MIN(commit_date) AS added_date, language_name, import_name FROM n
WHERE NOT EXISTS (SELECT 1 FROM import_catalog c
                  WHERE c.language_name = n.language_name AND c.import_name = n.import_name)
GROUP BY language_name, import_name
"""
)

DROPPED_IMPORTS_SQL = with_extraction(
    """
SELECT language_name, import_name, additions, removals, additions - removals AS net FROM (
  SELECT language_name, import_name, COUNT(*) FILTER (WHERE usage_count > 0) AS additions,
         COUNT(*) FILTER (WHERE usage_count < 0) AS removals
  FROM records GROUP BY ALL) WHERE removals > additions
"""
)
