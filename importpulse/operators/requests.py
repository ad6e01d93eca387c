"""Logged dashboard trend requests: validate, profile and answer them in bulk.

Trends are answered by one join of the requested names with stored usage on
language, import and block of days, which keeps the days inside each request's range. Charts of
a single day come from the stored summary and totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from importpulse.functions.languages import RULE_LANGUAGES
from importpulse.operators.reports import DEFAULT_TREND_DAYS
from importpulse.operators.rollups import top_n_per_group
from importpulse.sources.tables import KEY, PAIR

BLOCK_DAYS = 32


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def effective_range(requests: DataFrame) -> DataFrame:
    """Add begin and end: the logged dates, each defaulted on its own when null.

    The default end is the day before the request's UTC date; the default begin
    is 7 days before the request's end.
    """
    default_end = F.date_sub(utc_date(F.col("requested_at")), 1)
    end = F.coalesce(F.col("end_date"), default_end)
    begin = F.coalesce(F.col("begin_date"), F.date_sub(end, DEFAULT_TREND_DAYS))
    return requests.withColumn("begin", begin).withColumn("end", end)


def validate_trend_requests(
    requests: DataFrame, languages: Sequence[str] = RULE_LANGUAGES
) -> DataFrame:
    """One row per invalid request with the first reason that applies."""
    reason = (
        F.when(F.coalesce(F.size("import_names"), F.lit(0)) <= 0, F.lit("empty_list"))
        .when(
            F.col("begin_date").isNotNull()
            & F.col("end_date").isNotNull()
            & (F.col("begin_date") > F.col("end_date")),
            F.lit("begin_after_end"),
        )
        .when(~F.col("language_name").isin(list(languages)), F.lit("unknown_language"))
    )
    return requests.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def requested_imports_popularity(requests: DataFrame) -> DataFrame:
    """Per (language, import): requests naming it, first and last request time."""
    named = requests.select(
        "language_name",
        "requested_at",
        F.explode(F.array_distinct("import_names")).alias("import_name"),
    )
    return named.groupBy("language_name", "import_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )


def requested_days(requests: DataFrame) -> tuple[str, str] | tuple[None, None]:
    """The first and the last day that any request asks for."""
    days = effective_range(requests).where(F.col("begin") <= F.col("end")).agg(F.min("begin"), F.max("end")).first()
    return (days[0].isoformat(), days[1].isoformat()) if days[0] else (None, None)


def _in_range(asked: DataFrame, usage: DataFrame) -> DataFrame:
    """Rows of `usage` joined with the requests `asked` for their import whose range holds their day.

    Both sides meet in blocks of BLOCK_DAYS days, so a request for a popular import
    meets only the days around its range. Ranges are first cut to the days of
    `usage`, which is read twice for that.
    """

    def block(day: Column) -> Column:
        return F.floor(F.unix_date(day) / BLOCK_DAYS)

    first, last = usage.agg(F.min("commit_date"), F.max("commit_date")).first()
    begin, end = F.greatest("begin", F.lit(first).cast("date")), F.least("end", F.lit(last).cast("date"))
    open_ = asked.where(begin <= end).withColumn("block", F.explode(F.sequence(block(begin), block(end))))
    met = open_.join(usage.withColumn("block", block(F.col("commit_date"))), [*PAIR, "block"]).drop("block")
    return met.where(F.col("commit_date").between(F.col("begin"), F.col("end")))


def serve_trend_requests(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Answer every request: per day with a hit, one row per requested name.

    A request with an empty list is rejected; one whose begin is after its end
    gives nothing. Language and names match exactly.
    """
    ranged = effective_range(requests.where(F.size("import_names") > 0))
    keys = ["request_id", "language_name", "begin", "end", "names"]
    asked = ranged.select(*keys[:4], F.array_distinct("import_names").alias("names")).distinct()
    stored = usage.select("commit_date", "language_name", "import_name", "usage_count")
    found = _in_range(asked.withColumn("import_name", F.explode("names")), stored)
    # Only days with data are answered, so long ranges are never expanded into days.
    counts = F.map_from_entries(F.collect_list(F.struct("import_name", "usage_count")))
    answered = found.groupBy(*keys, "commit_date").agg(counts.alias("counts"))
    return answered.select("request_id", "commit_date", "counts", F.explode("names").alias("import_name")).select(
        "request_id",
        "commit_date",
        "import_name",
        F.coalesce(F.try_element_at("counts", "import_name"), F.lit(0)).cast("bigint").alias("usage_count"),
    )


def outdated_trend_answers(requests: DataFrame, usage: DataFrame, received: DataFrame) -> DataFrame:
    """Days and names of answered requests whose usage late batches changed since.

    `usage` is what the dumps brought; `received` are the late batches. A request
    was shown the batches that arrived before its UTC date. Only what came later can
    change an answer, so requests are joined with late rows alone, and the rest of
    the sum is looked up by key.
    """
    ranged = effective_range(requests).withColumn("asked", utc_date(F.col("requested_at")))
    asked = ranged.select("request_id", "language_name", "begin", "end", "asked", F.explode(F.array_distinct("import_names")).alias("import_name")).distinct()
    batches = received.groupBy(*KEY, "received_date").agg(F.sum("usage_count").alias("late_usage"))
    late = _in_range(asked, batches).where(F.col("received_date") >= F.col("asked"))
    changes = late.groupBy("request_id", *KEY).agg(F.sum("late_usage").alias("change")).where("change <> 0")
    everything = usage.select(*KEY, "usage_count").unionByName(received.select(*KEY, F.col("usage_count").cast("bigint").alias("usage_count")))
    wanted = everything.join(changes.select(*KEY).distinct(), KEY, "left_semi")
    current = wanted.groupBy(*KEY).agg(F.sum("usage_count").alias("current_usage"))
    shown = (F.col("current_usage") - F.col("change")).cast("bigint").alias("shown_usage")
    return changes.join(current, KEY).select("request_id", "commit_date", "import_name", shown, F.col("current_usage").cast("bigint").alias("current_usage"))


def panel_requests(requests: DataFrame) -> DataFrame:
    """(request_id, language_name, panel_date): the day whose charts a request shows."""
    day = F.coalesce("end_date", F.date_sub(utc_date(F.col("requested_at")), 1))
    return requests.select("request_id", "language_name", day.alias("panel_date"))


def requested_import_lists(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """(panel_date, language_name, import_name, usage_count) of the stored summary for every language and day asked for."""
    asked = panel_requests(requests).select("panel_date", "language_name").distinct()
    return summary.withColumnRenamed("summary_date", "panel_date").join(asked, ["panel_date", "language_name"], "left_semi")


def serve_dashboard_panels(requests: DataFrame, summary: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Two charts per request: its language's top k imports, and the totals of all languages, on its day.

    Each chart is made once per language and day from the stored `summary` and
    `totals`, as one row with all its bars, and then handed to the requests that
    show it. A day or language without stored rows gives no bars.
    """
    asked = panel_requests(requests)
    top = top_n_per_group(requested_import_lists(requests, summary), ["panel_date", "language_name"], k)
    bars = F.collect_list(F.struct(F.col("import_name").alias("label"), F.col("usage_count").alias("value"))).alias("bars")
    slices = F.collect_list(F.struct(F.col("language_name").alias("label"), F.col("total_daily_usage").alias("value"))).alias("bars")
    days = totals.withColumnRenamed("commit_date", "panel_date").join(asked.select("panel_date").distinct(), "panel_date", "left_semi")

    def shown(panel: str, charts: DataFrame, on: list[str]) -> DataFrame:
        return asked.join(charts, on).select("request_id", F.lit(panel).alias("panel"), "panel_date", F.inline("bars"))

    both = shown("top_imports", top.groupBy("panel_date", "language_name").agg(bars), ["panel_date", "language_name"]).unionByName(
        shown("language_totals", days.groupBy("panel_date").agg(slices), ["panel_date"])
    )
    return both.select("request_id", "panel", "label", "panel_date", "value")


def rejected_request_count(requests: DataFrame) -> DataFrame:
    """How many requests are rejected for an empty import list."""
    return requests.agg(
        F.count_if(F.coalesce(F.size("import_names"), F.lit(0)) <= 0).alias("rejected_empty")
    )
