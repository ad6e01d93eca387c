"""Daily loads into the warehouse: refresh a day, backfill a range, roll up,
extend or rebuild the catalog, merge late batches.

Every load replaces whole partitions of the tables it touches, so running it
again leaves the same tables. Each stage reads back what the previous stage
stored instead of recomputing it, which also cuts lineage: a lost executor
only repeats the current stage. Writes to different tables are not atomic
together; after a crash, rerun the load.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from importpulse.functions.extract import dump_date
from importpulse.operators import adoption as A
from importpulse.operators import extract as E
from importpulse.operators import merge as M
from importpulse.operators import quality as Q
from importpulse.operators import requests as Rq
from importpulse.operators import rollups as R
from importpulse.sources import warehouse as W
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import stored_usage
from importpulse.session import new_workspace
from importpulse.sources.tables import KEY, PAIR, read_table

SUMMARY_SIZE = 5000

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_day(*args: object) -> str:
    """Exactly one valid YYYY-MM-DD date, or ValueError."""
    if len(args) != 1 or not isinstance(args[0], (str, dt.date)):
        raise ValueError("a load needs exactly one date argument (YYYY-MM-DD)")
    value = args[0] if isinstance(args[0], str) else args[0].isoformat()
    if not _DAY.fullmatch(value):
        raise ValueError(f"not a YYYY-MM-DD date: {value!r}")
    dt.date.fromisoformat(value)
    return value


def days_between(start: str, end: str) -> list[str]:
    first, last = dt.date.fromisoformat(validate_day(start)), dt.date.fromisoformat(validate_day(end))
    if first > last:
        raise ValueError("start is after end")
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


@dataclass
class LoadResult:
    """What a load stored, and counts observed while it ran."""

    usage: DataFrame
    metrics: dict[str, int] = field(default_factory=dict)


def seed_warehouse(
    warehouse: str, history: DataFrame | None = None, catalog: DataFrame | None = None
) -> None:
    """Start a warehouse from stored usage of earlier days and a catalog."""
    if history is not None:
        usage = history.select(*KEY, F.col("usage_count").cast("bigint").alias("usage_count"))
        for table in ("loaded_usage", "commits"):
            W.write_daily_partition(usage, warehouse, name=table)
    if catalog is not None:
        W.write_partitions(
            catalog.select(*PAIR).withColumn("batch", F.lit(W.CATALOG_SEED)),
            warehouse,
            "imports",
            replace=[(W.CATALOG_SEED,)],
        )


def _observed_records(lines: DataFrame, observation: Observation) -> DataFrame:
    """Import records of dump lines, counting lines and unparsable lines."""
    docs = E.parse_documents(E.repair_mongo_json(E.scan_commit_dump(lines)))
    docs = docs.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("doc").isNull()).alias("dropped_lines"),
    )
    files = E.detect_language(E.explode_changed_files(docs))
    return E.project_import_records(E.extract_import_changes(files))


def load_usage(
    spark: SparkSession, lines: DataFrame, warehouse: str, days: list[str] | None = None
) -> LoadResult:
    """Replace `days` of the loaded usage with the net usage of `lines`, and serve them anew.

    Without `days`, those of the lines' files are replaced.
    """
    days = days or _dump_days(lines.select(dump_date("file_name").alias("commit_date")))
    observation = Observation("dump_lines")
    usage = R.daily_import_usage(_observed_records(lines, observation))
    W.write_daily_partition(usage, warehouse, days, "loaded_usage")
    metrics = _observed_counts(observation)
    return LoadResult(serve_days(spark, warehouse, days), metrics)


def serve_days(
    spark: SparkSession, warehouse: str, days: list[str], received: DataFrame | None = None
) -> DataFrame:
    """Rebuild `days` of the served usage: loaded usage plus late batches, by default all stored ones."""
    if received is None:
        received = W.read_stored(spark, warehouse, "received_commits")
    late = received.where(F.col("commit_date").isin([F.lit(d).cast("date") for d in days]))
    loaded = W.read_days(spark, warehouse, "loaded_usage", days)
    W.write_daily_partition(M.merge_received_usage(loaded, late), warehouse, days)
    return W.read_days(spark, warehouse, "commits", days)


def _observed_counts(observation: Observation) -> dict[str, int]:
    """The observed line counts; zero when no line reached the observed step.

    When Spark proves at planning time that no input row exists (for example
    a filtered local table), the observed step never runs and reports nothing.
    """
    try:
        return {k: int(v) for k, v in observation.get.items()}
    except Exception as err:
        if "toPyRow" not in str(err):
            raise
        return {"lines": 0, "dropped_lines": 0}


def extend_catalog(spark: SparkSession, usage: DataFrame, warehouse: str, days: list[str]) -> DataFrame:
    """Append to the catalog the pairs of `usage` it lacks, batch = first day seen.

    The pairs are compared with the whole catalog and only ever appended, so a
    rerun adds nothing and a corrected dump removes nothing.
    """
    catalog = W.read_stored(spark, warehouse, "imports")
    first_seen = usage.groupBy(*PAIR).agg(
        F.date_format(F.min("commit_date"), "yyyy-MM-dd").alias("batch")
    )
    added = first_seen.join(catalog.select(*PAIR), PAIR, "left_anti")
    added.write.mode("append").partitionBy("batch").parquet(W.table_path(warehouse, "imports"))
    return W.read_stored(spark, warehouse, "imports").where(F.col("batch").isin(days))


def daily_rollups(spark: SparkSession, warehouse: str, days: list[str], n: int = SUMMARY_SIZE) -> DataFrame:
    """Replace the summary (top n per language) and the language totals of `days`.

    Both are computed from the stored net usage of those days; totals cover
    all imports, not only the top n.
    """
    usage = W.read_days(spark, warehouse, "commits", days)
    W.write_partitions(
        R.daily_import_summary(usage, n),
        warehouse,
        "daily_import_summary",
        replace=[(d,) for d in days],
        sort_by=["language_name", "import_name"],
    )
    W.write_partitions(
        R.daily_language_totals(usage), warehouse, "daily_language_totals", replace=[(d,) for d in days]
    )
    return W.read_days(spark, warehouse, "daily_import_summary", days)


def refresh_day(spark: SparkSession, dump_lines: DataFrame, warehouse: str, *day: object) -> LoadResult:
    """Daily load of one dump day into net usage, catalog, summary and totals.

    `dump_lines` holds file_name and value (and line_id); only the lines of the
    day's file are read. Safe to repeat.
    """
    d = validate_day(*day)
    lines = dump_lines.where(F.col("file_name") == F.lit(f"commits_{d}.json"))
    result = load_usage(spark, lines, warehouse, [d])
    extend_catalog(spark, result.usage, warehouse, [d])
    daily_rollups(spark, warehouse, [d])
    return result


def backfill_days(
    spark: SparkSession, dump_lines: DataFrame, warehouse: str, start: str, end: str
) -> LoadResult:
    """Load every dump day from start to end in one run.

    One scan groups all days; the tables equal refreshing each day in order.
    Requested days without lines are cleared.
    """
    days = days_between(start, end)
    in_range = dump_lines.where(F.col("file_name").isin([f"commits_{d}.json" for d in days]))
    result = load_usage(spark, in_range, warehouse, days)
    extend_catalog(spark, result.usage, warehouse, days)
    daily_rollups(spark, warehouse, days)
    return result


def apply_late_batches(
    spark: SparkSession, received: DataFrame, warehouse: str, batch_id: str | Column
) -> list[str]:
    """Add late batches to the served usage and store them; returns the commit days touched.

    `batch_id` names the delivery that a row came with. A batch sent again
    replaces its earlier delivery, also on days that it has left; batches of
    other names all count. The days are served before the batch is stored, so a
    run that was cut off can be repeated.
    """
    tagged = received.withColumn("batch_id", F.lit(batch_id))
    ids = [batch_id] if isinstance(batch_id, str) else [r.batch_id for r in tagged.select("batch_id").distinct().collect()]
    stored = W.read_stored(spark, warehouse, "received_commits")
    replaced = stored.where(F.col("batch_id").isin(ids)).select("commit_date", "received_date", "batch_id").distinct().collect()
    days = sorted({r.commit_date.isoformat() for r in replaced} | set(_dump_days(received)))
    if days:
        others = stored.where(~F.col("batch_id").isin(ids))
        serve_days(spark, warehouse, days, others.unionByName(tagged.select(others.columns)))
        W.write_partitions(tagged, warehouse, "received_commits", [tuple(r) for r in replaced])
    return days


def merge_late_batches(
    spark: SparkSession, received: DataFrame, warehouse: str, batch_id: str | Column
) -> DataFrame:
    """Apply late batches by additive upsert, then refresh summary and totals of the days touched."""
    days = apply_late_batches(spark, received, warehouse, batch_id)
    if days:
        daily_rollups(spark, warehouse, days)
    return W.read_stored(spark, warehouse, "commits")


def rebuild_import_catalog(spark: SparkSession, warehouse: str, usage: DataFrame, staging: str) -> DataFrame:
    """Replace the catalog by one row per pair stored in it or in `usage`.

    Returns the pairs with in_catalog and in_usage flags. The rebuilt pairs are
    written to `staging` first, because a table cannot be overwritten while it
    is being read.
    """
    catalog = W.read_stored(spark, warehouse, "imports").select(*PAIR).distinct()
    used = usage.select(*PAIR).distinct()
    flagged = (
        catalog.withColumn("in_catalog", F.lit(True))
        .join(used.withColumn("in_usage", F.lit(True)), PAIR, "full")
        .select(
            *PAIR,
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            F.coalesce("in_usage", F.lit(False)).alias("in_usage"),
        )
    )
    flagged.write.mode("overwrite").parquet(staging)
    rebuilt = spark.read.parquet(staging)
    batches = [r.batch for r in W.read_stored(spark, warehouse, "imports").select("batch").distinct().collect()]
    W.write_partitions(
        rebuilt.select(*PAIR).withColumn("batch", F.lit(W.CATALOG_SEED)),
        warehouse,
        "imports",
        replace=[(b,) for b in batches],
    )
    return rebuilt


def repair_replayed_days(spark: SparkSession, dump_lines: DataFrame, warehouse: str) -> DataFrame:
    """Correct the stored days whose dump was appended again by a retried conversion.

    Lines of one file with the same text count once. Only days whose usage changes
    are stored anew, with their summary and language totals. Returns the rows that
    were corrected, with the usage stored before; a second repair finds none.
    """
    files = [r.file_name for r in A.replayed_files(dump_lines).collect()]
    lines = A.count_lines_once(A.line_imports(dump_lines.where(F.col("file_name").isin(files))))
    corrected = R.daily_import_usage(A.import_rows(lines))
    days = _dump_days(spark.createDataFrame([(f,) for f in files], "file_name string").select(dump_date("file_name").alias("commit_date")))
    stored = W.read_days(spark, warehouse, "loaded_usage", days)
    path = new_workspace(spark, "usage-corrections")
    A.usage_corrections(stored, corrected).write.parquet(path)
    corrections = spark.read.parquet(path)
    changed = _dump_days(corrections)
    if changed:
        # The stored rows are read before they are replaced, so they are copied first.
        fixed = stored.where(F.col("commit_date").isin([F.lit(d).cast("date") for d in changed])).join(corrections, KEY, "left")
        fixed = fixed.select(*KEY, F.coalesce("corrected_usage", "usage_count").alias("usage_count"))
        fixed.write.parquet(f"{path}-days")
        W.write_daily_partition(spark.read.parquet(f"{path}-days"), warehouse, changed, "loaded_usage")
        serve_days(spark, warehouse, changed)
        daily_rollups(spark, warehouse, changed)
    return corrections


def store_quarantine(bad_lines: DataFrame, warehouse: str, checked: DataFrame) -> None:
    """Write quarantined dump lines to their own table, one partition per file.

    `checked` holds the file_name of every checked line. A checked file without bad
    lines leaves the quarantine.
    """
    held = W.read_stored(bad_lines.sparkSession, warehouse, "quarantine").select("file_name").distinct()
    files = held.join(checked.select("file_name").distinct(), "file_name", "left_semi").collect()
    W.write_partitions(bad_lines, warehouse, "quarantine", [(r.file_name,) for r in files])


def store_rejected_requests(rejected: DataFrame, warehouse: str, checked_date: str) -> None:
    """Write the rejected dashboard requests of one validation day to their own table."""
    day = validate_day(checked_date)
    W.write_partitions(
        rejected.withColumn("checked_date", F.lit(day).cast("date")),
        warehouse,
        W.REJECTED_REQUESTS,
        replace=[(day,)],
    )


def quarantined_per_file(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many lines each dump file has in quarantine, by reason."""
    return Q.quarantine_counts_per_file(W.read_stored(spark, warehouse, "quarantine"))


def load_authored_batches(spark: SparkSession, dump_lines: DataFrame, warehouse: str) -> list[str]:
    """Store each dump as a batch of usage by the days its commits were written; returns those days.

    A dump that is loaded again replaces its earlier batch. Usage by commit day,
    summed over all batches, is kept apart from the usage by dump day.
    """
    arrived = _dump_days(dump_lines.select(dump_date("file_name").alias("commit_date")))
    left = _dump_days(W.read_days(spark, warehouse, "authored_batches", arrived))
    usage = M.sum_by_key(E.authored_records(dump_lines), ["received_date", *KEY])
    W.write_partitions(usage, warehouse, "authored_batches", [(d,) for d in arrived], sort_by=KEY)
    days = sorted({*left, *_dump_days(W.read_days(spark, warehouse, "authored_batches", arrived))})
    written = W.read_partitions(spark, warehouse, "authored_batches", "commit_date", [F.lit(d).cast("date") for d in days])
    W.write_daily_partition(M.sum_by_key(written), warehouse, days, "authored_usage")
    return days


# ---------------------------------------------------------------------------
# Jobs over the tables in `folder`. Each works in a new warehouse folder under
# the session's shared folder, seeded from the stored tables, and returns what
# it stored, read back.
# ---------------------------------------------------------------------------

# The day refreshed and rolled up on its own, and the dump range backfilled.
LOAD_DAY = "2024-03-12"
BACKFILL_START, BACKFILL_END = "2024-03-01", "2024-03-28"
# The stored late batches bear no name; each arrival day is one delivery.
_ARRIVAL = "date_format(received_date, 'yyyy-MM-dd')"


def _tables(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _dump_days(usage: DataFrame) -> list[str]:
    """The distinct days of a usage table (one row per day reaches the driver)."""
    days = usage.where("commit_date is not null").select("commit_date").distinct()
    return [r.commit_date.isoformat() for r in days.collect()]


def run_refresh_day(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "refresh-day")
    seed_warehouse(warehouse, catalog=_tables(spark, folder, "import_catalog"))
    return refresh_day(spark, _tables(spark, folder, "dump_lines"), warehouse, LOAD_DAY).usage


def run_backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "backfill")
    seed_warehouse(warehouse, catalog=_tables(spark, folder, "import_catalog"))
    lines = _tables(spark, folder, "dump_lines")
    return backfill_days(spark, lines, warehouse, BACKFILL_START, BACKFILL_END).usage


def run_daily_rollups(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "rollups")
    lines = _tables(spark, folder, "dump_lines").where(F.col("file_name") == f"commits_{LOAD_DAY}.json")
    load_usage(spark, lines, warehouse, [LOAD_DAY])
    return daily_rollups(spark, warehouse, [LOAD_DAY])


def run_extend_import_catalog(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "catalog")
    seed_warehouse(warehouse, catalog=_tables(spark, folder, "import_catalog"))
    load_usage(spark, _tables(spark, folder, "dump_lines"), warehouse)
    usage = W.read_stored(spark, warehouse, "commits")
    return extend_catalog(spark, usage, warehouse, _dump_days(usage)).select(*PAIR)


def run_merge_late_batches(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "merge")
    seed_warehouse(warehouse, _tables(spark, folder, "usage_history"))
    load_usage(spark, _tables(spark, folder, "dump_lines"), warehouse)
    return merge_late_batches(spark, _tables(spark, folder, "received_usage"), warehouse, F.expr(_ARRIVAL))


def run_received_usage_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The dumps as batches of usage by the day commits were written, so that late commits count on their own day."""
    warehouse = new_workspace(spark, "authored")
    load_authored_batches(spark, _tables(spark, folder, "dump_lines"), warehouse)
    return W.read_stored(spark, warehouse, "authored_batches")


def publish_served_usage(spark: SparkSession, folder: str) -> str:
    """A warehouse with one served usage table of history, dumps and late batches, and every day's summary and totals."""
    warehouse = new_workspace(spark, "served")
    seed_warehouse(warehouse, _tables(spark, folder, "usage_history"))
    load_usage(spark, _tables(spark, folder, "dump_lines"), warehouse)
    apply_late_batches(spark, _tables(spark, folder, "received_usage"), warehouse, F.expr(_ARRIVAL))
    daily_rollups(spark, warehouse, _dump_days(W.read_stored(spark, warehouse, "commits")))
    return warehouse


def run_publish_served_usage(spark: SparkSession, folder: str) -> DataFrame:
    return W.read_stored(spark, publish_served_usage(spark, folder), "daily_import_summary")


def run_serve_dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Both charts of every logged request, from the stored summary and totals.

    The import lists that the requests' languages offer on those days are stored
    beside them as `requested_import_lists`. No dump is read while serving.
    """
    warehouse = publish_served_usage(spark, folder)
    requests = _tables(spark, folder, "trend_requests")
    summary = W.read_stored(spark, warehouse, "daily_import_summary")
    Rq.requested_import_lists(requests, summary).write.parquet(f"{warehouse}/requested_import_lists")
    return Rq.serve_dashboard_panels(requests, summary, W.read_stored(spark, warehouse, "daily_language_totals"))


def run_repair_replayed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load all dump days as they are, then correct those that hold replayed lines."""
    warehouse = new_workspace(spark, "repair")
    lines = _tables(spark, folder, "dump_lines")
    load_usage(spark, lines, warehouse)
    return repair_replayed_days(spark, lines, warehouse)


def run_write_daily_partition(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "daily-partition")
    W.write_daily_partition(stored_usage(spark, folder), warehouse)
    return W.read_stored(spark, warehouse, "commits")


def run_rebuild_import_catalog(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "rebuild-catalog")
    seed_warehouse(warehouse, catalog=_tables(spark, folder, "import_catalog"))
    return rebuild_import_catalog(spark, warehouse, stored_usage(spark, folder), f"{warehouse}/_rebuilt")


# ---------------------------------------------------------------------------
# DuckDB oracles for what the load jobs store.
# ---------------------------------------------------------------------------

REFRESH_DAY_SQL = with_extraction(f"SELECT * FROM n WHERE commit_date = DATE '{LOAD_DAY}'")

BACKFILL_DAYS_SQL = with_extraction(
    f"SELECT * FROM n WHERE commit_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'"
)

DAILY_ROLLUPS_SQL = with_extraction(
    f"""
SELECT commit_date AS summary_date, language_name, import_name, usage_count FROM (
  SELECT *, row_number() OVER (PARTITION BY language_name
                               ORDER BY usage_count DESC, import_name COLLATE "C") AS rn
  FROM n WHERE commit_date = DATE '{LOAD_DAY}') WHERE rn <= {SUMMARY_SIZE}
"""
)

EXTEND_IMPORT_CATALOG_SQL = with_extraction(
    """
SELECT DISTINCT language_name, import_name FROM n
WHERE NOT EXISTS (SELECT 1 FROM import_catalog c
                  WHERE c.language_name = n.language_name AND c.import_name = n.import_name)
"""
)

MERGE_LATE_BATCHES_SQL = with_extraction(
    """
SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
FROM (SELECT * FROM u
      UNION ALL
      SELECT commit_date, language_name, import_name, usage_count FROM received_usage)
GROUP BY ALL
"""
)

_SERVED_CTE = """
s AS (SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
      FROM (SELECT * FROM u
            UNION ALL
            SELECT commit_date, language_name, import_name, usage_count FROM received_usage)
      GROUP BY ALL)
"""

REPAIR_REPLAYED_DAYS_SQL = with_extraction(
    """
SELECT commit_date, language_name, import_name, n.usage_count AS stored_usage, o.usage_count AS corrected_usage
FROM n JOIN o USING (commit_date, language_name, import_name) WHERE n.usage_count <> o.usage_count
""",
    """
o AS (SELECT commit_date, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
      FROM records WHERE line_id IN (SELECT MIN(line_id) FROM dump_lines GROUP BY file_name, value)
      GROUP BY ALL)
""",
)

SERVE_DASHBOARD_PANELS_SQL = with_extraction(
    """
SELECT request_id, 'top_imports' AS panel, import_name AS label, panel_date, usage_count AS value
FROM asked JOIN (
  SELECT *, row_number() OVER (PARTITION BY commit_date, language_name
                               ORDER BY usage_count DESC, import_name COLLATE "C") AS rn
  FROM s) t ON t.commit_date = panel_date AND t.language_name = asked.language_name AND rn <= 10
UNION ALL
SELECT request_id, 'language_totals', t.language_name, panel_date, value
FROM asked JOIN (SELECT commit_date, language_name, CAST(SUM(usage_count) AS BIGINT) AS value FROM s GROUP BY ALL) t
  ON t.commit_date = panel_date
""",
    _SERVED_CTE.strip()
    + """,
asked AS (SELECT request_id, language_name,
                 coalesce(end_date, CAST(timezone('UTC', requested_at) AS DATE) - 1) AS panel_date
          FROM trend_requests)
""",
)

PUBLISH_SERVED_USAGE_SQL = with_extraction(
    f"""
SELECT commit_date AS summary_date, language_name, import_name, usage_count FROM (
  SELECT *, row_number() OVER (PARTITION BY commit_date, language_name
                               ORDER BY usage_count DESC, import_name COLLATE "C") AS rn
  FROM s) WHERE rn <= {SUMMARY_SIZE}
""",
    _SERVED_CTE,
)

WRITE_DAILY_PARTITION_SQL = with_extraction("SELECT * FROM u")

REBUILD_IMPORT_CATALOG_SQL = with_extraction(
    """
SELECT coalesce(c.language_name, us.language_name) AS language_name,
       coalesce(c.import_name, us.import_name) AS import_name,
       c.language_name IS NOT NULL AS in_catalog,
       us.language_name IS NOT NULL AS in_usage
FROM c FULL JOIN us USING (language_name, import_name)
""",
    """
c AS (SELECT DISTINCT language_name, import_name FROM import_catalog),
us AS (SELECT DISTINCT language_name, import_name FROM u)
""",
)

RECEIVED_USAGE_FROM_DUMPS_SQL = with_extraction(
    """
SELECT r.commit_date AS received_date, CASE WHEN written THEN CAST(author_date[:10] AS DATE) ELSE r.commit_date END AS commit_date,
       language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
FROM records r JOIN authored USING (line_id) GROUP BY ALL
""",
    """
authored AS (
  SELECT line_id, author_date, coalesce(regexp_full_match(author_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                                        AND TRY_CAST(author_date[:19] AS TIMESTAMP) IS NOT NULL, FALSE) AS written
  FROM (SELECT line_id, CASE WHEN json_type(doc, '$.commit.author.date') = 'VARCHAR' THEN json_extract_string(doc, '$.commit.author.date') END AS author_date FROM docs)
)
""",
)
