"""Streaming jobs over the tables in a folder, run until all arrived files are
processed. Each works in a new folder under the session's shared folder, with
its checkpoint there, and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from importpulse.operators import rollups as R
from importpulse.plans import loads as L
from importpulse.plans.extraction import with_extraction
from importpulse.session import new_workspace
from importpulse.sources import warehouse as W
from importpulse.sources.tables import read_table
from importpulse.streaming import ingest as S


def run_ingest_new_dumps(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "ingest")
    L.seed_warehouse(warehouse, catalog=read_table(spark, folder, "import_catalog"))
    S.ingest_new_dumps(spark, S.dump_table_stream(spark, folder), warehouse, f"{warehouse}/_checkpoint")
    return W.read_stored(spark, warehouse, "commits")


def run_stream_language_totals(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "stream-totals")
    S.stream_language_totals(S.dump_table_stream(spark, folder), warehouse, f"{warehouse}/_checkpoint")
    return W.read_stored(spark, warehouse, W.STREAM_TOTALS)


def run_stream_new_import_alerts(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "alerts")
    L.seed_warehouse(warehouse, catalog=read_table(spark, folder, "import_catalog"))
    S.stream_new_import_alerts(S.dump_table_stream(spark, folder), warehouse, f"{warehouse}/_checkpoint")
    return S.import_alerts(spark, warehouse)


def run_stream_received_merge(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = new_workspace(spark, "stream-merge")
    L.seed_warehouse(warehouse, read_table(spark, folder, "usage_history"))
    L.load_usage(spark, read_table(spark, folder, "dump_lines"), warehouse)
    S.stream_received_merge(S.received_stream(spark, folder), warehouse, f"{warehouse}/_checkpoint")
    return R.daily_language_totals(W.read_stored(spark, warehouse, "commits"))


INGEST_NEW_DUMPS_SQL = with_extraction("SELECT * FROM n")

STREAM_LANGUAGE_TOTALS_SQL = with_extraction(
    "SELECT language_name, commit_date, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage "
    "FROM n GROUP BY ALL"
)

STREAM_NEW_IMPORT_ALERTS_SQL = with_extraction(
    """
SELECT language_name, import_name, MIN(commit_date) AS first_date FROM n
WHERE NOT EXISTS (SELECT 1 FROM import_catalog c
                  WHERE c.language_name = n.language_name AND c.import_name = n.import_name)
GROUP BY language_name, import_name
"""
)

STREAM_RECEIVED_MERGE_SQL = with_extraction(
    """
SELECT language_name, commit_date, CAST(SUM(usage_count) AS BIGINT) AS total_daily_usage
FROM (SELECT * FROM u
      UNION ALL
      SELECT commit_date, language_name, import_name, usage_count FROM received_usage)
GROUP BY ALL
"""
)
