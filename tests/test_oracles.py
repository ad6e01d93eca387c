"""Every job with DuckDB SQL beside it returns the same rows as that SQL."""

import importlib

import pytest

from conftest import data_dir
from helpers import canonical_rows, duckdb_tables

JOBS = {
    "extraction": [
        "scan_commit_dump", "repair_mongo_json", "parse_commits", "explode_changed_files",
        "detect_language", "extract_import_changes", "project_import_records", "imports_python",
        "imports_scala", "imports_haskell", "imports_java", "imports_csharp", "imports_rust",
        "imports_javascript", "imports_kotlin", "imports_typescript", "imports_swift", "imports_fsharp",
    ],
    "usage": [
        "daily_import_usage", "distinct_imports", "daily_language_totals", "received_language_totals",
        "new_imports", "daily_import_summary", "merge_received_usage", "upsert_by_key", "filter_usage",
        "import_trend", "distinct_languages", "language_share", "top_imports", "list_imports",
        "dashboard_day_view", "language_leaderboard", "language_rank_changes", "distinct_imports_per_language_day",
        "late_arrival_profile", "received_vs_stored_totals", "daily_rank_changes",
        "catalog_replay_by_day", "dropped_imports",
    ],
    "checks": [
        "dump_quality_report", "duplicate_line_report", "commit_import_stats", "usage_by_extension",
        "validate_trend_requests", "requested_imports_popularity", "serve_trend_requests", "import_rule_coverage",
        "quarantine_counts_per_file", "outdated_trend_answers", "dump_field_profile",
    ],
    "loads": [
        "refresh_day", "backfill_days", "daily_rollups", "extend_import_catalog", "merge_late_batches", "publish_served_usage",
        "write_daily_partition", "rebuild_import_catalog", "repair_replayed_days", "serve_dashboard_panels",
        "received_usage_from_dumps",
    ],
    "streams": [
        "ingest_new_dumps", "stream_language_totals", "stream_new_import_alerts", "stream_received_merge",
    ],
    "trends": [
        "import_lifetime_stats", "cumulative_usage", "moving_week_usage", "week_over_week_gainers",
        "import_usage_trend_slope",
    ],
    "names": ["package_usage", "lookalike_imports"],
    "adoption": ["repository_import_inventory", "import_adoption_breadth"],
}

CASES = [(m, q) for m, qs in JOBS.items() for q in qs]
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    folder = data_dir(request.param)
    return folder, duckdb_tables(folder)


@pytest.mark.parametrize("module,name", CASES, ids=[q for _, q in CASES])
def test_job_matches_sql(spark, tables, module, name):
    folder, con = tables
    mod = importlib.import_module(f"importpulse.plans.{module}")
    got = getattr(mod, f"run_{name}")(spark, folder).toPandas()
    want = con.execute(getattr(mod, f"{name.upper()}_SQL")).df()
    assert list(got.columns) == list(want.columns)
    assert canonical_rows(got) == canonical_rows(want)
