"""Jobs that look into import names, each with DuckDB SQL that states the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.operators import names as N
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import stored_usage
from importpulse.sources.tables import PAIR


def run_package_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily usage of whole packages, since dotted names spread one library's usage over many imports."""
    return N.package_usage(stored_usage(spark, folder))


def run_lookalike_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Imports that may be misspelt, or impostors of a more used import."""
    totals = stored_usage(spark, folder).groupBy(*PAIR).agg(F.sum("usage_count").cast("bigint").alias("total_usage"))
    return N.lookalike_imports(totals)


PACKAGE_USAGE_SQL = with_extraction(
    """
SELECT commit_date, language_name, package_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count, COUNT(*) AS imports
FROM (SELECT commit_date, language_name, usage_count, import_name,
             unnest(list_transform(generate_series(1, length(import_name) + 1), lambda i:
                    CASE WHEN i = length(import_name) + 1 OR substr(import_name, i, 1) = '.' THEN substr(import_name, 1, i - 1) END)) AS package_name
      FROM u WHERE language_name IN ('C#', 'F#', 'Java', 'Kotlin', 'Scala', 'Swift'))
WHERE package_name <> '' OR (import_name = '' AND package_name IS NOT NULL)
GROUP BY ALL
"""
)

LOOKALIKE_IMPORTS_SQL = with_extraction(
    """
SELECT a.language_name, a.import_name, a.total_usage,
       arg_min(b.import_name, (-b.total_usage, b.import_name)) AS lookalike_name, MAX(b.total_usage) AS lookalike_usage
FROM totals a JOIN totals b ON a.language_name = b.language_name AND b.total_usage > a.total_usage
                           AND damerau_levenshtein(a.import_name, b.import_name) = 1
GROUP BY ALL
""",
    "totals AS (SELECT language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS total_usage FROM u GROUP BY ALL)",
)
