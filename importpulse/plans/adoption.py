"""Jobs about who uses an import, each with DuckDB SQL that states the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from importpulse.operators import adoption as A
from importpulse.plans.extraction import with_extraction
from importpulse.plans.inputs import dump_lines


def run_repository_import_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which repositories use which imports, to find the users of a vulnerable or abandoned library."""
    return A.repository_import_inventory(A.line_imports(dump_lines(spark, folder)))


def run_import_adoption_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """How many repositories add and remove each import, so that one mass commit can't pass for wide adoption."""
    return A.import_adoption_breadth(A.line_imports(dump_lines(spark, folder)))


_REPOSITORY_CTE = """
addressed AS (
  SELECT line_id, regexp_extract(CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') ELSE '' END,
                                 '(?s)^.*?/repos/(.*?)/commits/', 1) AS repository
  FROM docs
),
used AS (SELECT r.*, repository FROM records r JOIN addressed USING (line_id) WHERE repository <> '')
"""

REPOSITORY_IMPORT_INVENTORY_SQL = with_extraction(
    """
SELECT repository, language_name, import_name, CAST(SUM(usage_count) AS BIGINT) AS net_usage,
       MIN(commit_date) FILTER (WHERE usage_count > 0) AS first_added,
       MAX(commit_date) FILTER (WHERE usage_count > 0) AS last_added
FROM used WHERE line_id IN (SELECT MIN(line_id) FROM dump_lines GROUP BY file_name, value)
GROUP BY ALL HAVING SUM(usage_count) > 0
""",
    _REPOSITORY_CTE,
)

IMPORT_ADOPTION_BREADTH_SQL = with_extraction(
    """
SELECT language_name, import_name,
       COUNT(DISTINCT repository) FILTER (WHERE usage_count > 0) AS adding_repositories,
       COUNT(DISTINCT repository) FILTER (WHERE usage_count < 0) AS removing_repositories
FROM used GROUP BY ALL
""",
    _REPOSITORY_CTE,
)
