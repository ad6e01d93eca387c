"""Small builders shared by the tests."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from importpulse.sources.tables import DUMP_LINES


def wrap(doc: dict, oid: str = "00af") -> str:
    """A dump line: a JSON document with a database id wrapper in front."""
    body = json.dumps(doc)
    return '{"_id": ObjectId( "' + oid + '" ), ' + body[1:]


def dump(spark: SparkSession, lines: list[str], day: str = "2024-03-12") -> DataFrame:
    rows = [(i + 1, f"commits_{day}.json", i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINES)


def one_file(spark: SparkSession, filename: str, patch: str, day: str = "2024-03-12") -> DataFrame:
    return dump(spark, [wrap({"files": [{"filename": filename, "patch": patch}]})], day)


def multiset(df: DataFrame, *cols: str) -> Counter:
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def canonical_rows(pdf) -> list[tuple]:
    """Rows of a pandas frame as sorted tuples of comparable text values."""
    import datetime
    import math

    import numpy as np
    import pandas as pd

    def norm(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, pd.Timestamp):
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            return str(v.date()) if v == v.normalize() else v.isoformat()
        if isinstance(v, datetime.datetime):
            return v.isoformat()
        if isinstance(v, datetime.date):
            return v.isoformat()
        if isinstance(v, (float, np.floating)):
            return f"{float(v):.9g}"
        if isinstance(v, (bool, np.bool_)):
            return str(bool(v))
        if isinstance(v, (int, np.integer)):
            return str(int(v))
        return str(v)

    rows = [tuple(norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def duckdb_tables(folder: str):
    """A DuckDB connection with a view per table of `folder`."""
    import duckdb

    con = duckdb.connect()
    for name in ("dump_lines", "received_usage", "usage_history", "import_catalog", "trend_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
