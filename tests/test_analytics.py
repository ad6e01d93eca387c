"""Analytics checked against brute-force versions on small tables built here."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from helpers import duckdb_tables
from importpulse.operators import analytics as A
from importpulse.plans import trends as T
from importpulse.plans.extraction import with_extraction
from importpulse.sources.tables import NET_USAGE

START = dt.date(2024, 2, 1)


def random_usage(seed=7, pairs=12, days=40):
    rnd = random.Random(seed)
    rows = []
    for p in range(pairs):
        for d in range(days):
            if rnd.random() < 0.6:
                n = rnd.randint(-5, 20) + (200 if rnd.random() < 0.03 else 0)
                rows.append((START + dt.timedelta(days=d), "Python" if p % 2 else "Java", f"i{p}", n))
    return rows


def dense(rows, start, n_days):
    """Per pair, the daily series over n_days from start (0 without a row)."""
    out = {}
    for d, lang, imp, n in rows:
        t = (d - start).days
        if 0 <= t < n_days:
            out.setdefault((lang, imp), np.zeros(n_days))[t] = n
    return out


def test_trend_slope_matches_least_squares(spark):
    rows = random_usage()
    got = A.import_usage_trend_slope(spark.createDataFrame(rows, NET_USAGE), "2024-02-05", 30, 10).collect()
    series = dense(rows, dt.date(2024, 2, 5), 30)
    counts = {}
    for d, lang, imp, _ in rows:
        if dt.date(2024, 2, 5) <= d <= dt.date(2024, 3, 5):
            counts[(lang, imp)] = counts.get((lang, imp), 0) + 1
    want = {k: np.polyfit(np.arange(30), v, 1) for k, v in series.items() if counts[k] >= 10}
    assert {(r.language_name, r.import_name) for r in got} == set(want)
    for r in got:
        slope, intercept = want[(r.language_name, r.import_name)]
        assert r.slope == pytest.approx(slope, abs=1e-9)
        assert r.intercept == pytest.approx(intercept, abs=1e-9)


def test_forecast_extends_the_fitted_line(spark):
    rows = random_usage(seed=3)
    got = A.forecast_import_usage(spark.createDataFrame(rows, NET_USAGE), "2024-03-11", 28, 7, 7).toPandas()
    series = dense(rows, dt.date(2024, 2, 13), 28)
    for (lang, imp), y in series.items():
        slope, intercept = np.polyfit(np.arange(28), y, 1)
        mine = got[(got.language_name == lang) & (got.import_name == imp)].sort_values("forecast_date")
        if (y != 0).sum() < 7 and mine.empty:
            continue
        want = intercept + slope * np.arange(28, 35)
        assert np.allclose(mine.forecast_usage.values, want)
        assert mine.forecast_date.iloc[0] == dt.date(2024, 3, 12)


def test_spike_days_match_brute_force(spark):
    rows = random_usage(seed=11)
    got = A.usage_spike_days(spark.createDataFrame(rows, NET_USAGE), 14, 3.0, 10).toPandas()
    df = pd.DataFrame(rows, columns=["commit_date", "language_name", "import_name", "usage_count"])
    want = set()
    for (lang, imp), g in df.groupby(["language_name", "import_name"]):
        by_day = dict(zip(g.commit_date, g.usage_count))
        for d, n in by_day.items():
            base = np.array([by_day.get(d - dt.timedelta(days=k), 0) for k in range(1, 15)], dtype=float)
            mean, std = base.mean(), base.std()
            jump = (n - mean) / std > 3.0 if std > 0 else n > mean
            if n >= 10 and jump:
                want.add((d, lang, imp))
    assert set(zip(got.commit_date, got.language_name, got.import_name)) == want
    assert want


def components_brute_force(incidence):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_line = {}
    for line, lang, imp in incidence:
        parent.setdefault((lang, imp), (lang, imp))
        by_line.setdefault(line, []).append((lang, imp))
    for nodes in by_line.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    names = [("Python", f"p{i}") for i in range(30)] + [("Java", f"j{i}") for i in range(20)] + [("Python", "Zed"), ("Python", "zed")]
    incidence = []
    for line in range(40):
        for node in rnd.sample(names, rnd.choice([1, 1, 2, 3])):
            incidence.append((line, *node))
    df = spark.createDataFrame(incidence, "line_id long, language_name string, import_name string")
    got = {(r.language_name, r.import_name): (r.root_language, r.root_import) for r in A.cooccurrence_components(df).collect()}
    assert got == components_brute_force(incidence)


def test_components_on_dump_match_union_find(spark):
    folder = data_dir("sf0.001")
    incidence = [tuple(r) for r in T.added_import_incidence(spark, folder).collect()]
    got = {(r.language_name, r.import_name): (r.root_language, r.root_import) for r in T.run_import_cooccurrence_components(spark, folder).collect()}
    assert got == components_brute_force(incidence)


def test_sketches_meet_their_bounds(spark):
    folder = data_dir("sf0.01")
    con = duckdb_tables(folder)
    approx = T.run_approx_distinct_imports(spark, folder).toPandas()
    exact = con.execute(with_extraction("SELECT commit_date, language_name, COUNT(*) AS n FROM n GROUP BY ALL")).df()
    approx["commit_date"] = pd.to_datetime(approx.commit_date)
    exact["commit_date"] = pd.to_datetime(exact.commit_date)
    both = approx.merge(exact, on=["commit_date", "language_name"], how="outer")
    assert len(both) == len(approx) == len(exact)
    assert ((both.approx_imports - both.n).abs() <= 0.1 * both.n).all()

    top = T.run_approx_top_imports(spark, folder).toPandas()
    true = con.execute(
        with_extraction("SELECT language_name, import_name, COUNT(*) FILTER (WHERE usage_count = 1) AS t FROM records GROUP BY ALL")
    ).df()
    for lang, g in true.groupby("language_name"):
        total, eps = g.t.sum(), 0.001 * g.t.sum()
        t20 = g.t.sort_values(ascending=False).iloc[19] if len(g) >= 20 else 0
        mine = top[top.language_name == lang].merge(g, on=["language_name", "import_name"], how="left")
        assert len(mine) <= 20
        assert set(g[g.t > total / 20].import_name) <= set(mine.import_name)
        assert (mine.t >= t20 - eps).all()
        assert ((mine.approx_additions - mine.t).abs() <= eps).all()

    quantiles = T.run_approx_usage_quantiles(spark, folder).toPandas()
    values = con.execute(with_extraction("SELECT language_name, usage_count FROM u")).df()
    for _, row in quantiles.iterrows():
        v = values[values.language_name == row.language_name].usage_count.values
        for p, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            x = row[col]
            assert x in v
            assert (v < x).mean() - 0.01 <= p <= (v <= x).mean() + 0.01


def test_components_of_a_long_chain_converge_in_few_rounds(spark):
    # Commit i adds imports c{i} and c{i+1}: one chain of 300 imports.
    incidence = [(i, "Go", f"c{i:03d}") for i in range(299)] + [(i, "Go", f"c{i + 1:03d}") for i in range(299)]
    df = spark.createDataFrame(incidence, "line_id long, language_name string, import_name string")
    got = A.cooccurrence_components(df).collect()
    assert len(got) == 300
    assert {(r.root_language, r.root_import) for r in got} == {("Go", "c000")}
