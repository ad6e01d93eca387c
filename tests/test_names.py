"""Reports on import names against brute force, on made-up names."""

import random

from importpulse.operators import names as N


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        unlike = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(unlike) == 2 and unlike[1] == unlike[0] + 1 and a[unlike[0]] == b[unlike[1]] and a[unlike[1]] == b[unlike[0]]
        return len(unlike) == 1 or swapped
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lookalikes_equal_brute_force(spark):
    draw = random.Random(3)
    names = {"".join(draw.choices("abé😀.", k=draw.randint(0, 5))) for _ in range(400)}
    rows = [(language, name, draw.randint(-3, 6)) for name in sorted(names) for language in ("Java", "Rust") if draw.random() < 0.7]
    want = set()
    for language, name, total in rows:
        better = [(-t, other) for lang, other, t in rows if lang == language and t > total and one_slip(name, other)]
        if better:
            want.add((language, name, total, min(better)[1], -min(better)[0]))
    got = N.lookalike_imports(spark.createDataFrame(rows, "language_name string, import_name string, total_usage long")).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_lookalikes_never_collect_names_on_the_driver(spark, scratch, capsys):
    """The names' file is small, but holds many times its size in names with a letter taken out."""
    rows = [("Java", f"org.{i % 7}.name{i}", i) for i in range(2000)]
    spark.createDataFrame(rows, "language_name string, import_name string, total_usage long").write.parquet(f"{scratch}/totals")
    found = N.lookalike_imports(spark.read.parquet(f"{scratch}/totals"))
    assert found.count() > 1000
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Broadcast" not in plan


def test_packages_of_odd_names(spark):
    rows = spark.createDataFrame([(name,) for name in ("org.ab.C", "a..b", ".a", "a.", "", "plain")], "import_name string")
    got = {r[0]: r[1] for r in rows.select("import_name", N.packages_of(rows.import_name)).collect()}
    assert got == {"org.ab.C": ["org", "org.ab", "org.ab.C"], "a..b": ["a", "a.", "a..b"], ".a": [".a"], "a.": ["a", "a."], "": [""], "plain": ["plain"]}
