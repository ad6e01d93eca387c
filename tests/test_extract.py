"""Extraction from dump lines: file languages, import rules and JSON handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import dump, multiset, one_file, wrap
from importpulse.functions import extract as X
from importpulse.operators import extract as E


def languages(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    return [r[0] for r in df.select(X.language_of("filename")).collect()]


def test_language_of_tested_file_names(spark):
    names = ["m.py", "  m.hs  ", "m.scala\n", "m.java\r\n", "m.js"]
    assert languages(spark, names) == ["Python", "Haskell", "Scala", "Java", "JavaScript"]


def test_language_uses_first_extension_run(spark):
    unknown = ["Makefile", "a.PY", "a.c", "a.c++", "a.jsx", "a.test.js", "a.d.ts", ".ci/run.py"]
    assert languages(spark, unknown) == [""] * len(unknown)
    assert languages(spark, ["./a.py", "a.py.bak", "lib.js/notes.md", "a.C", "a.h++"]) == [
        "Python",
        "Python",
        "JavaScript",
        "C++",
        "C++",
    ]


def changes(spark, language, patch):
    ext = {
        "Python": "py", "Scala": "scala", "Java": "java", "Haskell": "hs", "Rust": "rs",
        "JavaScript": "js", "Kotlin": "kt", "C#": "cs", "TypeScript": "ts", "F#": "fs",
        "Swift": "swift", "Go": "go",
    }[language]
    records = E.import_records(one_file(spark, f"src/m.{ext}", patch))
    return multiset(records, "usage_count", "import_name")


def signed(*items):
    return Counter((1 if s[0] == "+" else -1, s[1:]) for s in items)


FORMS = [
    ("Python", "+from decimal import Decimal as D\n+import json\n-import csv", ["+decimal", "+json", "-csv"]),
    ("Scala", "+   import a.b\n  +import a.b.{C, D}\n-import    a.b.E", ["+a.b", "+a.b", "-a.b.E"]),
    ("Java", "+import static a.B.c;\n+import a.*;\n-import d.E;", ["+a.B.c", "+a", "-d.E"]),
    ("Haskell", "+import A (f)\n-import qualified B\n+import C hiding (g)", ["+A", "-B", "+C"]),
    ("Rust", "+use rand::*;\n+use std::{fs, io};", ["+rand", "+std"]),
    (
        "JavaScript",
        '+import a from "m-1";\n+import * as b from "m-2";\n+import { c as d } from "m-3";\n+import "m-4";',
        ["+m-1", "+m-2", "+m-3", "+m-4"],
    ),
    ("Kotlin", "+import a.*\n+import a.B as C", ["+a", "+a.B"]),
    ("C#", "+using A.B;\n+using static A.C;\n+using X = A.D;", ["+A.B", "+A.C", "+A.D"]),
    ("TypeScript", "+import { A } from './x/y_z';\n+import \"./a-b.js\";", ["+x/y_z", "+a-b.js"]),
    ("F#", "+open A\n+open A.B", ["+A", "+A.B"]),
    ("Swift", "+import A\n+import A.B\n+import class A.B", ["+A", "+A.B", "+A.B"]),
]


@pytest.mark.parametrize("language,patch,expected", FORMS, ids=[f[0] for f in FORMS])
def test_import_forms(spark, language, patch, expected):
    assert changes(spark, language, patch) == signed(*expected)


EDGES = [
    ("Python", "@@ -1 +1 @@\n import os", []),
    ("Python", "+\n import os", ["+os"]),
    ("Python", "+# re-import os", ["-os"]),
    ("Python", "+import os.path, sys", ["+os"]),
    ("Python", "+import my_pkg\n+from my_pkg import a", ["+my", "+my_pkg"]),
    ("Python", "+from a.b import c\n+from a import *", []),
    ("Haskell", "+import Data.List", ["+Data"]),
    ("Haskell", "+-- import A", ["-A"]),
    ("Java", "+import staticfiles.A;", ["+files.A"]),
    ("C#", "+using var x = f();", ["+var"]),
    ("Rust", "+use my_crate::A;\n+pub use a::B;\n+use c;", []),
    ("JavaScript", '+important = "yes"', ["+yes"]),
    ("JavaScript", '+import ""', ["+"]),
    ("JavaScript", '+const a = require("a")', []),
    ("TypeScript", "+import { A } from '@scope/pkg';", []),
    ("TypeScript", "+import a from 'a'; // was 'b'", ["+b"]),
    ("Swift", "-import A\n-import B", ["--import"]),
    ("Go", '+import "fmt"', []),
]


@pytest.mark.parametrize("language,patch,expected", EDGES)
def test_import_edge_cases(spark, language, patch, expected):
    assert changes(spark, language, patch) == signed(*expected)


def test_crlf_patch_keeps_names(spark):
    assert changes(spark, "Java", "+import a.B;\r\n-import c.D;\r\n") == signed("+a.B", "-c.D")


def test_names_cut_to_1024_group_together(spark):
    long_a, long_b = "a" * 1024 + "X", "a" * 1024 + "Y"
    patch = f"+import {long_a}\n+import {long_b}"
    usage = E.import_records(one_file(spark, "m.py", patch)).groupBy("import_name").agg(
        F.sum("usage_count").alias("n")
    )
    rows = usage.collect()
    assert [(len(r.import_name), r.n) for r in rows] == [(1024, 2)]


def test_json_handling(spark):
    # Made-up dump lines covering broken and odd documents.
    lines = [
        wrap({"files": [{"filename": "a.py", "patch": "+import os"}]}),
        "",
        '{"_id": ObjectId( "ab" ), "files": [',
        '{"_id": ObjectId("ab"), "files": []}',
        '{"_id": ObjectId( "ab" ), "p": ObjectId( "cd" ), "files": []}',
        '{"files": [{"filename": "b.py", "patch": "+import sys"}]}',
        wrap({"files": None}),
        wrap({"files": {}}),
        wrap({"files": "x"}),
        wrap({"other": 1}),
        wrap({"files": [5, {"filename": "c.py", "patch": "+import re"}]}),
        wrap({"files": [{"filename": "d.py"}, {"filename": "e.py", "patch": ["+import x"]}]}),
        wrap({"files": [{"filename": "f.py", "patch": 7}]}),
    ]
    df = dump(spark, lines)
    parsed = E.files_kind(E.parse_commits(E.repair_mongo_json(E.scan_commit_dump(df))))
    kinds = {r.line_id: r.files_kind for r in parsed.collect()}
    assert kinds == {
        1: "array", 4 + 2: "array", 7: "null", 8: "object", 9: "string", 10: "missing",
        11: "array", 12: "array", 13: "array",
    }
    files = E.changed_files(df)
    assert multiset(files, "line_id", "file_index", "filename", "patch") == Counter(
        {
            (1, 0, "a.py", "+import os"): 1,
            (6, 0, "b.py", "+import sys"): 1,
            (11, 0, "", ""): 1,
            (11, 1, "c.py", "+import re"): 1,
            (12, 0, "d.py", ""): 1,
            (12, 1, "e.py", ""): 1,
            (13, 0, "f.py", ""): 1,
        }
    )
    assert multiset(E.import_records(df), "import_name") == Counter({("os",): 1, ("sys",): 1, ("re",): 1})


def test_repair_only_first_wrapper(spark):
    df = spark.createDataFrame(
        [('x ObjectId( "ab" ) y ObjectId( "cd" )',), ('ObjectId("ab")',), ("ObjectId( \"AB\" )",)], "value string"
    )
    got = [r[0] for r in df.select(X.repair_mongo_json("value")).collect()]
    assert got == ['x "ab" y ObjectId( "cd" )', 'ObjectId("ab")', 'ObjectId( "AB" )']


def test_dates_come_from_file_name(spark):
    df = dump(spark, [wrap({"files": [{"filename": "a.py", "patch": "+import os"}]})], day="2024-03-20")
    assert [r.commit_date.isoformat() for r in E.import_records(df).collect()] == ["2024-03-20"]


def test_repeated_lines_count_again(spark):
    line = wrap({"files": [{"filename": "a.py", "patch": "+import os"}]})
    assert E.import_records(dump(spark, [line, line])).count() == 2


def test_flipping_signs_negates_sums(spark):
    patch = "+import a\n+import b\n-import c\n+from d import e"
    flipped = patch.translate(str.maketrans("+-", "-+"))
    a = dict(((r.import_name), r.n) for r in E.import_records(one_file(spark, "m.py", patch)).groupBy("import_name").agg(F.sum("usage_count").alias("n")).collect())
    b = dict(((r.import_name), r.n) for r in E.import_records(one_file(spark, "m.py", flipped)).groupBy("import_name").agg(F.sum("usage_count").alias("n")).collect())
    assert a == {k: -v for k, v in b.items()}
