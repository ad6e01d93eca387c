"""Paths and types of JSON values at any depth, on made-up documents."""

from importpulse.operators.quality import dump_field_profile, json_values


def test_json_values_of_nested_document():
    found = json_values('{"files": [{"patch": "+a"}, {"patch": null}, 7, [true, []]], "a.b": {"": {"c": 1.5}}}')
    assert found == {
        ("", "object"): 1, ("files", "array"): 1, ("files[]", "object"): 2, ("files[].patch", "string"): 1, ("files[].patch", "null"): 1,
        ("files[]", "number"): 1, ("files[]", "array"): 1, ("files[][]", "boolean"): 1, ("files[][]", "array"): 1,
        ("a.b", "object"): 1, ("a.b.", "object"): 1, ("a.b..c", "number"): 1,
    }


def test_profile_counts_documents_and_values_and_skips_broken_lines(spark):
    lines = [("commits_2024-03-01.json", '{"x": [1, 2]}'), ("commits_2024-03-01.json", '{"x": [3]}'), ("commits_2024-03-02.json", "{"), ("commits_2024-03-02.json", None)]
    rows = spark.createDataFrame(lines, "file_name string, value string")
    found = {(str(r.commit_date), r.path, r.json_type, r.documents, r.occurrences) for r in dump_field_profile(rows).collect()}
    assert found == {("2024-03-01", "", "object", 2, 2), ("2024-03-01", "x", "array", 2, 2), ("2024-03-01", "x[]", "number", 2, 3)}
    assert dump_field_profile(rows.limit(0)).count() == 0
