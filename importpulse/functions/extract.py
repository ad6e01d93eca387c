"""Column expressions that turn a raw dump line into import changes.

Everything here is a built-in Spark expression (regular expressions, variant
JSON, map lookups, higher-order array functions), so the whole extraction runs
inside the JVM and is planned and optimised by Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from importpulse.functions.languages import (
    EXTENSIONS,
    IMPORT_KEYWORDS,
    IMPORT_PATTERNS,
    IMPORT_WIDTH,
    LANGUAGE_WIDTH,
    signed_rule,
)

# The first database id wrapper: ObjectId( "id" ) with exactly one white-space
# character inside each parenthesis and an id of digits and lower-case letters.
# The anchored lazy prefix makes the replacement apply to the first match only.
_FIRST_WRAPPER = r'(?s)^(.*?)ObjectId\(\s("[0-9a-z]*")\s\)'

# The run that decides a file's language: the first "." followed by ASCII
# letters or digits.
_EXTENSION_RUN = r"\.([a-zA-Z0-9]+)"

# The load date inside a dump file name such as commits_2024-03-12.json.
_DUMP_FILE_DATE = r"commits_(\d{4}-\d{2}-\d{2})"

# The repository inside a commit's address, between the first "/repos/" and the next "/commits/".
_REPOSITORY = r"(?s)^.*?/repos/(.*?)/commits/"

# Date and time of a commit in UTC.
_AUTHORED = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Private characters: one marks the matches of a rule, the other takes its place in texts that hold it.
_MARK, _MARK_IN_TEXT = "\uE000", "\uE001"


def dump_date(file_name: Column | str) -> Column:
    """The load date named by a dump file; null when the name carries none."""
    raw = F.regexp_extract(_as_col(file_name), _DUMP_FILE_DATE, 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "yyyy-MM-dd")


def repair_mongo_json(value: Column | str) -> Column:
    """Replace the first ObjectId( "id" ) wrapper of a line by "id"."""
    return F.regexp_replace(_as_col(value), _FIRST_WRAPPER, "$1$2")


def parse_document(value: Column | str) -> Column:
    """Parse a (repaired) line as JSON into a variant; null when it does not parse."""
    return F.try_parse_json(_as_col(value))


def json_kind(v: Column) -> Column:
    """JSON type name of a variant value; 'missing' when the value is absent."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def files_field(doc: Column) -> Column:
    """The document's files field as the raw variant (null when absent)."""
    return F.try_variant_get(doc, "$.files", "variant")


def files_array(doc: Column) -> Column:
    """The document's files array; null when files is missing or not an array."""
    return F.try_variant_get(doc, "$.files", "array<variant>")


def string_field(element: Column, name: str) -> Column:
    """A field of a JSON object when it holds a JSON string, else ''.

    The type guard matters: casting a number or an array to string would
    otherwise succeed and turn it into text.
    """
    raw = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string")
    ).otherwise(F.lit(""))


def extension_of(filename: Column | str) -> Column:
    """The extension run detect_language looks up; '' when there is none."""
    return F.regexp_extract(_as_col(filename), _EXTENSION_RUN, 1)


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def language_of(
    filename: Column | str, extensions: Mapping[str, str] = EXTENSIONS
) -> Column:
    """Language of a file path by case-sensitive lookup of its extension run."""
    return language_of_extension(extension_of(filename), extensions)


def language_of_extension(
    extension: Column, extensions: Mapping[str, str] = EXTENSIONS
) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(extensions), extension), F.lit(""))


def _rule_matches(patch: Column, pattern: str) -> Column:
    """Array of (usage_count, import_name) for every match of one rule.

    The patch is scanned once; each whole match is then re-matched on its own
    short text to read the name group, which gives the same groups because the
    rules have no look-ahead or end anchors.
    """
    rule = signed_rule(pattern)
    return F.transform(
        F.regexp_extract_all(patch, F.lit(rule), 0),
        lambda m: F.struct(
            F.when(F.substring(m, 1, 1) == "+", F.lit(1)).otherwise(F.lit(-1)).alias(
                "usage_count"
            ),
            F.regexp_extract(m, rule, 2).alias("import_name"),
        ),
    )


def _language_matches(patch: Column, patterns: Sequence[str]) -> Column:
    arrays = [_rule_matches(patch, p) for p in patterns]
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


def import_matches(
    language: Column | str,
    patch: Column | str,
    patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS,
) -> Column:
    """Array of (usage_count, import_name) structs for a file's whole patch.

    Only the branch of the file's language is evaluated; languages without
    rules give an empty array.
    """
    language, patch = _as_col(language), _as_col(patch)
    expr = None
    for name in sorted(patterns):
        branch = _language_matches(patch, patterns[name])
        expr = (
            F.when(language == name, branch)
            if expr is None
            else expr.when(language == name, branch)
        )
    empty = F.array().cast("array<struct<usage_count:int,import_name:string>>")
    return empty if expr is None else expr.otherwise(empty)


def document_imports(doc: Column) -> Column:
    """Array of (language_name, import_name, usage_count) for all changed files of a document, names cut."""
    files = F.transform(
        files_array(doc),
        lambda e: F.struct(language_of(string_field(e, "filename")).alias("language"), string_field(e, "patch").alias("patch")),
    )
    changes = F.transform(
        files,
        lambda f: F.transform(
            import_matches(f["language"], f["patch"]),
            lambda m: F.struct(
                cut_language(f["language"]).alias("language_name"),
                cut_import(m["import_name"]).alias("import_name"),
                m["usage_count"].alias("usage_count"),
            ),
        ),
    )
    return F.flatten(changes)


def authored_date(doc: Column) -> Column:
    """The day, as written, on which a document's commit was authored; null without a real date and time."""
    written = F.try_variant_get(doc, "$.commit.author.date", "string")
    stamp = F.when(written.rlike(_AUTHORED), F.substring(written, 1, 19).try_cast("timestamp_ntz"))
    return F.when(stamp.isNotNull(), stamp.cast("date"))


def repository_of(doc: Column) -> Column:
    """The repository named by a document's address; '' when there is none."""
    return F.regexp_extract(string_field(doc, "url"), _REPOSITORY, 1)


def import_line_counts(
    language: Column, patch: Column, patterns: Mapping[str, Sequence[str]] = IMPORT_PATTERNS
) -> Column:
    """(import_lines, missed_lines) of a patch: its import statements, and those at whose sign no rule match begins.

    The rules are searched over the whole patch. A mark is put before every
    match, so that the lines with a mark in front are those that a match begins.
    """
    plain = F.translate(patch, _MARK, _MARK_IN_TEXT)
    expr = None
    for name in sorted(patterns):
        lines = F.split(plain, "\n", -1)
        marked = [F.split(F.regexp_replace(plain, signed_rule(p), _MARK + "$0"), "\n", -1) for p in patterns[name]]
        statement = rf"^[+-][ \t]*(?:{'|'.join(IMPORT_KEYWORDS[name])})[ \t]"
        found = F.filter(F.arrays_zip(lines.alias("line"), *(m.alias(f"m{i}") for i, m in enumerate(marked))), lambda z: z["line"].rlike(statement))
        missed = F.filter(found, lambda z: ~reduce(or_, [z[f"m{i}"].startswith(_MARK) for i in range(len(marked))]))
        counts = F.struct(F.size(found).alias("import_lines"), F.size(missed).alias("missed_lines"))
        expr = F.when(language == name, counts) if expr is None else expr.when(language == name, counts)
    return expr


def cut_language(language: Column | str) -> Column:
    return F.substring(_as_col(language), 1, LANGUAGE_WIDTH)


def cut_import(import_name: Column | str) -> Column:
    return F.substring(_as_col(import_name), 1, IMPORT_WIDTH)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
