"""License statements in documents, by ordered signature rules.

A rule is a regular expression for one way to name one license, or for a sentence
of its text, with a priority and a keyword. Only documents that hold a keyword are searched, and only for its
rules. Where matches overlap, one that lies inside another match of the same or
a higher priority is suppressed, so "GNU Lesser General Public License" isn't
also reported as the GPL. All of it is built-in functions on single rows, so
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from importpulse.llm.common import read

# A word: ASCII letters and digits, and all characters beyond ASCII.
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that are counted at every place, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Every text that a rule or phrase can match holds one of these, whatever the case; the rest is never searched.
SIGNS = ("licens", "licenc", "proprietary", "commons", "general", "rights", "cc0", "affero", "attribution", "bsd", "permission", "permitted", "liable", "unencumbered", "endorse", "advertising")

# Label; SPDX identifier; name as a pattern (a space stands for any white space); keyword.
LICENSES = [
    ("apache-2.0", r"Apache-2\.0", r"Apache License,? (?:Version |v)?2(?:\.0)?", "apache"),
    ("apache-1.1", r"Apache-1\.1", r"Apache (?:Software )?License,? (?:Version )?1\.1", "apache"),
    ("apache", r"Apache", r"Apache (?:Software )?License", "apache"),
    ("mit", r"MIT", r"MIT License", "mit"),
    ("mit-0", r"MIT-0", r"MIT No Attribution", "mit"),
    ("x11", r"X11", r"X11 License", "x11"),
    ("bsd-2-clause", r"BSD-2-Clause", r"(?:Simplified|2-clause|Two-clause) BSD License", "bsd"),
    ("bsd-3-clause", r"BSD-3-Clause", r"(?:New|Modified|Revised|3-clause|Three-clause) BSD License", "bsd"),
    ("bsd-4-clause", r"BSD-4-Clause", r"(?:Original|4-clause|Four-clause) BSD License", "bsd"),
    ("0bsd", r"0BSD", r"Zero-Clause BSD(?: License)?", "bsd|0bsd"),
    ("bsd", r"BSD", r"BSD(?:-style)? License", "bsd"),
    ("agpl-3.0", r"AGPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?Affero General Public License(?:,? (?:Version |v)3(?:\.0)?)?", "affero|agpl"),
    ("lgpl-2.1", r"LGPL-2\.1(?:-only|-or-later)?", r"(?:GNU )?Lesser General Public License,? (?:Version |v)2\.1", "lesser|lgpl"),
    ("lgpl-3.0", r"LGPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?Lesser General Public License,? (?:Version |v)3(?:\.0)?", "lesser|lgpl"),
    ("lgpl", r"LGPL", r"(?:GNU )?(?:Lesser|Library) General Public License", "lesser|library|lgpl"),
    ("gpl-2.0", r"GPL-2\.0(?:-only|-or-later)?", r"(?:GNU )?General Public License,? (?:Version |v)2(?:\.0)?", "general|gpl"),
    ("gpl-3.0", r"GPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?General Public License,? (?:Version |v)3(?:\.0)?", "general|gpl"),
    ("gpl", r"GPL", r"(?:GNU )?General Public License", "general|gpl"),
    ("gfdl", r"GFDL-1\.[1-3](?:-only|-or-later)?", r"(?:GNU )?Free Documentation License", "documentation|gfdl"),
    ("mpl-1.1", r"MPL-1\.1", r"Mozilla Public License,? (?:Version |v)?1\.1", "mozilla|mpl"),
    ("mpl-2.0", r"MPL-2\.0", r"Mozilla Public License,? (?:Version |v)?2\.0", "mozilla|mpl"),
    ("epl-1.0", r"EPL-1\.0", r"Eclipse Public License(?: -)?,? (?:Version |v)?1\.0", "eclipse|epl"),
    ("epl-2.0", r"EPL-2\.0", r"Eclipse Public License(?: -)?,? (?:Version |v)?2\.0", "eclipse|epl"),
    ("cddl-1.0", r"CDDL-1\.0", r"Common Development and Distribution License", "distribution|cddl"),
    ("eupl-1.2", r"EUPL-1\.2", r"European Union Public Licen[cs]e", "european|eupl"),
    ("isc", r"ISC", r"ISC License", "isc"),
    ("zlib", r"Zlib", r"zlib(?:/libpng)? License", "zlib"),
    ("unlicense", r"Unlicense", r"The Unlicense", "unlicense"),
    ("wtfpl", r"WTFPL", r"Do What The Fuck You Want To Public License", "wtfpl|fuck"),
    ("bsl-1.0", r"BSL-1\.0", r"Boost Software License", "boost|bsl"),
    ("artistic-2.0", r"Artistic-2\.0", r"Artistic License(?: 2\.0)?", "artistic"),
    ("psf", r"PSF-2\.0", r"Python Software Foundation License", "python|psf"),
    ("ofl-1.1", r"OFL-1\.1", r"SIL Open Font License", "font|ofl"),
    ("odbl-1.0", r"ODbL-1\.0", r"Open Database License", "database|odbl"),
    ("cc0-1.0", r"CC0-1\.0", r"(?:CC0|Creative Commons Zero)(?: 1\.0)?(?: Universal)?", "cc0|commons"),
    ("cc-by-4.0", r"CC-BY-4\.0", r"(?:CC[ -]BY|Creative Commons Attribution)(?: License)?(?:,? Version)? 4\.0", "cc|commons"),
    ("cc-by-sa", r"CC-BY-SA-[1-4]\.[05]", r"(?:CC[ -]BY[ -]SA|Creative Commons Attribution-ShareAlike)", "cc|commons"),
    ("cc-by-nc", r"CC-BY-NC-[1-4]\.[05]", r"(?:CC[ -]BY[ -]NC|Creative Commons Attribution-NonCommercial)", "cc|commons"),
    ("cc-by-nd", r"CC-BY-ND-[1-4]\.[05]", r"(?:CC[ -]BY[ -]ND|Creative Commons Attribution-NoDerivatives)", "cc|commons"),
    ("proprietary", r"LicenseRef-Proprietary", r"proprietary and confidential", "proprietary"),
]
# Label; a sentence that only this license's text holds, as a pattern; keyword.
SENTENCES = [
    ("mit", r"Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission"),
    ("bsl-1.0", r"Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation", "permission"),
    ("isc", r"Permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided that", "permission"),
    ("0bsd", r"Permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted\.", "permission"),
    ("bsd", r"Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "permitted"),
    ("bsd-3-clause", r"may be used to endorse or promote products derived from this software without specific prior written permission", "endorse"),
    ("bsd-4-clause", r"All advertising materials mentioning features or use of this software must display the following acknowledge?ment", "advertising"),
    ("zlib", r"In no event will the authors be held liable for any damages arising from the use of this software", "liable"),
    ("unlicense", r"This is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc0-1.0", r"has waived all copyright and related or neighbou?ring rights", "waived"),
]
# Priority and trust of a sentence, and what may stand between its words where it is a comment in code.
SENTENCE_RANK, SENTENCE_GAP = (2, 0.9), r"[\s*#/;]{1,20}"
# Ways to state a license: priority (1 is highest), trust, pattern with {id} or {name}.
FORMS = [
    (1, 1.0, r"SPDX-License-Identifier: ?{id}"),
    (1, 1.0, r"license[\"']? ?[:=] ?[\"']?{id}"),
    (2, 0.95, r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, 0.9, r"(?:subject to|governed by|see) (?:the )?(?:terms of )?(?:the )?{name}"),
    (3, 0.8, r"{name}"),
    (3, 0.6, r"{id} licen[cs]ed?"),
]

_FOUND = "array<struct<start:int,end:int,priority:int,label:string,trust:double>>"


def rules() -> list[tuple[str, int, float, str, list[str]]]:
    """(label, priority, trust, pattern, keywords) of every license in every form, and of every sentence."""
    found = []
    for label, spdx, name, keywords in LICENSES:
        for priority, trust, form in FORMS:
            body = form.replace("{id}", f"(?:{spdx})").replace("{name}", f"(?:{name})").replace(" ", r"\s{1,20}").replace(r"\s{1,20}?", r"\s{0,20}")
            found.append((label, priority, trust, f"(?i)(?<!{LETTER}){body}(?!{LETTER})", keywords.split("|")))
    for label, sentence, keyword in SENTENCES:
        found.append((label, *SENTENCE_RANK, f"(?i)(?<!{LETTER}){sentence.replace(' ', SENTENCE_GAP)}(?!{LETTER})", [keyword]))
    return found


def _phrase(phrase: str) -> str:
    return f"(?i)(?<!{LETTER}){GAP.join(phrase.split())}(?!{LETTER})"


def _worth_a_search(text: Column) -> Column:
    """Whether `text` holds one of SIGNS, or "cc" and "by" as neighbouring words."""

    def holds_sign(lowered: Column) -> Column:
        found = lowered.contains(SIGNS[0])
        for sign in SIGNS[1:]:
            found |= lowered.contains(sign)
        return found | (lowered.contains("cc") & lowered.rlike("cc[^0-9a-z]+by"))

    # The one-element array makes Spark lower-case the text once, not once per sign.
    return F.exists(F.array(F.lower(text)), holds_sign)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{LETTER}+"))


def detections(text: Column) -> Column:
    """Array of (start, end, priority, label, trust) of all matches that no other one suppresses, by start.

    Positions are characters from 0; `end` is exclusive. Null and empty texts have none.
    """
    all_rules = rules()
    keywords = sorted({k for rule in all_rules for k in rule[4]}, key=lambda k: (-len(k), k))
    text = F.when(_worth_a_search(text), text)
    found_words = F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?i)(?<!{LETTER})({'|'.join(keywords)})"), F.lit(1))), lambda k: F.lower(k))
    table = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(trust).alias("trust"), F.lit(pattern).alias("pattern"), F.array(*map(F.lit, words)).alias("words")) for label, priority, trust, pattern, words in all_rules))

    def fitting(held: Column) -> Column:
        return F.filter(table, lambda rule: F.arrays_overlap(rule["words"], held))

    def matches(rule: Column) -> Column:
        lengths = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda m: F.length(m))
        gaps = F.transform(F.split(text, rule["pattern"]), lambda piece: F.length(piece))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

        def onward(state: Column, step: Column) -> Column:
            begin = state["at"] + step["gap"]
            end = (begin + step["length"]).alias("end")
            hit = F.struct(begin.alias("start"), end, rule["priority"].alias("priority"), rule["label"].alias("label"), rule["trust"].alias("trust"))
            return F.struct((begin + step["length"]).alias("at"), F.concat(state["found"], F.array(hit)).alias("found"))

        steps = F.zip_with(F.slice(gaps, 1, F.size(lengths)), lengths, lambda gap, length: F.struct(gap.alias("gap"), length.alias("length")))
        return F.aggregate(steps, start, onward, lambda state: state["found"])

    # The one-element array makes Spark extract the keywords once per text, not once per rule.
    found = F.flatten(F.transform(F.flatten(F.transform(F.array(found_words), fitting)), matches))
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("before"), d["priority"].alias("priority"), (-d["trust"]).alias("doubt"), d["label"].alias("label"))))
    none = F.struct(*(F.lit(-1).alias(f"end_{p}") for p in (1, 2, 3)), F.array().cast(_FOUND).alias("kept"))

    def keep(state: Column, d: Column) -> Column:
        """The furthest end per priority so far tells whether a match lies inside an earlier one."""
        end = -d["before"]
        covering = F.greatest(state["end_1"], F.when(d["priority"] >= 2, state["end_2"]), F.when(d["priority"] >= 3, state["end_3"]))
        hit = F.struct(d["start"].alias("start"), end.alias("end"), d["priority"].alias("priority"), d["label"].alias("label"), (-d["doubt"]).alias("trust"))
        ends = [F.when(d["priority"] == p, F.greatest(state[f"end_{p}"], end)).otherwise(state[f"end_{p}"]).alias(f"end_{p}") for p in (1, 2, 3)]
        return F.struct(*ends, F.when(covering >= end, state["kept"]).otherwise(F.concat(state["kept"], F.array(hit))).alias("kept"))

    kept = F.aggregate(ordered, none, keep, lambda state: state["kept"])
    return F.coalesce(kept, F.array().cast(_FOUND))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, detections) with one row per license statement found: start, end, priority, label, trust."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.explode(detections(text)).alias("d")).select("doc_id", "d.*")


def license_digest(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: words, places of the base phrases, labels and the most trusted statement.

    first_word and last_word are the words, counted from 0, at which the first
    and the last base phrase begin. score is the highest trust of a statement,
    at least 0.5 if a base phrase occurs, and 0 without either.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", count_words(F.col("text")).cast("long").alias("n_words"), F.when(_worth_a_search(F.col("text")), F.col("text")).alias("named"))
    rows = rows.withColumn("found", F.when(F.col("named").isNotNull(), detections(F.col("named"))))
    firsts, lasts, counts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        pieces = F.split("named", _phrase(phrase))
        n = F.size(pieces) - 1
        counts.append(F.coalesce(F.when(n > 0, n), F.lit(0)))
        firsts.append(F.when(n > 0, count_words(F.get(pieces, F.lit(0)))))
        lasts.append(F.when(n > 0, F.col("n_words") - count_words(F.get(pieces, n)) - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    base = F.array_compact(F.array(*labels))
    own = F.coalesce(F.transform("found", lambda d: d["label"]), F.array().cast("array<string>"))
    trust = F.coalesce(F.array_max(F.transform("found", lambda d: d["trust"])), F.lit(0.0))
    return rows.select(
        "doc_id",
        "n_words",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(trust, F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of the documents in `folder`."""
    return license_digest(read(spark, folder, "documents"))
