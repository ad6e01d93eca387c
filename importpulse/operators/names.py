"""Reports that look into import names: packages they belong to, and names one slip apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from importpulse.sources.tables import PAIR

# Languages whose import names are dotted paths through packages.
DOTTED_LANGUAGES = ("C#", "F#", "Java", "Kotlin", "Scala", "Swift")


def packages_of(import_name: Column) -> Column:
    """A dotted name and each of its non-empty beginnings before a dot: a, a.b and a.b.C for a.b.C."""
    parts = F.split(import_name, r"\.")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    return F.filter(beginnings, lambda name: (name != "") | (import_name == ""))


def package_usage(usage: DataFrame) -> DataFrame:
    """Daily usage summed over every package that an import belongs to, and the number of rows in each sum."""
    dotted = usage.where(F.col("language_name").isin(list(DOTTED_LANGUAGES)))
    members = dotted.select("commit_date", "language_name", F.explode(packages_of(F.col("import_name"))).alias("package_name"), "usage_count")
    return members.groupBy("commit_date", "language_name", "package_name").agg(
        F.sum("usage_count").cast("bigint").alias("usage_count"), F.count(F.lit(1)).alias("imports")
    )


def lookalike_imports(totals: DataFrame) -> DataFrame:
    """Imports one typing slip away from a more used import of the same language.

    `totals` holds one row per (language_name, import_name) with total_usage.
    Two names are one slip apart where they leave the same rest once a letter is
    taken out of each, at the same place (replaced) or the same letter at
    neighbouring places (swapped), or where one is the rest of the other. So names
    are compared with the most used one of each such group, never in pairs.
    """
    name, place = F.col("import_name"), F.col("place")
    offer = F.struct((-F.col("total_usage")).alias("less"), name.alias("name"))

    def without(i: Column) -> Column:
        """The letter at place i and the rest; the whole name at place 0."""
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
        return F.struct(i.alias("place"), F.substring(name, i, F.lit(1)).alias("letter"), rest.alias("rest"))

    known = totals.dropna(subset=[*PAIR, "total_usage"])
    rests = known.select(*PAIR, "total_usage", F.explode(F.transform(F.sequence(F.lit(0), F.char_length(name)), without)).alias("r")).select(*PAIR, "total_usage", "r.*")
    same = Window.partitionBy("language_name", "rest")
    shared = rests.select("*", F.min(F.when(place == 0, offer)).over(same).alias("whole"), F.min(F.when(place > 0, offer)).over(same).alias("longer"), F.count(F.lit(1)).over(same).alias("names"))
    replaced = F.min(offer).over(Window.partitionBy("language_name", "rest", "place"))
    swapped = F.min(offer).over(Window.partitionBy("language_name", "rest", "letter").orderBy("place").rangeBetween(-1, 1))
    tops = shared.where("names > 1").withColumn("replaced", replaced).withColumn("swapped", swapped)
    tops = tops.select(*PAIR, "total_usage", F.when(place == 0, F.col("longer")).otherwise(F.least("whole", "replaced", "swapped")).alias("top"))
    found = tops.where(-F.col("top.less") > F.col("total_usage")).groupBy(*PAIR, "total_usage").agg(F.min("top").alias("top"))
    return found.select(*PAIR, "total_usage", F.col("top.name").alias("lookalike_name"), (-F.col("top.less")).alias("lookalike_usage"))
