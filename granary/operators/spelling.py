"""Names that differ by a few typing errors, found without comparing all pairs.

Two names at most ``edits`` errors apart become equal when at most that many
characters are taken out of each.  So every name is listed under all strings
that taking characters out of it can leave, spellings look themselves up the
same way, and only pairs that meet there are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators.quality import strip_name
from granary.session import spread_scan


def clean_name(c: Column | str) -> Column:
    """A name as it is compared: nothing around it, in lower case."""
    return F.lower(strip_name(F.col(c) if isinstance(c, str) else c))


def shortened(name: Column, edits: int) -> Column:
    """The name and all strings that taking up to ``edits`` characters out of it can leave, as 64-bit hashes."""
    # Characters go from left to right, so each choice of them is made once.
    left = F.array(F.struct(name.alias("s"), F.lit(1).alias("start")))
    found = [left]
    for _ in range(edits):
        left = F.flatten(F.transform(left, lambda x: F.when(
            x["start"] <= F.length(x["s"]),
            F.transform(
                F.sequence(x["start"], F.length(x["s"])),
                lambda i: F.struct(F.concat(F.substring(x["s"], F.lit(1), i - 1), F.substring(x["s"], i + 1, F.length(x["s"]))).alias("s"), i.alias("start")),
            ),
        ).otherwise(F.array().cast("array<struct<s:string,start:int>>"))))
        found.append(left)
    return F.array_distinct(F.transform(F.concat(*found), lambda x: F.xxhash64(x["s"])))


def fuzzy_area_matches(spellings: DataFrame, areas: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct spelling, every area with a name or alias at most ``edits`` errors away.

    An error inserts, removes or replaces one character.  ``spellings`` has a
    column ``spelling``; it and the names are compared without blanks around
    them and without regard to case.  Returns ``spelling``, ``area_id`` and
    ``edits``, the least number over the area's names; null spellings match nothing.
    """
    looked_up = spellings.select(clean_name("spelling").alias("spelling")).where("spelling is not null").distinct()
    known = F.explode(F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>"))))
    names = areas.select("area_id", known.alias("_name")).select("area_id", clean_name("_name").alias("name")).where("name is not null").distinct()

    def keys(rows: DataFrame, name: str) -> DataFrame:
        # A name has hundreds of keys, so they carry its hash, not its text, and are made on all cores.
        return spread_scan(rows, name).select(F.xxhash64(name).alias(f"_{name}"), F.explode(shortened(F.col(name), edits)).alias("_key"))

    # Areas may share a name, so different names meet first and areas join their few matches.
    known_names = names.select("name").distinct()
    # The keys take far more room than the names they come from, by whose size Spark would broadcast them.
    near = keys(looked_up, "spelling").join(keys(known_names, "name").hint("merge"), "_key").select("_spelling", "_name").distinct()
    near = near.join(looked_up.withColumn("_spelling", F.xxhash64("spelling")), "_spelling").join(known_names.withColumn("_name", F.xxhash64("name")), "_name")
    near = near.withColumn("edits", F.levenshtein("spelling", "name", edits)).where("edits >= 0")
    return near.join(names, "name").groupBy("spelling", "area_id").agg(F.min("edits").alias("edits"))
