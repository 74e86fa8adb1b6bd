"""Find the licence of files from their notices, or from the nearest licence file above them.

A notice is a part of a text that names a licence: a line, a block of lines, the
comment that a file begins with, or all of a licence file.  It is compared with the
wordings of common licences by the cosine of TF-IDF weights, as sparse rows of terms:
only terms that a template has are joined, the rest counts in the length of the vector.
The best template from a similarity of 0.6 is the file's own licence.  An SPDX tag names
the licence itself and counts as fully alike; of several in one tag the first is taken.

Files called LICENSE, LICENCE or COPYING speak for their directory: every file without a
notice takes the licence of the nearest directory above it that has one.

Null and empty texts have no notice and may still inherit.  Rows that share a
path are one file, whose best notice counts.  Of equally good licences, the first
by name is taken.  A null path has no directory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.licence_texts import TEMPLATES
from churnwise.llm.store import stored

LEAST_COSINE = 0.6
#: Lower-case words of which every notice has one.
_MARKS = ("license", "licence", "spdx", "cc by", "redistribution and use", "permission to use")
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.].*)?$"
_SPDX = r"(?i)SPDX-License-Identifier:[\s(]*([a-z0-9.+-]+)"
_COMMENT = r"^\s*(?:/?[*]|//|#|--|;|%|<!--|$)"


def _names_a_licence(text: Column) -> Column:
    low = F.lower(text)
    return reduce(Column.__or__, [F.contains(low, F.lit(mark)) for mark in _MARKS])


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.-]+|[.](?=\s|$)"), lambda t: t.rlike("[a-z0-9]"))


def _weights(terms: DataFrame, idf: DataFrame, rarest: float, *key: str) -> DataFrame:
    """``key, term, weight`` of unit vectors; terms that no template has count as the rarest."""
    counted = terms.select(*key, F.explode_outer("terms").alias("term")).where("term IS NOT NULL").groupBy(*key, "term").agg(F.count("*").alias("n"))
    weighed = counted.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(rarest)))
    length = weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return (weighed.where("idf IS NOT NULL").join(length, [*key])
            .select(*key, "term", (F.col("weight") / F.col("length")).alias("weight")))


def match_notices(notices: DataFrame, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``key, licence, similarity`` for each distinct notice that is near a template.

    ``notices`` has the columns ``key`` and ``notice``; equal notices have equal keys.
    """
    spark, templates = notices.sparkSession, templates or TEMPLATES
    known = spark.createDataFrame([(name, i, text) for name, texts in sorted(templates.items()) for i, text in enumerate(texts)],
                                  "licence string, wording int, notice string").withColumn("terms", _terms(F.col("notice")))
    # A term is as rare as the licences that have it.
    idf = (known.select("licence", F.explode("terms").alias("term")).distinct().groupBy("term").count()
           .select("term", (F.log(F.lit(len(templates)) / F.col("count")) + 1).alias("idf")))
    rarest = math.log(len(templates)) + 1
    vectors = _weights(known, idf, rarest, "licence", "wording").withColumnRenamed("weight", "own")
    # Texts are parted before they are spread over rows, which carry their keys only.
    own = _weights(notices.dropDuplicates(["key"]).select("key", _terms(F.col("notice")).alias("terms")), idf, rarest, "key")
    near = (own.join(F.broadcast(vectors), "term").groupBy("key", "licence", "wording")
            .agg(F.sum(F.col("weight") * F.col("own")).alias("similarity")).where(F.col("similarity") >= LEAST_COSINE))
    return near.groupBy("key").agg(F.min(F.struct((-F.round("similarity", 9)).alias("rank"), F.col("licence"))).alias("best")).select(
        "key", "best.licence", (-F.col("best.rank")).alias("similarity"))


def notices_of(files: DataFrame) -> DataFrame:
    """``path, key, notice``: the parts of each text that may name its licence."""
    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(_COMMENT)), True)
    comment = F.when(code != 1, F.array_join(F.slice(lines, 1, F.when(code == 0, F.size(lines)).otherwise(code - 1).cast("int")), "\n"))
    blocks = F.split("text", r"\n[^\p{L}\p{N}\n]*+(?=\n)")
    whole = F.when(F.regexp_extract("path", "([^/]*)$", 1).rlike(_LICENCE_FILE), F.col("text"))
    parts = F.filter(F.concat(lines, blocks, F.array(comment, whole)), _names_a_licence)
    found = files.where(_names_a_licence(F.col("text"))).select("path", F.array_distinct(parts).alias("parts"))
    # An outer explode parts each text once; a plain one adds a filter that does it again.
    return found.select("path", F.explode_outer("parts").alias("notice")).where("notice IS NOT NULL").select("path", F.md5("notice").alias("key"), "notice")


def file_licences(files: DataFrame, path: str = "path", text: str = "text",
                  templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``path, licence, similarity, found_in`` for each distinct path; ``found_in`` is where the licence comes from."""
    names = files.select(F.col(path).alias("path")).distinct()
    notices = stored(notices_of(files.select(F.col(path).alias("path"), F.col(text).alias("text"))), "licence-notices")
    alike = notices.select("path", "key").join(stored(match_notices(notices, templates), "matched-notices"), "key")
    tagged = notices.select("path", F.regexp_extract("notice", _SPDX, 1).alias("tag")).where("tag <> ''").select(
        "path", F.regexp_replace("tag", r"(?i)([+]|-only|-or-later)$", "").alias("licence"), F.lit(1.0).alias("similarity"))
    own = alike.select("path", "licence", "similarity").union(tagged).groupBy("path").agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), F.col("licence"))).alias("own"))
    own = stored(own.select("path", "own.licence", (-F.col("own.rank")).alias("similarity")), "own-licences")

    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    speaks = own.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(_LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), F.col("licence"), F.col("path"))).alias("from"))
    # Directories are far fewer than files: each looks up all those above it once.
    parts = F.split("folder", "/")
    above = names.select(folder.alias("folder")).distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    inherited = stored(above.join(speaks, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), F.col("from"))).alias("nearest"))
        .select("folder", "nearest.from.*"), "directory-licences")

    whole = names.join(own, "path", "left").join(
        inherited.select("folder", F.col("licence").alias("taken"), F.col("path").alias("taken_from"), F.col("rank")),
        folder == F.col("folder"), "left")
    return whole.select("path", F.coalesce("licence", "taken").alias("licence"), F.coalesce("similarity", -F.col("rank")).alias("similarity"),
                        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("taken_from")).alias("found_in"))
