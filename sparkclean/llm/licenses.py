"""Finds the license of every file: its own notice, or that of the nearest directory above it.

Every file is read from end to end. Neighbouring paragraphs made of words that license
texts use are compared as a whole with license texts and common headers, wherever they
stand. Where none is near, sentences that speak of a license are compared
with known notices, first with wrapped lines joined, then line by line.

Texts are compared by the cosine of their term weights. A term weighs more the more often
a text has it and the fewer of the notices have it. One that no notice has weighs most,
so a long sentence that only mentions a license stays far from all of them. A license file (LICENSE, LICENCE, COPYING,
NOTICE, with any ending) speaks for its directory and all below it.

Files without text, or without a notice anywhere above, get a null license. Of
several licenses in one place the most similar wins, then the first by name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.llm.text import let
from sparkclean.session import new_run_dir

MIN_COSINE = 0.6

#: License names and the wordings of their notices.
NOTICES: tuple[tuple[str, str], ...] = (
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License"),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_SPEAKS = r"(?i)licen[sc]e|public license|permission is hereby"
_SENTENCE = r"\n|(?<=[.;!?])[\x20\t]+"
_WRAP = r"(?<!\n)\r?\n[\x20\t]*[#*/;%-]*[\x20\t]*(?=[^\s#*/;%-])"
_PARAGRAPH = r"\n[\s#*/;%-]*\n"
#: Every license text and header has one of these words.
_LEGAL = r"(?i)licen[sc]e|permission|warrant|copyright|redistribut"
#: The first line of the AGPL-3.0, whose text is otherwise nearly that of the GPL-3.0.
_AFFERO = r"(?i)\A[\s#*/;%-]*(gnu )?affero general public license"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([^a-z].*)?$"


def notice_weights(notices: Sequence[tuple[str, str]]) -> tuple[list[tuple[int, str, str, float]], dict[str, float]]:
    """Unit term vectors of the notices as (number, license, term, weight), and the weight of each known term."""
    terms = [Counter(re.findall(_TERM, text.lower())) for _, text in notices]
    known = {t: math.log((1 + len(notices)) / sum(t in x for x in terms)) for t in set().union(*terms)}
    rows = []
    for number, ((name, _), own) in enumerate(zip(notices, terms, strict=True)):
        weights = {t: (1 + math.log(n)) * known[t] for t, n in own.items()}
        norm = math.sqrt(sum(w**2 for w in weights.values()))
        rows.extend((number, name, t, weights[t] / norm) for t in sorted(own))
    return rows, known


def license_texts() -> list[tuple[str, str]]:
    """Whole license texts and common headers as (license, text)."""
    found = sorted((f for f in resources("sparkclean.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt").split("_")[0], f.read_text(encoding="utf-8")) for f in found]
    # The AGPL-3.0 is the GPL-3.0 under its own name but for one section.
    gpl = max((text for name, text in texts if name == "GPL-3.0"), key=len)
    affero = re.sub("GNU (General Public License)", r"GNU Affero \1", gpl, flags=re.IGNORECASE)
    return [*texts, ("AGPL-3.0", affero)]


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _compared(units: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(path, level, license, similarity) for the ``units`` (path, level, unit, terms) that are near a notice."""
    spark = units.sparkSession
    vectors, known = notice_weights(notices)
    table = spark.createDataFrame(vectors, "notice int, license string, term string, share double")
    weights = spark.createDataFrame(list(known.items()), "term string, weight double")
    unit = ["path", "level", "unit", "affero"]
    terms = units.select(*unit, F.explode("terms").alias("term")).groupBy(*unit, "term").agg(F.count(F.lit(1)).alias("n"))
    terms = terms.join(F.broadcast(weights), "term", "left")
    weight = (1 + F.log("n")) * F.coalesce("weight", F.lit(math.log(1 + len(notices))))
    norms = terms.groupBy(*unit).agg(F.sqrt(F.sum(weight * weight)).alias("norm"))
    dots = terms.join(F.broadcast(table), "term").groupBy(*unit, "notice", "license").agg(F.sum(weight * F.col("share")).alias("dot"))
    scored = dots.join(norms, unit).withColumn("similarity", F.col("dot") / F.col("norm"))
    license = F.when(F.col("affero") & (F.col("license") == "GPL-3.0"), "AGPL-3.0").otherwise(F.col("license"))
    return scored.filter(F.col("similarity") >= MIN_COSINE).select("path", "level", license.alias("license"), "similarity")


def _wholes(files: DataFrame, texts: Sequence[tuple[str, str]]) -> DataFrame:
    """Each run of neighbouring paragraphs of which at least half of the terms are known from ``texts``."""
    known = F.lit(sorted(notice_weights(texts)[1]))

    def near(paragraph: Column) -> Column:
        return let(F.array_distinct(_terms(paragraph)), lambda p: 2 * F.size(F.array_intersect(p, known)) >= F.size(p))

    paragraphs = F.transform(F.split("text", _PARAGRAPH), lambda p: F.when(near(p), p).otherwise("\0"))
    runs = F.split(F.array_join(paragraphs, "\n\n"), "\0")
    legal = files.filter(F.col("text").rlike(_LEGAL)).select("path", F.lit(0).alias("level"), F.posexplode(runs).alias("unit", "words"))
    legal = legal.filter(F.col("words").rlike(_LEGAL))
    return legal.select("path", "level", "unit", F.trim("words").rlike(_AFFERO).alias("affero"), _terms(F.col("words")).alias("terms"))


def _sentences(files: DataFrame) -> DataFrame:
    """Sentences that speak of a license, with wrapped lines joined (level 1) and line by line (level 2)."""
    speaking = files.filter(F.col("text").rlike(_SPEAKS))
    split = lambda text: F.filter(F.split(text, _SENTENCE), lambda s: s.rlike(_SPEAKS))
    both = F.array(split(F.regexp_replace("text", _WRAP, " ")), split(F.col("text")))
    levels = speaking.select("path", F.posexplode(both).alias("level", "sentences"))
    return levels.select("path", (F.col("level") + 1).alias("level"), F.posexplode("sentences").alias("unit", "words")).select(
        "path", "level", "unit", F.lit(False).alias("affero"), _terms(F.col("words")).alias("terms")
    )


def own_licenses(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """(path, license, similarity) for the files of (path, text) that hold a license text, a header or a notice."""
    texts = license_texts()
    found = _compared(_wholes(files, texts), texts).unionByName(_compared(_sentences(files), notices))
    first = F.min(F.struct("level", (-F.round("similarity", 9)).alias("s"), "license")).alias("best")
    return found.groupBy("path").agg(first).select("path", F.col("best.license").alias("license"), (-F.col("best.s")).alias("similarity"))


def is_license_file(path: Column) -> Column:
    """Whether the file's name says that it holds a license."""
    return F.regexp_extract(path, r"[^/]*$", 0).rlike(_LICENSE_FILE)


def _most_similar(found: DataFrame, place: str) -> DataFrame:
    best = F.min(F.struct((-F.round("similarity", 9)).alias("s"), "license")).alias("best")
    return found.groupBy(place).agg(best).select(place, F.col("best.license").alias("license"), (-F.col("best.s")).alias("similarity"))


def directory(path: Column) -> Column:
    """The directory of a path; empty for the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def ancestors(place: Column) -> Column:
    """A directory and all above it, as (depth, name), the top included."""
    parts = F.filter(F.split(place, "/"), lambda x: x != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("name")),
    )


def scan(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, path, license, similarity, found_in) for every row of ``files`` (doc_id, path, text).

    ``found_in`` is the file's own path or the directory whose license it has.
    """
    spark = files.sparkSession
    path = new_run_dir(spark, "licenses")
    own_licenses(files, notices).write.parquet(f"{path}/own")
    own = spark.read.parquet(f"{path}/own")
    top = _most_similar(own.filter(is_license_file(F.col("path"))).withColumn("name", F.array_join(F.filter(F.split(directory(F.col("path")), "/"), lambda x: x != ""), "/")), "name")
    listed = files.select("doc_id", "path", directory(F.col("path")).alias("place"))
    above = listed.select("place").distinct().select("place", F.explode(ancestors(F.col("place"))).alias("up")).select("place", "up.*")
    nearest = above.join(top, "name").groupBy("place").agg(F.max(F.struct("depth", "name", "license", "similarity")).alias("dir"))
    nearest.write.parquet(f"{path}/directories")
    inherited = spark.read.parquet(f"{path}/directories")
    mine = own.select("path", F.struct("license", "similarity").alias("own"))
    return listed.join(mine, "path", "left").join(inherited, "place", "left").select(
        "doc_id",
        "path",
        F.coalesce("own.license", "dir.license").alias("license"),
        F.coalesce("own.similarity", "dir.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("dir.name")).alias("found_in"),
    )
