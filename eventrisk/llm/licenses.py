"""Find the licence of each file from its own notices or those of its folders.

Passages of a file -- its sentences, lines and paragraphs, and a licence file as a
whole -- are compared with licence texts by the cosine of sparse TF-IDF vectors.
A file without a notice of its own inherits the licence file of its nearest
ancestor folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch

LEAST_COSINE = 0.7
LICENSE_FILES = ("license", "licence", "copying", "notice")

_GNU = "GNU {0}General Public License, version {1}"
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GNU_TITLES = {"GPL-2.0": ("", "2", "June 1991"), "GPL-3.0": ("", "3", "29 June 2007"), "LGPL-2.1": ("Lesser ", "2.1", "February 1999"),
               "LGPL-3.0": ("Lesser ", "3", "29 June 2007"), "AGPL-3.0": ("Affero ", "3", "19 November 2007")}

# Titles, usual short notices and opening or granting paragraphs by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Apache License, Version 2.0, January 2004", "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "MIT License", "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission"],
    "MPL-2.0": ["Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "LicenseRef-proprietary": ["All rights reserved"],
    **{name: [_GNU.format(kind, version), f"GNU {kind}General Public License, Version {version}, {date}",
              f"This work is licensed under the {_GNU.format(kind, version)}", _GNU_HEADER.format(kind, version)]
       for name, (kind, version, date) in _GNU_TITLES.items()},
}


def _terms(text: Column) -> Column:
    """Words and numbers in lower case. A version is one term with its number, so versions stay apart."""
    plain = F.regexp_replace(F.lower(text), r"\b(?:version|v\.?)\s*(\d+(?:\.[1-9]\d*)?)(?:\.0)?\b", "version-$1")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _folder(path: Column) -> Column:
    """The folder of a path; '' for the top one."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _is_license_file(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"([^/.]*)[^/]*$", 1)).isin(*LICENSE_FILES)


def _passages(path: Column, text: Column) -> Column:
    """What may be a notice: each line, each sentence of it, each paragraph, and all of a licence file."""
    lines = F.split(text, "\n")
    sentences = F.split(text, r"\n|(?<=\p{L}{3}[.;!?])\s+")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    whole = F.when(_is_license_file(path), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(lines, sentences, paragraphs, whole))


def match_notices(files: DataFrame, templates: dict[str, list[str]], least_cosine: float, scratch: Scratch) -> DataFrame:
    """Each file's most similar notice: ``path``, ``license`` and ``similarity``, for files that have one.

    A term's weight follows the share of files that have it; terms of no template
    have the templates' mean weight. A passage can only be similar enough to a
    template if the terms they share carry ``least_cosine`` of the template's
    length. So it must hold one of the template's heaviest terms, however common
    that is among the files; passages without any are not taken apart.
    """
    spark = files.sparkSession
    texts = spark.createDataFrame([(name, f"{name}/{i}", notice) for name, notices in sorted(templates.items())
                                   for i, notice in enumerate(notices)], "license string, template string, notice string")
    wanted = texts.select("license", "template", F.explode(_terms(F.col("notice"))).alias("term")).groupBy(
        "license", "template", "term").agg(F.count(F.lit(1)).alias("times")).collect()  # as small as the templates
    vocabulary = sorted({r.term for r in wanted})
    words = F.array(*map(F.lit, vocabulary))
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text"))
    found = files.select(F.explode(F.array_append(F.array_intersect(_terms(F.col("text")), words), F.lit(""))).alias("term"))
    counts = {r.term: r["count"] for r in found.groupBy("term").count().collect()}
    total = counts.get("", 0)  # every file adds one empty term
    weights = spark.createDataFrame([(w, float(counts.get(w, 0))) for w in vocabulary], "term string, files double").select(
        "term", (F.log((1.0 + total) / (1 + F.col("files"))) + 1).alias("idf")).collect()
    idf = {r.term: r.idf for r in weights}
    usual = sum(idf.values()) / len(idf)

    vectors: dict[tuple[str, str], dict[str, float]] = {}
    for r in wanted:
        vectors.setdefault((r.license, r.template), {})[r.term] = r.times * idf[r.term]
    shares = [(name, template, term, w / sum(x * x for x in vector.values()) ** 0.5)
              for (name, template), vector in vectors.items() for term, w in vector.items()]
    # The lightest terms of a template that together stay below the least cosine cannot make a match alone.
    telling = set()
    for name, vector in vectors.items():
        left = least_cosine ** 2 * sum(x * x for x in vector.values()) * (1 - 1e-9)
        for term, weight in sorted(vector.items(), key=lambda x: (x[1], x[0])):
            left -= weight * weight
            if left <= 0:
                telling.add(term)
    told = lambda terms: F.arrays_overlap(terms, F.array(*map(F.lit, sorted(telling))))

    passages = files.filter(told(_terms(F.col("text")))).select("path", F.explode(_passages(F.col("path"), F.col("text"))).alias("passage"))
    # Words of no template only add to a passage's length, so most long passages with a notice in them cannot match as a whole.
    weight_of = F.create_map(*[F.lit(x) for pair in sorted(idf.items()) for x in pair])
    held = F.transform(F.array_intersect("terms", words), lambda t: F.struct(
        F.size(F.filter("terms", lambda u: u == t)).alias("n"), weight_of[t].alias("idf")))
    inside = F.aggregate("held", F.lit(0.0), lambda total, h: total + (h["n"] * h["idf"]) ** 2)
    others = F.size("terms") - F.aggregate("held", F.lit(0), lambda total, h: total + h["n"])
    can_match = inside * (1 + 1e-9) >= least_cosine ** 2 * (inside + usual ** 2 * others)
    passages = passages.withColumn("terms", _terms(F.col("passage"))).filter(told(F.col("terms")))
    likely = scratch.keep(passages.withColumn("held", held).filter(can_match).select(
        "path", F.unhex(F.md5(F.array_join("terms", " "))).alias("passage"), "terms"))
    # Notices are copied from file to file, so each is compared once and then found in its files.
    distinct = scratch.keep(likely.select("passage", "terms").distinct())
    known = spark.createDataFrame(sorted(idf.items()), "term string, idf double")
    templates_by_term = spark.createDataFrame(shares, "license string, template string, term string, share double")
    counted = distinct.select("passage", F.explode("terms").alias("term")).groupBy("passage", "term").agg(
        F.count(F.lit(1)).alias("n")).join(F.broadcast(known), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(usual)))
    lengths = counted.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    cosines = (counted.join(F.broadcast(templates_by_term), "term").groupBy("passage", "license", "template")
               .agg(F.sum(F.col("weight") * F.col("share")).alias("dot")).join(lengths, "passage")
               .select("passage", "license", (F.col("dot") / F.col("norm")).alias("similarity")))
    best = F.max(F.struct(F.round("similarity", 9).alias("similarity"), "license"))
    notices = cosines.filter(F.col("similarity") >= least_cosine).groupBy("passage").agg(best.alias("best"))
    return (likely.select("path", "passage").join(notices, "passage").groupBy("path").agg(F.max("best").alias("best"))
            .select("path", "best.license", "best.similarity"))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of each file: ``path``, ``license``, ``similarity`` and ``found_in``.

    ``files`` needs ``path`` (parts joined by '/') and ``text``; other columns
    are ignored. ``found_in`` is the file itself or the licence file it
    inherits from, the first by name if a folder has several; all three are
    null for a file with neither. Of equally similar templates the last by name
    counts. Null texts have no notice; a null path inherits nothing. Repeated
    rows are returned as often as they occur; rows that share a path count as one file.
    """
    scratch = Scratch(files.sparkSession, "licenses")
    files = files.select("path", "text")
    own = scratch.keep(match_notices(files, templates or TEMPLATES, least_cosine, scratch))
    by_folder = own.filter(_is_license_file(F.col("path"))).groupBy(_folder(F.col("path")).alias("ancestor")).agg(
        F.min(F.struct("path", "license", "similarity")).alias("given"))
    # Folders climb to their ancestors, not files, so a folder full of files is one row.
    folders = files.select(_folder(F.col("path")).alias("folder")).distinct().filter(F.col("folder").isNotNull())
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("ancestor")).join(by_folder, "ancestor")
                 .groupBy("folder").agg(F.max_by("given", F.length("ancestor")).alias("given")))
    mine = own.select("path", F.struct("path", "license", "similarity").alias("mine"))
    found = F.coalesce("mine", "given")
    return (files.select("path", _folder(F.col("path")).alias("folder")).join(mine, "path", "left").join(inherited, "folder", "left")
            .select("path", found["license"].alias("license"), found["similarity"].alias("similarity"), found["path"].alias("found_in")))
