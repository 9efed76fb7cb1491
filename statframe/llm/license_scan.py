"""Licences of files: notices matched to templates, then inherited down the folders."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.session import stored


LEAST_SIMILARITY = 0.6

LICENSE_FILES = r"(?i)(^|/)(un)?licen[cs]e[^/]*$|(^|/)copying[^/]*$"

TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the terms of the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
"""Licence ids with the sentences that announce them."""

_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"

_COMMON = frozenset("a an and any are as at by can either for free in is it may not of or that the this to under use with you".split())
"""Function words, which weigh nothing."""


def _weights(templates: list[tuple[str, str]]) -> tuple[list[tuple[int, str, float]], dict[str, float], float]:
    """TF-IDF of the templates: (template, term, weight of unit vectors), idf, and that of unknown terms."""
    counts = [Counter(t for t in re.findall(_WORD, text.lower()) if t not in _COMMON) for _, text in templates]
    seen = Counter(term for c in counts for term in c)
    idf = {term: 1 + math.log((1 + len(templates)) / (1 + n)) for term, n in seen.items()}
    rows = []
    for i, c in enumerate(counts):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items()))
        rows += [(i, t, n * idf[t] / norm) for t, n in sorted(c.items())]
    idf |= dict.fromkeys(_COMMON, 0.0)
    return rows, idf, 1 + math.log(1 + len(templates))


def _markers(rows: list[tuple[int, str, float]], least: float) -> list[str]:
    """Terms of which every text with a cosine of ``least`` to any template has one.

    What is left of a template without its heaviest terms has a norm below ``least``, which
    bounds the cosine of a text that has none of those.
    """
    found = set()
    for template in {row[0] for row in rows}:
        left = 1.0
        for _, term, weight in sorted((r for r in rows if r[0] == template), key=lambda r: (-r[2], r[1])):
            if left < least**2 * 0.99:
                break
            found.add(term)
            left -= weight**2
    return sorted(found)


def notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence that each file states itself: path, license and similarity.

    Every line of a text and every paragraph of several lines is compared with every
    template by TF-IDF cosine; the most similar template wins, ties going to the first
    license by name. Files without a notice have no row.
    """
    rows, idf, unknown = _weights(templates)
    spark = files.sparkSession
    weights = spark.createDataFrame(rows, "template int, term string, weight double")
    known = spark.createDataFrame(sorted(idf.items()), "term string, idf double")
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(templates)], "template int, license string")
    marked = rf"(?i)\b(?:{'|'.join(map(re.escape, _markers(rows, least)))})\b"

    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    parts = (
        files.where(F.col("path").isNotNull())
        .where(F.rlike("text", F.lit(marked)))
        .select("path", F.explode(F.array_distinct(F.filter(F.concat(lines, paragraphs), lambda p: F.rlike(p, F.lit(marked))))).alias("part"))
        .withColumn("part_id", F.xxhash64("part"))
    )
    # equal notices are scored once, however many files carry them
    terms = (
        parts.select("part_id", "part")
        .dropDuplicates(["part_id"])
        .select("part_id", F.explode(F.regexp_extract_all(F.lower("part"), F.lit(f"({_WORD})"))).alias("term"))
        .groupBy("part_id", "term")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(known), "term", "left")
        .withColumn("value", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    )
    norms = terms.groupBy("part_id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    best = (
        terms.join(F.broadcast(weights), "term")
        .groupBy("part_id", "template")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
        .join(norms, "part_id")
        .select("part_id", "template", F.round(F.col("dot") / F.col("norm"), 6).alias("similarity"))
        .where(F.col("similarity") >= least)
        .join(F.broadcast(names), "template")
        .groupBy("part_id")
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best"))
    )
    return (
        parts.select("path", "part_id")
        .join(best, "part_id")
        .groupBy("path")
        .agg(F.min("best").alias("best"))
        .select("path", "best.license", (-F.col("best.order")).alias("similarity"))
    )


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licence that holds for every file: path, license, similarity and ``found_in``.

    A notice in the file itself comes first. Other files take the licence of the licence
    file (such as LICENSE or COPYING) in their own folder or the nearest one above. Where
    neither is found, the columns besides ``path`` are null. ``files`` has ``path`` and
    ``text``; rows with a null path are returned without a licence, and rows that repeat a
    path are one file with all their notices. Other columns are ignored.
    """
    own = stored(notices(files, templates, least), "notices")
    declared = (
        own.where(F.rlike("path", F.lit(LICENSE_FILES)))
        .groupBy(_folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("given"))
    )
    # folders are few beside files: look upwards once per folder
    folders = files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "given"))["given"].alias("given"))
    )
    own_name = own.select("path", F.col("license").alias("own"), F.col("similarity").alias("own_similarity"))
    return (
        files.select("path", _folder(F.col("path")).alias("folder"))
        .join(own_name, "path", "left")
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("own", "given.license").alias("license"),
            F.coalesce("own_similarity", -F.col("given.order")).alias("similarity"),
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"),
        )
    )
