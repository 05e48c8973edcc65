"""Licence notices in documents, by the Dice coefficient of word pairs."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmap.sources.tables import read_table

#: Customary notices of common licences, by SPDX identifier.
LICENCE_TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
#: Creative Commons licences: their terms by short name, and what their versions are called.
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
LICENCE_TEMPLATES += [(f"CC-{short}-{version}", notice) for short, terms in CC_TERMS.items() for version, kind in CC_VERSIONS.items()
                      for notice in (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {terms} {version} {kind} License.",
                                     f"Licensed under the Creative Commons {terms} {version} {kind} License.")]
#: Licences whose whole text is also part of another one: they count only where the other isn't found.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The words come in an array of one so that they are split once, not for every pair.
    return F.array_distinct(F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", F.get(w, i), word)))))


def telling_words(templates: list[list[str]], min_dice_pct: int) -> list[str]:
    """Words of which every text that matches one of the templates (word pairs each) has at least one.

    A match shares d / (200 - d) of a template's pairs or more.  The longest words are taken
    until a text without any of them would lack too many pairs.
    """
    found = set()
    for pairs in templates:
        lacking, may_lack = set(), len(pairs) * (1 - min_dice_pct / (200 - min_dice_pct))
        for word in sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (-len(w), w)):
            if len(lacking) > may_lack:
                break
            found.add(word)
            lacking |= {p for p in pairs if word in p.split(" ")}
    return sorted(found)


SENTENCE_END = r"(?<=[.!?])\s+"


def sentence_runs(text: Column, longest: int, telling: Callable[[Column], Column]) -> Column:
    """All runs of up to ``longest`` neighbouring sentences of which one at least is telling."""
    sentences = F.transform(F.split(text, SENTENCE_END), lambda s: F.struct(s.alias("text"), telling(s).alias("tells")))

    def runs(all_: Column, size: int) -> Column:
        each = F.transform(all_, lambda s, i: F.slice(all_, i + 1, size))
        whole = F.filter(each, lambda run: (F.size(run) == size) & F.exists(run, lambda s: s["tells"]))
        return F.transform(whole, lambda run: F.array_join(run["text"], " "))

    # The sentences come in an array of one so that they are split once, not for every run.
    return F.flatten(F.transform(F.array(sentences), lambda all_: F.concat(*(runs(all_, n) for n in range(1, longest + 1)))))


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                    min_dice_pct: int = 85) -> DataFrame:
    """Find the lines, sentences and paragraphs that say what a licence template says.

    A notice may fill a line, a paragraph (up to a blank line), the whole text, or as many
    neighbouring sentences as a template has; within a longer sentence it is not found.  Its
    distinct word pairs A and a template's B are compared by Dice, 200 |A & B| / (|A| + |B|),
    and only where the sizes alone allow ``min_dice_pct``: d / (200 - d) <= |A| / |B| <= (200 - d) / d.

    Returns one row for each document and licence found: ``doc_id, licence, dice`` (the best
    match, in per cent) and ``notice``, the first of the best matches by text.  A notice that
    matches several templates counts for the best, ties for the first licence by name; a licence
    that is ``PART_OF`` another found in the document has no row.  Null,
    empty and unlicensed texts have no rows; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(templates or LICENCE_TEMPLATES, "licence string, template string")
    sized = listed.select("licence", word_pairs(F.col("template")).alias("pairs")).where(F.size("pairs") > 0).collect()  # the templates passed in
    d = min_dice_pct
    if not sized:
        sized_bounds = (1, 0)
    else:
        sizes = [len(t["pairs"]) for t in sized]
        sized_bounds = (min(sizes) * d / (200 - d), max(sizes) * (200 - d) / d)
    known = F.array(*(F.lit(p) for p in sorted({p for t in sized for p in t["pairs"]}))).cast("array<string>")
    candidates = F.array(*(F.struct(F.lit(t["licence"]).alias("licence"), F.array(*map(F.lit, t["pairs"])).alias("pairs")) for t in sized)) if sized else None

    # Few texts and lines have a telling word; only these are split into words.
    telling = lambda c: F.lower(c).rlike("|".join(telling_words([t["pairs"] for t in sized], d)))
    text = F.col(text_col).cast("string")
    longest = max((len(re.split(SENTENCE_END, t)) for _, t in templates or LICENCE_TEMPLATES if t), default=1)
    units = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.array(text), sentence_runs(text, longest, telling)))
    least_chars = int(2 * sized_bounds[0])  # two words of a letter each make a pair
    rows = docs.where(telling(text)).select(F.col(id_col).cast("long").alias("doc_id"), F.explode(units).alias("notice"))
    rows = rows.where((F.length("notice") > least_chars) & telling(F.col("notice")))
    # A unit can only match if enough words are left between its separators.
    rows = rows.withColumn("n_words", F.size(F.split("notice", r"[^\p{L}\p{N}]+")))
    rows = rows.where((F.col("n_words") > sized_bounds[0]))
    rows = rows.select("doc_id", "notice", word_pairs(F.col("notice")).alias("pairs"))
    rows = rows.where(F.size("pairs").between(*map(F.lit, sized_bounds)) & F.arrays_overlap("pairs", known))
    if candidates is None:
        return rows.where("false").select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("dice"), "notice")
    size, theirs = F.size("pairs"), lambda t: F.size(t["pairs"])
    near = F.filter(candidates, lambda t: (size * (200 - d) >= theirs(t) * d) & (theirs(t) * (200 - d) >= size * d))
    scored = F.transform(near, lambda t: F.struct((-200.0 * F.size(F.array_intersect("pairs", t["pairs"])) / (size + theirs(t))).alias("score"), t["licence"].alias("licence")))
    best = rows.select("doc_id", "notice", F.array_min(scored).alias("best")).where(F.col("best.score") <= -d)
    found = best.groupBy("doc_id", F.col("best.licence").alias("licence")).agg(F.min(F.struct("best.score", "notice")).alias("top"))
    for part, whole in PART_OF.items():
        has_whole = F.max(F.col("licence") == whole).over(Window.partitionBy("doc_id"))
        found = found.withColumn("has_whole", has_whole).where((F.col("licence") != part) | ~F.col("has_whole")).drop("has_whole")
    return found.select(
        "doc_id", "licence", (-F.col("top.score")).alias("dice"), "top.notice")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that all documents name."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
