"""Licence notices in documents, by the likeness of their word pairs to known texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.components import sent_if_small, written
from lodestone.llm.decontaminate import words_of

# Usual notices: SPDX identifier, text. A licence may have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                         "of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either version 2 "
                         "of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Lesser General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-only", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of "
                          "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                          "version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Affero General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # The three-clause licence holds the two-clause one and a third condition, so its texts give both.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
]
# Words that tell similar notices apart. A passage must have the same ones as its notice.
TELLING_WORDS = ["affero", "lesser", "not", "noncommercial", "nc", "sharealike", "sa", "noderivatives", "nd",
                 "1", "2", "3", "4", "5"]


# Line breaks around lines without a letter or digit: empty ones, and such as hold only comment marks.
_PARAGRAPH = r"\r?\n(?:[^\p{L}\p{N}\r\n]*+\r?\n)++"


def _words(text: Column) -> Column:
    """Normalised words of a text; the spellings licence and license are one."""
    return words_of(F.replace(text, F.lit("icence"), F.lit("icense")))


def _pairs(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n),
                                       lambda a, b: F.concat(a, F.lit(" "), b)))


def _telling(words: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(TELLING_WORDS)))), " ")


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license`` and ``notice`` rows for ``find_licenses``."""
    return spark.createDataFrame(notices, "license string, notice string")


def find_licenses(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that say the same as one of ``notices``.

    Each sentence, each line and each paragraph of ``text`` is compared with
    the notices by the Dice coefficient of their word pairs; sentences are taken
    both within their line and across line breaks. Two texts can only
    reach ``least`` if neither has more than ``(2 - least) / least`` times the
    other's different pairs, so a passage meets only notices of a
    fitting size. The ``TELLING_WORDS`` must agree too. Returns
    ``doc_id``, ``license``, ``dice`` (of its best passage) and ``passage``,
    one row per document and licence. A passage counts only for the notice it
    is most like; of equally good passages the first in alphabetical order is
    shown. Null and empty texts, and passages or notices
    of fewer than two words, match nothing.
    """
    ratio = (2 - least) / least
    size = F.size("notice_pairs")
    sizes = F.sequence(F.ceil(size / ratio - 1e-9).cast("int"), F.floor(size * ratio + 1e-9).cast("int"))
    words = _words(F.col("notice"))
    known = written(notices.select("license", _pairs(words).alias("notice_pairs"), _telling(words).alias("telling")).distinct()
                    .where(size > 0).select("license", "notice_pairs", "telling", F.explode(sizes).alias("size")), "notices")
    bounds = known.agg(F.min("size").alias("low"), F.max("size").alias("high")).first()
    low, high = bounds["low"] or 0, bounds["high"] or 0

    text = F.coalesce("text", F.lit(""))
    passages = F.array_distinct(F.concat(
        F.split(text, r"(?<=[.!?])\s+|[\r\n]+"), F.split(text, rf"{_PARAGRAPH}|(?<=[.!?])\s+"),
        F.split(text, r"[\r\n]+"), F.split(text, _PARAGRAPH)))

    def may_fit(words: Column) -> Column:
        # A text has at most one different word more than different pairs; the start of a long one mostly shows too many.
        start = F.array_distinct(F.slice(words, 1, 4 * high + 4))
        return (F.size(words) > low) & ((F.size(words) <= high + 1) | (F.size(start) <= high + 1))

    fitting = F.filter(F.transform(passages, lambda p: F.struct(p.alias("passage"), _words(p).alias("words"))),
                       lambda x: may_fit(x["words"]))
    dice = 2 * F.size(F.array_intersect("pairs", "notice_pairs")) / (F.size("pairs") + F.size("notice_pairs"))
    # explode_outer: for explode, Spark would add a filter that builds the array a second time.
    found = (docs.select("doc_id", F.explode_outer(fitting).alias("x"))
             .select("doc_id", "x.passage", _pairs(F.col("x.words")).alias("pairs"), _telling(F.col("x.words")).alias("telling"))
             .withColumn("size", F.coalesce(F.size("pairs"), F.lit(0)))  # never null: a test for that would build the pairs again
             .join(sent_if_small(known), ["size", "telling"])
             .select("doc_id", "passage", "license", dice.alias("dice")).where(F.col("dice") >= least))
    named = (found.groupBy("doc_id", "passage").agg(F.max(F.struct("dice", "license")).alias("best"))
             .select("doc_id", "best.license", F.struct((-F.col("best.dice")).alias("order"),
                                                        F.trim("passage").alias("passage")).alias("found")))
    return (named.groupBy("doc_id", "license").agg(F.min("found").alias("first"))
            .select("doc_id", "license", (-F.col("first.order")).alias("dice"), "first.passage"))
