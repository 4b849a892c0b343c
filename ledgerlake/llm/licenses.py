"""Licence notices anywhere inside documents, found by comparing runs of words with known wordings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                         "or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Each word with the next one; the last stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]], dice: float) -> DataFrame:
    """The distinct word pairs of each wording, how many a matching run shares at least, and how many it has at most."""
    texts = spark.createDataFrame(list(enumerate(notices)), "template int, notice struct<license: string, wording: string>")
    pairs = F.array_distinct(F.filter(word_pairs(normalised_words(F.col("notice.wording"))), lambda p: p.contains(" ")))
    size = F.size("pairs")
    return (texts.select("template", "notice.license", "notice.wording", pairs.alias("pairs")).where(size > 0)
            .withColumn("size", size).withColumn("least", F.ceil(size * dice / (2 - dice) - 1e-9).cast("int"))
            .withColumn("most", F.floor(size * (2 - dice) / dice + 1e-9).cast("int")))


def telling_words(templates: list[Row]) -> list[str]:
    """Words of which every text with a notice holds at least one.

    A run may lack some pairs of its wording. The words chosen, long ones first, stand in more pairs than that.
    """
    chosen: set[str] = set()
    for template in templates:
        pairs = [set(pair.split(" ")) for pair in template["pairs"]]
        for word in sorted(set().union(*pairs), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(bool(pair & chosen) for pair in pairs) > template["size"] - template["least"]:
                break
            chosen.add(word)
    return sorted(chosen)


def closest_runs(hits: Column, size: Column, least: Column, most: Column) -> Column:
    """From each hit on, the run of words closest to the wording: first and last pair, and Dice coefficient.

    ``hits`` are the places of the wording's pairs in a text, in order. Starts with too few hits near them are left out.
    """
    def closest(hit: Column, i: Column) -> Column:
        def longer(state: Column, end: Column) -> Column:
            seen = F.array_union(state["seen"], F.array(end["pair"]))
            score = F.size(seen) * F.lit(2.0) / (size + end["at"] - hit["at"] + 1)
            return F.struct(seen.alias("seen"), F.greatest(state["best"], F.struct(score.alias("dice"), (-end["at"]).alias("end"))).alias("best"))

        start = F.struct(F.array().cast("array<int>").alias("seen"), F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("end")).alias("best"))
        found = F.aggregate(F.slice(hits, i + 1, most), start, longer, lambda state: state["best"])
        return F.when(F.get(hits, i + least - 1)["at"] - hit["at"] < most, F.struct(hit["at"].alias("first"), found.alias("best")))

    return F.filter(F.transform(hits, closest), lambda run: run.isNotNull())


def find_licenses(docs: DataFrame, dice: float = 0.8, notices: list[tuple[str, str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence: id, license, dice, wording, first_word, words and notices.

    Every run of words that begins with a word pair of a wording is compared with it, wherever it
    stands in a text: the Dice coefficient is twice the number of distinct word pairs they share, over the wording's distinct
    pairs and all pairs of the run. A run of at least ``dice`` is a notice unless one that overlaps
    it is closer to its wording (ties: the longer wording, the first listed, the earlier run). ``first_word``
    (from 0) and ``words`` say where the closest notice stands in ``normalised_words``; ``notices``
    counts them. Null and empty texts have none; repeated documents are counted as one.
    """
    templates = notice_table(docs.sparkSession, notices, dice)
    text = F.col(text_col).cast("string")
    telling = reduce(or_, [F.lower(text).contains(word) for word in telling_words(templates.collect())], F.lit(False))
    pairs = docs.where(telling).select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"),
                                       F.posexplode(word_pairs(normalised_words(text))).alias("at", "words"))
    known = templates.select("template", "size", "least", "most", F.posexplode("pairs").alias("pair", "words"))
    place = ["id", "text", "template", "size"]
    hits = (pairs.join(F.broadcast(known), "words")  # about a thousand rows, from the list above
            .groupBy(*place, "least", "most").agg(F.sort_array(F.collect_set(F.struct("at", "pair"))).alias("hits"))
            .where(F.size("hits") >= F.col("least")))
    runs = (hits.select(*place, F.inline(closest_runs(*(F.col(c) for c in ("hits", "size", "least", "most")))))
            .select(*place, "first", (-F.col("best.end")).alias("last"), F.col("best.dice").alias("dice")).where(F.col("dice") >= dice - 1e-9))
    order = F.struct("dice", "size", -F.col("template"), -F.col("first"))
    rivals = Window.partitionBy("id", "text", "at")
    kept = (runs.withColumn("at", F.explode(F.sequence("first", "last"))).withColumn("closest", F.max(order).over(rivals) == order)
            .groupBy(*place, "first", "last", "dice").agg(F.bool_and("closest").alias("closest")).where("closest"))
    named = kept.join(F.broadcast(templates.select("template", "license", "wording")), "template")
    best = F.max_by(F.struct("dice", "wording", F.col("first").alias("first_word"), (F.col("last") - F.col("first") + 2).alias("words")),
                    F.struct("dice", "size", -F.col("template"), -F.col("first"), "text"))
    return (named.groupBy("id", "license").agg(best.alias("best"), F.count_distinct("text", "first").alias("notices"))
            .select(F.col("id").alias(id_col), "license", "best.*", "notices"))
