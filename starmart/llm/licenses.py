"""Licence notices found in texts by MinHash over overlapping windows.

Texts and notices become shingles of five words. Every window of a few
shingles gets the smallest value of each of several hash functions; a window
that agrees with a notice's window in one of them is a candidate. Exact
containment of the notice's shingles around the candidate then decides. All
of it happens within a document's row, so no text is shuffled.

Band settings: windows hold two shingles and start at every shingle. A notice
with a single shingle is half of the windows that hold it, so each of the ten
one-row bands agrees with probability 1/2 in either window, and all of them
miss at most once in a thousand times. Longer notices fill whole windows,
which always agree.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 2
BANDS = 10
LEAST_CONTAINMENT = 0.8

# Widely used notices, as their licences word them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-1.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 1, or (at your option) any later version"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.0-or-later", "under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License"),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("proprietary", "All rights reserved"),
]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def positions(count: Column) -> Column:
    """0, 1, ... below ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def shingles(text: Column) -> Column:
    """Hashes of every run of five words of a text; fewer words give none."""
    return once(word_list(text), lambda words: F.transform(
        positions(F.size(words) - SHINGLE_WORDS + 1),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
    ))


def masks() -> list[int]:
    """One signed 64-bit mask for each band: exclusive or with it reorders the hashes."""
    draw = random.Random(3)
    return [draw.getrandbits(64) - (1 << 63) for _ in range(BANDS)]


def smallest(hashes: Column, at: Column, mask: int) -> Column:
    """The band's value for the window that starts at ``at``; a window may end early."""
    return F.least(*[F.get(hashes, at + k).bitwiseXOR(F.lit(mask)) for k in range(WINDOW)])


def band_values(hashes: Column, at: Column) -> Column:
    return F.array(*[smallest(hashes, at, mask) for mask in masks()])


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, ``notice`` number, ``words`` and ``shingles`` of each notice."""
    rows = [(i, name, text) for i, (name, text) in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, license string, text string")
    return table.withColumn("words", word_list(F.col("text"))).withColumn("shingles", shingles(F.col("text")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in each whole text: ``doc_id``, ``license``, ``containment``, ``first_word``.

    One row for each document and licence found, with the largest share (0.8
    at least) of a notice's five-word shingles that stand together, and the
    number of words before the place. Where notices share their wording, only
    the one that matches most of the place counts. A notice of fewer than five words is
    found wherever its words follow each other. Texts that are
    null, empty or without notices give no row, rows that repeat an id are
    one document, and other columns are ignored.
    """
    known = notice_table(docs.sparkSession, notices).cache()
    catalogue = known.select("notice", "license", "words", "shingles").collect()  # as many rows as notices
    short = {" ".join(r.words): r.license for r in catalogue if 0 < len(r.words) < SHINGLE_WORDS}
    longest = max([len(r.shingles) for r in catalogue], default=0)

    # Notices' windows start at every shingle, so a text's windows meet them however they are aligned.
    other = known.select(F.col("notice").alias("rival"), F.col("shingles").alias("rival_shingles"))
    rivals = known.join(other, (F.col("notice") != F.col("rival")) & F.arrays_overlap("shingles", "rival_shingles"), "left")
    known = rivals.groupBy("notice", "license", "shingles").agg(F.collect_list("rival_shingles").alias("rivals"))  # pairs of notices
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("shingles") - WINDOW, F.lit(0))))
    windows = known.where(F.size("shingles") > 0).select("notice", "license", "shingles", "rivals", starts.alias("at"))
    bands = windows.select("notice", "license", "shingles", "rivals", F.posexplode(band_values(F.col("shingles"), F.col("at"))).alias("band", "value")).distinct()
    wanted = [set() for _ in range(BANDS)]
    for row in bands.select("band", "value").collect():  # bands times the notices' words
        wanted[row.band].add(row.value)

    text = F.coalesce(text_col, F.lit(""))
    own = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))

    def meets(hashes: Column, at: Column) -> Column:
        found = F.lit(False)
        for mask, values in zip(masks(), wanted, strict=True):
            found = found | smallest(hashes, at, mask).isin(*values)
        return found

    def candidates(hashes: Column) -> Column:
        places = F.filter(positions(F.size(hashes)), lambda at: meets(hashes, at))
        return F.transform(places, lambda at: F.struct(
            at.alias("at"), band_values(hashes, at).alias("values"),
            F.slice(hashes, F.greatest(at - longest, F.lit(0)) + 1, F.lit(2 * longest + WINDOW)).alias("region"),
        ))

    found = own.select("doc_id", F.explode(once(shingles(F.col("text")), candidates)).alias("c"))
    near = found.select("doc_id", "c.at", "c.region", F.posexplode("c.values").alias("band", "value"))
    retrieved = near.join(F.broadcast(bands), ["band", "value"]).select("doc_id", "at", "region", "license", "shingles", "rivals")
    matched = retrieved.withColumn("matched", F.array_intersect("shingles", "region")).withColumn(
        "containment", F.size("matched") / F.size(F.array_distinct("shingles"))
    ).where(F.col("containment") >= LEAST_CONTAINMENT)

    def explains_more(rival: Column) -> Column:
        """Whether a rival matches all that the notice does and more, or the same with a larger share."""
        found, size = F.size(F.array_intersect(rival, "region")), F.size(F.array_distinct(rival))
        better = (found > F.size("matched")) | (size < F.size(F.array_distinct("shingles")))
        return (found / size >= LEAST_CONTAINMENT) & better & (F.size(F.array_except("matched", rival)) == 0)

    # A window may begin before the notice does: the place is that of its first shingle in common.
    within = F.least("at", F.lit(longest))
    common = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda i: F.array_contains("matched", F.get("region", within + i)))
    verified = matched.where(~F.exists("rivals", explains_more)).select(
        "doc_id", "license", "containment", (F.col("at") + F.coalesce(F.get(common, F.lit(0)), F.lit(0))).alias("first_word")
    )

    def runs(plain: Column) -> Column:
        """The short notices whose words follow each other in a text of words between single spaces."""
        none = F.lit(None).cast("struct<license:string,first_word:int>")
        return F.array(none, *[
            F.when(F.contains(plain, F.lit(f" {words} ")), F.struct(
                F.lit(name).alias("license"), (F.size(F.split(F.substring_index(plain, f" {words} ", 1), " ")) - 1).alias("first_word"),
            )) for words, name in short.items()
        ])

    plain = F.concat(F.lit(" "), F.array_join(word_list(F.col("text")), " "), F.lit(" "))
    brief = own.select("doc_id", F.explode(F.filter(once(plain, runs), lambda r: r.isNotNull())).alias("r"))
    lines = brief.select("doc_id", "r.license", F.lit(1.0).alias("containment"), "r.first_word")
    return verified.union(lines).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("first_word").alias("first_word")
    )
