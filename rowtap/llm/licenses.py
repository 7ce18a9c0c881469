"""Find license notices in texts, also when they are slightly changed.

Every text is covered by windows that overlap by half; a window's MinHash values
retrieve the notices that share one, and the share of a notice's shingles that the
window holds decides.

A notice of up to m shingles lies whole in some window of 2m, where it makes up a
quarter of the shingles at least. One value is then the same with probability
1/4, or 0.19 if a fifth of the notice is changed; of BANDS = 32 values, one at
least is with probability 0.9999, or 0.999.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.llm.common import let, read, stored

# License and notice, as projects put them into their files. Licenses are named as on the SPDX
# list, where they have a name. What tells two licenses apart takes up a fifth of a notice or more.
NOTICES = [
    ("AFL-3.0", "Licensed under the Academic Free License version 3.0"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "governed by a BSD-style license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("GFDL-1.3", "under the terms of the GNU Free Documentation License, Version 1.3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("All rights reserved", "All rights reserved"),
]
WIDTH = 5
BANDS = 32
CONTAINED = 0.8
# Each band puts shingles into an order of its own: by (a * shingle + b) modulo this prime.
_PRIME = 2**31 - 1
_ORDERS = [(random.Random(i).randrange(1, _PRIME), random.Random(-i - 1).randrange(_PRIME)) for i in range(BANDS)]


# What stands between words, which are runs of letters and digits.
_GAP = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), "")


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Hashes of the ``width``-word shingles of a text, in order; words are runs of letters and digits."""
    return let(
        _words(text),
        lambda w: F.when(
            F.size(w) >= width,
            F.transform(F.sequence(F.lit(1), F.size(w) - (width - 1)), lambda i: F.xxhash64(F.slice(w, i, F.lit(width)))),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def min_hashes(grams: Column) -> Column:
    """MinHash values: per band, the least place that a shingle has in the band's order."""
    return let(
        F.transform(grams, lambda g: F.pmod(g, F.lit(_PRIME))),
        lambda xs: F.array(*[F.array_min(F.transform(xs, lambda x: (x * F.lit(a) + F.lit(b)) % F.lit(_PRIME))) for a, b in _ORDERS]),
    )


def _short_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Where texts first hold each notice that has too few words for a shingle, word for word."""
    said = notices.select("license", _words(F.col("notice")).alias("words")).where(F.size("words").between(1, WIDTH - 1))
    text = F.lower("text")

    def find(license: str, words: list[str]) -> Column:
        at = F.regexp_instr(text, F.lit(r"(?<![\p{L}\p{N}])" + _GAP.join(words) + r"(?![\p{L}\p{N}])"))
        place = F.size(_words(F.substring(text, F.lit(1), at - 1)))
        return F.when(at > 0, F.struct(F.lit(license).alias("license"), F.lit(1.0).alias("containment"), place.alias("found")))

    found = [find(r["license"], r["words"]) for r in said.distinct().collect()]
    none = F.array().cast("array<struct<license:string,containment:double,found:int>>")
    return docs.select("doc_id", F.inline(F.array_compact(F.array(*found)) if found else none))


def find_licenses(docs: DataFrame, notices: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """License notices in ``docs``: ``doc_id, license, containment, found``.

    ``notices`` has ``license`` and ``notice``. A text (``text``) holds a notice if one of
    its windows has ``contained`` of the notice's shingles or more; ``containment`` is the
    largest such share over all windows and notices of the license, ``found`` the place
    (in words, from 0) where the first window with that share starts. Notices of
    fewer than five words must be there word for word. Texts that are NULL, empty or without a notice
    give no row; rows with the same ``doc_id`` are taken together.
    """
    told = (
        notices.select("license", F.array_distinct(shingles(F.col("notice"))).alias("grams"))
        .where(F.size("grams") > 0)
        .withColumn("reach", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("grams")))).cast("int"))
        .select("*", F.posexplode(min_hashes(F.col("grams"))).alias("band", "value"))
    )
    told = stored(told, "license-notices")
    # A text or window without any shingle of a notice can be left out at once.
    keys = [r[0] for r in told.select(F.explode("grams")).distinct().collect()]
    reaches = sorted(r[0] for r in told.select("reach").distinct().collect())
    short = _short_notices(docs, notices)
    known = F.lit(keys) if keys else F.array().cast("array<bigint>")

    texts = docs.select("doc_id", shingles(F.col("text")).alias("all")).where(F.arrays_overlap("all", known))
    windows = texts.select("doc_id", "all", F.explode(F.lit(reaches or [1])).alias("reach")).select(
        "doc_id",
        "reach",
        F.explode(
            F.filter(
                F.transform(
                    F.sequence(F.lit(1), F.size("all"), F.col("reach")),
                    lambda at: F.struct((at - 1).alias("found"), F.slice("all", at, 2 * F.col("reach")).alias("held")),
                ),
                lambda w: F.arrays_overlap(w["held"], known),
            )
        ).alias("window"),
    )
    banded = windows.select("doc_id", "reach", "window", F.posexplode(min_hashes(F.col("window.held"))).alias("band", "value"))
    retrieved = banded.join(told, ["reach", "band", "value"])
    share = F.size(F.array_intersect("grams", "window.held")) / F.size("grams")
    return (
        retrieved.select("doc_id", "license", share.alias("containment"), F.col("window.found").alias("found"))
        .where(F.col("containment") >= contained)
        .unionByName(short)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("found")).alias("back"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("found"))
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that the documents name, by the notices in :data:`NOTICES`."""
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    return find_licenses(read(spark, base_dir, "documents").select("doc_id", "text"), notices)
