"""License notices in documents, found by MinHash over overlapping windows.

Texts and notices are cut into three-word shingles, and every ``WINDOW``
neighbouring shingles are a window. A window's MinHash under each of two hash
orders is a band of its own, so a window that a text repeats from a notice
collides for certain, and a window of which it repeats a share ``s`` collides with
probability ``1 - (1 - s)^2``. A notice of n shingles has n - 2 such windows. What
collides is then compared with the whole notice, shingle by shingle, and must have
the license's name and version word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.fingerprints import (
    LOW_HALF, gram_hashes, gram_of, position_of, row_key, sliding_least, small_side, words_of,
)

SHINGLE, WINDOW = 3, 3
#: Two orders of the same hashes: as they are, and with every other bit turned.
ORDERS = (0, 0x5555555500000000)

#: What the Creative Commons licenses add to "BY", in short and in full.
CC_TERMS = {"": "", "-NC": "-NonCommercial", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
GNU_HEADER = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
GNU_LINE = "This work is licensed under the GNU {}, version {}"
GPL, LGPL, LIBRARY, AFFERO = "General Public License", "Lesser General Public License", "Library General Public License", "Affero General Public License"

#: How the texts of the GNU licenses begin.
GNU_TITLES = (
    ("AGPL-3.0", AFFERO, "3, 19 November 2007"), ("GPL-2.0", GPL, "2, June 1991"), ("GPL-3.0", GPL, "3, 29 June 2007"),
    ("LGPL-2.0", LIBRARY, "2, June 1991"), ("LGPL-2.1", LGPL, "2.1, February 1999"), ("LGPL-3.0", LGPL, "3, 29 June 2007"),
)

#: Common wordings of license notices and openings of license texts, by SPDX identifier ("BSD": some license of that family),
#: and the phrases that tell them from similar ones: a text must have these word for word.
NOTICES = (
    ("AGPL-3.0", f"under the terms of the GNU {AFFERO} as published by the Free Software Foundation", (f"GNU {AFFERO}",)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License", "Version 2")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ()),
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
     "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", ("with the distribution. This software is provided",)),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission. "
     "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", ("endorse or promote products",)),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0", ("Boost Software License", "Version 1.0")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
    *((f"CC-BY{short}-4.0", f"Licensed under CC BY{short} 4.0", (f"CC BY{short} 4.0",)) for short in CC_TERMS),
    *((f"CC-BY{short}-{version}", f"This work is licensed under a Creative Commons Attribution{full} {version} {scope} License", (f"Attribution{full} {version}",))
      for short, full in CC_TERMS.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0", ("Eclipse Public License v1.0",)),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0", ("Eclipse Public License 2.0",)),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0", ("Eclipse Public License v2.0",)),
    *((name, GNU_HEADER.format(title, version), (f"GNU {title}", f"version {version} of")) for name, title, version in (
        ("GPL-2.0", GPL, "2"), ("GPL-3.0", GPL, "3"), ("LGPL-2.0", LIBRARY, "2"), ("LGPL-2.1", LGPL, "2.1"), ("LGPL-3.0", LGPL, "3"))),
    *((name, GNU_LINE.format(title, version), (f"GNU {title}, version {version}",)) for name, title, version in (
        ("AGPL-3.0", AFFERO, "3"), ("GPL-2.0", GPL, "2"), ("GPL-3.0", GPL, "3"), ("LGPL-2.1", LGPL, "2.1"), ("LGPL-3.0", LGPL, "3"))),
    ("GPL-2.0", f"under the terms of the GNU {GPL} version 2 as published by the Free Software Foundation", (f"GNU {GPL} version 2 as",)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ()),
    ("MIT", "Released under the MIT License", ("MIT License",)),
    ("MIT", "Licensed under the MIT License", ("MIT License",)),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ()),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ("Mozilla Public License", "Version 1.1")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ()),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", ("Apache License Version 2.0, January",)),
    *((f"CC-BY{short}-4.0", f"You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution{full} 4.0 International Public License",
       (f"Attribution{full} 4.0",)) for short, full in CC_TERMS.items()),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights", ()),
    *((f"EPL-{version}", f"Eclipse Public License - v {version} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
       (f"Eclipse Public License v {version}",)) for version in ("1.0", "2.0")),
    *((name, f"GNU {title} Version {version}", (f"GNU {title} Version {version}",)) for name, title, version in GNU_TITLES),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity", ("Mozilla Public License Version 2.0",)),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software", ()),
)


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, text string, phrases array<string>")


def reordered(hashes: Column, order: int) -> Column:
    """The hashes with the bits of ``order`` turned; doing it twice undoes it."""
    return F.transform(hashes, lambda v: v.bitwiseXOR(F.lit(order))) if order else hashes


def marked(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``words`` of each text, once for each MinHash: its shingle ``gram``, ``at`` a word."""
    hashed = texts.withColumn("h", gram_hashes(F.col("words"), SHINGLE))
    orders = hashed.select(*keys, "words", *[reordered(F.col("h"), order).alias(f"h{i}") for i, order in enumerate(ORDERS)])
    least = F.array_distinct(F.concat(*[reordered(sliding_least(F.col(f"h{i}"), WINDOW), order) for i, order in enumerate(ORDERS)]))
    marks = orders.select(*keys, "words", F.explode_outer(least).alias("packed"))
    return marks.select(*keys, "words", gram_of(F.col("packed")).alias("gram"), position_of(F.col("packed")).alias("at"))


def shingles(words: str) -> Column:
    """The distinct shingles of a column of words, as text."""
    last = F.size(words) - SHINGLE
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.concat_ws(" ", *[F.get(words, i + j) for j in range(SHINGLE)]))
    return F.when(last >= 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def spaced(text: Column) -> Column:
    """The words of a text, with a space before and after each."""
    return F.concat(F.lit(" "), F.array_join(words_of(text), " "), F.lit(" "))


def scan_licenses(docs: DataFrame, templates: DataFrame, containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and license that one of its notices names: the best
    ``containment`` (the share of the notice's shingles in the text around the
    match, ``containment`` at least), the word ``at`` which it starts and how many
    ``places`` hold one.

    ``templates`` has ``license``, ``text`` and ``phrases``, which the matching text must
    have word for word; those of fewer than five words have no window and match nothing. Of several licenses at one place, the one with
    the longer matching notice counts. Words are as in ASCII lower case. Documents
    without notices, with null or empty texts have no row; repeated rows share one,
    and rows with the same id but different texts have their own. Other columns
    are not read.
    """
    known = marked(templates.select("license", F.transform("phrases", spaced).alias("phrases"), words_of(F.col("text")).alias("words")), ["license", "phrases"]).where("gram is not null")
    known = known.select("gram", "license", "phrases", F.col("at").alias("offset"), F.size("words").alias("length"), F.col("words").alias("notice")).cache()
    rows = known.count()
    texts = docs.select(F.col(id_col).alias("id"), row_key(F.col(text_col)).alias("key"), words_of(F.col(text_col)).alias("words"))
    met = marked(texts, ["id", "key"])
    side = small_side(known, rows)
    if side is known:
        # The marks are shuffled: each takes along only as many words as the longest notice may need.
        reach = known.agg(F.max("length")).first()[0] or 0
        met = met.withColumn("skipped", F.greatest(F.col("at") - 2 * reach, F.lit(0)))
        met = met.withColumn("words", F.slice("words", F.col("skipped") + 1, F.lit(4 * reach + 1)))
    else:
        met = met.withColumn("skipped", F.lit(0))
    spare = F.ceil(F.col("length") * (1 - containment)).cast("int")
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    places = met.join(side, "gram").select("id", "key", "license", "phrases", "notice", "length", start.alias("start"), F.slice(
        "words", F.greatest(start - F.col("skipped") - spare, F.lit(0)) + 1, F.col("length") + 2 * spare).alias("around")).distinct()
    named = F.forall("phrases", lambda phrase: F.concat(F.lit(" "), F.array_join("around", " "), F.lit(" ")).contains(phrase))
    compared = places.where(named).withColumn("of", shingles("notice")).withColumn("have", shingles("around"))
    share = F.size(F.array_intersect("of", "have")) / F.size("of")
    matches = compared.select("id", "key", "license", "length", "start", share.alias("share")).where(F.col("share") >= containment)
    # Changed words shift some matches of a notice: those that begin within half its length are one place.
    order = Window.partitionBy("id", "key").orderBy("start", "length", "license")
    apart = 2 * (F.col("start") - F.lag("start").over(order)) >= F.least("length", F.lag("length").over(order))
    placed = matches.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("place", F.sum("apart").over(order))
    best = placed.groupBy("id", "key", "place").agg(F.max_by(F.struct("license", "share", "start"), F.struct("share", "length", "license", -F.col("start"))).alias("b"))
    return best.groupBy("id", "key", F.col("b.license").alias("license")).agg(
        F.max("b.share").alias("containment"), F.min("b.start").cast("long").alias("at"), F.count("*").alias("places"),
    ).select(F.col("id").alias(id_col), "license", "containment", "at", "places")
