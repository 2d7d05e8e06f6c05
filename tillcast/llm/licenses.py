"""Licence scan: which documents carry a known licence notice.

Texts and templates are normalised (lower case, letters and digits only) and compared
as sets of word bigrams by the Dice coefficient, 2 * shared / (own + template's).
Lines, paragraphs and whole documents are compared, and stretches of each template's length
that begin with one of its bigrams, so a notice is found alone, within a longer line or
text, and wrapped over several lines. A template is a candidate only for texts whose size
lets the coefficient reach the limit. Notices of related licences differ in a few words, so
only the licence that fits a place best counts there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DICE = 0.8

GNU_LICENSES = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
)
CC_LICENSES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

# Licence notices as their licences propose them, and their usual one-line forms. A notice
# that two licences share stands under both.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is
     distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
     License for the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MIT-0", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so."""),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU_LICENSES),
    *((name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
     Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
     later version.""") for name, kind, version in GNU_LICENSES),
    *((name, """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met:""") for name in ("BSD-2-Clause", "BSD-3-Clause")),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in CC_LICENSES for version in CC_VERSIONS),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {region} License.")
      for short, long in CC_LICENSES.items() for version, region in CC_VERSIONS.items()),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
     to this software to the public domain worldwide."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
     which is available at http://www.eclipse.org/legal/epl-2.0/"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
     liable for any damages arising from the use of this software."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
     alter it and redistribute it freely, subject to the following restrictions:"""),
    ("all-rights-reserved", "All rights reserved."),
)


def normalised(text: Column) -> Column:
    """Lower-case words between single spaces; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although the expression names it repeatedly."""
    return F.transform(F.array(value), use)[0]


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words of a normalised text, in order."""
    words = F.filter(F.split(text, r"[ \n]+"), lambda word: word != "")
    return once(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def bigrams(text: Column) -> Column:
    """Hashes of the different pairs of neighbouring words of a normalised text."""
    return F.array_distinct(word_pairs(text))


def stretches(pairs: Column, known: list[int], longest: int) -> Column:
    """Where a known pair stands, with the pairs from there on, ``longest`` at most."""

    def of(all_pairs: Column) -> Column:
        places = F.filter(F.transform(all_pairs, lambda pair, at: F.when(pair.isin(known), at)), lambda at: at.isNotNull())
        last = F.size(all_pairs) - 1
        following = lambda at: F.transform(F.sequence(at, F.least(at + longest - 1, last)), lambda k: F.get(all_pairs, k))
        return F.transform(places, lambda at: F.struct(at.alias("place"), following(at).alias("pairs")))

    return once(pairs, of)


def segments(text: Column) -> Column:
    """The lines, the paragraphs and the whole of a normalised text, equal ones once."""
    return once(text, lambda t: F.array_distinct(F.concat(F.split(t, "\n"), F.split(t, r"\n *\n"), F.array(t))))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row for each document and licence found in it: doc_id, license, dice (the best match).

    Licences that fit a place equally well are all returned.

    Texts of fewer than two words match nothing; null and empty texts neither.
    Repeated rows count once. Templates are a list kept by hand, so their bigrams are
    broadcast. Other columns are ignored.
    """
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(notice).alias("notice")) for i, (name, notice) in enumerate(templates)]
    listed = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    listed = listed.withColumn("all_pairs", word_pairs(normalised(F.col("notice")))).withColumn("bigrams", F.array_distinct("all_pairs"))
    listed = listed.select("*", F.size("bigrams").alias("size"), F.size("all_pairs").alias("length"))
    notices = listed.select("size", "length", "bigrams").collect()
    sizes = [row["size"] for row in notices]
    # Shared bigrams are at most the smaller set, so the sizes' ratio is bounded.
    ratio = min_dice / (2 - min_dice)
    wanted = listed.select("template", "license", "size", F.explode("bigrams").alias("bigram"))

    smallest, largest = ratio * min(sizes), max(sizes) / ratio

    def sized(pairs: Column) -> Column:
        possible = (F.size(pairs) >= F.lit(smallest)) & (F.size(pairs) <= F.lit(largest))
        return F.when(possible, F.transform(pairs, lambda x: F.struct(F.size(pairs).alias("own"), x.alias("bigram"))))

    parts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(segments(normalised(F.col("text")))).alias("segment", "part"))
    found = parts.select("doc_id", "text_hash", "segment", F.inline(once(bigrams(F.col("part")), sized)))
    candidate = (F.col("own") >= F.col("size") * ratio) & (F.col("own") <= F.col("size") / ratio)
    shared = found.join(F.broadcast(wanted), "bigram").where(candidate)
    dice = 2 * F.count_distinct("bigram") / (F.col("own") + F.col("size"))
    matches = shared.groupBy("doc_id", "text_hash", "segment", "own", "template", "license", "size").agg(dice.alias("dice"))
    matches = matches.select("doc_id", "text_hash", (-1 - F.col("segment")).alias("place"), "license", "dice")

    known = sorted({pair for row in notices for pair in row["bigrams"]})
    within = stretches(word_pairs(normalised(F.col("text"))), known, max(row["length"] for row in notices))
    begun = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(within)).withColumn("bigram", F.get("pairs", F.lit(0)))
    compared = begun.join(F.broadcast(listed.select("license", "bigrams", "size", "length", F.explode("bigrams").alias("bigram"))), "bigram")
    compared = compared.withColumn("own", F.array_distinct(F.slice("pairs", F.lit(1), F.col("length"))))
    dice = 2 * F.size(F.array_intersect("own", "bigrams")) / (F.size("own") + F.col("size"))
    matches = matches.unionByName(compared.select("doc_id", "text_hash", "place", "license", dice.alias("dice")))

    best = F.max("dice").over(Window.partitionBy("doc_id", "text_hash", "place"))
    matches = matches.where(F.col("dice") >= min_dice).withColumn("best", best).where("dice = best")
    return matches.groupBy("doc_id", "license").agg(F.max("dice").alias("dice"))
