"""Find licence notices by comparing text with templates.

Lines, paragraphs and stretches inside these are normalised and compared with
templates by the Dice coefficient of their word pairs. The coefficient cannot
reach the threshold unless most of a template's pairs occur, so few templates are
compared with any one text. A notice must also name the template's version and
must not be negated, which word pairs alone hardly show.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import once

#: Notices, standard headers and opening words by SPDX identifier, as their licences or common practice word them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of "
                "his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to "
                "the extent allowed by law."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
                "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
                "authorship and/or a database (each, a \"Work\")."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
                   "Sections 1 through 9 of this document."),
    # The opening is the same in all BSD licences; like the short notice above it counts for the one with three clauses.
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns "
                "Covered Software."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                 "specifically designed to ensure cooperation with the community in the case of network server software."),
    ("GPL-2.0", "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free "
                "software--to make sure the software is free for all its users."),
    ("LGPL-2.1", "By contrast, the GNU General Public Licenses are intended to guarantee your freedom to share and change free "
                 "software--to make sure the software is free for all its users."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
                 "the GNU General Public License, supplemented by the additional permissions listed below."),
    # Close relatives are listed too, so that their notices do not count for another licence.
    *((name, text.format(kind=kind, version=version))
      for name, kind, version in (("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("LGPL-3.0", "Lesser General", "3"),
                                  ("LGPL-2.1", "Lesser General", "2.1"), ("AGPL-3.0", "Affero General", "3"))
      for text in ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
                   "Public License as published by the Free Software Foundation, either version {version} of the License, or "
                   "(at your option) any later version.",
                   "under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation",
                   "This project is licensed under the GNU {kind} Public License v{version}")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((f"CC-{code}-4.0", text.format(kind))
      for code, kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in ("This work is licensed under a Creative Commons {} 4.0 International License.",
                   "You accept and agree to be bound by the terms and conditions of this Creative Commons {} 4.0 International "
                   "Public License")),
    *((name, f"This project is licensed under the {title}")
      for name, title in (("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"),
                          ("Apache-2.0", "Apache License, Version 2.0"), ("BSD-3-Clause", "BSD 3-Clause License"),
                          ("MPL-2.0", "Mozilla Public License 2.0"), ("CC0-1.0", "CC0 1.0 Universal License"))),
    ("MIT", "under the terms of the MIT license"),
    # What follows "licensed", "distributed", "released", "available" and the like.
    *((name, f"under the {title}") for name, titles in (
        ("MIT", ("MIT License",)), ("ISC", ("ISC License",)),
        ("Apache-2.0", ("Apache 2.0 license", "Apache License 2.0", "Apache License, Version 2.0")),
        ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License")),
        ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License")),
        ("MPL-2.0", ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0")),
        *((f"{short}-{version}", (f"{short}v{version.removesuffix('.0')}", f"{short} v{version.removesuffix('.0')}",
                                  f"GNU {short} version {version.removesuffix('.0')}",
                                  f"GNU {kind} Public License, version {version.removesuffix('.0')}"))
          for short, kind, version in (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
                                       ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"))))
      for title in titles),
    *((name, f"SPDX-License-Identifier: {name}")
      for name in ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
                   "AGPL-3.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")),
)


def normalise(text: Column) -> Column:
    """Lower case; everything but letters, digits and line breaks becomes one space."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\n]+", " "))


def _pairs(first: str, last: str) -> str:
    return f"transform(sequence({first}, {last}), i -> concat(get(words, i), ' ', get(words, i + 1)))"


def _telling(words: str) -> str:
    """The numbers and negations among words. Zeros do not count, so that 2 and 2.0 are one version."""
    return f"""filter(transform({words}, w -> if(w IN ('not', 'never', 't'), 'not', regexp_extract(w, '^[a-z]*([0-9]+)$', 1))),
        x -> x NOT IN ('', '0'))"""


# A stretch with the negations up to three words before it.
_TOLD = f"""concat(filter({_telling("slice(words, greatest(c.at - 2, 1), least(c.at, 3))")}, x -> x = 'not'),
    {_telling("slice(words, c.at + 1, c.until - c.at + 2)")})"""


# Shared pairs, each as often as both sides have it.
_SHARED = """aggregate(array_intersect(c.pairs, c.known), 0, (n, p) ->
    n + least(size(filter(c.pairs, x -> x = p)), size(filter(c.known, x -> x = p))))"""

# The whole text, if its size is near the template's, and the windows of the
# template's size that start at one of its pairs and hold enough of them.
_STRETCHES = """concat(
    if(last + 1 BETWEEN size(t.pairs) * {ratio} AND size(t.pairs) / {ratio}, array(struct(0 AS at, last AS until)), array()),
    if(inside AND last + 1 > size(t.pairs), transform(
        array_distinct(transform(filter(t.places, (p, j) -> get(t.places, j + t.needed - 1) < p + size(t.pairs)),
                                 p -> least(p, last + 1 - size(t.pairs)))),
        p -> struct(p AS at, p + size(t.pairs) - 1 AS until)), array()))"""

# Closest stretches first; a word counts for one notice only.
_APART = """aggregate(sort_array(scored, false), slice(scored, 1, 0), (kept, c) ->
    if(exists(kept, k -> k.at <= c.until + 1 AND c.at <= k.until + 1), kept, array_append(kept, c)))"""


def find_licenses(documents: DataFrame, templates=NOTICES, least_dice: float = 0.8) -> DataFrame:
    """The licences named in every document: ``doc_id``, ``license``, ``dice`` and ``notice`` (normalised).

    Each line and each paragraph is compared as a whole, and so is every stretch
    of a template's size inside a paragraph, so that other words may stand around
    a notice. Stretches that reach ``least_dice`` count if they have the template's numbers, which tell
    the version, and no other negation; of those that overlap
    in a text only the closest does, then the longest, then the identifier that sorts last. A
    licence gives one row per document, with its closest notice. Texts without
    words have none; documents without an id count as one.
    """
    session = documents.sparkSession
    given = session.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)], "n int, text string")
    split = (given.select("n", F.split(F.trim(normalise(F.col("text"))), " ").alias("words"))
             .selectExpr("n", f"{_pairs('0', 'size(words) - 2')} AS pairs", f"{_telling('words')} AS told").collect())
    known, told = ({r["n"]: r[c] for r in split} for c in ("pairs", "told"))
    ratio = least_dice / (2 - least_dice)
    table = F.array(*[F.struct(
        F.lit(name).alias("name"), F.lit(" ".join(told[i])).alias("told"), F.split(F.lit("\n".join(known[i])), "\n").alias("pairs"),
        F.lit(math.ceil(least_dice * len(known[i]) - 1e-9)).alias("needed"),
        F.lit(len(set(known[i])) - (1 - ratio) * len(known[i]) - 1e-9).alias("least_distinct"))
        for i, (name, _) in enumerate(templates)])
    least = min(map(len, known.values())) * ratio
    most = max(map(len, known.values())) / ratio
    all_pairs = sorted({p for pairs in known.values() for p in pairs})
    first_words = sorted({p.split(" ")[0] for p in all_pairs})

    def any_of(texts: list[str]) -> str:
        return "('" + "', '".join(texts) + "')"  # normalised texts hold no quotes

    places = F.expr(f"""filter(sequence(0, size(words) - 2), i -> get(words, i) IN {any_of(first_words)}
        AND concat(get(words, i), ' ', get(words, i + 1)) IN {any_of(all_pairs)})""")
    paragraphs = documents.select("doc_id", F.explode(F.split(normalise(F.col("text")), r"\n\s*\n")).alias("paragraph"))
    whole = F.array(F.struct(F.col("paragraph").alias("part"), F.lit(True).alias("inside")))
    lines = F.transform(F.split("paragraph", "\n"), lambda line: F.struct(line.alias("part"), F.lit(False).alias("inside")))
    parts = paragraphs.select("doc_id", F.inline(F.when(
        F.contains(F.col("paragraph"), F.lit("\n")), F.concat(whole, lines)).otherwise(whole)))
    texts = parts.select("doc_id", "inside", once(F.trim(F.translate("part", "\n", " ")).alias("text")))
    spaces = F.length("text") - F.length(F.replace("text", F.lit(" ")))
    sized = (texts.where((spaces >= least) & (F.col("inside") | (spaces <= most)))
             .select("doc_id", "inside", once(F.split("text", " +").alias("words"))).where("size(words) > 1"))
    placed = sized.select("doc_id", "inside", "words", once(places.alias("places"))).where(F.size("places") >= least)
    paired = placed.select("*", F.expr("size(words) - 2").alias("last"), table.alias("templates"), once(F.expr(
        "transform(places, i -> struct(i AS at, concat(get(words, i), ' ', get(words, i + 1)) AS pair))").alias("found")))
    near = paired.select("doc_id", "inside", "words", "last", once(F.expr("""transform(
        filter(templates, t -> size(array_intersect(t.pairs, found.pair)) >= t.least_distinct),
        t -> struct(t.name, t.told, t.pairs, t.needed, filter(found, f -> array_contains(t.pairs, f.pair)).at AS places))""")
        .alias("near"))).where("size(near) > 0")
    compared = near.select("doc_id", "words", once(F.expr(f"""flatten(transform(near, t -> transform(
        {_STRETCHES.format(ratio=ratio)},
        s -> struct(t.name AS name, t.told AS told, t.pairs AS known, s.at AS at, s.until AS until, {_pairs('s.at', 's.until')} AS pairs))))""")
        .alias("stretches")))
    scored = compared.select("doc_id", "words", once(F.expr(f"""filter(transform(
        filter(stretches, c -> array_join({_TOLD}, ' ') = c.told), c -> struct(
        2D * {_SHARED} / (size(c.pairs) + size(c.known)) AS dice, size(c.pairs) AS n, c.name AS name, c.at AS at, c.until AS until)),
        c -> c.dice >= {least_dice})""").alias("scored"))).where("size(scored) > 0")
    found = scored.select("doc_id", "words", F.explode(F.expr(_APART)).alias("best")).select(
        "doc_id", F.col("best.name").alias("license"), "best.dice",
        F.expr("array_join(slice(words, best.at + 1, best.until - best.at + 2), ' ')").alias("notice"))
    return (found.groupBy("doc_id", "license").agg(F.max(F.struct("dice", "notice")).alias("closest"))
            .select("doc_id", "license", "closest.*"))
