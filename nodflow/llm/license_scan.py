"""Find licence notices in text, wherever they stand.

Text is normalised to lower-case words and compared with licence templates by
the Dice coefficient of their sets of word pairs.  Line breaks and comment marks
play no part.  Only templates most of whose pairs occur somewhere in the text are
looked at further: every passage that begins with one of the template's pairs is
a window, as long as fits the template best.  The work is one projection: no
shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodflow.llm.text import quoted
from nodflow.sources.tables import read_table

MIN_DICE = 0.8

#: Licence (SPDX name) and wording: short notices, and the opening paragraphs of licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("MIT-0", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.'),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:'),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]

#: The BSD licences share their opening ("BSD" above) and differ in the number of conditions.
_conditions = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
TEMPLATES += [
    ("BSD-2-Clause", _conditions),
    ("BSD-3-Clause", _conditions + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
]

#: The GNU licences differ in a word or a number; "GPL" and the like stand for a notice without a version.
for _name, _title, _versions in (
    ("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",)),
):
    TEMPLATES.append((_name, f"This work is licensed under the GNU {_title} Public License."))
    for _version in _versions:
        _spdx = f"{_name}-{_version}" if "." in _version else f"{_name}-{_version}.0"
        TEMPLATES += [
            (_spdx, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
            (_spdx, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
        ]

for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
    for _code, _terms in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        TEMPLATES += [
            (f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."),
            (f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons {_terms} {_version} {_scope} License."),
        ]

#: Tags of one line, as in source files.  Names without a version aren't SPDX names.
TEMPLATES += [
    (name, f"SPDX-License-Identifier: {name}{ending}")
    for name in sorted({name for name, _ in TEMPLATES} - {"BSD", "GPL", "LGPL", "AGPL"})
    for ending in (("", "-only", "-or-later") if "GPL" in name else ("",))
]


def words(text: Column) -> Column:
    """Lower-case words.  A tag names its licence twice, so that the name outweighs the words that all tags share."""
    named = F.regexp_replace(F.lower(text), r"spdx-license-identifier:\s*\(?([a-z0-9.+-]+)", "spdx license identifier $1 license $1")
    return F.split(F.trim(F.regexp_replace(named, r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(of: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(of, F.lit(1), F.size(of) - 1), F.slice(of, F.lit(2), F.size(of) - 1), lambda a, b: F.xxhash64(a, b))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def passages(pairs: Column, template: Column, ratio: float) -> Column:
    """For each place where a pair of the template stands, the passage from there that fits it best, with its Dice coefficient."""
    places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)), lambda i: i.isNotNull())
    least = F.ceil(template["n"] * ratio).cast("int")
    longest = F.ceil(template["length"] / ratio).cast("int")

    def best_end(at: Column, first: Column, k: Column) -> Column:
        """The end with the highest coefficient if no pair were repeated."""
        near = F.filter(F.slice(at, k + 1, longest), lambda e: e < first + longest)
        return F.array_max(F.transform(near, lambda e, m: F.struct((2.0 * (m + 1) / (e - first + 1 + template["length"])).alias("fit"), e.alias("end"))))["end"]

    def measured(first: Column, end: Column) -> Column:
        return bound(F.array_distinct(F.slice(pairs, first + 1, end - first + 1)), lambda held: bound(
            F.size(F.array_intersect(held, template["pairs"])), lambda common: F.struct(
                (F.size(held) - 2 * common).alias("unlike"), (-2.0 * common / (F.size(held) + template["n"])).alias("less"),
                template["name"].alias("license"), first.alias("first"), end.alias("end"))))

    def from_each(at: Column) -> Column:
        # Too few of the template's pairs follow closely enough on the other places.
        able = F.transform(at, lambda first, k: F.when(F.get(at, k + least - 1) < first + longest, F.struct(first.alias("first"), k.alias("k"))))
        return F.transform(F.filter(able, lambda s: s.isNotNull()), lambda s: bound(best_end(at, s["first"], s["k"]), lambda end: measured(s["first"], end)))

    return bound(places, from_each)


def best_of_each_passage(matches: Column) -> Column:
    """Matches without those that overlap a better one.

    The better one explains more of the text: its passage has more pairs of the
    template, less the others.  Then the higher coefficient counts.
    """
    def step(taken: Column, m: Column) -> Column:
        return F.when(F.exists(taken, lambda t: (t["first"] <= m["end"]) & (m["first"] <= t["end"])), taken).otherwise(F.concat(taken, F.array(m)))

    return F.aggregate(F.array_sort(matches), F.filter(matches, lambda m: F.lit(False)), step)


def scan_licenses(docs: DataFrame, text: str = "text", min_dice: float = MIN_DICE, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add ``licenses`` (licence and its highest ``dice``, best first), ``license`` and ``dice`` of the best.

    A passage counts for the licence that fits it best, and for no other.
    A row without a notice, with NULL or with an empty text, has an empty list and
    NULLs.  Ties go to the licence first by name.  Input columns named like a
    result are replaced.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(templates, "name string, wording string").select(
        "name", word_pairs(words(F.col("wording"))).alias("pairs"), word_pairs(words(F.lit("spdx license")))[0].alias("tag"))
    rows = table.collect()  # as many as templates
    known = sorted((r.name, sorted(set(r.pairs)), len(r.pairs)) for r in rows)
    tag = rows[0].tag
    tags, notices = ([t for t in known if (tag in t[1]) == is_tag] for is_tag in (True, False))
    ratio = min_dice / (2 - min_dice)  # a set this much smaller than the other can't reach min_dice

    def likely(pairs: Column, among: list[tuple[str, list[int], int]], worth: Callable[[Column], Column]) -> Column:
        """Templates most of whose pairs occur in the text; none where the text's share of all their pairs isn't ``worth`` a look."""
        if not among:
            return F.array()
        every = F.lit(sorted({h for _, p, _ in among for h in p}))
        literal = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(p).alias("pairs"), F.lit(len(p)).alias("n"), F.lit(k).alias("length")) for n, p, k in among))
        return bound(F.array_intersect(pairs, every), lambda held: F.coalesce(
            F.filter(F.when(worth(held), literal), lambda t: F.size(F.array_intersect(held, t["pairs"])) >= t["n"] * ratio), F.array()))

    def matches(pairs: Column) -> Column:
        fewest = min((len(p) for _, p, _ in notices), default=0) * ratio
        able = F.concat(likely(pairs, notices, lambda held: F.size(held) >= fewest), likely(pairs, tags, lambda held: F.array_contains(held, tag)))
        close = F.filter(F.flatten(F.transform(able, lambda t: passages(pairs, t, ratio))), lambda m: m["less"] <= -min_dice)
        return bound(close, best_of_each_passage)

    found = F.coalesce(bound(word_pairs(words(F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")))), matches), F.array())
    names = F.array_distinct(F.transform(F.col("_found"), lambda m: m["license"]))
    best = F.transform(names, lambda n: F.struct(
        F.array_min(F.transform(F.filter(F.col("_found"), lambda m: m["license"] == n), lambda m: m["less"])).alias("less"), n.alias("license")))
    listed = F.transform(F.array_sort(best), lambda m: F.struct(m["license"].alias("license"), (-m["less"]).alias("dice")))
    kept = [c for c in docs.columns if c.lower() not in ("licenses", "license", "dice")]
    out = docs.select(*map(quoted, kept), found.alias("_found")).select(*map(quoted, kept), listed.alias("licenses"))
    return out.withColumns({"license": F.get("licenses", F.lit(0))["license"], "dice": F.get("licenses", F.lit(0))["dice"]})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every row of ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
