"""License scan: which documents carry a known license notice, and how closely.

A notice may stand anywhere in a text. Every run of words is compared to the
templates by the Dice coefficient of their sets of word pairs,
2|A n B| / (|A| + |B|). A coefficient of t or more needs a share of at least
t / (2 - t) of a template's pairs, so a text that lacks a few more than the
other pairs can't match, whichever these are: most texts are passed over by
looking for the longest pairs, which are seldom seen elsewhere.

Licenses whose notices differ in a word or two are told apart by their names,
version numbers and conditions, which must be the same as the template's.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices by SPDX identifier, as their licenses suggest or as commonly written.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
]
for _license, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    TEMPLATES += [(_license, notice) for notice in (
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
    ) if (_license, notice) not in TEMPLATES]
for _short, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _area in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
        TEMPLATES += [(f"CC-{_short}-{_version}", notice) for notice in (
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_area} License.",
        ) if (f"CC-{_short}-{_version}", notice) not in TEMPLATES]

# Words that tell licenses apart, besides numbers. A version's ".0" may be left out, and "NonCommercial" is also written as two words.
MARK = "[1-9][0-9]*|apache|mit|bsd|isc|gnu|lesser|library|affero|mozilla|eclipse|commons|cc|cc0|nc|nd|sa|commercial|deriv[a-z]*|alike"
JOINED = "^(non|no|share)(?=commercial|deriv|alike)"


NOTICE = "array<struct<license: string, pairs: array<string>, telling: array<string>, marks: array<string>, least: int, most: int>>"


def word_pairs(words: Column) -> Column:
    """Each word with the next; null for the last one."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))


def _prepared(license: str, notice: str, min_dice: float) -> dict:
    """A template's pairs, those of which a match has at least one, and how many pairs a match shares and has."""
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])}, key=lambda pair: (-len(pair), pair))
    least = math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
    most = math.floor(len(pairs) * (2 - min_dice) / min_dice + 1e-9)
    marks = sorted({mark for word in words if re.fullmatch(MARK, mark := re.sub(JOINED, "", word))})
    return {"license": license, "pairs": pairs, "telling": pairs[:len(pairs) - least + 1], "marks": marks, "least": least, "most": most}


def _marks(words: Column) -> Column:
    """The words that tell licenses apart, in order."""
    plain = F.transform(words, lambda word: F.regexp_replace(word, JOINED, ""))
    return F.array_sort(F.array_distinct(F.filter(plain, lambda word: word.rlike(f"^({MARK})$"))))


def _closest_runs(notice: Column, min_dice: float) -> Column:
    """For each place where a match of `notice` may begin in `pairs`: the closest one."""

    def compared(first: Column, last: Column) -> Column:
        run = F.slice("pairs", first + 1, last - first + 1)
        shared = F.size(F.array_intersect(run, notice["pairs"]))
        return F.struct(
            (2 * shared / (F.size(F.array_distinct(run)) + F.size(notice["pairs"]))).alias("dice"),
            (last - first + 1).alias("n"), first.alias("first"), notice["license"].alias("license"),
        )

    # The closest run begins and ends with pairs of the template: others at its ends would only add to its size.
    def from_place(first: Column, i: Column) -> Column:
        ends = F.filter(F.slice(notice["places"], i + notice["least"], notice["most"]), lambda last: last - first < notice["most"])
        close = F.filter(F.transform(ends, lambda last: compared(first, last)), lambda run: run["dice"] >= min_dice)
        return F.array_max(F.filter(close, lambda run: _marks(F.slice("words", first + 1, run["n"] + 1)) == notice["marks"]))

    return F.array_compact(F.transform(notice["places"], from_place))


def _without_overlaps(runs: Column) -> Column:
    """Of runs that share words only the closest."""

    def add(chosen: Column, run: Column) -> Column:
        met = F.exists(chosen, lambda c: (run["first"] <= c["first"] + c["n"]) & (c["first"] <= run["first"] + run["n"]))
        return F.when(met, chosen).otherwise(F.concat(chosen, F.array(run)))

    return F.aggregate(F.sort_array(runs, asc=False), F.slice(runs, 1, 0), add)


def find_licenses(docs: DataFrame, text: str = "text", min_dice: float = 0.8,
                  templates: list[tuple[str, str]] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per notice: the columns `keep`, `segment` (its words), `license`, `dice`.

    Line breaks and punctuation don't matter. Where several templates match the
    same words, the closest counts. Null and empty texts match nothing. A
    document without a notice has no row.
    """
    known = [_prepared(*template, min_dice) for template in templates or TEMPLATES]
    notices = F.from_json(F.lit(json.dumps(known)), NOTICE)
    telling = F.lit(sorted({pair for notice in known for pair in notice["telling"]}))
    worded = docs.select(
        F.struct(*(keep or [])).alias("doc") if keep else F.lit(None).alias("doc"),
        F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "").alias("words"),
    )
    likely = worded.select("*", word_pairs(F.col("words")).alias("pairs")).where(F.arrays_overlap("pairs", telling))
    placed = likely.select("*", F.transform(
        F.filter(notices, lambda notice: F.arrays_overlap("pairs", notice["telling"])),
        lambda notice: notice.withField("places", F.array_compact(
            F.transform("pairs", lambda pair, i: F.when(F.array_contains(notice["pairs"], pair), i)))),
    ).alias("notices"))
    runs = placed.select("*", F.flatten(F.transform("notices", lambda notice: _closest_runs(notice, min_dice))).alias("runs"))
    found = runs.select("doc", "words", F.explode(_without_overlaps(F.col("runs"))).alias("run"))
    return found.select(
        *[F.col("doc")[c].alias(c) for c in keep or []],
        F.array_join(F.slice("words", F.col("run.first") + 1, F.col("run.n") + 1), " ").alias("segment"), "run.license", "run.dice",
    )


def licenses_by_document(docs: DataFrame) -> DataFrame:
    """One row per document and license found: `doc_id`, `license`, its notices and the closest match."""
    return find_licenses(docs, keep=["doc_id"]).groupBy("doc_id", "license").agg(
        F.count_distinct("segment").alias("n_notices"), F.max("dice").alias("dice")
    )
