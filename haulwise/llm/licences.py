"""Find licence notices and licence texts in documents.

Lines, blocks of lines between empty ones, and runs of neighbouring blocks are
compared with templates by the Dice coefficient of their sets of word pairs, as
licence texts have empty lines between their clauses. Most text is never compared:
the coefficient bounds how many word pairs a passage may have, and how many
pairs of the template must occur in it, so that certain words of the template
can't all be missing. All work is done by DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED.")
_BSD_LIABILITY = (
    " IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
    "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

# Parts of licence texts that also stand alone; they count as the licence.
EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_NAMES + _BSD_END,
}
# Public licence texts and the notices that refer to them.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": EXCERPTS["MIT"] + (
        " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."),
    "ISC": EXCERPTS["ISC"] + (
        " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "BSD-2-Clause": EXCERPTS["BSD-2-Clause"] + _BSD_LIABILITY,
    "BSD-3-Clause": EXCERPTS["BSD-3-Clause"] + _BSD_LIABILITY,
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
}

# Word pairs that name a licence and its version; a passage without them is another licence, however alike.
NAMED_BY = {
    "Apache-2.0": ["apache license", "2 0"],
    "GPL-2.0": ["gnu general", "version 2"],
    "GPL-3.0": ["gnu general", "version 3"],
    "LGPL-2.1": ["gnu lesser", "2 1"],
    "LGPL-3.0": ["gnu lesser", "version 3"],
    "AGPL-3.0": ["gnu affero", "version 3"],
    "MPL-2.0": ["mozilla public", "2 0"],
    "CC-BY-4.0": ["by 4"],
    "CC-BY-SA-4.0": ["sa 4"],
    "CC-BY-NC-4.0": ["nc 4"],
}

EMPTY_LINES = r"\n\s*\n"
MARK = "¶"


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a normalised text."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)})


def needed_words(pairs: list[str], threshold: float) -> list[str]:
    """Words of a template of which every passage that reaches the threshold has at least one.

    Such a passage holds at least threshold / (2 - threshold) of the template's
    pairs. Long words are taken until the pairs without any of them are fewer.
    """
    least = math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
    chosen: list[str] = []
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not set(p.split()) & set(chosen) for p in pairs) < least:
            break
        chosen.append(word)
    return chosen


def _pair_set(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _best(pairs: Column, templates: list[tuple[str, list[str]]], threshold: float) -> Column:
    """The most similar template as (dice, licence), or null."""
    found = []
    for name, own in templates:
        size = F.size(pairs)
        near = size.between(math.ceil(len(own) * threshold / (2 - threshold) - 1e-9),
                            math.floor(len(own) * (2 - threshold) / threshold + 1e-9))
        dice = F.size(F.array_intersect(pairs, F.split(F.lit(",".join(own)), ","))) * F.lit(2.0) / (size + len(own))
        for pair in NAMED_BY.get(name.removesuffix(" notice"), []):
            near &= F.array_contains(pairs, pair)
        found.append(F.when(near, F.struct(dice.alias("dice"), F.lit(name).alias("licence"))))
    best = F.array_max(F.filter(F.array(*found), lambda x: x.isNotNull()))
    return F.when(best.dice >= threshold, best)


def _runs(cuts: Column, hits: Column, most: int) -> Column:
    """Blocks, and runs of them with at most `most` words, that hold a word of `hits`, as (first, last).

    Block k has the words from cuts[k] up to cuts[k + 1]; `hits` are places of
    words. Runs neither start nor end with a block without words.
    """
    def size(k: Column) -> Column:
        return F.get(cuts, k + 1) - F.get(cuts, k)

    def ends(first: Column) -> Column:
        hit = F.array_min(F.filter(hits, lambda h: h >= F.get(cuts, first)))
        last = F.least(first + most, F.size(cuts) - 2)
        return _bound(hit, lambda hit: F.transform(
            F.filter(F.sequence(first, last), lambda k: (size(k) > 0) & (F.get(cuts, k + 1) > hit) & (
                (k == first) | (F.get(cuts, k + 1) - F.get(cuts, first) <= most))),
            lambda k: F.struct(first.alias("first"), k.alias("last"))))

    starts = F.filter(F.sequence(F.lit(0), F.size(cuts) - 2), lambda k: size(k) > 0)
    return F.flatten(F.transform(starts, ends))


def _apart(found: Column) -> Column:
    """The most similar of passages (rank, blocks, first, last, ...) that share a block, from the best one down."""
    return F.aggregate(F.sort_array(found), F.slice(found, 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["first"] <= x["last"]) & (x["first"] <= k["last"])), kept).otherwise(
            F.concat(kept, F.array(x))))


def licence_matches(docs: DataFrame, threshold: float = 0.8, templates: dict[str, str] = TEMPLATES,
                    excerpts: dict[str, str] = EXCERPTS) -> DataFrame:
    """One row per passage that matches a licence: doc_id, licence, dice, unit (line or block), place.

    `docs` has doc_id and text. Every line is compared, every block of two or
    more lines between empty lines, and every run of neighbouring blocks whose
    words are no more than the longest template allows. Of blocks and runs that
    overlap, the most similar one is given. `place` counts lines or blocks from
    0; a run has the place of its first block. Of several templates the most
    similar one is given, but none whose name and version (NAMED_BY) the passage
    lacks; `excerpts` are further texts for licences in
    `templates`. Case, punctuation and white space don't matter. Null and empty
    texts match nothing; repeated rows each give their own matches.
    """
    texts = [*templates.items(), *((name, text) for name, text in excerpts.items() if name in templates)]
    pairs = [(name, word_pairs(text)) for name, text in texts]
    words = sorted({w for _, own in pairs for w in needed_words(own, threshold)})
    needed = r"(?i)(?<![a-z0-9])(?:" + "|".join(words) + r")(?![a-z0-9])"
    most = math.ceil(max(len(re.findall("[a-z0-9]+", text.lower())) for _, text in texts) * (2 - threshold) / threshold)
    docs = docs.select("doc_id", "text").filter(F.col("text").rlike(needed))

    def best(words: Column) -> Column:
        return _bound(_pair_set(words), lambda p: _best(p, pairs, threshold))

    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "passage"))
    clean = F.trim(F.regexp_replace(F.lower("passage"), "[^a-z0-9]+", " "))
    lines = lines.filter(F.col("passage").rlike(needed)).select("doc_id", "place", F.split(clean, " ").alias("words"))
    lines = lines.filter(F.size("words") > 1).withColumn("best", best(F.col("words"))).filter("best is not null")

    # one array of all words, in which a mark stands for the empty lines between two blocks
    text = F.translate("text", MARK, "-")
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), EMPTY_LINES, f" {MARK} "), f"[^a-z0-9{MARK}]+", " ")
    blocks = docs.select("doc_id", F.split(F.trim(marked), " ").alias("marked"), F.transform(
        F.split(text, EMPTY_LINES), lambda x: F.contains(F.trim(x), F.lit("\n"))).alias("has_lines"))
    marks = F.filter(F.transform("marked", lambda w, k: F.when(w == MARK, k)), lambda k: k.isNotNull())
    blocks = blocks.select("doc_id", "has_lines", F.filter("marked", lambda w: w != MARK).alias("words"), F.concat(
        F.array(F.lit(0)), F.transform(marks, lambda at, k: at - k),
        F.array(F.size("marked") - F.size(marks))).alias("cuts"))
    hits = F.filter(F.transform("words", lambda w, k: F.when(w.isin(words), k)), lambda k: k.isNotNull())

    def compared(run: Column) -> Column:
        start = F.get("cuts", run["first"])
        own = F.slice("words", start + 1, F.get("cuts", run["last"] + 1) - start)
        return _bound(best(own), lambda b: F.when(b.isNotNull(), F.struct(
            (-b["dice"]).alias("rank"), (run["last"] - run["first"]).alias("more"), run["first"].alias("first"),
            run["last"].alias("last"), b.alias("best"))))

    found = _bound(hits, lambda hits: F.filter(F.transform(_runs(F.col("cuts"), hits, most), compared),
                                               lambda x: x.isNotNull()))
    # a block of one line takes part, so that no run around it is given, but is itself given as a line
    found = F.filter(_bound(found, _apart), lambda x: (x["more"] > 0) | F.get("has_lines", x["first"]))
    blocks = blocks.select("doc_id", F.explode(found).alias("run")).select(
        "doc_id", F.col("run.first").alias("place"), F.col("run.best").alias("best"))
    found = lines.select("doc_id", F.lit("line").alias("unit"), "place", "best").unionByName(
        blocks.withColumn("unit", F.lit("block")))
    return found.select("doc_id", "best.licence", "best.dice", "unit", F.col("place").cast("long").alias("place"))
