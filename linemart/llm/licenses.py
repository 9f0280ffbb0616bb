"""License notices and license texts in documents, found by Dice coefficient over word bigrams.

A document is normalised to lower-case words, with line ends as spaces. Runs of its words are compared
with the templates whose size allows a sufficient coefficient at all: two bigram sets of sizes m and n
reach at most ``2 * min(m, n) / (m + n)``. A run must therefore hold a certain share of a template's
bigrams, so only documents with one of the template's long words, and in them only runs that begin with a
bigram of the template, are compared. Everything happens within the row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by which a text states its license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License version 3.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License version 3.",
    "AGPL-3.0-only": "This work is licensed under the GNU Affero General Public License version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
#: What files of a licensed work usually begin with.
HEADERS = {
    "GPL-2.0-or-later": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0-or-later": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1-or-later": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
#: Whole license texts, one file for each identifier.
TEXTS = Path(__file__).parent / "license_texts"
LEAST_DICE = 0.8
#: Long templates are first compared at about so many places of their length, and where that finds
#: something alike, at every word around it.
PLACES = 25
_MATCHES = "array<struct<dice: double, shared: int, start: int, end: int, names: array<string>>>"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def _telling_words(bigrams: Iterable[str], least: float) -> set[str]:
    """Words of which every sufficiently similar run has one: without them, too few bigrams are left."""
    holders = defaultdict(set)
    for pair in bigrams:
        for word in pair.split():
            holders[word].add(pair)
    left, telling = set(bigrams), set()
    enough = len(left) * least / (2 - least)
    for word in sorted(holders, key=lambda w: (-len(w), w)):
        if len(left) < enough:
            break
        telling.add(word)
        left -= holders[word]
    return telling


def _apart(matches: Column, rank: Sequence[str]) -> Column:
    """Of matches in order of their start, the best by ``rank`` wherever they overlap; ties join their names."""
    none = F.array().cast(_MATCHES)

    def joined(kept: Column, match: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        before = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        own, other = (F.struct(*[m[field].alias(field) for field in rank]) for m in (match, last))
        both = F.struct(*[last[field].alias(field) for field in ("dice", "shared", "start", "end")],
                        F.array_union(last["names"], match["names"]).alias("names"))
        return (F.when((F.size(kept) == 0) | (last["end"] < match["start"]), F.concat(kept, F.array(match)))
                .when(own > other, F.concat(before, F.array(match)))
                .when(own == other, F.concat(before, F.array(both)))
                .otherwise(kept)).cast(_MATCHES)

    return F.aggregate(matches, none, joined)


def license_templates() -> list[tuple[str, str]]:
    """Names and texts of all notices, file headers and license texts."""
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def license_notices(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None,
                    least: float = LEAST_DICE) -> DataFrame:
    """Which licenses each document names or holds, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Templates are those of
    ``license_templates`` unless others are given, and have two words or more.
    Returns ``doc_id, licenses`` (sorted distinct names), ``notice_lines`` (places that match a template)
    and ``best_dice`` (the greatest coefficient, null without a match). Where matches overlap, the one
    that shares most bigrams with its template counts; of templates that tie, all are named. Null and
    empty texts name none.
    """
    given = sorted(license_templates() if templates is None else templates)
    rows = docs.sparkSession.range(1).select(F.array(*[
        _bigrams(F.split(_normalised(F.lit(text)), " ")) for _, text in given])).first()[0]
    share = least / (2 - least)
    telling = sorted(set().union(*(_telling_words(bigrams, least) for bigrams in rows)))

    def matches(name: str, bigrams: list[str]) -> Column:
        """The best run from each place where one begins that is similar enough to the template."""
        size, step = len(set(bigrams)), max(1, len(bigrams) // PLACES)
        template = F.split(F.lit("\n".join(dict.fromkeys(bigrams))), "\n")
        shortest, longest = math.ceil(size * share), math.floor(len(bigrams) / share)
        shared = lambda run: F.size(F.array_intersect(run, template))

        def compared(start: Column, length: Column) -> Column:
            run = F.slice("bigrams", start, length)
            return F.struct(
                (2.0 * shared(run) / (size + F.size(F.array_distinct(run)))).alias("dice"), shared(run).alias("shared"),
                start.alias("start"), (start + F.size(run)).alias("end"), F.array(F.lit(name)).alias("names"))

        def best(start: Column) -> Column:
            return F.array_max(F.transform(
                F.sequence(F.lit(shortest), F.lit(longest), F.lit(step)), lambda length: compared(start, length)))

        def moved(match: Column, edge: str) -> Column:
            """The best run with another start, up to four steps away, or with any other end."""
            if edge == "start":
                places = F.sequence(F.greatest(match["start"] - 4 * step, F.lit(1)), match["start"] + 4 * step)
            else:
                places = F.sequence(match["start"] + shortest, match["start"] + longest)
            return F.array_max(F.transform(places, lambda at: (
                compared(at, F.greatest(match["end"] - at, F.lit(1))) if edge == "start"
                else compared(match["start"], F.greatest(at - match["start"], F.lit(1))))))

        # The best run begins and ends within a step of a compared one, which lacks so many bigrams at most.
        off = 2 * (step - 1)
        starts = F.filter(F.sequence(F.lit(1), F.size("bigrams"), F.lit(step)), lambda k: (
            F.lit(step > 1) | F.array_contains(template, F.get("bigrams", k - 1))) & (
            shared(F.slice("bigrams", k, F.lit(longest))) >= shortest - off))
        found = F.filter(F.transform(starts, best), lambda m: m["dice"] >= least - 2 * off / (size + shortest))
        if step > 1:
            for edge in ("start", "end", "start", "end"):
                found = F.transform(_apart(found, ["dice"]), lambda m: moved(m, edge))
            found = F.filter(F.array_sort(found, lambda a, b: a["start"] - b["start"]), lambda m: m["dice"] >= least)
        # A run that begins too early also reaches into the notice before, so each template's best go first.
        return F.when(shared(F.col("bigrams")) >= shortest, _apart(found, ["dice"])).otherwise(F.array().cast(_MATCHES))

    words = docs.select("doc_id", F.split(_normalised(F.coalesce(F.col("text").cast("string"), F.lit(""))), " ").alias("words"))
    candidates = words.select("doc_id", F.when(
        F.exists("words", lambda w: w.isin(telling)), _bigrams(F.col("words"))).alias("bigrams"))
    none = F.array().cast(_MATCHES)
    every = F.concat(*[matches(name, bigrams) for (name, _), bigrams in zip(given, rows)])
    found = candidates.select("doc_id", F.when(F.size("bigrams") > 0, every).otherwise(none).alias("found"))
    in_order = F.array_sort("found", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), a["end"] - b["end"]))
    return (
        found.select("doc_id", F.when(F.size("found") > 0, _apart(in_order, ["shared", "dice"])).otherwise(none).alias("hits"))
        .select("doc_id", F.array_sort(F.array_distinct(F.flatten("hits.names"))).alias("licenses"),
                F.size("hits").cast("long").alias("notice_lines"), F.array_max(F.col("hits.dice")).alias("best_dice"))
    )
