"""Finding licence statements and texts inside documents.

A document's lines, its paragraphs and the whole text are compared with licence
templates by the Dice coefficient of their distinct word pairs. Two texts can
only reach the threshold if their sizes are close, so sections of other sizes
are dropped before any pair is made. Statements inside longer text are found as runs
of as many words as the template has. All of it runs on Spark's functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import words_of
from blotter.llm.joins import join_counted, written

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
          "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
          "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
        "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program "
        "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
_GNU_LICENCES = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                 ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
                 ("AGPL-3.0", "Affero General Public License", "3")]

# Licence and the wording to look for: common one-line statements, then notices and short licences in full.
# Longer licences are files in licence_texts, named by their licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. " + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *((licence, _GNU.format(name, version)) for licence, name, version in _GNU_LICENCES),
    *((licence, f"This work is licensed under the GNU {name}, version {version}.") for licence, name, version in _GNU_LICENCES[2:]),
    *((file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
]


# Share of a wording's word pairs that must line up in a text for a run to start there.
LINED_UP = 0.05


def templates(spark: SparkSession) -> DataFrame:
    """The built-in licence wordings as a table (licence, text)."""
    return spark.createDataFrame(TEMPLATES, "licence string, text string")


def _pairs(words: Column, least: float, smallest: float, largest: float) -> Column:
    """The hashes of a text's distinct neighbouring word pairs, each with their number; null outside the bounds.

    `transform(array(...))` binds a value to a name, so it is worked out once wherever Spark moves the expression.
    """
    made = F.transform(F.array(words), lambda w: F.when(F.size(w) > F.greatest(F.lit(least), F.lit(1.0)), F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))))
    return F.transform(made, lambda p: F.when(F.size(p).between(smallest, largest), F.transform(
        p, lambda pair: F.struct(pair.alias("pair"), F.size(p).alias("size")))))[0]


def _neighbours(words: Column) -> Column:
    """The hash of each word and the next, in order."""
    return F.transform(F.array(words), lambda w: F.when(F.size(w) > 1, F.transform(
        F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))))[0]


def _runs(docs: DataFrame, wordings: DataFrame, threshold: float) -> DataFrame:
    """(key, licence, dice) of runs of words, each as long as the wording that it is compared with.

    A run starts where at least LINED_UP of the wording's pairs, and two if it has two, have
    the same distance to their place in the wording. Of overlapping runs the closest counts.
    """
    known = wordings.where("licence is not null").select(
        "licence", F.xxhash64("text").alias("wording"), _neighbours(words_of(F.col("text"))).alias("pairs")).distinct()
    known = known.where("pairs is not null").withColumn("size", F.size(F.array_distinct("pairs")))
    places = known.select("licence", "wording", "size", F.posexplode("pairs").alias("at", "pair")).groupBy(
        "licence", "wording", "size", "pair").agg(F.min("at").alias("at"))
    docs = docs.select("key", "text", F.xxhash64("key", "text").alias("doc"))
    # posexplode_outer, as Spark would otherwise make all pairs once more to see whether there are any.
    hits = join_counted(docs.select("doc", F.posexplode_outer(_neighbours(words_of(F.col("text")))).alias("place", "pair")),
                        places, "pair")
    lines = hits.groupBy("doc", "licence", "wording", "size", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start")).agg(
        F.count(F.lit(1)).alias("n"))
    starts = lines.where(F.col("n") >= F.greatest(F.col("size") * LINED_UP, F.least(F.col("size"), F.lit(2)))).select("doc", "licence", "wording", "start")
    starts = starts.groupBy("doc").agg(
        F.collect_list(F.struct("licence", "wording", "start")).alias("starts"))
    runs = join_counted(docs, starts, "doc").select("key", "doc", _neighbours(words_of(F.col("text"))).alias("here"), "starts")
    runs = runs.select("key", "doc", "here", F.inline("starts")).join(F.broadcast(known), ["licence", "wording"])
    runs = runs.withColumn("run", F.array_distinct(F.slice("here", F.col("start") + 1, F.size("pairs"))))
    dice = 2 * F.size(F.array_intersect("run", "pairs")) / (F.size("run") + F.col("size"))
    runs = runs.select("key", "doc", F.struct((-dice).alias("order"), "licence").alias("m"), "start",
                       (F.col("start") + F.size("pairs")).alias("stop")).where(F.col("m.order") <= -threshold)
    found = runs.groupBy("key", "doc").agg(F.collect_set(F.struct("m", "start", "stop")).alias("runs"))
    closest = F.filter("runs", lambda a: ~F.exists("runs", lambda b: (b["m"] < a["m"]) & (b["m"]["licence"] != a["m"]["licence"]) & (
        b["start"] < a["stop"]) & (a["start"] < b["stop"])))
    return found.select("key", F.explode(closest).alias("run")).select("key", "run.m.licence", (-F.col("run.m.order")).alias("dice"))


def find_licences(docs: DataFrame, wordings: DataFrame, threshold: float = 0.8, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """(`key`, licence, dice): each licence found in a document, with its closest match.

    `wordings` has columns licence and text. A section or run of words counts for
    the wording that it is closest to (of equals, the first licence by name). Null, empty and
    one-word texts match nothing; repeated rows give their licences once.
    """
    known = wordings.where("licence is not null").select(
        "licence", F.xxhash64("text").alias("wording"), _pairs(words_of(F.col("text")), 1, 1, 1 << 30).alias("pairs"))
    known, _ = written(known.distinct().select("licence", "wording", F.inline("pairs")))
    least, most = known.agg(F.coalesce(F.min("size"), F.lit(1)), F.coalesce(F.max("size"), F.lit(1))).first()
    # Dice reaches t only if the smaller set has at least t / (2 - t) of the larger one's pairs.
    near = threshold / (2 - threshold)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.explode_outer(F.array_distinct(F.concat(
        F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))).alias("section"))
    # explode_outer, as Spark would otherwise make all pairs once more to see whether there are any.
    rows = rows.select("key", "copy", F.xxhash64("section").alias("section"), F.explode_outer(
        _pairs(words_of(F.col("section")), least * near, least * near, most / near)).alias("p"))
    rows = rows.where("p is not null").select("key", "copy", "section", "p.pair", F.col("p.size").alias("pairs_here"))
    met = join_counted(rows, known, "pair")
    met = met.where((F.col("pairs_here") >= F.col("size") * near) & (F.col("size") >= F.col("pairs_here") * near))
    dice = 2 * F.count_distinct("pair") / (F.first("pairs_here") + F.first("size"))
    match = met.groupBy("key", "copy", "section", "licence", "wording").agg(dice.alias("dice")).where(
        F.col("dice") >= threshold)
    best = match.groupBy("key", "copy", "section").agg(F.min(F.struct((-F.col("dice")).alias("order"), "licence")).alias("m"))
    found = best.select("key", "m.licence", (-F.col("m.order")).alias("dice")).union(
        _runs(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), wordings, threshold))
    return found.groupBy("key", "licence").agg(F.max("dice").alias("dice")).select(
        F.col("key").alias(key), "licence", "dice")
