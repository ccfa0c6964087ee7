"""Licences of files: licence wording in their text, or the licence file of the nearest folder above.

Full licence texts, the notices that licences prescribe for file headers and
usual one-line statements are looked up in every text by the word pairs they
share with it.  The whole passage found, across line breaks and comment marks,
is compared with the known wording by the cosine of their TF-IDF vectors.
Files without one inherit from the closest folder, walking up, that holds a
licence file.
"""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialize, read_table

# Usual statements and file headers of public licences, by SPDX identifier.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Licensed under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
GNU_LICENCES = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
                ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
                ("LGPL-3.0", "GNU Lesser General Public License", "3"),
                ("AGPL-3.0", "GNU Affero General Public License", "3")]
GNU_STATEMENTS = [
    "This work is licensed under the {name}, version {version}",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} version "
    "{version} as published by the Free Software Foundation.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_STATEMENTS = [
    "Licensed under CC {short} 4.0",
    "This work is licensed under a Creative Commons {name} 4.0 International License",
]
# Names that short notes use instead of a licence's title.
SHORT_NAMES = {"Apache-2.0": ["Apache 2.0"], "MIT": ["MIT"], "BSD-2-Clause": ["BSD 2-Clause"], "BSD-3-Clause": ["BSD 3-Clause"],
               "ISC": ["ISC"], "MPL-2.0": ["MPL 2.0"], "CC0-1.0": ["CC0 1.0"], "Unlicense": ["Unlicense"],
               "GPL-2.0": ["GPLv2", "GPL 2.0"], "GPL-3.0": ["GPLv3", "GPL 3.0"], "LGPL-2.1": ["LGPLv2.1", "LGPL 2.1"],
               "LGPL-3.0": ["LGPLv3", "LGPL 3.0"], "AGPL-3.0": ["AGPLv3", "AGPL 3.0"],
               **{f"CC-{short}-4.0": [f"CC {short} 4.0"] for short in CREATIVE_COMMONS}}
SHORT_STATEMENTS = ["License: {name}", "Licensed under {name}", "Available under {name}"]
IDENTIFIER_LINE = "SPDX-License-Identifier: {licence}"
# Full texts, each named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
# Licences without a text here are compared with their nearest relative's text under their own name:
# ``licence, relative, the relative's name, name``.
RELATIVES = [("AGPL-3.0", "GPL-3.0", "gnu general public", "gnu affero general public"),
             *((f"CC-{short}-4.0", "CC-BY-SA-4.0", "attribution-sharealike", name.lower())
               for short, name in CREATIVE_COMMONS.items() if short != "BY-SA")]
WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)^(?:un)?(?:licen[sc]e|copying)(?:[.-].*)?$"
LEAST_SIMILARITY = 0.7
# A note of a few words names its licence in one or two of them, so hardly any may differ.
FEW_WORDS = 8
LEAST_SIMILARITY_OF_NOTES = 0.85
# Share of a wording's own word pairs that a passage must have, in about their order, to be compared with it.
LEAST_PAIRS = 0.2
# Words inserted or left out, as a share of the wording, that still leave it one passage.
SHIFT = 0.125
ALIKE_IN_SIZE = 0.75
TELLING_LETTERS = 7


def known_wordings() -> list[tuple[str, str]]:
    """``licence, wording``: all statements, file headers and full texts."""
    texts = {path.stem: " ".join(path.read_text(encoding="utf-8").lower().split()) for path in sorted(TEXTS.glob("*.txt"))}
    return [*STATEMENTS,
            *((licence, s.format(name=name, version=version)) for licence, name, version in GNU_LICENCES
              for s in GNU_STATEMENTS),
            *((f"CC-{short}-4.0", s.format(short=short, name=name)) for short, name in CREATIVE_COMMONS.items()
              for s in CREATIVE_COMMONS_STATEMENTS),
            *((licence, IDENTIFIER_LINE.format(licence=licence)) for licence in SHORT_NAMES),
            *((licence, s.format(name=name)) for licence, names in SHORT_NAMES.items() for name in names
              for s in SHORT_STATEMENTS),
            *texts.items(),
            *((licence, texts[relative].replace(its_name, name)) for licence, relative, its_name, name in RELATIVES)]


def telling_words(wordings: list[str], each: int = 2) -> list[str]:
    """A few long words of which every wording holds ``each``, or all it has: a text without any holds no wording."""
    held = [{w for w in re.findall(WORD, text.lower()) if len(w) >= TELLING_LETTERS} for text in wordings]
    lacking = [min(each, len(words)) for words in held]
    chosen: list[str] = []
    while any(lacking):
        open_words = [w for words, n in zip(held, lacking) if n for w in words if w not in chosen]
        word = min(set(open_words), key=lambda w: (-open_words.count(w), w))
        chosen.append(word)
        lacking = [n - (n > 0 and word in words) for words, n in zip(held, lacking)]
    return chosen


def spelled(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(spelled(text), F.lit(WORD), F.lit(0))


def word_pairs(text: Column) -> Column:
    """Every word of a text with the next one."""
    found = words(text)
    return F.zip_with(found, F.slice(found, F.lit(2), F.greatest(F.size(found), F.lit(1))),
                      lambda word, following: F.concat_ws(" ", word, following))


def find_passages(files: DataFrame, known: DataFrame) -> DataFrame:
    """``text_key, wording, passage``: where texts follow a known wording, by the hash of the text.

    ``known`` holds ``wording`` (a number), ``licence`` and ``text``.  A pair
    that a wording says once tells where the wording would begin in the text.
    Pairs that agree on the beginning, but for small shifts, form a passage.
    """
    sizes = known.select("wording", F.size(words(F.col("text"))).alias("size"))
    pairs = (known.select("wording", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair"))
             .groupBy("wording", "pair").agg(F.min("at").alias("at"), F.count("*").alias("times")).where("times = 1"))
    needed = pairs.groupBy("wording").agg((F.count("*") * LEAST_PAIRS).alias("needed"))
    pairs = materialize(pairs.join(sizes, "wording").join(needed, "wording").select(
        "wording", "pair", "at", "size", "needed", F.ceil(F.col("size") * SHIFT).alias("shift")), "licence-pairs")
    telling = telling_words([text for _, text in known_wordings()])
    text = F.col("text")
    speaking = files.where(reduce(Column.__or__, (F.contains(spelled(text), F.lit(w)) for w in telling)))
    begins = F.col("place") - F.col("at")
    step = F.floor(begins / F.col("shift"))
    places = (speaking.select(F.xxhash64(text).alias("text_key"), F.posexplode(word_pairs(text)).alias("place", "pair"))
              .join(pairs, "pair")
              .select("text_key", "wording", "at", "size", "needed", begins.alias("begins"),
                      F.explode(F.array(step, step + 1)).alias("step"))
              .groupBy("text_key", "wording", "size", "needed", "step")
              .agg(F.count_distinct("at").alias("pairs"), F.min("begins").alias("first"), F.max("begins").alias("last"))
              .where(F.col("pairs") >= F.col("needed")))
    places = materialize(places.select("text_key", "wording", F.greatest("first", F.lit(0)).alias("start"),
                                       (F.col("last") + F.col("size")).alias("end")).distinct(), "licence-places")
    located = places.groupBy("text_key").agg(F.collect_list(F.struct("wording", "start", "end")).alias("places"))
    # One row per different text, however many files repeat it.
    different = files.select(F.xxhash64(text).alias("text_key"), "text").dropDuplicates(["text_key"])
    texts = (different.join(located, "text_key")
             .select("text_key", "places", words(text).alias("words")))
    cut = F.transform("places", lambda p: F.struct(p["wording"].alias("wording"), F.array_join(
        F.slice("words", p["start"] + 1, p["end"] - p["start"]), " ").alias("passage")))
    return texts.select("text_key", F.inline(cut)).distinct()


def match_statements(files: DataFrame) -> DataFrame:
    """``path, licence, score``: the best licence wording in each file of ``path, text`` that has one.

    Word weights come from all licence passages of the corpus and the known
    wordings.  Every passage takes its most similar wording, and every file the
    longest of these, because a part of a header may leave out the version.
    Equal scores go to the first identifier in the alphabet.
    """
    known = files.sparkSession.createDataFrame(
        [(n, licence, text) for n, (licence, text) in enumerate(known_wordings())], "wording int, licence string, text string")
    said = materialize(find_passages(files, known), "licence-passages")
    found = words(F.col("text"))
    wordings = known.select("wording", "licence", F.size(found).alias("size"), F.array_join(found, " ").alias("passage"))
    texts = said.select("passage").unionByName(wordings.select("passage")).distinct()
    terms = (texts.select(F.xxhash64("passage").alias("passage"), F.explode(F.split("passage", " ")).alias("word"))
             .groupBy("passage", "word").count())
    rarity = terms.groupBy("word").agg((F.log(F.lit(texts.count() + 1) / F.count("*")) + 1).alias("rarity"))
    weights = terms.join(rarity, "word").select("passage", "word", (F.col("count") * F.col("rarity")).alias("weight"))
    norms = weights.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weights = materialize(weights.join(norms, "passage").select("passage", "word", F.col("weight") / F.col("norm")).toDF(
        "passage", "word", "weight"), "licence-words")
    patterns = weights.join(wordings.withColumn("passage", F.xxhash64("passage")), "passage").select(
        "wording", "licence", "size", "word", F.col("weight").alias("pattern"))
    # Licences that differ in a version or a clause are all compared with the same passages, or its limits could decide.
    said = said.withColumn("passage", F.xxhash64("passage"))
    others = said.join(wordings.select("wording", "size"), "wording")
    alike = F.col("size") / F.col("other size")
    compared = (others.select("text_key", "passage", F.col("size").alias("other size"))
                .join(others.select("text_key", "wording", "size"), "text_key")
                .where(alike.between(ALIKE_IN_SIZE, 1 / ALIKE_IN_SIZE)).select("passage", "wording").distinct())
    similar = (compared.join(weights, "passage").join(patterns, ["wording", "word"])
               .groupBy("passage", "wording", "licence", "size")
               .agg(F.sum(F.col("weight") * F.col("pattern")).alias("score"))
               .where(F.col("score") >= F.when(F.col("size") <= FEW_WORDS, LEAST_SIMILARITY_OF_NOTES).otherwise(LEAST_SIMILARITY)))
    # round: sums in another order must not change which licence wins
    nearest = similar.groupBy("passage").agg(
        F.min(F.struct((-F.round("score", 9)).alias("distance"), "licence", "size")).alias("best"))
    longest = F.struct((-F.col("best.size")).alias("shortness"), "best.distance", "best.licence")
    chosen = said.join(nearest, "passage").groupBy("text_key").agg(F.min(longest).alias("best"))
    return (files.select("path", F.xxhash64("text").alias("text_key")).join(chosen, "text_key")
            .groupBy("path").agg(F.min("best").alias("best"))
            .select("path", "best.licence", F.least(-F.col("best.distance"), F.lit(1.0)).alias("score")))


def scan_licences(files: DataFrame) -> DataFrame:
    """``path, licence, score, licence_path`` for every row of ``path, text``.

    ``licence_path`` is the file that states the licence: the file itself or
    an inherited licence file.  Without either, all three are null.  Paths are
    separated by ``/``; a null path inherits nothing.
    """
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    own = materialize(match_statements(files), "licence-matches")
    licensed = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
                .agg(F.min_by(F.struct("licence", "score", F.col("path").alias("licence_path")), "path").alias("stated")))
    # Every folder looks for its nearest licence once, so that a folder with very many files costs no more than others.
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = materialize(
        folders.select("folder", F.posexplode(above).alias("depth", "above")).join(licensed, "above").groupBy("folder")
        .agg(F.max_by("stated", "depth").alias("stated")), "folder-licences")
    rows = files.select("path", folder.alias("folder")).join(nearest, "folder", "left")
    own = own.withColumnsRenamed({"licence": "own licence", "score": "own score"})
    found = F.col("own licence").isNotNull()
    return rows.join(own, "path", "left").select(
        "path", F.coalesce("own licence", "stated.licence").alias("licence"),
        F.coalesce("own score", "stated.score").alias("score"),
        F.when(found, F.col("path")).otherwise(F.col("stated.licence_path")).alias("licence_path"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document; its source is its folder and its id its file name."""
    files = read_table(spark, folder, "documents").select(
        F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"), "text")
    return scan_licences(files).select(F.regexp_extract("path", "[^/]*$", 0).cast("long").alias("doc_id"),
                                       "licence", "score", "licence_path")
