"""Find the licence of every file: from its own notice, or from the nearest licence file above it.

Notices are compared with templates by the cosine of their TF-IDF vectors.  Templates are full
licence texts, the headers that licences ask for in source files, and single sentences.  Three
kinds of notice are compared:

* Passages: wherever a text has the first words of a template, as many characters as the
  template has.  Line breaks and comment marks don't count.
* Lines that speak of a licence or of releasing under terms.
* Licence files as a whole, whatever they say.

An SPDX tag needs no comparison; its licence expression is taken as it stands.  It comes before
texts and headers, and these before sentences, since full texts also name other licences.

A licence file speaks for its directory and everything below it until another one
does.  Directories are matched by joining each one's ancestors with the directories that have
a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigistar.llm.common import stored

MIN_SIMILARITY = 0.8

#: SPDX identifiers and the names by which notices call the licences.  A name without a version allows any.
LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-4-Clause": "BSD 4-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "ISC": "ISC License",
    "GPL-1.0-or-later": "GNU General Public License",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.0-or-later": "GNU Lesser General Public License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0-or-later": "GNU Affero General Public License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "OFL-1.1": "SIL Open Font License, Version 1.1",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
#: Sentences in which notices name a licence.
NOTICES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This file is distributed under the terms of the {}.",
    "{}",
)
_GNU_HEADER = ("free software; you can redistribute it and/or modify it under the terms of the {} as published by "
               "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_GNU_ONLY = ("free software; you can redistribute it and/or modify it under the terms of the {} version {} "
             "as published by the Free Software Foundation.")
_GNU_HEADERS = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
#: Headers of source files, from the words on that all copies share.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or "
                "copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("LGPL-2.0-or-later", _GNU_HEADER.format("GNU Library General Public License", "2")),
    ("LGPL-2.0-or-later", _GNU_HEADER.format("GNU Lesser General Public License", "2")),
    *[(f"{short}-{version if '.' in version else version + '.0'}-{extent}", form.format(name, version))
      for short, (name, versions) in _GNU_HEADERS.items() for version in versions
      for extent, form in (("or-later", _GNU_HEADER), ("only", _GNU_ONLY))],
]
#: Words that say nothing about which licence is meant.
ORDINARY = frozenset("a an and by distributed file in is of or terms the this to under work".split())
#: What a line must have, in any case, to be a notice.
NOTICE_PHRASES = ("licen", "released under", "distributed under")
#: Every template has one of these, so texts without them have no passage to compare.
NOTICE_WORDS = ("licen", "released", "distribut", "permission")
LICENSE_FILE = r"(?i)^(license|licence|copying|unlicense)([._-].*)?$"
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*((?:[a-z0-9.+:()-]+[ \t]+(?:and|or|with)[ \t]+)*[a-z0-9.+:()-]+)"
#: Words that mark comment lines; marks without letters or digits vanish anyway.
COMMENT_WORDS = r"(?im)^[ \t]*(?:dnl|rem|c)[ \t]"
#: Words by which a passage is found.
OPENING = 7
#: Templates of more words are texts and headers, others are sentences.
SENTENCE = 16


def _license_texts() -> list[tuple[str, str]]:
    """Pairs of licence and full text.

    Licences that differ from a stored one in few places are made from it.  They serve
    for comparison only and are not the legal wording.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources.files(__package__) / "license_texts").iterdir()
             if f.name.endswith(".txt")}
    network = ("Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision "
               "of this License, if you modify the Program, your modified version must prominently offer all users "
               "interacting with it remotely through a computer network an opportunity to receive the Corresponding "
               "Source of your version from a network server at no charge.")
    start, end = (texts["GPL-3.0"].index(s) for s in ("Use with the GNU Affero", "  14. Revised Versions"))
    own = [re.sub(r"(?i)(GNU)\s+(General)", r"\1 Affero \2", part) for part in (texts["GPL-3.0"][:start], texts["GPL-3.0"][end:])]
    texts["AGPL-3.0"] = f"{own[0]}{network}\n{own[1]}"
    alike = texts["CC-BY-SA-4.0"]
    start, end = alike.index("  b. ShareAlike."), alike.index("Section 4 --")
    plain = alike[:start] + alike[end:]
    commercial = (" for NonCommercial purposes only. NonCommercial means not primarily intended for or directed towards "
                  "commercial advantage or monetary compensation.") + " NonCommercial purposes" * 5
    adapted = " You do not have permission under this Public License to Share Adapted Material. NoDerivatives"
    for license_id, base, name, more in (
            ("CC-BY-4.0", plain, "Attribution", ""), ("CC-BY-NC-4.0", plain, "Attribution-NonCommercial", commercial),
            ("CC-BY-ND-4.0", plain, "Attribution-NoDerivatives", adapted),
            ("CC-BY-NC-SA-4.0", alike, "Attribution-NonCommercial-ShareAlike", commercial),
            ("CC-BY-NC-ND-4.0", plain, "Attribution-NonCommercial-NoDerivatives", commercial + adapted)):
        texts[license_id] = base.replace("Attribution-ShareAlike", name) + more
    return sorted(texts.items())


def notice_templates(names: dict[str, str] = LICENSE_NAMES) -> list[tuple[str, str]]:
    """Pairs of licence and notice: sentences, headers and full texts."""
    return [*[(license_id, notice.format(name)) for license_id, name in names.items() for notice in NOTICES],
            *HEADERS, *_license_texts()]


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _terms(text: str) -> list[str]:
    return [t for t in _words(text) if t not in ORDINARY]


class TemplateVectors:
    """TF-IDF vectors of the templates, of length one.  Words that no template has weigh most."""

    def __init__(self, templates: list[tuple[str, str]]):
        counts = [Counter(_terms(text)) for _, text in templates]
        found = Counter(t for c in counts for t in c)
        self.unseen = math.log(len(templates) + 1) + 1
        self.idf = {t: math.log((len(templates) + 1) / (n + 1)) + 1 for t, n in found.items()}
        self.rows, self.passages = [], []
        for number, ((license_id, text), count) in enumerate(zip(templates, counts)):
            length = math.sqrt(sum((n * self.idf[t]) ** 2 for t, n in count.items()))
            words = _words(text)
            self.rows.extend((number, license_id, len(words), t, n * self.idf[t] / length) for t, n in sorted(count.items()))
            # A licence's bare name in running text is no notice.
            if len(words) > SENTENCE or "under" in words:
                opening = " ".join(words[:OPENING])
                self.passages.append((number, opening, len(" ".join(words)) - len(opening)))


def _constant(rows: list[tuple], schema: str) -> Column:
    """Constant rows as one array of structs."""
    names = [c.split()[0] for c in schema.split(", ")]
    return F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), f"array<struct<{schema}>>")


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Constant rows as a stored table, so that later plans don't carry them."""
    return stored(spark.range(0, 1, 1, 1).select(F.inline(_constant(rows, schema))), "license-templates")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def match_notices(files: DataFrame, templates: list[tuple[str, str]],
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """path, license and similarity of the notice that says most in each file that has one."""
    vectors = TemplateVectors(templates)
    spark = files.sparkSession

    def speaks(text: Column, phrases: tuple[str, ...]) -> Column:
        return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, [t.contains(p) for p in phrases]))

    speaking = files.filter(speaks(F.col("text"), NOTICE_WORDS) | F.col("is_license_file"))
    tagged = (speaking.select("path", F.regexp_extract("text", SPDX_TAG, 1).alias("license")).filter("license <> ''")
              .select("path", F.lit(2).alias("rank"), F.lit(1.0).alias("similarity"), F.lit(0).alias("size"), "license"))
    # Each unit is compared with the template of its number, with all sentences (-1) or with all templates (-2).
    lines = (speaking.select("path", F.explode(F.split("text", "\n")).alias("line"))
             .filter(speaks(F.col("line"), NOTICE_PHRASES)).select("path", F.lit(-1).alias("against"), "line"))
    whole = speaking.filter("is_license_file").select("path", F.lit(-2).alias("against"), F.col("text").alias("line"))
    words = F.regexp_replace(F.lower(F.regexp_replace("text", COMMENT_WORDS, " ")), "[^a-z0-9]+", " ")
    # Exploded, the words are made once for each text and not once for each template.
    begun = (speaking.select("path", F.explode(F.array(F.concat(F.lit(" "), words, F.lit(" ")))).alias("words"))
             .withColumn("begun", F.filter(_constant(vectors.passages, "number int, opening string, more int"),
                                           lambda t: F.col("words").contains(F.concat(F.lit(" "), t["opening"]))))
             .select("path", "words", F.inline("begun")))
    passage = F.concat(F.lit("(?=\\b("), F.col("opening"), F.lit("\\b.{0,"), F.col("more"), F.lit("}))"))
    passages = begun.select("path", F.col("number").alias("against"),
                            F.explode(F.regexp_extract_all("words", passage, F.lit(1))).alias("line"))
    units = lines.union(whole).union(passages).withColumn("unit", F.xxhash64("line"))
    term = F.explode(F.regexp_extract_all(F.lower("line"), F.lit("([a-z0-9]+)")))
    counted = (units.dropDuplicates(["path", "against", "unit"]).select("path", "against", "unit", term.alias("term"))
               .filter(~F.col("term").isin(*ORDINARY)).groupBy("path", "against", "unit", "term").count())
    idf = F.broadcast(_table(spark, sorted(vectors.idf.items()), "term string, idf double"))
    weighed = (counted.join(idf, "term", "left")
               .withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(vectors.unseen))))
    lengths = weighed.groupBy("path", "against", "unit").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))).alias("known"))
    known = lengths.select("path", "against", "unit", "length", F.inline("known"))
    template = F.broadcast(_table(spark, vectors.rows, "template int, license string, size int, term string, share double"))
    meant = (F.col("against") == F.col("template")) | (F.col("against") == -2) | (
        (F.col("against") == -1) & (F.col("size") <= SENTENCE))
    compared = (known.join(template, "term").filter(meant)
                .groupBy("path", "against", "unit", "template", "license", "size", "length")
                .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
                .withColumn("similarity", F.round(F.col("dot") / F.col("length"), 9))
                .filter(F.col("similarity") >= min_similarity)
                .select("path", (F.col("size") > SENTENCE).cast("int").alias("rank"), "similarity", "size", "license"))
    return (compared.union(tagged)
            .groupBy("path").agg(F.max(F.struct("rank", "similarity", "size", "license")).alias("best"))
            .select("path", "best.license", "best.similarity"))


def find_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Licence of every file, with path, license, similarity and license_path (where it is stated).

    A file's own notice comes first, then the licence file of its own or the nearest directory
    above.  Of several licence files in one directory the most similar counts, then the first
    path.  license is null where nothing is stated.  Null texts state nothing; rows with a null path
    have only their own notice missing; rows that repeat a path share what is found for it.
    """
    files = files.select("path", "text").withColumn(
        "is_license_file", F.coalesce(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False)))
    own = stored(match_notices(files, templates or notice_templates(), min_similarity), "licenses")
    speaking = (own.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
                .groupBy(_directory(F.col("path")).alias("ancestor"))
                .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "path", "license", "similarity")).alias("file")))
    directories = files.select(_directory(F.col("path")).alias("directory")).filter("directory is not null").distinct()
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)),
                            lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("ancestor")))
    inherited = (directories.select("directory", F.inline(ancestors)).join(speaking, "ancestor")
                 .groupBy("directory").agg(F.max_by("file", "depth").alias("file")))
    return (files.select("path", _directory(F.col("path")).alias("directory"))
            .join(own, "path", "left").join(inherited, "directory", "left")
            .select("path", F.coalesce("license", "file.license").alias("license"),
                    F.coalesce("similarity", "file.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("file.path")).alias("license_path")))
