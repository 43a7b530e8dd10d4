"""Licence texts and notices, found by the digest of their canonical form.

A text is lower-cased, loses its title, copyright lines and punctuation, and gets one
spelling for words that licences write in several ways. Its digest is then
joined with the digests of known licences. Only whole units match: the whole
text, a paragraph or a line of it. All steps are DataFrame functions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licences use for the same words, in lower case and without spaces.
SPELLINGS = {"licence": "license", "copyrightowner": "copyrightholder", "favour": "favor", "organisation": "organization", "https": "http"}
#: What does not count in a comparison, line ends apart.
PUNCTUATION = " \t\r\f\v\u00a0!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\u2018\u2019\u201c\u201d\u2013\u2014\u2022\u00a9\u00ae\u2122"

#: Public licence texts by their SPDX identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("tidewater.llm") / "licence_texts").iterdir() if f.name.endswith(".txt")}
#: Where the terms end; what follows in a licence says how to apply it, and copies often leave it out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License", "GFDL": "Free Documentation License"}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: What notices call the licences.
NAMES = {
    "MIT": ["MIT License", "MIT"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"], "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    **{f"MPL-{v}": [f"Mozilla Public License, Version {v}", f"Mozilla Public License {v}", f"Mozilla Public License, v. {v}", f"MPL {v}"] for v in ("1.1", "2.0")},
    **{
        f"{short}-{v}": [
            name for n in {v, v.removesuffix(".0")} for gnu in ("GNU ", "")
            for name in (f"{gnu}{_GNU[short]}, version {n}", f"{gnu}{_GNU[short]} v{n}", f"{gnu}{_GNU[short]} {n}", f"{gnu}{short} v{n}", f"{gnu}{short} {n}", f"{gnu}{short} version {n}")
        ]
        for short, versions in {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",), "GFDL": ("1.2", "1.3")}.items() for v in versions
    },
    **{
        f"CC-{kind}-{v}": [f"CC {kind} {v}", *(f"Creative Commons {name} {v}{rest}" for rest in ("", " License", " International License", " International"))]
        for kind, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0")
    },
}
_FREE_SOFTWARE = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU "
_ANY_LATER = ", or (at your option) any later version."
_APACHE = 'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
#: First paragraphs of the headers that licences ask for in each file.
HEADERS = {
    "Apache-2.0": [
        f"Licensed under {_APACHE}",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work "
        f"for additional information regarding copyright ownership. The ASF licenses this file to You under {_APACHE}",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        f"If a copy of the MPL was not distributed with this file, You can obtain one at {site}mozilla.org/MPL/2.0/." for site in ("http://", "http://www.")
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    "MIT": [f"Use of this source code is governed by an MIT-style license that can be found in the LICENSE file{rest}." for rest in ("", " or at http://opensource.org/licenses/MIT")],
    **{
        f"{short}-{v}": [
            _FREE_SOFTWARE.format(what) + text
            for what in ("program", "library", "file", "software") for n in {v, v.removesuffix(".0")}
            for text in (
                *(f"{_GNU[short]} as published by the Free Software Foundation, either version {n} of the License{later}" for later in (_ANY_LATER, _ANY_LATER.replace("(at your option)", "at your option"))),
                f"{_GNU[short]} as published by the Free Software Foundation, version {n}.", f"{_GNU[short]} as published by the Free Software Foundation, version {n} of the License.",
                f"{_GNU[short]} version {n} as published by the Free Software Foundation.", f"{_GNU[short]}, version {n}, as published by the Free Software Foundation.",
            )
        ]
        for short, versions in {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}.items() for v in versions
    },
}
#: One-line notices by the licence they name.
NOTICES = {
    licence: [f"SPDX-License-Identifier: {licence}{which}" for which in ("", *(["-only", "-or-later"] if licence.split("-")[0] in _GNU else []))] + [
        f"{subject}{verb} under {the}{name}."
        for subject in ("", *(f"This {what} is " for what in ("work", "project", "software", "program", "library", "code", "file")))
        for verb in ("licensed", "released", "distributed", "available", "made available") for the in ("the ", "") for name in names
    ]
    for licence, names in NAMES.items()
}

#: Canonical title lines, which copies of a licence leave out or word differently.
TITLE = (
    "^(the)?(new|revised|modified|simplified|original|zeroclause|[023]clause)?(mit|expat|isc|zlib|0?bsd|apache|boost|gnu|mozilla|artistic|unlicense)"
    "([a-z0-9]{0,30}license[a-z0-9]{0,30})?$|^license$|^version[0-9]{1,2}[a-z]*[0-9]{0,6}$|^http[a-z]*licenses$"
)
TITLE_LINES = 4  # titles stand among the first lines
#: Canonical wording around the names of people and organisations, which differ from copy to copy.
NAMED = "(neitherthenameof|softwareisprovidedby|innoeventshall)[^\n]{1,120}?(northenames|asis|beliable)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text, copyright lines and list signs left out, in a form that is equal for equal licences; blank ones are empty."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*(?:\(?[0-9a-z][.)]|[*-])[ \t]+", "")
    text = F.translate(text, PUNCTUATION, "")
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return F.filter(F.split(text, "\n"), lambda line: ~line.rlike("^(copyright)?c?[0-9]{4}|^copyrightc?(yyyy|year)|^copyrightcthe|^allrightsreserved$"))


def canonical_text(lines: Column) -> Column:
    """A whole text from its canonical lines, without title and names."""
    body = F.filter(F.array_remove(lines, ""), lambda line, i: (i >= TITLE_LINES) | ~line.rlike(TITLE))
    return F.regexp_replace(F.array_join(body, ""), NAMED, "$1$2")


def canonical_paragraphs(lines: Column) -> Column:
    """The paragraphs of several lines, however these are broken."""
    paragraphs = F.filter(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    return F.transform(paragraphs, lambda p: F.replace(p, F.lit("\n"), F.lit("")))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``text`` and ``licence`` of the built-in licences and notices."""
    terms = [(t[: t.index(END_OF_TERMS) + len(END_OF_TERMS)], name) for name, t in TEXTS.items() if END_OF_TERMS in t]
    rows = [(t, name) for name, t in TEXTS.items()] + terms + [(t, name) for known in (NOTICES, HEADERS) for name, notices in known.items() for t in notices]
    return spark.createDataFrame(rows, "text string, licence string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """For every row of ``docs(doc_id, text)`` the ``licence`` that its whole text is, and the ``notices`` it holds.

    ``known(text, licence)`` is a list of licences, small enough for every
    task; a text in it twice counts for the first licence by name. ``licence``
    is NULL and ``notices`` empty where nothing matches, as for NULL and empty
    texts. Rows that repeat a ``doc_id`` get the findings of all of them, rows
    without one get none; other columns are ignored.
    """
    known = known.select("licence", canonical_text(canonical_lines(F.col("text"))).alias("text")).where("text <> ''")
    known = known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))
    unit = lambda is_whole, text: F.struct(F.lit(is_whole).alias("whole"), digest(text).alias("digest"))
    lines = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), canonical_lines(F.col("text")).alias("lines"))
    parts = F.concat(F.array_remove("lines", ""), canonical_paragraphs(F.col("lines")))
    units = F.concat(F.array(unit(True, canonical_text(F.col("lines")))), F.transform(parts, lambda part: unit(False, part)))
    found = (
        lines.select("_id", F.explode(units).alias("unit")).select("_id", "unit.*").join(F.broadcast(known), "digest")
        .groupBy("_id").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"), F.sort_array(F.collect_set("licence")).alias("notices"))
    )
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence of every document, and the licence notices among its lines."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"), known_licences(spark))
