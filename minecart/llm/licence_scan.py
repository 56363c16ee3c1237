"""Recognise licences by digests of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings don't
change a licence, so they are normalised away before a text is digested.  A
digest that equals that of a known licence identifies it.  The same holds for
every single line of a text, which finds licence notices inside documents.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.llm.expressions import read_table

# How a notice may name each licence.
TITLES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0-Perl": ["Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

# What a notice says before the name of the licence.
PHRASES = ["Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
           "This project is licensed under", "This software is licensed under", "This program is licensed under",
           "This project is licensed under the terms of", "License:", "SPDX-License-Identifier:"]

# Spellings that count as the same word, in lower case.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "authorise": "authorize", "authorised": "authorized", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "https": "http",
}

# A line that only states a copyright.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b[^\n]*?(?:\(c\)|\x{A9}|\d{4}|<year>|\[year\]|\[yyyy\])|\(c\)|\x{A9})[^\n]*$|^\W*all rights reserved\W*$"

# A title above a licence: a first line that names a licence and isn't a sentence.
TITLE_LINE = r"(?i)\A\s*(?=[^\n]*licen[cs]e)[^\n]{0,80}[^\n.:]\n(?=\s*\S)"


def canonical(text: Column) -> Column:
    """A text's words in lower case without copyright lines, in equivalent spellings, one space apart."""
    claims = F.rlike(text, F.lit(r"(?i)copyright|\(c\)|\x{A9}|all rights reserved"))
    stated = F.when(claims, F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(stated), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, spelling in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {spelling} "))
    return F.trim(words)


def untitled(text: Column) -> Column:
    """An entire text without a licence's title."""
    return F.regexp_replace(text, TITLE_LINE, "")


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and one-line notices: (licence, text)."""
    files = [f for f in resources.files("minecart.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")]
    rows = [(f.name[:-4], f.read_text()) for f in sorted(files, key=lambda f: f.name)]
    rows += [(name, f"{phrase} {article}{title}") for name, titles in TITLES.items() for title in [name, *titles]
             for phrase in PHRASES for article in ("", "the ")]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of each text that has any: (key, licence, notices).

    ``licence`` is that of the entire text, or null; ``notices`` the sorted
    licences that single lines name.  ``known`` has (licence, text); if two
    have one canonical text, the first name counts.  Null and empty texts have
    no licence, and rows that repeat a key are one.  Only digests are joined.
    """
    digests = (known.select("licence", canonical(untitled(F.col("text"))).alias("words")).filter("words != ''")
               .groupBy(F.sha2("words", 256).alias("digest")).agg(F.min("licence").alias("name")))
    whole = F.struct(F.lit(True).alias("entire"), untitled(F.col(text)).alias("part"))
    lines = F.transform(F.filter(F.split(F.col(text), r"\R", -1), lambda x: F.rlike(x, F.lit(r"\p{L}"))),
                        lambda x: F.struct(F.lit(False).alias("entire"), x.alias("part")))
    parts = (docs.select(F.col(key), F.explode(F.concat(F.array(whole), lines)).alias("p"))
             .select(key, "p.entire", F.sha2(canonical(F.col("p.part")), 256).alias("digest")))
    return (parts.join(digests, "digest").groupBy(key)
            .agg(F.min(F.when(F.col("entire"), F.col("name"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("name")))).alias("notices")))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: (doc_id, licence, notices), null and empty where there is none."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_licences(docs, known_licences(spark))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
