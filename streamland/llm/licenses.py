"""Find licence texts by the digest of their canonical form.

A text is put in canonical form (case, punctuation, copyright lines and
spelling variants removed), hashed, and joined with the digests of known
licence texts. This is done for the whole document, for each of its lines, and for the
stretch of words that follows the opening of a known full text. So one-line
notices are found, and full texts above code or prose however they are wrapped.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import table

# Spellings that licence texts use interchangeably, with the one kept.
SAME_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "v2 0": "version 2 0",
    "v3": "version 3",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
{1}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{2}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{3}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {0} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with two and three clauses, numbered or not, in both usual wordings."""
    texts = []
    for holder in ("HOLDER", "OWNER"):
        for one, two, three in (("1. ", "2. ", "3. "), ("", "", "")):
            texts.append(("BSD-2-Clause", _BSD.format(holder, one, two, "")))
            texts.append(("BSD-3-Clause", _BSD.format(holder, one, two, three + _BSD_NAMES)))
    return texts


def _long_texts() -> list[tuple[str, str]]:
    """The texts in ``license_texts``, whole and without what copies vary or leave out.

    That is the address before the preamble and the advice after the terms.
    """
    texts = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = text.split("END OF TERMS AND CONDITIONS")[0]
        texts += [(path.stem, text), (path.stem, terms[max(0, terms.find("Preamble\n")) :])]
    return texts


# Known texts: licence id and text, full licences first, then one-line notices.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *_bsd_texts(),
    *_long_texts(),
]

# Texts of at least FULL_WORDS words are also looked for inside documents, by their first OPENING_WORDS words.
FULL_WORDS = 40
OPENING_WORDS = 8
# A line such as "copyright notice and disclaimer" belongs to a licence's wording; other copyright lines name a holder.
IN_SENTENCES = (
    "also|and|are|disclaimer|doctrines|holders?|if|interests?|laws?|licenses?|like|line|notices?|of|on|or|owners?|ownership|"
    "patent|permission|resulting|statements?|those|treaty|the software|the library|the program"
)
COPYRIGHT_LINE = rf"^(c )?copyright (?!({IN_SENTENCES})\b)|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, blank and copyright lines left out.

    Letters are lower-cased, runs of other characters than letters and digits
    become one space, and variant spellings become one. A null text has no
    lines.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for variant, kept in SAME_WORDS.items():
        plain = F.replace(plain, F.lit(f" {variant} "), F.lit(f" {kept} "))
    lines = F.split(plain, r" *\n *")
    lines = F.transform(lines, lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest, licence id, opening and length of the known texts; a digest occurs once.

    The opening is null for short notices, which only count as a line of their own.
    """
    known = spark.createDataFrame(texts or KNOWN_TEXTS, "license_id string, known_text string")
    known = known.select("license_id", F.array_join(canonical_lines(F.col("known_text")), " ").alias("whole"))
    full = F.size(F.split("whole", " ")) >= FULL_WORDS
    return known.select(
        F.sha2("whole", 256).alias("known_digest"),
        "license_id",
        F.when(full, F.substring_index("whole", " ", OPENING_WORDS)).alias("opening"),
        F.length("whole").alias("chars"),
    ).dropDuplicates(["known_digest"])


def _stretches(lines: Column, flat: Column, opening: str, sizes: list[int]) -> Column:
    """What follows each place of an opening, cut to the lengths of the texts that begin so: array of (line, unit).

    ``flat`` holds the lines joined by spaces, with one more at both ends.
    """
    start = F.lit(f" {opening} ")
    places = F.floor((F.length(flat) - F.length(F.replace(flat, start, F.lit("")))) / len(f" {opening} ")).cast("int")

    def line_at(offset: Column) -> Column:
        count = F.aggregate(
            lines,
            F.struct(F.lit(0).alias("at"), F.lit(0).alias("line")),
            lambda so_far, line: F.struct(
                (so_far["at"] + F.length(line) + 1).alias("at"), (so_far["line"] + (so_far["at"] <= offset).cast("int")).alias("line")
            ),
        )
        return count["line"]

    def cut(place: Column) -> Column:
        rest = F.concat(start, F.call_function("substring_index", flat, start, -place))
        line = line_at(F.length(flat) - F.length(rest))
        return F.array(*[F.struct(line.alias("line"), F.trim(F.substring(rest, 1, size + 2)).alias("unit")) for size in sizes])

    found = F.flatten(F.transform(F.sequence(F.lit(1), places), cut))
    return F.when(F.contains(flat, start), found).otherwise(F.array().cast("array<struct<line:int,unit:string>>"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences whose known text equals a whole document, one of its lines, or a stretch of its words.

    Needs doc_id and text. ``known`` comes from ``known_digests``; it is small
    and fixed (one row per known text), so it is broadcast and the documents
    are not shuffled. Returns doc_id, license_id, whole_text (true if the
    document is nothing but the licence) and line (where the text begins among
    the document's non-blank lines, 0 for the whole text). A document with
    several notices has several rows; one without, or with a null or empty
    text, none.
    """
    full = known.filter("opening IS NOT NULL")
    openings = sorted(full.groupBy("opening").agg(F.sort_array(F.collect_set("chars"))).collect())
    digests = [row.known_digest for row in full.select("known_digest").collect()]
    # Explode keeps the canonical form from being computed again for every use.
    lines = docs.select(docs["doc_id"], F.explode(F.array(canonical_lines(docs["text"]))).alias("lines"))
    texts = lines.select("doc_id", "lines", F.explode(F.array(F.concat(F.lit(" "), F.array_join("lines", " "), F.lit(" ")))).alias("flat"))
    whole = F.trim("flat")
    none = F.array().cast("array<struct<line:int,unit:string>>")
    inside = F.concat(none, *[_stretches(F.col("lines"), F.col("flat"), opening, sizes) for opening, sizes in openings])
    inside = F.filter(inside, lambda part: ~F.array_contains(F.col("lines"), part["unit"]))
    units = F.concat(
        F.array(F.struct(F.lit(0).alias("line"), whole.alias("unit"))),
        F.transform("lines", lambda line, i: F.struct((i + 1).alias("line"), line.alias("unit"))),
        F.when(F.sha2(whole, 256).isin(digests), none).otherwise(inside),
    )
    found = texts.select("doc_id", F.inline(units)).filter("unit != ''")
    found = found.join(F.broadcast(known), F.sha2("unit", 256) == F.col("known_digest"))
    return found.select("doc_id", "license_id", (F.col("line") == 0).alias("whole_text"), "line")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in ``documents``."""
    return find_licenses(table(spark, folder, "documents"), known_digests(spark))
