"""Recognise documents that are a known licence text, in Spark expressions only.

Texts are brought to a canonical form, so that case, punctuation, spacing,
copyright notices and equivalent spellings do not matter, and whole texts are
matched by the digest of that form.
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import table
from offerlens.operators.joins import broadcast_if_small

# Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
             "non commercial": "noncommercial", "merchantibility": "merchantability", "organisation": "organization"}
# A copyright notice: sign or word, years, and the holder.  A holder is what is left of a short paragraph, else names
# in capitals with the words between them; none of these ends at a line break, so the line width does not matter.
_SIGN = r"(?i:copyright|\(c\)|©)"
_YEARS = r"[\[<{(]?(?i:[0-9]{4}|yyyy|year)[\]>})]?(?:\s*[-–,]\s*(?i:[0-9]{2,4}|present|now))*+"
# Words that open the text after a notice, and small words inside of holders.
_OPENERS = "permission|redistribution|everyone|licensed|released|distributed|this|all|preamble|version"
_LINKS = "the|and|of|for|by|other|contributors|authors|project|team|de|van|von|der"
_NAME = rf"(?!(?i:{_OPENERS})\b)(?:\p{{Ll}}*\p{{Lu}}[^\s<]*|<[^>]{{0,80}}>|\[[^\]]{{0,80}}\]|(?:{_LINKS})\b[,.]?)"
COPYRIGHT_NOTICE = (rf"{_SIGN}(?:[\s:]*(?:{_SIGN}|(?i:by)))*+[\s:]*{_YEARS}"
                    rf"(?:[^\n]{{0,80}}(?=\s*(?:\n\s*\n|\z))|(?:[ \t,]*\n?[ \t/*#;]*{_NAME}){{0,30}}+)"
                    r"|(?i:all\s+rights\s+reserved)")
# Names and texts of short licences and standard notices.
KNOWN = (
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
            "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
            "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
            "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("MIT notice", "Released under the MIT License."),
    ("Apache-2.0 notice", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0 notice", "This work is licensed under the GNU General Public License, version 3."),
)

# One file for each licence or longer notice, named by it.
TEXTS = Path(__file__).parent / "license_texts"
# Headings that stand above a text that has none of its own.
HEADINGS = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
            "ISC": ("ISC License", "The ISC License"),
            "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"),
            "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License")}
# What one-line notices call each licence.
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
SPOKEN = {
    "MIT": ("MIT License", "MIT"), "ISC": ("ISC License",), "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"), "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"), "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"{short}-{v}": (f"GNU {_GNU[short]}, version {v[0] if v[2:] == '0' else v}", f"GNU {_GNU[short]} v{v}", f"{short}v{v[0] if v[2:] == '0' else v}")
       for short, v in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    **{f"CC-{kind}-{v}": (f"CC {kind} {v}", f"CC-{kind}-{v}", f"Creative Commons {name} {v} {place} License")
       for (kind, name), (v, place) in product(
           {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items(), (("3.0", "Unported"), ("4.0", "International")))},
    **{f"CC-{kind}": (f"CC {kind}",) for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
}
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
            "This project is licensed under", "This software is licensed under")


def known_licenses() -> list[tuple[str, str]]:
    """Names and texts of common licences and notices, each in the forms it is usually copied in."""
    texts = [*KNOWN, *((file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt")))]
    known = {(f"{name} notice", f"{opening} {the}{spoken}.") for name, names in SPOKEN.items()
             for spoken, opening, the in product(names, OPENINGS, ("", "the ", "a "))}
    known |= {(f"{name} notice", f"SPDX-License-Identifier: {name}{end}") for name in SPOKEN
              for end in (("", "-only", "-or-later") if "GPL" in name else ("",))}
    for name, text in texts:
        # With and without the advice on how to apply the licence, and the numbers of the conditions.
        forms = {text, re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0], text.split("END OF TERMS AND CONDITIONS")[0]}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^\s*[0-9]\. ", "\n", form) for form in forms}
        forms |= {f"{heading}\n\n{form}" for heading in HEADINGS.get(name, ()) for form in forms}
        forms |= {form.replace("https://", "http://") for form in forms} | {re.sub("https?://", "https://", form) for form in forms}
        known |= {(name, form) for form in forms}
    return sorted(known)


def license_digest(text: Column) -> Column:
    """Digest of a text's canonical form; null if nothing is left of it."""
    form = F.lower(F.regexp_replace(text, COPYRIGHT_NOTICE, " "))
    form = F.concat(F.lit(" "), F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        form = F.replace(form, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.when(F.trim(form) != "", F.sha2(F.trim(form), 256))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, license) for every row of ``docs`` (doc_id, text).

    ``known`` has (license, text); of names with the same digest the first
    counts.  Documents that are no known licence, and null or empty ones, have
    a null license.  Repeated rows each get a result.
    """
    names = (known.select("license", license_digest(F.col("text")).alias("known_digest"))
             .where("known_digest is not null").groupBy("known_digest").agg(F.min("license").alias("license")))
    digests = docs.select("doc_id", license_digest(F.col("text")).alias("digest"))
    return (digests.join(broadcast_if_small(names, 100_000), F.col("digest") == F.col("known_digest"), "left")
            .select("doc_id", "digest", "license"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document's whole text is, if any."""
    return scan_licenses(table(spark, data_dir, "documents"), spark.createDataFrame(known_licenses(), "license string, text string"))
