"""Licence texts in other guises, made up for the test."""

import re
import textwrap

from offerlens.llm import licenses


def test_whole_texts_match_in_any_guise(spark):
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    isc = licenses.KNOWN[0][1]
    texts = ["Copyright (c) 2020 A. Person\n\n" + isc.upper().replace(" ", "\n "), "released under the MIT licence",
             isc + " And more.", None, "", "Copyright 2020"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {0: "ISC", 1: "MIT notice", 2: None, 3: None, 4: None, 5: None}
    assert licenses.scan_licenses(docs.limit(0), known).count() == 0


def test_common_licenses_and_notices_are_known(spark, tmp_path):
    whole = {p.stem: p.read_text("utf-8") for p in licenses.TEXTS.glob("*.txt")}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
            "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"} <= set(whole)
    texts = [*whole.items(), ("MIT", "MIT License\n\nCopyright (c) 2021 A. Person\n\n" + whole["MIT"]),
             ("BSD-3-Clause", "Copyright 2021 A. Person. All rights reserved.\n" + whole["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
             ("GPL-3.0", whole["GPL-3.0"].split("How to Apply These Terms")[0]),
             ("CC-BY-NC-4.0 notice", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC notice", "Licensed under CC BY-NC"),
             ("AGPL-3.0 notice", "Released under the GNU Affero General Public License, version 3."),
             (None, whole["MIT"] + " Except on Sundays.")]
    spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["license"] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}


def test_line_width_does_not_matter_but_every_clause_does(spark):
    known = spark.createDataFrame(licenses.known_licenses(), "license string, text string")
    docs, expected = [], {}

    def add(text, name):
        expected[len(docs)] = name
        docs.append((len(docs), text))

    for file in licenses.TEXTS.glob("*.txt"):
        paragraphs = re.split(r"\n[ \t]*\n", file.read_text("utf-8"))
        for width in (38, 72, 100_000):
            add("\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False)
                            for p in paragraphs), file.stem)
    apache, gpl = ((licenses.TEXTS / f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "GPL-3.0"))
    clause = re.search(r"(?m)^ *\(c\) You must.*$", apache)[0]
    add(apache.replace(clause, "      (c) You may drop, in the Source form of any Derivative Works"), None)
    add(gpl.replace("but changing it is not allowed", "and changing it is allowed"), None)
    add(gpl.replace("2007 Free Software Foundation, Inc. <https://fsf.org/>", "2031 Another Holder"), "GPL-3.0")
    for notice in ("Copyright (c) 2015-2021, the jQuery Foundation and other contributors\n", "© 2020 somebody small\n\n",
                   "Copyright (c) 2001 A. Person\nCopyright (c) 2003, 2005 B. Person <b@example.org>\nAll rights reserved.\n"):
        add(notice + (licenses.TEXTS / "MIT.txt").read_text("utf-8"), "MIT")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan_licenses(table, known).collect()}
    assert {i: (got[i], docs[i][1][:60]) for i in got if got[i] != expected[i]} == {}
