"""Licence scan: disguised copies of a whole text are found, changed ones aren't."""

from inkwell.llm.licences import known_licences, scan_licences

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

SCHEMA = "doc_id long, text string, license string"


def scan(spark, texts, known=None):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    return [(r.license, r.notices) for r in scan_licences(docs, known_licences(spark, known)).orderBy("doc_id").collect()]


def test_copies_in_any_dress_are_found(spark):
    dressed = "/* Copyright (c) 2031 Made-up Name <x@y.z>\n * " + MIT.upper().replace("\n", "\r\n * ") + " */"
    joined = "MIT License\n© 2020 Someone\nAll rights reserved.\n" + " ".join(MIT.split()).replace('"', "``")
    texts = [MIT, dressed, joined, MIT.replace("sublicense", "sublicence"), MIT.replace("sell", "rent"), MIT + " Also, no.", None, "", "?!"]
    assert [name for name, _ in scan(spark, texts)] == ["MIT"] * 4 + [None] * 5


def test_notices_are_single_lines(spark):
    texts = ["Story.\nreleased under the mit licence\nMore.\nLicensed under CC BY-NC 4.0.", "We released under the MIT License a bird.",
             "Licensed under the Apache License, Version 2.0."]
    assert scan(spark, texts) == [(None, ["CC-BY-NC-4.0", "MIT"]), (None, []), ("Apache-2.0", ["Apache-2.0"])]


def test_own_licences_long_texts_repeats_and_no_rows(spark):
    own = spark.createDataFrame([("House-1", "Do what the organisation says. " * 20_000)], "license string, text string")
    text = "do what the ORGANIZATION says\n" * 20_000
    assert scan(spark, [text, text], own) == [("House-1", [])] * 2
    assert scan(spark, []) == []
    shared = spark.createDataFrame([(1, MIT, ""), (1, "x", ""), (None, MIT, "")], SCHEMA)
    got = scan_licences(shared, known_licences(spark)).collect()
    assert sorted((r.doc_id or 0, r.license or "") for r in got) == [(0, "MIT"), (1, ""), (1, "MIT")]
