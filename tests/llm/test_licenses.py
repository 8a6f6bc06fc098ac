"""License scans."""

from __future__ import annotations

import re

import pytest

from tidings.llm.licenses import BASE_PHRASES, document_licenses, rules, scan


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0", "apache"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0", "gpl"}),
    ("GNU General Public License as published; either version 2, or later", {"gpl"}),
    ("GNU General Public License, version 2 or (at your option) any later version", {"gpl-2.0-or-later", "gpl"}),
    ("GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("SPDX-License-Identifier: GPL-3.0-or-later", {"gpl-3.0-or-later"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0", "cc-by"}),
    ("Creative Commons Attribution-ShareAlike 4.0 International", {"cc-by-sa-4.0"}),
    ("Released under the MIT License.", {"mit"}),
    ("GPLv3", {"gpl-3.0"}),
    ("GPL3", {"gpl-3.0"}), ("LGPL2.1", {"lgpl-2.1"}), ("AGPL3", {"agpl-3.0"}), ("FDL1.3", {"gfdl-1.3"}), ("GPLv 2", {"gpl-2.0"}),
    ("SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
    ("SPDX-License-Identifier: ISC", {"isc"}), ("SPDX-License-Identifier: Zlib", {"zlib"}),
    ("SPDX-License-Identifier: Unlicense", {"unlicense"}), ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("SPDX-License-Identifier: (Apache-2.0 OR ISC OR MIT)", {"apache-2.0", "isc", "mit"}),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", {"apache-2.0", "mit"}),
    ("He went to MIT. License plates are issued by the state", {"mit"}),
    ("the general public may license the common area; open the database by cc", set()),
    ("", set()), (None, set()),
])
def test_labels(text, labels):
    assert {d.label for d in scan(text)[1]} == labels


def test_there_are_hundreds_of_rules():
    assert len({r for found in rules().values() for r in found}) > 300


def test_places_of_base_phrases(spark, tmp_path):
    rows = [(1, "x MIT-License; y mit license CC,BY", "l"), (1, "x MIT-License; y mit license CC,BY", "l"), (None, "gnu general  public\nlicense", None),
            (2, None, "l"), (3, "", "l"), (4, "mit été license", "l"), (5, "word " * 50_000 + "apache license", "l"), (6, "mit mit license", "l")]
    spark.createDataFrame(rows, "doc_id long, text string, labels string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_licenses(spark, str(tmp_path)).collect()

    def expected(i, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
                    if words[k:k + len(phrase.split())] == phrase.split())
        return (i, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))

    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(str, (tuple(r[c] for c in columns) for r in got))) == sorted(str(expected(i, t)) for i, t, _ in rows)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_licenses(spark, str(tmp_path)).collect() == []


def test_a_long_text_full_of_names():
    names = ["GNU General Public License version 3", "Apache License 2.0", "MIT license", "some other words"]
    n_words, found = scan("\n".join(names * 20_000))
    assert n_words == 20_000 * sum(len(re.findall("[A-Za-z0-9]+", name)) for name in names)
    assert sum(d.base for d in found) == 60_000
    assert sum(d.label == "gpl-3.0" for d in found) == 20_000
