"""Licence notices within made-up documents."""

import textwrap
import time

import pytest

from patronage.llm.license_wordings import TEXTS, wordings
from patronage.llm.licenses import LicenseScanner, scan_licenses


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(tuple((name, tuple(texts)) for name, texts in wordings().items()))


def names(scanner, text):
    return [n[0] for n in scanner.notices(text, 0.15, 0.8)]


def test_every_wording_is_named(scanner):
    for name, texts in wordings().items():
        for text in texts:
            assert names(scanner, f"Some words before. {text}\nSome words after.") == [name], text


@pytest.mark.parametrize(
    "text, found",
    [
        ("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("Copyright (c) 2020 A. Example\n" + TEXTS["MIT"][0].replace("free of charge, ", ""), ["MIT"]),
        ("License: MIT", ["MIT"]),
        ('license = "Apache-2.0"', ["Apache-2.0"]),
        ("Code is MIT licensed.", ["MIT"]),
        ("All of it is BSD-3-Clause-licensed.", ["BSD-3-Clause"]),
        (TEXTS["LGPL-2.1"][0].replace("; ", ";\n"), ["LGPL-2.1"]),
        ("A lab of MIT has licensed the patent to others.", []),
        ("Released under the Apache License, Version 1.1.", []),
        ("We ask permission of the licensing board; no warranty is given.", []),
        ("", []),
    ],
)
def test_notices(scanner, text, found):
    assert names(scanner, text) == found


@pytest.mark.parametrize(
    "title, name", [("MIT License", "MIT"), ("BSD 2-Clause License", "BSD-2-Clause"), ("BSD 3-Clause License", "BSD-3-Clause"), ("ISC License", "ISC")]
)
def test_licence_file_with_title(scanner, title, name):
    # The copyright line is made up for the test.
    text = f"{title}\n\nCopyright (c) 2020, A. Example\n\n" + textwrap.fill(TEXTS[name][0], 78)
    assert names(scanner, text) == [name]


@pytest.mark.parametrize(
    "kind, version, name",
    [("", "Version 2, June 1991", "GPL-2.0"), ("", "Version 3, 29 June 2007", "GPL-3.0"), ("LESSER ", "Version 2.1, February 1999", "LGPL-2.1")],
)
def test_title_page(scanner, kind, version, name):
    title = f"    GNU {kind}GENERAL PUBLIC LICENSE\n       {version}\n\n"
    rest = (
        " Copyright (C) Free Software Foundation, Inc.\n Everyone is permitted to copy and distribute verbatim copies\n"
        " of this license document, but changing it is not allowed.\n\n  The licenses for most software are designed to take away "
        "your freedom. You can use the GNU Affero License or MIT licence instead.\n"
    )
    assert names(scanner, title + rest)[:1] == [name]


def test_long_licence_text_takes_seconds(scanner):
    # Made up: sentences that speak of licences but name none.
    text = " ".join(f"The licensee {k} shall keep the permission notice of warranty {k * 7} with the software." for k in range(5000))
    start = time.process_time()
    assert names(scanner, text) == []
    assert time.process_time() - start < 20


def test_spans_and_odd_rows(spark):
    rows = [(1, "é text.\nLicensed under CC BY-NC 4.0.\nend"), (2, None), (3, ""), (None, "Released under the MIT License.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert set(got) == {1, None} and rows[0][1][got[1].start : got[1].end] == "Licensed under CC BY-NC 4.0."
    assert got[1].differences == [] and scan_licenses(df.limit(0)).count() == 0
