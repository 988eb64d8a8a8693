"""Tests for license digests under formatting and wording changes. The copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm.known_licenses import APACHE_HEADER, FULL_TEXTS, MIT
from cohortvalue.llm.licenses import read_license_folder, scan_licenses
from cohortvalue.llm.queries import license_scan
from tests.llm.support import (
    add_conflicting_columns,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.support import assert_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}

# Location of the published license texts on Debian-based systems, and the SPDX identifier of each file.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def rewrap_text(text, width):
    """Rewrap each paragraph to the given width, leaving paragraphs with a copyright line unchanged."""
    return "\n\n".join(
        (
            paragraph
            if re.search(r"Copyright [(\[]", paragraph)
            else textwrap.fill(" ".join(paragraph.split()), width)
        )
        for paragraph in text.split("\n\n")
    )


def scan(spark, texts, catalog=None):
    return sorted(scan_licenses(make_corpus(spark, texts), catalog).collect())


def test_detects_license_notices_in_sample_corpus(spark, data_dir):
    expected = [
        (
            row["doc_id"],
            ",".join(
                sorted(
                    {
                        NOTICES[line]
                        for line in row["text"].split("\n")
                        if line in NOTICES
                    }
                )
            ),
        )
        for row in read_rows(data_dir, "documents")
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows(license_scan(spark, data_dir).select("doc_id", "licenses"), expected)


def test_license_matching_ignores_formatting_but_not_wording(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"]
    one_line = " ".join(MIT.split())
    variants = [
        (
            "MIT",
            f"MIT Licence\r\n\r\nCopyright © 2031 Ada Example\r\n\r\n{MIT.upper()}",
        ),
        (
            "MIT",
            textwrap.indent(
                f"(C) 1999-2004 Example Ltd.\n{textwrap.fill(MIT, 33)}", " * "
            ),
        ),
        (
            "MIT",
            "Copyright 2020 Bo Sample. "
            + one_line.replace('"', "”").replace("sublicense", "sub-licence"),
        ),
        (
            "BSD-3-Clause",
            f"Copyright (c) <year> <owner>\nAll rights reserved.\n{bsd.replace('HOLDER', 'OWNER')}",
        ),
        (
            "BSD-3-Clause",
            bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace(" AND ", " & "),
        ),
        ("Apache-2.0", textwrap.indent(APACHE_HEADER.replace("http", "https"), "# ")),
    ]
    altered = [
        MIT.replace("free of charge", "for a fee"),
        MIT + " Not for resale.",
        "Not released under MIT.",
    ]
    rows = scan(spark, [text for _, text in variants] + altered)
    expected = [(True, [license_id]) for license_id, _ in variants] + [
        (False, [])
    ] * len(altered)
    assert [(row.is_license_text, row.licenses) for row in rows] == expected


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES / name).exists() for name in SYSTEM_LICENSE_IDS),
    reason="no published texts here",
)
def test_long_licenses_match_regardless_of_line_wrapping(spark):
    cases = []
    for name, license_id in SYSTEM_LICENSE_IDS.items():
        text = (SYSTEM_LICENSES / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        variants = [
            text,
            terms,
            textwrap.indent(text, " * "),
            text.replace("\n", "\r\n"),
        ]
        cases += [
            ([license_id], variant)
            for variant in (
                *variants,
                *(rewrap_text(text, width) for width in (61, 100, 10_000)),
            )
        ]
        cases.append(([], text.replace(" and ", " or ", 1)))
    rows = scan(spark, [text for _, text in cases])
    assert [row.licenses if row.is_license_text else [] for row in rows] == [
        expected for expected, _ in cases
    ]


def test_digest_ignores_list_markers_and_addresses_but_not_versions(spark):
    terms = "Everyone is permitted to copy this under section 7. You must: a) ask, and (b) wait. See version 2. Thanks."
    publisher = "Copyright (C) 1989, 1991 Free Software Foundation, Inc.,\n {} Example Street, Sampletown\n"
    variants = [
        terms,
        terms.replace("a) ", "1. "),
        *(textwrap.fill(terms, width) for width in range(10, 70)),
    ]
    variants += [publisher.format(number) + terms for number in (5, 71)]
    notices = [
        "Licensed under GPL 2.\nMore.",
        "Licensed under GPL 3.\n",
        "Licensed under GPL 4.\n",
    ]
    rows = scan(spark, [*notices, terms.replace("version 2", "version 3"), *variants])
    assert [row.licenses for row in rows[:3]] == [
        ["GPL-2.0-only"],
        ["GPL-3.0-only"],
        [],
    ]
    assert (
        {row.text_digest for row in rows[4:]}
        == {rows[4].text_digest}
        != {rows[3].text_digest}
    )


def test_normalization_strips_leading_copyright_paragraph(spark):
    headers = [
        "Copyright Example Corp. 2020\n\n",
        "The MIT License\n\nCopyright Example Corp.\n",
        "Copyright (c) 2020 Example Corp., Ada Sample and\nall the other contributors\n\n",
        " * Copyright Example Corp.\n * All rights reserved.\n *\n",
    ]
    reference_digest = hashlib.sha256(
        "".join(filter(str.isalnum, MIT.lower())).encode()
    ).hexdigest()
    added_term = "Copyright Example Corp.\n\nNot for resale.\n\n"
    *rows, altered = scan(spark, [header + MIT for header in (*headers, added_term)])
    assert [(row.is_license_text, row.licenses) for row in rows] == [
        (True, ["MIT"])
    ] * len(headers)
    assert [row.text_digest == reference_digest for row in rows] == [
        True,
        False,
        True,
        True,
    ] and not altered.is_license_text


def test_catalog_accepts_digest_only_entries(spark):
    entry = ("House-2.0", None, scan(spark, ["Do as you please."])[0].text_digest)
    catalog = create_literal_table(
        spark,
        [entry, ("Blank", None, None)],
        "license_id string, text string, digest string",
    )
    assert [
        row.licenses for row in scan(spark, ["DO AS\nYOU PLEASE", None], catalog)
    ] == [["House-2.0"], []]


def test_scan_handles_embedded_notices_and_edge_case_rows(spark):
    wrapped = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International Licence"
    texts = [
        None,
        "",
        f"{generate_text(300_000, 1)}\nreleased under the mit license\n{generate_text(9, 2)}\n\n{wrapped}\n",
        "A note.\n// SPDX-License-Identifier: MPL-2.0\nCopyright 2024 Example Ltd. All rights reserved.",
    ]
    documents = make_corpus(spark, texts)
    rows = sorted(
        scan_licenses(
            add_conflicting_columns(documents.union(documents), "licenses", "lines")
        ).collect()
    )
    assert [row.text_digest for row in rows[:2]] == [hashlib.sha256().hexdigest()] * 2
    assert [row[2:] for row in rows] == [
        (False, [], None),
        (False, [], None),
        (False, ["CC-BY-SA-4.0", "MIT"], "copyleft"),
        (False, ["LicenseRef-All-Rights-Reserved", "MPL-2.0"], "proprietary"),
    ]


def test_scan_supports_custom_catalog(spark, tmp_path):
    for name, text in {
        "House-1.0": "Do as you please.",
        "House-1.1": "Do as you please!",
        "Blank": "--\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    rows = scan(
        spark, ["DO AS\nYOU PLEASE", ""], read_license_folder(spark, str(tmp_path))
    )
    assert [row[2:] for row in rows] == [
        (True, ["House-1.0", "House-1.1"], "other"),
        (False, [], None),
    ]
    empty_catalog = create_literal_table(spark, [], "license_id string, text string")
    assert (
        scan(spark, [MIT], empty_catalog)[0].licenses == []
        and scan(spark, [], empty_catalog) == []
    )
