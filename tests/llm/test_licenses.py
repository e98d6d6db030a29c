"""Test that license detection ignores formatting but requires every word to match. Copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from deskmart.llm.license_catalog import ALL_RIGHTS_RESERVED, license_texts
from deskmart.llm.licenses import known_digests, scan_licenses
from deskmart.llm.queries import document_licenses
from tests.llm.support import (
    create_documents_df,
    document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, records

FULL_TEXTS = dict(reversed(list(license_texts())))
MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
ISC = FULL_TEXTS["ISC"]

LICENSE_DETECTION_CASES = {
    "titled": (
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019 Nobody Ltd.\r\n{MIT}",
        "MIT",
        "text",
    ),
    "commented": (
        textwrap.indent(textwrap.fill(MIT.upper(), 31), " * "),
        "MIT",
        "text",
    ),
    "respelled": (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        "MIT",
        "text",
    ),
    "renumbered": (
        f"© Nobody\nAll rights reserved.\n{BSD}".replace("1.", "(a)")
        .replace("2.", "*")
        .replace("holder", "owner"),
        "BSD-3-Clause",
        "text",
    ),
    "above code": (
        textwrap.indent(MIT, "# ", lambda _: True) + "\nprint(1)",
        "MIT",
        "paragraph",
    ),
    "altered": (ISC.replace("with or without fee", "without fee"), None, None),
    "extended": (f"{ISC} Not for resale.", None, None),
    "notice": (
        f"{generate_text(30, 1)}\nThis file is distributed under the terms of the GNU GPLv2.",
        "GPL-2.0-only",
        "line",
    ),
    "tag": (
        "int x;\n// SPDX-License-Identifier: LGPL-2.1-or-later",
        "LGPL-2.1-or-later",
        "line",
    ),
    "long name": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.",
        "CC-BY-SA-4.0",
        "text",
    ),
    "denied": ("Not licensed under the MIT License.", None, None),
    "other version": ("Licensed under the Apache License, Version 1.1.", None, None),
    "reserved": (
        "Hello.\nCopyright 2020 Nobody. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
}

# Location of the long license texts on Debian-based systems, and the SPDX identifier of each file.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-2.0": "MPL-2.0",
}


@pytest.fixture(scope="module")
def known(spark):
    return known_digests(spark)


@pytest.fixture(scope="module")
def scanned(spark, known) -> dict[str, tuple]:
    docs = create_documents_df(
        spark, make_documents(text for text, *_ in LICENSE_DETECTION_CASES.values())
    )
    detections = collect_by_key(
        scan_licenses(docs, known), "doc_id", "license", "scope"
    )
    return {
        case: detections[doc_id] for doc_id, case in enumerate(LICENSE_DETECTION_CASES)
    }


@pytest.mark.parametrize("case", LICENSE_DETECTION_CASES)
def test_detects_expected_license_and_scope(scanned, case):
    assert scanned[case] == LICENSE_DETECTION_CASES[case][1:]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_detects_long_licenses_with_and_without_appendix(spark, known):
    expected = {}
    for filename, license_id in LONG_LICENSES.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(
            f"{text}\nCopyright 2024 Nobody".upper().replace("LICENSE ", "LICENCE "),
            "// ",
        )
        expected |= dict.fromkeys([text, terms, reformatted], license_id) | {
            text.replace(" any ", " no ", 1): None
        }
    actual = collect_by_key(
        scan_licenses(
            create_documents_df(spark, make_documents(expected)), known
        ).filter("scope = 'text'"),
        "doc_id",
        "license",
    )
    assert [actual.get(doc_id) for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_prefers_license_grant_over_all_rights_reserved_and_lists_all_matches(
    spark, known
):
    text = "All rights reserved.\nReleased under the MIT licence\nLicense: ISC"
    result = scan_licenses(
        create_documents_df(spark, make_documents([text])), known
    ).first()
    assert (result.license, result.licenses) == (
        "ISC",
        ["ISC", ALL_RIGHTS_RESERVED, "MIT"],
    )


def test_custom_license_directory_extends_catalog(strained_spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse it within the organisation."
    )
    docs = create_documents_df(
        strained_spark,
        make_documents(["Copyright 2024 Nobody\nUSE IT, WITHIN THE ORGANIZATION!"]),
    )
    assert (
        scan_licenses(docs, known_digests(strained_spark, str(tmp_path)))
        .first()
        .license
        == "House-1.0"
    )


def test_detects_license_notices_in_sample_data(spark, sample_dir):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    actual = collect_by_key(document_licenses(spark, sample_dir), "doc_id", "licenses")
    for row in read_table_rows(sample_dir):
        lines = {" ".join(line.split()) for line in row["text"].split("\n")}
        assert actual[row["doc_id"]] == ",".join(
            sorted(notices[line] for line in lines & notices.keys())
        )


def test_returns_one_result_per_edge_case_row(spark, known):
    rows = [
        *make_edge_case_documents(),
        *[document(None, MIT)] * 2,
        document(1008, MIT),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(create_documents_df(spark, rows)), known
    )
    no_match = {"license": None, "scope": None, "licenses": []}
    mit_match = {"license": "MIT", "scope": "text", "licenses": ["MIT"]}
    expected = (
        {"doc_id": row["doc_id"]} | (mit_match if row["text"] == MIT else no_match)
        for row in rows
    )
    assert_same_rows(records(result_df), expected)


def test_handles_empty_input(spark, known):
    assert scan_licenses(create_documents_df(spark, []), known).count() == 0
