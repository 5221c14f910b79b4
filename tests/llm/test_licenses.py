"""Tests for license detection, using synthetic notices with wording not seen in training."""

from __future__ import annotations

import re

import pytest

from gustlake.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from gustlake.llm.queries import license_notices
from gustlake.llm.tables import read_table
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_text

LICENSE_NOTICES = {
    "Our little library comes to you under the MIT licence.": "MIT",
    "You may use all of it under the Apache License, Version 2.0, as you like.": "Apache",
    "THIS TOOL IS COVERED BY THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL",
    "The bindings fall under the GNU Lesser General Public License.": "LGPL",
    "Photo by a reader, licensed CC BY-SA 4.0": "CC-BY-SA",
    "Photo by a reader, licensed CC BY 4.0": "CC-BY",
    "These notes are shared under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "(c) 1999 Somebody. All rights reserved.": "proprietary",
    "Licensed under the Wobbly Widget License.": UNKNOWN,
    "This project is released under the Harbour Community License.": UNKNOWN,
}

NON_LICENSE_TEXTS = [
    "He lost his driving license last year.",
    "She went to MIT after a general strike by the public sector.",
    "Der Zug fährt mit der Bahn ab.",
    "The table was reserved for all of us.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(make_documents_df(spark, []))


def test_classifies_unseen_notices_and_ignores_non_license_text(spark, model):
    actual = scan_licenses(
        make_documents_df(spark, enumerate([*LICENSE_NOTICES, *NON_LICENSE_TEXTS])),
        model,
    )
    assert_rows(actual.select("doc_id", "license"), enumerate(LICENSE_NOTICES.values()))


def test_locates_notices_in_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    filler = "Filler words. " * 200_000
    rows = [
        (1, None),
        (2, ""),
        *[(3, f"😀\n\n{notice}\n{random_text(1, 9)}")] * 2,
        (None, filler + notice),
    ]
    actual = scan_licenses(make_documents_df(spark, rows), model)
    assert_rows(
        actual.select("doc_id", "paragraph", "start", "end", "license"),
        [
            *[(3, 2, 3, 3 + len(notice), "MIT")] * 2,
            (None, 0, 0, len(filler + notice), "MIT"),
        ],
    )
    for rows_without_text in ([], rows[:2]):
        assert scan_licenses(
            make_documents_df(spark, rows_without_text), model
        ).isEmpty()


def test_query_matches_regex_search(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    expected = [
        (doc_id, line_no, True)
        for doc_id, text in collect_rows(
            read_table(spark, dataset_dir, "documents").select("doc_id", "text")
        )
        for line_no, line in enumerate(text.split("\n"))
        if re.search("(?i)(licensed|released) under|all rights reserved", line)
    ]
    actual = license_notices(spark, dataset_dir)
    assert_rows(actual.selectExpr("doc_id", "paragraph", "license = family"), expected)
