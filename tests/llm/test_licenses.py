"""Tests for the license classifier on held-out paragraphs. Copyright holders and products are fictional."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    uses_python_workers,
    load_sample_texts,
)
from traitmill.llm.license_texts import labelled_paragraphs
from traitmill.llm.licenses import (
    LicenseModel,
    detect_document_licenses,
    classify_license_paragraphs,
)
from traitmill.sources.small_tables import literal_frame

HELD_OUT_PARAGRAPHS = {
    "Widgetry is open source and distributed under the MIT licence.": "MIT",
    " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and "
    "associated\n * documentation files, to deal in the Software without restriction, including the rights": "MIT",
    "Copyright 2020 Nobody Ltd. All rights reserved. Provided under the Apache License 2.0": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our code is published under the GNU General Public License v2 or later.": "GPL",
    "The toolkit is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the terms of the GNU Affero General Public License.": "AGPL",
    "These files are subject to the Mozilla Public License 1.1.": "MPL",
    "Photo by Nobody, licensed under CC BY 2.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "THE DATASET IS RELEASED UNDER CC BY-NC-SA 4.0!": "CC-BY-NC",
    "The figures are released under CC0.": "Public-Domain",
    "© 1999 Nobody & Sons. All Rights Reserved.": "Proprietary",
    "He left MIT to work on a helicopter.": "unknown",
    "The Apache people live in the south-west.": "unknown",
    "You need a license to fish in public waters.": "unknown",
    "Released under the Zlib License.": "unknown",
    "Some tables are reserved, and all guests have rights.": "unknown",
}
SAMPLE_LINES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "Proprietary",
    "MIT License": "MIT",
    "CC BY-NC": "CC-BY-NC",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenseModel.standard(spark)


def test_classifies_held_out_paragraphs_and_labels_hard_negatives_unknown(spark, model):
    assert not set(HELD_OUT_PARAGRAPHS) & {text for _, text in labelled_paragraphs()}
    licenses = detect_document_licenses(
        make_corpus(spark, list(HELD_OUT_PARAGRAPHS)), model
    )
    assert not uses_python_workers(licenses)
    assert (
        dict(
            zip(
                HELD_OUT_PARAGRAPHS,
                (row.license for row in collect_by_id(licenses).values()),
                strict=True,
            )
        )
        == HELD_OUT_PARAGRAPHS
    )


def test_scans_all_paragraphs_of_long_text_and_labels_edge_cases_unknown(spark, model):
    dual_licensed_text = f"{random_text(1, 30_000)}.\nReleased under the MIT License.\r\n{random_text(2, 50)}\n\nLicense: GPLv3"
    docs = make_corpus(spark, [dual_licensed_text, *EDGE_CASE_TEXTS])
    dual_licensed_row, *edge_case_rows = collect_by_id(
        detect_document_licenses(docs, model)
    ).values()
    assert dual_licensed_row.families == ["GPL", "MIT"]
    assert {
        (row.license, len(row.families), row.probability) for row in edge_case_rows
    } == {("unknown", 0, None)}
    confirmed = (
        classify_license_paragraphs(docs, model)
        .filter("confirmed")
        .select("paragraph", "family")
    )
    assert sorted(confirmed.collect()) == [(1, "MIT"), (3, "GPL")]
    assert detect_document_licenses(make_corpus(spark, []), model).count() == 0


def test_detected_licenses_match_those_declared_in_sample_documents(spark, model):
    texts = load_sample_texts()
    expected = {
        n: sorted(family for line, family in SAMPLE_LINES.items() if line in text)
        for n, text in texts.items()
    }
    assert {
        n: row.families
        for n, row in collect_by_id(
            detect_document_licenses(make_corpus(spark, texts), model)
        ).items()
    } == expected


def test_custom_model_requires_template_match_to_confirm_prediction(spark):
    rows = [("House", f"Shared under the house rules, edition {n}") for n in range(40)]
    rows += [("unknown", f"The house has {n} rooms") for n in range(40)] + [
        (None, "no label"),
        ("House", None),
    ]
    training_df = literal_frame(spark, rows, "family string, text string")
    model = LicenseModel.fit(
        training_df, [("House", "shared under the house rules")], max_examples=70
    )
    docs = make_corpus(
        spark, ["Shared under the house rules.", "Shared under rules, edition 3"]
    )
    actual = classify_license_paragraphs(docs, model)
    assert [(row.family, row.confirmed) for row in collect_by_id(actual).values()] == [
        ("House", True),
        ("House", False),
    ]
    with pytest.raises(ValueError, match="no labelled paragraph"):
        LicenseModel.fit(training_df.limit(0), [])
