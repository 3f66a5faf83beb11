from __future__ import annotations

import random

import pytest

from bankstrata.llm.licence_scan import LicenceModel, document_licences, scan_licences
from bankstrata.llm.licence_templates import (
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_texts,
    with_colliding_columns,
)
from tests.support import get_physical_plan, to_sorted_tuples

# Synthetic examples with phrasing that does not appear in the training data.
HELD_OUT_EXAMPLES = {
    "This project is made available under the MIT licence, so enjoy it.": ["MIT"],
    "Copyright 2019 Jo Example. All rights reserved. Use is governed by a BSD license.": [
        "BSD"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': [
        "Apache"
    ],
    "You may copy it under the GNU Lesser General\nPublic License, version 3 or later.": [
        "LGPL"
    ],
    "The server is covered by the GNU Affero General Public License.": ["AGPL"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL"
    ],
    "Photo by Jo Example (CC BY-SA 4.0)": ["CC-BY-SA"],
    "Shared as CC BY-NC-ND 3.0": ["CC-BY-NC-ND"],
    "Articles carry a Creative Commons Attribution 4.0 International License.": [
        "CC-BY"
    ],
    "© 2021 Beispiel GmbH. ALLE RECHTE VORBEHALTEN.": ["all-rights-reserved"],
    "Copyright (c) 2020 Example Inc. All rights reserved.": ["all-rights-reserved"],
    "Er kam mit dem Zug und ging mit ihr.": [],
    "The general told the public that his fishing license had expired.": [],
    "An Apache helicopter was seen over the reserved area.": [],
    "Human rights matter to all of us.": [],
}
SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "all-rights-reserved",
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenceModel.train(spark)


def test_classifies_held_out_notices_without_false_positives(spark, model):
    assert (
        dict(
            to_sorted_tuples(
                scan_licences(documents(spark, enumerate(HELD_OUT_EXAMPLES)), model),
                "text",
                "licences",
            )
        )
        == HELD_OUT_EXAMPLES
    )


def test_predictions_on_new_paragraphs_are_accurate_and_calibrated(spark, model):
    examples = generate_labelled_paragraphs(TEMPLATES, per_family=20, seed=99)
    docs = documents(spark, [(0, paragraph, family) for family, paragraph in examples])
    results = (
        scan_licences(docs, model)
        .selectExpr("source", "get(notices, 0) AS notice")
        .collect()
    )
    assert sum(
        (notice.family if notice else UNKNOWN) == family for family, notice in results
    ) > 0.97 * len(results)
    predictions = [
        (notice.probability, notice.family == family)
        for family, notice in results
        if notice
    ]
    assert sum(probability for probability, _ in predictions) == pytest.approx(
        sum(is_correct for _, is_correct in predictions), rel=0.05
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    scanned = scan_licences(
        documents(spark, [(1, "Affero or AGPL or SPDX or Affero General")]), model
    )
    assert to_sorted_tuples(
        scanned, "notices.family", "notices.is_confirmed", "licences"
    ) == [(["AGPL"], [False], [])]


def test_scans_edge_cases_and_long_texts_without_python_udf_or_shuffle(spark, model):
    long_text = f"Released under the MIT License.\n\n{generate_text(random.Random(1), 50_000)}.\nLicensed under CC BY 4.0."
    docs = with_colliding_columns(
        documents(spark, [(1, None), (2, ""), (None, long_text), (None, long_text)]),
        "notices",
        "word",
    )
    scanned = scan_licences(docs, model)
    dual_licence_row = (None, ["CC-BY", "MIT"], "mine")
    assert to_sorted_tuples(scanned, "doc_id", "licences", "row") == [
        dual_licence_row,
        dual_licence_row,
        (1, [], "mine"),
        (2, [], "mine"),
    ]
    assert not any(
        node in get_physical_plan(scanned) for node in ("Exchange", "Python")
    )
    assert scan_licences(documents(spark, []), model).collect() == []


def test_sample_licences_match_notice_lines(spark, sample_dir):
    expected = [
        (
            doc_id,
            sorted({family for line, family in SAMPLE_LINES.items() if line in text}),
        )
        for doc_id, text in read_sample_texts(sample_dir)
    ]
    assert (
        to_sorted_tuples(document_licences(spark, sample_dir), "doc_id", "licences")
        == expected
    )
