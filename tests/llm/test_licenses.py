"""Tests that the license classifier generalizes to unseen notices and labels other text unknown."""

import re

import pytest

from starsift.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan

# Synthetic notices and hard negatives. None of them is a template or a training example.
HELD_OUT = [
    ("Apache", "# This project is LICENSED under the Apache License (version 2.0)!"),
    ("MIT", "Copyright 2020 Jo Doe, released under the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this "
        "software and associated files, to deal in the software\nwithout restriction",
    ),
    ("BSD", "// SPDX-License-Identifier: BSD-3-Clause-Clear"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    (
        "LGPL",
        "Our library is licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    ("AGPL", "The server is licensed under the GNU Affero General Public License."),
    ("MPL", "Code licensed under the Mozilla Public License version 2.0 or later"),
    ("CC-BY", "Photo licensed under CC BY 4.0."),
    ("CC-BY-SA", "Content is licensed under CC BY-SA 4.0 unless noted."),
    ("CC-BY-NC", "Figures: licensed under CC BY-NC 4.0."),
    (
        "public-domain",
        "Free and unencumbered software released into the public domain.",
    ),
    ("proprietary", "(c) 2019 Example Ltd. ALL RIGHTS RESERVED."),
    ("unknown", "He lost his license and was released under supervision."),
    ("unknown", "The general public may reserve all the rooms."),
    ("unknown", "Apache helicopters of version 2.0 flew over MIT."),
    ("unknown", "Sie kam mit dem Zug und ging mit uns."),
    ("unknown", "Licensed under the Frobnicator Community Agreement."),
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 30)} mit the and of to.\n{generate_text(-seed, 9)}."
        for seed in range(200)
    ]
    return train_license_model(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))


def test_classifies_held_out_notices_by_license_family(spark, model):
    texts = [
        f"{generate_text(1, 25)}.\n{text}\n\n{generate_text(2, 9)}"
        for _, text in HELD_OUT
    ]
    result = scan_licenses(documents(spark, enumerate(texts)), model)
    assert [row.license for row in sorted(result.collect())] == [
        family for family, _ in HELD_OUT
    ]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_scans_every_paragraph_of_edge_case_rows(spark, model):
    two_notices = (
        "All rights reserved.\n"
        + f"{generate_text(5, 20)}.\n" * 5000
        + "Released under the MIT License."
    )
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (1, two_notices), (1, two_notices), (None, two_notices)],
        )
    )
    rows = scan_licenses(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 3 and keeps_clashing_columns(rows)
    for row in rows:
        confirmed = [
            (finding.paragraph, finding.family)
            for finding in row.findings
            if finding.confirmed
        ]
        assert confirmed == (
            [(0, "proprietary"), (5001, "MIT")] if row.text == two_notices else []
        )
        assert row.licenses == [family for _, family in confirmed]


def test_paragraph_without_features_defaults_to_unknown(model):
    assert model.families[0] == "unknown" and model.intercepts[0] == max(
        model.intercepts
    )


def test_empty_input_trains_on_templates_only(spark):
    docs = documents(spark, [])
    custom_model = train_license_model(
        docs, {"house": ["Shared under the house rules of sharing"]}
    )
    assert (
        custom_model.families == ["unknown", "house"]
        and scan_licenses(docs, custom_model).collect() == []
    )
