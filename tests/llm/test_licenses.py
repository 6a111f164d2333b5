"""Tests for the licence classifier on held-out notices."""

import numpy as np
import pytest

from pulseloom.llm import queries
from pulseloom.llm.license_notices import generate_labelled_paragraphs
from pulseloom.llm.licenses import CLASSES, Passages, scan_licenses, train_model
from tests.llm.support import documents, make_prose, records, values

HELD_OUT = {
    "Our fonts are offered to everyone under the MIT licence.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "You may modify it, as it is distributed under the terms of the GNU Lesser General Public "
    "License.": ["LGPL"],
    "The server is published under the GNU Affero General Public License v3.": ["AGPL"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photos on this site are shared under CC BY-SA 4.0": ["CC-BY-SA"],
    "Text is available under CC BY 4.0.": ["CC-BY"],
    "© 2021 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "Licensed under the Frobnicator Community License, Version 2.0.": ["unknown"],
    "This work is licensed under the Walrus License.": ["unknown"],
    "My cousin studied at MIT and reserved a table.": [],
    "The Apache server was released last year.": [],
}


@pytest.fixture(scope="module")
def model():
    background_texts = [make_prose(seed, 1 + seed % 50) for seed in range(800)]
    return train_model(list(generate_labelled_paragraphs(background_texts, 200, 0)))


def test_classifies_held_out_text_as_family_unknown_or_no_license(spark, model):
    predicted = values(
        scan_licenses(documents(spark, list(HELD_OUT)), model), "licenses"
    )
    assert dict(zip(HELD_OUT, predicted)) == HELD_OUT


def test_held_out_accuracy_and_calibration(model):
    examples = list(
        generate_labelled_paragraphs(
            [make_prose(-n, 1 + n % 25) for n in range(1, 400)], 60, 1
        )
    )
    passages = Passages([text.encode() for text, _ in examples])
    unsplit_indexes = np.flatnonzero(
        np.bincount(passages.paragraph_no)[passages.paragraph_no] == 1
    )
    probabilities = model.probabilities(passages, unsplit_indexes)
    labels = [
        CLASSES.index(examples[paragraph_no][1])
        for paragraph_no in passages.paragraph_no[unsplit_indexes]
    ]
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert accuracy >= 0.95
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.03)


def test_detects_notices_inside_long_paragraphs(spark, model):
    filler = make_prose(7, 5_000).replace("\n", " ")
    text = f"first\n\n{filler} Released under the MIT License. {filler}\nAll rights reserved."
    (notices,) = values(scan_licenses(documents(spark, [text]), model), "notices")
    assert [(notice["paragraph"], notice["family"]) for notice in notices] == [
        (2, "MIT"),
        (3, "proprietary"),
    ]


def test_detects_all_supplied_notices_without_false_positives(
    spark, corpus_dir, corpus
):
    phrases_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = records(queries.license_scan(spark, corpus_dir))
    expected = [
        [
            family
            for family, phrase in phrases_by_family.items()
            if phrase in corpus[doc_id]["text"]
        ]
        for doc_id in sorted(corpus)
    ]
    assert any(expected) and [row["licenses"] for row in rows] == expected
