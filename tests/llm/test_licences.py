"""Tests for licence detection on phrasings not seen in training. The surrounding text is synthetic."""

import math
import random
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapdock.llm import queries
from snapdock.llm.licence_model import extract_features, train_licence_model, tokenize
from snapdock.llm.licence_templates import FAMILIES
from snapdock.llm.licences import PARAGRAPH_END, classify_paragraphs, scan_licences
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    stored,
    table,
)

LICENCE_STATEMENTS = {
    "Code samples on this page come under the MIT licence.": "mit",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including rights': "mit",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our toolkit is offered under the ISC license.": "isc",
    "Copyright 2020 Example Ltd. Licensed under the Apache License, Version 2.0 (the License).": "apache",
    "Files are covered by the Mozilla Public License 2.0.": "mpl",
    "The game ships under the GNU General Public License, version 2.": "gpl",
    "This library is covered by the GNU Lesser General Public License.": "lgpl",
    "The server is provided under the GNU Affero General Public License v3.": "agpl",
    "Photo by A. Person, CC BY 2.0.": "cc-by",
    "Content is available under Creative Commons Attribution-ShareAlike 3.0.": "cc-by-sa",
    "Republish under CC BY-ND 4.0.": "cc-by-nd",
    "Slides: CC BY-NC-SA 4.0": "cc-by-nc",
    "This photograph is in the public domain. This work is in the public domain.": "public-domain",
    "© 2024 Example Inc. All rights reserved.": "proprietary",
    "© 2024 Beispiel GmbH. Alle Rechte vorbehalten.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He lost his license after the race.",
    "The Apache were a people of the south-west.",
    "She studied at MIT and later worked for the general public.",
    "All the rights of the tenants were reserved for a later hearing.",
    "Licensed under the Frobnicate Open License, version 1.",
    "Send it by mail and cc the team.",
    "The software is free and the source of the river is public.",
    "This is not released under the MIT License.",
    "The fonts aren't covered by the Apache License or the BSD License.",
    "Yesterday's lecture was about the GNU General Public License.",
    "This work is not in the public domain.",
]
SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model():
    return train_licence_model()


def test_classifies_unseen_phrasings_and_rejects_hard_negatives(spark, model):
    filler = " ".join(generate_words(random.Random(0), 60))
    texts = [*LICENCE_STATEMENTS, *NON_LICENCE_TEXTS, *EDGE_CASE_TEXTS]
    texts += [
        f"{filler}\n{filler} {text} {filler}"
        for text in (*LICENCE_STATEMENTS, *NON_LICENCE_TEXTS)
    ]
    families = [*LICENCE_STATEMENTS.values(), *["unknown"] * len(NON_LICENCE_TEXTS)]
    rows = index_by_id(scan_licences(documents(spark, texts), model))
    expected = [*families, *["unknown"] * len(EDGE_CASE_TEXTS), *families]
    assert [(text, rows[n]["family"]) for n, text in enumerate(texts)] == list(
        zip(texts, expected)
    )


def test_detected_licences_match_sample_statements(spark, sample_dir):
    rows = index_by_id(queries.document_licences(spark, sample_dir))
    docs = stored(sample_dir, "documents")
    expected = {
        d["doc_id"]: sorted(f for line, f in SAMPLE_LINES.items() if line in d["text"])
        for d in docs
    }
    assert {
        doc_id: row["families"] for doc_id, row in rows.items()
    } == expected and any(expected.values())


def test_handles_paragraphs_duplicates_and_column_name_conflicts(spark, model):
    wrapped = "Intro\n\nReleased under\nthe MIT\nLicense.\n\nAll rights reserved."
    rows = [
        (1, wrapped),
        (2, wrapped),
        (2, wrapped),
        (None, "word " * 200_000 + "\nAll rights reserved."),
    ]
    docs_df = table(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("family", "words", "gram")}
    )
    actual = index_by_id(scan_licences(docs_df, model))
    assert (
        actual[1]["families"] == ["mit", "proprietary"]
        and actual[None]["paragraph_no"] == 1
    )
    assert actual[2] == {**actual[1], "doc_id": 2}
    assert scan_licences(table(spark, []), model).collect() == []


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    docs_df = documents(
        spark, ["Redistribution and use in source and binary forms are permitted"]
    )
    (prediction,) = classify_paragraphs(docs_df, model).collect()
    assert (
        prediction.family == "bsd"
        and prediction.similarity < 0.8
        and not prediction.confirmed
    )


def test_scan_plan_has_no_python_operators(spark, sample_dir, model):
    result_df = scan_licences(queries.read_table(spark, sample_dir, "documents"), model)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "MapInArrow", "ExistingRDD")
    )


def test_handles_wrapped_dual_licence_and_partly_negated_notices(spark, model):
    cases = {
        textwrap.fill(FAMILIES["mit"].notices[0], 30, subsequent_indent=" * "): ["mit"],
        "You may use this under the MIT License or the Apache License.": [
            "apache",
            "mit",
        ],
        "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": ["bsd", "gpl"],
        "It is no longer offered under the GNU GPL. It is now released under the ISC License.": [
            "isc"
        ],
        "These files are not tested, and we never use them. Licensed under the BSD License.": [
            "bsd"
        ],
        "Text: CC BY-SA 4.0.\nPictures: CC BY 2.0.": ["cc-by", "cc-by-sa"],
    }
    rows = index_by_id(scan_licences(documents(spark, [*cases, *cases]), model))
    assert [rows[n]["families"] for n in range(len(cases))] == list(cases.values())
    assert all(
        rows[n]["family"] == rows[n + len(cases)]["family"] in rows[n]["families"]
        for n in range(len(cases))
    )


def test_classifies_full_licence_texts_and_ignores_cross_references(spark, model):
    families = {
        "Apache": ["apache"],
        "BSD": ["bsd", "proprietary"],
        "CC0": ["public-domain"],
        "GPL": ["gpl"],
    }
    families |= {"LGPL": ["lgpl"], "MPL": ["mpl"], "Artistic": [], "GFDL": []}
    files = [
        file
        for name in families
        for file in Path("/usr/share/common-licenses").glob(f"{name}*")
    ]
    if not files:
        pytest.skip("this system has no licence texts")
    rows = index_by_id(
        scan_licences(documents(spark, [file.read_text() for file in files]), model)
    )
    expected = {file.name: families[file.name.split("-")[0]] for file in files}
    assert {file.name: rows[n]["families"] for n, file in enumerate(files)} == expected
    assert [rows[n]["family"] for n in range(len(files))] == [
        [*labels, "unknown"][0] for labels in expected.values()
    ]


def test_probabilities_match_reference_scorer(spark, model):
    texts = [
        "\n\n".join(LICENCE_STATEMENTS),
        "\n".join(NON_LICENCE_TEXTS),
        " ".join(LICENCE_STATEMENTS),
        *EDGE_CASE_TEXTS,
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for paragraph_no, paragraph in enumerate(re.split(PARAGRAPH_END, text or "")):
            ngrams = extract_features(tokenize(paragraph)) & model.weights.keys()
            for class_index, family in enumerate(model.classes):
                score = model.bias[class_index] + sum(
                    model.weights[ngram][class_index] for ngram in ngrams
                )
                if score >= 0 and family != "unknown" and ngrams & model.cues:
                    expected[doc_id, paragraph_no, family] = 1 / (1 + math.exp(-score))
    actual = classify_paragraphs(documents(spark, texts), model).collect()
    assert {row[:3]: row.probability for row in actual} == pytest.approx(expected)
