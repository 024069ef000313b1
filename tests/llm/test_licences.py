"""Tests for licence detection on wordings unseen in training. All notices and holders are synthetic."""

import re
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest

from kinemill.llm import jobs
from kinemill.llm.licence_matching import HASH_MULTIPLIER
from kinemill.llm.licence_templates import FAMILIES
from kinemill.llm.licences import LicenceClassifier, scan_licences
from tests.comparing import to_records
from tests.llm.licence_samples import (
    STANDARD_NOTICES,
    NEGATED_NOTICES,
    NON_NOTICES,
    NOTICES,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents,
    read_table_rows,
    table,
)

PARAPHRASED_NOTICES = {
    "This project is RELEASED UNDER THE MIT LICENCE, see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "The library is licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Text licensed under CC BY-NC-SA 2.5.": "CC-BY-NC",
    "Figures are licensed under CC BY 3.0": "CC-BY",
    "Copyright 1999 Example Ltd. All rights reserved.": "proprietary",
    "# SPDX-License-Identifier: BSD-2-Clause": "BSD",
}
NON_LICENCE_TEXTS = [
    "Tables are reserved for all guests, who have the same rights.",
    "He got his driving license while at MIT.",
    "The general was released under guard, in public.",
    "The Apache helicopter, version 2, is licensed for export.",
    "Licensed under the Example Community License, version 7.",
    "This work is not licensed under the Apache License, Version 2.0.",
]
INJECTED_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "licensed under the GNU General Public License": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, supplied):
    return LicenceClassifier.fit(spark.read.parquet(f"{supplied}/documents.parquet"))


def run_licence_scan(spark, model, texts):
    docs = table(spark, "documents", make_documents(texts))
    return to_records(scan_licences(docs.coalesce(1), model))


def plain_words(text):
    words = re.findall(
        r"[0-9]+|[^\0-@\[-`{-\xbf\u2000-\u2fff]+", text.encode().lower().decode()
    )
    words = (
        "1" if re.fullmatch("[0-9]+", word) and word != "0" else word for word in words
    )
    return [
        re.sub("^licen[cs]es?$", "license", re.sub("gplv$", "gpl", word))
        for word in words
    ]


def reference_probabilities(model, words):
    """Compute calibrated class probabilities for the words using Python integers and a dict lookup."""
    multiplier = int(HASH_MULTIPLIER)
    ngram_weights = dict(zip(model.grams.to_pylist(), model.weights))

    def hash_word(word):
        terms = (
            byte * pow(multiplier, i % 64 + 1, 2**64)
            for i, byte in enumerate(word.encode())
        )
        return (total := sum(terms) % 2**64) ^ total >> 32

    hashes = list(map(hash_word, words))
    ngrams = {
        *hashes,
        *((left * multiplier + right) % 2**64 for left, right in pairwise(hashes)),
    }
    odds = np.exp(
        sum(
            (ngram_weights[ngram] for ngram in ngrams if ngram in ngram_weights),
            model.bias.astype(float),
        )
    )
    slope, intercept = model.calibration
    odds[0] = (odds[0] / odds[1:].sum()) ** slope * np.exp(intercept) * odds[1:].sum()
    return odds / odds.sum()


def reference_paragraph_probabilities(model, paragraph):
    sentences = filter(None, map(plain_words, re.split(r"[.!?][ \t-\r]", paragraph)))
    windows = [
        s[start : start + 24]
        for s in sentences
        for start in range(0, max(len(s) - 12, 1), 12)
    ]
    return min(
        (reference_probabilities(model, words) for words in windows or [[]]),
        key=lambda probs: probs[0],
    )


def test_scan_detects_exactly_the_injected_notices(spark, any_corpus):
    expected = {
        row["doc_id"]: sorted(
            family
            for notice, family in INJECTED_NOTICES.items()
            if notice in (row["text"] or "")
        )
        for row in read_table_rows(any_corpus, "documents")
    }
    actual = to_records(jobs.licence_scan(spark, any_corpus))
    assert len(actual) == len(read_table_rows(any_corpus, "documents"))
    assert {row["doc_id"]: row["licences"] for row in actual} == expected


def test_classifies_standard_notices_by_family(spark, model):
    family_by_text = {
        text: family for family, texts in STANDARD_NOTICES.items() for text in texts
    }
    actual = [
        row["licences"] for row in run_licence_scan(spark, model, list(family_by_text))
    ]
    assert actual == [[family] for family in family_by_text.values()]


def test_detects_paraphrased_notices_in_long_paragraphs(spark, model):
    filler = generate_text(2_000, 0).replace("\n", " ")
    actual = run_licence_scan(
        spark,
        model,
        [f"first\n\n{filler} {text} {filler}" for text in PARAPHRASED_NOTICES],
    )
    assert [row["licences"] for row in actual] == [
        [family] for family in PARAPHRASED_NOTICES.values()
    ]
    assert {notice["paragraph"] for row in actual for notice in row["notices"]} == {2}


def test_rejects_near_misses_negations_and_unknown_licences(spark, model):
    assert [
        row["licences"] for row in run_licence_scan(spark, model, NON_LICENCE_TEXTS)
    ] == [[]] * len(NON_LICENCE_TEXTS)


def test_detects_multiple_licences_per_document(spark, model):
    (row,) = run_licence_scan(
        spark, model, ["All rights reserved.\nSPDX-License-Identifier: MIT\n" * 2]
    )
    assert row["licences"] == ["MIT", "proprietary"]
    assert [notice["similarity"] for notice in row["notices"]] == [1] * 4


def test_detects_multiple_notices_per_line(spark, model):
    family_by_text = PARAPHRASED_NOTICES | INJECTED_NOTICES
    pairs = list(permutations(family_by_text, 2))
    actual = [
        row["licences"]
        for row in run_licence_scan(spark, model, [" ".join(pair) for pair in pairs])
    ]
    assert dict(zip(pairs, actual)) == {
        pair: sorted(set(map(family_by_text.get, pair))) for pair in pairs
    }


def test_detects_notices_across_line_breaks(spark, model):
    expected = {
        f"first\n\n{text[:i]}{line_break}{text[i + 1 :]}": [family]
        for text, family in (PARAPHRASED_NOTICES | INJECTED_NOTICES).items()
        for i in range(len(text))
        for line_break in ("\n", "\r\n # ")
        if text[i] == " "
    }
    expected |= {
        text.replace(" ", "\n"): [family]
        for text, family in PARAPHRASED_NOTICES.items()
    }
    expected |= {text.replace(" ", "\n"): [] for text in NON_LICENCE_TEXTS}
    actual = [row["licences"] for row in run_licence_scan(spark, model, list(expected))]
    assert dict(zip(expected, actual)) == expected


def test_handles_shared_prefixes_and_per_notice_negation(spark, model):
    texts = [
        "Licensed under the MIT License or the Apache License, Version 2.0.",
        "Released under the MIT License, not the BSD license.",
        "All rights reserved. This work is not\nlicensed under the Apache License, Version 2.0.",
        "Licensed under the Apache",
        "License, Version 2.0.",
    ]
    actual = [row["licences"] for row in run_licence_scan(spark, model, texts)]
    assert actual == [["Apache", "MIT"], ["MIT"], ["proprietary"], [], []]


def test_probabilities_sum_to_one_and_have_low_log_loss(model):
    probs = model.probabilities([*PARAPHRASED_NOTICES, "", generate_text(80, 5)])
    labels = [
        model.classes.index(name)
        for name in [*PARAPHRASED_NOTICES.values(), "unknown", "unknown"]
    ]
    assert probs.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert -np.log(probs[range(len(labels)), labels]).mean() < 0.25


def test_scan_meets_recall_and_precision_thresholds(spark, model):
    family_by_text = {
        text: family for family, texts in NOTICES.items() for text in texts
    }
    actual = [
        row["licences"]
        for row in run_licence_scan(spark, model, [*family_by_text, *NON_NOTICES])
    ]
    true_positives = sum(
        licences == [family]
        for licences, family in zip(actual, family_by_text.values())
    )
    assert true_positives >= 0.9 * len(family_by_text)
    assert true_positives >= 0.93 * sum(map(len, actual))


def test_rejects_negated_notices(spark, model):
    assert [
        row["licences"] for row in run_licence_scan(spark, model, NEGATED_NOTICES)
    ] == [[]] * len(NEGATED_NOTICES)
    affirmative_notices = [
        "You may not use this file except under the MIT License.",
        "It is not finished, and is released under the MIT License.",
        "No longer under the GPL but licensed under the MIT License.",
    ]
    assert [
        row["licences"] for row in run_licence_scan(spark, model, affirmative_notices)
    ] == [["MIT"]] * 3


def test_ignores_cross_references_in_full_licence_texts(spark, model):
    def make_full_text(family):
        citation = (
            "You may convey a copy under the terms of the GNU General Public License."
        )
        return f"{STANDARD_NOTICES[family][1]} us.\n\n{FAMILIES[family].signatures[-1]}.\n\n{citation}\n"

    texts = [
        make_full_text("LGPL"),
        make_full_text("AGPL"),
        make_full_text("LGPL") + make_full_text("GPL"),
    ]
    actual = [row["licences"] for row in run_licence_scan(spark, model, texts)]
    assert actual == [["LGPL"], ["AGPL"], ["GPL", "LGPL"]]


def test_probabilities_match_reference(model):
    paragraphs = (
        [text for texts in NOTICES.values() for text in texts]
        + NEGATED_NOTICES
        + NON_NOTICES
    )
    paragraphs += [
        f"{generate_text(n_words, 0)} License: MIT {generate_text(30, 1)}"
        for n_words in range(20, 30)
    ]
    paragraphs = [text.replace("\n", " ") for text in paragraphs + EDGE_CASE_TEXTS[1:]]
    expected = [
        reference_paragraph_probabilities(model, paragraph) for paragraph in paragraphs
    ]
    assert model.probabilities(paragraphs) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_scan_matches_reference_for_each_licence_name(spark, model):
    wordings = [
        "Take it under {}",
        "Critics of the {} argue",
        "It is not under {}",
        "Photo, {}",
    ]
    cases = [
        (wording.format(name), family)
        for family, templates in FAMILIES.items()
        for name in templates.names
        for wording in wordings
    ]
    texts = [
        f"{generate_text(i % 50, i)}.\n{line}. {generate_text(5, i)}"
        for i, (line, _) in enumerate(cases)
    ]
    expected = []
    for line, family in cases:
        predicted = model.classes[
            reference_probabilities(model, plain_words(line)).argmax()
        ]
        expected.append([family] if predicted == family and " not " not in line else [])
    assert [
        row["licences"] for row in run_licence_scan(spark, model, texts)
    ] == expected
    assert len(cases) / 3 < sum(map(len, expected)) < 2 * len(cases) / 3


def test_tied_probabilities_resolve_to_unknown():
    texts = pa.array(["Released under the MIT License."], pa.large_string())
    ((notice,),) = LicenceClassifier().find(texts).to_pylist()
    assert notice["probability"] == pytest.approx(1 / (len(FAMILIES) + 1))
    assert not notice["confirmed"]
