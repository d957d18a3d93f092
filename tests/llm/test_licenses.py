"""Compare the license join against brute-force scoring of every block and template pair."""

import random
import re
from itertools import pairwise

import pytest

from tagloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tagloom.llm.licenses import WORD_PATTERN, scan_licenses
from tagloom.llm.queries import license_report
from tests.llm.support import write_table, documents, generate_text, words
from tests.support import collect_sorted_tuples


def split(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def brute_force_matches(text, threshold):
    doc_words = split(text)
    for start in range(0, len(doc_words), 32):
        block_bigrams = set(pairwise(doc_words[start : start + 65]))
        for label, notice in TEMPLATES:
            notice_words = split(notice)
            containment = len(block_bigrams & set(pairwise(notice_words))) / len(
                set(pairwise(notice_words))
            )
            offsets = [
                i
                for i in range(start, start + 32)
                if doc_words[i : i + len(notice_words)] == notice_words
            ]
            if containment >= threshold:
                yield start, label, notice, containment, offsets


def perturbed_notices(seed):
    """Generate synthetic text containing license notices with random words replaced or dropped."""
    rng, parts = random.Random(seed), []
    for template in rng.choices(TEMPLATES, k=4):
        parts += words(rng.randrange(70), rng.random())
        parts += [
            rng.choices([w, "the", ""], [14, 1, 1])[0] for w in template.text.split()
        ]
    return rng.choice(" \n").join(parts)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    texts = {seed: perturbed_notices(seed) for seed in range(120)}
    actual = scan_licenses(
        documents(spark, texts.items()), threshold=threshold
    ).collect()
    expected = {
        doc_id: sorted(brute_force_matches(text, threshold))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == expected
    assert any(
        containment < 1
        for matches in expected.values()
        for *_, containment, _ in matches
    )


def test_license_report_handles_edge_cases(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "Released UNDER the\nMIT-License; cc by nc, CC_BY_NC."),
        (4, "mit license the under"),
        (5, "under the mit licenseé, under the mİt license"),
        (6, "GNU General Public License"),
        (6, "GNU General Public License"),
        (7, generate_text(100_000, 1) + " Apache License, Version 2.0"),
        (8, "cc by nc " * 500),
        (None, "cc by nc"),
    ]
    input_dir = write_table(documents(spark, rows), tmp_path, "documents")
    assert collect_sorted_tuples(license_report(spark, input_dir)) == [
        (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (4, 4, 0, None, None, "", "", 0.0),
        (5, 8, 0, None, None, "", "", 0.0),
        (6, 4, 0, None, None, "", "gpl", 1.0),
        (6, 4, 0, None, None, "", "gpl", 1.0),
        (7, 100_005, 1, 100_000, 100_000, "apache-2", "apache-2", 1.0),
        (8, 1500, 500, 0, 1497, "cc-by-nc", "cc-by-nc", 1.0),
    ]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("text", ["single", "word " * 33])
def test_rejects_templates_with_invalid_word_count(spark, text):
    with pytest.raises(ValueError, match="2 to 32 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("odd", text)])
