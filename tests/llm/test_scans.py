"""Tests for license and secret scanning. All credentials, names and hosts are fake."""

import random
import re

import pytest

from shoplake.llm import licenses, secrets
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    documents_with_invalid_ids,
)
from tests.support import collect_by_key

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 2
FAKE_SECRET = "Made/Up+0" * 4


@pytest.mark.parametrize("percent", [50, licenses.CONTAINMENT_PERCENT, 100])
def test_license_template_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    notices = [
        apply_random_edits(rng, text.split(), rng.randrange(3))
        for _, text in licenses.LICENSE_TEMPLATES * 4
    ]
    texts = {
        n: " ".join(random_words(rng, rng.randrange(99)) + words + random_words(rng, n))
        for n, words in enumerate(notices)
    }
    texts |= EDGE_CASE_TEXTS | {
        500: "x " * 100_000
        + "CC-BY_cc by mit\nLICENSE; mit licensed émit license \u212acc by"
    }
    actual = collect_by_key(
        licenses.scan_licenses(
            documents_with_invalid_ids(spark, texts), percent=percent
        ),
        "doc_id",
        "mentions",
        "matches",
    )
    assert actual == {
        doc_id: (
            brute_force.mentions(text, licenses.LICENSE_PHRASES),
            brute_force.template_matches(text, licenses.LICENSE_TEMPLATES, percent),
        )
        for doc_id, text in texts.items()
    }
    assert actual[500][0] == [(100_000, "cc-by"), (100_002, "cc-by"), (100_004, "mit")]


def test_detects_reworded_notice_without_license_name(spark):
    notice = "# Redistribution and use in source or binary form,\n# with or without modification, are permitted\n"
    docs = documents(
        spark,
        {1: notice + "# provided that the following conditions are met:", 2: notice},
    )
    assert collect_by_key(licenses.match_templates(docs), "doc_id", "label") == {
        1: "bsd"
    }


def test_strong_secret_spans_match_regex_reference_and_are_redacted(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "API_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "\U0001f600",
        "\ufeff",
    ]
    fragments += ["0123abcd", "AKIA", "MADEUP0", "token="]
    texts = dict(enumerate("".join(rng.choices(fragments, k=60)) for _ in range(300)))
    texts |= EDGE_CASE_TEXTS | {
        500: "é 0123456789abcdef " * 5000,
        501: "token=secret: swallowed_by_the_first_match",
    }
    docs = documents_with_invalid_ids(spark, texts)
    spans_by_doc = collect_by_key(secrets.find_secrets(docs), "doc_id", "spans")
    assert {
        doc_id: [(s.kind, s.start, s.end) for s in spans if s.strong]
        for doc_id, spans in spans_by_doc.items()
    } == {doc_id: brute_force.strong_secrets(text) for doc_id, text in texts.items()}

    redacted = collect_by_key(
        secrets.redact_secrets(docs), "doc_id", "text", *CONFLICTING_COLUMNS
    )
    for doc_id, text in texts.items():
        secret_positions = {
            pos for span in spans_by_doc[doc_id] for pos in range(span.start, span.end)
        }
        masked = text and "".join(
            "\x01" if pos in secret_positions else char for pos, char in enumerate(text)
        )
        assert redacted[doc_id] == (
            masked and re.sub("\x01+", secrets.REDACTION, masked),
            *CONFLICTING_COLUMNS,
        )


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "pwd=tiger": [],
        f"{FAKE_SECRET} pwd=tiger": [],
        "user=scott host=db.example": [],
        "user=scott\npwd=tiger\nhost=db.example": ["account", "password", "host"],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}": ["access", "opaque"],
        "mysql://db.example/shop 0123456789abcdef": ["service", "hex"],
        "user=scott\n \npwd=tiger": [],
        "user=scott\n[other]\npwd=tiger": [],
        "user=scott"
        + " " * secrets.MAX_LINK_DISTANCE
        + "pwd=tiger": ["account", "password"],
        "pwd=tiger" + " " * (secrets.MAX_LINK_DISTANCE + 1) + "user=scott": [],
    }
    spans_by_doc = collect_by_key(
        secrets.find_secrets(documents(spark, dict(enumerate(cases)))),
        "doc_id",
        "spans",
    )
    assert [
        [span.kind for span in spans_by_doc[doc_id]] for doc_id in range(len(cases))
    ] == list(cases.values())


@pytest.mark.parametrize(
    "operator", [licenses.scan_licenses, secrets.find_secrets, secrets.redact_secrets]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, {})).collect() == []
