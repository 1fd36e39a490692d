"""Test PII detection. All names, addresses and numbers here are fictitious."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from rollwright.llm import pii, spans
from rollwright.llm.pii_candidates import CERTAIN_KINDS, find_candidates
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows


def is_luhn_valid(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + n % 2))))
            for n, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_scan(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    for kind, (pattern, is_valid) in rules.items():
        for match in re.finditer(pattern, text):
            if is_valid(match[0], re.sub("[^0-9]", "", match[0])):
                yield kind, *match.span()


def test_high_confidence_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"a@@..-+ (é٣\n",
        "1.",
        "25.",
        "256",
        "0007",
        "4111",
        "1111",
        "+49 ",
        "b.c",
        "_%",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        actual = [span[:3] for span in find_candidates(text) if span[3]]
        assert actual == list(reference_pii_scan(text))
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(CERTAIN_KINDS)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1 ", "Aa ", "f:", "a[at]b.c", "AB12 "]
)
def test_scan_avoids_quadratic_time_on_repetitive_input(unit):
    start_time = time.process_time()
    list(find_candidates(unit * 60_000))
    assert time.process_time() - start_time < 5


def test_classifier_redacts_pii_and_preserves_clean_text(spark):
    cases = {
        "😀 mail jo@example.com or +1 (202) 555-0147": "😀 mail [email] or [phone]",
        "Dear Anna Schmidt, hello": "Dear [name], hello",
        "ask Mrs. Quill Varnish about it": "ask Mrs. [name] about it",
        "call me on (202) 555-0147 today": "call me on [phone] today",
        "write to jo [at] example [dot] com": "write to [email]",
        "SSN: 123-45-6789, born 1980-02-03": "SSN: [national_id], born [birth_date]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [iban] now",
        "who lives at 12 Imaginary Street.": "who lives at [address].",
    }
    clean_texts = [
        "see GB00 WEST 1234 5698 7654 32",
        "invoice 2025550147",
        "on 1980-02-03",
        "in Central Park",
        "Big Data",
    ]
    cases |= {text: text for text in clean_texts}
    rng = random.Random(1)
    filler_rows = [
        (n, " ".join(f"Z{word}" for word in generate_text(rng, 8).split()))
        for n in range(100, 400)
    ]
    candidates_df = pii.find_candidate_spans(
        create_documents_df(spark, [*enumerate(cases), *filler_rows])
    )
    model = pii.train_pii(candidates_df)
    assert_same_rows(
        spans.redact_spans(pii.classify_spans(candidates_df, model)),
        [*enumerate(cases.values()), *filler_rows],
    )
    assert all(0.5 < reliability < 1 for reliability in model.reliabilities.values())


def test_adversarial_labeller_gets_low_reliability(spark):
    docs_df = create_documents_df(
        spark, [(n, f"{n} mail me{n}@example.com") for n in range(200)]
    )
    model = pii.train_pii(
        pii.find_candidate_spans(docs_df),
        {**pii.LABELLERS, "contrary": ("false", "true")},
    )
    assert (
        model.reliabilities["contrary"] < 0.1 and model.reliabilities["context"] > 0.95
    )


def test_span_summary_handles_edge_case_rows(spark):
    pii_text = "10.0.0.1 a@b.co"
    rows, expected = make_edge_case_rows(pii_text), []
    for doc_id, doc_text in rows:
        start = (doc_text or "").find(pii_text)
        serialized_spans = (
            f"email:{start + 9}:{start + 15},ip:{start}:{start + 8}"
            if start >= 0
            else ""
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, int(start >= 0), int(start >= 0), 0, 0, digest, serialized_spans)
        )
    assert_same_rows(
        spans.summarise_spans(
            pii.find_pii(create_documents_df(spark, rows)), CERTAIN_KINDS, by_kind=True
        ),
        expected,
    )
