"""Tests for PII detection and masking. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import re
from dataclasses import replace

from pyspark.sql import functions as F

from rollbook.llm.personal_data import DETECTORS, Detector, find_pii, pii_report
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    has_python_operator,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset, executed_plan, rows_of, read_table_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(doc_id, text):
    spans_per_rule = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_per_rule),
        hashlib.sha256(",".join(sum(spans_per_rule, [])).encode()).hexdigest(),
    )


def mask_texts(spark, texts):
    result = find_pii(documents(spark, list(enumerate(texts))))
    return [text for _, text in sorted(rows_of(result.select("doc_id", "masked_text")))]


def test_report_matches_reference_rules_without_python_udfs(spark, sample_dir):
    expected = [
        reference_pii_summary(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    report = pii_report(spark, sample_dir)
    assert any(row[1] for row in expected) and to_multiset(
        report.drop("spans")
    ) == to_multiset(expected)
    assert not has_python_operator(executed_plan(report))


def test_report_matches_reference_rules_on_fuzzed_input(spark, dice, tmp_path):
    fragments = [
        *"@.-+ _(é\U0001f600\n",
        *(
            "a@b.c",
            "x_y",
            "1.2.3.4",
            "255.0",
            "256",
            "0000000000012",
            "4111 1111 1111 1111",
            "4111111111111112",
        ),
        *("+1 (555) 010-0199", "+44 20", "7"),
    ]
    rows = [
        (doc_id, "".join(dice.choices(fragments, k=dice.randint(0, 25))))
        for doc_id in range(3000)
    ]
    report = pii_report(spark, write_documents(tmp_path, rows))
    assert to_multiset(report.drop("spans")) == to_multiset(
        [reference_pii_summary(*row) for row in rows]
    )


def test_validates_checksums_and_uses_context_for_ambiguous_patterns(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay GB82WEST12345698765432.": "pay [IBAN].",
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "BE68539007547034 EUR 20": "[IBAN] EUR 20",
        "BE68 5390 0754 7034 NO93 8601 1117 947": "[IBAN] [IBAN]",
        "pay GB83WEST12345698765432.": None,
        "my Amex is 3782 822463 10005": "my Amex is [SHORT_CARD]",
        "my Amex is 3782 822463 10006": None,
        "it reads 3782 822463 10005": None,
        "card order 3782 822463 10005": None,
        "Téléphone: (555) 010-0199": "Téléphone: [LOCAL_PHONE]",
        "call +1 (555) 010-0199": "call [PHONE]",
        "part 555-010-0199": None,
        "123-45-6789 is the SSN": "[SSN] is the SSN",
        "000-45-6789 is the SSN": None,
        'a token = "0123456789abcdef" here': "a [CREDENTIAL] here",
        "﻿\U0001f600 1.2.3.4@host.example﻿ and a@b.example": "﻿\U0001f600 [EMAIL]﻿ and [EMAIL]",
    }
    assert mask_texts(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_adjusts_score_but_never_drops_base_span(spark):
    rows = list(enumerate(["version 10.0.0.1", "at 10.0.0.1", "server 10.0.0.1"]))
    scores = find_pii(documents(spark, rows)).select("doc_id", "personal_spans.score")
    assert sorted(rows_of(scores)) == [(0, [0.5]), (1, [0.75]), (2, [1.0])]


def test_prefilters_skip_pattern_matching_on_plain_prose(spark):
    invalid_detectors = [
        replace(detector, pattern="(never closed") for detector in DETECTORS
    ]
    rows = [(1, "In 2019, 12 of the 340 pupils paid 4.50 each."), (1, ""), (None, None)]
    assert (
        rows_of(
            find_pii(documents(spark, rows), invalid_detectors).select("personal_spans")
        )
        == [([],)] * 3
    )


def test_prefilters_do_not_change_spans_or_scores(spark, dice):
    pii_samples = [
        *(
            "a@b.c",
            "1.2.3.4",
            "4111111111111111",
            "4-1-1-1 1-1-1-1 1-1-1-1 1-1-1-1",
            "+12345678",
            "+1(2)(3).4-5 678",
        ),
        *(
            "4222222222222",
            "(555)010-0199",
            "555.010.0199",
            "123-45-6789",
            "AKIA" + "Z" * 16,
            "TOKEN=abcdefghijkl",
        ),
        *(
            "secret : abcdefghijkl",
            *(f"NO{check_digits:02}ABCDEFGHIJK" for check_digits in range(100)),
        ),
    ]
    fragments = [*pii_samples[:14], *" \n.-+(:=@7Aé", "card ", "call ", "order "]
    texts = [
        *pii_samples,
        "",
        None,
        *("".join(dice.choices(fragments, k=dice.randint(1, 4))) for _ in range(1000)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    unfiltered_detectors = [
        replace(detector, screen=F.isnotnull) for detector in DETECTORS
    ]
    result, expected = (
        dict(rows_of(find_pii(docs, detectors, 0).select("doc_id", "personal_spans")))
        for detectors in (DETECTORS, unfiltered_detectors)
    )
    assert result == expected
    assert {span["kind"] for spans in result.values() for span in spans} == {
        detector.kind for detector in DETECTORS
    }


def test_detector_without_prefilter_scans_every_text(spark):
    result = find_pii(
        documents(spark, [(1, "ask Ada"), (2, None)]),
        [*DETECTORS, Detector("name", "Ada", 1)],
    )
    assert sorted(rows_of(result.select("doc_id", "masked_text"))) == [
        (1, "ask [NAME]"),
        (2, None),
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["7" * 200_000, "a" * 200_000, "1 " * 100_000, "+1" + " " * 200_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é a@b.example " * 20_000]
    assert mask_texts(spark, texts) == [*runs, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_edge_case_rows_and_empty_input(spark):
    result = find_pii(with_conflicting_columns(documents(spark, make_edge_case_rows())))
    assert to_multiset(result.select("doc_id", "masked_text")) == to_multiset(
        [row[:2] for row in make_edge_case_rows()]
    )
    assert all(spans == [] for (spans,) in rows_of(result.select("personal_spans")))
    assert rows_of(find_pii(documents(spark, []))) == []
