"""All addresses and numbers in this file are synthetic test data or published sample values."""

import random
import re

from cellarflow.llm import pii, queries
from tests.llm.support import assert_report_matches, load, find_reference_spans
from tests.support import plan_of


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(table, texts):
    docs = table("doc_id long, text string", *enumerate(texts))
    return [row.spans for row in sorted(pii.detect_pii(docs).drop("text").collect())]


def test_report_matches_reference_regexes_on_sample(spark, sample_dir):
    report = queries.personal_data_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(report))
    assert_report_matches(report, load(sample_dir, "documents"), REFERENCE_RULES)


def test_base_spans_match_reference_regexes_on_fuzzed_texts(table):
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(",
        "\n",
        "😀",
        "é",
        "0",
        "25",
        "255",
        "256",
        "007",
        "1.2.",
        "x@y.z",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "30569309025904",
        "+1 555 010 0199",
        "version ",
        "order ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "000000000000000000000001.2.3.4",
    ]
    for text, spans in zip(texts, find_pii_spans(table, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(text, REFERENCE_RULES), text


def test_validates_checksums_and_adjusts_scores_by_context(table):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "pay GB82 WEST 1234 5698 7654 33 now": [],
        "IBAN BE68 5390 0754 7034 EUR": [("iban", 1.0)],
        "MT84MALT011000012345MTLCAST001S": [("iban", 0.8)],
        "4111-1111-1111-1111": [("card", 0.7)],
        "4111-1111-1111-1112": [],
        "my Visa is 4111-1111-1111-1111": [("card", 1.0)],
        "advisable 4111-1111-1111-1111": [("card", 0.7)],
        "version 1.2.3.4": [("ip", 0.5)],
        "123-45-6789": [],
        "123-45-6789 is my SSN": [("us_ssn", 0.6)],
        "SSN 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "social insurance 046 454 286": [("ca_sin", 0.6)],
        "social insurance 046 454 287": [],
        "TÉLÉPHONE (555) 010-0199": [("local_phone", 0.6)],
        "call about order 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in find_pii_spans(table, expected)
    ]
    assert dict(zip(expected, actual, strict=True)) == expected


def test_redaction_replaces_spans_and_preserves_other_data(table):
    cases = [
        (None, None),
        ("", ""),
        ("nothing 12 here", "nothing 12 here"),
        ("😀 a@b.example\ufeffé 10.0.0.1", "😀 [EMAIL]\ufeffé [IP]"),
        ("10.0.0.1@mail.example, +1 555 010 0199.", "[EMAIL], [PHONE]."),
        ("a@1.2.3.4111 1111 1111 1111!", "[EMAIL]!"),
    ]
    rows = [(None, text, "kept", "too") for text, _ in cases * 2]
    docs = table("doc_id long, text string, spans string, `odd.name` string", *rows)
    assert pii.redact_pii(docs).collect() == [
        (None, text, "kept", "too") for _, text in cases * 2
    ]
    assert pii.detect_pii(docs).columns == docs.columns
    assert pii.redact_pii(docs.limit(0)).isEmpty()


def test_scans_long_texts_fully_without_catastrophic_backtracking(table):
    adversarial_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 150_000 + " ",
        "+1" + " " * 300_000,
    ]
    texts = [f"{text} x last@mail.example" for text in adversarial_texts] + [
        "😀 a@b.example " * 20_000
    ]
    *adversarial_spans, dense_spans = find_pii_spans(table, texts)
    assert [spans[-1].end for spans in adversarial_spans] == [
        len(text) for text in texts[:-1]
    ]
    assert [span.start for span in dense_spans] == list(range(2, len(texts[-1]), 14))
    assert (
        pii.redact_pii(table("text string", [texts[-1]])).first().text
        == "😀 [EMAIL] " * 20_000
    )
