"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import pii, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, sha256, add_extra_columns


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        d * (1 + index % 2) for index, d in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


KEY_START, KEY_END = (
    f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
)
TEXT_FRAGMENTS = [
    *"@.+- ()_%a0İ😀٣\n:",
    "1.2",
    "255.",
    "256",
    "007.",
    "a@b.c",
    "+1",
    "4111",
    "1111 1111",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "0000", "4111111111111111"]), max_size=25
    ).map("".join)
)
def test_anchor_based_search_matches_reference_scan(text):
    assert [
        s for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS
    ] == reference_scan(text)


@pytest.mark.parametrize(
    "kind, marked",
    [
        ("spelled_email", "write to «jo.doe [AT] example [dot] org» today"),
        ("ipv6", "from «2001:db8::8a2e:370:7334»."),
        ("adjoining_card", "«4111111111111111» 1234567890123456"),
        ("adjoining_phone", "«+1 (202) 555-0143» 1234 568"),
        ("local_phone", "Phone: «(202) 555-0143»."),
        ("street_address", "lives at «221b Old Baker Street», London"),
        ("url_login", "postgres://«admin:hunter2»@localhost/db"),
        ("secret", 'API_KEY = "«0123456789abcdef»"'),
        ("iban", "IBAN: «GB82 WEST 1234 5698 7654 32» and so on"),
        ("iban", "pay to «GB82WEST12345698765432» BY MONDAY"),
        ("iban", "(«GB82 WEST 1234 5698 7654 32» 12 EUR)"),
        ("access_key", f"id «AKIA{'X' * 16}», region none"),
        ("access_key", f"clone with «ghp_{'x' * 36}»."),
        ("bearer_token", "Authorization: Bearer «made1up.made2up.made3up»."),
        (
            "private_key",
            f"a «{KEY_START}\nProc-Type: none\n\n{'x' * 64}\nxx==\n{KEY_END}» b",
        ),
        ("private_key", f"«{KEY_START}\n{'x' * 64}\n{'y' * 64}»\nThe paste ends here."),
        ("ssn", "my social security number is «078-05-1120»."),
        ("account", "Account no. «1234-5678-90»"),
        ("passport", "passport number: «X1234567»"),
    ],
)
def test_detects_additional_pii_kinds_from_cues(kind, marked):
    text = marked.replace("«", "").replace("»", "")
    assert pii.find_spans(text) == [(kind, marked.index("«"), marked.index("»") - 1)]


@pytest.mark.parametrize(
    "text",
    [
        "meet @noon at 12:30:45, see std::vector and version 1.2.3 or 1.2.3.456",
        "IBAN: GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, card 4111111111111112",
        "the token: something plain; take account of 3 roads, 2 Broad Streets and a hotel. 1234567",
        "GB83WEST12345698765432 fails its check, and DE36000000000000000 is too short",
        f"the bearer of news, a bearer nonchalantly-overconfident, SLOVAKIA{'X' * 16}, ghp_short",
        f"a key opens with {KEY_START} on a line; -----BEGIN PUBLIC KEY-----\n{'x' * 64}",
        "https://example.org:8080/a and a saxophone 1234567",
    ],
)
def test_near_matches_produce_no_false_positives(text):
    assert pii.find_spans(text) == []


ADVERSARIAL_FRAGMENTS = [
    "a",
    "1",
    "1.",
    "a@",
    "+1",
    "f:",
    "token=",
    "://a:",
    "[at]a",
    "xoxb-",
    "sk_live_",
]


@pytest.mark.parametrize(
    "unit", [*ADVERSARIAL_FRAGMENTS, "bearer ", "DE11 ", KEY_START]
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    pii.find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_query_reports_base_spans_for_every_document(spark, corpus, texts):
    result = queries.personal_data(spark, corpus).collect()
    assert len(result) == len(texts) and any(row.n_email for row in result)
    for row in result:
        spans = reference_scan(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    text = "😀 root@10.0.0.1, +44 20 7946 0000"
    redacted = "😀 <EMAIL>, <PHONE>"
    docs = add_extra_columns(
        documents(spark, [*make_edge_case_rows(), (99, text)]), "pii"
    )
    expected = add_extra_columns(
        documents(spark, [*make_edge_case_rows(), (99, redacted)]), "pii"
    )
    assert_rows_equal(pii.redact(docs), expected.collect())
    assert_rows_equal(
        pii.detect(docs).select("doc_id", pii.format_spans("pii")),
        [
            *((doc_id, "") for doc_id, _ in make_edge_case_rows()),
            (99, "email:2:15,ip:7:15,phone:17:33"),
        ],
    )
    assert pii.redact(pii.detect(documents(spark, []))).isEmpty()
