"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import re

from crewmap.llm.personal_data import find_personal_data
from crewmap.llm.queries import build_span_report
from tests.llm.corpus import make_documents_df, edge_case_documents
from tests.support import values


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    doubled = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in PATTERNS.items()
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_anchor_based_detection_matches_regex_scan(spark):
    rng = random.Random(3)
    fragments = [
        *"@@..+- ()_é𝔁İ\n",
        "Ab",
        "x.y",
        "0",
        "1.",
        "25",
        "256",
        "007.",
        "555",
        "4111 1111",
        "11111111",
    ]
    fragments += ["a@b.c", "+47 ", "1.2.3.4", "4111-1111-1111-1111"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(3000)]
    rows += [
        *edge_case_documents(),
        (-1, "1" * 6000 + ".1.1.1 " + "0" * 6000 + ".0.0.1"),
    ]
    actual = values(
        find_personal_data(make_documents_df(spark, rows, "Personal_Spans")),
        "text",
        "personal_spans",
    )
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert [
            span for span in spans if span["kind"] in PATTERNS
        ] == reference_pii_spans(text), text
    assert {span["kind"] for _, spans in actual for span in spans} == set(PATTERNS)


def test_redacts_pii_by_keyword_and_url_scheme_and_preserves_clean_text(spark):
    redactions = {
        "Mail Kim [at] example [dot] org.": "Mail <SPELLED_EMAIL>.",
        "mailto:kim%40example.org": "mailto:<SPELLED_EMAIL>",
        "see ftp://kim:hunter2@host/x": "see ftp://<LOGIN>@host/x",
        "https://kim:pw@example.org/": "https://<LOGIN>/",
        "Tel: (555) 010-0000.": "Tel: <DIAL>.",
        "IBAN: GB82 WEST 1234 5698 7654 32 please": "IBAN: <IBAN> please",
        "SSN 123-45-6789, account no. 1234.56.78901": "SSN <SSN>, account no. <ACCOUNT>",
        'ø MY_TOKEN = "0a1b2c3d4e5f" +1 (555) 010-0000': 'ø MY_TOKEN = "<SECRET>" <PHONE>',
    }
    clean_texts = [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "a token gesture, secret ingredients",
        "v3.1 @home",
    ]
    clean_texts += ["", None]
    rows = list(enumerate([*redactions, *clean_texts]))
    actual = dict(
        values(
            find_personal_data(make_documents_df(spark, rows)), "text", "redacted_text"
        )
    )
    assert actual == redactions | {text: text for text in clean_texts}


def test_secret_is_single_span_regardless_of_length_or_first_digit_position(spark):
    secrets = [
        "a1" * 50_000,
        "x" * 100_000 + "7",
        "pass-phrase!" * 300 + "9z==",
        "abc12345",
    ]
    rows = list(enumerate(f"token={secret}... or so" for secret in secrets))
    # Each keyword here is followed by a long run with no digits, which must be scanned only once.
    rows += [(-1, "token-" * 200_000), (-2, "token=" + "-" * 500_000)]
    pii_df = find_personal_data(make_documents_df(spark, rows)).orderBy("doc_id")
    expected_spans = [
        [{"kind": "secret", "start": 6, "end": 6 + len(secret)}] for secret in secrets
    ]
    assert values(pii_df, "personal_spans") == [[], [], *expected_spans]
    assert set(values(pii_df.where("doc_id >= 0"), "redacted_text")) == {
        "token=<SECRET>... or so"
    }


def test_span_report_includes_all_pii_kinds(spark):
    pii_df = find_personal_data(
        make_documents_df(
            spark, [(1, "𝔁 a@b.c password: hunter2222 1.2.3.4"), (2, None)]
        )
    )
    report_df = build_span_report(pii_df, "personal_spans", list(PATTERNS)).orderBy(
        "doc_id"
    )
    assert values(report_df, "spans", "n_spans") == [
        ("email:2:7,secret:18:28,ip:29:36", 3),
        ("", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not find_personal_data(make_documents_df(spark, [])).collect()
