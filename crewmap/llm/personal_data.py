"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds anchors: at-signs, digits, URI schemes and keywords. A small parser
expands each anchor to the boundaries of a candidate and validates it. No parser scans back past the
end of the previous candidate of the same PII type, so the cost is linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, digits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crewmap.llm.columns import text_or_empty, with_struct_fields
from crewmap.llm.tasks import apply_batch_udf

_RESULT_SCHEMA = "personal_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>, redacted_text STRING"
_EMAIL_LOCAL_CHARS = ascii_lowercase + digits + "._%+-"
_KEYWORD_SUFFIX = (
    r"""["']?(?:[ _](?:number|no\.?|nr\.?))?(?: is)?[ \t]{0,4}[:=#]?[ \t]{0,4}["']?"""
)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII, applied to lowercased text.

    ``ahead`` is matched at the start of the anchor; its ``value`` group, if defined, is the candidate.
    If ``behind`` is set, the anchor must be preceded by at least one of those characters, and the
    candidate extends backwards over them.
    """

    name: str
    anchors: Sequence[str]
    ahead: re.Pattern[str]
    behind: str = ""
    is_valid: Callable[[str], bool] = bool

    def expand(self, text: str, anchor: int, min_start: int) -> tuple[int, int] | None:
        """Return the candidate span at an anchor, starting no earlier than ``min_start``, or None."""
        start = anchor
        while start > min_start and text[start - 1] in self.behind:
            start -= 1
        match = (
            None if self.behind and start == anchor else self.ahead.match(text, anchor)
        )
        if match is None:
            return None
        return (
            match.span("value")
            if "value" in self.ahead.groupindex
            else (start, match.end())
        )


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char in digits]


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda candidate: min_digits <= len(_extract_digits(candidate)) <= max_digits


def _is_ip_address(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    card_digits = _extract_digits(candidate)
    luhn_sum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return 14 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_secret(candidate: str) -> bool:
    return re.search("[0-9]", candidate) is not None


def _keyword_pii_type(
    name: str,
    keywords: Sequence[str],
    value_pattern: str,
    is_valid: Callable[[str], bool] = bool,
) -> PiiType:
    pattern = rf"(?<![^\W_])(?:{'|'.join(keywords)}){_KEYWORD_SUFFIX}(?P<value>{value_pattern})(?![0-9a-z])"
    return PiiType(name, keywords, re.compile(pattern), is_valid=is_valid)


# These four types are detected by format alone. The others need an adjacent URI scheme or keyword.
BASE_PII_TYPES = (
    PiiType(
        "email",
        ["@"],
        re.compile(r"@[a-z0-9-]++(?:\.[a-z0-9-]++)+"),
        _EMAIL_LOCAL_CHARS,
    ),
    PiiType(
        "ip",
        [f".{digit}" for digit in digits],
        re.compile(r"(?:\.[0-9]++){3}"),
        digits,
        _is_ip_address,
    ),
    PiiType(
        "card", digits, re.compile(r"[0-9](?:[ -]?[0-9])++"), is_valid=_is_card_number
    ),
    PiiType(
        "phone",
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_digit_count_validator(10, 15),
    ),
)
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) ", "%40"],
        re.compile(
            r"(?: ?[\[(]at[\])] ?|%40)[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+"
        ),
        _EMAIL_LOCAL_CHARS.replace("%", ""),
    ),
    PiiType("login", ["://"], re.compile(r"://(?P<value>[^\s/:@]++:[^\s/@]++)@")),
    _keyword_pii_type(
        "dial",
        ["tel:", "sms:", "fax:", "phone:"],
        r"[0-9(][ ().0-9-]{5,24}[0-9]",
        _digit_count_validator(7, 15),
    ),
    _keyword_pii_type(
        "iban",
        ["iban"],
        r"[a-z]{2}[0-9]{2}(?: ?[a-z]{4})?(?: ?[a-z]{0,2}[0-9]){7,30}",
        _is_iban,
    ),
    _keyword_pii_type(
        "ssn",
        ["ssn", "social security"],
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    _keyword_pii_type("account", ["account", "acct"], r"[0-9](?:[ .-]?[0-9]){7,19}"),
    _keyword_pii_type(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "bearer",
        ],
        r"(?>[a-z0-9_+/.!$%&*-]{7,}[a-z0-9])(?:={1,2}+(?![0-9a-z]))?",
        _is_secret,
    ),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_spans`` and ``redacted_text``, where each span is replaced by a ``<KIND>`` placeholder.

    Spans are code point offsets, end exclusive, sorted by start and then by position in ``PII_TYPES``.
    Within a type, the leftmost non-overlapping matches are used, and substrings of a candidate that fails
    validation are not retried. Spans of different types may overlap and are merged for redaction.
    No shuffle is required.

    Each row is scanned independently and in full, so ids, ties and duplicates have no effect, and secrets
    can be of any length. Null or empty text has no spans and is unchanged. The two output columns overwrite
    existing columns with the same names. Empty input produces empty output.
    """
    scanned_docs = with_struct_fields(
        docs,
        apply_batch_udf(
            docs.sparkSession,
            _scan_batch,
            _RESULT_SCHEMA,
            text_or_empty("text").alias("text"),
        ),
    )
    return scanned_docs.withColumn("redacted_text", coalesce("redacted_text", "text"))


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for type_index, pii_type in enumerate(PII_TYPES):
        for anchor in pii_type.anchors:
            automaton.add_word(anchor, (type_index, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans(lowercase_text: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, index in PII_TYPES, end)`` for each valid candidate."""
    last_ends = [0] * len(PII_TYPES)
    for last_char_index, (type_index, anchor_length) in _build_automaton().iter(
        lowercase_text
    ):
        anchor = last_char_index + 1 - anchor_length
        pii_type = PII_TYPES[type_index]
        if anchor >= last_ends[type_index] and (
            candidate := pii_type.expand(lowercase_text, anchor, last_ends[type_index])
        ):
            start, last_ends[type_index] = candidate
            if pii_type.is_valid(lowercase_text[start : last_ends[type_index]]):
                yield start, type_index, last_ends[type_index]


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for type_name, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{type_name.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_batch(batch: pa.RecordBatch) -> dict[str, list]:
    texts = batch["text"]
    spans_by_row = [
        [
            (PII_TYPES[type_index].name, start, end)
            for start, type_index, end in sorted(_find_spans(lowercase_text))
        ]
        for lowercase_text in pc.ascii_lower(texts).tolist()
    ]
    redacted = [
        _redact(texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(spans_by_row)
    ]
    return {"personal_spans": spans_by_row, "redacted_text": redacted}
