"""Credential patterns, span detection and redaction using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    nvl,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from crewmap.llm.columns import bind


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex. The pattern must not match ''.

    Matches whose ``group`` has fewer than ``shortest`` characters are dropped, and not rescanned for submatches.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> int:
        """A hash of the fields that determine what the rule matches. Editing a rule changes it; renaming does not."""
        definition = f"{self.group} {self.shortest} {self.pattern}"
        return int.from_bytes(sha256(definition.encode()).digest()[:8], signed=True)

    def spans(self, text: Column) -> Column:
        """Return each match's rule ``version``, ``start`` and exclusive ``end``, with offsets in code points."""
        pattern = lit(self.pattern)

        def get_match_lengths(group: int) -> Column:
            return transform(
                regexp_extract_all(text, pattern, group), lambda match: F.length(match)
            )

        def locate_matches(lengths: Column) -> Column:
            # Spark returns matches without their offsets, so derive the offsets from the gaps between matches.
            gaps = F.slice(split(text, self.pattern), 1, F.size(lengths))
            ends = _prefix_scan(
                zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length), add
            )
            return zip_with(ends, lengths, build_span)

        def build_span(end: Column, length: Column) -> Column:
            version = lit(self.version).cast("long").alias("version")
            return struct(version, (end - length).alias("start"), end.alias("end"))

        matches = bind(get_match_lengths(0), locate_matches)
        if self.shortest > 1:
            group_lengths = get_match_lengths(self.group)
            nullable_spans = zip_with(
                matches,
                group_lengths,
                lambda span, size: when(size >= self.shortest, span),
            )
            matches = F.filter(nullable_spans, lambda span: span.isNotNull())
        return when(text.rlike(self.pattern), matches).otherwise(F.array())


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Each pattern starts with a literal and avoids backtracking, which keeps the scan linear.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN ([A-Z]++ )?PRIVATE KEY-----.*?(-----END [A-Z ]++-----|\z)",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]++"),
    SecretRule("bearer", r"Bearer (?=[\w.~+/-]*?[0-9])[\w.~+/-]{20,}+=*+"),
    SecretRule("forge_token", r"gh(?<!\wgh)[pousr]_[A-Za-z0-9]{36,}+"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}+"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Spans must be sorted by start; overlapping spans are merged."""

    def replace_spans(utf32_text: Column, max_ends: Column) -> Column:
        def extract_gap(prev_index: Column, end: Column) -> Column:
            start = coalesce(get(max_ends, prev_index), lit(0))
            # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the text.
            with_bom = concat(
                unhex(lit("0000FEFF")),
                substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return when(start <= end, decode(with_bom, "UTF-32"))

        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                extract_gap(i - 1, span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            extract_gap(F.size(spans) - 1, F.length(text)),
        )

    # UTF-32 uses four bytes per code point, so the text can be sliced by offset without scanning from the start.
    utf32_text = encode(text, "UTF-32")
    max_ends = _prefix_scan(spans["end"], greatest)
    redacted = bind(
        utf32_text,
        lambda encoded: bind(max_ends, lambda ends: replace_spans(encoded, ends)),
    )
    return when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(2, pass_index).cast("int")
        return transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(F.size(array))) - 1), array, apply_pass
        )

    return bind(numbers, scan)
