"""Normalize manually entered text into join keys and validated values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    right,
    rlike,
    substring_index,
    when,
)

# Length of a national phone number, excluding the country code.
PHONE_LENGTH = 8

_WHITESPACE = r"[\s\x1c-\x1f]"
_SURROUNDING_WHITESPACE = rf"(?U)\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return when(rlike(text, lit(rf"\A{pattern}\z")), as_column(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(null_if_empty(text), lit(default))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace, not just spaces."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the lowercased text contains the keyword. Returns false for null."""
    return coalesce(contains(lower(text), lit(keyword)), lit(False))


def display_phone(phone: Column | str) -> Column:
    """Return the last eight characters of the raw phone number, or '' for null."""
    return coalesce(right(phone, lit(PHONE_LENGTH)), lit(""))


def phone_key(phone: Column | str) -> Column:
    """Return the last eight Unicode digits of a phone number, or '' for null."""
    return display_phone(regexp_replace(phone, r"\P{Nd}", ""))


def email_local_part(email: Column | str) -> Column:
    """Return the text before the first '@', or the whole string if there is none."""
    return substring_index(email, "@", 1)


def email_key(email: Column | str) -> Column:
    """Return the stripped, lowercased email's local part followed by '@', or '' for null or empty input."""
    local_part = email_local_part(lower(strip(null_if_empty(email))))
    return coalesce(concat(local_part, lit("@")), lit(""))


def email_name(email: Column | str) -> Column:
    """Return the local part of an email address, stripped and lowercased."""
    return lower(strip(email_local_part(email)))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double, or return null. A cast alone would also accept 'NaN' and '7d'."""
    return null_unless_matches(text, _DECIMAL).cast("double")
