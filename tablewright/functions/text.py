"""Literal string matching and normalization of user-entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column

# The full-width forms of printable ASCII ("!" to "~") start at U+FF01.
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_WHITESPACE_PATTERN = r"[ \t\r\n　]+"
_EMAIL_PATTERN = r"[^ @]++@[^ @][^ @.]*+\.[^ @]++"


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return "".join("\\" + char if char in string.punctuation else char for char in text)


def is_full_match(value: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern matches the entire string. Unlike with ``$``, a trailing newline is not ignored."""
    return column(value).rlike(rf"\A(?:{pattern})\z")


def contains_ignoring_case(value: ColumnOrName, substring: str) -> Column:
    """Return whether the value contains the literal ``substring``, ignoring case for ASCII letters only."""
    return column(value).rlike("(?i)" + escape_regex(substring))


def null_if_empty(value: ColumnOrName) -> Column:
    return F.nullif(column(value), F.lit(""))


def lower_ascii(value: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column(value), string.ascii_uppercase, string.ascii_lowercase)


def digits_only(value: ColumnOrName) -> Column:
    return F.regexp_replace(column(value), "[^0-9]+", "")


def to_half_width(value: ColumnOrName) -> Column:
    """Replace full-width letters, digits and punctuation with their ASCII equivalents."""
    return F.translate(column(value), _FULL_WIDTH, _PRINTABLE_ASCII)


def clean_text(value: ColumnOrName) -> Column:
    """Convert to half-width, collapse whitespace and trim; null if the result is empty."""
    return null_if_empty(
        F.trim(F.regexp_replace(to_half_width(value), _WHITESPACE_PATTERN, " "))
    )


def clean_email(value: ColumnOrName) -> Column:
    """Normalize and lowercase an email address; null unless it has the form ``name@host.domain``."""
    return null_if_empty(
        F.regexp_extract(lower_ascii(clean_text(value)), rf"\A{_EMAIL_PATTERN}\z", 0)
    )


def clean_phone(value: ColumnOrName) -> Column:
    """Extract the digits of a phone number, converting full-width digits to ASCII; null if there are none."""
    return null_if_empty(digits_only(to_half_width(value)))
