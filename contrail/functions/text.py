"""Text coercion and token matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def empty_to_null(text: Column) -> Column:
    """Posted text as typed, with the empty string standing for a missing value."""
    return F.when(text != "", text)


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decimal_number(text: Column) -> Column:
    """Text (white space trimmed) read as a decimal number such as '5', '5.0', '-12'."""
    body = strip_space(text)
    return F.when(body.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), body.try_cast("double"))


def integer_number(text: Column) -> Column:
    """Text (white space trimmed) read as an integer literal such as '-12', as a double."""
    body = strip_space(text)
    return F.when(body.rlike(r"^[+-]?[0-9]+$"), body.try_cast("double"))


def all_tokens(text: Column) -> Column:
    """The lower-cased tokens of a text, repeated ones included."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def tokens(text: Column) -> Column:
    """Distinct lower-cased tokens of a text."""
    return F.array_distinct(all_tokens(text))


def route_key(origin: Column, dest: Column) -> Column:
    """``Origin-Dest``; null when either side is null."""
    return F.concat(origin, F.lit("-"), dest)
