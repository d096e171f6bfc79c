"""Strict parsers from raw text to typed values. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign, within the range of ``data_type``."""
    return _null_unless_matches(text, r"-?\d+").try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse money as ``decimal(14,2)``: up to 12 integer digits and 2 decimals, separated by a comma or point."""
    amount = _null_unless_matches(text, r"-?\d{1,12}(?:[,.]\d{1,2})?")
    return F.replace(amount, F.lit(","), F.lit(".")).try_cast("decimal(14,2)")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    iso_date = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return _null_unless_matches(iso_date, r"(?!0000)\d{4}-\d\d-\d\d").try_cast("date")


def parse_code(text: Column, digits: int) -> Column:
    """Parse a code of exactly ``digits`` ASCII digits, kept as a string to preserve leading zeros."""
    return _null_unless_matches(text, rf"\d{{{digits}}}")
