"""Consistent string formatting for numbers and dates across workbook formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

# A sheet row: non-empty cell values keyed by 0-based column index.
Row = dict[int, str]

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def format_number(value: float) -> str:
    """Format integers without a decimal point, and other values as the shortest plain decimal that round-trips."""
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def format_datetime(timestamp: datetime) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second, omitting the time at midnight."""
    rounded = (timestamp + timedelta(milliseconds=500)).replace(
        microsecond=0, tzinfo=None
    )
    return rounded.isoformat(" ").removesuffix(" 00:00:00")


@dataclass(frozen=True)
class NumberStyles:
    """A workbook's date-formatted cell styles and its date system (1900 or 1904)."""

    dates: frozenset[int]
    from_1904: bool

    @classmethod
    def of(
        cls, format_ids: Iterable[int], format_codes: Mapping[int, str], from_1904: bool
    ) -> NumberStyles:
        """Build an instance from each style's number format ID and the workbook's custom format codes."""

        def is_date_format(format_id: int) -> bool:
            if format_id in format_codes:
                return bool(
                    re.search(
                        "[dmyhs]",
                        _FORMAT_LITERALS.sub("", format_codes[format_id]).lower(),
                    )
                )
            return format_id in _DATE_FORMAT_IDS

        return cls(
            frozenset(
                style for style, id_ in enumerate(format_ids) if is_date_format(id_)
            ),
            from_1904,
        )

    def text(self, value: float, style: int) -> str:
        if style in self.dates:
            # The 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                datetime(1904, 1, 1)
                if self.from_1904
                else datetime(1899, 12, 31 if 0 < value < 60 else 30)
            )
            with suppress(OverflowError):
                return format_datetime(epoch + timedelta(days=value))
        return format_number(value)
