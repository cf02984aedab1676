"""Text cleaning and strict parsing as Spark column expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other whitespace stay."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove any Unicode whitespace at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL; any other value, NULL included, is kept."""
    return F.nullif(c, F.lit(""))


def strict_date(c: Column, layout_regex: str, fmt: str) -> Column:
    """Parse text that matches ``layout_regex`` exactly and names a real calendar date.

    Anything else (other layouts, impossible dates such as Feb 30, padding, NULL)
    gives NULL instead of an error.
    """
    return F.when(c.rlike(layout_regex), F.try_to_date(c, fmt))


def iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` with four-digit year and two-digit month and day."""
    return strict_date(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")


def underscore_date(c: Column) -> Column:
    """``yyyy_MM_dd`` with four-digit year and two-digit month and day."""
    return strict_date(c, r"^[0-9]{4}_[0-9]{2}_[0-9]{2}$", "yyyy_MM_dd")


def _decimal_digit_tables() -> tuple[str, str]:
    # Every Unicode decimal digit (category Nd) mapped to its ASCII value, generated
    # from the Unicode database rather than listed.
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_tables()


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by ASCII digits."""
    return F.translate(c, UNICODE_DIGITS, ASCII_DIGITS)
