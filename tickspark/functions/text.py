"""String column expressions: splitting, number recognition, integer parsing."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the quote feeds write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent; or the word NaN.
DECIMAL_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"

_JAVA_REGEX_SPECIAL = set("\\.[]{}()<>*+-=!?^$|")


def java_regex_literal(text: str) -> str:
    """Escape ``text`` so a Java regular expression matches it literally."""
    return "".join("\\" + ch if ch in _JAVA_REGEX_SPECIAL else ch for ch in text)


def split_pieces(col: Column | str, sep: str, limit: int = -1) -> Column:
    """Split at every occurrence of the literal ``sep`` and drop empty pieces at
    the end of the list, the rule of Java's ``String.split``.

    An empty string gives one empty piece; a string made only of separators
    gives none; empty pieces between separators are kept. With ``limit`` > 0
    the last piece holds the unsplit rest, so long tails are not cut up.
    """
    col = F.col(col) if isinstance(col, str) else col
    lit_sep = java_regex_literal(sep)
    if len(sep) == 1:
        stripped = F.rtrim(col, F.lit(sep))
    else:
        stripped = F.regexp_replace(col, f"(?:{lit_sep})+$", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, lit_sep, limit))
    )


def is_decimal(col: Column) -> Column:
    """True when the whole string is a decimal number or ``NaN``."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(col: Column) -> Column:
    """The string as a double when :func:`is_decimal` holds, else null."""
    return F.when(is_decimal(col), col.try_cast("double"))


def _bmp_decimal_digits() -> tuple[str, str]:
    """Every decimal digit of the Basic Multilingual Plane outside ASCII, and
    the ASCII digit of the same value, derived from the Unicode database."""
    digits, values = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            digits.append(ch)
            values.append(str(unicodedata.digit(ch)))
    return "".join(digits), "".join(values)


_OTHER_DIGITS, _OTHER_DIGIT_VALUES = _bmp_decimal_digits()
_ANY_DIGIT_CLASS = "0-9" + "".join(
    f"\\x{{{ord(c):04X}}}" for c in _OTHER_DIGITS
)
INTEGER_PATTERN = rf"^[+-]?[{_ANY_DIGIT_CLASS}]+\z"


def parse_int32(col: Column) -> Column:
    """Read a whole string as a signed 32-bit integer, or null.

    Accepts an optional sign and decimal digits of any script (the rule of
    Java's ``Integer.parseInt``); anything else, surrounding spaces included,
    and values outside the 32-bit range give null.
    """
    ascii_digits = F.translate(col, _OTHER_DIGITS, _OTHER_DIGIT_VALUES)
    return F.when(col.rlike(INTEGER_PATTERN), ascii_digits.try_cast("int"))


__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_or_null",
    "is_decimal",
    "java_regex_literal",
    "parse_int32",
    "split_pieces",
]
