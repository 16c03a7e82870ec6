"""Text clean-up expressions shared by every table.

All of them are built-in Spark column expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_edge_space(col: Column) -> Column:
    ws = list(WHITESPACE)
    return F.substring(col, 1, 1).isin(ws) | F.substring(col, -1, 1).isin(ws)


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; an empty result becomes NULL.

    ``trim`` with an explicit character set removes any of those characters,
    which plain ``trim`` (spaces only) does not.  It is only evaluated when the
    first or last character is white space, the rare case in clean data.
    """
    col = _col(c)
    return F.nullif(F.when(_has_edge_space(col), F.trim(col, F.lit(WHITESPACE))).otherwise(col), F.lit(""))


def strip_keep_empty(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, keeping an empty string empty."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, derived
    from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_VALUES = _decimal_digit_tables()


def is_decimal_digits(c: Column | str) -> Column:
    """True when the text is one or more Unicode decimal digits and nothing else."""
    return _col(c).rlike(r"^\p{Nd}+$")


def digits_to_long(c: Column | str) -> Column:
    """Read a string of Unicode decimal digits ('３' is 3) as BIGINT; NULL on overflow."""
    ascii_digits = F.translate(_col(c), _NON_ASCII_DIGITS, _ASCII_VALUES)
    return ascii_digits.try_cast("long")


# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent; or NaN (any case, optionally signed).
DECIMAL_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_TEXT = r"^(?i)[+-]?nan$"


def parse_decimal(c: Column | str) -> Column:
    """Read form text as DOUBLE: stripped, then a decimal number or NaN; anything else is NULL."""
    s = strip_keep_empty(c)
    ok = s.rlike(DECIMAL_TEXT) | s.rlike(SPECIAL_FLOAT_TEXT)
    return F.when(ok, s.try_cast("double"))


def lower_contains(haystack: Column | str, needle: str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' are ordinary characters.

    Both sides are lower-cased by Spark, so they share one case mapping.
    """
    return F.lower(_col(haystack)).contains(F.lower(F.lit(needle)))
