"""Parsers that turn landing text into typed values without ever failing.

Landing files carry every value as text exactly as it arrived. These helpers
validate the text's shape with a regular expression first and only then cast,
so a malformed value becomes NULL instead of an error, whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, spelled out so the same class means the same
# thing in Java regular expressions (Spark) and RE2 (DuckDB test oracles).
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same white space as literal characters, for trimming both ends.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Accepted shapes of landing text.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
BLANK_PATTERN = rf"^{WHITESPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-white-space text; any other text is kept untouched."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def in_allowlist(c: Column | str, allowed: Iterable[str]) -> Column:
    """Keep the value only when it equals one of `allowed` exactly, else NULL."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)


def parse_timestamp(c: Column | str) -> Column:
    """`YYYY-MM-DD` with an optional ` HH:MM:SS` or `THH:MM:SS` as timestamp_ntz.

    Surrounding white space is ignored. Text of any other shape, or naming a
    date-time that does not exist (such as 2024-02-30), becomes NULL.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_amount(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """An optionally signed decimal number as decimal(precision, scale).

    Surrounding white space is ignored; the value is rounded half away from
    zero to `scale` places. Empty text, thousands separators, exponents and
    values too large for the type become NULL.
    """
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(c: Column | str) -> Column:
    """A whole number, optionally written with a zero fraction (`4.0`), as int.

    Surrounding white space is ignored, so `'4 '` is 4. Anything else,
    including a non-zero fraction or a value beyond the int range, is NULL.
    """
    s = strip_whitespace(c)
    integral = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(WHOLE_NUMBER_PATTERN), integral.try_cast("int"))
