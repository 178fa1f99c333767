"""Column expressions that clean raw snapshot text.

Every function maps a raw text column to a typed column with built-in Spark
expressions only, so cleaning stays inside whole-stage code generation and is
safe under ANSI mode (no cast can throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextoffer.spec import NULL_TOKENS

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer key: digits with an optional minus sign.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A calendar date written yyyy-mm-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space removed from both ends of a raw value.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# The parsers of keys and dates reference their input once, so that a filter on a
# parsed value, when pushed below the parsing projection, stays small enough for
# whole-stage code generation.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def null_tokens_to_null(t: Column, null_tokens=NULL_TOKENS) -> Column:
    """Already trimmed text, null for an empty value or a missing-value token (exact match)."""
    return F.when(~t.isin(*sorted({"", *null_tokens})), t)


def text_value(c, null_tokens=NULL_TOKENS) -> Column:
    """Trimmed text, null for an empty value or a missing-value token (exact match)."""
    return null_tokens_to_null(trimmed(c), null_tokens)


def is_raw_missing(c, null_tokens=NULL_TOKENS) -> Column:
    """True when a raw value is null, empty or a missing-value token after trimming."""
    return text_value(c, null_tokens).isNull()


def _matching(t: Column, pattern: str) -> Column:
    """The text when it matches the pattern, else '' (which no cast accepts)."""
    return F.regexp_extract(t, pattern, 0)


def parse_number(t: Column) -> Column:
    """A finite double from already trimmed text, else null.

    Text that begins and ends like a number is cast without a regular expression: the cast then
    refuses all that the pattern does, except hexadecimal numbers.
    """
    last = F.substring(t, -1, 1)
    plain = (t >= "+") & (t < ":") & (last >= "0") & (last <= "9") & ~t.contains("x") & ~t.contains("X")
    x = F.when(plain, t).otherwise(_matching(t, DECIMAL_PATTERN)).try_cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_key(t: Column) -> Column:
    """An integer key from already trimmed text, else null."""
    return _matching(t, INTEGER_PATTERN).try_cast("bigint")


def parse_date(t: Column) -> Column:
    """A yyyy-mm-dd date from already trimmed text (impossible days give null)."""
    return _matching(t, DATE_PATTERN).try_cast("date")


def _flag_values() -> Column:
    """The numbers that are flags, mapped to their flag value."""
    return F.create_map(F.lit(0.0), F.lit(0).cast("tinyint"), F.lit(1.0), F.lit(1).cast("tinyint"))


def parse_flag(t: Column) -> Column:
    """A 0/1 flag from already trimmed text: the number 0 or 1 in any decimal form."""
    return F.try_element_at(_flag_values(), _matching(t, DECIMAL_PATTERN).try_cast("double"))


def number_value(c, null_tokens=NULL_TOKENS) -> Column:
    """A finite double written in decimal form, else null."""
    return parse_number(text_value(c, null_tokens))


def key_value(c, null_tokens=NULL_TOKENS) -> Column:
    """An integer key written in digits, else null."""
    return parse_key(text_value(c, null_tokens))


def date_value(c, null_tokens=NULL_TOKENS) -> Column:
    """A valid yyyy-mm-dd date, else null."""
    return parse_date(text_value(c, null_tokens))


def flag_value(c, null_tokens=NULL_TOKENS) -> Column:
    """An ownership flag: the number 0 or 1 in any decimal form, else null.

    The usual ways to write a flag are compared as they stand; only other text is trimmed and parsed.
    """
    found = parse_flag(text_value(c, null_tokens))
    for flag, texts in ((1, {"1", "1.0"}), (0, {"0", "0.0"})):
        usual = sorted(texts - set(null_tokens))
        if usual:
            found = F.when(_col(c).isin(*usual), F.lit(flag).cast("tinyint")).otherwise(found)
    return found


def strip_point_zero(x: Column) -> Column:
    """Drop one trailing '.0' from a code written as a float."""
    return F.when(x.contains(".0"), F.regexp_replace(x, r"\.0$", "")).otherwise(x)
