"""Lenient, session-independent parsing of raw feed text into typed columns.

Spark 4 runs with ANSI casts by default, under which a plain ``cast`` raises on
bad text. Feeds are dirty by nature, so every parser here returns NULL instead of
failing, and each accepts exactly the text shape it documents. All functions
return built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, ASCII digits, optional dot and digits, optional spaces.
LENIENT_INTEGER_PATTERN = r"^ *([+-]?[0-9]+)(?:[.][0-9]*)? *\z"
# A decimal number with optional sign and exponent, ASCII white space at the ends ignored.
DECIMAL_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
# yyyy-MM-dd HH:mm:ss, a dot and 1 to 9 fraction digits, every field zero-padded.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}\z"
# The first run of ASCII digits.
FIRST_NUMBER_PATTERN = r"([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c: Column | str, bits: int = 64) -> Column:
    """Integer part of ``' 12.7 '``-style text as BIGINT (bits=64) or INT (bits=32).

    Text outside the pattern, or a value beyond the type's range, gives NULL.
    """
    target = {64: "bigint", 32: "int"}[bits]
    return F.regexp_extract(_col(c), LENIENT_INTEGER_PATTERN, 1).try_cast(target)


def decimal_number(c: Column | str) -> Column:
    """DOUBLE from decimal text such as ``' -1.5e3 '``; thousands commas, currency or words give NULL."""
    return F.regexp_extract(_col(c), DECIMAL_NUMBER_PATTERN, 1).try_cast("double")


def is_strict_timestamp_text(c: Column | str) -> Column:
    """True when the text has exactly the strict timestamp shape (validity of the date aside)."""
    return _col(c).rlike(STRICT_TIMESTAMP_PATTERN)


def strict_utc_timestamp(c: Column | str) -> Column:
    """TIMESTAMP from UTC text ``yyyy-MM-dd HH:mm:ss.F`` (1 to 9 fraction digits), truncated to microseconds.

    The offset is appended explicitly, so the result is the same instant whatever the
    session time zone. Impossible dates, other shapes and NULL give NULL.
    """
    text = _col(c)
    micros = F.concat(F.substring(text, 1, 26), F.lit("+00:00"))
    parsed = F.try_to_timestamp(micros, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(is_strict_timestamp_text(text), parsed)


def strict_utc_date(c: Column | str) -> Column:
    """UTC calendar date of a strictly parsed timestamp text; NULL when the text does not parse."""
    text = _col(c)
    return F.when(strict_utc_timestamp(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def first_number(c: Column | str) -> Column:
    """INT of the first run of ASCII digits; NULL when there is none or it exceeds 32 bits."""
    return F.regexp_extract(_col(c), FIRST_NUMBER_PATTERN, 1).try_cast("int")


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def digit_shape(c: Column | str) -> Column:
    """The text with every ASCII digit replaced by ``9``, to group values by their shape."""
    return F.regexp_replace(_col(c), "[0-9]", "9")


def folded(c: Column | str) -> Column:
    """Lower-cased text with outer white space removed, for case-insensitive comparisons."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
