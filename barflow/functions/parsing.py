"""Strict text-to-number parsing for raw kline fields.

Exchange archives hold text; bad fields (``NaN``, ``null``, ``-``, ``1e``,
hexadecimal, padding) must become nulls rather than errors or NaN. The regular
expressions accept plain decimal notation only, so the cast never sees text it
would read differently from the exchange's format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole decimal number with an optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# All of ASCII white space; by itself, trim removes spaces only.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def parse_whole(text: Column) -> Column:
    """BIGINT of a trimmed whole number; null for anything else or on overflow."""
    t = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """DOUBLE of a trimmed decimal number; null for NaN, infinities and junk."""
    t = F.trim(text, F.lit(WHITE_SPACE))
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(value), value)


def parse_numbers(rows: DataFrame, texts: dict[str, Column], whole: set[str]) -> DataFrame:
    """Add a number column for each text, as ``parse_whole`` does for names in ``whole`` and ``parse_decimal`` for others.

    Trimming, casting and the check for infinity are steps of their own. In one expression, Spark would trim, match and
    cast each text again wherever the result is used.
    """
    trimmed = rows.withColumns({name: F.trim(text, F.lit(WHITE_SPACE)) for name, text in texts.items()})
    cast = trimmed.withColumns({
        name: F.when(F.col(name).rlike(WHOLE_PATTERN), F.col(name).try_cast("bigint")) if name in whole
        else F.when(F.col(name).rlike(DECIMAL_PATTERN), F.col(name).try_cast("double"))
        for name in texts
    })
    return cast.withColumns({name: F.when(is_finite(F.col(name)), F.col(name)) for name in texts if name not in whole})


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
