"""Numeric-text and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse NUMERIC type that promoted columns take.
WAREHOUSE_DECIMAL = "decimal(38,9)"

# Decimal text that fits decimal(38,9): optional sign, 1 to 29 integer digits,
# optional '.' followed by digits; no spaces or exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]{1,29}(\.[0-9]+)?\z"
# The same without a limit on integer digits.
ANY_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str, bounded: bool = True) -> Column:
    """True when the text is decimal text (NULL for NULL input)."""
    return _col(c).rlike(DECIMAL_TEXT if bounded else ANY_DECIMAL_TEXT)


def is_valid_numeric(c: Column | str) -> Column:
    """True when the value is NULL or decimal text that fits decimal(38,9)."""
    c = _col(c)
    return c.isNull() | c.rlike(DECIMAL_TEXT)


def cast_numeric(c: Column | str, type_: str = WAREHOUSE_DECIMAL) -> Column:
    """Cast text to an exact decimal.

    The cast is strict: under ANSI mode bad text fails the job, as a warehouse
    cast would.  Rows with bad text are meant to be diverted first (see
    ``plans.feeds.split_valid_numeric``).  Fractions beyond the scale round
    half-up.
    """
    return _col(c).cast(type_)


def try_decimal(c: Column | str, type_: str = WAREHOUSE_DECIMAL) -> Column:
    """Decimal text to a decimal, NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(ANY_DECIMAL_TEXT), c.try_cast(type_))


def digits_to_number(c: Column | str, type_: str = "decimal(38,0)") -> Column:
    """Digit-only text to a number; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast(type_))


def digits_exceed(a: Column | str, b: Column | str) -> Column:
    """True when both are digit-only text and ``a`` is the greater number, however
    long either is: without leading zeros, more digits or later text win."""
    short = [F.regexp_replace(_col(c), "^0+(?=.)", "") for c in (a, b)]
    longer = F.length(short[0]) - F.length(short[1])
    return _col(a).rlike(DIGITS) & _col(b).rlike(DIGITS) & ((longer > 0) | ((longer == 0) & (short[0] > short[1])))


def parse_flag(c: Column | str, default: bool | None = None) -> Column:
    """``true``/``false`` in any case to a boolean; other text and NULL give ``default``."""
    low = F.lower(_col(c))
    out = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return out if default is None else F.coalesce(out, F.lit(default))


def flag_is_true(c: Column | str) -> Column:
    """Strictly ``true`` in any case; NULL and other text are not true."""
    return F.coalesce(F.lower(_col(c)) == "true", F.lit(False))


def flag_is_not_true(c: Column | str) -> Column:
    """NULL or ``false`` in any case."""
    c = _col(c)
    return c.isNull() | (F.lower(c) == "false")
