"""Money columns: reading amounts stored as text and rounding to whole numbers.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _amount_pattern(precision: int, scale: int) -> str:
    """An optional sign and digits, optionally a point and digits, whose value fits
    DECIMAL(precision, scale) exactly: leading zeros, then at most precision - scale
    integer digits; trailing zeros aside, at most scale fraction digits."""
    integer = f"(?=[0-9])0*[0-9]{{0,{precision - scale}}}"
    fraction = f"(\\.(?=[0-9])[0-9]{{0,{scale}}}0*)?"
    return f"^[+-]?{integer}{fraction}\\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_amount(text: Column | str, precision: int = 10, scale: int = 4) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal that fits exactly.

    "Fits exactly" means the value is representable in DECIMAL(precision, scale)
    without rounding. NULL text gives NULL.
    """
    return F.trim(_as_column(text)).rlike(_amount_pattern(precision, scale))


def amount_from_text(text: Column | str, precision: int = 10, scale: int = 4) -> Column:
    """The exact decimal value of an amount stored as text, or NULL when it isn't valid."""
    t = F.trim(_as_column(text))
    return F.when(t.rlike(_amount_pattern(precision, scale)), t.try_cast(f"decimal({precision},{scale})"))


def whole_number(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as DECIMAL(38,0)."""
    return F.round(_as_column(c), 0).cast("decimal(38,0)")
