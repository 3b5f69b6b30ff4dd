"""Weekday and weekend classification of calendar day names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.schema import WEEKEND_DAYS


def is_weekend(day_name: Column | str = "the_day") -> Column:
    """True for the exact names Saturday and Sunday; NULL for a NULL day."""
    c = F.col(day_name) if isinstance(day_name, str) else day_name
    return c.isin(*WEEKEND_DAYS)


def is_weekday(day_name: Column | str = "the_day") -> Column:
    """True for any other non-NULL day name, including unrecognised text."""
    c = F.col(day_name) if isinstance(day_name, str) else day_name
    return c.isNotNull() & ~c.isin(*WEEKEND_DAYS)
