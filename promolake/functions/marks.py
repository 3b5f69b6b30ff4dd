"""High-water marks: timestamps saved as text between loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.schema import MARK_FORMAT

# Accepted mark text: whole seconds with an optional fraction of up to six digits.
_MARK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def parse_mark(text: Column | str) -> Column:
    """Parse mark text into a TIMESTAMP_NTZ; NULL stays NULL, any other form raises."""
    c = F.col(text) if isinstance(text, str) else text
    invalid = F.raise_error(F.concat(F.lit("unreadable high-water mark: "), c)).cast("timestamp_ntz")
    # An impossible date in the right layout parses to NULL when ANSI mode is off; it is an error too.
    parsed = F.coalesce(F.to_timestamp_ntz(c, F.lit(_PARSE_FORMAT)), invalid)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(_MARK_PATTERN), parsed)
        .otherwise(invalid)
    )


def format_mark(ts: Column | str) -> Column:
    """Format a timestamp as mark text with microseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, MARK_FORMAT)
