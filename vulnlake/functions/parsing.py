"""Column expressions that turn feed text into typed values without failing.

Feeds send scores, dates and times as text that may not parse. Every helper here
returns null for bad input instead of raising, so the jobs work with ANSI mode on,
and none of them depends on the session time zone: instants are parsed with an
explicit zone and calendar dates are taken from the UTC epoch day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form, as the score feed writes it.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The description feed's time stamps: yyyy-MM-ddTHH:mm:ss.SSS, always UTC.
FEED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"

# ISO 8601 times of the access log: optional fraction, optional zone.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
ISO_ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Calendar dates as the feeds write them.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """The double a decimal text denotes, or null when it is not a plain or exponent number."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """A yyyy-MM-dd text as a date; impossible dates such as 2025-02-30 give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_feed_timestamp(text: Column | str) -> Column:
    """A yyyy-MM-ddTHH:mm:ss.SSS text read as a UTC instant; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(FEED_TIMESTAMP_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """An ISO 8601 time with optional fraction and zone; a time without zone is UTC.

    Empty, malformed or impossible times (hour 25, June 31) give null.
    """
    t = _col(text)
    zoned = F.when(t.rlike(ISO_ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form, as a double."""
    return F.round(_col(value), places).cast("double")


def exact_mean(value: Column | str, places: int | None = None) -> Column:
    """Order-independent mean of the non-null values, optionally rounded half up.

    Doubles are summed as decimals so the result does not depend on how rows are
    partitioned; the single rounding happens after the division.
    """
    v = _col(value)
    total = F.sum(v.cast("decimal(38,18)"))
    mean = F.try_divide(total, F.count(v).cast("decimal(20,0)"))
    if places is None:
        return mean.cast("double")
    return F.round(mean, places).cast("double")
