"""Casts from the feed's wire text to typed values.

All casts are null-safe and independent of the session's ANSI mode and time zone:
a value that does not convert becomes NULL instead of failing the job, and dates are
always computed in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.schemas import AMOUNT

# A plain decimal: optional sign, digits with an optional fraction (no exponent, no grouping).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer, or the integer part of a plain decimal such as "85.7".
INTEGER_PART = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# Exactly an integer.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TRUE_WORDS = ["1", "true", "yes"]
FALSE_WORDS = ["0", "false", "no"]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Strip leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_flag(c) -> Column:
    """'1', 'true', 'yes' (any case) give true; '0', 'false', 'no' give false; else NULL."""
    t = F.lower(trimmed(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def is_plain_decimal(c) -> Column:
    return trimmed(c).rlike(PLAIN_DECIMAL)


def to_amount(c, dtype=AMOUNT) -> Column:
    """Decimal text to a decimal, rounded half up; NULL if not a plain decimal or too large.

    The value never passes through binary floating point.
    """
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def to_score(c) -> Column:
    """Integer part of a plain decimal ('85.7' gives 85); NULL for 'N/A', '', '1e2'."""
    return F.regexp_extract(trimmed(c), INTEGER_PART, 1).try_cast("int")


def is_plain_integer(c) -> Column:
    return trimmed(c).rlike(PLAIN_INTEGER)


def epoch_to_date(c) -> Column:
    """UTC calendar date of epoch seconds (0 gives 1970-01-01), floor division by whole days."""
    s = _col(c).try_cast("bigint")
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return epoch_to_date(F.unix_seconds(_col(ts)))


def parse_day(c) -> Column:
    """Parse 'yyyy-MM-dd' text; anything else gives NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DAY_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def format_day(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_half_up_int(c) -> Column:
    """Round a decimal to an integer, halves away from zero (9.6 -> 10, 8.5 -> 9)."""
    return F.round(_col(c), 0).try_cast("int")


def percent_of(part, whole, dtype="decimal(7,2)") -> Column:
    """100 * part / whole, rounded half up to 2 places; NULL if whole is NULL or 0."""
    w = _col(whole)
    return F.when(w != 0, F.round(F.lit(100) * _col(part) / w, 2).try_cast(dtype))
