"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are handled as integer microseconds since the epoch,
which keeps window arithmetic exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.config import DAY_US, LOG10_E, MIN_B_VALUE_EVENTS

# Numbers in plain or exponent notation, after trimming: 2, 2.5, .5, 2., 1e1, -3.2E-2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double: trimmed plain or exponent numbers; anything else is null.

    Words, empty text, NaN, infinities and comma decimals all become null, and
    the row is kept.  Tabs and line breaks around a number count as white space.
    """
    text = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN sorts above every number in Spark; turn it into null instead."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def blank_to_null(c) -> Column:
    """An empty string becomes null; other text is kept as is."""
    x = _col(c)
    return F.when(x != "", x)


def trimmed_type(c) -> Column:
    """Magnitude type trimmed, empty as null, case kept."""
    return blank_to_null(F.trim(_col(c)))


def us(c) -> Column:
    """Timestamp to epoch microseconds."""
    return F.unix_micros(_col(c))


def timestamp_from_us(c) -> Column:
    return F.timestamp_micros(_col(c))


def seconds(c) -> Column:
    """Microseconds to fractional seconds."""
    return _col(c) / F.lit(1e6)


def floor_div(a, b) -> Column:
    """Exact floor division of longs (``div`` truncates toward zero)."""
    a, b = _col(a), _col(b)
    if not isinstance(b, Column):
        b = F.lit(b)
    # (a - pmod(a, b)) is an exact multiple of b, so integral division is exact.
    return F.call_function("div", a - F.pmod(a, b), b)


def unix_day(c) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(us(c), F.lit(DAY_US)).cast("int"))


def cell_index(coord, lo: float, size: float, n: int) -> Column:
    """Half-open grid index; coordinates outside [lo, lo + n*size) get null."""
    i = F.floor((_col(coord) - F.lit(lo)) / F.lit(size)).cast("int")
    return F.when((i >= 0) & (i < n), i)


def cell_name(lat_lo, lon_lo) -> Column:
    """Cell name from its south-west corner, as in lat34.0_lon-118.0."""
    return F.format_string("lat%.1f_lon%.1f", _col(lat_lo), _col(lon_lo))


def b_value_from_parts(n_complete, mean_excess) -> Column:
    """Maximum-likelihood Gutenberg-Richter b-value (Aki 1965).

    ``n_complete`` counts magnitudes at or above the completeness magnitude and
    ``mean_excess`` is their mean excess over it.  The value is missing with
    fewer than five such magnitudes or a mean excess that is not positive.
    Averaging ``m - m_min`` rather than subtracting means keeps an all-equal
    window exactly at zero.
    """
    n, m = _col(n_complete), _col(mean_excess)
    return F.when(
        (n >= MIN_B_VALUE_EVENTS) & (m > 0), F.lit(LOG10_E) / m
    )
