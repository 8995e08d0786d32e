"""Numeric and time expressions that are independent of the Spark session configuration."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def is_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. Relies on Spark ordering NaN above infinity. Never null."""
    return F.coalesce(
        reduce(and_, (F.abs(value) < float("inf") for value in values)), F.lit(False)
    )


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions, added left to right."""
    return reduce(add, terms)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``]. Null and NaN become ``high``."""
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def ratio_exceeds(count: Column, total: Column, threshold: float) -> Column:
    """Check whether ``count / total`` is strictly greater than the decimal ``threshold``, using exact arithmetic."""
    fraction = Fraction(str(threshold))
    return (
        count.cast("decimal(19,0)") * fraction.denominator
        > total.cast("decimal(19,0)") * fraction.numerator
    )


def standard_error(value: Column | str) -> Column:
    """Aggregate to the standard error of the mean (sample stddev / sqrt(count)). Null for a single value."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


def round_for_ranking(energy: Column | str) -> Column:
    """Round an energy to nine decimals so that floating-point summation order does not affect rankings."""
    return F.round(energy, 9)


def ps_to_ns(time_ps: str = "time_ps") -> Column:
    """Convert simulation time from picoseconds to nanoseconds."""
    return F.col(time_ps) / 1000


def floor_time(timestamp: Column | str, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned interval, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(minutes * MICROS_PER_MINUTE))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
