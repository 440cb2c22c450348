"""Calendar features of a (year, month) period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of high demand: January, February, June, July, August and December.
PEAK_MONTHS = (1, 2, 6, 7, 8, 12)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quarter(month: Column | str) -> Column:
    """floor((month - 1) / 3) + 1, so month 13 gives 5 and month 0 gives 0."""
    m = _c(month)
    return (F.floor((m - 1) / 3) + 1).cast("int")


def semester(month: Column | str) -> Column:
    m = _c(month)
    return F.when(m.isNull(), F.lit(None).cast("int")).when(m <= 6, 1).otherwise(2)


def peak_season(month: Column | str) -> Column:
    m = _c(month)
    return F.when(m.isNull(), F.lit(None).cast("int")).otherwise(m.isin(*PEAK_MONTHS).cast("int"))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month, null when the month is not 1 to 12."""
    y, m = _c(year), _c(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def period_key(year: Column | str, month: Column | str) -> Column:
    """year * 100 + month, an ordered integer key of a month."""
    return _c(year) * 100 + _c(month)
