"""Business KPIs derived per row: flags, net amounts, lead times, ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.parse import MONEY

CANCELLED = "CANCELADO"
CRITICAL = "HIGH"
DELAY_THRESHOLD_DAYS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_equals(c: Column | str, value: str) -> Column:
    """1 when the value equals ``value``, else 0 (NULL included)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def flag_above(c: Column | str, threshold: int = DELAY_THRESHOLD_DAYS) -> Column:
    """1 when strictly above ``threshold``, else 0 (NULL included)."""
    return F.when(_col(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def net_amount(amount: Column | str, status: Column | str, cancelled: str = CANCELLED) -> Column:
    """The amount unless the status is ``cancelled`` (0.00); a NULL status gives 0.00."""
    return F.when(_col(status) != F.lit(cancelled), _col(amount)).otherwise(F.lit(0)).cast(MONEY)


def lead_time_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days from the start date to the end date; may be negative or NULL."""
    return F.datediff(_col(end), _col(start))


def safe_ratio(num: Column | str, den: Column | str, type_: str = MONEY) -> Column:
    """``num / den`` as a decimal, rounding half up; 0 when ``den`` is 0 or NULL."""
    den = _col(den)
    ratio = _col(num) / den
    return F.when(den.isNotNull() & (den != 0), ratio).otherwise(F.lit(0)).cast(type_)


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: year, month, English month name, quarter."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "month_name": F.date_format(c, "MMMM"),
        "quarter": F.quarter(c),
    }
