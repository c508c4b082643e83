"""Lenient parsers for numbers, dates and timestamps exported as text.

Each parser accepts only the layouts it documents and returns NULL for
anything else, so a dirty value never aborts a job under ANSI mode.  Every
layout is guarded by an anchored regular expression before the typed parse:
the parse must read the *whole* value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

INT_TEXT = r"^[+-]?[0-9]+$"
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Date layouts accepted for order and hire dates, with the anchored pattern
# each one must match.
DATE_LAYOUTS: dict[str, str] = {
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}
ORDER_DATE_LAYOUTS = ("yyyy/MM/dd", "yyyy-MM-dd", "dd/MM/yyyy")
HIRE_DATE_LAYOUTS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd")

# Timestamp layouts of the logistics and ticket dumps, tried in this order.
TIMESTAMP_LAYOUTS: dict[str, str] = {
    "yyyy-MM-dd'T'HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "dd/MM/yyyy HH:mm": r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}
EVENT_TIMESTAMP_LAYOUTS = ("yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy-MM-dd")

ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
NO_SECONDS = r"([T ][0-9]{2}:[0-9]{2})(Z|[+-].*)?$"
HAS_ZONE = r":[0-9.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Trimmed integer text to int; ``'3.0'``, blanks and overflow give NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """Plain number with ``.`` decimals to decimal, rounding half up; else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(type_))


def parse_comma_decimal(c: Column | str, type_: str = MONEY) -> Column:
    """Every ``,`` becomes ``.`` before :func:`parse_decimal`; ``1.234,56`` gives NULL."""
    return parse_decimal(F.replace(_col(c).cast("string"), F.lit(","), F.lit(".")), type_)


def parse_date_multi(c: Column | str, layouts: Sequence[str] = ORDER_DATE_LAYOUTS) -> Column:
    """First layout that reads the whole value as a valid date, else NULL."""
    c = _col(c).cast("string")
    parsed = [
        F.when(c.rlike(DATE_LAYOUTS[fmt]), F.call_function("try_to_date", c, F.lit(fmt)))
        for fmt in layouts
    ]
    return F.coalesce(*parsed)


def parse_timestamp_multi(
    c: Column | str, layouts: Sequence[str] = EVENT_TIMESTAMP_LAYOUTS
) -> Column:
    """First layout that reads the whole value, taken as UTC, else NULL.

    A date-only layout gives midnight.  The UTC offset is appended to the text
    so the result does not depend on the session time zone.
    """
    c = _col(c).cast("string")
    parsed = []
    for fmt in layouts:
        with_zone = F.concat(c, F.lit(" +00:00"))
        parsed.append(
            F.when(
                c.rlike(TIMESTAMP_LAYOUTS[fmt]),
                F.call_function("try_to_timestamp", with_zone, F.lit(fmt + " XXX")),
            )
        )
    return F.coalesce(*parsed)


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 date-time, ``T`` or space separated, honouring ``Z`` or an offset.

    Seconds may be missing and an offset may be ``+02:00``, ``+0200`` or ``+02``.
    A value without a zone is taken as UTC; anything else gives NULL.
    """
    c = _col(c).cast("string")
    full = F.regexp_replace(c, NO_SECONDS, "$1:00$2")
    zoned = F.when(full.rlike(HAS_ZONE), full).otherwise(F.concat(full, F.lit("+00:00")))
    return F.when(c.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))
