"""Column expressions for business dates and entry times.

The ledger stores dates as text.  Most are ``yyyy-MM-dd`` but some are
unpadded (``2024-3-7``), impossible (``2023-04-31``) or in other formats.
``business_day`` is the one rule every query uses to read them, so all
reports agree on which rows fall in which period.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing around them.
_LOOSE_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Four-digit year, two-digit month and day.
_STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ENTRY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_day(c: Column | str = "date") -> Column:
    """The stored date text as a ``DateType``; null unless it names a real day.

    Accepts ``2024-03-07`` and ``2024-3-7``; rejects ``2023-04-31``,
    ``2024/03/07``, ``03/07/2024``, padding and trailing text.
    """
    c = _col(c)
    # Behind the shape test, a date cast accepts exactly these texts and
    # rejects impossible days; it is cheaper than pattern-based parsing.
    # The calendar has no year 0, so 0000 names no real day.
    return F.when(c.rlike(_LOOSE_DAY) & ~c.startswith("0000"), c.try_cast("date"))


def strict_iso_day(c: Column | str) -> Column:
    """A date typed exactly ``yyyy-MM-dd`` naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(_STRICT_DAY) & ~c.startswith("0000"), c.try_cast("date"))


def entry_time(c: Column | str = "created_at") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else null."""
    c = _col(c)
    return F.when(c.rlike(_ENTRY_TIME), c.try_cast("timestamp_ntz"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a ``DateType`` column."""
    return F.trunc(_col(day), "month")


def year_bounds(year: int) -> tuple[str, str]:
    """First and last day of a calendar year, as ISO text."""
    return f"{year:04d}-01-01", f"{year:04d}-12-31"


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """First and last day of a calendar month, as ISO text."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, not {month}")
    last = calendar.monthrange(year, month)[1]
    return f"{year:04d}-{month:02d}-01", f"{year:04d}-{month:02d}-{last:02d}"


def period_of(today: datetime.date | None, year: int | None, month: int | None = None) -> tuple[int, int]:
    """``year`` and ``month``, each taken from ``today`` (by default, the current day) where it is missing."""
    today = today or datetime.date.today()
    return today.year if year is None else year, today.month if month is None else month


# English month names, January first; used by the month labels below.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def month_name(month: Column | str) -> Column:
    """Full English month name (``March``) of a month number 1 to 12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month).cast("int"))


def short_month_name(month: Column | str) -> Column:
    """Three-letter English month name (``Mar``) of a month number 1 to 12."""
    return F.substring(month_name(month), 1, 3)


def month_label(year: Column | str, month: Column | str) -> Column:
    """A month as ``March 2025``."""
    return F.concat(month_name(month), F.lit(" "), F.lpad(_col(year).cast("string"), 4, "0"))


def day_label(day: Column | str) -> Column:
    """A day as ``Mar 5, 2025``: short month, unpadded day, comma, year."""
    d = _col(day)
    return F.concat(
        short_month_name(F.month(d)),
        F.lit(" "),
        F.dayofmonth(d).cast("string"),
        F.lit(", "),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )
