"""Column expressions for money: exact sums, parsing and labels.

Amounts are stored as doubles.  Summing doubles gives a result that depends
on the order in which partitions are combined, so totals are summed as exact
decimals and only the final figure is turned back into a double.  Every
report built on these sums is therefore reproducible run to run and matches
any other engine that sums exactly.  Amounts that this decimal can't hold
unchanged (beyond 18 digits or 6 decimals, or not finite) are summed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact form of an ordinary amount: 18 integer digits, 6 decimals.
EXACT_MONEY = "decimal(24,6)"
# Sums that are printed: 18 integer digits, 12 decimals.  Labels multiply them by 1000, which 38 digits still hold.
PRINTED_MONEY = "decimal(30,12)"
# Money as entered and stored by ingestion: 16 integer digits, cents.
CENTS = "decimal(18,2)"

# Optional sign, ASCII digits, optional fraction, optional exponent.
_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(amount: Column | str = "amount") -> Column:
    """An amount with all its decimals, for sums that must not depend on their order.

    Null for what no such decimal holds: over 24 integer digits, or no finite number.
    """
    return _col(amount).try_cast("decimal(38,14)")


def exact_sum(amount: Column | str = "amount", when: Column | None = None) -> Column:
    """Sum of an amount column as a double; null when nothing is summed.

    ``when`` restricts the rows summed, so several conditional totals can
    share one aggregation pass.  Every amount counts: those that fit the exact
    form are summed exactly, the others as doubles beside them.
    """
    a = _col(amount)
    if when is not None:
        a = F.when(when, a)
    exact = a.try_cast(EXACT_MONEY)
    fits = F.coalesce(exact.cast("double") == a, F.lit(False))
    ordinary = F.sum(F.when(fits, exact)).cast("double")
    others = F.sum(F.when(~fits, a))
    return F.coalesce(ordinary + others, ordinary, others)


def decimal_sum(amount: Column | str = "amount") -> Column:
    """Sum of an amount column as a decimal, for figures that are printed.

    Every decimal of an amount counts, up to twelve; amounts with more are
    summed as doubles first.  Null when the sum is not finite or has more than
    18 integer digits.
    """
    a = _col(amount)
    exact = a.try_cast(PRINTED_MONEY)
    fits = F.coalesce(exact.cast("double") == a, F.lit(False))
    others = F.coalesce(F.sum(F.when(~fits, a)), F.lit(0.0)).try_cast(PRINTED_MONEY)
    return (F.coalesce(F.sum(F.when(fits, exact)), F.lit(0)).try_cast(PRINTED_MONEY) + others).try_cast(PRINTED_MONEY)


def as_money(total: Column | str) -> Column:
    """A total as a double, 0 when there was nothing to sum."""
    return F.coalesce(_col(total).cast("double"), F.lit(0.0))


def money_sum(amount: Column | str = "amount", when: Column | None = None) -> Column:
    """Exact sum of an amount column as a double, 0 when nothing is summed."""
    return as_money(exact_sum(amount, when))


def ratio_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``, or 0 when ``whole`` is not above 0."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.when(w > 0, p / w * F.lit(100.0)).otherwise(F.lit(0.0))


def savings_rate(income: Column | str, expenses: Column | str) -> Column:
    """``(income - expenses) / income * 100``, or 0 without income."""
    i, e = _col(income), _col(expenses)
    return ratio_pct(i - e, i)


def parse_amount(text: Column | str) -> Column:
    """Amount text as cents, rounded half up; null for anything not a numeral.

    Accepts an optional sign, ASCII digits, an optional fraction and an
    optional exponent (``12.50``, ``+7.5``, ``1e3``).  Commas, currency
    signs, words, ``nan``, ``inf`` and non-ASCII digits give null, and so
    does a value with more than 16 integer digits.  Zero and negative values
    are kept; validation decides about them.
    """
    t = _col(text)
    # A numeral can have an exponent far beyond any decimal; its size is read as a double first.
    size = F.abs(t.try_cast("double"))
    return F.when(
        t.rlike(_NUMERAL),
        F.when(size < 0.004, F.lit(0).cast(CENTS)).when(
            size < 1e17, t.try_cast("decimal(38,2)").try_cast(CENTS)
        ),
    )


def _rounded_text(number: Column, places: int) -> Column:
    """A number rounded half to even once; its own text beyond 38 digits."""
    rounded = F.bround(number, places)
    return F.coalesce(rounded.try_cast(f"decimal(38,{places})").cast("string"), rounded.cast("string"))


def money_text(amount: Column | str) -> Column:
    """Amount rounded half to even to cents, as plain text (``1234.50``)."""
    return _rounded_text(_col(amount).cast("double"), 2)


def whole_dollar_label(amount: Column | str) -> Column:
    """``$1,235``, as above the bars of a chart: rounded half to even, thousands separated."""
    rounded = F.bround(_col(amount), 0)
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 0))
    return F.when(rounded < 0, F.concat(F.lit("-"), body)).otherwise(body)


def money_label(amount: Column | str) -> Column:
    """``$1234.50``; a negative amount reads ``-$5.00``."""
    a = _col(amount)
    body = F.concat(F.lit("$"), money_text(F.abs(a)))
    return F.when(a < 0, F.concat(F.lit("-"), body)).otherwise(body)


def grouped_money_label(amount: Column | str) -> Column:
    """``$1,234.50``, rounded half to even; ``-$5.00`` when negative, zero without a minus."""
    rounded = F.bround(_col(amount), 2)
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 2))
    return F.when(rounded < 0, F.concat(F.lit("-"), body)).otherwise(body)


def share_label(part: Column | str, whole: Column | str) -> Column:
    """``part`` as a percentage of ``whole`` (``12.3%``), both decimals; 0.0% unless ``whole`` is positive.

    The quotient is never rounded before its one decimal is: its tenths are
    counted whole, and the remainder decides, half to even.
    """
    p, w = _col(part), _col(whole)
    size, base = F.abs(p) * F.lit(1000), F.when(w > 0, w)
    left = size % base
    tenths = ((size - left) / base).cast("decimal(38,0)")
    up = (left > base - left) | ((left == base - left) & (tenths % 2 == 1))
    tenths = tenths + F.when(up, 1).otherwise(0)
    text = F.concat((tenths * F.expr("0.1BD")).cast("decimal(38,1)").cast("string"), F.lit("%"))
    signed = F.when((p < 0) & (tenths > 0), F.concat(F.lit("-"), text)).otherwise(text)
    return F.when(w > 0, signed).when(w <= 0, F.lit("0.0%"))


def percent_label(pct: Column | str) -> Column:
    """A percentage rounded half to even to one decimal, then ``%`` (``40.4%``)."""
    return F.concat(_rounded_text(_col(pct).cast("double"), 1), F.lit("%"))


def signed_amount(amount: Column | str = "amount", type_: Column | str = "type") -> Column:
    """The amount for income, its negation for every other type."""
    a, t = _col(amount), _col(type_)
    return F.when(t == F.lit("income"), a).otherwise(-a)
