"""Column expressions shared by every query: dates, money and text.

All are built from Spark's own functions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from sparkledger.functions.dates import (
    MONTH_NAMES,
    business_day,
    day_label,
    entry_time,
    month_bounds,
    month_name,
    month_start,
    short_month_name,
    strict_iso_day,
    year_bounds,
)
from sparkledger.functions.money import (
    CENTS,
    EXACT_MONEY,
    as_money,
    exact_sum,
    money_label,
    money_sum,
    money_text,
    parse_amount,
    percent_label,
    ratio_pct,
    savings_rate,
    signed_amount,
)
from sparkledger.functions.text import (
    blank_to_null,
    category_slug,
    clip,
    short_id,
    strip_space,
    type_label,
)

__all__ = [
    "CENTS",
    "EXACT_MONEY",
    "MONTH_NAMES",
    "as_money",
    "exact_sum",
    "blank_to_null",
    "business_day",
    "category_slug",
    "clip",
    "day_label",
    "entry_time",
    "money_label",
    "money_sum",
    "money_text",
    "month_bounds",
    "month_name",
    "month_start",
    "parse_amount",
    "percent_label",
    "ratio_pct",
    "savings_rate",
    "short_id",
    "short_month_name",
    "signed_amount",
    "strict_iso_day",
    "strip_space",
    "type_label",
    "year_bounds",
]
