"""Column expressions for text fields: trimming, slugs, short ids, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense: ASCII controls that count as space, the
# next-line control, and every Unicode space or line/paragraph separator
# (no-break space, ideographic space, ...).
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text with leading and trailing white space removed, Unicode included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def single_spaced(c: Column | str) -> Column:
    """Stripped text with every inner run of white space as one space."""
    return F.regexp_replace(strip_space(c), f"{_SPACE}+", " ")


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_space(c)
    return F.when(s != F.lit(""), s)


def category_slug(c: Column | str = "category") -> Column:
    """File-name slug of a category: spaces become ``_``, ``&`` becomes ``and``."""
    return F.replace(F.replace(_col(c), F.lit(" "), F.lit("_")), F.lit("&"), F.lit("and"))


def short_id(c: Column | str = "transaction_id") -> Column:
    """The first eight characters of an id followed by three dots."""
    return F.concat(F.substring(_col(c), 1, 8), F.lit("..."))


def clip(c: Column | str, length: int) -> Column:
    """The first ``length`` characters; null becomes empty."""
    return F.substring(F.coalesce(_col(c), F.lit("")), 1, length)


def description_label(c: Column | str = "description") -> Column:
    """A description as listings show it: a dash where there is none."""
    d = _col(c)
    return F.when(d != F.lit(""), d).otherwise(F.lit("-"))


def type_label(c: Column | str = "type") -> Column:
    """First character upper-cased, the rest lower-cased (``Expense``)."""
    t = _col(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
