"""The standard category catalog as a small DataFrame.

Sixteen fixed rows; it never grows with the ledger, so joins against it are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.schema import EXPENSE, EXPENSE_CATEGORIES, INCOME, INCOME_CATEGORIES

_CATALOG_DDL = "type string, ordinal int, category string"


def catalog_rows() -> list[tuple[str, int, str]]:
    rows = [(INCOME, i + 1, c) for i, c in enumerate(INCOME_CATEGORIES)]
    rows += [(EXPENSE, i + 1, c) for i, c in enumerate(EXPENSE_CATEGORIES)]
    return rows


def category_catalog(spark: SparkSession, type_: str | None = None) -> DataFrame:
    """Standard categories ``(type, ordinal, category)`` in their fixed order.

    ``income`` or ``expense`` gives that type's list; anything else gives both.
    """
    df = spark.createDataFrame(catalog_rows(), _CATALOG_DDL)
    if type_ in (INCOME, EXPENSE):
        df = df.where(F.col("type") == type_)
    return df


def all_category_names(catalog: DataFrame) -> DataFrame:
    """Sorted, de-duplicated category names of a catalog, whatever the type."""
    return catalog.select("category").distinct().orderBy("category")


def is_standard(type_col: str = "type", category_col: str = "category"):
    """Column: the category is a standard name of the row's own type.

    An ``IN`` list over the sixteen fixed pairs, evaluated inside code
    generation; no join is needed for a list this small and fixed.
    """
    t, c = F.col(type_col), F.col(category_col)
    standard = (
        F.when(t == F.lit(INCOME), c.isin(*INCOME_CATEGORIES))
        .when(t == F.lit(EXPENSE), c.isin(*EXPENSE_CATEGORIES))
        .otherwise(F.lit(False))
    )
    return F.coalesce(standard, F.lit(False))
