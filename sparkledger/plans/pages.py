"""Everything one screen shows, computed in one job.

The dashboard, the visualizations page and the chart set each need several
small datasets.  Instead of one query per number, the sections of a screen
come from one ``GROUPING SETS`` aggregation (all time, each type and
category, each month), so the ledger is scanned once per screen; only the
dashboard's latest entries, a top-k over entry time, need a scan of their
own.  The chart set writes its aggregate once and derives its four datasets
from that written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day, short_month_name
from sparkledger.functions.money import as_money, exact_sum, savings_rate
from sparkledger.operators.selection import ranked_top
from sparkledger.plans.sections import grouping_id, real_rows, with_neutral_row
from sparkledger.schema import EXPENSE, INCOME
from sparkledger.session import fresh_folder


def _income_x(total: str = "total_x") -> Column:
    return F.sum(F.when(F.col("type") == INCOME, F.col(total)))


def _expense_x(total: str = "total_x") -> Column:
    return F.sum(F.when(F.col("type") == EXPENSE, F.col(total)))


def _stack(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def screen_aggregate(ledger: DataFrame) -> DataFrame:
    """Exact total and count per type, category, year and month of business day.

    Rows without a readable day keep a null year and month, so all-time
    figures still count them.  Its size grows with categories and months,
    not with ledger rows.
    """
    day = business_day("date")
    return ledger.groupBy(
        "type",
        "category",
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
    ).agg(exact_sum("amount").alias("total_x"), F.count(F.lit(1)).alias("n"))


def dashboard_refresh(ledger: DataFrame, recent: int = 10) -> DataFrame:
    """Sections ``stats``, ``recent`` and ``breakdown`` of the dashboard.

    The totals and the breakdown come from one grouping-sets aggregation;
    the latest entries are a distributed top-k over entry time.
    """
    keys = ["type", "category"]
    whole, by_cat = grouping_id(keys, []), grouping_id(keys, keys)
    rows = ledger.select("type", "category", "amount")
    g = with_neutral_row(rows).groupingSets([[], keys], *keys).agg(
        F.grouping_id().alias("gid"),
        exact_sum("amount", F.col("type") == INCOME).alias("income_x"),
        exact_sum("amount", F.col("type") == EXPENSE).alias("expense_x"),
        real_rows().alias("n"),
    )
    gid = F.col("gid")
    g = g.where((gid == whole) | ((gid == by_cat) & (F.col("type") == EXPENSE)))
    income, expenses = as_money("income_x"), as_money("expense_x")
    # Within the breakdown section the window sees one row per expense category.
    ranked = g.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("gid").orderBy(expenses.desc(), F.col("category").asc())
        ),
    )
    is_cat = gid == by_cat
    summary = ranked.select(
        F.when(is_cat, "breakdown").otherwise("stats").alias("section"),
        F.when(is_cat, F.col("rank")).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("id"),
        F.when(is_cat, F.col("category")).alias("category"),
        F.when(is_cat, expenses).alias("amount"),
        F.lit(None).cast("string").alias("description"),
        F.when(~is_cat, income).alias("total_income"),
        F.when(~is_cat, expenses).alias("total_expenses"),
        F.when(~is_cat, income - expenses).alias("balance"),
        F.when(~is_cat, F.col("n")).cast("bigint").alias("transaction_count"),
    )
    order = [F.col("created_at").desc(), F.col("transaction_id").desc()]
    latest = ranked_top(ledger, order, recent).select(
        F.lit("recent").alias("section"),
        "rank",
        F.col("transaction_id").alias("id"),
        "category",
        "amount",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )
    return summary.unionByName(latest, allowMissingColumns=True)


def visualizations_refresh(ledger: DataFrame, year: int, top: int = 5) -> DataFrame:
    """Sections ``totals``, ``breakdown``, ``top5`` and ``months`` of the charts page.

    One grouping-sets aggregation over one scan gives the all-time totals,
    each type and category, and each month of ``year``.  The top five are
    the first ranks of the breakdown, emitted a second time under their own
    section name.
    """
    keys = ["type", "category", "year_month"]
    whole = grouping_id(keys, [])
    by_cat = grouping_id(keys, ["type", "category"])
    by_month = grouping_id(keys, ["year_month"])
    day = business_day("date")
    rows = ledger.select(
        "type",
        "category",
        F.when(F.year(day) == year, F.month(day)).cast("int").alias("year_month"),
        "amount",
    )
    g = with_neutral_row(rows).groupingSets(
        [[], ["type", "category"], ["year_month"]], *keys
    ).agg(
        F.grouping_id().alias("gid"),
        exact_sum("amount", F.col("type") == INCOME).alias("income_x"),
        exact_sum("amount", F.col("type") == EXPENSE).alias("expense_x"),
    )
    gid = F.col("gid")
    g = g.where(
        (gid == whole)
        | ((gid == by_cat) & (F.col("type") == EXPENSE))
        | ((gid == by_month) & F.col("year_month").isNotNull())
    )
    income, expenses = as_money("income_x"), as_money("expense_x")
    ranked = g.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("gid").orderBy(expenses.desc(), F.col("category").asc())
        ),
    )
    is_cat, is_month = gid == by_cat, gid == by_month
    sections = (
        F.when(is_cat & (F.col("rank") <= top), F.array(F.lit("breakdown"), F.lit("top5")))
        .when(is_cat, F.array(F.lit("breakdown")))
        .when(is_month, F.array(F.lit("months")))
        .otherwise(F.array(F.lit("totals")))
    )
    return ranked.select(
        F.explode(sections).alias("section"),
        F.when(is_cat, F.col("rank")).cast("int").alias("rank"),
        F.when(is_month, F.col("year_month")).cast("int").alias("month"),
        F.when(is_cat, F.col("category")).alias("category"),
        F.when(is_cat, expenses).alias("total"),
        F.when(~is_cat, income).alias("income"),
        F.when(~is_cat, expenses).alias("expenses"),
        F.when(~is_cat, income - expenses).alias("net"),
        F.when(gid == whole, savings_rate(income, expenses)).alias("savings_rate"),
    )


def chart_sections(agg: DataFrame, year: int) -> dict[str, DataFrame]:
    """The four standard charts' data, each derived from the screen aggregate."""
    expense_breakdown = (
        agg.where(F.col("type") == EXPENSE)
        .groupBy("category")
        .agg(F.sum("total_x").alias("total_x"))
        .select(
            F.lit("expense_breakdown").alias("section"),
            F.col("category").alias("label"),
            as_money("total_x").alias("amount"),
        )
    )
    totals = agg.agg(_income_x().alias("i"), _expense_x().alias("e")).select(
        as_money("i").alias("i"), as_money("e").alias("e")
    )
    income_vs_expenses = totals.select(
        F.lit("income_vs_expenses").alias("section"),
        F.inline(
            F.array(
                F.struct(F.lit("Income").alias("label"), F.col("i").alias("amount")),
                F.struct(F.lit("Expenses").alias("label"), F.col("e").alias("amount")),
                F.struct(F.lit("Net Savings").alias("label"), (F.col("i") - F.col("e")).alias("amount")),
            )
        ),
    )
    in_year = agg.where(F.col("year") == year)
    by_month = in_year.groupBy("month").agg(
        _income_x().alias("income_x"), _expense_x().alias("expense_x"), F.sum("n").alias("n")
    )
    spark = agg.sparkSession
    calendar = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    trend = calendar.join(F.broadcast(by_month), "month", "left")
    # Twelve calendar rows: the window only decides whether the year has rows.
    has_rows = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy()) > 0
    monthly_trend = trend.withColumn("has_rows", has_rows).where("has_rows").select(
        F.lit("monthly_trend").alias("section"),
        F.col("month"),
        short_month_name("month").alias("label"),
        as_money("income_x").alias("income"),
        as_money("expense_x").alias("expenses"),
    )
    category_comparison = (
        agg.groupBy("type", "category")
        .agg(F.sum("total_x").alias("total_x"))
        .select(
            F.lit("category_comparison").alias("section"),
            "type",
            F.col("category").alias("label"),
            as_money("total_x").alias("amount"),
        )
    )
    return {
        "expense_breakdown": expense_breakdown,
        "income_vs_expenses": income_vs_expenses,
        "monthly_trend": monthly_trend,
        "category_comparison": category_comparison,
    }


_CHART_COLUMNS = ["section", "type", "label", "month", "amount", "income", "expenses"]


def _chart_shape(df: DataFrame) -> DataFrame:
    for c, t in [
        ("type", "string"),
        ("label", "string"),
        ("month", "int"),
        ("amount", "double"),
        ("income", "double"),
        ("expenses", "double"),
    ]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df.select(*_CHART_COLUMNS)


def chart_datasets(ledger: DataFrame, year: int, out_dir: str | None = None) -> DataFrame:
    """Writes the four charts' data, one folder per chart, from one ledger pass.

    The shared aggregate is written once and read back, which both cuts the
    plan's lineage and guarantees that the four charts agree.  Returns the
    written sections, stacked.
    """
    spark = ledger.sparkSession
    out_dir = out_dir or fresh_folder(spark, "charts")
    screen_aggregate(ledger).write.mode("errorifexists").parquet(f"{out_dir}/_aggregate")
    agg = spark.read.parquet(f"{out_dir}/_aggregate")
    parts = []
    for name, section in chart_sections(agg, year).items():
        path = f"{out_dir}/{name}"
        _chart_shape(section).write.mode("errorifexists").parquet(path)
        parts.append(spark.read.parquet(path))
    return _stack(*parts)
