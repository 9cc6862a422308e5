"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and a folder that holds the tables
``ledger.parquet`` (stored transactions), ``entries.parquet`` (raw
submissions) and ``removals.parquet`` (delete requests), runs one query of
the library on them, and returns the result as a lazy DataFrame.  Report
parameters are keyword arguments; their defaults are example periods.

Jobs that write (exports, saves, ingestion, streams) put their files in a
fresh folder under the session's shared work folder (see
``sparkledger.session``) unless ``out_dir`` is given.

Jobs that change the ledger (saves, entries, deletions) keep it as a store at
``out_dir`` (see ``sparkledger.plans.store``).  They continue the store that is
there, and every other job reads it when given that folder as its data folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sparkledger.functions.dates import month_bounds, year_bounds
from sparkledger.operators import deletion, history, ingest, metrics, misspellings, patterns, quality, selection, suggestions
from sparkledger.plans import migration, ordered_copy, pages, reports, search_index, store, typical
from sparkledger.plans.current_reports import change_reports
from sparkledger.plans.current_reports import current_monthly_reports as report_figures
from sparkledger.plans.versions import latest_contents
from sparkledger.schema import LEDGER_COLUMNS
from sparkledger.session import fresh_folder
from sparkledger.sources import exports
from sparkledger.sources.ledger import partitioned_for_storage, path_is_empty, read_stored, with_parsed_times
from sparkledger.sources.ledger import save_ledger as save_copy
from sparkledger.sources.raw import read_entries, read_removals
from sparkledger.streaming.budgets import ALERT, start_budget_alerts
from sparkledger.streaming.changes import start_stream_deletions, start_stream_ingest
from sparkledger.streaming.dashboard import latest_dashboard, start_live_dashboard
from sparkledger.streaming.reports import start_report_changes


def ledger_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/ledger.parquet"


def booked_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/booked.parquet"


def entries_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/entries.parquet"


def removals_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/removals.parquet"


def stored_ledger(spark: SparkSession, data_dir: str, days: tuple[str, str] | None = None) -> DataFrame:
    """The ledger of a data folder, in storage form: that of its store, if it has one.

    A store reads only the months from the first to the last of ``days``.
    """
    if store.is_store(spark, data_dir):
        return store.current_ledger(spark, data_dir, days).select(*LEDGER_COLUMNS)
    return read_stored(spark, ledger_path(data_dir))


def _store(spark: SparkSession, data_dir: str, out_dir: str | None, tables: tuple[str, ...] = ("ledger",)) -> str:
    """The store at ``out_dir``, begun with the data folder's ledger if it is new."""
    root = out_dir or fresh_folder(spark, "store")
    files = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables]
    store.begin(spark, root, *([data_dir] if store.is_store(spark, data_dir) else files))
    return root


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entries(spark, entries_path(data_dir))


def _removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_removals(spark, removals_path(data_dir))


# ------------------------------------------------------------- storage


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its parsed business day and entry time."""
    return with_parsed_times(stored_ledger(spark, data_dir))


def save_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the ledger as a new month-partitioned copy, now the current one; returns its rows."""
    root = _store(spark, data_dir, out_dir)
    store.change(spark, root, merge=True)
    return partitioned_for_storage(store.current_ledger(spark, root))


def save_ordered_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores a copy whose files suit filters on day, category and amount alike; returns its rows."""
    dest = f"{out_dir or fresh_folder(spark, 'ordered')}/ledger"
    ordered_copy.save_ordered(stored_ledger(spark, data_dir), dest)
    return read_stored(spark, dest)


def migrate_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Moves the stored ledger into typed storage; sets aside rows that break the entry rules."""
    root = out_dir or fresh_folder(spark, "migrated")
    return migration.migrate(stored_ledger(spark, data_dir), f"{root}/ledger", f"{root}/quarantine")


def unify_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores a copy of the ledger with one spelling per category; returns the names replaced."""
    root = out_dir or fresh_folder(spark, "unified")
    ledger = stored_ledger(spark, data_dir)
    migration.preferred_names(ledger).write.parquet(f"{root}/names")
    names = spark.read.parquet(f"{root}/names")
    save_copy(migration.with_preferred_names(ledger, names), f"{root}/ledger")
    return names


# ------------------------------------------------------------- selections


def filter_date_range(
    spark: SparkSession, data_dir: str, start: str = "2024-03-01", end: str = "2024-04-01"
) -> DataFrame:
    """Rows whose business day lies in the closed range."""
    return selection.filter_date_range(stored_ledger(spark, data_dir, (start, end)), start, end)


def filter_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """One calendar month's rows."""
    return selection.filter_month(stored_ledger(spark, data_dir, month_bounds(year, month)), year, month)


def filter_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One calendar year's rows."""
    return selection.filter_year(stored_ledger(spark, data_dir, year_bounds(year)), year)


def filter_transactions(
    spark: SparkSession, data_dir: str, type_: str | None = "expense", category: str | None = "Gift"
) -> DataFrame:
    """Rows of an optional type and an optional category."""
    return selection.filter_transactions(stored_ledger(spark, data_dir), type_, category)


def list_transactions(
    spark: SparkSession,
    data_dir: str,
    type_: str | None = "expense",
    category: str | None = "Food & Dining",
    limit: int | None = 100,
) -> DataFrame:
    """Filtered rows, newest business day first, up to a limit."""
    return selection.list_transactions(stored_ledger(spark, data_dir), type_, category, limit)


def search_transactions(spark: SparkSession, data_dir: str, keyword: str = "Groceries") -> DataFrame:
    """Rows whose description or category holds the keyword."""
    return selection.search_transactions(stored_ledger(spark, data_dir), keyword)


def search_with_index(
    spark: SparkSession, data_dir: str, keyword: str = "Groceries", out_dir: str | None = None
) -> DataFrame:
    """Rows whose description or category holds a keyword, read from an indexed copy of the ledger.

    The copy is made once: a later call with the same ``out_dir`` only reads it.
    """
    root = out_dir or fresh_folder(spark, "search-index")
    if path_is_empty(spark, f"{root}/pieces"):
        search_index.build_search_index(stored_ledger(spark, data_dir), root)
    return search_index.search_indexed(spark, root, keyword)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows entered last."""
    return selection.recent_transactions(stored_ledger(spark, data_dir), 10)


def recent_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's ten newest rows by business day."""
    return selection.recent_in_category(stored_ledger(spark, data_dir), 10)


def spending_timeline(
    spark: SparkSession, data_dir: str, category: str = "Food & Dining"
) -> DataFrame:
    """One category's rows as time-series points, oldest first."""
    return selection.spending_timeline(stored_ledger(spark, data_dir), category)


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable statement lines for every row."""
    return selection.statement_lines(stored_ledger(spark, data_dir))


# ------------------------------------------------------------- metrics


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows."""
    return metrics.transaction_count(stored_ledger(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Income, expenses and net savings of a calendar year."""
    return metrics.period_totals(stored_ledger(spark, data_dir, year_bounds(year)), year)


def balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time income minus expenses."""
    return metrics.balance(stored_ledger(spark, data_dir))


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals, balance and row count."""
    return metrics.dashboard_stats(stored_ledger(spark, data_dir))


def savings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals with the savings rate."""
    return metrics.savings_overview(stored_ledger(spark, data_dir))


def income_vs_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, Expenses and Net Savings as three points."""
    return metrics.income_vs_expenses(stored_ledger(spark, data_dir))


def expenses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time expense total per category, largest first."""
    return metrics.expenses_by_category(stored_ledger(spark, data_dir))


def top_expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest expense categories of all time."""
    return metrics.top_expense_categories(stored_ledger(spark, data_dir), 5)


def category_breakdown(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """One month's total and count per type and category."""
    return metrics.category_breakdown(stored_ledger(spark, data_dir, month_bounds(year, month)), year, month)


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time total per stored type and category."""
    return metrics.category_comparison(stored_ledger(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, largest and smallest amount per category."""
    return metrics.category_stats(stored_ledger(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its type's all-time total."""
    return metrics.category_share(stored_ledger(spark, data_dir))


def custom_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-standard categories in use, per type."""
    return metrics.custom_category_usage(stored_ledger(spark, data_dir))


def used_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories in the ledger."""
    return metrics.used_categories(stored_ledger(spark, data_dir))


def category_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and in-use category names, sorted, for a listing filter."""
    return metrics.category_filter_options(stored_ledger(spark, data_dir))


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and mean per month, type and category."""
    return metrics.monthly_category_summary(stored_ledger(spark, data_dir))


def monthly_breakdown(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Income, expenses and savings per active month of a year."""
    return metrics.monthly_breakdown(stored_ledger(spark, data_dir, year_bounds(year)), year)


def monthly_trend(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Income and expenses for all twelve months of a year."""
    return metrics.monthly_trend(stored_ledger(spark, data_dir, year_bounds(year)), year)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's totals and savings rate."""
    return metrics.yearly_totals(stored_ledger(spark, data_dir))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's income, expenses and closing balance."""
    return metrics.balance_history(stored_ledger(spark, data_dir))


def _whole_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger with the rows that earlier ingestion has booked."""
    if store.is_store(spark, data_dir):
        return stored_ledger(spark, data_dir)
    return read_stored(spark, [ledger_path(data_dir), booked_path(data_dir)])


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance as the books showed it at each month's end."""
    return history.month_end_balances(_whole_ledger(spark, data_dir), _removals(spark, data_dir))


def misspelt_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names one letter away from a much more common one."""
    return misspellings.misspelt_categories(stored_ledger(spark, data_dir))


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that only moved between a user's own pockets, as pairs of rows."""
    return patterns.match_transfers(stored_ledger(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly payments such as rent or subscriptions."""
    return patterns.recurring_payments(stored_ledger(spark, data_dir))


def typical_amounts(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = (2024, 7),
    last: tuple[int, int] = (2025, 6),
    out_dir: str | None = None,
) -> DataFrame:
    """Median and quartiles per category for a range of months, from stored monthly summaries.

    Summaries are made once: a later call with the same ``out_dir`` only reads them.
    """
    summaries = f"{out_dir or fresh_folder(spark, 'typical-amounts')}/months"
    if path_is_empty(spark, summaries):
        typical.monthly_amounts(stored_ledger(spark, data_dir)).write.parquet(summaries)
    return typical.typical_amounts(spark.read.parquet(summaries), first, last)


def overlapping_month_totals(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Month totals where each month also takes the first day of the next."""
    return metrics.overlapping_month_totals(stored_ledger(spark, data_dir, (f"{year:04d}-01-01", f"{year + 1:04d}-01-01")), year)


def top_yearly_expenses(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """A year's ten largest expense categories with shares."""
    return metrics.top_yearly_expenses(stored_ledger(spark, data_dir, year_bounds(year)), year, 10)


# ------------------------------------------------------------- quality


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once, and whether their copies are identical."""
    return quality.duplicate_transactions(stored_ledger(spark, data_dir))


def ledger_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten named counts of rows that break the ledger's conventions."""
    return quality.ledger_quality_audit(stored_ledger(spark, data_dir))


# ------------------------------------------------------------- reports


def monthly_report(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """One calendar month's report."""
    return reports.monthly_report(stored_ledger(spark, data_dir, month_bounds(year, month)), year, month)


def monthly_reports_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar month's report in one job."""
    return reports.monthly_reports_all(stored_ledger(spark, data_dir))


def printed_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar month's report as lines of text."""
    return reports.printed_monthly_reports(stored_ledger(spark, data_dir))


def yearly_report(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One calendar year's report."""
    return reports.yearly_report(stored_ledger(spark, data_dir, year_bounds(year)), year)


def yearly_report_legacy(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One year's report in which each period also takes the first day after it."""
    return reports.yearly_report(stored_ledger(spark, data_dir, (f"{year:04d}-01-01", f"{year + 1:04d}-01-01")), year, include_next_start=True)


def monthly_reports_range(
    spark: SparkSession, data_dir: str, first: tuple[int, int] = (2024, 7), last: tuple[int, int] = (2025, 6)
) -> DataFrame:
    """The report of every calendar month of a statement period."""
    return reports.monthly_reports_range(stored_ledger(spark, data_dir, (month_bounds(*first)[0], month_bounds(*last)[1])), first, last)


def yearly_reports_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar year's totals and largest expense categories."""
    return reports.yearly_reports_all(stored_ledger(spark, data_dir))


def category_report(
    spark: SparkSession, data_dir: str, category: str = "Food & Dining"
) -> DataFrame:
    """One category's statistics beside its ten newest rows."""
    return reports.category_report(stored_ledger(spark, data_dir), category)


def category_reports_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's report in one job."""
    return reports.category_reports_all(stored_ledger(spark, data_dir))


def range_report(
    spark: SparkSession, data_dir: str, start: str = "2024-03-01", end: str = "2024-04-01"
) -> DataFrame:
    """Totals and expense categories of a closed date range."""
    return reports.range_report(stored_ledger(spark, data_dir, (start, end)), start, end)


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON report documents per month and per year."""
    return reports.report_documents(stored_ledger(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the dashboard shows, in one job."""
    return pages.dashboard_refresh(stored_ledger(spark, data_dir))


def visualizations_refresh(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Everything the visualizations page charts, in one job."""
    return pages.visualizations_refresh(stored_ledger(spark, data_dir), year)


def chart_datasets(
    spark: SparkSession, data_dir: str, year: int = 2025, out_dir: str | None = None
) -> DataFrame:
    """Writes the four standard charts' data from one ledger pass; returns it."""
    return pages.chart_datasets(stored_ledger(spark, data_dir), year, out_dir)


# ------------------------------------------------------------- exports


def export_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row as CSV, newest first."""
    return exports.export_all(stored_ledger(spark, data_dir), out_dir or fresh_folder(spark, "export-all"))


def export_by_type(
    spark: SparkSession, data_dir: str, type_: str = "expense", out_dir: str | None = None
) -> DataFrame:
    """One type's rows as CSV, newest first."""
    dest = out_dir or fresh_folder(spark, f"export-{type_}")
    return exports.export_by_type(stored_ledger(spark, data_dir), type_, dest)


def export_by_category(
    spark: SparkSession, data_dir: str, category: str = "Food & Dining", out_dir: str | None = None
) -> DataFrame:
    """One category's rows as CSV in a folder named by its slug."""
    root = out_dir or fresh_folder(spark, "export-category")
    return exports.export_by_category(stored_ledger(spark, data_dir), category, root)


def export_every_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All categories at once, one CSV folder per slug."""
    dest = out_dir or fresh_folder(spark, "export-categories")
    return exports.export_every_category(stored_ledger(spark, data_dir), dest)


def export_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-01",
    end: str = "2024-04-01",
    out_dir: str | None = None,
) -> DataFrame:
    """A closed date range's rows as CSV, newest first."""
    dest = out_dir or fresh_folder(spark, "export-range")
    return exports.export_date_range(stored_ledger(spark, data_dir, (start, end)), start, end, dest)


def export_monthly_summary(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3, out_dir: str | None = None
) -> DataFrame:
    """One month's per-category summary as CSV."""
    dest = out_dir or fresh_folder(spark, "export-summary")
    return exports.export_monthly_summary(stored_ledger(spark, data_dir, month_bounds(year, month)), year, month, dest)


def export_json_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row as a JSON record, newest first."""
    dest = out_dir or fresh_folder(spark, "export-json")
    return exports.export_json_records(stored_ledger(spark, data_dir), dest)


# ------------------------------------------------------------- entries


def coerce_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed and parsed fields of every distinct submission."""
    return ingest.coerce_entries(_entries(spark, data_dir))


def validate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct submission's validation outcome."""
    return ingest.validate_entries(_entries(spark, data_dir))


def stamp_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions with defaults, new ids and entry times."""
    return ingest.stamp_entries(_entries(spark, data_dir))


def flag_custom_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions marked when their category is not standard."""
    return ingest.flag_custom_categories(_entries(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected submissions per channel and reason."""
    return ingest.rejection_summary(_entries(spark, data_dir))


def entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every submission: rejected, waiting, stored or removed."""
    booked = spark.read.parquet(booked_path(data_dir))
    return ingest.entry_outcomes(_entries(spark, data_dir), booked, _removals(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category that each submission's description suggests, learned from the ledger."""
    return suggestions.suggest_categories(stored_ledger(spark, data_dir), _entries(spark, data_dir))


def ingest_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates, stamps and stores submissions; quarantines the rejected ones."""
    root = out_dir or fresh_folder(spark, "store")
    entries = _entries(spark, data_dir)
    store.change(spark, root, entries=entries)
    return store.stored_submissions(spark, root, entries)


def append_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored ledger followed by the newly accepted submissions."""
    root = _store(spark, data_dir, out_dir)
    store.change(spark, root, entries=_entries(spark, data_dir))
    return stored_ledger(spark, root)


def delete_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removes requested ids from the stored ledger; returns what is left."""
    root = _store(spark, data_dir, out_dir)
    store.change(spark, root, removals=_removals(spark, data_dir))
    return stored_ledger(spark, root)


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested id exists and how many rows it removes."""
    return deletion.delete_outcomes(stored_ledger(spark, data_dir), _removals(spark, data_dir))


def update_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies deletions and new entries to the one stored ledger; returns it.

    The first run starts the store from the ledger and the rows that earlier
    ingestion has booked.
    """
    root = _store(spark, data_dir, out_dir, ("ledger", "booked"))
    store.change(spark, root, _entries(spark, data_dir), _removals(spark, data_dir))
    return store.current_ledger(spark, root)


# ------------------------------------------------------------- streams


def stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the ingestion stream over the entries until caught up; returns what it stored.

    The stream is started twice on the same checkpoint, as a stop and
    restart would: the second run finds nothing new and stores nothing.
    """
    root = out_dir or fresh_folder(spark, "stream-ingest")
    for _ in range(2):
        query = start_stream_ingest(
            spark,
            entries_path(data_dir),
            root,
            f"{root}/entries-checkpoint",
            available_now=True,
        )
        query.awaitTermination()
    return store.stored_submissions(spark, root)


def current_monthly_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every month's report, kept current by streams of added and deleted rows.

    Starts from the ledger, then counts the booked rows and the delete requests
    as they arrive, with a stop and restart.
    """
    root = out_dir or fresh_folder(spark, "current-reports")
    figures = f"{root}/figures"
    if latest_contents(spark, figures) is None:
        change_reports(spark, figures, added=read_stored(spark, ledger_path(data_dir)))
    for name, source in 2 * [("booked", booked_path(data_dir)), ("removals", removals_path(data_dir))]:
        start_report_changes(
            spark, source, figures, f"{root}/{name}-checkpoint", deletions=name == "removals", available_now=True
        ).awaitTermination()
    return report_figures(spark, figures)


def budget_alerts(
    spark: SparkSession, data_dir: str, budget: str = "1000.00", out_dir: str | None = None
) -> DataFrame:
    """Categories whose expenses exceeded the monthly budget, each told once; with a stop and restart."""
    root = out_dir or fresh_folder(spark, "budget-alerts")
    for _ in range(2):
        start_budget_alerts(
            spark, entries_path(data_dir), f"{root}/alerts", f"{root}/checkpoint", Decimal(budget), available_now=True
        ).awaitTermination()
    return spark.read.schema(ALERT).parquet(f"{root}/alerts")


def live_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the dashboard stream over the ledger until caught up; returns its latest result."""
    root = out_dir or fresh_folder(spark, "live-dashboard")
    for _ in range(2):
        query = start_live_dashboard(
            spark, ledger_path(data_dir), f"{root}/published", f"{root}/checkpoint", available_now=True
        )
        query.awaitTermination()
    return latest_dashboard(spark, f"{root}/published")


def stream_deletions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the deletion stream over the requests until caught up; returns the ledger left."""
    root = _store(spark, data_dir, out_dir)
    for _ in range(2):
        query = start_stream_deletions(
            spark,
            removals_path(data_dir),
            root,
            f"{root}/removals-checkpoint",
            available_now=True,
        )
        query.awaitTermination()
    return stored_ledger(spark, root)
