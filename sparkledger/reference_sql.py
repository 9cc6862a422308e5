"""Plain SQL statements of what queries return, for checking the Spark jobs.

Each ``<query>.sql`` file beside the code of a query states, in DuckDB's
dialect over views named ``ledger``, ``entries`` and ``removals``, the rows
that query must return with its default parameters.  Tests run both and
compare.  Queries whose output holds fresh random ids, or that is not fixed
beyond its purpose, have no such file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every query's reference SQL, keyed by query name."""
    root = resources.files("sparkledger")
    found: dict[str, str] = {}
    for package in ("operators", "plans", "sources", "streaming"):
        folder = root / package / "sql"
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return found
