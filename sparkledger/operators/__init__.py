"""Single-purpose operators over ledger, entry and removal DataFrames."""
