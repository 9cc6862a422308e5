"""Sources and sinks: the stored ledger, raw inputs, the category catalog, exports."""
