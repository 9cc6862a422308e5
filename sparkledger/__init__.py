"""sparkledger: income and expense ledgers as Spark jobs.

The library validates and stores transactions in bulk or as a stream, keeps
them as month-partitioned Parquet, filters and searches them, and computes
balances, savings rates, category breakdowns, trends and monthly, yearly,
category and date-range reports, with distributed CSV and JSON exports.

Every query is a function from DataFrames to a lazy DataFrame built from
Spark's own functions; nothing collects ledger rows on the driver.

Packages:

* ``sparkledger.functions`` - column expressions (dates, money, text)
* ``sparkledger.sources`` - reading and storing the ledger, raw inputs, exports
* ``sparkledger.operators`` - selections, metrics, ingestion, deletion, quality
* ``sparkledger.plans`` - multi-section reports and screens, storage jobs
* ``sparkledger.streaming`` - continuous ingestion, deletion and dashboard
* ``sparkledger.jobs`` - ready-to-run jobs over a folder of tables
"""

__version__ = "0.1.0"
