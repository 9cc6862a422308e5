"""Schemas of the stored ledger, of raw entries and of delete requests.

Every reader in the library declares one of these schemas instead of
inferring it from files, so a file written with an unexpected layout fails
loudly or reads as nulls rather than silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns of a stored transaction, in storage order.
LEDGER_COLUMNS = [
    "transaction_id",
    "date",
    "type",
    "category",
    "amount",
    "description",
    "created_at",
]

# Storage form of the ledger: text dates and times, double amounts.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# Rows appended by ingestion also carry the submission id they came from, so
# that a rerun can recognise what is already stored.  Rows of older files read
# it as null.
STORED_LEDGER_SCHEMA = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField("entry_id", T.LongType())]
)

# A raw submission, before validation: every business field is text.
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# A request to delete every stored row with one transaction id.
REMOVAL_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Standard categories of each type, in their display order.
EXPENSE_CATEGORIES = [
    "Food & Dining",
    "Transportation",
    "Shopping",
    "Entertainment",
    "Bills & Utilities",
    "Healthcare",
    "Education",
    "Travel",
    "Groceries",
    "Other Expenses",
]
INCOME_CATEGORIES = [
    "Salary",
    "Freelance",
    "Business",
    "Investment",
    "Gift",
    "Other Income",
]

INCOME = "income"
EXPENSE = "expense"
TRANSACTION_TYPES = (INCOME, EXPENSE)
