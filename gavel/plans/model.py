"""The marketplace star schema as DataFrame transforms, layer by layer.

Three raw feeds (buyers, sales, bids called "transactions") become fifteen tables:

* bronze: each feed unchanged.
* quarantine: raw rows breaking a rule, kept for repair (buyers, transactions).
* silver: cleaned and typed tables (buyers, sales, transactions, the sale/seller
  bridge and sellers).
* gold: the item, sale, buyer and seller dimensions and the bid fact table.

Deliberate semantics, kept because they change row counts:

* Quarantine tests raw text while silver transactions test typed values, so a bid
  whose amount is present but unparseable (``'n/a'``) is in neither table.
* Sales are deduplicated on raw text before typing (``'7'`` and ``'007'`` give two
  rows); the bridge and sellers are typed first, then deduplicated.
* Dimension keys are not unique: a seller or item with two spellings has two rows.
* The fact join pairs each bid with every seller of its sale, and drops bids whose
  sale has no bridge row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parsing import (decimal_number, first_number, lenient_integer, strict_utc_date,
                                     strict_utc_timestamp, trim_spaces)
from gavel.operators.quality import quarantine_rows, ruleset_filter, ruleset_gate

# The buyer rules: drop from silver and quarantine on violation.
BUYER_RULES = {
    "valid_id": "id IS NOT NULL",
    "valid_name": "name IS NOT NULL",
    "valid_username": "username IS NOT NULL",
    "valid_email": "email IS NOT NULL AND contains(email, '@')",
}

# The bid rules: drop from silver (typed values) and quarantine (raw text) on violation.
TRANSACTION_RULES = {
    "valid_transaction": "transaction IS NOT NULL",
    "valid_transactioner": "transactioner IS NOT NULL",
}

# The sales rules as stated on the raw text, for reporting.
SALES_RULES = {
    "valid_salesid": "salesid IS NOT NULL",
    "valid_sales_type": "sales_type IS NOT NULL",
}



def sales_gate_rules() -> dict:
    """The sales rules as the fail-the-run gate enforces them: the id must read as an integer."""
    return {
        "valid_salesid": lenient_integer("salesid").isNotNull(),
        "valid_sales_type": F.col("sales_type").isNotNull(),
    }

SILVER_TRANSACTION_COLUMNS = ["sales_id", "transaction", "transactioner", "open_transaction", "item_id",
                              "item", "item_description", "price", "datetime", "date_transaction"]
FACT_COLUMNS = ["transaction", "sales_id", "item_id", "seller_id", "transactioner", "open_transaction",
                "price", "datetime", "date_transaction"]


def quarantine_buyers(bronze_buyers: DataFrame) -> DataFrame:
    """Raw buyer rows that break at least one buyer rule, unchanged."""
    return quarantine_rows(bronze_buyers, BUYER_RULES)


def quarantine_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """Raw bid rows whose amount or bidder text is NULL, unchanged."""
    return quarantine_rows(bronze_transactions, TRANSACTION_RULES)


def silver_buyers(bronze_buyers: DataFrame) -> DataFrame:
    """Raw buyer rows passing all four buyer rules; every column passes through untouched."""
    return ruleset_filter(bronze_buyers, BUYER_RULES)


def typed_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """Rename and type every bid row (no rows dropped): lenient integers, decimal amounts, strict UTC time."""
    return bronze_transactions.select(
        lenient_integer("salesid").alias("sales_id"),
        decimal_number("transaction").alias("transaction"),
        F.col("transactioner"),
        decimal_number("opentransaction").alias("open_transaction"),
        lenient_integer("itemid").alias("item_id"),
        F.col("item"),
        trim_spaces("item_description").alias("item_description"),
        decimal_number("price").alias("price"),
        strict_utc_timestamp("datetime").alias("datetime"),
        strict_utc_date("datetime").alias("date_transaction"),
    )


def silver_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """Typed bids whose typed amount and bidder are present; repeats kept, no dedup."""
    # A present typed value implies present raw text, so this raw-text filter changes no
    # result; it lets the Parquet scan skip rows before any parsing happens.
    present = bronze_transactions.filter(F.col("transaction").isNotNull() & F.col("transactioner").isNotNull())
    return ruleset_filter(typed_transactions(present), TRANSACTION_RULES)


def check_sales_gate(bronze_sales: DataFrame) -> None:
    """Raise :class:`~gavel.operators.quality.RuleViolation` naming each broken sales rule."""
    ruleset_gate(bronze_sales, sales_gate_rules())


def silver_sales(bronze_sales: DataFrame, gate: bool = True) -> DataFrame:
    """Distinct raw (salesid, sales_type) pairs, then typed, with the duration in days from the type text."""
    if gate:
        check_sales_gate(bronze_sales)
    pairs = bronze_sales.select("salesid", "sales_type").distinct()
    return pairs.select(lenient_integer("salesid").alias("sales_id"), F.col("sales_type"),
                        first_number("sales_type").alias("sales_days"))


def silver_sales_sellers(bronze_sales: DataFrame) -> DataFrame:
    """The sale/seller bridge: typed (seller_id INT, sales_id BIGINT) pairs, distinct, NULLs equal."""
    return bronze_sales.select(lenient_integer("seller_id", 32).alias("seller_id"),
                               lenient_integer("salesid").alias("sales_id")).distinct()


def silver_sellers(bronze_sales: DataFrame) -> DataFrame:
    """Distinct (typed seller_id, name, email, username) tuples; one row per seller version."""
    return bronze_sales.select(lenient_integer("seller_id", 32).alias("seller_id"),
                               "name", "email", "username").distinct()


def gold_items(silver_tx: DataFrame) -> DataFrame:
    """Distinct (item_id, item, item_description) versions of the cleaned bids."""
    return silver_tx.select("item_id", "item", "item_description").distinct()


def gold_sales(silver_sales_df: DataFrame) -> DataFrame:
    """The sale dimension: the sale table's three columns, rows as they are."""
    return silver_sales_df.select("sales_id", "sales_type", "sales_days")


def gold_transactions(silver_tx: DataFrame, bridge: DataFrame) -> DataFrame:
    """The bid fact table: each cleaned bid paired with every bridge row of its sale.

    Adaptive execution splits a sale that holds a large share of all bids over many tasks.
    """
    return silver_tx.join(bridge, "sales_id").select(*FACT_COLUMNS)


def gold_buyers(silver_buyers_df: DataFrame) -> DataFrame:
    """The buyer dimension: a copy of the cleaned buyer table."""
    return silver_buyers_df


def gold_sellers(silver_sellers_df: DataFrame) -> DataFrame:
    """The seller dimension: a copy of the seller table."""
    return silver_sellers_df
