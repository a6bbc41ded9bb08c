"""The bid fact table joined to its dimensions for reporting.

Dimension keys are not unique (a sale, item or seller may have several spellings,
a username several buyer versions), so each dimension is first reduced to one row
per key, always one whole version: of a sale the one with the longest duration, then the
smallest type text; of an item the smallest title, then description; of a seller the smallest
name, email and username; of a buyer username the latest. NULLs come last. Every fact row
therefore appears exactly once in the result. Calendar attributes are computed from
the bid date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.calendar import calendar_columns
from gavel.operators.latest import ascending_nulls_last, first_per_key, newest_first
from gavel.plans.buyers import update_time


def _smallest(*columns: str) -> list[Column]:
    return [key for c in columns for key in ascending_nulls_last(F.col(c))]


def _one_version(dimension: DataFrame, key: str, preference: list[Column]) -> DataFrame:
    """One whole row of ``dimension`` per key."""
    return first_per_key(dimension.withColumnRenamed(key, "_key"), F.col("_key"), key, [*preference]).drop("_key")


def fact_with_dimensions(fact: DataFrame, sales_dim: DataFrame, items_dim: DataFrame,
                         sellers_dim: DataFrame, buyers_dim: DataFrame) -> DataFrame:
    sales = _one_version(sales_dim, "sales_id", [F.col("sales_days").isNull(), -F.col("sales_days"), *ascending_nulls_last(F.col("sales_type"))])
    items = _one_version(items_dim, "item_id", _smallest("item", "item_description"))
    sellers = (_one_version(sellers_dim, "seller_id", _smallest("name", "email", "username"))
               .withColumnsRenamed({c: f"seller_{c}" for c in ("name", "email", "username")}))
    pref = newest_first(update_time()) + ascending_nulls_last(F.col("id"))
    buyers = (first_per_key(buyers_dim, F.col("username"), "transactioner", pref)
              .select("transactioner", F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"),
                      F.col("email").alias("buyer_email"), F.col("country").alias("buyer_country")))
    # Items come last: their long descriptions would be shuffled again with every later join.
    out = (fact.join(sales, "sales_id", "left").join(sellers, "seller_id", "left")
           .join(buyers, "transactioner", "left").join(items, "item_id", "left"))
    cal = [c for c in calendar_columns(F.col("date_transaction"))][2:]
    return out.select(*fact.columns, "sales_type", "sales_days", "item", "item_description", "seller_name",
                      "seller_email", "seller_username", "buyer_id", "buyer_name", "buyer_email", "buyer_country",
                      *cal)
