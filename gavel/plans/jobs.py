"""Runnable jobs: each takes a session and a folder of raw feed tables and returns its result.

The folder holds the feeds as text-typed tables (``source_buyers``, ``source_sales``,
``source_transactions``, ``landing_lines``; Parquet by default). Jobs that publish
tables store them in the session's warehouse (see :class:`~gavel.sources.warehouse.Warehouse`)
and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators.layout import recluster
from gavel.operators.quality import RuleViolation, failure_counts, rule_filter, rule_report
from gavel.operators.sketches import frequent_items
from gavel.plans import buyers as buyer_versions
from gavel.plans import calendar, model, reports
from gavel.plans.refresh import COMMENTS, refresh_warehouse
from gavel.sources import landing
from gavel.sources.feeds import FeedFolder, path_scan
from gavel.sources.warehouse import LAYER_PROPERTY, Warehouse


def _feeds(folder: str) -> FeedFolder:
    return FeedFolder(folder)


def _silver_tx(spark: SparkSession, folder: str) -> DataFrame:
    return model.silver_transactions(_feeds(folder).transactions(spark))


def _bridge(spark: SparkSession, folder: str) -> DataFrame:
    return model.silver_sales_sellers(_feeds(folder).sales(spark))


def _sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sale table's rows for read-only reports (reports never stop the run on the gate)."""
    return model.silver_sales(_feeds(folder).sales(spark), gate=False)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return model.gold_transactions(_silver_tx(spark, folder), _bridge(spark, folder))


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Warehouse(spark).publish(df, name, name.split("_", 1)[0], COMMENTS[name])


# ---------------------------------------------------------------- layer tables

def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw sales feed unchanged as ``bronze_sales``."""
    return _publish(spark, _feeds(folder).sales(spark), "bronze_sales")


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw bid feed unchanged as ``bronze_transactions``."""
    return _publish(spark, _feeds(folder).transactions(spark), "bronze_transactions")


def bronze_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw buyer feed, every column, unchanged as ``bronze_buyers``."""
    return _publish(spark, _feeds(folder).buyers(spark), "bronze_buyers")


def quarantine_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw buyer rows breaking a buyer rule as ``quarantine_buyers``."""
    return _publish(spark, model.quarantine_buyers(_feeds(folder).buyers(spark)), "quarantine_buyers")


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw bid rows missing amount or bidder as ``quarantine_transactions``."""
    return _publish(spark, model.quarantine_transactions(_feeds(folder).transactions(spark)),
                    "quarantine_transactions")


def silver_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the buyer rows passing every buyer rule as ``silver_buyers``."""
    return _publish(spark, model.silver_buyers(_feeds(folder).buyers(spark)), "silver_buyers")


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the sales feed, then store the typed sale table as ``silver_sales``."""
    return _publish(spark, model.silver_sales(_feeds(folder).sales(spark)), "silver_sales")


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed, filtered bids as ``silver_transactions``."""
    return _publish(spark, _silver_tx(spark, folder), "silver_transactions")


def silver_sales_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sale/seller bridge as ``silver_sales_sellers``."""
    return _publish(spark, _bridge(spark, folder), "silver_sales_sellers")


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the seller versions as ``silver_sellers``."""
    return _publish(spark, model.silver_sellers(_feeds(folder).sales(spark)), "silver_sellers")


def gold_items(spark: SparkSession, folder: str) -> DataFrame:
    """Store the item dimension as ``gold_items``."""
    return _publish(spark, model.gold_items(_silver_tx(spark, folder)), "gold_items")


def gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the sales feed, then store the sale dimension as ``gold_sales``."""
    return _publish(spark, model.gold_sales(model.silver_sales(_feeds(folder).sales(spark))), "gold_sales")


def gold_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bid fact table as ``gold_transactions``."""
    return _publish(spark, _fact(spark, folder), "gold_transactions")


def gold_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the buyer dimension as ``gold_buyers``."""
    return _publish(spark, model.gold_buyers(model.silver_buyers(_feeds(folder).buyers(spark))), "gold_buyers")


def gold_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the seller dimension as ``gold_sellers``."""
    return _publish(spark, model.gold_sellers(model.silver_sellers(_feeds(folder).sales(spark))), "gold_sellers")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all fifteen tables from the feeds and return their row counts."""
    return refresh_warehouse(spark, _feeds(folder))


# ---------------------------------------------------------------- quality

def sales_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales gate rule: passes and failures; raises naming the broken rules if any row fails."""
    sales = _feeds(folder).sales(spark)
    rules = model.sales_gate_rules()
    broken = {k: v for k, v in failure_counts(sales, rules).items() if v > 0}
    if broken:
        raise RuleViolation(broken)
    return rule_report(sales, rules)


def rule_report_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer rule: raw buyer rows passing and failing."""
    return rule_report(_feeds(folder).buyers(spark), model.BUYER_RULES)


def rule_report_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales rule on the raw text: rows passing and failing; never fails the run."""
    return rule_report(_feeds(folder).sales(spark), model.SALES_RULES)


def rule_report_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage (raw, typed) and bid rule: rows passing and failing."""
    return reports.rule_report_transactions(_feeds(folder).transactions(spark))


def buyers_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer feed rows accepted by the email rule alone."""
    return rule_filter(_feeds(folder).buyers(spark), "valid_email", model.BUYER_RULES["valid_email"])


def quarantine_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The buyer quarantine summarised by the list of rules each row breaks."""
    return reports.quarantine_review_summary(model.quarantine_buyers(_feeds(folder).buyers(spark)))


def quarantine_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bid quarantine, read it back by storage path, and count set-aside rows per delivered file."""
    wh = Warehouse(spark)
    wh.publish(model.quarantine_transactions(_feeds(folder).transactions(spark)), "quarantine_transactions",
               "quarantine", COMMENTS["quarantine_transactions"])
    return reports.quarantine_inspection(path_scan(spark, wh.parts("quarantine_transactions")[0]))


def publish_table_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three bronze tables with comment and layer tag; list the stored metadata and row counts."""
    wh = Warehouse(spark)
    names = ["bronze_sales", "bronze_transactions", "bronze_buyers"]
    f = _feeds(folder)
    for name, df in zip(names, [f.sales(spark), f.transactions(spark), f.buyers(spark)]):
        wh.publish(df, name, "bronze", COMMENTS[name])
    return wh.metadata(names)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count reconciliation between bronze, silver, quarantine and gold."""
    f = _feeds(folder)
    return reports.layer_reconciliation(f.buyers(spark), f.transactions(spark), _bridge(spark, folder),
                                        _sales_table(spark, folder))


def lost_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable amount texts of bids in neither silver nor quarantine."""
    return reports.lost_transactions(_feeds(folder).transactions(spark))


def cast_audit_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed bid column: present, parsed and failed values."""
    return reports.cast_audit_transactions(_feeds(folder).transactions(spark))


def datetime_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Bid time texts outside the strict format, by digit shape."""
    return reports.datetime_parse_failures(_feeds(folder).transactions(spark))


def exact_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bid lines delivered more than once."""
    return reports.exact_duplicate_transactions(_feeds(folder).transactions(spark))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bid rows and files per delivery lag in days."""
    return reports.late_rows_report(_feeds(folder).transactions(spark))


def file_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered bid file: lines, quarantined, lost, bad times and bid time range."""
    return reports.file_batch_profile(_feeds(folder).transactions(spark))


def hot_sale_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sales carrying the largest shares of raw bid lines."""
    return reports.hot_sale_report(_feeds(folder).transactions(spark))


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item ids carrying at least 1% of all bid lines, found in one bounded-memory pass."""
    return frequent_items(_feeds(folder).transactions(spark), "itemid", min_share=0.01, k=1000,
                          out_count="bids_est")


# ---------------------------------------------------------------- bid reports

def buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder: bids, sales, amount, highest bid, first and last bid."""
    return reports.buyer_activity(_silver_tx(spark, folder))


def top_items_by_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most bid-on items, ties kept."""
    return reports.top_items_by_bids(_silver_tx(spark, folder))


def top_sellers_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the largest bid amount, ties kept."""
    return reports.top_sellers_by_amount(_fact(spark, folder))


def auction_highest_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale: highest bid and who placed it."""
    return reports.auction_highest_bid(_silver_tx(spark, folder))


def bid_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's bids numbered in time order with their rise over the previous maximum."""
    return reports.bid_sequence(_silver_tx(spark, folder))


def item_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: bids compared with opening and buy-now prices."""
    return reports.item_price_spread(_silver_tx(spark, folder))


def sale_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, bids and fact rows by number of sellers per sale."""
    return reports.sale_fanout_profile(_silver_tx(spark, folder), _bridge(spark, folder))


def multi_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with several sellers and the fact rows they yield."""
    return reports.multi_seller_sales(_silver_tx(spark, folder), _bridge(spark, folder))


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids the fact table drops for want of a seller row."""
    return reports.unmatched_transactions(_silver_tx(spark, folder), _bridge(spark, folder))


def repeat_bidders_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: bidders and repeat bidders across the seller's sales."""
    return reports.repeat_bidders_per_seller(_fact(spark, folder))


def monthly_seller_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and month: fact rows, amount, top bid and bidders."""
    return reports.monthly_seller_turnover(_fact(spark, folder))


def approx_distinct_bidders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: estimated distinct bidders."""
    return reports.approx_distinct_bidders_per_day(_silver_tx(spark, folder))


def bid_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale duration: bid count and approximate amount quantiles."""
    return reports.bid_amount_quantiles(_silver_tx(spark, folder), _sales_table(spark, folder))


def quarterly_sales_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter and sale duration: bids and amount."""
    return reports.quarterly_sales_by_duration(_silver_tx(spark, folder), _sales_table(spark, folder))


def sales_type_parse_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sale type text with its parsed duration and number of sales."""
    return reports.sales_type_parse_review(_sales_table(spark, folder))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids with several sale rows and their raw spellings."""
    return reports.duplicate_sale_ids(_sales_table(spark, folder), _feeds(folder).sales(spark))


def sales_without_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that received no cleaned bid."""
    return reports.sales_without_bids(_sales_table(spark, folder), _silver_tx(spark, folder))


def daily_bid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per bid date: week-day flag, bids, amount, bidders and sales."""
    return reports.daily_bid_summary(_silver_tx(spark, folder))


def weekday_weekend_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, month and week-day flag: bids, amount and mean amount."""
    return reports.weekday_weekend_bids(_silver_tx(spark, folder))


def hourly_bid_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC weekday and hour: bids and mean amount."""
    return reports.hourly_bid_profile(_silver_tx(spark, folder))


def calendar_coverage(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    """Per bid year: bids, and whether today's calendar covers the year."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    return reports.calendar_coverage(_silver_tx(spark, folder), as_of)


def calendar_for_range(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows for the whole years of the bid dates."""
    return calendar.calendar_for_range(_silver_tx(spark, folder))


def table_from_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the calendar of the bid dates as ``dim_calendar`` from its SQL text; returns what the stored table holds."""
    bids = f"cleaned_bids_{uuid.uuid4().hex}"
    _silver_tx(spark, folder).createOrReplaceTempView(bids)
    wh = Warehouse(spark)
    try:
        stored = wh.publish_query(calendar.CALENDAR_QUERY.replace("cleaned_bids", bids), "dim_calendar", "gold", "Calendar dimension for the gold layer")
    finally:
        spark.catalog.dropTempView(bids)
    return stored.agg(F.count(F.lit(1)).alias("row_count"), F.min("calendar_date").alias("first_day"),
                      F.max("calendar_date").alias("last_day")).select(
        F.lit("dim_calendar").alias("table_name"), F.lit(wh.comment("dim_calendar")).alias("comment"),
        F.lit(wh.properties("dim_calendar")[LAYER_PROPERTY]).alias("layer"), "row_count", "first_day", "last_day")


def item_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Items with several titles or descriptions, with bids per version."""
    return reports.item_versions(_silver_tx(spark, folder))


def seller_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with several versions, with distinct and case-folded email counts."""
    return reports.seller_versions(model.silver_sellers(_feeds(folder).sales(spark)))


def unknown_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Bidders matching no buyer username."""
    return reports.unknown_bidders(_silver_tx(spark, folder), model.silver_buyers(_feeds(folder).buyers(spark)))


def seller_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames that both sell and bid."""
    return reports.seller_buyer_overlap(model.silver_sellers(_feeds(folder).sales(spark)), _silver_tx(spark, folder))


def email_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned buyers per email domain."""
    return reports.email_domain_profile(model.silver_buyers(_feeds(folder).buyers(spark)))


def buyers_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each cleaned buyer."""
    return buyer_versions.current_buyers(model.silver_buyers(_feeds(folder).buyers(spark)))


def buyers_current_by_username(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each cleaned buyer per login name, the key by which bids refer to buyers."""
    return buyer_versions.current_buyers_by_username(model.silver_buyers(_feeds(folder).buyers(spark)))


def bids_with_buyer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned bid with the buyer record that was current when the bid was placed."""
    return buyer_versions.bids_with_buyer_as_of(_silver_tx(spark, folder), model.silver_buyers(_feeds(folder).buyers(spark)))


def quarantine_buyers_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined buyer rows repaired from a valid record of the same buyer."""
    raw = _feeds(folder).buyers(spark)
    return buyer_versions.repaired_buyers(model.quarantine_buyers(raw), model.silver_buyers(raw))


def own_sale_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers who bid on their own sales, and whether such a bid led the sale."""
    return reports.own_sale_bids(_silver_tx(spark, folder), _bridge(spark, folder),
                                 model.silver_sellers(_feeds(folder).sales(spark)))


def buyers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer version with its validity period."""
    return buyer_versions.buyer_history(model.silver_buyers(_feeds(folder).buyers(spark)))


def fact_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The bid fact table with sale, item, seller, buyer and calendar attributes."""
    from gavel.plans.star import fact_with_dimensions as join_dimensions
    f = _feeds(folder)
    return join_dimensions(_fact(spark, folder), _sales_table(spark, folder), model.gold_items(_silver_tx(spark, folder)),
                           model.silver_sellers(f.sales(spark)), model.silver_buyers(f.buyers(spark)))


# ---------------------------------------------------------------- layout

def cluster_rewrite_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table, then rewrite it clustered by bid date; returns the rewritten table."""
    wh = Warehouse(spark)
    gold_transactions(spark, folder)
    return recluster(wh, "gold_transactions", "date_transaction")


# ---------------------------------------------------------------- landed files

def landing_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bid files parsed into text rows by their own headers."""
    return landing.scan_feed(_feeds(folder).landing_lines(spark), "transactions")


def landing_sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files parsed into text rows by their own headers."""
    return landing.scan_feed(_feeds(folder).landing_lines(spark), "sales")


def landing_buyers_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed buyer files parsed into text rows by their own headers."""
    return landing.scan_feed(_feeds(folder).landing_lines(spark), "buyers")


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose header differs from the feed's expected columns."""
    return landing.header_drift(_feeds(folder).landing_lines(spark))


def landing_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store landed lines whose field count differs from their header as a quarantine table."""
    return Warehouse(spark).publish(landing.malformed_lines(_feeds(folder).landing_lines(spark)),
                                    "quarantine_landing_lines", "quarantine",
                                    "Landed CSV lines whose field count differs from their file's header.")
