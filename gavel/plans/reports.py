"""Reports over the warehouse layers: activity, rankings, profiles, audits and reconciliations.

Every report is a function of DataFrames (the layer tables it reads) to a DataFrame.
Aggregations use Spark's combining aggregates, so a hot sale, bidder or day is
reduced map-side before any shuffle; joins leave skewed keys to adaptive execution; rankings
go through :func:`~gavel.operators.ranking.top_k_with_ties`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.calendar import is_week_day
from gavel.functions.parsing import (decimal_number, digit_shape, folded, is_strict_timestamp_text,
                                     lenient_integer, strict_utc_date, strict_utc_timestamp)
from gavel.operators.quality import all_hold, rule_report, verdict
from gavel.operators.ranking import top_k_with_ties
from gavel.operators.running import running_totals
from gavel.plans.model import BUYER_RULES, TRANSACTION_RULES, silver_transactions


def _unpivot(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn the columns ``names`` of a one-row DataFrame into (name, value) rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("bigint").alias("v")) for n in names]))
    return one_row.select(pairs.alias("p")).select(F.col("p.k").alias(name_col), F.col("p.v").alias(value_col))


# ---------------------------------------------------------------- bidder and sale activity

def buyer_activity(silver_tx: DataFrame) -> DataFrame:
    """Per bidder text: bids, distinct sales, amount, highest bid, first and last bid time."""
    return silver_tx.groupBy("transactioner").agg(
        F.count(F.lit(1)).alias("bids"),
        F.countDistinct("sales_id").alias("sales"),
        F.sum("transaction").alias("amount"),
        F.max("transaction").alias("max_bid"),
        F.min("datetime").alias("first_bid"),
        F.max("datetime").alias("last_bid"),
    )


def top_items_by_bids(silver_tx: DataFrame, k: int = 10) -> DataFrame:
    """The items ranked ``k`` or better by bid count (ties kept), with their bid amount."""
    per_item = (silver_tx.filter(F.col("item_id").isNotNull()).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("bids"), F.sum("transaction").alias("amount")))
    return top_k_with_ties(per_item, "bids", k).select("rank", "item_id", "bids", "amount")


def top_sellers_by_amount(fact: DataFrame, k: int = 10) -> DataFrame:
    """The sellers ranked ``k`` or better by total bid amount on their sales (ties kept)."""
    per_seller = (fact.filter(F.col("seller_id").isNotNull()).groupBy("seller_id")
                  .agg(F.sum("transaction").alias("amount"), F.count(F.lit(1)).alias("bids")))
    return top_k_with_ties(per_seller, "amount", k).select("rank", "seller_id", "amount", "bids")


def auction_highest_bid(silver_tx: DataFrame) -> DataFrame:
    """Per sale: highest bid, its bidder (earliest time wins ties, NULL times last, then smallest name)."""
    best = F.min(F.struct(
        (-F.col("transaction")).alias("neg_amount"),
        F.col("datetime").isNull().alias("no_time"),
        F.col("datetime").alias("at"),
        F.col("transactioner").alias("who"),
    ))
    return (silver_tx.filter(F.col("sales_id").isNotNull()).groupBy("sales_id")
            .agg(F.max("transaction").alias("top_bid"), best.alias("b"), F.count(F.lit(1)).alias("bids"))
            .select("sales_id", "top_bid", F.col("b.who").alias("winner"), F.col("b.at").alias("won_at"), "bids"))


def bid_sequence(silver_tx: DataFrame) -> DataFrame:
    """Each distinct bid of a sale numbered in time order, with its rise over the sale's previous maximum.

    Uses :func:`~gavel.operators.running.running_totals`, so a hot sale is numbered by
    many tasks rather than one.
    """
    bids = (silver_tx.filter(F.col("sales_id").isNotNull() & F.col("datetime").isNotNull())
            .select("sales_id", "datetime", "transactioner", "transaction", "item_id").distinct())
    order = [F.col("datetime"), F.col("transaction"), F.col("transactioner"), F.col("item_id")]
    scanned = running_totals(bids, ["sales_id"], order, {}, "seq", maxima={"prev_max": "transaction"})
    return scanned.select("sales_id", "datetime", "transactioner", "transaction", "item_id",
                          F.col("seq").cast("int").alias("seq"), "prev_max",
                          (F.col("transaction") - F.col("prev_max")).alias("raise"))


def item_price_spread(silver_tx: DataFrame) -> DataFrame:
    """Per item: bids, lowest opening price, highest buy-now price, highest bid and bids above buy-now."""
    open_price = F.min("open_transaction")
    max_bid = F.max("transaction")
    return (silver_tx.filter(F.col("item_id").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("bids"), open_price.alias("open_price"), F.max("price").alias("buy_now"),
                 max_bid.alias("max_bid"),
                 F.count_if(F.col("price").isNotNull() & (F.col("transaction") > F.col("price"))).alias("above_buy_now"))
            .withColumn("over_open", F.when(F.col("open_price") != 0, F.col("max_bid") / F.col("open_price")))
            .select("item_id", "bids", "open_price", "buy_now", "max_bid", "over_open", "above_buy_now"))


def _bids_per_sale(silver_tx: DataFrame) -> DataFrame:
    return silver_tx.filter(F.col("sales_id").isNotNull()).groupBy("sales_id").agg(F.count(F.lit(1)).alias("bids"))


def _sellers_per_sale(bridge: DataFrame) -> DataFrame:
    return bridge.filter(F.col("sales_id").isNotNull()).groupBy("sales_id").agg(F.count(F.lit(1)).alias("sellers"))


def sale_fanout_profile(silver_tx: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per number of sellers a sale has (0 when none): sales, their bids, and the fact rows they yield."""
    per_sale = (_bids_per_sale(silver_tx).join(_sellers_per_sale(bridge), "sales_id", "full")
                .select(F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
                        F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids")))
    return per_sale.groupBy("sellers").agg(F.count(F.lit(1)).alias("sales"), F.sum("bids").alias("bids"),
                                           F.sum(F.col("sellers") * F.col("bids")).alias("fact_rows"))


def multi_seller_sales(silver_tx: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sales with two or more bridge rows: sellers, bids, and fact rows (sellers times bids)."""
    multi = _sellers_per_sale(bridge).filter(F.col("sellers") >= 2)
    return (multi.join(_bids_per_sale(silver_tx), "sales_id", "left")
            .select("sales_id", "sellers", F.coalesce("bids", F.lit(0)).alias("bids"))
            .withColumn("fact_rows", F.col("sellers") * F.col("bids")))


def unmatched_transactions(silver_tx: DataFrame, bridge: DataFrame) -> DataFrame:
    """Cleaned bids the fact table drops: NULL sale id, or a sale with no bridge row."""
    sales_on_bridge = bridge.select("sales_id").filter(F.col("sales_id").isNotNull()).distinct()
    return silver_tx.join(sales_on_bridge, "sales_id", "left_anti")


def hot_sale_report(bronze_tx: DataFrame, k: int = 5) -> DataFrame:
    """Sale keys ranked ``k`` or better by raw bid lines, with their share of all lines (NULL key included)."""
    total = bronze_tx.count()
    per_key = bronze_tx.groupBy(lenient_integer("salesid").alias("sales_id")).agg(F.count(F.lit(1)).alias("bid_rows"))
    top = top_k_with_ties(per_key, "bid_rows", k)
    return top.select("rank", "sales_id", "bid_rows",
                      (F.col("bid_rows") / F.lit(float(max(total, 1)))).alias("share"))


def repeat_bidders_per_seller(fact: DataFrame) -> DataFrame:
    """Per seller: distinct bidders, and those who bid on two or more of the seller's distinct sales."""
    per_pair = (fact.filter(F.col("seller_id").isNotNull() & F.col("sales_id").isNotNull())
                .groupBy("seller_id", "transactioner").agg(F.countDistinct("sales_id").alias("n")))
    return per_pair.groupBy("seller_id").agg(F.count(F.lit(1)).alias("bidders"),
                                             F.count_if(F.col("n") >= 2).alias("repeat_bidders"))


def monthly_seller_turnover(fact: DataFrame) -> DataFrame:
    """Per seller and month of bid date: fact rows, amount, top bid and distinct bidders."""
    return (fact.filter(F.col("date_transaction").isNotNull())
            .groupBy("seller_id", F.trunc("date_transaction", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("transaction").alias("amount"),
                 F.max("transaction").alias("top_bid"), F.countDistinct("transactioner").alias("bidders")))


# ---------------------------------------------------------------- sale durations

def days_per_sale(sales_dim: DataFrame) -> DataFrame:
    """One row per sale id: the greatest non-NULL duration among its sale rows."""
    return (sales_dim.filter(F.col("sales_id").isNotNull()).groupBy("sales_id")
            .agg(F.max("sales_days").alias("sales_days")))


def bids_with_days(silver_tx: DataFrame, sales_dim: DataFrame) -> DataFrame:
    """Each cleaned bid once, with its sale's duration (NULL when the sale or its digits are missing)."""
    return silver_tx.join(days_per_sale(sales_dim), "sales_id", "left")


def bid_amount_quantiles(silver_tx: DataFrame, sales_dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sale duration: exact bid count and approximate 25/50/75/99th percentile of the bid amount.

    Rank error is at most ``1/accuracy`` of the group's bids.
    """
    q = F.percentile_approx("transaction", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (bids_with_days(silver_tx, sales_dim).groupBy("sales_days")
            .agg(F.count(F.lit(1)).alias("bids"), q.alias("q"))
            .select("sales_days", "bids", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def quarterly_sales_by_duration(silver_tx: DataFrame, sales_dim: DataFrame) -> DataFrame:
    """Per year, quarter and sale duration: bids and amount (each bid once)."""
    d = F.col("date_transaction")
    return (bids_with_days(silver_tx, sales_dim).filter(d.isNotNull())
            .groupBy(F.year(d).alias("calendar_year"), F.quarter(d).alias("quarter_of_year"), "sales_days")
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("transaction").alias("amount")))


def sales_type_parse_review(silver_sales_df: DataFrame) -> DataFrame:
    """Per distinct sale type text: the parsed duration and the number of distinct sales using it."""
    return silver_sales_df.groupBy("sales_type").agg(F.max("sales_days").alias("sales_days"),
                                                     F.countDistinct("sales_id").alias("sales"))


def duplicate_sale_ids(silver_sales_df: DataFrame, bronze_sales: DataFrame) -> DataFrame:
    """Sale ids with several sale rows, with how many raw spellings read as the id."""
    versions = (silver_sales_df.filter(F.col("sales_id").isNotNull()).groupBy("sales_id")
                .agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") >= 2))
    spellings = (bronze_sales.select("salesid", lenient_integer("salesid").alias("sales_id")).distinct()
                 .groupBy("sales_id").agg(F.count(F.lit(1)).alias("spellings")))
    return versions.join(spellings, "sales_id", "left").select("sales_id", "versions", "spellings")


def sales_without_bids(silver_sales_df: DataFrame, silver_tx: DataFrame) -> DataFrame:
    """Sales of the sale table that received no cleaned bid, with their duration."""
    bid_sales = silver_tx.select("sales_id").filter(F.col("sales_id").isNotNull()).distinct()
    return days_per_sale(silver_sales_df).join(bid_sales, "sales_id", "left_anti")


# ---------------------------------------------------------------- calendar-based

def daily_bid_summary(silver_tx: DataFrame) -> DataFrame:
    """Per bid date: the calendar's week-day flag, bids, amount, distinct bidders and sales."""
    d = F.col("date_transaction")
    return (silver_tx.filter(d.isNotNull()).groupBy(d.alias("calendar_date"))
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("transaction").alias("amount"),
                 F.countDistinct("transactioner").alias("bidders"), F.countDistinct("sales_id").alias("sales"))
            .select("calendar_date", is_week_day(F.col("calendar_date")).alias("is_week_day"),
                    "bids", "amount", "bidders", "sales"))


def weekday_weekend_bids(silver_tx: DataFrame) -> DataFrame:
    """Per year, month and week-day flag of the bid date: bids, amount and mean amount."""
    d = F.col("date_transaction")
    return (silver_tx.filter(d.isNotNull())
            .groupBy(F.year(d).alias("calendar_year"), F.month(d).alias("month_of_year"),
                     is_week_day(d).alias("is_week_day"))
            .agg(F.count(F.lit(1)).alias("bids"), F.sum("transaction").alias("amount"))
            .withColumn("avg_amount", F.col("amount") / F.col("bids")))


def hourly_bid_profile(silver_tx: DataFrame) -> DataFrame:
    """Per UTC weekday (Monday 1) and UTC hour: bids and mean amount. Independent of the session time zone."""
    secs = F.unix_seconds("datetime")
    return (silver_tx.filter(F.col("datetime").isNotNull())
            .groupBy((F.weekday("date_transaction") + 1).alias("day_of_week_start_monday"),
                     F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int").alias("hour_utc"))
            .agg(F.count(F.lit(1)).alias("bids"), F.avg("transaction").alias("avg_amount")))


def calendar_coverage(silver_tx: DataFrame, as_of: _dt.date, years_back: int = 2, years_ahead: int = 1) -> DataFrame:
    """Per bid year (NULL for undated bids): bids, and whether the calendar built on ``as_of`` covers it."""
    y = F.year("date_transaction")
    lo, hi = as_of.year - years_back, as_of.year + years_ahead
    return (silver_tx.groupBy(y.alias("calendar_year")).agg(F.count(F.lit(1)).alias("bids"))
            .withColumn("covered", F.coalesce(F.col("calendar_year").between(lo, hi), F.lit(False))))


def approx_distinct_bidders_per_day(silver_tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per bid date: a HyperLogLog++ estimate of distinct bidders with relative standard deviation ``rsd``."""
    d = F.col("date_transaction")
    return (silver_tx.filter(d.isNotNull()).groupBy(d.alias("day"))
            .agg(F.approx_count_distinct("transactioner", rsd).alias("bidders_est")))


# ---------------------------------------------------------------- items, sellers, buyers

def item_versions(silver_tx: DataFrame) -> DataFrame:
    """Items with two or more (title, description) versions, with the bids of each version."""
    per_version = (silver_tx.filter(F.col("item_id").isNotNull())
                   .groupBy("item_id", "item", "item_description").agg(F.count(F.lit(1)).alias("bids")))
    multi = per_version.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("item_id")
    return per_version.join(multi, "item_id", "left_semi")


def seller_versions(silver_sellers_df: DataFrame) -> DataFrame:
    """Seller ids (NULL included) with several rows: versions, distinct emails, and distinct folded emails."""
    return (silver_sellers_df.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("email").alias("emails"),
                 F.countDistinct(folded("email")).alias("emails_folded"))
            .filter(F.col("versions") >= 2))


def unknown_bidders(silver_tx: DataFrame, silver_buyers_df: DataFrame) -> DataFrame:
    """Bidder texts matching no buyer username exactly; ``case_match`` when one matches ignoring case."""
    per_bidder = silver_tx.groupBy("transactioner").agg(F.count(F.lit(1)).alias("bids"))
    names = silver_buyers_df.select(F.col("username").alias("transactioner")).distinct()
    lowered = silver_buyers_df.select(F.lower("username").alias("_low")).distinct().withColumn("case_match", F.lit(True))
    unknown = per_bidder.join(names, "transactioner", "left_anti")
    return (unknown.join(lowered, F.lower(unknown["transactioner"]) == lowered["_low"], "left")
            .select("transactioner", "bids", F.coalesce("case_match", F.lit(False)).alias("case_match")))


def seller_buyer_overlap(silver_sellers_df: DataFrame, silver_tx: DataFrame) -> DataFrame:
    """Usernames that sell and also bid: distinct seller ids and bids under that name."""
    sellers = (silver_sellers_df.filter(F.col("username").isNotNull()).groupBy("username")
               .agg(F.countDistinct("seller_id").alias("seller_ids")))
    bidders = silver_tx.groupBy(F.col("transactioner").alias("username")).agg(F.count(F.lit(1)).alias("bids"))
    return sellers.join(bidders, "username", "inner")


def email_domain_profile(silver_buyers_df: DataFrame) -> DataFrame:
    """Per folded email domain (after the last ``@``): buyer rows and distinct ids."""
    domain = folded(F.substring_index("email", "@", -1))
    return silver_buyers_df.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("buyers"))


def quarantine_review_summary(quarantine_buyers_df: DataFrame) -> DataFrame:
    """Per list of broken buyer rules: quarantined rows and distinct ids."""
    broken = F.concat_ws(",", *[F.when(~verdict(rule), F.lit(name)) for name, rule in BUYER_RULES.items()])
    return quarantine_buyers_df.groupBy(broken.alias("broken")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))


# ---------------------------------------------------------------- raw feed audits

def rule_report_transactions(bronze_tx: DataFrame) -> DataFrame:
    """Per stage (raw text, typed values) and bid rule: passes and failures, in one scan."""
    typed = {"valid_transaction": decimal_number("transaction").isNotNull(),
             "valid_transactioner": F.col("transactioner").isNotNull()}
    raw = {name: verdict(rule) for name, rule in TRANSACTION_RULES.items()}
    cols = {f"raw|{n}": c for n, c in raw.items()} | {f"typed|{n}": c for n, c in typed.items()}
    one = bronze_tx.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(~c).alias(k) for k, c in cols.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(k.split("|")[0]).alias("stage"), F.lit(k.split("|")[1]).alias("rule"),
                                        F.col(k).alias("failed")) for k in cols]))
    return (one.select("_rows", rows.alias("r"))
            .select("r.stage", "r.rule", (F.col("_rows") - F.col("r.failed")).alias("passed"), "r.failed"))


def lost_transactions(bronze_tx: DataFrame) -> DataFrame:
    """Raw amount texts of bids that are in neither silver nor quarantine, with their row counts."""
    lost = (F.col("transaction").isNotNull() & F.col("transactioner").isNotNull()
            & decimal_number("transaction").isNull())
    return bronze_tx.filter(lost).groupBy(F.col("transaction").alias("raw_amount")).agg(
        F.count(F.lit(1)).alias("lost_rows"))


def cast_audit_transactions(bronze_tx: DataFrame) -> DataFrame:
    """Per typed bid column: present raw values, values that parse, and failures."""
    spec = [("sales_id", "salesid"), ("item_id", "itemid"), ("transaction", "transaction"),
            ("open_transaction", "opentransaction"), ("price", "price"), ("datetime", "datetime")]
    both = bronze_tx.select(*[F.col(raw).alias(f"r_{name}") for name, raw in spec],
                            lenient_integer("salesid").alias("t_sales_id"),
                            lenient_integer("itemid").alias("t_item_id"),
                            decimal_number("transaction").alias("t_transaction"),
                            decimal_number("opentransaction").alias("t_open_transaction"),
                            decimal_number("price").alias("t_price"),
                            strict_utc_timestamp("datetime").alias("t_datetime"))
    one = both.agg(*[x for name, _ in spec for x in (F.count(f"r_{name}").alias(f"p_{name}"),
                                                    F.count(f"t_{name}").alias(f"t_{name}"))])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(raw).alias("raw_column"),
                                        F.col(f"p_{name}").alias("present"), F.col(f"t_{name}").alias("parsed"))
                               for name, raw in spec]))
    return (one.select(rows.alias("r"))
            .select("r.column_name", "r.raw_column", "r.present", "r.parsed",
                    (F.col("r.present") - F.col("r.parsed")).alias("failed")))


def datetime_parse_failures(bronze_tx: DataFrame) -> DataFrame:
    """Bid time texts not in the strict format, grouped by digit shape, with a count and the smallest example."""
    bad = bronze_tx.filter(F.col("datetime").isNotNull() & ~is_strict_timestamp_text("datetime"))
    return bad.groupBy(digit_shape("datetime").alias("shape")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("datetime").alias("example"))


def exact_duplicate_transactions(bronze_tx: DataFrame) -> DataFrame:
    """Raw bid lines delivered more than once: copies, and the number of distinct files they came in.

    Only lines whose hash occurs again are grouped by their text, so that no task holds the texts of all others.
    """
    data_cols = [c for c in bronze_tx.columns if c != "source_file"]
    hashed = bronze_tx.withColumn("_hash", F.xxhash64(*data_cols))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("lines")).where("lines >= 2").select("_hash")
    return (hashed.join(again.hint("shuffle_hash"), "_hash", "left_semi").groupBy(*data_cols)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
            .filter(F.col("copies") >= 2))


def delivery_date(source_file: str = "source_file") -> F.Column:
    """Delivery date from a file path's ``ingest_date=yyyy-MM-dd`` segment; NULL when absent or invalid."""
    text = F.regexp_extract(source_file, r"ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def late_rows_report(bronze_tx: DataFrame) -> DataFrame:
    """Per lag in days between bid date and delivery date (NULL when either is unreadable): rows and files."""
    lag = F.datediff(delivery_date(), strict_utc_date("datetime"))
    return bronze_tx.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("bid_rows"), F.countDistinct("source_file").alias("files"))


def file_batch_profile(bronze_tx: DataFrame) -> DataFrame:
    """Per delivered file: lines, quarantined lines, lines lost to parsing, bad times, and bid time range."""
    ts = strict_utc_timestamp("datetime")
    present = F.col("transaction").isNotNull() & F.col("transactioner").isNotNull()
    return bronze_tx.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~present).alias("quarantined"),
        F.count_if(present & decimal_number("transaction").isNull()).alias("lost"),
        F.count_if(F.col("datetime").isNotNull() & ~is_strict_timestamp_text("datetime")).alias("bad_time"),
        F.min(ts).alias("first_bid"),
        F.max(ts).alias("last_bid"),
    )


def quarantine_inspection(quarantined: DataFrame) -> DataFrame:
    """Per delivered file among quarantined bid rows: rows, rows missing the amount, rows missing the bidder."""
    return quarantined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("quarantined"),
        F.count_if(F.col("transaction").isNull()).alias("missing_amount"),
        F.count_if(F.col("transactioner").isNull()).alias("missing_bidder"))


def own_sale_bids(silver_tx: DataFrame, bridge: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers who bid on their own sales: their bids and highest bid there, and the sale's highest bid.

    Bids are totalled per sale and bidder first, so the joins see one row for each, however hot a sale is.
    """
    totals = (silver_tx.filter(F.col("sales_id").isNotNull()).groupBy("sales_id", "transactioner")
              .agg(F.count(F.lit(1)).alias("bids"), F.max("transaction").alias("own_top")))
    logins = sellers.select("seller_id", F.col("username").alias("transactioner")).distinct()
    own = totals.join(bridge.join(logins, "seller_id"), ["sales_id", "transactioner"])
    tops = totals.groupBy("sales_id").agg(F.max("own_top").alias("sale_top"))
    return own.join(tops, "sales_id").select("sales_id", "seller_id", "transactioner", "bids", "own_top", "sale_top")


# ---------------------------------------------------------------- reconciliation

def layer_reconciliation(bronze_buyers: DataFrame, bronze_tx: DataFrame, bridge: DataFrame,
                         silver_sales_df: DataFrame) -> DataFrame:
    """Row-count checks between layers, as ``(check, value)`` rows.

    Each layer is counted in one scan; the fact table's size and fan-out come from
    per-sale bid and seller counts (bids times sellers), so the fact table itself is
    never built.
    """
    buyer_ok = all_hold(BUYER_RULES)
    buyers = bronze_buyers.agg(F.count(F.lit(1)).alias("bronze"), F.count_if(buyer_ok).alias("silver"),
                               F.count_if(~buyer_ok).alias("quarantine")).select(
        F.col("bronze").alias("buyers_bronze"), F.col("silver").alias("buyers_silver"),
        F.col("quarantine").alias("buyers_quarantine"),
        (F.col("bronze") - F.col("silver") - F.col("quarantine")).alias("buyers_unaccounted"))
    raw_ok = F.col("transaction").isNotNull() & F.col("transactioner").isNotNull()
    typed_ok = raw_ok & decimal_number("transaction").isNotNull()
    bids = bronze_tx.agg(F.count(F.lit(1)).alias("bronze"), F.count_if(typed_ok).alias("silver"),
                         F.count_if(~raw_ok).alias("quarantine")).select(
        F.col("bronze").alias("bids_bronze"), F.col("silver").alias("bids_silver"),
        F.col("quarantine").alias("bids_quarantine"),
        (F.col("bronze") - F.col("silver") - F.col("quarantine")).alias("bids_lost"))
    per_sale = silver_transactions(bronze_tx).groupBy("sales_id").agg(F.count(F.lit(1)).alias("bids"))
    fact = (per_sale.join(_sellers_per_sale(bridge), "sales_id", "left")
            .agg(F.sum("bids").alias("silver"),
                 F.sum(F.when(F.col("sellers").isNotNull(), F.col("bids"))).alias("matched"),
                 F.sum(F.col("bids") * F.col("sellers")).alias("fact_rows"))
            .select((F.coalesce("silver", F.lit(0)) - F.coalesce("matched", F.lit(0))).alias("bids_unmatched"),
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                    (F.coalesce("fact_rows", F.lit(0)) - F.coalesce("matched", F.lit(0))).alias("fact_extra")))
    sales = silver_sales_df.agg((F.count(F.lit(1)) - F.countDistinct("sales_id")).alias("sales_dup_ids"))
    parts = [_unpivot(df, df.columns, "check", "value") for df in (buyers, bids, fact, sales)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
