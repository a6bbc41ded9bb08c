"""Rebuild the whole warehouse from the three raw feeds, resumably.

Order of work:

1. The sales gate runs on the raw sales feed first; if any row breaks it the job
   raises :class:`~gavel.operators.quality.RuleViolation` and no table is touched.
2. The three bronze tables are stored unchanged.
3. Quarantine and silver tables are built from the stored bronze tables, and gold
   tables from the stored silver tables, so each feed is parsed from Parquet once
   instead of being re-read as CSV by every consumer.

Every table is stored with a fingerprint of the input files and the library
version. With ``resume=True`` a table already carrying the current fingerprint
was completely stored by an earlier, interrupted run over the same inputs
and is kept; every other table is replaced, never appended to. Because each
table is swapped in whole, stopping anywhere and rerunning any number of times
leaves the same tables as one uninterrupted run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import gavel
from gavel.operators.quality import quarantine_rows, ruleset_filter
from gavel.plans import model
from gavel.sources.feeds import FeedFolder
from gavel.sources.landing import append_landed_files, finished_loads, rows_of_load
from gavel.sources.warehouse import FINGERPRINT_PROPERTY, Warehouse, holds_batch

LANDED = "landed"  # the stream of loads of landed files
FEED_ROWS_PROPERTY = "gavel.feed_rows"

PUBLISHED_TABLES = [
    "bronze_sales", "bronze_transactions", "bronze_buyers",
    "quarantine_buyers", "quarantine_transactions",
    "silver_buyers", "silver_sales", "silver_transactions", "silver_sales_sellers", "silver_sellers",
    "gold_items", "gold_sales", "gold_transactions", "gold_buyers", "gold_sellers",
]

COMMENTS = {
    "bronze_sales": "Raw sales feed, unchanged text.",
    "bronze_transactions": "Raw bid feed, unchanged text.",
    "bronze_buyers": "Raw buyer feed, unchanged text, every delivered column.",
    "quarantine_buyers": "Raw buyer rows breaking at least one buyer rule.",
    "quarantine_transactions": "Raw bid rows whose amount or bidder text is missing.",
    "silver_buyers": "Buyer rows passing all buyer rules.",
    "silver_sales": "Distinct sale id and type pairs, typed, with duration in days.",
    "silver_transactions": "Typed bids with amount and bidder present.",
    "silver_sales_sellers": "Bridge between sales and their sellers.",
    "silver_sellers": "Distinct seller versions from the sales feed.",
    "gold_items": "Item dimension: distinct item versions of the cleaned bids.",
    "gold_sales": "Sale dimension.",
    "gold_transactions": "Bid fact table: each cleaned bid per seller of its sale.",
    "gold_buyers": "Buyer dimension.",
    "gold_sellers": "Seller dimension.",
}


def layer_of(name: str) -> str:
    return name.split("_", 1)[0]


def input_fingerprint(files: DataFrame) -> str:
    """Fingerprint of input files (``path``, ``length``, ``modificationTime``) and the library version."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)")) for seed in (1, 2)]
    found = tuple(files.agg(F.count(F.lit(1)), *sums).first())
    return hashlib.sha256(f"{gavel.__version__}{found}".encode()).hexdigest()[:32]


def _builders(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    r = wh.read
    return {
        "quarantine_buyers": lambda: model.quarantine_buyers(r("bronze_buyers")),
        "quarantine_transactions": lambda: model.quarantine_transactions(r("bronze_transactions")),
        "silver_buyers": lambda: model.silver_buyers(r("bronze_buyers")),
        "silver_sales": lambda: model.silver_sales(r("bronze_sales"), gate=False),
        "silver_transactions": lambda: model.silver_transactions(r("bronze_transactions")),
        "silver_sales_sellers": lambda: model.silver_sales_sellers(r("bronze_sales")),
        "silver_sellers": lambda: model.silver_sellers(r("bronze_sales")),
        "gold_items": lambda: model.gold_items(r("silver_transactions")),
        "gold_sales": lambda: model.gold_sales(r("silver_sales")),
        "gold_transactions": lambda: model.gold_transactions(r("silver_transactions"), r("silver_sales_sellers")),
        "gold_buyers": lambda: model.gold_buyers(r("silver_buyers")),
        "gold_sellers": lambda: model.gold_sellers(r("silver_sellers")),
    }


def refresh_warehouse(spark: SparkSession, feeds: FeedFolder, warehouse: Warehouse | None = None, *,
                      resume: bool = False, on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Publish the fifteen tables from ``feeds``; returns ``(table_name, row_count)`` read back.

    ``on_published(name)`` is called after each table is stored (for progress reporting).
    """
    wh = warehouse or Warehouse(spark)
    raw = {"bronze_sales": feeds.sales(spark), "bronze_transactions": feeds.transactions(spark),
           "bronze_buyers": feeds.buyers(spark)}
    model.check_sales_gate(raw["bronze_sales"])
    fingerprint = input_fingerprint(feeds.files(spark))
    builders = {**{k: (lambda v=v: v) for k, v in raw.items()}, **_builders(wh)}
    for name in PUBLISHED_TABLES:
        if resume and wh.exists(name) and wh.properties(name).get(FINGERPRINT_PROPERTY) == fingerprint:
            continue
        wh.publish(builders[name](), name, layer_of(name), COMMENTS[name], {FINGERPRINT_PROPERTY: fingerprint})
        if on_published:
            on_published(name)
    return table_counts({t: wh.read(t) for t in PUBLISHED_TABLES})


def _not_in(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``fresh`` that ``stored`` lacks, NULLs being equal.

    ``stored`` is scanned for the few fresh rows and is not shuffled where those fit in memory.
    """
    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in fresh.columns))

    fresh = fresh.distinct()
    wanted = stored.select(fresh.columns)
    known = wanted.join(fresh, same(wanted, fresh), "left_semi").distinct()
    return fresh.join(known, same(fresh, known), "left_anti")


def append_landed_bronze(wh: Warehouse, root: str, number: int, load: str) -> None:
    """Append one load's rows to the bronze tables, and sales lines that the gate would refuse to ``quarantine_landed_sales``."""
    rules = model.sales_gate_rules()
    for feed in ("sales", "transactions", "buyers"):
        rows = rows_of_load(wh.spark, root, load, feed, wh.read(f"bronze_{feed}").columns)
        if feed == "sales":
            wh.append(quarantine_rows(rows, rules), "quarantine_landed_sales", LANDED, number, "quarantine", "Landed sales lines without a readable sale id or a sale type.")
            rows = ruleset_filter(rows, rules)
        wh.append(rows, f"bronze_{feed}", LANDED, number, "bronze", COMMENTS[f"bronze_{feed}"])


def carry_landed_rows(wh: Warehouse, number: int) -> None:
    """Bring the quarantine, silver and gold tables up to date with one load's bronze rows.

    Every table gets what a refresh over all rows would add to it, as one more part. A table that
    has its part already is left, so a load that stopped part way can be carried on.
    """
    def new(name: str) -> DataFrame:
        return wh.read(name, mine)

    def old(name: str) -> DataFrame:
        return wh.read(name, ~mine)

    def raw_pairs(sales: DataFrame) -> DataFrame:
        return sales.select("salesid", "sales_type")

    mine = holds_batch(LANDED, number)
    added = {
        "quarantine_buyers": lambda: model.quarantine_buyers(new("bronze_buyers")),
        "quarantine_transactions": lambda: model.quarantine_transactions(new("bronze_transactions")),
        "silver_buyers": lambda: model.silver_buyers(new("bronze_buyers")),
        "silver_sales": lambda: model.silver_sales(_not_in(raw_pairs(new("bronze_sales")), raw_pairs(old("bronze_sales"))), gate=False),
        "silver_transactions": lambda: model.silver_transactions(new("bronze_transactions")),
        "silver_sales_sellers": lambda: _not_in(model.silver_sales_sellers(new("bronze_sales")), old("silver_sales_sellers")),
        "silver_sellers": lambda: _not_in(model.silver_sellers(new("bronze_sales")), old("silver_sellers")),
        "gold_items": lambda: _not_in(model.gold_items(new("silver_transactions")), old("gold_items")),
        "gold_sales": lambda: model.gold_sales(new("silver_sales")),
        "gold_transactions": lambda: model.gold_transactions(new("silver_transactions"), wh.read("silver_sales_sellers")).unionByName(
            # Earlier bids whose sale has got a seller now.
            model.gold_transactions(old("silver_transactions"), new("silver_sales_sellers"))),
        "gold_buyers": lambda: model.gold_buyers(new("silver_buyers")),
        "gold_sellers": lambda: model.gold_sellers(new("silver_sellers")),
    }
    for name, rows in added.items():
        if wh.loaded(name).get(LANDED, 0) < number:
            wh.append(rows(), name, LANDED, number, layer_of(name), COMMENTS[name])


def landed_root(wh: Warehouse) -> str:
    """Where the warehouse keeps the parsed rows of landed files."""
    return f"{wh.root}/landed"


def load_landed_files(wh: Warehouse, lines: DataFrame) -> None:
    """Append newly landed files of all feeds to the bronze tables, each file once."""
    root = landed_root(wh)
    append_landed_files(lines, root)
    for number, load in sorted(finished_loads(wh.spark, root).items()):
        append_landed_bronze(wh, root, number, load)


def refresh_with_landed_files(spark: SparkSession, feeds: FeedFolder, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Take in newly landed files and bring all fifteen tables up to date.

    Only the files' own rows go through the layers. The tables are rebuilt from the feeds where
    those have changed, beside the published ones, which are replaced when the rebuilt tables have all
    landed rows too; so no published table ever loses rows. Several runs, or a run after a stop,
    end with the same tables. Landed sales lines that the gate would refuse go to
    ``quarantine_landed_sales``. Returns ``table_name``, ``rows_before`` (from the feeds alone) and
    ``rows_after``.
    """
    fingerprint = input_fingerprint(feeds.files(spark))
    current = {FINGERPRINT_PROPERTY: fingerprint}.items()
    changed = not all(warehouse.exists(t) and FEED_ROWS_PROPERTY in (p := warehouse.properties(t)) and current <= p.items() for t in PUBLISHED_TABLES)
    wh = Warehouse(spark, f"{warehouse.database}_next", warehouse.root) if changed else warehouse
    if changed:
        refresh_warehouse(spark, feeds, wh, resume=True)
    load_landed_files(wh, lines)
    for number in sorted(finished_loads(spark, landed_root(wh))):
        carry_landed_rows(wh, number)
    if changed:
        from_feeds = {t: wh.read(t, ~holds_batch(LANDED)) for t in PUBLISHED_TABLES}
        counts = {r.table_name: r.row_count for r in table_counts(from_feeds).collect()}
        for name in [*PUBLISHED_TABLES, "quarantine_landed_sales"]:
            if wh.exists(name):
                warehouse.adopt(wh, name, {FEED_ROWS_PROPERTY: str(counts.get(name, 0))})
    before = [(t, int(warehouse.properties(t)[FEED_ROWS_PROPERTY])) for t in PUBLISHED_TABLES]
    after = table_counts({t: warehouse.read(t) for t in PUBLISHED_TABLES}).withColumnRenamed("row_count", "rows_after")
    return spark.createDataFrame(before, "table_name string, rows_before long").join(after, "table_name")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of tables by name, counted in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
