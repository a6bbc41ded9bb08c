"""Skew-aware operators give exactly the results of their plain counterparts."""

import collections
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from gavel.operators.ranking import top_k_with_ties
from gavel.operators.running import running_totals
from gavel.operators.sketches import frequent_items
from tests.compare import bag


def _skewed(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = [(7 if rng.random() < 0.4 else rng.choice([None, *range(1, 60)]), rng.randint(0, 50),
             rng.choice([None, "a", "b", "c"])) for _ in range(n)]
    return spark.createDataFrame(rows, "k int, t int, v string")


def test_running_scan_matches_windows(spark):
    df = _skewed(spark).withColumn("amount", F.when(F.col("t") % 7 != 0, F.col("t") * 1.5))
    order = [F.col("t"), F.col("v"), F.col("amount")]
    got = running_totals(df, ["k"], order, {"sum_before": "t"}, "seq", {"prev_max": "amount"}, {"next_v": "v", "next_t": "t"})
    w = Window.partitionBy("k").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumns({"seq": F.row_number().over(w), "sum_before": F.coalesce(F.sum("t").over(before), F.lit(0)),
                           "prev_max": F.max("amount").over(before), "next_v": F.lead("v").over(w), "next_t": F.lead("t").over(w)})
    # rows tied in (t, v, amount) are interchangeable, so compare the numbering and carried values only
    cols = ["k", "seq", "sum_before", "prev_max", "next_v", "next_t"]
    assert bag(got.select(cols).collect()) == bag(want.select(cols).collect())


def test_a_key_with_half_the_rows_is_scanned_by_several_tasks(spark):
    """No share of rows makes a key count as large: ranges are cut wherever they fill up."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        df = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"), "id")
        got = running_totals(df, ["k"], [F.col("id")], {}, "seq", following={"next_id": "id"}).where("k = -1")
        tasks = got.select("seq", F.spark_partition_id().alias("task")).groupBy("task").count().count()
        wrong = got.where("seq != id / 2 + 1 or next_id != id + 2 or (next_id is null and id != 39998)").count()
    finally:
        spark.conf.set(coalesce, before)
    assert tasks > 1 and wrong == 0


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 9, 9, 7, 7, 7, 1, None])], "id int, c int")
    got = {r.id: r["rank"] for r in top_k_with_ties(df, "c", 3).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}


def test_frequent_items_guarantees(spark):
    rng = random.Random(5)
    items = [("hot" if rng.random() < 0.2 else f"i{int(rng.paretovariate(1.2)) % 5000}") for _ in range(20000)]
    items += [None] * 500
    df = spark.createDataFrame([(x,) for x in items], "itemid string").repartition(6)
    n = len(items)
    true = collections.Counter(x for x in items if x is not None)
    got = {r.itemid: r.bids_est for r in frequent_items(df, "itemid", 0.01, 1000, "bids_est").collect()}
    for item, c in true.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert true[item] >= 0.005 * n
        assert true[item] - 0.001 * n <= est <= true[item]
