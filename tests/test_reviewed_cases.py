"""Cases with expected values written by hand; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from gavel.operators.ranking import top_k_with_ties
from gavel.operators.running import running_totals
from gavel.plans import reports, star
from gavel.sources.warehouse import FINGERPRINT_PROPERTY, Warehouse


def test_ranks_of_very_large_and_small_amounts(spark):
    df = spark.createDataFrame([(1, 1e27), (2, 1e-13), (3, 5.0), (4, 5.0), (5, None)], "id int, amount double")
    assert {(r["id"], r["rank"]) for r in top_k_with_ties(df, "amount", 2).collect()} == {(1, 1), (3, 2), (4, 2)}


def test_running_totals_match_a_window_on_one_large_key(spark):
    rows = [(None if i % 50 == 0 else i % 7 // 6, i * 37 % 1000, i % 5) for i in range(1000)]
    got = running_totals(spark.createDataFrame(rows, "k int, t int, v int"), ["k"], [F.col("t")], {"before": "v"}).collect()
    for key in (None, 0, 1):
        total = 0
        for place, r in enumerate(sorted((r for r in got if r["k"] == key), key=lambda r: r["t"]), 1):
            assert (r["row_number"], r["before"]) == (place, total)
            total += r["v"]


def test_dimension_versions_stay_whole(spark):
    sales = spark.createDataFrame([(1, "1 day sale", 1), (1, "z 14 days", 14), (2, None, None), (2, "open", None)], "sales_id bigint, sales_type string, sales_days int")
    got = {r["sales_id"]: (r["sales_type"], r["sales_days"]) for r in star._one_version(
        sales, "sales_id", [F.col("sales_days").isNull(), -F.col("sales_days"), F.col("sales_type").isNull(), F.col("sales_type")]).collect()}
    assert got == {1: ("z 14 days", 14), 2: ("open", None)}


def test_new_contents_do_not_keep_the_old_fingerprint(spark):
    wh = Warehouse(spark, "reviewed_cases")
    wh.publish(spark.range(3), "t", "silver", "Numbers.", {FINGERPRINT_PROPERTY: "old"})
    wh.publish(spark.range(5), "t", "silver", "Numbers.")
    assert FINGERPRINT_PROPERTY not in wh.properties("t") and wh.read("t").count() == 5
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        wh.rewrite("t", lambda df: spark.read.parquet("/no/such/folder"))
    assert wh.read("t").count() == 5
    wh.publish(spark.range(2).withColumn("x", F.lit("a")), "t", "silver", "Changed.")
    assert wh.read("t").columns == ["id", "x"]
