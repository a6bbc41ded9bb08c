"""Published tables: metadata survives replacement, failed writes leave tables readable, layout rewrites."""

import pytest
from pyspark.sql import functions as F

from gavel.operators.layout import compact, overlapping, recluster
from gavel.sources.warehouse import LAYER_PROPERTY, Warehouse, batch_of, holds_batch


def test_replace_keeps_comment_and_layer(spark, tmp_path):
    wh = Warehouse(spark, database="store_meta", root=str(tmp_path))
    wh.publish(spark.range(5), "t", "bronze", "first")
    wh.publish(spark.range(7), "t", "bronze", "the raw things")
    assert wh.read("t").count() == 7
    assert wh.properties("t")[LAYER_PROPERTY] == "bronze" and wh.comment("t") == "the raw things"
    meta = wh.metadata(["t"]).first()
    assert (meta.table_name, meta.layer, meta.has_comment, meta.row_count) == ("t", "bronze", True, 7)


def test_failed_write_leaves_old_table(spark, tmp_path):
    wh = Warehouse(spark, database="store_fail", root=str(tmp_path))
    wh.publish(spark.range(3), "t", "silver", "c")
    bad = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"), "id")
    with pytest.raises(Exception):
        wh.publish(bad, "t", "silver", "c")
    assert wh.read("t").count() == 3


def test_cluster_rewrite_files_hold_disjoint_ranges(spark, tmp_path):
    wh = Warehouse(spark, database="store_cluster", root=str(tmp_path))
    df = spark.range(4000).select((F.col("id") % 97).alias("k"), F.when(F.col("id") % 11 == 0, None)
                                  .otherwise(F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 400).cast("int")))
                                  .alias("d")).repartition(16)
    wh.publish(df, "t", "gold", "c")
    before = sorted(map(tuple, wh.read("t").collect()), key=str)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        recluster(wh, "t", "d", target_file_bytes=2000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, wh.read("t").collect()), key=str) == before
    ranges = []
    for f in wh.data_files("t"):
        part = spark.read.parquet(f).agg(F.min("d"), F.max("d"), F.count_if(F.col("d").isNull()), F.count("d")).first()
        assert part[2] == 0 or part[3] == 0
        if part[3]:
            ranges.append((part[0], part[1]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_compaction_writes_fewer_files(spark, tmp_path):
    wh = Warehouse(spark, database="store_compact", root=str(tmp_path))
    wh.publish(spark.range(1000).repartition(20), "t", "bronze", "c")
    n_before = len(wh.data_files("t"))
    compact(wh, "t")
    assert len(wh.data_files("t")) < n_before and wh.read("t").count() == 1000
    assert wh.comment("t") == "c"


def test_query_replaces_table_or_leaves_it(spark, tmp_path):
    wh = Warehouse(spark, database="store_query", root=str(tmp_path))
    wh.publish_query("SELECT id FROM range(4)", "t", "gold", "first", {"steward": "a", "team": "b"})
    with pytest.raises(Exception):
        wh.publish_query("SELECT id + raise_error('broken') AS id FROM range(9)", "t", "silver", "second")
    assert (wh.read("t").count(), wh.comment("t"), wh.properties("t")["team"]) == (4, "first", "b")
    wh.publish_query("SELECT id FROM range(6)", "t", "gold", "third", {"steward": "c"})
    assert (wh.read("t").count(), wh.comment("t"), wh.properties("t")["steward"]) == (6, "third", "c")
    assert "team" not in wh.properties("t")


def test_compaction_leaves_large_files_and_the_last_batch(spark, tmp_path):
    wh = Warehouse(spark, database="store_compact_small", root=str(tmp_path))
    large = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x"))
    wh.publish(large.repartition(2), "t", "bronze", "c")
    for n in range(3):
        wh.append(spark.range(4).select(F.lit(f"batch {n}").alias("x")), "t", "feed", n, "bronze", "c")
    before = set(wh.parts("t"))
    stay = {p for p in before if batch_of(p) in (("base", 0), ("feed", 2))}
    compact(wh, "t", target_file_bytes=5_000_000)
    merged, = set(wh.parts("t")) - before
    assert set(wh.parts("t")) == stay | {merged} and wh.part_sizes("t")[merged][0] == 1
    assert wh.read("t").count() == 200_012 and wh.read("t", holds_batch("feed")).count() == 4
    assert not wh.append(spark.range(4).select(F.lit("again").alias("x")), "t", "feed", 1, "bronze", "c")


def test_an_appended_day_reclusters_only_the_files_of_its_range(spark, tmp_path):
    def ranges():
        return [tuple(r) for r in wh.read("t").where("id is not null").groupBy("_metadata.file_path").agg(F.min("id"), F.max("id"), F.lit(False)).collect()]

    wh = Warehouse(spark, database="store_recluster", root=str(tmp_path))
    wh.publish(spark.range(8000).union(spark.createDataFrame([(None,)] * 9, "id long")).repartition(5), "t", "gold", "c")
    assert recluster(wh, "t", "id", target_file_bytes=4000).count() == 8009
    first = set(wh.parts("t"))
    assert len(first) > 5 and not overlapping(ranges())
    assert recluster(wh, "t", "id").count() == 8009 and set(wh.parts("t")) == first
    low, high = sorted(r[1:3] for r in ranges())[2]
    wh.append(spark.range(low + 1, high), "t", "feed", 1, "gold", "c")
    assert recluster(wh, "t", "id").count() == 8009 + high - low - 1
    assert len(first - set(wh.parts("t"))) == 1 and not overlapping(ranges())


def test_batches_are_added_once_and_kept_through_rewrites(spark, tmp_path):
    wh = Warehouse(spark, database="store_batches", root=str(tmp_path))
    assert wh.append(spark.range(2), "t", "feed", 0, "bronze", "c")
    assert wh.append(spark.range(3), "t", "feed", 1, "bronze", "c")
    assert not wh.append(spark.range(3), "t", "feed", 1, "bronze", "c")
    wh.rewrite("t", lambda df: df.coalesce(1))
    assert not wh.append(spark.range(3), "t", "feed", 1, "bronze", "c")
    assert wh.append(spark.range(1), "t", "other", 1, "bronze", "c")
    assert spark.table("store_batches.t").count() == 6 and spark.table("store_batches.t").columns == ["id"]
