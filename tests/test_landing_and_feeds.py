"""Landed-file parsing against Python's csv module, and Spark-default CSV feed reading."""

import csv
import random

import duckdb
import pytest
from gavel.sources.feeds import FeedFolder, csv_raw_scan
from tests.conftest import folder


def test_csv_feed_uses_spark_defaults(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n ,NULL,\n"",x\n1,2,3,4\n')
    (tmp_path / "b.csv").write_text("b,a,c\nB,A,C\n")
    rows = [tuple(r) for r in csv_raw_scan(spark, str(tmp_path)).collect()]
    assert set(rows) == {(" ", "NULL", None), (None, "x", None), ("1", "2", "3"), ("B", "A", "C")}


def test_large_quoted_files_are_read_by_many_tasks(spark, tmp_path):
    # made-up bids for the test
    rng = random.Random(1)
    texts = ["cup", "a, b", 'the "best"', "two\nlines", "\n\n", '"', "x" * 3000 + "\n" + "y" * 3000, 'end"\n', "cr\r\nlf", ""]
    rows = [(str(n), rng.choice(texts)) for n in range(3000)]
    for name, some in (("a", rows[:2900]), ("b", rows[2900:])):
        lines = ['salesid,"item"', *('{},"{}"'.format(n, t.replace('"', '""')) for n, t in some)]
        (tmp_path / "source/transactions").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"source/transactions/{name}.csv").write_bytes(("\r\n" if name == "b" else "\n").join([*lines, ""]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = FeedFolder(str(tmp_path), "csv").transactions(spark)
        got = sorted((int(r.salesid), r.item) for r in found.collect())
        tasks = spark.read.text(f"{tmp_path}/source/transactions").rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(int(n), t or None) for n, t in rows] and tasks > 100
