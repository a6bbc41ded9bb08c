"""Jobs give each task a bounded share of the work, however many files or rows there are."""

import pytest

from gavel.operators.layout import recluster
from gavel.plans import reports, star
from gavel.sources.csv_records import csv_records
from gavel.sources.warehouse import Warehouse

FILES = 450


def stages(spark, run):
    """What Spark tells of each stage while ``run()`` ran."""
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("before", "before")
    context.parallelize([0], 1).count()
    first = max(s for j in tracker.getJobIdsForGroup("before") for s in tracker.getJobInfo(j).stageIds)
    context.setLocalProperty("spark.jobGroup.id", None)
    run()
    return [info for s in range(first + 1, first + 200) if (info := tracker.getStageInfo(s))]


def largest_stage(spark, run):
    """The most tasks that a stage had while ``run()`` ran."""
    return max(info.numTasks for info in stages(spark, run))


def test_reclustered_files_keep_to_their_size(spark, tmp_path):
    wh = Warehouse(spark, database="sorted_files", root=str(tmp_path))
    wh.publish(spark.range(20000).selectExpr("id", "CAST(rand(1) * 1000 AS int) AS day").repartition(4), "t", "silver", "Made up for the test.")
    size = sum(size for _, size in wh.part_sizes("t").values())
    assert recluster(wh, "t", "day", target_file_bytes=int(size / 1.4)).count() == 20000
    assert len(wh.data_files("t")) == 2


def test_only_lines_that_may_repeat_are_grouped_by_text(spark):
    rows = [("a", None, "f1"), ("a", None, "f2"), (None, "a", "f1"), ("b", "c", "f1"), ("b", "c", "f1"), ("d", "e", "f1")]
    found = reports.exact_duplicate_transactions(spark.createDataFrame(rows, "item string, price string, source_file string"))
    assert {tuple(r) for r in found.collect()} == {("a", None, 2, 2), ("b", "c", 2, 1)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_long_item_texts_join_the_facts_last(spark):
    def table(columns):
        return spark.createDataFrame([], ", ".join(f"{c} string" if " " not in c else c for c in columns))

    joined = star.fact_with_dimensions(
        table(["transaction", "sales_id", "item_id", "seller_id", "transactioner", "date_transaction date"]), table(["sales_id", "sales_type", "sales_days int"]),
        table(["item_id", "item", "item_description"]), table(["seller_id", "name", "email", "username"]),
        table(["id", "name", "username", "email", "country", "phone", "registered_at", "updated_at"]))
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "item_id" in next(line for line in plan.splitlines() if "Join LeftOuter" in line)


def test_csv_blocks_are_read_again_only_for_records_across_their_borders(spark, tmp_path):
    # made-up records for the test
    plain, broken = [f'"{i}","cup, ""old"""' for i in range(4000)], [f'"{i}","two\nlines"' for i in range(4000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    scans = []
    try:
        for name, records in (("plain", plain), ("broken", broken)):
            (tmp_path / name).write_text("\n".join([*records, ""]))
            found = []
            ran = stages(spark, lambda: found.extend(csv_records(spark, str(tmp_path / name)).collect()))
            assert sorted(r.text for r in found) == sorted(records)
            assert [r.text for r in found if r.header] == records[:1]
            scans.append(len([info for info in ran if info.numCompletedTasks >= 15]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert scans == [2, 3]
