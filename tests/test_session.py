"""Settings that keep large sales tables from being sorted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhall.operators.checks import check_foreign_key
from tallyhall.session import tune


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_lines_are_not_sorted_to_meet_keys_that_are_few_in_each_partition(spark):
    tune(spark)
    lines, keys = spark.range(1000).select((F.col("id") % 50).alias("k"), "id"), spark.range(40).toDF("key")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = check_foreign_key(lines, "k", keys, "key")
        assert len(found.collect()) == 200
        assert "ShuffledHashJoin" in (plan := _plan(found)) and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_two_folders_are_written_without_sorting(spark):
    tune(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2


def test_a_task_takes_few_enough_sales_lines_to_group_them_in_memory(spark):
    tune(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
