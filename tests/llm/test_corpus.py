"""Test scratch tables, the skew-aware join and skew-aware row numbering."""

from pathlib import Path

from pyspark.sql import functions as F

from tartan.llm.corpus import scratch_tables, spread_join, with_row_numbers
from tartan.session import session_settings
from tests.comparison import assert_rows_equal


def test_spread_join_distributes_hot_key_without_dropping_rows(spark):
    facts_df = spark.range(12_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 12_000, 2).selectExpr("id AS key", "-id AS value")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, spark_conf):
        joined = (
            spread_join(facts_df, lookup_df, ["key"], how="left")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        sorted(joined.id) == list(range(12_000))
        and joined.task.value_counts().max() < 2500
    )
    assert ((joined.value == -joined.key) == (joined.key % 2 == 0)).all()


def test_row_numbering_distributes_hot_keys_with_ties_and_matches_window_function(
    spark,
):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 30 END"
    value_expr = "IF(id % 2 = 0, NULL, id % 101)"
    df = spark.range(12_000).selectExpr(
        f"{key_expr} AS key", f"{value_expr} AS value", "'clash' AS _place_0"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_row_numbers(df, "key", ["value"], "number")
        assert (
            numbered_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 4000
        )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value)"
    )
    assert_rows_equal(numbered_df, list(map(tuple, expected_df.collect())))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_tables(spark, "passing") as scratch:
        assert scratch.stage(spark.range(3), "ids").count() == 3 and list(
            checkpoint_dir.glob("passing-*")
        )
    assert not list(checkpoint_dir.glob("passing-*"))
