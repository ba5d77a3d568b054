"""Tests that the lookup join matches a plain join under every strategy and salts hot keys."""

import pytest
from pyspark.sql import functions as F

from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.runtime import session_settings
from tests.builders import get_physical_plan
from tests.comparison import assert_tables_equal

N_FACT_ROWS = 9000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical and a third have a null key."""
    return spark.range(0, N_FACT_ROWS, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS fact",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(2000).selectExpr("INT(id DIV 2) AS key", "STRING(id) AS detail")


@pytest.mark.parametrize("threshold", ["-1", "1k", "10m"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, facts, lookup, how, threshold):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = join_lookup(facts, lookup, ["key"], how)
        assert ("Broadcast" in get_physical_plan(joined)) == (threshold == "10m")
        assert joined.columns[:2] == facts.columns
        assert_tables_equal(
            joined, facts.join(lookup, "key", how).select(joined.columns)
        )


@pytest.mark.parametrize("hot_rows", ["key = 7", "key IS NULL"])
def test_hot_key_is_spread_across_partitions(facts, lookup, hot_rows, as_if_large):
    joined = join_lookup(facts, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    hot_row_counts = [
        n
        for _, n in joined.groupBy("task")
        .agg(F.expr(f"count_if({hot_rows})"))
        .collect()
    ]
    assert max(hot_row_counts) <= sum(hot_row_counts) / 2


def test_broadcast_eligibility_uses_measured_aggregate_size(spark):
    large_df = spark.range(100_000).selectExpr(
        "id % 3 AS key", "repeat('x', 2000) AS text"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert Lookup.of(large_df.groupBy("key").count()).fits
        assert not Lookup.of(large_df.groupBy("key").agg(F.max("text"))).fits


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(facts, lookup, ["key"], "full")
