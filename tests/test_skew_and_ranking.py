"""Test that skew handling distributes hot keys across partitions and returns exact results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    spark_partition_id,
)

from secondbite.cluster import checkpoint, create_small_dataframe
from secondbite.operators.ranking import exact_quantiles, running_totals
from secondbite.operators.skew import HOT_KEY_ROWS_SETTING, lookup_join, split_hot_keys
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which are duplicates with key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_split_returns_input_unchanged_without_hot_keys(skewed):
    assert split_hot_keys(skewed, "key") == (skewed, None)


def test_split_detects_hot_key_and_preserves_all_rows(skewed, configure):
    configure(HOT_KEY_ROWS_SETTING, 5000)
    regular_df, hot_df = split_hot_keys(skewed, "key")

    assert [tuple(row) for row in hot_df.groupBy("key").count().collect()] == [
        (0, 10_000)
    ]
    assert regular_df.count() == 20_000


def test_split_handles_too_many_hot_keys_to_inline(spark, large_data_plans):
    df = spark.range(20_000).selectExpr("if(id < 18000, id % 1500, id) AS key")
    regular_df, hot_df = split_hot_keys(df, "key")

    assert (regular_df.count(), hot_df.count()) == (2000, 18_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_data_plans, how):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS detail")

    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, large_data_plans
):
    joined_df = lookup_join(skewed, spark.range(30_000).toDF("key"), "key")

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.25


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, large_data_plans):
    df = spark.range(24_000, numPartitions=8).selectExpr("id % 1500 AS key")
    joined_df = lookup_join(df, spark.range(1500).toDF("key"), "key")
    grouped_by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats_df = grouped_by_key.agg(
        count("*").alias("rows"), count_distinct("task").alias("tasks")
    )

    assert key_stats_df.filter("rows = 16").count() == 1500
    # All salt values for a key can occasionally hash to the same partition.
    assert key_stats_df.filter("tasks = 1").count() <= 5


def test_running_totals_distribute_duplicate_rows_across_partitions(skewed):
    totals_df = checkpoint(
        running_totals(skewed.filter("key = 0"), [], ["key"], {"n": lit(1)})
    )

    assert sorted(row.n for row in totals_df.collect()) == list(range(1, 10_001))
    assert largest_partition_share(totals_df) <= 0.26


@pytest.mark.parametrize("sliced_by_hand", [False, True])
def test_running_totals_match_sequential_sum(spark, large_data_plans, sliced_by_hand):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), step, rng.randint(0, 9)) for step in range(500)]
    df = create_small_dataframe(spark, rows, "team string, step int, weight int")
    bucket_expr = floor(col("step") / 37) if sliced_by_hand else None
    totals_df = running_totals(
        df, ["team"], ["step"], {"n": col("weight")}, bucket_expr
    )
    totals_by_step = collect_by_key(totals_df, "step")

    for team in "ab":
        steps, weights = zip(*[row[1:] for row in rows if row[0] == team])
        assert [totals_by_step[step].n for step in steps] == list(
            itertools.accumulate(weights)
        )
        assert {totals_by_step[step].n_total for step in steps} == {sum(weights)}


def test_exact_quantiles_match_numpy(spark, large_data_plans):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.lognormal(size=2001).tolist(),
        "ties": rng.integers(-2, 3, size=1000).astype(float).tolist(),
        "clustered": (1e9 + rng.random(300) * 1e-3).tolist(),
        "single": [4.2],
        "pair": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("unknown", None)], "name string, value double"
    )
    quantiles = {"q0": 0.0, "q10": 0.1, "q50": 0.5, "q75": 0.75, "q100": 1.0}
    actual = collect_by_key(exact_quantiles(df, ["name"], "value", quantiles), "name")

    assert set(actual) == set(groups)
    for name, values in groups.items():
        expected = np.quantile(values, list(quantiles.values()))
        assert actual[name][1:] == pytest.approx(expected, rel=1e-14)
