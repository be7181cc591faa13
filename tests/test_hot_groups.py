"""Tests that skew handling preserves operator results and distributes hot keys across tasks."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from stressledger.cli import discover_jobs
from stressledger.operators import joins, series
from stressledger.operators.joins import lookup, selective_semi_join, anti_join
from stressledger.operators.quantiles import exact_quantiles
from stressledger.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share one key, with long runs of null values."""
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(40)}", "～"]),
            rng.choice(["a", "😀", "～", 'q"\\', None]),
            position,
            (
                float(rng.randrange(9))
                if rng.random() < 0.6 and position % 400 < 100
                else None
            ),
        )
        for position in range(1_200)
    ]
    return create_local_dataframe(
        spark, rows, "key string, path string, position int, value double"
    )


def test_has_skewed_key_distinguishes_skew_from_high_row_count(spark):
    df = spark.range(120_000)
    assert series.has_skewed_key(df.selectExpr("if(id < 40000, 0, id) AS key"), ["key"])
    assert not series.has_skewed_key(df.selectExpr("id DIV 10 AS key"), ["key"])
    assert not series.has_skewed_key(spark.range(500).selectExpr("0 AS key"), ["key"])


@pytest.mark.parametrize("scan", [series.running_sums, series.carry_forward])
def test_skew_aware_scans_match_plain_window_functions(
    skewed, tiny_groups_are_hot, scan
):
    expressions = {
        "of_value": "value",
        "of_one": "1",
        "of_first": "if(position < 8, position, NULL)",
    }
    skew_aware_df, window_df = (
        scan(skewed, ["key"], ["path", "position"], expressions, is_skewed)
        for is_skewed in (True, False)
    )
    assert_same_rows(skew_aware_df, window_df)


def test_row_index_sorts_rows_and_balances_partitions(skewed, tiny_groups_are_hot):
    indexed_df = series.with_row_index(skewed, ["path", "position"])
    expected = [row.position for row in skewed.orderBy("path", "position").collect()]
    assert [(row.row_index, row.position) for row in indexed_df.collect()] == list(
        enumerate(expected)
    )
    partition_sizes = [
        size for _, size in indexed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(expected) / 4


def test_row_index_is_deterministic_after_shuffle_output_loss(
    spark, skewed, tiny_groups_are_hot
):
    indexed_df = series.with_row_index(skewed.repartition(5), ["path", "position"])
    original_rows = indexed_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert indexed_df.collect() == original_rows


def test_row_index_accepts_precomputed_counts(skewed, tiny_groups_are_hot):
    order_by = ["path", "position"]
    counts_df = skewed.groupBy("path").agg(count("*").alias("n_rows"))
    assert_same_rows(
        series.with_row_index(skewed, order_by, counts_df),
        series.with_row_index(skewed, order_by),
    )


@pytest.mark.parametrize("hot", [False, True])
def test_quantiles_are_exact(skewed, tiny_groups_are_hot, hot):
    values_df = skewed.withColumn(
        "value", expr("if(value < 4, value, value * position)")
    )
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.77, "high": 1.0}
    actual = exact_quantiles(values_df, ["key"], "value", probabilities, hot).collect()
    pairs = collect_sorted_rows(values_df.dropna(subset="value"), "key", "value")
    assert {row.key for row in actual} == {key for key, _ in pairs}
    for row in actual:
        values = [value for key, value in pairs if key == row.key]
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, [*probabilities.values()]),
        ]
        assert list(row[1:]) == pytest.approx(expected)


def test_null_keys_match_in_lookup_but_not_in_anti_join(spark):
    left_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, left int"
    )
    right_df = left_df.toDF("key", "right")
    assert collect_sorted_rows(lookup(left_df, right_df, ["key"])) == [
        (None, 2, 2),
        ("a", 1, 1),
    ]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"])) == [(None, 2)]


@pytest.mark.parametrize("sieve_words", [1, 2**22])
def test_selective_semi_join_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SMALL_KEYS_BYTES", 0)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", sieve_words)
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 70_000, 100).selectExpr("int(nullif(id, 0)) AS key")
    expected = [(key or None,) for key in range(0, 50_000, 100)]
    assert collect_sorted_rows(selective_semi_join(df, keys_df, ["key"])) == expected


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidate_count = joins.prefilter_by_keys(
        spark.range(1_000_000), spark.range(10_000), ["id"]
    ).count()
    assert 10_000 <= candidate_count < 10_100


def test_chained_lookups_each_use_skew_join_when_broadcast_is_disabled(
    spark, configured
):
    df = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    counts_df = df.groupBy("key").count()
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("top"))
    cluster_like_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(cluster_like_config):
        joined_df = lookup(
            lookup(df, counts_df, ["key"], "left"), max_ids_df, ["key"], "left"
        )
        hot_keys_df = (
            joined_df.groupBy("key")
            .agg(F.sum("id"), F.max("top"), F.max("count").alias("n"))
            .where("n > 1")
        )
        assert [row.n for row in hot_keys_df.collect()] == [100_000]
    assert (
        hot_keys_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Join(skew=true)")
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        "runs_by_load_time",
        "run_continuity_check",
        "drift_from_baseline",
        "condition_changes",
        "metric_correlations",
        "baseline_outliers",
        "survival_curves",
        "rack_occupancy",
    ],
)
def test_jobs_match_reference_when_skew_handling_is_forced(
    spark, odd_dir, tiny_groups_are_hot, job
):
    assert_same_rows(
        discover_jobs()[job](spark, odd_dir), run_reference_query(job, odd_dir)
    )
