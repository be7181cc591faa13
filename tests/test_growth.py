"""Query plan checks for broadcasts, shuffles and sorts that only become expensive at scale."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from stressledger.cli import discover_jobs
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.operators import joins
from stressledger.plans.archive import Archive
from stressledger.schemas import READING_ROWS_SCHEMA
from stressledger.streaming.readings import LiveMeasurements
from tests.builders import (
    make_mapping,
    make_reading,
    collect_sorted_rows,
    make_source_df,
    ticket,
    write_data_folder,
)
from tests.test_plans import NO_BROADCAST_CONFIG, iter_plan_nodes, get_executed_plan


@pytest.fixture
def planned(spark, monkeypatch):
    """Return a function that runs a callable and returns the physical plan nodes it produces.

    Plans are captured for every DataFrame the callable writes, collects or returns.
    """
    plans = []

    def record_plan(df) -> None:
        executed_plan = df.select("*")._jdf.queryExecution().executedPlan()
        plans.append(
            executed_plan.executedPlan()
            if executed_plan.nodeName() == "AdaptiveSparkPlan"
            else executed_plan
        )

    def with_plan_recording(method):
        def wrapper(instance, *args, **kwargs):
            record_plan(
                instance._df if isinstance(instance, DataFrameWriter) else instance
            )
            return method(instance, *args, **kwargs)

        return wrapper

    write_methods = [(DataFrameWriter, name) for name in ("parquet", "text", "csv")]
    for cls, name in [*write_methods, (type(spark.range(0)), "collect")]:
        monkeypatch.setattr(cls, name, with_plan_recording(getattr(cls, name)))

    def capture_plan_nodes(func, *args) -> list:
        record_plan(func(*args))
        return [node for plan in plans for node in iter_plan_nodes(plan)]

    return capture_plan_nodes


def filter_nodes_with_column(nodes: list, node_name: str, column_pattern: str) -> list:
    """Return the `node_name` nodes whose schema has a column or field matching the regex."""
    named_nodes = (node for node in nodes if node.nodeName() == node_name)
    return [
        node
        for node in named_nodes
        if re.search(rf"-- {column_pattern}:", node.schemaString())
    ]


@pytest.mark.parametrize(
    "job",
    [
        "checkpoint_values",
        "condition_changes",
        "degradation_power_law",
        "detection_floor_share",
        "split_comparison",
        "stress_acceleration_model",
    ],
)
def test_runs_are_not_broadcast_despite_small_size_estimate(
    spark, odd_dir, planned, job
):
    assert not filter_nodes_with_column(
        planned(discover_jobs()[job], spark, odd_dir), "BroadcastExchange", r"\w*run_no"
    )


def test_filtering_readings_by_file_uses_hash_join_without_sort(
    spark, odd_dir, planned, configured
):
    with configured(NO_BROADCAST_CONFIG):
        nodes = planned(discover_jobs()["approx_reading_quantiles"], spark, odd_dir)
    assert filter_nodes_with_column(
        nodes, "ShuffledHashJoin", "value"
    ) and not filter_nodes_with_column(nodes, "Sort", "value")


def test_rank_join_has_numeric_leading_sort_key(spark, odd_dir, planned):
    nodes = planned(discover_jobs()["metric_correlations"], spark, odd_dir)
    (join,) = filter_nodes_with_column(nodes, "SortMergeJoin", "ranks")
    assert join.leftKeys().head().dataType().typeName() == "double"


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    """Return a table of ten keys with ten rows each, where batch 1 replaces the rows of key "0"."""
    table = KeyedTable(spark, str(tmp_path), "key string, payload long", ["key"])
    df = spark.range(100).selectExpr("string(id % 10) AS key", "id AS payload")
    table.load(0, df)
    table.replace(1, df.where("payload = 0"))
    return table


def test_key_lookup_does_not_sort_stored_rows(stored, planned, configured):
    with configured(NO_BROADCAST_CONFIG):
        assert not filter_nodes_with_column(
            planned(stored.rows_replaced, 1), "Sort", "payload"
        )
        assert collect_sorted_rows(stored.rows_replaced(1)) == [
            ("0", n) for n in range(0, 100, 10)
        ]


def test_read_drops_replaced_rows_without_sort(stored, planned, configured):
    with configured(NO_BROADCAST_CONFIG):
        assert not filter_nodes_with_column(planned(stored.read), "Sort", "payload")
        assert stored.read().count() == 91


def test_keys_are_deduplicated_before_generating_prefixes(spark, stored, planned):
    keys_df = spark.range(50).selectExpr("string(id % 2) AS key")
    (generate_node,) = filter_nodes_with_column(
        planned(stored.read, 0, keys_df), "Generate", "length"
    )
    assert filter_nodes_with_column(
        list(iter_plan_nodes(generate_node)), "HashAggregate", "key"
    )


def test_limits_are_not_parsed_for_every_reading(spark, odd_dir):
    lifetimes_df = Archive(spark, odd_dir).lifetimes
    assert "replace(max_limit" not in get_executed_plan(lifetimes_df)


@pytest.mark.parametrize("sieve_words", [1, 8, 2**22])
def test_skewed_semi_join_is_exact_at_any_bloom_filter_size(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", sieve_words)
    df = spark.range(2_000).selectExpr("nullif(id DIV 2, 0) AS key", "id")
    keys_df = (
        spark.range(1_100).where("id % 10 <> 3").selectExpr("int(nullif(id, 0)) AS key")
    )
    matched_df = joins.skewed_semi_join(df, keys_df.union(keys_df), ["key"])
    assert collect_sorted_rows(matched_df, "id") == [
        (n,) for n in range(2_000) if n // 2 % 10 != 3
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that applies one batch and returns the updated live measurements."""
    item_map_df = make_source_df(
        spark, "item_map", [make_mapping("R1", 1, "RDON", "Vth")]
    )
    job = LiveMeasurements(spark, str(tmp_path), item_map_df)

    def apply_batch(version: int, tickets: list[dict], readings: list[dict]):
        tables = {"ticket_rows": tickets, "reading_rows": readings}
        job.apply(
            job.prepare(*(make_source_df(spark, *item) for item in tables.items())),
            version,
        )
        return job.read()

    return apply_batch


def test_late_ticket_does_not_reparse_or_range_partition_stored_readings(
    deliver, planned
):
    deliver(0, [], [make_reading("r/f.XLS")])
    nodes = planned(deliver, 1, [ticket("20210301", after_file="f", after_seq=1)], [])
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    assert scans and not [node for node in scans if "value_text" in node.schemaString()]
    shuffles = filter_nodes_with_column(nodes, "Exchange", "reading")
    assert not [
        node for node in shuffles if "rangepartitioning" in node.simpleString(99)
    ]


def test_resumes_from_raw_readings_store_without_data_loss(spark, tmp_path, deliver):
    raw_table = KeyedTable(
        spark, str(tmp_path / "reading_rows"), READING_ROWS_SCHEMA, ["result_file"]
    )
    raw_table.append(
        0, make_source_df(spark, "reading_rows", [make_reading("r/f.XLS")])
    )
    measurements_df = deliver(1, [ticket("20210301", after_file="f", after_seq=1)], [])
    assert collect_sorted_rows(measurements_df, "run_no", "value") == [(1, 0.125)]
    assert deliver(2, [], [make_reading("r/f.XLS", 18, seq_label="1")]).isEmpty()
