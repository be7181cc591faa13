"""Quantiles of readings and correlations between metrics."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import merge_lookup
from stressledger.operators.readings import Readings
from stressledger.operators.series import running_sums
from stressledger.operators.summary import aggregate_device_metrics
from stressledger.schemas import POINTER_KEYS, STEP_KEYS
from stressledger.sources.scratch import materialize


def approx_reading_quantiles(readings: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate each step's 1st, 50th and 99th percentile, with relative rank error 1 / `accuracy`.

    The sketches have a bounded size and merge across tasks, so the archive is scanned once.
    """
    step_stats = readings.groupBy(*STEP_KEYS).agg(
        *aliased_exprs(
            n_values="count(value)",
            min_value="min(value)",
            at=f"percentile_approx(value, array(0.01, 0.5, 0.99), {accuracy})",
            max_value="max(value)",
        )
    )
    return step_stats.where("n_values > 0").selectExpr(
        *STEP_KEYS,
        "n_values",
        "min_value",
        "at[0] AS p01",
        "at[1] AS p50",
        "at[2] AS p99",
        "max_value",
    )


def _correlation_sql(x: str, y: str) -> str:
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({has_variance}, {correlation}, NULL)"


def _rank_values_by_metric_pair(values: DataFrame) -> DataFrame:
    """Compute the average rank of each distinct metric value, per co-occurring metric."""
    cooccurrences = values.selectExpr("metric", "value", "explode(partners) AS partner")
    value_counts = cooccurrences.groupBy("metric", "partner", "value").agg(
        *aliased_exprs(ties="count(*)")
    )
    cumulative_counts = running_sums(
        value_counts, ["metric", "partner"], ["value"], {"through": "ties"}, hot=True
    )
    ranks = "map_from_entries(collect_list((partner, through - (ties - 1) / 2)))"
    return cumulative_counts.groupBy("metric", "value").agg(*aliased_exprs(ranks=ranks))


def metric_correlations(mapped_readings: Readings) -> DataFrame:
    """Return the Pearson and Spearman correlations for each pair of co-occurring metrics.

    Each correlation uses the measured devices that have both metrics, so a value has one rank
    per paired metric. Those ranks are stored in one map per value. A device's pairs are bounded
    by its metric count and feed directly into partial aggregation without being materialized.
    """
    valid_readings = mapped_readings.with_rows(
        mapped_readings.rows.where("seq IS NOT NULL AND value IS NOT NULL")
    )
    values = (
        materialize(aggregate_device_metrics(valid_readings, "value").table())
        .selectExpr("*", "explode(metrics) AS (metric, value)")
        .selectExpr(
            *POINTER_KEYS,
            "metric",
            "value",
            "array_remove(map_keys(metrics), metric) partners",
        )
    )
    pairs = (
        merge_lookup(values, _rank_values_by_metric_pair(values), ["value", "metric"])
        .repartition(*POINTER_KEYS)
        .groupBy(*POINTER_KEYS)
        .agg(*aliased_exprs(entries="collect_list(struct(metric, value, ranks))"))
        .selectExpr("entries", "explode(entries) AS a")
        .selectExpr("a", "explode(entries) AS b")
        .where("a.metric < b.metric")
        .selectExpr(
            "a.metric AS metric_a",
            "b.metric AS metric_b",
            "a.value AS x",
            "b.value AS y",
            "a.ranks[b.metric] AS rank_x",
            "b.ranks[a.metric] AS rank_y",
        )
    )
    return pairs.groupBy("metric_a", "metric_b").agg(
        *aliased_exprs(
            n_pairs="count(*)",
            pearson=_correlation_sql("x", "y"),
            spearman=_correlation_sql("rank_x", "rank_y"),
        )
    )
