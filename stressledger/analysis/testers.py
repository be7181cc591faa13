"""Tester repeatability and bias, estimated from repeated measurements of the same devices.

A *specimen* is one step and metric of a device between two stress runs, so all its values
should agree. A *site* is one socket of one tester.
"""

from pyspark.sql import DataFrame

from stressledger.functions.metrics import abs_leakage, scale_resistance
from stressledger.functions.numbers import to_reading
from stressledger.functions.serials import composite_key
from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.mapping import join_item_map
from stressledger.operators.quantiles import exact_quantiles
from stressledger.operators.readings import drop_delay_steps
from stressledger.operators.series import running_sums
from stressledger.sources.scratch import materialize

SPECIMEN_KEYS = ["device_id", "recipe", "step_no", "metric", "stage"]
SITE_KEYS = ["tester", "socket_no"]

# With fewer sites than this, the median cannot identify which site is biased.
MIN_SITES = 3


def specimen_values(
    repeats: DataFrame, timed_runs: DataFrame, item_map: DataFrame
) -> DataFrame:
    """Return each repeat reading's specimen, site and `value`, with sign and unit normalized.

    `stage` is the number of the device's runs that were loaded before the reading was taken.
    """
    derived_cols = {
        "device_id": composite_key("lot", "serial"),
        "value": to_reading("value_text"),
    }
    valid_readings = (
        drop_delay_steps(repeats)
        .withColumns(derived_cols)
        .dropna(subset=[*SITE_KEYS, *derived_cols])
    )
    values = (
        join_item_map(valid_readings, item_map.distinct())
        .withColumn("value", abs_leakage("item", "value"))
        .withColumn("value", scale_resistance("metric", "value"))
        .selectExpr(
            "reading_id", *SPECIMEN_KEYS[:-1], *SITE_KEYS, "value", "measured_at AS at"
        )
        .distinct()
        .selectExpr("*", "0 AS n_runs")
    )
    load_events = timed_runs.selectExpr(
        "device_id", "load_time AS at", "1 AS n_runs", "run_no"
    )
    events = materialize(values.unionByName(load_events, allowMissingColumns=True))
    order_by = ["at", "n_runs", "run_no", "reading_id", "metric"]
    with_stage = running_sums(events, ["device_id"], order_by, {"stage": "n_runs"})
    return materialize(
        with_stage.where("n_runs = 0").select(*SPECIMEN_KEYS, *SITE_KEYS, "value")
    )


def tester_repeatability(values: DataFrame) -> DataFrame:
    """Pool the within-socket standard deviations of specimens, per tester and metric."""
    series_aggs = aliased_exprs(
        n="count(*)", sd="if(min(value) = max(value), 0, stddev_samp(value))"
    )
    series_stats = materialize(
        values.groupBy(*SPECIMEN_KEYS, *SITE_KEYS).agg(*series_aggs).where("n > 1")
    )
    keys = ["tester", "metric"]
    pooled = series_stats.groupBy(*keys).agg(
        *aliased_exprs(
            n_devices="count(DISTINCT device_id)",
            n_series="count(*)",
            n_values="sum(n)",
            pooled_sd="sqrt(sum(sd * sd * (n - 1)) / sum(n - 1))",
        )
    )
    medians = exact_quantiles(series_stats, keys, "sd", {"median_sd": 0.5})
    return lookup(pooled, medians.select(*keys, "median_sd"), keys)


def socket_offsets(values: DataFrame) -> DataFrame:
    """Return quartiles of the ratio of site median to cross-site median, per site and metric."""
    site_medians = materialize(
        exact_quantiles(values, [*SPECIMEN_KEYS, *SITE_KEYS], "value", {"level": 0.5})
    )
    consensus = exact_quantiles(
        site_medians, SPECIMEN_KEYS, "level", {"consensus": 0.5}
    )
    consensus = consensus.where(f"n >= {MIN_SITES} AND consensus <> 0").select(
        *SPECIMEN_KEYS, "consensus"
    )
    keys = [*SITE_KEYS, "metric"]
    ratios = lookup(site_medians, consensus, SPECIMEN_KEYS).selectExpr(
        *keys, "level / consensus AS ratio"
    )
    quartiles = {"q1_ratio": 0.25, "median_ratio": 0.5, "q3_ratio": 0.75}
    ratio_stats = exact_quantiles(materialize(ratios), keys, "ratio", quartiles)
    return ratio_stats.selectExpr(*keys, "n AS n_specimens", *quartiles)
