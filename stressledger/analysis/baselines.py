"""Screening of baseline (pre-stress) measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from stressledger.functions.metrics import limit_value, scale_resistance
from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.quantiles import exact_quantiles
from stressledger.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_DIVISOR = 1.35


def _get_baseline_values(measurements: DataFrame) -> DataFrame:
    return measurements.where("run_no = 0 AND value IS NOT NULL")


def _compute_robust_stats(
    baselines: DataFrame, group_keys: list[str], min_devices: int
) -> DataFrame:
    """Return `n`, `median` and `robust_sd` for groups with enough devices and a nonzero IQR.

    Quartiles are used because a few broken devices would inflate a standard deviation.
    """
    return (
        exact_quantiles(
            baselines, group_keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
        .where(f"n >= {min_devices} AND q1 <> q3")
        .selectExpr(
            *group_keys,
            "n",
            "median",
            f"(q3 - q1) / {_IQR_TO_STDDEV_DIVISOR}D AS robust_sd",
        )
    )


def baseline_outliers(
    measurements: DataFrame, max_score: float = 6, min_devices: int = 20
) -> DataFrame:
    """Return baseline values whose absolute robust z-score within their lot exceeds `max_score`."""
    group_keys = ["lot", "metric"]
    baselines = materialize(
        _get_baseline_values(measurements).select("device_id", "metric", "lot", "value")
    )
    lot_stats = _compute_robust_stats(baselines, group_keys, min_devices).selectExpr(
        *group_keys, "median AS lot_median", "robust_sd"
    )
    score = "try_divide(value - lot_median, robust_sd) AS score"
    return (
        lookup(baselines, lot_stats, group_keys)
        .selectExpr("*", score)
        .where(f"abs(score) > {max_score}")
    )


def limit_margins(measurements: DataFrame, min_devices: int = 20) -> DataFrame:
    """Compute the process capability index of each model's baseline values against its test limits.

    `cpk` is the distance from the median to the nearer limit, divided by three robust standard
    deviations. Near 1, the limit rejects good devices; far above 1, a device can degrade
    substantially and still pass. `measurements` must include the test condition columns.
    """
    limits = {
        "low_limit": limit_value("min_limit"),
        "high_limit": limit_value("max_limit"),
    }
    group_keys = ["model", "metric", "min_limit", "max_limit"]
    baselines = materialize(
        _get_baseline_values(measurements).select(*group_keys, "value")
    )
    cpk = "try_divide(least(high_limit - median, median - low_limit), 3 * robust_sd) AS cpk"
    return (
        _compute_robust_stats(baselines, group_keys, min_devices)
        .withColumns(limits)
        .withColumns({name: scale_resistance("metric", name) for name in limits})
        .selectExpr(*group_keys, "n AS n_devices", "median", "robust_sd", cpk)
    )


def baseline_control_chart(
    measurements: DataFrame, history_weeks: int = 8
) -> DataFrame:
    """Check each weekly baseline median against three-sigma limits from the preceding weeks."""
    week_keys = ["model", "metric", "week_start"]
    baselines = _get_baseline_values(measurements).withColumn(
        "week_start", trunc("run_date", "week")
    )
    values = materialize(baselines.select(*week_keys, "value"))
    weekly_medians = exact_quantiles(values, week_keys, "value", {"week_median": 0.5})

    # Window partitions stay small: one row per calendar week, regardless of device count.
    window = f"""OVER (PARTITION BY model, metric ORDER BY week_start
                        ROWS BETWEEN {history_weeks} PRECEDING AND 1 PRECEDING)"""
    is_full_window = f"count(*) {window} = {history_weeks}"
    is_constant = f"min(week_median) {window} = max(week_median) {window}"
    chart_cols = aliased_exprs(
        n_devices="n",
        week_median="week_median",
        centre=f"if({is_full_window}, avg(week_median) {window}, NULL)",
        spread=f"if({is_full_window}, if({is_constant}, 0, stddev_samp(week_median) {window}), NULL)",
    )
    out_of_control = expr("spread > 0 AND abs(week_median - centre) > 3 * spread")
    return weekly_medians.select(*week_keys, *chart_cols).withColumn(
        "out_of_control", out_of_control
    )
