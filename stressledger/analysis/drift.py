"""Drift of device metrics under stress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stressledger.conventions import DETECTION_FLOORS
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.functions.stress import stress_hours
from stressledger.operators.joins import merge_lookup, with_group_aggregates
from stressledger.operators.quantiles import exact_quantiles
from stressledger.operators.series import carry_forward, top_k_per_group
from stressledger.sources.scratch import materialize

SERIES_KEYS = ["device_id", "metric"]

# The stress hours at which reliability results are conventionally reported.
CHECKPOINT_HOURS = (24, 168, 500, 1000)


def drift_from_baseline(
    measurements: DataFrame, skewed: bool | None = None
) -> DataFrame:
    """Compute each post-stress reading's ratio to the device's baseline and previous reading."""
    fill_exprs = {
        "baseline": "if(run_no = 0, reading, NULL)",
        "previous": "struct(run_no, reading)",
    }
    valid_readings = measurements.where("reading IS NOT NULL")
    series = carry_forward(valid_readings, SERIES_KEYS, ["run_no"], fill_exprs, skewed)
    return series.where("run_no > 0").select(
        "device_id",
        "run_no",
        "metric",
        "model",
        "cum_pulse_h",
        "cum_dc_min",
        "reading",
        "baseline",
        *aliased_exprs(
            ratio="try_divide(reading, baseline)",
            previous_run_no="previous.run_no",
            step_ratio="try_divide(reading, previous.reading)",
        ),
    )


def checkpoint_values(
    measurements: DataFrame, checkpoints: Sequence[int] = CHECKPOINT_HOURS
) -> DataFrame:
    """Linearly interpolate each device's metrics at fixed stress hours, without extrapolating.

    One aggregation finds the nearest point on either side of every checkpoint, so no series is
    sorted or collected. Among readings with equal hours, the one from the latest run is used.
    """
    bracket_exprs = ", ".join(
        f"""struct({checkpoint} AS checkpoint_h,
                   max(struct(hours, run_no, reading)) FILTER (WHERE hours <= {checkpoint}) AS below,
                   min(struct(hours, -run_no, reading)) FILTER (WHERE hours >= {checkpoint}) AS above)"""
        for checkpoint in checkpoints
    )
    fraction = "(checkpoint_h - below.hours) / (above.hours - below.hours)"
    interpolated_reading = (
        f"below.reading + (above.reading - below.reading) * {fraction}"
    )
    return (
        measurements.where("reading IS NOT NULL")
        .withColumn("hours", stress_hours("cum_pulse_h"))
        .groupBy(*SERIES_KEYS)
        .agg(*aliased_exprs(brackets=f"array({bracket_exprs})"))
        .selectExpr(*SERIES_KEYS, "inline(brackets)")
        .where("below IS NOT NULL AND above IS NOT NULL")
        .select(
            *SERIES_KEYS,
            "checkpoint_h",
            *aliased_exprs(
                reading=f"if(below.hours = checkpoint_h, below.reading, {interpolated_reading})",
                interpolated="below.hours < checkpoint_h",
            ),
        )
    )


def split_comparison(drift: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the median drift of each experimental level with the lowest level of its wafer."""
    run_keys = ["device_id", "run_no"]
    experiment_keys = ["wafer_id", "run_no", "metric"]
    levels = runs.select(*run_keys, "wafer_id", "level_no").dropna()
    ratios = materialize(
        merge_lookup(drift, levels, run_keys).select(
            *experiment_keys, "level_no", "ratio"
        )
    )
    level_stats = exact_quantiles(
        ratios, [*experiment_keys, "level_no"], "ratio", {"median_ratio": 0.5}
    )
    control_aggs = {
        "control_level": "min(level_no)",
        "control": "min_by(median_ratio, level_no)",
    }
    with_control = with_group_aggregates(
        level_stats, experiment_keys, many_groups=True, **control_aggs
    )
    return with_control.selectExpr(
        "wafer_id",
        "level_no",
        "run_no",
        "metric",
        "n AS n_devices",
        "mean AS mean_ratio",
        "median_ratio",
        "control_level",
        "try_divide(median_ratio, control) AS vs_control",
    )


def top_drifting_devices(drift: DataFrame, k: int = 10) -> DataFrame:
    """Rank the `k` devices per model and metric whose latest ratio deviates most from 1."""
    latest = top_k_per_group(
        drift.where("ratio IS NOT NULL"), SERIES_KEYS, ["run_no DESC"], 1
    ).drop("rank")
    order_by = ["round(abs(ratio - 1), 9) DESC", "device_id"]
    return top_k_per_group(latest, ["model", "metric"], order_by, k).selectExpr(
        "model",
        "metric",
        "rank AS drift_rank",
        "device_id",
        "run_no",
        "cum_pulse_h",
        "ratio",
    )


def detection_floor_share(measurements: DataFrame) -> DataFrame:
    """Compute the share of leakage values below the detection floor per model, metric and run."""
    is_leakage = " OR ".join(
        f"contains(metric, {sql_literal(token)})" for token in DETECTION_FLOORS
    )
    leakage = measurements.where(is_leakage).where("value IS NOT NULL")
    return leakage.groupBy("model", "metric", "run_no").agg(
        *aliased_exprs(
            n_devices="count(*)",
            n_below="count_if(value < reading)",
            share_below="count_if(value < reading) / count(*)",
            geo_mean="exp(avg(ln(reading)))",
            max_reading="max(reading)",
        )
    )
