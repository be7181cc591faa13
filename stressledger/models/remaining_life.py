"""Forecast the remaining stress life of surviving devices, with uncertainty.

The model has three stages:

1. *Degradation.* A device's degradation rate is its rise in on-resistance relative to the rise
   expected under its stress. Short degradation paths give noisy estimates, so each device's rate
   is shrunk toward its wafer's rate, and each wafer's toward its lot's.
2. *Lifetime.* A single Weibull regression over all devices predicts lifetime from stress
   conditions, baseline readings and degradation rate.
3. *Frailty.* Lots, and wafers within them, with more or fewer failures than the regression
   predicts get a gamma-distributed hazard factor. The remaining uncertainty in that factor widens
   the prediction interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stressledger.analysis.lifetimes import device_outcomes
from stressledger.functions.sql import aliased_exprs
from stressledger.models.degradation import Acceleration
from stressledger.models.features import BASELINE_FEATURES, with_scaled_inputs
from stressledger.models.life_regression import LifeRegression
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize

_LOT_KEYS = ["lot"]
_WAFER_KEYS = ["lot", "wafer_id"]
_FEATURE_COLUMNS = [*BASELINE_FEATURES, "log_pace"]

# At this expected rise, a device's own rate and its wafer's average get equal weight.
_SIGNIFICANT_RISE = 0.015
_MAX_DEGRADATION_RATE = 4

_MIN_FRAILTY_VARIANCE = 1e-6

_QUANTILES = {"remaining_p10_h": 0.1, "remaining_p50_h": 0.5, "remaining_p90_h": 0.9}


def _build_lifetimes(checks: DataFrame) -> DataFrame:
    """Return each device's lifetime and `good_until`, the hours it is known to have survived."""
    outcomes = (
        device_outcomes(checks)
        .where("ending IS NOT NULL")
        .selectExpr(
            "device_id",
            "model",
            *_WAFER_KEYS,
            "ending.failed",
            "ending.hours",
            "ending.run_no end_run_no",
        )
    )
    failures = outcomes.where("failed").select("device_id", "end_run_no")
    passed_checks = checks.where("verdict = 'pass'")
    pre_failure_checks = lookup(
        passed_checks, failures, ["device_id"], where="run_no < end_run_no"
    )
    last_pass = pre_failure_checks.groupBy("device_id").agg(
        *aliased_exprs(last_good="max(hours)")
    )
    # Keep the censoring interval non-empty when a failure follows a zero-length run.
    good_until = expr("if(failed, least(last_good, 0.99 * hours), hours)")
    return outcomes.join(last_pass, "device_id", "left").withColumn(
        "good_until", good_until
    )


def _estimate_degradation_rates(
    stress_points: DataFrame, lifetimes: DataFrame
) -> DataFrame:
    """Return each device's pre-failure log degradation rate and its weight `trust`, from 0 to 1."""
    last_good_runs = lifetimes.selectExpr(
        "device_id", "end_run_no - int(failed) AS last_good_run"
    )
    pre_failure_points = lookup(
        stress_points,
        last_good_runs,
        ["device_id"],
        "left_semi",
        where="run_no <= last_good_run",
    )
    expected_rise = Acceleration.fit(pre_failure_points).expected_rise_sql()
    rises = pre_failure_points.selectExpr(
        "device_id", "ratio - 1 AS rise", f"{expected_rise} AS expected"
    ).dropna()
    information = "sum(expected * expected)"
    rate = f"try_divide(sum(expected * rise), {information})"
    return rises.groupBy("device_id").agg(
        *aliased_exprs(
            own_pace=f"ln(least({_MAX_DEGRADATION_RATE}, greatest(1 / {_MAX_DEGRADATION_RATE}, {rate})))",
            trust=f"{information} / ({information} + {_SIGNIFICANT_RISE**2}D)",
        )
    )


def _pool_degradation_rates(devices: DataFrame) -> DataFrame:
    """Add the partially pooled `log_pace`. Each parent level is a prior weighted as one device."""
    lot_rates = devices.groupBy(*_LOT_KEYS).agg(
        *aliased_exprs(lot_pace="sum(trust * own_pace) / (sum(trust) + 1)")
    )
    weighted_sums = aliased_exprs(pace_sum="sum(trust * own_pace)", weight="sum(trust)")
    wafer_rates = lookup(
        devices.groupBy(*_WAFER_KEYS).agg(*weighted_sums), lot_rates, _LOT_KEYS
    ).selectExpr(*_WAFER_KEYS, "(pace_sum + lot_pace) / (weight + 1) AS wafer_pace")
    pooled_rate = expr("trust * own_pace + (1 - trust) * wafer_pace")
    return lookup(devices, wafer_rates, _WAFER_KEYS).withColumn("log_pace", pooled_rate)


def _with_frailty(devices: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Update `hazard_factor` and its relative variance `doubt` from each group's failure count."""
    failure_counts = aliased_exprs(
        seen="count_if(failed)", due="sum(hazard * hazard_factor)"
    )
    group_counts = materialize(devices.groupBy(*group_keys).agg(*failure_counts))
    # Estimate the between-group variance from the overdispersion relative to Poisson counts.
    overdispersion = "try_divide(sum(pow(seen - due, 2) - seen), sum(due * due))"
    variance = f"{max(group_counts.selectExpr(overdispersion).first()[0] or 0, _MIN_FRAILTY_VARIANCE)}D"
    group_frailty = f"(1 + {variance} * seen) / (1 + {variance} * due)"
    updates = {
        "hazard_factor": expr(f"hazard_factor * {group_frailty}"),
        "doubt": expr(f"(1 + doubt) * (1 + {variance} / (1 + {variance} * seen)) - 1"),
    }
    return (
        lookup(devices, group_counts, group_keys)
        .withColumns(updates)
        .drop("seen", "due")
    )


def _fit_survival_model(
    checks: DataFrame, features: DataFrame, stress_points: DataFrame
) -> tuple[DataFrame, LifeRegression]:
    """Fit all three stages and return the survivors, with their parameters, and the regression."""
    lifetimes = materialize(_build_lifetimes(checks))
    with_rates = lifetimes.join(features, "device_id").join(
        _estimate_degradation_rates(stress_points, lifetimes), "device_id", "left"
    )
    pooled = _pool_degradation_rates(
        materialize(with_rates.fillna(0, ["own_pace", "trust"]))
    )
    devices = with_scaled_inputs(materialize(pooled), _FEATURE_COLUMNS)
    regression = LifeRegression.fit(devices, len(_FEATURE_COLUMNS))
    cumulative_hazard = f"({regression.hazard_sql('good_until')} + {regression.hazard_sql('hours')}) / 2"
    devices = devices.select(
        "*", *aliased_exprs(hazard=cumulative_hazard, hazard_factor="1D", doubt="0D")
    )
    return (
        _with_frailty(_with_frailty(devices, _LOT_KEYS), _WAFER_KEYS).where(
            "NOT failed"
        ),
        regression,
    )


def _failure_probability_sql(regression: LifeRegression, hours: str) -> str:
    added_hazard = f"hazard_factor * ({regression.hazard_sql(hours)} - hazard)"
    return f"-expm1(-log1p(doubt * {added_hazard}) / doubt)"


def _remaining_hours_sql(regression: LifeRegression, probability: float) -> str:
    added_hazard = f"expm1(-doubt * log1p(-{probability}D)) / (doubt * hazard_factor)"
    return f"hours * expm1(log1p(try_divide({added_hazard}, hazard)) / {regression.shape}D)"


def remaining_life_forecast(
    checks: DataFrame,
    features: DataFrame,
    stress_points: DataFrame,
    horizon_h: float = 500,
) -> DataFrame:
    """Forecast each surviving device's remaining life under the stress conditions of its first run.

    Takes the outputs of `timeline_verdicts`, `build_baseline_features` and `build_stress_points`,
    preferably materialized. Returns the elapsed `hours`, the `drift_pace` and `hazard_factor`
    (1 is typical), the 10th, 50th and 90th percentiles of remaining hours, and the `risk` of
    failure within the next `horizon_h` hours.
    """
    survivors, regression = _fit_survival_model(checks, features, stress_points)
    return survivors.select(
        "device_id",
        "model",
        *_WAFER_KEYS,
        "hours",
        *aliased_exprs(
            drift_pace="exp(log_pace)",
            hazard_factor="hazard_factor",
            **{
                name: _remaining_hours_sql(regression, probability)
                for name, probability in _QUANTILES.items()
            },
            risk=_failure_probability_sql(regression, f"hours + {horizon_h}"),
        ),
    )


def backtest_forecast(
    checks: DataFrame,
    features: DataFrame,
    stress_points: DataFrame,
    cutoff_hours: float = 200,
) -> DataFrame:
    """Fit on the checks up to `cutoff_hours` and compare the forecast with each next check.

    For each device that survived to the cutoff and was checked again, returns the `hours` of that
    check, the predicted `risk` of failing it and whether it `failed`.
    """
    holdout_checks = checks.where(
        f"hours > {cutoff_hours} AND verdict IN ('pass', 'fail')"
    )
    next_checks = holdout_checks.groupBy("device_id").agg(
        *aliased_exprs(next="min(struct(run_no, hours, verdict))")
    )
    survivors, regression = _fit_survival_model(
        checks.where(f"hours <= {cutoff_hours}"), features, stress_points
    )
    risk = _failure_probability_sql(regression, "next.hours")
    outcome_cols = aliased_exprs(
        hours="next.hours", risk=risk, failed="next.verdict = 'fail'"
    )
    return survivors.join(next_checks, "device_id").select("device_id", *outcome_cols)
