"""Model features built from data available before a device is stressed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stressledger.conventions import STANDARD_METRICS
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.models.degradation import INVERSE_TEMPERATURE, LOG_CURRENT

# Approximate noise floor in amperes. Added before taking logs so smaller readings have little effect.
_LEAKAGE_NOISE_FLOOR = 1e-8

# Clip z-scores to this magnitude to limit the influence of a faulty reading on a prediction.
_Z_SCORE_CLIP = 4

# Features with a smaller standard deviation are treated as constant up to rounding error.
_MIN_STDDEV = 1e-9

_STRESS_FEATURE_SQL = {
    "log_duty": "ln(pulse_us * freq_khz)",
    "log_frequency": "ln(freq_khz)",
    "inverse_temp": INVERSE_TEMPERATURE,
    "log_current": LOG_CURRENT,
}
_LOG_LEAKAGE_SQL = f"ln(abs(value) + {_LEAKAGE_NOISE_FLOOR}D)"
_BASELINE_FEATURE_SQL = {
    "idss_600v": _LOG_LEAKAGE_SQL,
    "idss_900v": _LOG_LEAKAGE_SQL,
    "igss_pos": _LOG_LEAKAGE_SQL,
    "igss_neg": _LOG_LEAKAGE_SQL,
    "ron_pos": "ln(value)",
    "vth": "ln(value)",
}

BASELINE_FEATURES = [*_STRESS_FEATURE_SQL, *_BASELINE_FEATURE_SQL]


def build_baseline_features(runs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return `first_date` and `BASELINE_FEATURES` (planned stress, baseline readings) per device."""
    planned_stress = runs.where("run_no = 1").select(
        "device_id", *aliased_exprs(first_date="run_date", **_STRESS_FEATURE_SQL)
    )
    reading_exprs = {
        name: f"max({transform_sql}) FILTER (WHERE metric = {sql_literal(STANDARD_METRICS[name])})"
        for name, transform_sql in _BASELINE_FEATURE_SQL.items()
    }
    baseline = (
        measurements.where("run_no = 0")
        .groupBy("device_id")
        .agg(*aliased_exprs(**reading_exprs))
    )
    return planned_stress.join(baseline, "device_id", "left")


def with_scaled_inputs(
    devices: DataFrame, feature_cols: Sequence[str], training_filter: str = "true"
) -> DataFrame:
    """Add `x`, an array of standardized and clipped features with nulls imputed to the mean.

    Means and standard deviations are computed from the rows matching `training_filter`.
    """
    moments_sql = ", ".join(
        f"(avg({name}), stddev_pop({name}))" for name in feature_cols
    )
    moments = (
        devices.where(training_filter).selectExpr(f"array({moments_sql})").first()[0]
    )
    scaled_exprs = [
        (
            f"least({_Z_SCORE_CLIP}, greatest(-{_Z_SCORE_CLIP}, coalesce(({name} - {mean}D) / {stddev}D, 0)))"
            if stddev and stddev > _MIN_STDDEV
            else "0D"
        )
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    return devices.withColumn("x", expr(f"array({', '.join(scaled_exprs)})"))
