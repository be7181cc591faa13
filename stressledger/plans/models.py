"""Jobs that fit statistical models."""

from pyspark.sql import DataFrame, SparkSession

from stressledger.models import (
    anomalies,
    degradation,
    early_failure,
    effects,
    failure_modes,
    remaining_life,
    weibull,
)
from stressledger.models.features import build_baseline_features
from stressledger.plans.archive import Archive
from stressledger.session import run_concurrently
from stressledger.sources.scratch import materialize, new_scratch_path
from stressledger.sources.tables import write_table


def _materialize_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Materialize the shared inputs for models that use both lifetimes and measurements."""
    return Archive(spark, data_dir).storing("runs", "result_files")


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution per device model and report its B10 life (hours to 10% failed)."""
    return weibull.weibull_life_fit(Archive(spark, data_dir).lifetimes)


def lot_recipe_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the variation in baseline threshold voltage into lot and recipe effects."""
    return effects.lot_recipe_effects(Archive(spark, data_dir).measurements)


def degradation_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of on-resistance drift against on-time per device; extrapolate to 20%."""
    return degradation.degradation_power_law(Archive(spark, data_dir).drift)


def stress_acceleration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model on-resistance drift from on-time, temperature and current across all devices."""
    archive = Archive(spark, data_dir)
    return degradation.stress_acceleration_model(archive.drift, archive.runs)


def baseline_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each device's baseline, relative to its model."""
    return anomalies.baseline_anomaly_scores(Archive(spark, data_dir).measurements)


def early_failure_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict device failures within 500 hours, and write holdout metrics to `held_out_quality`."""
    archive = _materialize_archive(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark)
    features = build_baseline_features(archive.runs, archive.measurements)
    predictions = early_failure.early_failure_classifier(archive.lifetimes, features)
    write_table(
        early_failure.held_out_quality(predictions), f"{output_dir}/held_out_quality"
    )
    return predictions.select("device_id", "fold", "early_failure", "risk")


def failure_mode_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster failed devices into three modes, and write centroids and sizes to `mode_centres`."""
    archive = _materialize_archive(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark)
    signatures = failure_modes.build_failure_signatures(
        archive.lifetimes, archive.drift
    )
    clustered_df = failure_modes.failure_mode_clusters(signatures)
    write_table(
        failure_modes.summarize_clusters(clustered_df), f"{output_dir}/mode_centres"
    )
    return clustered_df


def _load_forecast_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    archive = _materialize_archive(spark, data_dir)
    checks = archive.checks
    measurements = archive.measurements
    drift = archive.drift
    return run_concurrently(
        spark,
        lambda: materialize(checks),
        lambda: materialize(build_baseline_features(archive.runs, measurements)),
        lambda: materialize(degradation.build_stress_points(drift, archive.runs)),
    )


def remaining_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each surviving device's remaining stress hours, with a 10% to 90% interval."""
    return remaining_life.remaining_life_forecast(
        *_load_forecast_inputs(spark, data_dir)
    )


def remaining_life_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the remaining-life forecast as of 200 stress hours against observed outcomes."""
    return remaining_life.backtest_forecast(*_load_forecast_inputs(spark, data_dir))
