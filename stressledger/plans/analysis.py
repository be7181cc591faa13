"""Analysis jobs for drift, baseline readings, device lifetimes and lab utilization."""

from pyspark.sql import DataFrame, SparkSession

from stressledger.analysis import (
    baselines,
    distributions,
    drift,
    lab_usage,
    lifetimes,
    lineage,
    testers,
)
from stressledger.operators.runs import filter_accepted_tickets, dedup_runs
from stressledger.operators.timeline import device_measurements
from stressledger.plans.archive import Archive


def drift_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's metric drift from its baseline and from the previous run."""
    return Archive(spark, data_dir).drift


def checkpoint_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's metrics to common checkpoints: 24, 168, 500 and 1000 stress hours."""
    return drift.checkpoint_values(Archive(spark, data_dir).measurements)


def split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drift across each wafer's experimental levels after each run."""
    archive = Archive(spark, data_dir)
    return drift.split_comparison(archive.drift, archive.runs)


def top_drifting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the largest drift from baseline per model and metric."""
    return drift.top_drifting_devices(Archive(spark, data_dir).drift)


def detection_floor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize leakage readings relative to the tester's detection floor, by model and run."""
    return drift.detection_floor_share(Archive(spark, data_dir).measurements)


def baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect baseline readings that are outliers within their lot."""
    return baselines.baseline_outliers(Archive(spark, data_dir).measurements)


def baseline_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly control chart of baseline readings to detect process or tester shifts."""
    return baselines.baseline_control_chart(Archive(spark, data_dir).measurements)


def limit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins to the test limits, to identify limits that are too tight or too loose."""
    archive = Archive(spark, data_dir)
    measurements = device_measurements(
        archive.timeline, archive.mapped, conditions=True
    )
    return baselines.limit_margins(measurements)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between metrics."""
    archive = Archive(spark, data_dir).storing("inspected_files")
    return distributions.metric_correlations(archive.mapped)


def tester_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tester's repeatability from repeat measurements with no stress in between."""
    return testers.tester_repeatability(Archive(spark, data_dir).specimen_values)


def socket_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tester sockets with a measurement bias, which would appear as drift in the summary."""
    return testers.socket_offsets(Archive(spark, data_dir).specimen_values)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each recipe step, as a basis for setting its limits."""
    return distributions.approx_reading_quantiles(
        Archive(spark, data_dir).readings.table()
    )


def limit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail verdict for each measured device, using the limits in its result file."""
    verdicts = lifetimes.limit_verdicts(Archive(spark, data_dir).readings)
    return verdicts.table().where("seq IS NOT NULL").drop("src_file")


def device_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stress hours to failure, or to the last check, for each initially passing device."""
    return Archive(spark, data_dir).lifetimes


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's survival curve over stress hours, accounting for right censoring."""
    return lifetimes.survival_curves(Archive(spark, data_dir).lifetimes)


def wafer_yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices, stress hours and failures by wafer, with subtotals by lot and model."""
    return lifetimes.wafer_yield_rollup(Archive(spark, data_dir).checks)


def lot_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's failure rate under stress, with the upper bound used for qualification."""
    return lifetimes.lot_failure_rates(Archive(spark, data_dir).lifetimes)


def teardown_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of each lot's failed and surviving devices for teardown."""
    return lifetimes.sample_teardown_devices(Archive(spark, data_dir).lifetimes)


def rack_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rack's contiguous busy intervals and their concurrent device counts."""
    return lab_usage.rack_occupancy(
        dedup_runs(filter_accepted_tickets(Archive(spark, data_dir).tickets))
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of stressed devices per model."""
    return lab_usage.approx_distinct_devices(Archive(spark, data_dir).tickets)


def linked_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets into experiments: the connected components of tickets that share a device."""
    return lineage.linked_ticket_groups(Archive(spark, data_dir).tickets)


def relabelled_device_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace relabelled devices to their original serial and sum stress hours across labels."""
    return lineage.relabelled_device_chains(Archive(spark, data_dir).timeline)
