"""Jobs that populate a live table by replaying the archive through its stream.

`out_dir` is the live table's storage location, from which the same stream can later resume.
"""

from pyspark.sql import DataFrame, SparkSession

from stressledger.plans.archive import Archive
from stressledger.schemas import CONDITION_COLUMNS
from stressledger.sources.scratch import new_scratch_path
from stressledger.streaming.feeds import replay
from stressledger.streaming.ledger import LiveDailyStress, LiveLedger
from stressledger.streaming.monitors import (
    LiveLimitAlerts,
    LiveMissingResults,
    LiveTesterHealth,
)
from stressledger.streaming.readings import LiveMeasurements, LiveReadings


def stream_run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the run ledger, handling late, duplicate and out-of-order tickets."""
    job = LiveLedger(spark, out_dir or new_scratch_path(spark))
    return replay(job, [Archive(spark, data_dir).tickets]).select(
        "device_id",
        "run_no",
        "src_file",
        "src_row",
        "run_date",
        "loaded_at",
        "timer_h",
        "dc_min",
        "cum_pulse_h",
        "cum_dc_min",
        "after_file",
        "after_seq",
    )


def stream_daily_stress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily stress totals per rack without double-counting duplicate tickets."""
    job = LiveDailyStress(spark, out_dir or new_scratch_path(spark))
    return replay(job, [Archive(spark, data_dir).tickets])


def stream_result_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest result workbooks as they arrive, deduplicating by file name."""
    job = LiveReadings(spark, out_dir or new_scratch_path(spark))
    return replay(job, [Archive(spark, data_dir).table("workbooks")]).drop(
        *CONDITION_COLUMNS
    )


def stream_device_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the ticket and reading streams, regardless of arrival order."""
    archive = Archive(spark, data_dir)
    job = LiveMeasurements(spark, out_dir or new_scratch_path(spark), archive.item_map)
    return replay(job, [archive.tickets, archive.reading_rows]).select(
        "device_id",
        "run_no",
        "metric",
        "cum_pulse_h",
        "result_file",
        "seq",
        "value",
        "reading",
    )


def stream_missing_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track result files referenced by tickets that are missing or arrived over a day late."""
    archive = Archive(spark, data_dir)
    job = LiveMissingResults(spark, out_dir or new_scratch_path(spark))
    return replay(job, [archive.tickets, archive.reading_rows])


def stream_tester_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each recipe's rate of lost readings over a one-week sliding window."""
    job = LiveTesterHealth(spark, out_dir or new_scratch_path(spark))
    return replay(job, [Archive(spark, data_dir).reading_rows])


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per measured device as soon as one of its readings violates a limit."""
    job = LiveLimitAlerts(spark, out_dir or new_scratch_path(spark))
    return replay(job, [Archive(spark, data_dir).reading_rows])
