"""Build the run ledger from ticket rows: one numbered row per device and stress run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from stressledger.functions.numbers import finite_or_null
from stressledger.functions.paths import ensure_result_suffix, folder_date
from stressledger.functions.serials import (
    align_serial_parts,
    composite_key,
    is_invalid_serial,
    serial_digits,
    strip_last_segment,
)
from stressledger.functions.stress import (
    dc_minutes,
    duty_ratio,
    load_time,
    run_seconds,
    to_clock_seconds,
)
from stressledger.operators.columns import move_columns
from stressledger.operators.series import has_skewed_key, running_sums, top_k_per_group
from stressledger.schemas import SOURCE_ORDER

# Ticket rows with equal values in these columns are duplicates of the same run.
RUN_DEDUP_KEYS = ["device_id", "run_date", "loaded_at"]

LEDGER_COLUMNS = [
    "device_id",
    "run_no",
    "src_file",
    "src_row",
    "run_date",
    "model",
    "lot",
    "serial",
    "group_id",
    "wafer_id",
    "wafer_no",
    "level_no",
    "chip_no",
    "init_recipe",
    "init_file",
    "init_seq",
    "loaded_at",
    "pulse_us",
    "freq_khz",
    "timer_h",
    "duty",
    "dc_min",
    "cum_pulse_h",
    "cum_dc_min",
    "after_recipe",
    "after_file",
    "after_seq",
]


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Add `device_id` and `run_date`, add missing file suffixes and null out non-finite numbers."""
    finite_cols = {
        name: finite_or_null(f"`{name}`")
        for name, dtype in tickets.dtypes
        if dtype == "double"
    }
    return tickets.withColumns(
        {
            **finite_cols,
            "init_file": ensure_result_suffix("init_file"),
            "after_file": ensure_result_suffix("after_file"),
            "device_id": composite_key("lot", "serial"),
            "run_date": folder_date("src_file"),
        }
    )


def filter_required_keys(tickets: DataFrame) -> DataFrame:
    """Keep the rows with a non-null `lot` and `serial`."""
    return tickets.where("lot IS NOT NULL AND serial IS NOT NULL")


def filter_accepted_tickets(tickets: DataFrame) -> DataFrame:
    """Return the cleaned rows that have device keys and a dated folder. Does not deduplicate."""
    return clean_tickets(filter_required_keys(tickets)).where("run_date IS NOT NULL")


def undated_tickets(tickets: DataFrame) -> DataFrame:
    """List the ticket paths that are excluded from the ledger because their folder has no date."""
    return tickets.select("src_file").where(isnull(folder_date("src_file"))).distinct()


def dedup_runs(accepted_tickets: DataFrame) -> DataFrame:
    """Deduplicate copied tickets and repeated rows, keeping each run's first row in source order."""
    return top_k_per_group(accepted_tickets, RUN_DEDUP_KEYS, SOURCE_ORDER, 1).drop(
        "rank"
    )


def with_stress_time(runs: DataFrame) -> DataFrame:
    """Add each run's `duty` and its on-time `dc_min`."""
    with_duty = runs.withColumn("duty", duty_ratio("pulse_us", "freq_khz"))
    return with_duty.withColumn("dc_min", dc_minutes("timer_h", "duty"))


def attach_serial_parts(df: DataFrame) -> DataFrame:
    """Add the group, wafer, experimental level and chip parsed from the lot and serial."""
    return (
        df.withColumn("_digits", serial_digits("serial"))
        .withColumn("_parts", align_serial_parts("_digits"))
        .withColumns(
            {
                "group_id": strip_last_segment("device_id"),
                "wafer_id": composite_key("lot", "_parts.wafer"),
                "wafer_no": expr("try_cast(_parts.wafer AS INT)"),
                "level_no": expr("try_cast(_parts.level AS INT)"),
                "chip_no": expr("try_cast(_parts.chip AS INT)"),
            }
        )
        .drop("_digits", "_parts")
    )


def number_runs(
    runs: DataFrame,
    order_by: Sequence[str],
    output_col: str = "run_no",
    hot: bool | None = None,
) -> DataFrame:
    """Number each device's runs from 1 and compute its cumulative stress time in that order.

    A run of unknown duration gets a null total; the running totals resume at the next run.
    """
    sum_exprs = {"_count": "1", "_hours": "timer_h", "_minutes": "dc_min"}
    return (
        running_sums(runs, ["device_id"], order_by, sum_exprs, hot)
        .withColumns(
            {
                output_col: expr("int(_count)"),
                "cum_pulse_h": expr("if(timer_h IS NULL, NULL, _hours)"),
                "cum_dc_min": expr("if(dc_min IS NULL, NULL, _minutes)"),
            }
        )
        .drop(*sum_exprs)
    )


def has_skewed_device(tickets: DataFrame) -> bool:
    """Return whether any device has so many ticket rows that they must be split across tasks."""
    return has_skewed_key(filter_required_keys(tickets), ["lot", "serial"])


def build_runs(
    tickets: DataFrame, order_by: Sequence[str] = SOURCE_ORDER, hot: bool | None = None
) -> DataFrame:
    """Build the ledger: `LEDGER_COLUMNS`, followed by any additional ticket columns.

    If no device is a hot key, deduplication and run numbering share a single shuffle.
    Ledger rows are valid ticket rows, so stored runs can be rebuilt together with new tickets.
    """
    hot = has_skewed_device(tickets) if hot is None else hot
    accepted_tickets = filter_accepted_tickets(tickets)
    runs = with_stress_time(
        dedup_runs(
            accepted_tickets if hot else accepted_tickets.repartition("device_id")
        )
    )
    return move_columns(
        attach_serial_parts(number_runs(runs, order_by, hot=hot)), LEDGER_COLUMNS
    )


def renumber_by_load_time(runs: DataFrame, hot: bool | None = None) -> DataFrame:
    """Renumber runs and recompute cumulative stress in load time order instead of path order.

    A missing or unparseable load time defaults to the start of the day of the run's folder date.
    """
    timestamped_runs = runs.withColumn("load_time", load_time("loaded_at")).withColumns(
        {
            "time_known": expr("load_time IS NOT NULL"),
            "load_time": expr("coalesce(load_time, cast(run_date AS TIMESTAMP_NTZ))"),
        }
    )
    timestamped_runs = timestamped_runs.select(
        "device_id", "run_no", "load_time", "time_known", "timer_h", "dc_min"
    )
    renumbered = number_runs(
        timestamped_runs, ["load_time", "run_no"], "clock_run_no", hot
    )
    return renumbered.drop("timer_h", "dc_min")


def build_device_register(tickets: DataFrame) -> DataFrame:
    """Return each distinct lot and serial in the tickets, with the parsed serial parts."""
    devices = filter_required_keys(tickets).select("lot", "serial").distinct()
    with_device_id = devices.withColumn("device_id", composite_key("lot", "serial"))
    return attach_serial_parts(with_device_id).withColumn(
        "bad_serial", is_invalid_serial("serial")
    )


def with_clock_span(runs: DataFrame) -> DataFrame:
    """Add each run's `start` in clock seconds and its duration in `seconds`, where known."""
    span_cols = {"start": to_clock_seconds("start"), "seconds": run_seconds("timer_h")}
    return runs.withColumn("start", load_time("loaded_at")).withColumns(span_cols)
