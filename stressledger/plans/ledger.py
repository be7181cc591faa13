"""Jobs that build the core tables from the flattened archive."""

from pyspark.sql import DataFrame, SparkSession

from stressledger.operators import mapping, readings, runs
from stressledger.operators.series import with_row_index
from stressledger.operators.timeline import TIMELINE_ORDER
from stressledger.plans.archive import Archive
from stressledger.session import run_concurrently
from stressledger.sources.scratch import materialize, new_scratch_path
from stressledger.sources.tables import write_table

_TIMELINE_COLUMNS = [
    "src_file",
    "src_row",
    "run_date",
    "model",
    "lot",
    "wafer_id",
    "loaded_at",
    "timer_h",
    "duty",
    "dc_min",
    "cum_pulse_h",
    "cum_dc_min",
    "ticket_recipe",
    "result_file",
    "seq",
]


def build_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `runs` ledger with all ticket columns, and the excluded `undated_tickets`."""
    archive = Archive(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark)
    undated_df = runs.undated_tickets(archive.tickets)
    ledger, _ = run_concurrently(
        spark,
        lambda: write_table(archive.runs, f"{output_dir}/runs"),
        lambda: write_table(undated_df, f"{output_dir}/undated_tickets"),
    )
    return ledger.select(*runs.LEDGER_COLUMNS)


def device_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every device that appears on a ticket, with its wafer, experimental level and chip."""
    return runs.build_device_register(Archive(spark, data_dir).tickets)


def runs_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute run numbers and cumulative stress by load time, as path order may differ."""
    archive = Archive(spark, data_dir)
    return runs.renumber_by_load_time(archive.runs, archive.hot_device)


def device_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all baselines and runs in ticket order, each with the pointer to its readings."""
    timeline = Archive(spark, data_dir).timeline.select(
        "device_id", "run_no", *_TIMELINE_COLUMNS
    )
    indexed_df = with_row_index(materialize(timeline), TIMELINE_ORDER)
    return indexed_df.select("device_id", "run_no", "row_index", *_TIMELINE_COLUMNS)


def clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate result files by name, and write typed `readings` and `quarantined_files`."""
    archive = Archive(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark)
    files = materialize(archive.result_files)
    cleaned_df = readings.clean_readings(archive.reading_rows, files).table()
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(cleaned_df, f"{output_dir}/readings"),
        lambda: write_table(
            readings.filter_quarantined_files(files), f"{output_dir}/quarantined_files"
        ),
    )
    return written_df


def map_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert readings to metrics using the item map, and write the excluded `duplicated_files`."""
    archive = Archive(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark)
    files = archive.storing("inspected_files").mapped_files
    write_table(
        mapping.find_files_with_duplicates(files), f"{output_dir}/duplicated_files"
    )
    return archive.mapped.table().drop("src_file")


def device_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary in a fixed schema, with one row per device, run and metric."""
    return Archive(spark, data_dir).measurements
