"""Data quality jobs that validate inputs and report on data excluded from the summaries."""

from pyspark.sql import DataFrame, SparkSession

from stressledger.operators import audit
from stressledger.operators.timeline import device_measurements
from stressledger.plans.archive import Archive
from stressledger.quality import item_map, pointers, results, tickets
from stressledger.session import run_concurrently
from stressledger.sources.catalog import scan_file_catalog
from stressledger.sources.scratch import new_scratch_path
from stressledger.sources.tables import write_table


def audit_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the `audit` table of file share issues that an operator must fix."""
    archive = Archive(spark, data_dir)
    timeline, _ = run_concurrently(
        spark, lambda: archive.timeline, lambda: archive.storing("inspected_files")
    )
    undated_files = scan_file_catalog(archive.table("share_files")).where(
        "decision = 'undated'"
    )
    file_dfs = (archive.inspected_files, archive.mapped_files)
    findings = audit.union_findings(
        audit.report_misfiled_tickets(undated_files),
        audit.collect_summary_findings(timeline, *file_dfs, archive.item_map),
    )
    return write_table(findings, f"{out_dir or new_scratch_path(spark)}/audit")


def rejected_ticket_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return `rejected_ticket_rows`: every ticket row excluded from the ledger."""
    rejected_rows = tickets.rejected_ticket_rows(Archive(spark, data_dir).tickets)
    return write_table(
        rejected_rows, f"{out_dir or new_scratch_path(spark)}/rejected_ticket_rows"
    )


def run_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs inconsistent with the device's previous run, a sign of lost or mistyped tickets."""
    archive = Archive(spark, data_dir)
    return tickets.run_continuity_check(archive.runs, archive.hot_device)


def shadowed_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List result files skipped due to a duplicate name, and whether their content differs."""
    return results.shadowed_result_files(Archive(spark, data_dir).reading_rows)


def find_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate readings that exclude a file from the summary, with the root cause."""
    archive = Archive(spark, data_dir)
    return results.find_duplicate_readings(archive.readings, archive.item_map)


def recipe_step_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every recipe step, with its limits, biases and period of use."""
    return results.recipe_step_catalog(Archive(spark, data_dir).reading_rows)


def condition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test condition changes between runs that may distort a device's trend."""
    archive = Archive(spark, data_dir)
    measurements = device_measurements(
        archive.timeline, archive.mapped, conditions=True
    )
    return results.condition_changes(measurements, archive.hot_device)


def pointer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each baseline and run resolves to metrics, and the reason if it does not."""
    archive = Archive(spark, data_dir).storing("result_files")
    return pointers.pointer_reconciliation(
        archive.timeline, archive.result_files, archive.readings, archive.item_map
    )


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measured devices dropped from the summary because no ticket references them."""
    archive = Archive(spark, data_dir)
    return pointers.orphan_measurements(archive.timeline, archive.readings)


def sequence_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for wrong or blank ticket sequence numbers that have exactly one candidate."""
    archive = Archive(spark, data_dir)
    return pointers.sequence_fix_suggestions(archive.timeline, archive.readings)


def missing_file_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing result files with their affected row count and the closest matching name."""
    archive = Archive(spark, data_dir)
    return pointers.missing_file_suggestions(archive.timeline, archive.result_files)


def unmapped_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measured steps excluded from the summary, with their data volume and the reason."""
    archive = Archive(spark, data_dir)
    return item_map.unmapped_steps(archive.readings, archive.item_map)


def item_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the item map for duplicate, conflicting and unused mappings."""
    archive = Archive(spark, data_dir)
    return item_map.item_map_check(archive.item_map, archive.readings)


def suggest_item_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest metric names for new recipes based on equivalent steps in mapped recipes."""
    archive = Archive(spark, data_dir)
    return item_map.suggest_item_map(archive.readings, archive.item_map)
