"""Ingestion jobs for file listings, workbooks and sheets."""

from pyspark.sql import DataFrame, SparkSession

from stressledger import folder
from stressledger.operators.readings import filter_quarantined_files
from stressledger.operators.runs import LEDGER_COLUMNS
from stressledger.operators.summary import build_standard_summary
from stressledger.session import run_concurrently
from stressledger.sources import catalog, labelled_sheets, result_sheets, workbooks
from stressledger.sources.scratch import materialize, new_scratch_path
from stressledger.sources.tables import read_source, write_table
from stressledger.sources.workbooks import WorkbookTree

_TICKET_NOTE_COLUMNS = [
    "work_order",
    "rack",
    "temp_c",
    "current_a",
    "remarks",
    "further",
]


def _read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    item_maps = read_source(spark, data_dir, "map_workbooks")
    return read_source(spark, data_dir, "workbooks").union(item_maps)


def _restore_workbook_tree(files: DataFrame) -> str:
    root = new_scratch_path(files.sparkSession)
    workbooks.unpack_workbooks(files, root)
    return root


def folder_to_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived workbook tree, publish all its outputs and return its long summary."""
    root = _restore_workbook_tree(_read_archived_files(spark, data_dir))
    return build_standard_summary(
        folder.make_summary(spark, root, out_dir=out_dir).long
    )


def folder_to_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived workbook tree, then export and return its run ledger."""
    root = _restore_workbook_tree(read_source(spark, data_dir, "workbooks"))
    return folder.make_runs(spark, root, out_dir=out_dir).runs.select(*LEDGER_COLUMNS)


def folder_to_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived workbook tree, then export and return its readings."""
    root = _restore_workbook_tree(read_source(spark, data_dir, "workbooks"))
    return folder.make_readings(spark, root, out_dir=out_dir).readings.table()


def folder_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return audit findings for the archived workbooks, including unreadable files."""
    findings = folder.audit_tree(
        WorkbookTree.from_table(_read_archived_files(spark, data_dir))
    )
    return write_table(findings, f"{out_dir or new_scratch_path(spark)}/audit")


def scan_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticket and result file on the share is ingested, or why it is skipped."""
    return catalog.scan_file_catalog(read_source(spark, data_dir, "share_files"))


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every archived ticket and result file, and write `cells` and `unreadable_files`."""
    output_dir = out_dir or new_scratch_path(spark)
    files = catalog.filter_lab_files(read_source(spark, data_dir, "workbooks"))
    decoded_df = materialize(workbooks.decode_workbooks(files))
    cells, _ = run_concurrently(
        spark,
        lambda: write_table(workbooks.to_cells(decoded_df), f"{output_dir}/cells"),
        lambda: write_table(
            workbooks.get_unreadable_files(decoded_df), f"{output_dir}/unreadable_files"
        ),
    )
    return cells


def scan_ticket_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the new ticket sheets and return the columns used to build the ledger.

    Writes `tickets` with all labelled columns, and `unmarked_tickets` for sheets with no marker.
    """
    output_dir = out_dir or new_scratch_path(spark)
    rows = materialize(
        workbooks.group_cells_into_rows(read_source(spark, data_dir, "ticket_cells"))
    )
    unmarked_df = (
        labelled_sheets.ticket_files(rows).where("NOT has_marker").select("src_file")
    )
    tickets, _ = run_concurrently(
        spark,
        lambda: write_table(
            labelled_sheets.scan_ticket_sheets(rows), f"{output_dir}/tickets"
        ),
        lambda: write_table(unmarked_df, f"{output_dir}/unmarked_tickets"),
    )
    return tickets.drop(*_TICKET_NOTE_COLUMNS)


def unreadable_ticket_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable numbers on new tickets (e.g. "24h"), which silently drop a run's hours."""
    rows = workbooks.group_cells_into_rows(read_source(spark, data_dir, "ticket_cells"))
    return labelled_sheets.unreadable_ticket_numbers(rows)


def ticket_column_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of all ticket templates in use, and how often each is populated."""
    return labelled_sheets.ticket_column_union(
        read_source(spark, data_dir, "ticket_cells")
    )


def scan_item_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the item map workbook and write rows with an unparseable step to `bad_step_numbers`."""
    tree = WorkbookTree.from_table(read_source(spark, data_dir, "map_workbooks"))
    item_map = folder.collect_item_map(tree).rows
    invalid_steps_df = item_map.where("step_text IS NOT NULL AND step_no IS NULL")
    write_table(
        invalid_steps_df, f"{out_dir or new_scratch_path(spark)}/bad_step_numbers"
    )
    return item_map.drop("step_text")


def build_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the new result sheets, and write `readings` and `quarantined_files`."""
    output_dir = out_dir or new_scratch_path(spark)
    rows = materialize(
        workbooks.group_cells_into_rows(read_source(spark, data_dir, "result_cells"))
    )
    screened_df = materialize(result_sheets.screen_result_sheets(rows))
    readings, _ = run_concurrently(
        spark,
        lambda: write_table(
            result_sheets.unpivot_readings(rows, screened_df), f"{output_dir}/readings"
        ),
        lambda: write_table(
            filter_quarantined_files(screened_df).drop("steps"),
            f"{output_dir}/quarantined_files",
        ),
    )
    return readings


def result_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each new result sheet deviates from the expected tester layout before loading."""
    rows = workbooks.group_cells_into_rows(read_source(spark, data_dir, "result_cells"))
    return result_sheets.result_layout_check(rows)
