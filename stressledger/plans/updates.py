"""Incremental jobs that load the archive and then apply the data directory's pending batch.

`out_dir` is the store location. Jobs are idempotent: rerunning a batch completes any interrupted
work and otherwise changes nothing. A new batch gets the next number unless `batch_no` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from stressledger.incremental.cell_store import CellStore
from stressledger.incremental.changes import get_changed_rows
from stressledger.incremental.warehouse import Warehouse
from stressledger.operators.audit import union_findings
from stressledger.plans.archive import Archive
from stressledger.session import run_concurrently
from stressledger.sources.scratch import new_scratch_path
from stressledger.sources.tables import write_table
from stressledger.sources.workbooks import WorkbookTree, group_cells_into_rows

_MEASUREMENT_CHANGE_COLUMNS = ["device_id", "run_no", "metric", "change_kind"]
_OLD_NEW_VALUE_EXPRS = ["old.value AS old_value", "new.value AS new_value"]


def merge_ticket_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Merge new, late and corrected tickets; return the ledger with each run's `change_kind`."""
    archive = Archive(spark, data_dir)
    store_dir = out_dir or new_scratch_path(spark)
    warehouse = Warehouse(spark, store_dir)
    warehouse.load_tickets(archive.tickets)
    batch_no = warehouse.open_batch(archive.tables("ticket_cells"), batch_no)
    findings = warehouse.merge_tickets(
        batch_no, group_cells_into_rows(archive.table("ticket_cells"))
    )
    write_table(findings, f"{store_dir}/reports/{batch_no}/ticket_findings")

    run_keys = ["device_id", "run_no"]
    source_cols = ["src_file", "src_row"]
    pointer_cols = ["after_file", "after_seq"]
    total_cols = ["cum_pulse_h", "cum_dc_min"]
    changes = get_changed_rows(
        warehouse.runs, batch_no, run_keys, [*source_cols, *pointer_cols], total_cols
    )
    return (
        warehouse.runs.read(batch_no)
        .join(changes, run_keys, "left")
        .selectExpr(
            *run_keys,
            *source_cols,
            "run_date",
            "timer_h",
            *total_cols,
            *pointer_cols,
            "coalesce(change_kind, 'unchanged') AS change_kind",
        )
    )


def merge_result_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Merge newly saved result sheets, and return the stored readings with their `origin`."""
    archive = Archive(spark, data_dir)
    store_dir = out_dir or new_scratch_path(spark)
    warehouse = Warehouse(spark, store_dir)
    warehouse.load_readings(archive.reading_rows)
    batch_no = warehouse.open_batch(archive.tables("result_cells"), batch_no)
    findings = warehouse.merge_results(
        batch_no, group_cells_into_rows(archive.table("result_cells"))
    )
    write_table(findings, f"{store_dir}/reports/{batch_no}/result_findings")
    return warehouse.readings.read(batch_no)


def upsert_item_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Upsert the analysts' edits, and return the stored item map with each row's source edit."""
    archive = Archive(spark, data_dir)
    store_dir = out_dir or new_scratch_path(spark)
    warehouse = Warehouse(spark, store_dir)
    warehouse.load_item_map(archive.item_map)
    batch_no = warehouse.open_batch(archive.tables("item_map_edits"), batch_no)
    incomplete_edits = warehouse.edit_item_map(
        batch_no, archive.table("item_map_edits")
    )
    write_table(incomplete_edits, f"{store_dir}/reports/{batch_no}/incomplete_edits")
    return warehouse.item_map.read(batch_no)


def backfill_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Apply item map edits to all historical measurements, and return the changed rows."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, out_dir or new_scratch_path(spark))
    warehouse.load(archive.tickets, archive.reading_rows, archive.item_map)
    batch_no = warehouse.open_batch(archive.tables("item_map_edits"), batch_no)
    warehouse.edit_item_map(batch_no, archive.table("item_map_edits"))
    return warehouse.refresh_measurements(batch_no).selectExpr(
        *_MEASUREMENT_CHANGE_COLUMNS, *_OLD_NEW_VALUE_EXPRS
    )


def refresh_measurements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Propagate new ticket and result sheets to the measurements, and return the changed rows.

    Also writes an up-to-date `audit` of the whole store to the batch's report directory.
    """
    archive = Archive(spark, data_dir)
    store_dir = out_dir or new_scratch_path(spark)
    warehouse = Warehouse(spark, store_dir)
    warehouse.load(archive.tickets, archive.reading_rows, archive.item_map)
    batch_no = warehouse.open_batch(
        archive.tables("ticket_cells", "result_cells"), batch_no
    )
    merge_findings = run_concurrently(
        spark,
        lambda: warehouse.merge_tickets(
            batch_no, group_cells_into_rows(archive.table("ticket_cells"))
        ),
        lambda: warehouse.merge_results(
            batch_no, group_cells_into_rows(archive.table("result_cells"))
        ),
    )
    changes = warehouse.refresh_measurements(batch_no)
    findings = union_findings(warehouse.findings(batch_no), *merge_findings).distinct()
    write_table(findings, f"{store_dir}/reports/{batch_no}/audit")
    hours_exprs = ["old.cum_pulse_h AS old_hours", "new.cum_pulse_h AS new_hours"]
    return changes.selectExpr(
        *_MEASUREMENT_CHANGE_COLUMNS, *_OLD_NEW_VALUE_EXPRS, *hours_exprs
    )


def resume_folder_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the archived workbooks as cells to test crash recovery; return the file inventory.

    The first attempt is interrupted at the worst-case point: after writing the second chunk's
    cells but before writing its inventory records. The load is then rerun until no work remains.
    """
    tree = WorkbookTree.from_table(Archive(spark, data_dir).table("workbooks"))
    store = CellStore(spark, out_dir or new_scratch_path(spark))
    store.load(tree, portions=3, should_stop=lambda num_completed: num_completed == 1)
    while store.load(tree):
        pass
    return store.inventory()
