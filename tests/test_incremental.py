"""Tests that incremental batches are idempotent and recover from interruption at any point."""

from pathlib import Path

import pytest

from stressledger.incremental.cell_store import CellStore
from stressledger.incremental.key_bounds import build_key_range_filter
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.incremental.warehouse import Warehouse
from stressledger.operators import audit
from stressledger.operators.mapping import map_readings, screen_mapped_files
from stressledger.operators.readings import Readings
from stressledger.operators.runs import build_runs, undated_tickets
from stressledger.operators.timeline import device_measurements, build_device_timeline
from stressledger.plans import ingest, updates
from stressledger.sources.sheet_values import XLRD_MISSING_MESSAGE
from stressledger.sources.tables import create_local_dataframe, read_source, write_table
from stressledger.sources.workbooks import WorkbookTree, group_cells_into_rows
from tests import builders
from tests.builders import collect_sorted_rows, make_source_df, ticket
from tests.comparison import assert_same_rows, run_reference_query
from tests.stops import Stopped, inject_write_failures


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def get_file_mtimes(store_dir: Path) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in store_dir.glob("*/0*/*.parquet")}


def assert_measurements_are_current(warehouse: Warehouse) -> None:
    readings = Readings(warehouse.readings.read())
    item_map_df = warehouse.item_map.read()
    timeline_df = build_device_timeline(build_runs(warehouse.tickets.read()))
    expected_measurements_df = device_measurements(
        timeline_df, map_readings(readings, item_map_df)
    )
    assert_same_rows(warehouse.measurements.read(), expected_measurements_df)
    file_dfs = (
        warehouse.result_files.read(),
        screen_mapped_files(readings, item_map_df),
    )
    expected_findings_df = audit.union_findings(
        audit.report_misfiled_tickets(undated_tickets(warehouse.tickets.read())),
        audit.collect_summary_findings(timeline_df, *file_dfs, item_map_df),
    )
    assert_same_rows(
        warehouse.findings(warehouse.measurements.latest_version()),
        expected_findings_df,
    )


@pytest.mark.parametrize("compact_after", [2, 24])
def test_batches_replace_rows_by_key_and_retain_old_versions(
    spark, tmp_path, pairs, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after
    )
    assert collect_sorted_rows(table.read()) == []
    table.load(0, pairs(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.replace(1, pairs(("a", 5), (None, 6)), keys=pairs(("b", 0)))
    table.append(2, pairs(("a", 7)))
    table.append(2, pairs(("a", 7)))
    table.replace(4, pairs(("b", 8)))
    with pytest.raises(ValueError, match="already past batch 3"):
        table.replace(3, pairs(("b", 9)))
    assert collect_sorted_rows(table.changed_keys(after=1, through=4)) == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 5),
        ("a", 7),
        ("b", 8),
    ]
    assert collect_sorted_rows(table.read(as_of=1)) == [(None, 6), ("a", 5)]
    assert collect_sorted_rows(table.rows_written(2)) == [("a", 7)]
    assert collect_sorted_rows(table.rows_replaced(1)) == collect_sorted_rows(
        table.read(as_of=0)
    )
    assert len(list(tmp_path.glob("*-snapshot"))) == (2 if compact_after == 2 else 1)


def test_small_batches_are_compacted_without_rewriting_snapshot(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after=2
    )
    table.load(0, spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    table.replace(1, pairs(("1", 1)), keys=pairs(("2", 0)))
    table.append(2, pairs(("3", 2)))
    table.replace(3, pairs(("4", 3)))
    keys_df = pairs(*((key, 0) for key in "12345")).select("key")
    assert collect_sorted_rows(table.read(only=keys_df)) == [
        ("1", 1),
        ("3", 0),
        ("3", 2),
        ("4", 3),
        ("5", 0),
    ]
    assert collect_sorted_rows(table.read(1, only=keys_df)) == [
        ("1", 1),
        ("3", 0),
        ("4", 0),
        ("5", 0),
    ]
    assert table.read().count() == 20_000
    active_folders = {*map(str, tmp_path.iterdir())} - {*table.superseded_folders()}
    assert {Path(path).name for path in active_folders} == {
        "00000000-snapshot",
        "00000003-merge-00000001",
    }


def test_key_range_filter_covers_large_key_sets_and_excludes_gaps(spark):
    keys_df = spark.range(20_000).selectExpr(
        "if(id > 0, format_string('L%05d', id), NULL) AS key"
    )
    batch_df = keys_df.where("key IS NULL OR key < 'L01000' OR key >= 'L19000'")
    assert keys_df.where(build_key_range_filter(batch_df, "key")).count() == 2_000


def test_uncommitted_batch_is_invisible_and_overwritten_on_retry(
    spark, tmp_path, pairs, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.load(0, pairs(("a", 1)))
    inject_write_failures(monkeypatch, "00000001")
    with pytest.raises(Stopped):
        table.replace(1, pairs(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(1, pairs(("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_duplicate_ticket_is_restored_when_original_is_emptied(spark, tmp_path):
    original = ticket("20210302_a")
    duplicate = ticket("20210302_b", timer_h=5.0)
    late_ticket = ticket("20210301", timer_h=2.0)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_tickets(make_source_df(spark, "ticket_rows", [original, duplicate]))
    for version, (record, rows) in enumerate(
        [(original, []), (late_ticket, [late_ticket])], start=1
    ):
        cells = builders.grid_to_cells(
            record["src_file"], builders.make_ticket_sheet(rows)
        )
        warehouse.merge_tickets(
            version, group_cells_into_rows(make_source_df(spark, "ticket_cells", cells))
        )
    assert collect_sorted_rows(
        warehouse.runs.read(), "run_no", "src_file", "cum_pulse_h"
    ) == [
        (1, late_ticket["src_file"], 2.0),
        (2, duplicate["src_file"], 7.0),
    ]


def test_batch_number_increments_for_new_batches_but_not_replays(
    spark, tmp_path, monkeypatch
):
    def write_daily_batch(day: str) -> str:
        cells = builders.grid_to_cells(
            ticket(day)["src_file"], builders.make_ticket_sheet([ticket(day)])
        )
        archived_tickets = [ticket("20210301")]
        return builders.write_data_folder(
            tmp_path / day, ticket_rows=archived_tickets, ticket_cells=cells
        )

    first_dir = write_daily_batch("20210302")
    second_dir = write_daily_batch("20210303")
    store_dir = str(tmp_path / "store")
    inject_write_failures(monkeypatch, "/runs/00000001")
    with pytest.raises(Stopped):
        updates.merge_ticket_batch(spark, first_dir, store_dir)
    with pytest.raises(ValueError, match="Batch 1 was stopped halfway"):
        updates.merge_ticket_batch(spark, second_dir, store_dir)
    batch_dirs = (first_dir, second_dir, second_dir)
    counts = [
        updates.merge_ticket_batch(spark, data_dir, store_dir).count()
        for data_dir in batch_dirs
    ]
    assert (
        counts == [2, 3, 3] and Warehouse(spark, store_dir).runs.latest_version() == 2
    )
    with pytest.raises(ValueError, match="Batch 1 had other content"):
        updates.merge_ticket_batch(spark, second_dir, store_dir, batch_no=1)


def test_refresh_recovers_from_failures_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    failure_paths = [
        f"/{table}/00000001" for table in ("runs", "readings", "measurements")
    ]
    inject_write_failures(monkeypatch, *failure_paths)
    for _ in range(2):
        with pytest.raises(Stopped):
            updates.refresh_measurements(spark, odd_dir, str(tmp_path))
    expected = run_reference_query("refresh_measurements", odd_dir)
    assert_same_rows(
        updates.refresh_measurements(spark, odd_dir, str(tmp_path)), expected
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert_same_rows(
        updates.refresh_measurements(spark, odd_dir, str(tmp_path)), expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    assert updates.refresh_measurements(
        spark, odd_dir, str(tmp_path), batch_no=2
    ).isEmpty()

    with pytest.raises(ValueError, match="Batch 2 has been published"):
        updates.backfill_metrics(spark, odd_dir, str(tmp_path), batch_no=2)
    assert_measurements_are_current(Warehouse(spark, str(tmp_path)))


def test_refresh_catches_up_on_merged_but_unpublished_batches(spark, odd_dir, tmp_path):
    jobs = [
        updates.merge_ticket_batch,
        updates.merge_result_batch,
        updates.backfill_metrics,
    ]
    for batch_no, job in enumerate(jobs, start=1):
        job(spark, odd_dir, str(tmp_path), batch_no)
    assert_measurements_are_current(Warehouse(spark, str(tmp_path)))


@pytest.mark.parametrize("stop_after", [0, 2])
def test_interrupted_cell_load_resumes(spark, odd_dir, tmp_path, stop_after):
    tree = WorkbookTree.from_table(read_source(spark, odd_dir, "workbooks"))
    store = CellStore(spark, str(tmp_path))
    initial_count = store.load(
        tree, portions=3, should_stop=lambda completed: completed == stop_after
    )
    assert (tmp_path / "cells" / str(stop_after)).exists()
    assert store.records().count() == initial_count
    resumed_count = store.load(tree)
    assert (initial_count + resumed_count, store.load(tree)) == (
        store.records().distinct().count(),
        0,
    )
    assert_same_rows(
        store.cells(),
        ingest.scan_workbook_cells(spark, odd_dir).select(*store.cells().columns),
    )


def test_file_that_failed_due_to_missing_xlrd_is_retried(spark, tmp_path):
    content = builders.make_result_workbook([["x"]])
    files = [
        {"src_file": path, "saved_at": builders.SAVED_AT, "file_bytes": content}
        for path in ("a/binary.XLS", "a/torn.XLS")
    ]
    previous_records = [
        ("a/binary.XLS", "result", "unreadable", XLRD_MISSING_MESSAGE),
        ("a/torn.XLS", "result", "unreadable", "BadZipFile"),
    ]
    schema = "src_file string, kind string, status string, problem string"
    write_table(
        create_local_dataframe(spark, previous_records, schema),
        str(tmp_path / "records/0"),
    )
    write_table(make_source_df(spark, "result_cells", []), str(tmp_path / "cells/0"))
    store = CellStore(spark, str(tmp_path))
    assert (
        store.load(WorkbookTree.from_table(make_source_df(spark, "workbooks", files)))
        == 1
    )
    assert collect_sorted_rows(store.inventory(), "src_file", "status", "n_cells") == [
        ("a/binary.XLS", "loaded", 1),
        ("a/torn.XLS", "unreadable", 0),
    ]


def test_load_records_include_cell_counts_per_file(spark, tmp_path):
    files = {
        "a/good.XLS": builders.make_result_workbook([[], [None, None, 1], ["x"]]),
        "a/blank.XLS": builders.make_result_workbook([]),
        "a/~$作業伝票.xlsx": b"a made-up lock file",
        "a/photo.png": b"",
    }
    records = [
        {"src_file": path, "saved_at": builders.SAVED_AT, "file_bytes": content}
        for path, content in files.items()
    ]
    data_dir = builders.write_data_folder(tmp_path, workbooks=records)
    assert collect_sorted_rows(updates.resume_folder_ingest(spark, data_dir)) == [
        ("a/blank.XLS", "result", "loaded", 0, 0),
        ("a/good.XLS", "result", "loaded", 9, 2),
        ("a/~$作業伝票.xlsx", "ticket", "unreadable", 0, 0),
    ]
