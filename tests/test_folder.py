"""End-to-end tests from a workbook folder to the exported files, with hand-computed results."""

from pathlib import Path

import pytest

from stressledger import cli, folder
from stressledger.conventions import ITEM_MAP_FILE
from stressledger.operators.summary import build_standard_summary
from stressledger.plans.definitions import load_job_sql
from stressledger.sources.workbooks import list_files, unpack_workbooks
from tests import builders
from tests.builders import make_mapping, read_export, collect_sorted_rows, write_tree

STEPS = [
    {"step_no": 10, "item": "IDSS", "max_limit": "10uA", "bias1": "600V"},
    {"step_no": 20, "item": "DELAY"},
    {"step_no": 30, "item": "IGSS"},
    {"step_no": 40, "item": "RDON", "max_limit": "1R", "bias1": "10A"},
]
ITEM_MAP = [
    make_mapping("R1", "010", "IDSS", "IDSS_600V"),
    make_mapping("R1", 30, "IGSS", "IGSS+"),
    make_mapping("R1", 40, "RDON", "Ron+"),
    make_mapping("R1", 50, "VTH", "Vth"),
    make_mapping("R2", None, None, None),
]


def make_ticket_file(*rows) -> bytes:
    fields = [
        "lot",
        "serial",
        "loaded_at",
        "timer_h",
        "init_file",
        "after_file",
        "init_seq",
    ]
    defaults = {
        "model": "M1",
        "pulse_us": 10,
        "freq_khz": 25,
        "パッケージ": "P3",
        "Order": 1,
    }
    records = [
        {**defaults, **dict(zip(fields, row)), "after_seq": row[-1]} for row in rows
    ]
    return builders.make_ticket_workbook(
        builders.make_ticket_sheet(records, further=["パッケージ", "Order"])
    )


def result_file(recipe: str, *devices) -> bytes:
    return builders.make_result_workbook(
        builders.make_result_sheet(recipe, STEPS, devices)
    )


def map_file(mappings) -> bytes:
    return builders.make_workbook(
        {"map": builders.grid_to_xml(builders.make_item_map_sheet(mappings))}
    )


# The corrupt files below are synthetic test data.
FILE_TREE = {
    ITEM_MAP_FILE: map_file(ITEM_MAP),
    "20210301_a/作業伝票.xlsx": make_ticket_file(
        ("L1", "W01-2-3", "09:00", 2, "i1", "a1.XLS", 1),
        ("L1", "4-7", "09:00", 1, "i1", "a1", 2),
        (None, "9", "09:00", 2, "i1", "a1", 3),
    ),
    "20210301_b/作業伝票.xlsx": make_ticket_file(
        ("L1", "W01-2-3", "09:00", 99, "i1", "a1", 1)
    ),
    "_old/20210308/_作業伝票.xlsx": make_ticket_file(
        ("L1", "W01-2-3", "09:00", "24h", "unused", "gone", 1),
        ("L1", "W01-2-3", "15:00", 4, None, "a2", 1),
        ("L-2", 12, "09:00", 1, "n1", None, 1),
    ),
    "misc/作業伝票.xlsx": make_ticket_file(("L9", "1-1-1", "09:00", 1, "i1", "a1", 1)),
    "テンプレート/作業伝票.xlsx": make_ticket_file(),
    "20210309/~$作業伝票.xlsx": b"lock",
    "20210309/作業伝票.xlsx": bytes(10_001),
    "20210310/作業伝票.xlsx": builders.make_ticket_workbook([]),
    "20210301_a/i1.XLS": result_file(
        "R1", (1, -1e-9, 0, 5e-8, 0.125), (2, 4e-8, 0, "untest", 0.25)
    ),
    "z/i1.XLS": b"shadowed, so never opened",
    "保管 100%/[1]: a/a1.XLS": result_file(
        "R1", (1, -6e-8, 0, -1e-8, 0.25), ("002", 0, 0, 0, None)
    ),
    ".hidden/a2.XLS": result_file("R1", (1, 9e-8, 0, 7e-8, 0.5)),
    "r/k1.xls": result_file("R2", (1, 0, 0, 0, 0)),
    "r/n1.XLS": result_file("R3", (1, 0, 0, 0, 0)),
    "r/bad.XLS": result_file("R1", (1, 0, 0, 0, 0), ("retest", 0, 0, 0, 0)),
    "r/torn.XLS": b"",
    "r/blank.XLS": builders.make_result_workbook([]),
    "gone.XLS": result_file("R1", (1, 0, 0, 0, 0)),
}


def select_columns(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return Path(write_tree(tmp_path_factory.mktemp("tree") / "共有 50%", FILE_TREE))


@pytest.fixture(scope="module")
def summary(spark, root):
    (root / "summary/runs").mkdir(parents=True)
    (root / "summary/runs/earlier.csv").write_text("left by an earlier run")
    return folder.make_summary(spark, str(root))


def test_runs_have_expected_ids_and_cumulative_stress(summary):
    columns = [
        "device_id",
        "run_no",
        "group_id",
        "wafer_id",
        "level_no",
        "cum_pulse_h",
        "cum_dc_min",
    ]
    assert collect_sorted_rows(summary.runs, *columns) == [
        ("L-2_12", 1, "L", None, None, 1, 15),
        ("L1_4-7", 1, "L1_4", "L1_4", None, 1, 15),
        ("L1_W01-2-3", 1, "L1_W01-2", "L1_01", 2, 2, 30),
        ("L1_W01-2-3", 2, "L1_W01-2", "L1_01", 2, None, None),
        ("L1_W01-2-3", 3, "L1_W01-2", "L1_01", 2, 6, 90),
    ]


def test_long_summary_has_expected_metrics(summary):
    columns = [
        "serial",
        "run_no",
        "n_metrics",
        "idss_600v",
        "idss_600v_meas",
        "igss_pos_meas",
        "ron_pos",
    ]
    assert collect_sorted_rows(build_standard_summary(summary.long), *columns) == [
        ("12", 0, 0, None, None, None, None),
        ("12", 1, 0, None, None, None, None),
        ("4-7", 0, 3, 4e-8, 4e-8, None, 250),
        ("4-7", 1, 3, 0, 3.04e-8, 4e-8, None),
        ("W01-2-3", 0, 3, 1e-9, 3.04e-8, 5e-8, 125),
        ("W01-2-3", 1, 3, 6e-8, 6e-8, 4e-8, 250),
        ("W01-2-3", 2, 0, None, None, None, None),
        ("W01-2-3", 3, 3, 9e-8, 9e-8, 7e-8, 500),
    ]


def test_audit_reports_expected_findings(summary):
    assert collect_sorted_rows(summary.findings) == [
        ("bad_sequence", "bad.XLS"),
        ("missing_result_file", "gone.XLS"),
        ("no_header_marker", "20210310/作業伝票.xlsx"),
        ("no_header_marker", "r/blank.XLS"),
        ("undated_ticket", "misc/作業伝票.xlsx"),
        ("unmapped_recipe", "R3"),
        ("unreadable_file", "20210309/作業伝票.xlsx"),
        ("unreadable_file", "r/torn.XLS"),
    ]


def test_readings_export_preserves_sign(summary, root):
    rows = read_export(root / "summary/readings")
    assert [row[""] for row in rows] == [str(index) for index in range(21)]
    assert select_columns(rows[3:5], "result_file", "value") == [
        ("i1.XLS", "-1.0E-9"),
        ("i1.XLS", "5.0E-8"),
    ]


def test_long_summary_export_contains_only_matched_metrics(summary, root):
    rows = read_export(root / "summary/summary_long")
    assert [row["run_no"] for row in rows] == ["0", "1", "0", "1", "2", "3", "0", "1"]
    assert list(rows[0])[-8:] == [
        "IDSS_600V_cond",
        "IDSS_600V",
        "IDSS_600V_MEAS",
        "IGSS+_cond",
        "IGSS+",
        "IGSS+_MEAS",
        "Ron+_cond",
        "Ron+",
    ]
    assert rows[0]["Ron+_cond"] == '[null,"1R","10A",null,null,null]'


def test_wide_summary_export_pivots_by_run(summary, root):
    rows = read_export(root / "summary/summary_wide")
    assert select_columns(
        rows, "", "serial", "0_Ron+", "1_Ron+", "2_Ron+", "3_Ron+"
    ) == [
        ("0", "'W01-2-3", "125.0", "250.0", "", "500.0"),
        ("1", "'4-7", "250.0", "", "", ""),
        ("2", "'12", "", "", "", ""),
    ]
    assert "1_timer_h" in rows[0] and "0_timer_h" not in rows[0]


def test_batched_listing_returns_each_file_once(spark, tmp_path):
    files_df = list_files(spark, write_tree(tmp_path, FILE_TREE), task_entries=1)
    assert collect_sorted_rows(files_df, "src_file", "size_bytes") == sorted(
        (path, len(content)) for path, content in FILE_TREE.items()
    )


def test_summary_with_unreadable_item_map_and_save_disabled(spark, tmp_path):
    root = write_tree(tmp_path, {**FILE_TREE, ITEM_MAP_FILE: b"torn"})
    assert (
        collect_sorted_rows(
            folder.make_summary(spark, root, save=False).long, "n_metrics"
        )
        == [(0,)] * 8
    )
    assert not (tmp_path / "summary").exists()


def test_cli_reports_unreadable_item_map_and_fails(spark, tmp_path, capsys):
    root = write_tree(tmp_path, {ITEM_MAP_FILE: b"torn"})
    assert cli.main(["summarize", root, "--dry-run"]) == 1
    assert f"{ITEM_MAP_FILE} could not be read: BadZipFile" in capsys.readouterr().err


def test_template_columns_can_be_classified_by_position_and_used_as_identity(
    spark, tmp_path
):
    labels = [
        "header",
        "Shift",
        "機種",
        "ロット",
        "S/N",
        "Package",
        "イニシャル測定_測定順",
        "Note",
        "Jig",
    ]
    tickets = {
        f"2021030{day}/作業伝票.xlsx": builders.make_ticket_workbook(
            [labels, [None, f"s{day}", "M1", "L1", "7", "P3", 1, f"n{day}", "J"]]
        )
        for day in (1, 2)
    }
    root = write_tree(tmp_path, {ITEM_MAP_FILE: map_file([]), **tickets})
    assert (
        cli.main(["summarize", root, "--by-place", "--identity", "device_id", "Jig"])
        == 0
    )
    (row,) = read_export(tmp_path / "summary/summary_wide")
    assert list(row.items())[1:4] == [
        ("device_id", "L1_7"),
        ("Package", "P3"),
        ("Jig", "J"),
    ]
    assert {
        column: value
        for column, value in row.items()
        if column[2:] in ("Shift", "Note")
    } == {
        "0_Shift": "s1",
        "1_Shift": "s1",
        "1_Note": "n1",
        "2_Shift": "s2",
        "2_Note": "n2",
    }
    long_rows = read_export(tmp_path / "summary/summary_long")
    assert select_columns(long_rows, "Package", "Note") == [
        ("P3", ""),
        ("P3", "n1"),
        ("P3", "n2"),
    ]


def test_strict_mode_fails_before_writing_summaries(spark, tmp_path, capsys):
    root = write_tree(
        tmp_path / "root", {**FILE_TREE, "other.xlsx": map_file(ITEM_MAP * 2)}
    )
    output_dir = tmp_path / "out"
    assert (
        cli.main(
            [
                "summarize",
                root,
                "--out",
                str(output_dir),
                "--item-map",
                "other.xlsx",
                "--strict",
            ]
        )
        == 1
    )
    assert "a1.XLS, a2.XLS, i1.XLS" in capsys.readouterr().err
    assert sorted(path.name for path in output_dir.iterdir()) == ["readings", "runs"]


def test_unpack_workbooks_rejects_path_traversal(spark, tmp_path):
    unsafe_record = {
        "src_file": "../outside.XLS",
        "saved_at": builders.SAVED_AT,
        "file_bytes": b"",
    }
    with pytest.raises(Exception, match="Not a plain path"):
        unpack_workbooks(
            builders.make_source_df(spark, "workbooks", [unsafe_record]),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "outside.XLS").exists()
