"""Check that published tables preserve their rows, ordering and names."""

import pytest

from stressledger.operators.columns import move_columns
from stressledger.operators.runs import build_runs
from stressledger.plans import ingest
from tests import builders
from tests.builders import (
    make_mapping,
    make_reading,
    collect_sorted_rows,
    make_source_df,
    ticket,
)

EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    "\n\n",
    " x ",
    '"',
    '\\"',
    "a\\",
    'a,"b"',
    "#",
    "伝票🔥",
    "007",
    "",
    None,
]


@pytest.fixture(scope="module")
def broad_dir(tmp_path_factory) -> str:
    """Write a dataset with two devices (200 runs and 1 run) and 250 metrics in 50-step recipes."""
    tickets = [
        ticket(
            "20210301", n, loaded_at=str(n), after_file=f"f{n % 5}", after_seq=1 + n % 4
        )
        for n in range(200)
    ]
    return builders.write_data_folder(
        tmp_path_factory.mktemp("broad"),
        ticket_rows=[
            *tickets,
            ticket("20210302", serial="2", init_file="f3", init_seq=2),
        ],
        reading_rows=[
            make_reading(
                f"r/f{n}.XLS",
                row,
                column,
                recipe=f"R{n}",
                value_text=str(row**column % 101),
            )
            for n in range(5)
            for row in range(17, 21)
            for column in range(3, 53)
        ],
        item_map=[
            make_mapping(f"R{n // 50}", 1 + n % 50, "RDON", f"m{n}") for n in range(250)
        ],
    )


def test_scan_item_map_reports_invalid_step_numbers(spark, tmp_path):
    steps = ["007", 4.0, 2.5, "ask", None]
    grid = [
        *builders.make_item_map_sheet(
            [make_mapping("R1", step, " a ", "m") for step in steps]
        ),
        [],
        ["m"],
    ]
    workbook_row = {
        "src_file": "測定項目_抽出.xlsx",
        "saved_at": builders.SAVED_AT,
        "file_bytes": builders.make_workbook({"map": builders.grid_to_xml(grid)}),
    }
    data_dir = builders.write_data_folder(
        tmp_path / "data", map_workbooks=[workbook_row]
    )
    item_map = ingest.scan_item_map(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(item_map, "src_row", "step_no", "item", "active") == [
        (2, 7, " a ", True),
        (3, 4, " a ", True),
        (4, None, " a ", False),
        (5, None, " a ", False),
        (6, None, " a ", False),
        (8, None, None, False),
    ]
    report = spark.read.parquet(str(tmp_path / "bad_step_numbers"))
    assert collect_sorted_rows(report, "step_text") == [("2.5",), ("ask",)]


def test_move_columns_clamps_position_to_end(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS `b.c`", "3 AS d")
    assert move_columns(df, ["d"], 1).columns == ["a", "d", "b.c"]
    assert move_columns(df, ["b.c", "a"], 28).columns == ["d", "b.c", "a"]
