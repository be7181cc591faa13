"""Check the reports that jobs write alongside their results against hand-computed rows.

The corrupt files and sheets are synthetic test data.
"""

from math import log
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stressledger.analysis.lifetimes import lot_failure_rates
from stressledger.plans import analysis, ingest, quality
from stressledger.sources.tables import create_local_dataframe
from tests import builders
from tests.builders import (
    SAVED_AT,
    grid_to_cells,
    make_mapping,
    make_reading,
    collect_sorted_rows,
    ticket,
)

RDON_STEPS = [{"step_no": 1, "item": "RDON"}]
NEW_TICKETS = {
    "20210303/作業伝票.xlsx": builders.make_ticket_sheet(
        [
            ticket("20210303", after_file="new", after_seq=1, timer_h="24h"),
            ticket("20210303", serial="7", after_file="absent", after_seq=1.5),
        ]
    ),
    "20210304/作業伝票.xlsx": [["no marker"]],
    "drafts/作業伝票.xlsx": builders.make_ticket_sheet([]),
}
NEW_RESULTS = {
    "r/new.XLS": builders.make_result_sheet("R1", RDON_STEPS, [[1, 0.5]]),
    "r/late.XLS": builders.make_result_sheet("R3", RDON_STEPS, [[1, 0.5]]),
    "r/edited.XLS": builders.make_result_sheet("R1", RDON_STEPS, [["retest", 0.5]]),
    "r/headless.XLS": [["not a tester sheet"]],
    "r/twice.XLS": builders.make_result_sheet("R1", RDON_STEPS, [[1, 0.5]]),
}
WORKBOOKS = {
    **{path: builders.make_ticket_workbook(grid) for path, grid in NEW_TICKETS.items()},
    **{path: builders.make_result_workbook(grid) for path, grid in NEW_RESULTS.items()},
    "r/renamed.XLS": builders.make_workbook({"Data": ""}),
}

TICKET_FINDINGS = [
    ("no_header_marker", "20210304/作業伝票.xlsx"),
    ("undated_ticket", "drafts/作業伝票.xlsx"),
]
RESULT_FINDINGS = [
    ("bad_sequence", "edited.XLS"),
    ("no_header_marker", "r/headless.XLS"),
]
PERSISTENT_FINDINGS = [
    ("bad_sequence", "bad.XLS"),
    ("bad_serial", "L1_1-2-3-4"),
    ("unmapped_recipe", "R2"),
]


@pytest.fixture(scope="module")
def lab(tmp_path_factory) -> str:
    edits = [make_mapping("R2", 1, "RDON", "Ron+"), make_mapping(None, 1, "RDON", "x")]
    return builders.write_data_folder(
        tmp_path_factory.mktemp("lab"),
        ticket_rows=[
            ticket("20210302", after_file="late", after_seq=1),
            ticket("20210301", 5, serial="1-2-3-4", after_file="good", after_seq=9),
            ticket("20210301", after_file="good", after_seq=1),
            ticket("misc"),
        ],
        reading_rows=[
            make_reading("r/good.XLS"),
            make_reading("r/good.XLS", 18),
            make_reading("r/twice.XLS"),
            make_reading("r/twice.XLS", 18, seq_label="1"),
            make_reading("r/bad.XLS", seq_label="retest"),
            make_reading("r/other.XLS", recipe="R2"),
        ],
        item_map=[make_mapping("R1", 1, "RDON", "Ron+")],
        item_map_edits=[
            {**edit, "edit_id": n, "edited_at": SAVED_AT}
            for n, edit in enumerate(edits, 1)
        ],
        ticket_cells=[
            cell for sheet in NEW_TICKETS.items() for cell in grid_to_cells(*sheet)
        ],
        result_cells=[
            cell for sheet in NEW_RESULTS.items() for cell in grid_to_cells(*sheet)
        ],
        workbooks=[
            {"src_file": path, "saved_at": SAVED_AT, "file_bytes": content}
            for path, content in WORKBOOKS.items()
        ],
    )


def read_written_rows(folder: Path, columns: list[str] | None = None) -> list[tuple]:
    parts = (
        pq.read_table(part, columns=columns)
        for part in sorted(folder.glob("*.parquet"))
    )
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def test_unreadable_ticket_numbers(spark, lab):
    assert collect_sorted_rows(ingest.unreadable_ticket_numbers(spark, lab)) == [
        ("20210303/作業伝票.xlsx", 4, "timer_h", "24h"),
        ("20210303/作業伝票.xlsx", 5, "after_seq", "1.5"),
    ]


def test_suggests_single_unreferenced_row_for_single_dangling_pointer(spark, lab):
    assert collect_sorted_rows(quality.sequence_fix_suggestions(spark, lab)) == [
        ("good.XLS", "L1_1-2-3-4", 1, "20210301/作業伝票.xlsx", 5, 9, 2),
    ]


def test_failure_rate_bounds_approximate_chi_squared_values(spark):
    devices = [
        ("M", "A", False, 600.0),
        ("M", "A", False, 400.0),
        *[("M", "B", True, 500.0)] * 2,
    ]
    schema = "model string, lot string, failed boolean, hours double"
    assert collect_sorted_rows(
        lot_failure_rates(create_local_dataframe(spark, devices, schema))
    ) == [
        ("M", "A", 2, 0, 1_000, 0, pytest.approx(-log(0.4) * 1e6, rel=0.015)),
        ("M", "B", 2, 2, 1_000, 2e6, pytest.approx(6.211 / 2 * 1e6, rel=0.005)),
    ]


def test_margin_is_distance_to_nearest_limit(spark, tmp_path):
    """Values from 90 to 110 milliohms have a median of 100 and an interquartile range of 10."""
    limits = {"min_limit": "70mR", "max_limit": "300mR"}
    data_dir = builders.write_data_folder(
        tmp_path,
        ticket_rows=[
            ticket("20210301", seq, serial=str(seq), init_file="a", init_seq=seq)
            for seq in range(1, 22)
        ],
        reading_rows=[
            make_reading("r/a.XLS", 17 + n, value_text=f"{90 + n}e-3", **limits)
            for n in range(21)
        ],
        item_map=[make_mapping("R1", 1, "RDON", "Ron+")],
    )
    (row,) = collect_sorted_rows(analysis.limit_margins(spark, data_dir))
    assert row[:5] == ("M1", "Ron+", "70mR", "300mR", 21)
    assert row[5:] == pytest.approx((100, 10 / 1.349, 30 / (3 * 10 / 1.349)), rel=1e-3)
