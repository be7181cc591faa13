"""Generate a small lab dataset with randomly injected edge cases and corrupt data.

All values, including the corrupt ones, are synthetic test data.
"""

from datetime import timedelta
from random import Random

from stressledger.conventions import ITEM_MAP_FILE
from tests import builders
from tests.builders import SAVED_AT, make_mapping

_NAN, _INFINITY = float("nan"), float("inf")

STEPS = [
    {"step_no": 1, "item": "IDSS", "max_limit": "10uA", "bias1": "600V"},
    {"step_no": 2, "item": "DELAY", "bias1": "5ms"},
    {"step_no": 3, "item": "IGSS", "max_limit": "500nA", "bias1": "20V"},
    {
        "step_no": 4,
        "item": "RDON",
        "min_limit": "10mR",
        "max_limit": "300mR",
        "bias1": "10A",
    },
    {
        "step_no": 5,
        "item": "VTH",
        "min_limit": "2V",
        "max_limit": "6 V",
        "bias2": 'a "b", c\\',
    },
]
_BASELINE_READINGS = {"IDSS": -3e-8, "DELAY": 0, "IGSS": 5e-8, "RDON": 0.1, "VTH": 3.5}
_METRICS = {"IDSS": "IDSS_600V", "IGSS": "IGSS+", "RDON": "Ron+", "VTH": "Vth"}

_EDGE_CASE_VALUES = {
    "folder": [
        "misc",
        "テンプレート",
        "20210230_x",
        "2021115",
        "20210301/sub",
        "２０２１０３０１",
        "00000101",
        "_old/20210301",
        "保管 100%/20200229 a",
        "😀/20210301",
        "～/20210301",
    ],
    "model": [None, "m1", "", "M1 "],
    "lot": [None, "", "L-2", "L1 ", "L1_1", "007"],
    "serial": [
        None,
        "",
        "'7",
        "007",
        "4-7",
        "1-2-x",
        "1-x-3",
        "x",
        "1-2-3-4",
        "W１２-3",
        "--",
        "1_1",
        "1-2-99999999999",
        "a-b\n",
    ],
    "loaded_at": [
        None,
        "",
        "午前",
        "2021/3/14 2:30",
        "2021-03-14 01:30:00",
        "2021-02-30 08:00:00",
        "2021-03-01 8:00:00",
        "2021/03/01 25:00",
        " 2021/3/1 8:00",
        "9999-12-31 23:00:00",
        "1969-12-31 23:59:59",
    ],
    "pulse_us": [None, _NAN, _INFINITY, 0.0],
    "timer_h": [None, _NAN, -_INFINITY, 0.0, -2.0, 0.03125, 2.0**40],
    "init_file": [None, "", "XLS", "aXLSb", "AUTOSAVE"],
    "after_file": [None, "", "f0_1.xls", "F0 2", "f1_", "欠番", "spare", "AUTOSAVE"],
    "init_seq": [None, 1],
    "after_seq": [None, 1, -1, 65],
    "after_recipe": [None, "R9"],
    "rack": [None, "", "r1"],
    "temp_c": [None, _NAN, -300.0],
    "remarks": [
        "",
        " a ",
        'say "hi", twice',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        "🔥" * 9_000,
    ],
    "recipe": [None, "R2", "NEW", "it's ${x}"],
    "seq_label": [None, "007", "1.0", " 2 ", "1e0", "65", "-1", "+3", "2147483647"],
    "bad_label": ["1.5", "retest", "", "2147483648", "１", "1\n"],
    "step_no": [None, 40],
    "item": [None, "RDON ", "delay", "VTH"],
    "value_text": [
        None,
        "",
        "untest",
        "OVER",
        "1F",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        " .5 ",
        "5.",
        "\t1",
        "1\n",
        "0",
        "-0.25",
        "5e-7",
        "3.04e-8",
        "+1E-3",
        "1e-400",
    ],
    "max_limit": [
        None,
        "",
        "---",
        "1e-5",
        "1.2kV",
        "5 0 0 n A",
        "1MV",
        "1uu",
        "1e999",
        ".5R",
        "mA",
    ],
    "bias1": [None, "", "600 v"],
}


class _EdgeCaseLabGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def odd(self, field: str, default, probability: float = 0.07):
        if field in _EDGE_CASE_VALUES and self.random.random() < probability:
            return self.random.choice(_EDGE_CASE_VALUES[field])
        return default

    def spoil(self, record: dict, probability: float = 0.07) -> dict:
        return {
            field: self.odd(field, value, probability)
            for field, value in record.items()
        }

    def saved_at(self):
        return SAVED_AT + timedelta(hours=12 * self.random.randrange(8))

    def ticket_files(self, test_ids: range) -> dict[str, list[dict]]:
        files = {}
        for test_id in test_ids:
            for run in range(1, 6):
                day = f"202{2 + test_id % 2}{1 + test_id:02d}{run:02d}"
                folders = {
                    f"{day}_a",
                    self.odd("folder", f"{day}_{self.random.choice('aab')}", 0.4),
                }
                for folder in sorted(folders):
                    rows = [
                        self.ticket(folder, test_id, run, seq) for seq in range(1, 9)
                    ]
                    files[rows[0]["src_file"]] = rows
        return files

    def ticket(self, folder: str, test_id: int, run: int, seq: int) -> dict:
        is_relabeled = run == 1 and seq == 8
        base_ticket = builders.ticket(
            folder,
            3 + seq,
            serial=f"W0{test_id}-{seq % 2 + 1}-{seq}",
            init_file=f"f{test_id - 2}_5" if is_relabeled else f"f{test_id}_{run - 1}",
            init_seq=seq,
            after_file=f"f{test_id}_{run}.XLS",
            after_seq=seq,
            after_recipe="R1",
            loaded_at=f"2021-03-{test_id + 2 * run:02d} 08:00:00",
            timer_h=[24.0, 48.0, 144.0][run % 3],
            rack=f"R{test_id % 3}",
            temp_c=125.0 + 25 * (test_id % 3),
            current_a=10.0 + 5 * (test_id % 2),
            remarks=None,
            saved_at=self.saved_at(),
        )
        return self.spoil(base_ticket)

    def result_files(self, test_ids: range) -> dict[str, tuple]:
        names = [f"f{test_id}_{run}.XLS" for test_id in test_ids for run in range(6)]
        names += ["AUTOSAVE.XLS", "AUTOSAVE.XLS", "Spare 1.XLS", "欠番号.xls"]
        files = {}
        for index, name in enumerate(names):
            devices = [
                [self.odd("bad_label", self.odd("seq_label", str(seq), 0.04), 0.01)]
                + [self.value(step["item"], index % 6) for step in STEPS]
                for seq in range(1, 10)
            ]
            content = (
                self.odd("recipe", "R1", 0.15),
                [self.spoil(s, 0.05) for s in STEPS],
                devices,
            )
            for folder in self.random.sample(
                ["a", "b", "_c", "😀", "～"], self.random.choice([1, 2])
            ):
                files[f"{folder}/{name}"] = content
        return files

    def value(self, item: str, run: int) -> str | None:
        reading = _BASELINE_READINGS[item] * (
            1 + 0.05 * run + 0.01 * self.random.randrange(5)
        )
        return self.odd("value_text", f"{reading:.4e}")

    def reading_rows(self, files: dict[str, tuple]) -> list[dict]:
        rows = [
            builders.make_reading(
                path,
                17 + row,
                3 + column,
                recipe=recipe,
                seq_label=label,
                value_text=value,
                saved_at=self.saved_at(),
                **step,
            )
            for path, (recipe, steps, devices) in files.items()
            for row, (label, *values) in enumerate(devices)
            for column, (step, value) in enumerate(zip(steps, values))
        ]
        delay_only_row = builders.make_reading(
            "0/f1_1.XLS", item="DELAY", seq_label="retest"
        )
        return [delay_only_row, *(self.spoil(row, 0.001) for row in rows)]

    def torn(self, grid: builders.Grid) -> builders.Grid:
        """Copy the grid, randomly duplicating, dropping or truncating a row, or duplicating a column."""
        rows = [list(row) for row in grid]
        index = self.random.randrange(len(rows))
        corruption_type = self.random.randrange(8)
        if corruption_type == 0:
            rows.append([*rows[index][:1], *reversed(rows[index][1:])])
        elif corruption_type == 1:
            del rows[index]
        elif corruption_type == 2:
            rows[index] = rows[index][:4]
        elif corruption_type == 3:
            rows = [
                [*row, *(row[2:3] if row[:1] == ["header"] else ["x"])] for row in rows
            ]
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated records for every source table, keyed by table name."""
    generator = _EdgeCaseLabGenerator(seed)
    tickets = generator.ticket_files(range(7))
    results = generator.result_files(range(6))
    ticket_rows = [row for rows in tickets.values() for row in rows]
    new_tickets = {
        path: generator.torn(
            builders.make_ticket_sheet(rows, further=["確認"][: len(path) % 2])
        )
        for path, rows in generator.ticket_files(range(5, 8)).items()
    }
    new_tickets["20220101_a/作業伝票.xlsx"] = [["header"]]
    new_tickets["20220102_a/作業伝票.xlsx"] = [["no marker", "ロット"]]
    new_results = {
        path: generator.torn(builders.make_result_sheet(*content))
        for path, content in generator.result_files(range(4, 8)).items()
    }
    new_results["0/f0_1.XLS"] = [["not a tester sheet"]]
    item_map = [
        make_mapping(recipe, step["step_no"], step["item"], _METRICS.get(step["item"]))
        for recipe in ("R1", "it's ${x}", None)
        for step in STEPS
    ]
    item_map += [
        make_mapping("R1", 4, "RDON", "ron+"),
        make_mapping("R1", 1, "IDSS", "IDSS_IGSS `a.b` '${c}'\\"),
        make_mapping("R1", 1, "VTH", "Vth"),
        make_mapping("R1", 40, None, "x"),
        make_mapping("R2", None, None, None),
    ]
    edits = [
        make_mapping("R1", 1, "VTH", None),
        make_mapping("R1", 5, "VTH", "old"),
        make_mapping("R1", 5, "VTH", "Vt"),
        make_mapping("NEW", 4, "RDON", "Ron-"),
        make_mapping(None, 4, "RDON", "y"),
        make_mapping("R1", 4, "RDON", "IGSS+"),
        make_mapping("R1", 3, "IGSS", None),
    ]
    edits = [
        {**edit, "edit_id": edit_id, "edited_at": SAVED_AT}
        for edit_id, edit in enumerate(edits)
    ]
    workbooks = {
        **{
            path: builders.make_ticket_workbook(grid)
            for path, grid in new_tickets.items()
        },
        **{
            path: builders.make_result_workbook(grid)
            for path, grid in new_results.items()
        },
        "20220601_a/~$作業伝票.xlsx": b"lock",
        "20220601_z/作業伝票.xlsx": bytes(10_001),
        "0/f5_2.XLS": b"PK torn",
        "0/f5_3.XLS": builders.make_workbook({"Data": ""}),
        "0/f5_4.XLS": builders.make_workbook({"Result": ""}),
        "f5_5.XLS": b"in the root",
    }
    map_sheet = builders.grid_to_xml(builders.make_item_map_sheet(item_map))
    share_paths = [
        *tickets,
        *results,
        "x.XLS",
        "a/x.xlsx",
        "a/作業伝票.XLSX",
        "作業伝票/a.xlsx",
        "a/.xls",
    ]
    return {
        "ticket_rows": ticket_rows + ticket_rows[::9],
        "reading_rows": generator.reading_rows(results),
        "ticket_cells": [
            c
            for p, grid in new_tickets.items()
            for c in builders.grid_to_cells(p, grid)
        ],
        "result_cells": [
            c
            for p, grid in new_results.items()
            for c in builders.grid_to_cells(p, grid)
        ],
        "share_files": [
            {"src_file": path, "size_bytes": 10_000 + index % 3, "saved_at": SAVED_AT}
            for index, path in enumerate(share_paths)
        ],
        "item_map": item_map,
        "item_map_edits": edits + edits[:2],
        "workbooks": [
            {"src_file": path, "saved_at": generator.saved_at(), "file_bytes": content}
            for path, content in workbooks.items()
        ],
        "map_workbooks": [
            {
                "src_file": ITEM_MAP_FILE,
                "saved_at": SAVED_AT,
                "file_bytes": builders.make_workbook({"map": map_sheet}),
            }
        ],
    }
