"""Builders for small test tables, sheets and workbooks. All data is synthetic."""

import csv
import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stressledger.conventions import ITEM_MAP_LABELS, STEP_LABELS, TICKET_LABELS
from stressledger.schemas import SOURCE_SCHEMAS

Grid = Sequence[Sequence[object]]

SAVED_AT = datetime(2022, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(name: str, records: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in SOURCE_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def make_source_df(
    spark: SparkSession, name: str, records: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), SOURCE_SCHEMAS[name])


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected = df.select(*columns) if columns else df
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def read_export(path: Path) -> list[dict]:
    """Read a folder's CSV part files in name order, decoding them as a spreadsheet application would."""
    rows = []
    for part in sorted(path.glob("*.csv")):
        content = part.read_bytes()
        assert content.startswith(b"\xef\xbb\xbf,")
        rows += csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return rows


def ticket(folder: str, src_row: int = 4, **fields) -> dict:
    defaults = {
        "model": "M1",
        "lot": "L1",
        "serial": "1-1-1",
        "pulse_us": 10.0,
        "freq_khz": 25.0,
        "timer_h": 1.0,
        "saved_at": SAVED_AT,
    }
    return {
        "src_file": f"{folder}/作業伝票.xlsx",
        "src_row": src_row,
        **defaults,
        **fields,
    }


def make_reading(src_file: str, src_row: int = 17, src_col: int = 3, **fields) -> dict:
    defaults = {
        "result_file": src_file.rpartition("/")[2],
        "recipe": "R1",
        "seq_label": str(src_row - 16),
        "step_no": src_col - 2,
        "item": "RDON",
        "value_text": "0.125",
        "saved_at": SAVED_AT,
    }
    return {
        "src_file": src_file,
        "src_row": src_row,
        "src_col": src_col,
        **defaults,
        **fields,
    }


def make_mapping(
    recipe: str | None, step_no: int | None, item: str | None, metric: str | None
) -> dict:
    return {"recipe": recipe, "step_no": step_no, "item": item, "metric": metric}


def make_ticket_sheet(tickets: Sequence[dict], further: Sequence[str] = ()) -> Grid:
    labels = {**TICKET_LABELS, **{label: label for label in further}}
    data = ([None, *(row.get(name) for name in labels), "↓"] for row in tickets)
    return [[None, "title"], [], ["header", *labels.values(), "↓"], *data]


def make_result_sheet(
    recipe: str | None, steps: Sequence[dict], devices: Sequence[Sequence]
) -> Grid:
    """Build a tester result sheet. Each entry in `devices` is a label followed by its readings."""
    header_rows = [
        [None],
        [None, recipe],
        *[[]] * 5,
        ["MEASURE #:", None, *(s["step_no"] for s in steps)],
    ]
    attributes = [
        [label, None, *(s.get(name) for s in steps)]
        for name, label in STEP_LABELS.items()
    ]
    return [
        *header_rows,
        *attributes,
        ["S/NO"],
        *([label, None, *values] for label, *values in devices),
    ]


def make_item_map_sheet(mappings: Sequence[dict]) -> Grid:
    names = list(reversed(ITEM_MAP_LABELS))
    return [
        [ITEM_MAP_LABELS[name] for name in names],
        *([m[name] for name in names] for m in mappings),
    ]


def grid_to_cells(src_file: str, grid: Grid) -> list[dict]:
    return [
        {
            "src_file": src_file,
            "sheet": "Sheet",
            "row_no": row_no,
            "col_no": col_no,
            "cell_text": None if value is None else str(value),
            "cell_number": float(value) if isinstance(value, int | float) else None,
        }
        for row_no, row in enumerate(grid, start=1)
        for col_no, value in enumerate(row, start=1)
    ]


def _cell_to_xml(value: object) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f"<c><v>{value}</v></c>"


def grid_to_xml(grid: Grid) -> str:
    return "".join(f"<row>{''.join(map(_cell_to_xml, row))}</row>" for row in grid)


def make_workbook(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
    padding: int = 0,
) -> bytes:
    """Build an XLSX archive from each sheet's row XML, numbering the sheet parts in reverse order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    targets = [("worksheet", part) for part in parts.values()]
    targets += [("sharedStrings", "sharedStrings.xml"), ("styles", "/xl/styles.xml")]
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>"
        )
        archive.writestr("xl/padding.bin", bytes(padding))
        for name, rows in sheets.items():
            sheet = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
            archive.writestr(f"xl/{parts[name]}", sheet)
    return content.getvalue()


def make_ticket_workbook(grid: Grid) -> bytes:
    return make_workbook(
        {"伝票": grid_to_xml(grid), "Notes": grid_to_xml([["header"]])}, padding=10_000
    )


def make_result_workbook(grid: Grid) -> bytes:
    return make_workbook(
        {"Notes": grid_to_xml([["not the data"]]), "Result": grid_to_xml(grid)}
    )


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
