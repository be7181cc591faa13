"""Read the cell values of a single worksheet. This module runs inside Spark tasks.

Only stored values are read; styles are used only to distinguish dates from numbers. Workbooks in
the legacy binary format require the optional `xlrd` package.
"""

import io
import math
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Text and numeric value of each non-empty cell, keyed by 1-based row and column number.
CellValue = tuple[str, float | None]
Sheet = dict[int, dict[int, CellValue]]

_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"

# Built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_ASCII = re.compile(r"_x(00[0-7][0-9A-Fa-f])_")

# The only read error caused by the environment rather than the file.
XLRD_MISSING_MESSAGE = "binary workbook, but xlrd is not installed"


class UnreadableWorkbookError(Exception):
    """The content is not a readable workbook, or the requested sheet is missing."""


def read_sheet(content: bytes, wanted: str | None) -> tuple[str, Sheet]:
    """Return the name and values of the sheet named `wanted`, or of the first sheet if None."""
    reader = _read_xls if content.startswith(_XLS_SIGNATURE) else _read_xlsx
    try:
        return reader(content, wanted)
    except (UnreadableWorkbookError, MemoryError):
        raise
    except Exception as error:
        # Corrupt or truncated files can raise almost any error in the zip, XML or number parsers.
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _select_sheet_name(names: list[str], wanted: str | None) -> str:
    if wanted is not None and wanted not in names:
        raise UnreadableWorkbookError(f"no sheet named {wanted}")
    return wanted or names[0]


def _number(raw_value: str) -> CellValue:
    number = float(raw_value)
    if not math.isfinite(number):
        return raw_value, None
    return str(round(Decimal(raw_value))) if number.is_integer() else raw_value, number


def _parse_date(raw_value: str, use_1904_epoch: bool) -> CellValue:
    days = float(raw_value)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
            " "
        ), None
    except OverflowError:
        return _number(raw_value)


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate a string's plain and rich text runs, excluding phonetic guide elements."""
    text_nodes = element.findall("{*}t") + element.findall("{*}r/{*}t")
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_ASCII.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.get("numFmtId"))] = bool(
            re.search("[ymdhs]", format_code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


class _XlsxWorkbook:
    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        parts_by_id, parts_by_type = {}, {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            parts_by_id[rel.get("Id")] = parts_by_type[
                posixpath.basename(rel.get("Type"))
            ] = part
        workbook = self._xml("xl/workbook.xml")
        self.sheet_parts = {
            sheet.get("name"): parts_by_id[value]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        properties = workbook.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.strings = [
            _extract_text(entry)
            for entry in self._xml(parts_by_type.get("sharedStrings"))
        ]
        self.date_styles = _find_date_styles(self._xml(parts_by_type.get("styles")))

    def _xml(self, part: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part) if part else "<absent/>")

    def value(self, cell: ElementTree.Element, namespace: str) -> CellValue | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(f"{namespace}is")
            return (
                None if inline_string is None else (_extract_text(inline_string), None)
            )
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None
        if cell_type == "n":
            is_date = cell.get("s", "0") in self.date_styles
            return (
                _parse_date(raw_value, self.from_1904)
                if is_date
                else _number(raw_value)
            )
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE", None
        return self.strings[int(raw_value)] if cell_type == "s" else raw_value, None


def _read_xlsx(content: bytes, wanted: str | None) -> tuple[str, Sheet]:
    workbook = _XlsxWorkbook(content)
    name = _select_sheet_name(list(workbook.sheet_parts), wanted)
    sheet: Sheet = {}
    row_no = 0
    for _, row in ElementTree.iterparse(
        workbook.archive.open(workbook.sheet_parts[name])
    ):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(f"{namespace}c"):
            col_no = (
                _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                or col_no + 1
            )
            if value := workbook.value(cell, namespace):
                sheet.setdefault(row_no, {})[col_no] = value
        row.clear()
    return name, sheet


def _read_xls(content: bytes, wanted: str | None) -> tuple[str, Sheet]:
    try:
        import xlrd
    except ImportError as error:
        raise UnreadableWorkbookError(XLRD_MISSING_MESSAGE) from error

    workbook = xlrd.open_workbook(
        file_contents=content, on_demand=True, logfile=io.StringIO()
    )
    name = _select_sheet_name(workbook.sheet_names(), wanted)
    converters = {
        xlrd.XL_CELL_TEXT: lambda value: (value, None),
        xlrd.XL_CELL_NUMBER: lambda value: _number(repr(value)),
        xlrd.XL_CELL_DATE: lambda value: _parse_date(
            repr(value), workbook.datemode == 1
        ),
        xlrd.XL_CELL_BOOLEAN: lambda value: ("TRUE" if value else "FALSE", None),
        xlrd.XL_CELL_ERROR: lambda value: (xlrd.error_text_from_code[value], None),
    }
    sheet: Sheet = {}
    for row_no, row in enumerate(workbook.sheet_by_name(name).get_rows(), start=1):
        for col_no, cell in enumerate(row, start=1):
            if cell.ctype in converters:
                sheet.setdefault(row_no, {})[col_no] = converters[cell.ctype](
                    cell.value
                )
    return name, sheet
