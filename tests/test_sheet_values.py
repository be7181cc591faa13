"""Check decoding of individual workbooks. All are synthetic, including the corrupt ones."""

import sys
from types import SimpleNamespace

import pytest

from stressledger.sources.sheet_values import UnreadableWorkbookError, read_sheet
from tests.builders import grid_to_xml, make_workbook

SHARED_STRINGS_XML = """
    <si><t xml:space="preserve"> 機種 </t><rPh><t>キシュ</t></rPh></si>
    <si><r><t>pulse</t></r><r><rPr><b/></rPr><t>_width</t></r></si>
    <si><t>a_x000D_b_x005F_x000D_</t></si>"""
STYLES_XML = """
    <numFmts>
      <numFmt numFmtId="176" formatCode="yyyy/m/d\\ h:mm"/>
      <numFmt numFmtId="177" formatCode="[Red]0.0&quot;h&quot;\\s"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
      <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="176"/><xf numFmtId="177"/>
    </cellXfs>"""
BINARY_WORKBOOK = b"\xd0\xcf\x11\xe0" + bytes(20)


def read_cell_value(cell_xml: str, settings_xml: str = ""):
    content = make_workbook(
        {"S": f"<row>{cell_xml}</row>"}, SHARED_STRINGS_XML, STYLES_XML, settings_xml
    )
    return read_sheet(content, None)[1].get(1, {}).get(1)


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', (" 機種 ", None)),
        ('<c t="s"><v>1</v></c>', ("pulse_width", None)),
        ('<c t="s"><v>2</v></c>', ("a\rb_x000D_", None)),
        ('<c t="inlineStr"><is><t>007</t></is></c>', ("007", None)),
        ('<c t="str"><f>A1</f><v>text</v></c>', ("text", None)),
        ('<c t="e"><v>#REF!</v></c>', ("#REF!", None)),
        ('<c t="b"><v>0</v></c>', ("FALSE", None)),
        ("<c><v>12.0</v></c>", ("12", 12.0)),
        ("<c><v>-3.50E-9</v></c>", ("-3.50E-9", -3.5e-9)),
        ('<c s="3"><f>4320/60</f><v>72</v></c>', ("72", 72.0)),
        ('<c s="1"><v>44228.56597222222</v></c>', ("2021-02-01 13:35:00", None)),
        ('<c s="2"><v>44228.999999</v></c>', ("2021-02-02 00:00:00", None)),
        ('<c s="1"><v>1</v></c>', ("1900-01-01 00:00:00", None)),
        ('<c s="1"><v>99999999</v></c>', ("99999999", 99999999.0)),
        ('<c s="1"/>', None),
        ("<c><f>1+1</f></c>", None),
    ],
)
def test_cell_values(cell, expected):
    assert read_cell_value(cell) == expected


def test_supports_1904_date_system():
    actual = read_cell_value('<c s="1"><v>1.5</v></c>', '<workbookPr date1904="1"/>')
    assert actual == ("1904-01-02 12:00:00", None)


def test_positions_use_cell_references_when_present():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    _, sheet = read_sheet(make_workbook({"S": rows_xml}), None)
    assert sheet == {3: {28: ("1", 1.0), 29: ("2", 2.0)}, 4: {1: ("3", 3.0)}}


def test_selects_sheet_by_workbook_order_or_name():
    content = make_workbook(
        {"First": grid_to_xml([["a"]]), "Result": grid_to_xml([["b"]])}
    )
    assert read_sheet(content, None) == ("First", {1: {1: ("a", None)}})
    assert read_sheet(content, "Result") == ("Result", {1: {1: ("b", None)}})


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(b"", id="empty"),
        pytest.param(make_workbook({"Result": ""})[:-40], id="torn"),
        pytest.param(make_workbook({"Result": "<row>"}), id="broken XML"),
        pytest.param(
            make_workbook({"Result": '<row><c t="s"><v>9</v></c></row>'}),
            id="lost string",
        ),
        pytest.param(make_workbook({"Data": ""}), id="other sheet"),
        pytest.param(BINARY_WORKBOOK, id="binary"),
    ],
)
def test_invalid_workbook_raises_unreadable_error(content):
    with pytest.raises(UnreadableWorkbookError):
        read_sheet(content, "Result")


def test_binary_workbooks_are_read_with_xlrd(monkeypatch):
    """Replace xlrd with a stub that uses its documented cell types."""
    cell_types = ["EMPTY", "TEXT", "NUMBER", "DATE", "BOOLEAN", "ERROR"]
    row = [
        SimpleNamespace(ctype=t, value=v)
        for t, v in enumerate(["", "a", 7.0, 44228.5, 1, 7])
    ]
    book = SimpleNamespace(
        datemode=0,
        sheet_names=lambda: ["Result"],
        sheet_by_name=lambda name: SimpleNamespace(get_rows=lambda: [row]),
    )
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda **options: book,
        error_text_from_code={7: "#DIV/0!"},
        **{f"XL_CELL_{cell_type}": code for code, cell_type in enumerate(cell_types)},
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    assert read_sheet(BINARY_WORKBOOK, "Result")[1][1] == {
        2: ("a", None),
        3: ("7", 7.0),
        4: ("2021-02-01 12:00:00", None),
        5: ("TRUE", None),
        6: ("#DIV/0!", None),
    }
