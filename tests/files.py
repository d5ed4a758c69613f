"""Helpers that serialize rows to each supported landing-file format."""

import csv
import io
import json
import pickle
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from html import escape

import pandas as pd

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(first_sheet_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook from row XML. The first sheet is stored as sheet2.xml, after a dummy sheet."""
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="Z" sheetId="2" r:id="b"/><sheet name="A" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="d" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="strings.xml"/></Relationships>'
        ),
        "worksheets/sheet1.xml": _sheet_xml('<row><c t="str"><v>decoy</v></c></row>'),
        "worksheets/sheet2.xml": _sheet_xml(first_sheet_xml),
        "styles.xml": (
            f'<styleSheet xmlns="{_SHEET_NAMESPACE}"><numFmts><numFmt numFmtId="164" formatCode="d\\.m\\.yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "strings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as workbook:
        for name, xml in parts.items():
            workbook.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def encode(suffix: str, header: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    """Serialize a table to bytes in the file format given by ``suffix``."""
    grid = [header, *rows]
    if suffix == "csv":
        buffer = io.StringIO()
        csv.writer(buffer).writerows(grid)
        return buffer.getvalue().encode()
    if suffix == "json":
        return json.dumps(
            {
                name: dict(enumerate(row[i] for row in rows))
                for i, name in enumerate(header)
            }
        ).encode()
    if suffix == "html":
        return f"<table>{''.join(_wrap_in_tag('tr', map(_html_cell, row)) for row in grid)}</table>".encode()
    if suffix == "xlsx":
        return make_workbook(
            "".join(
                _wrap_in_tag("row", map(_sheet_cell_xml, "ABCDEFGHIJKLMNOP", row))
                for row in grid
            )
        )
    frame = pd.DataFrame(rows, columns=header)
    return frame.to_parquet() if suffix == "parquet" else pickle.dumps(frame)


def _wrap_in_tag(tag: str, parts) -> str:
    return f"<{tag}>{''.join(parts)}</{tag}>"


def _sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _html_cell(value) -> str:
    return _wrap_in_tag("td", "" if value is None else escape(str(value)))


def _sheet_cell_xml(letter: str, value) -> str:
    if isinstance(value, datetime):
        return f'<c r="{letter}1" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    if isinstance(value, str):
        return f'<c r="{letter}1" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{letter}1"><v>{value}</v></c>'
