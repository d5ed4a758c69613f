"""Edge case tests for each file format. The corrupted files are synthetic test data."""

import os
import pickle
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest

from martwright.frames import create_literal_df
from martwright.sources import columns, formats
from martwright.sources.decoding import ALL_SUFFIXES, FILE_RECORD_FILTER, decode_files
from martwright.sources.landing import LANDING_SCHEMA
from martwright.sources.readers import read_cells
from tests.files import encode, make_workbook
from tests.support import make_landing_row, collect_sorted_rows


def table(decoder, content, **options) -> list[list]:
    names, decoded_columns, _ = decoder(
        content.encode() if isinstance(content, str) else content, **options
    )
    values = (
        column.to_pylist() if isinstance(column, pa.Array) else column
        for column in decoded_columns
    )
    return [names, *map(list, zip(*values))]


def test_csv_quoting_and_null_markers():
    content = '\ufeff\n,a,b\r\n0,"x, ""y""\r\nz",NA\r\n\r\n1, na\r\n2,"",-1.5e3'
    expected = [
        ["Unnamed: 0", "a", "b"],
        [0, 'x, "y"\r\nz', None],
        [1, " na", None],
        [2, None, -1500.0],
    ]
    assert table(formats.decode_csv, content) == expected


@pytest.mark.parametrize("odd_one", [" 2", "2_0", "inf", "0x1", "٢"])
def test_csv_column_with_non_numeric_value_is_inferred_as_string(odd_one):
    assert table(formats.decode_csv, f"n\n01\n{odd_one}") == [["n"], ["01"], [odd_one]]


def test_csv_supports_very_long_fields():
    assert table(formats.decode_csv, "a\n" + "x" * 500_000)[1] == ["x" * 500_000]


def test_json_columns_are_aligned_by_row_index():
    content = '{"a": {"10": "", "9": "NA"}, "b": {"2": [1, {"é": true}], "10": false}}'
    assert table(formats.decode_json, content) == [
        ["a", "b"],
        [None, '[1,{"é":true}]'],
        ["NA", None],
        ["", "false"],
    ]


def test_xlsx_preserves_cell_positions():
    sheet = (
        '<row r="1"/><row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2"><v>7</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="A5"><v>0</v></c><c t="inlineStr"><is><t> 12 </t></is></c><c r="AA5"><v>1.5</v></c></row>'
    )
    shared_strings = "<si><r><t>two</t></r><r><t>_x000A_runs</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    header, row = table(formats.decode_xlsx, make_workbook(sheet, shared_strings))
    assert header[:3] + header[-1:] == ["Unnamed: 0", "two\nruns", "7", "Unnamed: 26"]
    assert row == [0, " 12 ", *[None] * 24, 1.5]


def test_html_returns_first_table_without_markup():
    page = """<p>x</p><TABLE><tr><th> a </th><th>b<tr><td><b>R&amp;D</b>
        lab<td><table><tr><td>7</td></tr></table></tr><tr><td>&lt;NA&gt;</table><table><tr><td>later</table>"""
    assert table(formats.decode_html, page) == [
        ["a", "b"],
        ["R&D lab", 7],
        [None, None],
    ]


@pytest.mark.parametrize("protocol", [2, 4, 5])
def test_pickle_decodes_mixed_dtypes(protocol):
    columns = {
        "whole": pd.array([1, None], "Int64"),
        "kind": pd.Categorical(["a", None]),
        "text": pd.array(["", None], "string[pyarrow]"),
        "time": pd.to_datetime(["2023-01-02", None]),
    }
    content = pickle.dumps(pd.DataFrame(columns, index=["x", "y"]), protocol)
    assert table(formats.decode_pickle, content)[1:] == [
        [1, "a", "", datetime(2023, 1, 2)],
        [None] * 4,
    ]


@pytest.mark.parametrize(
    "content", [pickle.dumps(os.getcwd), b"cpandas.core.indexes.base\nget_option\n."]
)
def test_pickle_rejects_disallowed_globals(content):
    with pytest.raises(pickle.UnpicklingError, match="no part of a data frame"):
        formats.decode_pickle(content)


def test_unreadable_files_return_error_and_no_rows(spark):
    malformed = {
        "csv": ["", "\n\n", 'a\n"open', "a\n1,2", b"a\n\xe9"],
        "json": [
            "",
            "3",
            "[1]",
            '{"a": [1]}',
            '{"a": {"x": 1}}',
            '[{"a": NaN}]',
            "[" * 100_000,
        ],
        "html": ["<p>none</p>", "<table></table>", b"<table><tr><td>\xe9"],
        "xlsx": [make_workbook(""), encode("xlsx", ["a"], [[1]])[:-30]],
        "parquet": ["", encode("parquet", ["a"], [[1]])[:-5]],
        "pkl": [pickle.dumps([1]), encode("pkl", ["a"], [[1]])[:-9]],
    }
    files = [
        make_landing_row(f"x/{i}.{suffix}", content)
        for suffix in malformed
        for i, content in enumerate(malformed[suffix])
    ]
    records_df = decode_files(
        create_literal_df(spark, files, LANDING_SCHEMA), ALL_SUFFIXES, allow_pickle=True
    )
    assert collect_sorted_rows(
        records_df.selectExpr(FILE_RECORD_FILTER, "error is not null")
    ) == [(True, True)] * len(files)


def test_duplicate_headers_and_invalid_values_are_sanitized(spark):
    files = [
        make_landing_row("x/a.csv", "a,a,a.1,a\n1,2,3,1e999"),
        make_landing_row("x/b.json", '[{"t": "\\ud800"}]'),
    ]
    cells_df = read_cells(
        create_literal_df(spark, files, LANDING_SCHEMA), "csv", "json"
    ).drop("file_path", "row_no")
    expected = [
        ("a", None, 1.0),
        ("a.1", None, 2.0),
        ("a.1.1", None, 3.0),
        ("a.2", None, None),
        ("t", "?", None),
    ]
    assert collect_sorted_rows(cells_df) == expected


def test_xlsx_parses_dates_only_when_as_written_is_set():
    cells = (
        "".join(f'<c s="{style}"><v>45123.5</v></c>' for style in range(4))
        + '<c s="1"><v>1e9</v></c>'
    )
    content = make_workbook(f"<row><c><v>1</v></c></row><row>{cells}</row>")
    noon = datetime(2023, 7, 16, 12)
    assert table(formats.decode_xlsx, content, as_written=True)[1] == [
        45123.5,
        noon,
        noon,
        45123.5,
        1e9,
    ]
    assert table(formats.decode_xlsx, content)[1] == [*[45123.5] * 4, 1e9]


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet", "pkl"])
def test_single_type_columns_use_vectorized_conversion(monkeypatch, suffix):
    monkeypatch.delattr(columns, "_text_and_number")
    decoded = formats.DECODERS[suffix](
        encode(suffix, ["a", "b", "c"], [["x", 1, 2.5], [None, 2, None]])
    )
    actual = [
        [array.to_pylist() for array in columns.texts_and_numbers(values)]
        for values in decoded.columns
    ]
    assert actual == [
        [["x", None], [None, None]],
        [[None, None], [1, 2]],
        [[None, None], [2.5, None]],
    ]


def test_rows_are_counted_but_not_emitted_when_with_rows_is_false(spark):
    files_df = create_literal_df(
        spark, [make_landing_row("x/a.csv", "n\n1\n2\n")], LANDING_SCHEMA
    )
    assert collect_sorted_rows(
        decode_files(files_df, ["csv"], with_rows=False).select("row_no", "row_count")
    ) == [(0, 2)]
