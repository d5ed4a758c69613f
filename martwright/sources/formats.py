"""Decoders that parse a file's bytes into a header and columns, which Spark has no built-in expression for.

Each decoder runs inside a task, returns plain values, and raises if the file is unreadable. With
``as_written``, numeric strings keep their original text and spreadsheet date cells are read as dates.
"""

import csv
import io
import json
import math
import pickle
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from html.parser import HTMLParser
from itertools import chain, zip_longest
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Maximum size of a file that a single task must load fully into memory.
MOST_WHOLE_BYTES = 1 << 30

_HTML_CHUNK_CHARS = 1 << 18

# Strings treated as null in untyped formats.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# The column in which pandas stores an unnamed row index.
PANDAS_INDEX_COLUMN = "__index_level_0__"

# Globals needed to unpickle a pandas DataFrame. Pickles that reference anything else are rejected.
_PICKLE_ALLOWLIST_PATTERN = re.compile(
    r"pandas\.core\.(frame\.DataFrame|(internals|indexes|arrays|dtypes)\..*)"
    r"|pandas\._libs\.(arrays|internals|interval|missing|tslibs)\..*"
    r"|numpy\.(dtype|ndarray|_?core\.(multiarray\.(_reconstruct|scalar)|numeric\._frombuffer))"
    r"|pyarrow\.lib\.(_restore_array|chunked_array|py_buffer|type_for_alias)"
    r"|(builtins|__builtin__)\.(bytearray|bytes|complex|frozenset|range|set|slice)|_codecs\.encode"
    r"|datetime\.(date|datetime|time|timedelta|timezone)|decimal\.Decimal|pytz\._(UTC|p)"
)
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]{1,300}")

# Excel's built-in date/time format IDs, and the literal sections to ignore in a custom format code.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


class Table(NamedTuple):
    """A decoded table. Each entry in ``columns`` is an Arrow array or a sequence of Python values."""

    names: list[str]
    columns: list
    row_count: int


def read_all_bytes(file: pa.NativeFile) -> bytes:
    """Read a whole file into memory, raising if it exceeds ``MOST_WHOLE_BYTES``."""
    if file.size() > MOST_WHOLE_BYTES:
        raise ValueError(f"{file.size()} bytes are too many to decode in one piece")
    return file.read()


def iter_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield the fields of each CSV record, skipping blank lines."""
    csv.field_size_limit(MOST_WHOLE_BYTES)
    # Append a blank line as a sentinel: it parses as an empty record unless a quote is left unclosed.
    for record in csv.reader(chain(lines, ["\n"])):
        if record:
            yield record
    if record:
        raise ValueError("a quoted field is never closed")


def build_csv_table(records: list[list[str]], as_written: bool = False) -> Table:
    """Build a table from CSV records, using the first record as the header."""
    if records and max(map(len, records)) > len(records[0]):
        raise ValueError("a row has more fields than the header")
    return _infer_types(_table_from_grid(records), as_written)


def decode_csv(content: bytes, as_written: bool = False) -> Table:
    """Decode a UTF-8 CSV file with a header row."""
    return build_csv_table(
        list(iter_csv_records(io.StringIO(content.decode("utf-8-sig"), newline=""))),
        as_written,
    )


def decode_json(content: bytes, as_written: bool = False) -> Table:
    """Decode a JSON array of records, or an object of columns that map row numbers to values."""
    float_parser = _FloatWithText if as_written else float
    document = json.loads(
        content.decode("utf-8-sig"),
        parse_float=float_parser,
        parse_constant=_reject_json_constant,
    )
    entries = list(document.values()) if isinstance(document, dict) else document
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError("neither an array of records nor an object of columns")
    if isinstance(document, list):
        names = list(dict.fromkeys(chain.from_iterable(entries)))
        return Table(
            names,
            [
                _normalize_json_values([record.get(name) for record in entries])
                for name in names
            ],
            len(entries),
        )
    if not all(
        _INTEGER_PATTERN.fullmatch(label) for label in chain.from_iterable(entries)
    ):
        raise ValueError("a row label is not a whole number")
    columns = [
        {int(label): value for label, value in entry.items()} for entry in entries
    ]
    labels = sorted(set(chain.from_iterable(columns)))
    return Table(
        list(document),
        [_normalize_json_values(list(map(column.get, labels))) for column in columns],
        len(labels),
    )


def iter_sheet_records(file: BinaryIO, as_written: bool = False) -> Iterator[list]:
    """Stream the non-empty rows of the first sheet listed in an XLSX workbook."""
    with zipfile.ZipFile(file) as archive:

        def resolve_path(target: str) -> str:
            return posixpath.normpath(posixpath.join("/xl", target))[1:]

        def read_xml(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(archive.read(resolve_path(target)))

        def find_targets(rel_type: str) -> list[str]:
            return [
                rel.get("Target")
                for rel in relationships
                if rel.get("Type").endswith(rel_type)
            ]

        def iter_elements(tag: str, target: str) -> Iterator[ElementTree.Element]:
            with archive.open(resolve_path(target)) as stream:
                for _, element in ElementTree.iterparse(stream):
                    if element.tag.rpartition("}")[2] == tag:
                        yield element
                        element.clear()

        relationships = list(read_xml("_rels/workbook.xml.rels"))
        workbook = read_xml("workbook.xml")
        sheet_id = next(
            value
            for key, value in workbook.find("{*}sheets/{*}sheet").items()
            if key.endswith("}id")
        )
        shared = [
            _parse_sheet_text(entry)
            for target in find_targets("/sharedStrings")
            for entry in iter_elements("si", target)
        ]
        date_converter = (
            _SheetDateConverter(workbook, list(map(read_xml, find_targets("/styles"))))
            if as_written
            else None
        )
        rows = iter_elements(
            "row", {rel.get("Id"): rel.get("Target") for rel in relationships}[sheet_id]
        )
        yield from filter(
            None, (_parse_sheet_row(row, shared, date_converter) for row in rows)
        )


def build_sheet_table(records: list[list]) -> Table:
    """Build a table from sheet rows, using the first row as the header."""
    return _table_from_grid(records)


def decode_xlsx(content: bytes, as_written: bool = False) -> Table:
    """Decode the first sheet listed in an XLSX workbook."""
    return build_sheet_table(list(iter_sheet_records(io.BytesIO(content), as_written)))


def iter_html_records(file: BinaryIO) -> Iterator[list[str]]:
    """Stream the rows of the first table in a UTF-8 HTML page, parsing it in chunks."""
    parser = _FirstTableParser()
    stream = io.TextIOWrapper(file, "utf-8-sig", newline="")
    while chunk := stream.read(_HTML_CHUNK_CHARS):
        parser.feed(chunk)
        yield from map(_normalize_cell_texts, parser.rows[:-1])
        del parser.rows[:-1]
    parser.close()
    yield from map(_normalize_cell_texts, parser.rows)


def build_html_table(records: list[list[str]], as_written: bool = False) -> Table:
    """Build a table from HTML rows, using the first row as the header."""
    return _infer_types(_table_from_grid(records), as_written)


def decode_html(content: bytes, as_written: bool = False) -> Table:
    """Decode the first table in a UTF-8 HTML page."""
    return build_html_table(list(iter_html_records(io.BytesIO(content))), as_written)


def decode_parquet(content: bytes, as_written: bool = False) -> Table:
    """Decode a Parquet file, preserving its stored types."""
    return table_from_arrow(
        pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    )


def table_from_arrow(arrow_data: pa.Table | pa.RecordBatch) -> Table:
    """Convert Arrow data to a ``Table``, dropping the pandas index column if present."""
    table = pa.table(arrow_data).select(
        [
            i
            for i, name in enumerate(arrow_data.column_names)
            if name != PANDAS_INDEX_COLUMN
        ]
    )
    return Table(
        table.column_names,
        [column.combine_chunks() for column in table.columns],
        arrow_data.num_rows,
    )


def decode_pickle(content: bytes, as_written: bool = False) -> Table:
    """Decode a pickled pandas DataFrame, dropping its index."""
    pandas_df = _RestrictedUnpickler(io.BytesIO(content)).load()
    if not isinstance(pandas_df, pd.DataFrame):
        raise ValueError(f"holds a {type(pandas_df).__name__}, not a data frame")
    values = pandas_df.astype(object).to_numpy(copy=True)
    values[pandas_df.isna().to_numpy(bool)] = None
    return Table(
        [str(name) for name in pandas_df.columns], values.T.tolist(), len(pandas_df)
    )


DECODERS = {
    "csv": decode_csv,
    "json": decode_json,
    "xlsx": decode_xlsx,
    "html": decode_html,
    "parquet": decode_parquet,
    "pickle": decode_pickle,
    "pkl": decode_pickle,
}


def _table_from_grid(grid: list[list]) -> Table:
    """Use the first row as the header, name blank header cells by position and pad short rows with nulls."""
    if not grid:
        raise ValueError("there is no header row")
    columns = list(zip_longest(*grid))
    names = [
        f"Unnamed: {i}" if column[0] in (None, "") else str(column[0])
        for i, column in enumerate(columns)
    ]
    return Table(names, [column[1:] for column in columns], len(grid) - 1)


def _infer_types(table: Table, as_written: bool) -> Table:
    """Replace null tokens with nulls and, unless ``as_written``, cast all-numeric columns to numbers."""
    null_tokens, columns = pa.array(NULL_TOKENS), []
    for values in table.columns:
        strings = pa.array(values, pa.string())
        strings = pc.if_else(pc.is_in(strings, null_tokens), None, strings)
        columns.append(strings if as_written else _cast_if_numeric(strings))
    return table._replace(columns=columns)


def _cast_if_numeric(strings: pa.Array) -> pa.Array | list:
    non_null = strings.drop_null()
    if not non_null or not _NUMBER_PATTERN.fullmatch(non_null[0].as_py()):
        return strings
    if not pc.all(
        pc.match_substring_regex(non_null, rf"\A{_NUMBER_PATTERN.pattern}\z")
    ).as_py():
        return strings
    numbers = strings.cast(pa.float64())
    if pc.max(pc.abs(numbers)).as_py() < 2**53:
        return numbers
    return [text and _parse_number(text) for text in strings.to_pylist()]


def _parse_number(text: str) -> int | float:
    """Parse a numeric string, returning NaN (later treated as null) if it overflows a double."""
    number = int(text) if _INTEGER_PATTERN.fullmatch(text) else float(text)
    return number if math.isfinite(number) else math.nan


def _normalize_json_values(values: list) -> list:
    """Serialize booleans and nested values as compact JSON strings."""
    serialized_types = {bool, list, dict}
    if serialized_types.isdisjoint(map(type, values)):
        return values
    to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
    return [
        to_json(value) if type(value) in serialized_types else value for value in values
    ]


class _FloatWithText(float):
    """A float that keeps its source text, except for scientific notation, which the price parsers would misread."""

    def __init__(self, text: str):
        self.spelling = None if "e" in text.lower() else text


def _reject_json_constant(word: str):
    raise ValueError(f"{word} is not JSON")


def _parse_sheet_text(entry: ElementTree.Element) -> str:
    text = "".join(
        run.text or ""
        for run in chain(entry.iterfind("{*}t"), entry.iterfind("{*}r/{*}t"))
    )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda escape: chr(int(escape[1], 16)), text)


class _SheetDateConverter:
    """Converts date cells to datetimes using the workbook's cell styles and date system (1900 or 1904)."""

    def __init__(
        self, workbook: ElementTree.Element, stylesheets: list[ElementTree.Element]
    ):
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iterfind("{*}workbookPr")
        )
        self._styles = set()
        for stylesheet in stylesheets:
            is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
            for custom_format in stylesheet.iterfind("{*}numFmts/{*}numFmt"):
                format_code = _FORMAT_LITERAL_PATTERN.sub(
                    "", custom_format.get("formatCode", "")
                )
                is_date_format[custom_format.get("numFmtId")] = re.search(
                    "(?i)[ymdhs]", format_code
                )
            cell_styles = enumerate(stylesheet.iterfind("{*}cellXfs/{*}xf"))
            self._styles |= {
                str(index)
                for index, style in cell_styles
                if is_date_format.get(style.get("numFmtId"))
            }

    def read(self, cell: ElementTree.Element, value):
        """Convert a date cell to a datetime with millisecond precision, and return other values unchanged."""
        try:
            if cell.get("t") == "d":
                return datetime.fromisoformat(value)
            if (
                cell.get("s", "0") not in self._styles
                or isinstance(value, str)
                or value < 0
            ):
                return value
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 31 if value < 60 else 30)
            )
            return epoch + timedelta(milliseconds=round(value * 86_400_000))
        except (ValueError, OverflowError):
            return value


def _parse_sheet_row(
    row: ElementTree.Element,
    shared: list[str],
    date_converter: _SheetDateConverter | None,
) -> list:
    """Return a row's values by column position, up to the last non-empty cell."""
    values, position = {}, 0
    for cell in row.iterfind("{*}c"):
        letters = reversed(re.match("[A-Z]{0,3}", cell.get("r", ""))[0])
        position = (
            sum((ord(letter) - 64) * 26**power for power, letter in enumerate(letters))
            or position + 1
        )
        inline_string = cell.find("{*}is")
        cell_type = cell.get("t", "n")
        value = (
            cell.findtext("{*}v", "")
            if inline_string is None
            else _parse_sheet_text(inline_string)
        )
        if value and cell_type in ("n", "s"):
            value = _parse_number(value) if cell_type == "n" else shared[int(value)]
        if value != "":
            values[position] = (
                date_converter.read(cell, value) if date_converter else value
            )
    return [values.get(i + 1) for i in range(max(values, default=0))]


def _normalize_cell_texts(row: list[list[str]]) -> list[str]:
    return [" ".join("".join(cell).split()) for cell in row]


class _FirstTableParser(HTMLParser):
    """Collects the cell text of the first HTML table that has at least one row."""

    def __init__(self):
        super().__init__()
        self.rows = []
        self._cell = None
        self._depth = 0
        self._done = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._depth += 1
        elif self._depth == 1 and not self._done and tag in ("tr", "td", "th"):
            if tag == "tr" or not self.rows:
                self.rows.append([])
            self._cell = None if tag == "tr" else []
            if tag != "tr":
                self.rows[-1].append(self._cell)

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("table", "tr", "td", "th"):
            self._cell = None
            self._done |= tag == "table" and bool(self.rows)
        if tag == "table" and self._depth:
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


class _RestrictedUnpickler(pickle.Unpickler):
    """Restricts unpickling to allowlisted globals. This is defence in depth, not a sandbox."""

    def find_class(self, module, name):
        if "." not in name and _PICKLE_ALLOWLIST_PATTERN.fullmatch(f"{module}.{name}"):
            resolved = super().find_class(module, name)
            # pandas modules also expose the names they import, so check the defining module too.
            if not module.startswith("pandas") or _PICKLE_ALLOWLIST_PATTERN.fullmatch(
                f"{resolved.__module__}.{name}"
            ):
                return resolved
        raise pickle.UnpicklingError(f"{module}.{name} is no part of a data frame")
