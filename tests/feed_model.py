"""Pandas reference implementation of the landing-file jobs, used to verify the Spark results.

It processes one file at a time and shares no code with the library. Its readers support only what the test files contain.
"""

import html
import io
import json
import pickle
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq

_NULL_TOKENS = {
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
}
_CUSTOM_CLEANING_PREFIXES = (
    "customer_management/user_job",
    "customer_management/user_credit_card",
)
_INDEX_COLUMN = "Unnamed: 0"


@dataclass
class File:
    path: str
    modified_at: datetime
    status: str
    frame: pd.DataFrame | None

    @property
    def folder(self) -> str:
        return self.path.split("/")[0]

    @property
    def name(self) -> str:
        return self.path.split("/")[-1]

    @property
    def table(self) -> tuple[str, str]:
        return (
            self.folder + "_staging",
            re.sub("[ -]", "_", self.name.split(".")[0]).lower(),
        )


def load(
    source: str, suffixes=("csv", "json", "xlsx", "html", "parquet", "pickle", "pkl")
) -> list[File]:
    """Return every landing file with its load status and, if readable, its parsed DataFrame."""
    files = []
    for row in pq.read_table(f"{source}/landing_files.parquet").to_pylist():
        file = File(row["file_path"], row["modified_at"], "skipped", None)
        if (
            file.path.count("/") == 1
            and (suffix := file.path.split(".")[-1]) in suffixes
        ):
            try:
                file.frame, file.status = (
                    _normalize_values(_read_file(suffix, row["content"])),
                    "replaced",
                )
            except Exception:
                file.status = "unreadable"
        files.append(file)
    sorted_files = sorted(files, key=lambda file: (file.modified_at, file.path))
    for file in {
        file.table: file for file in sorted_files if file.frame is not None
    }.values():
        file.status = "loaded"
    return files


def expected_cells(
    path: str, frame: pd.DataFrame, value_types=(str, float)
) -> list[tuple]:
    """Unpivot the DataFrame to one row per cell, with one value column per type."""
    return [
        (
            path,
            row_index + 1,
            name,
            *(
                value if isinstance(value, value_type) else None
                for value_type in value_types
            ),
        )
        for name in frame
        for row_index, value in frame[name].items()
    ]


def cleaned(files: list[File]) -> list[tuple[File, pd.DataFrame]]:
    """Return each loaded side-feed file with its cleaned DataFrame."""
    return [
        (
            file,
            (_clean_operations if file.folder == "operation" else _clean_default)(
                file.frame
            ),
        )
        for file in files
        if file.status == "loaded"
        and not file.path.startswith(_CUSTOM_CLEANING_PREFIXES)
        if not re.search("^pg_|^airflow|_cleaned$", file.table[1])
    ]


def expected_consolidation(
    files: list[File],
) -> tuple[list[tuple], dict[tuple, list[pd.DataFrame]]]:
    """Return each cleaned table's merge status, and each final table's input DataFrames with lineage columns."""
    groups = defaultdict(list)
    for file, frame in sorted(
        cleaned(files), key=lambda entry: entry[0].table[1] + "_cleaned"
    ):
        lineage = {
            "source_file" if file.folder == "operation" else "SOURCE_FILE": file.name
        }
        groups[file.table[0] + "_cleaned", frozenset(frame)].append(
            (file.table[1], frame.assign(**lineage))
        )
    status_rows, tables = [], defaultdict(list)
    for (schema, _), members in groups.items():
        merged_name = feed_name(members[0][0]) + "_concat"
        status = (
            "alone"
            if len(members) == 1
            else "name_clash" if (schema, merged_name) in tables else "merged"
        )
        for name, frame in members:
            cleaned_name = name + "_cleaned"
            final_name = merged_name if status == "merged" else cleaned_name
            status_rows.append((schema, cleaned_name, status, final_name, len(frame)))
            tables[schema, final_name].append(
                frame.assign(original_table_name=cleaned_name)
                if status == "merged"
                else frame
            )
    return status_rows, tables


def expected_report(files: list[File]) -> list[tuple]:
    """Return the expected data quality report, with one row per column of each final table."""
    report_rows = []
    for table, frames in expected_consolidation(files)[1].items():
        columns = {
            name: _widen_types([value for frame in frames for value in frame[name]])
            for name in frames[0]
        }
        rows = list(zip(*columns.values()))
        for name, values in columns.items():
            non_null = [value for value in values if value is not None]
            column_type = (
                {str: "text", float: "number", datetime: "time"}[type(non_null[0])]
                if non_null
                else "empty"
            )
            has_invalid_date = any(
                re.search("-02-3[01]", str(value)) for value in non_null
            )
            counts = (
                len(rows),
                len(rows) - len(set(rows)),
                len(values) - len(non_null),
                len(set(non_null)),
            )
            report_rows.append((*table, name, column_type, *counts, has_invalid_date))
    return report_rows


def feed_name(table_name: str) -> str:
    return re.sub("[0-9]", "", table_name).rstrip("_")


def _read_file(suffix: str, content: bytes) -> pd.DataFrame:
    if suffix == "csv":
        return _infer_types(
            pd.read_csv(
                io.BytesIO(content),
                dtype=object,
                keep_default_na=False,
                encoding="utf-8-sig",
            )
        )
    if suffix == "json":
        return (
            pd.DataFrame(json.loads(content), dtype=object)
            .rename(index=int)
            .sort_index()
        )
    if suffix == "html":
        rows = re.findall("<tr>(.*?)</tr>", content.decode().split("</table>")[0], re.S)
        raw_grid = (re.findall("<t[dh][^>]*>(.*?)</t[dh]>", row, re.S) for row in rows)
        return _infer_types(
            _frame_from_grid(
                [
                    [" ".join(_strip_tags(cell).split()) for cell in row]
                    for row in raw_grid
                ]
            )
        )
    if suffix == "xlsx":
        return _frame_from_grid(_read_first_sheet(zipfile.ZipFile(io.BytesIO(content))))
    if suffix == "parquet":
        return pd.read_parquet(io.BytesIO(content)).drop(
            columns="__index_level_0__", errors="ignore"
        )
    return pickle.loads(content)


def _read_first_sheet(workbook: zipfile.ZipFile) -> list[list]:
    all_xml = "".join(workbook.read(name).decode() for name in workbook.namelist())
    rel_id = re.search('<sheet [^>]*r:id="(.*?)"', all_xml)[1]
    sheet = workbook.read(
        "xl/" + re.search(f'Id="{rel_id}"[^>]*(worksheets/.*?)"', all_xml)[1]
    ).decode()
    shared_strings = [
        _strip_tags(text) for text in re.findall("<si>(.*?)</si>", all_xml, re.S)
    ]
    parsers = {
        "": float,
        "inlineStr": str,
        "s": lambda index: shared_strings[int(index)],
    }
    cell_pattern = re.compile(r'<c r="([A-Z])\d+"(?: t="(\w+)")?>(.*?)</c>', re.S)
    rows = [
        {
            ord(letter) - ord("A"): parsers[cell_type](_strip_tags(xml))
            for letter, cell_type, xml in cell_pattern.findall(row)
        }
        for row in sheet.split("</row>")
    ]
    rows = [{i: value for i, value in row.items() if value != ""} for row in rows]
    width = max(i for row in rows for i in row) + 1
    return [[row.get(i) for i in range(width)] for row in rows if row]


def _strip_tags(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))


def _frame_from_grid(grid: list[list]) -> pd.DataFrame:
    return pd.DataFrame(
        grid[1:],
        columns=[name or f"Unnamed: {i}" for i, name in enumerate(grid[0])],
        dtype=object,
    )


def _map_columns(frame: pd.DataFrame, convert, names=None) -> pd.DataFrame:
    """Apply ``convert`` to each value in the named columns (default: all), using object dtype to avoid type inference."""
    names = frame.columns if names is None else names
    return frame.assign(
        **{
            name: pd.Series(list(map(convert, frame[name])), frame.index, object)
            for name in names
        }
    )


def _normalize_values(frame: pd.DataFrame) -> pd.DataFrame:
    def normalize(value):
        return (
            None
            if pd.isna(value)
            else value if isinstance(value, str) else float(value)
        )

    return _map_columns(frame.reset_index(drop=True), normalize)


def _infer_types(frame: pd.DataFrame) -> pd.DataFrame:
    frame = _map_columns(
        frame, lambda text: None if pd.isna(text) or text in _NULL_TOKENS else text
    )
    number_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    numeric_cols = [
        name
        for name in frame
        if all(text is None or number_pattern.fullmatch(text) for text in frame[name])
    ]
    return _map_columns(frame, lambda text: text and float(text), numeric_cols)


def _none_on_error(convert):
    def try_convert(value):
        try:
            return None if value is None else convert(value)
        except (ValueError, TypeError):
            return None

    return try_convert


def _drop_duplicates(frame: pd.DataFrame) -> pd.DataFrame:
    first_index_by_row = {}
    for row_index, *values in frame.itertuples():
        first_index_by_row.setdefault(tuple(values), row_index)
    return frame.loc[list(first_index_by_row.values())]


def _clean_operations(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.rename(columns=str.strip)
    currency_cols = [
        name for name in frame if re.search("[$€₱¥£]", "".join(map(str, frame[name])))
    ]
    frame = _drop_duplicates(
        _map_columns(
            frame,
            _none_on_error(lambda value: float(re.sub("[^0-9.]", "", str(value)))),
            currency_cols,
        )
    )
    parse_quantity = _none_on_error(
        lambda value: float(re.search(r"\d+(\.\d+)?", str(value))[0])
    )
    return _map_columns(frame, parse_quantity, {"quantity"} & set(frame)).drop(
        columns=_INDEX_COLUMN, errors="ignore"
    )


def _clean_default(frame: pd.DataFrame) -> pd.DataFrame:
    def parse_timestamp(text: str) -> datetime:
        date_format = ("%m/%d/%Y" if "/" in text else "%Y-%m-%d") + (
            " %H:%M:%S" if ":" in text else ""
        )
        return datetime.strptime(text.replace("T", " "), date_format)

    frame = _drop_duplicates(frame.drop(columns=_INDEX_COLUMN, errors="ignore"))
    date_cols = [name for name in frame if "date" in name.lower()]
    text_cols = [
        name
        for name in frame
        if name not in date_cols and not any(isinstance(v, float) for v in frame[name])
    ]
    filled = _map_columns(
        frame, lambda text: "UNKNOWN" if text is None else text, text_cols
    )
    return _map_columns(filled, _none_on_error(parse_timestamp), date_cols).rename(
        columns=str.upper
    )


def _widen_types(values: list) -> list:
    if not any(isinstance(value, str) for value in values):
        return values
    return [
        repr(value).removesuffix(".0") if isinstance(value, float) else value
        for value in values
    ]
