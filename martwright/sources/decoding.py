"""Decode files with different formats and schemas in a single Spark job.

Spark's built-in readers require either a common schema or one job per file. Here each task decodes
the files in its partition and emits their rows as arrays of cells, which all downstream steps
process in the JVM.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.frames import repartition_if_small
from martwright.functions.cells import EMPTY, MIXED, NUMBER, TEXT
from martwright.sources import columns, formats
from martwright.sources.columns import interleave_columns, encodable, texts_and_numbers
from martwright.sources.formats import DECODERS, MOST_WHOLE_BYTES, read_all_bytes
from martwright.sources.landing import LANDING_SCHEMA
from martwright.storage.task_files import open_file

ALL_SUFFIXES = tuple(DECODERS)
PICKLE_SUFFIXES = ("pickle", "pkl")

# Each file produces one metadata record (row_no 0) and one record per data row.
FILE_RECORD_FILTER = "row_no = 0"
DATA_ROW_FILTER = "row_no > 0"
_RECORD_SCHEMA = """
    file_path string, row_no bigint, cells array<struct<name string, text string, number double>>,
    modified_at timestamp_ntz, columns array<struct<name string, kind string>>, row_count bigint, error string
"""
_RECORDS_PER_BATCH = 10_000

# Pickle the decoder modules by value so that executors do not need this package installed.
for module in (columns, formats, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)


def is_landing_file(suffixes: Sequence[str]) -> Column:
    """Return a predicate matching files directly in a department folder with one of the suffixes (case-sensitive)."""
    return F.col("file_path").rlike(rf"\A[^/]*/[^/]*\.({'|'.join(suffixes)})\z")


def decode_files(
    files: DataFrame,
    suffixes: Sequence[str],
    *,
    allow_pickle: bool = False,
    as_written: bool = False,
    with_rows: Column | bool = True,
) -> DataFrame:
    """Decode the landing files that have one of the suffixes into file metadata records and data rows.

    A metadata record has ``columns`` and ``row_count`` if the file was read, ``error`` if it was
    unreadable, and none of these if it was skipped. Data rows are emitted only for files where
    ``with_rows`` is true. With ``as_written``, numeric values in untyped formats are kept as strings.
    Unpickling can execute arbitrary code, so requesting a pickle suffix raises ``PermissionError``
    unless the caller marks the source as trusted with ``allow_pickle``.
    """
    if not allow_pickle and set(suffixes) & set(PICKLE_SUFFIXES):
        raise PermissionError(
            "pickles can run code when read; pass allow_pickle=True if you trust their origin"
        )
    origin = F.when(
        is_landing_file(suffixes),
        F.col("content" if "content" in files.columns else "location"),
    )
    input_df = files.select(
        "file_path",
        "modified_at",
        origin.alias("origin"),
        F.lit(with_rows).alias("with_rows"),
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    decode_file = partial(
        _decode_file_records, schema=to_arrow_schema(schema), as_written=as_written
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            decoded
            for batch in batches
            for file in batch.to_pylist()
            for decoded in decode_file(**file)
        )

    return repartition_if_small(input_df, "file_path").mapInArrow(
        decode_partition, schema
    )


def pack_files(files: DataFrame) -> DataFrame:
    """Load a directory's files into landing table rows. Unsupported or oversized files get empty content."""
    decodable_location = F.when(
        is_landing_file(ALL_SUFFIXES) & (F.col("length") <= MOST_WHOLE_BYTES),
        F.col("location"),
    )
    schema = to_arrow_schema(StructType.fromDDL(LANDING_SCHEMA))

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [{**file, "content": _read_content(file["location"] or b"")}], schema
            )

    return repartition_if_small(
        files.withColumn("location", decodable_location), "file_path"
    ).mapInArrow(load_partition, LANDING_SCHEMA)


def deduplicate_headers(names: Iterable[str]) -> list[str]:
    """Make headers unique by appending ``.1``, ``.2`` and so on to duplicates."""
    duplicate_counts = {}
    for name in map(encodable, names):
        candidate = name
        while candidate in duplicate_counts:
            duplicate_counts[name] += 1
            candidate = f"{name}.{duplicate_counts[name]}"
        duplicate_counts[candidate] = 0
    return list(duplicate_counts)


def describe_error(error: Exception) -> str:
    """Format an exception as the error message for an unreadable file."""
    return encodable(f"{type(error).__name__}: {error}")


def _read_content(origin: bytes | str) -> bytes:
    if isinstance(origin, bytes):
        return origin
    with open_file(origin) as file:
        return read_all_bytes(file)


def _decode_file_records(
    file_path: str,
    modified_at,
    origin: bytes | str | None,
    with_rows: bool,
    schema: pa.Schema,
    as_written: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one file's data rows and metadata record. If any part fails to decode, no data rows are emitted."""
    file_record = {"file_path": file_path, "row_no": 0, "modified_at": modified_at}
    if origin is not None:
        try:
            table = DECODERS[file_path.rpartition(".")[2]](
                _read_content(origin), as_written=as_written
            )
            typed_columns = dict(
                zip(
                    deduplicate_headers(table.names),
                    map(texts_and_numbers, table.columns),
                )
            )
        except Exception as error:
            file_record["error"] = describe_error(error)
        else:
            file_record["row_count"] = table.row_count
            file_record["columns"] = [
                (name, _infer_column_kind(*values))
                for name, values in typed_columns.items()
            ]
            for start in range(
                0, table.row_count if with_rows else 0, _RECORDS_PER_BATCH
            ):
                yield _build_data_batch(
                    file_path,
                    typed_columns,
                    start,
                    min(start + _RECORDS_PER_BATCH, table.row_count),
                    schema,
                )
    yield pa.RecordBatch.from_pylist([file_record], schema)


def _build_data_batch(
    file_path: str,
    typed_columns: dict[str, tuple],
    start: int,
    end: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    row_count = end - start
    cell_type = schema.field("cells").type.value_type
    cells_by_column = [
        pa.StructArray.from_arrays(
            [pa.repeat(name, row_count), texts[start:end], numbers[start:end]],
            fields=list(cell_type),
        )
        for name, (texts, numbers) in typed_columns.items()
    ]
    offsets = np.arange(row_count + 1, dtype=np.int32) * len(typed_columns)
    cells = pa.ListArray.from_arrays(
        offsets,
        (
            interleave_columns(cells_by_column, row_count)
            if typed_columns
            else pa.array([], cell_type)
        ),
    )
    data_arrays = [
        pa.repeat(file_path, row_count),
        pa.array(np.arange(start, end) + 1),
        cells,
    ]
    return pa.record_batch(
        [
            *data_arrays,
            *(pa.nulls(row_count, dtype) for dtype in schema.types[len(data_arrays) :]),
        ],
        schema=schema,
    )


def _infer_column_kind(texts: pa.Array, numbers: pa.Array) -> str:
    has_number = numbers.null_count < len(numbers)
    if texts.null_count == len(texts) or (
        has_number and not texts.filter(numbers.is_null()).drop_null()
    ):
        return NUMBER if has_number else EMPTY
    return MIXED if has_number else TEXT


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the many small batches produced by small files into fewer, larger ones."""
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        if (row_count := row_count + len(batch)) >= _RECORDS_PER_BATCH:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)
