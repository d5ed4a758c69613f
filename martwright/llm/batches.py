"""Utilities for passing texts and models to Python workers in size-bounded batches."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.corpus import repartition_small_corpus, text_or_empty

MAX_SLICE_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"

Batches = Iterator[pa.RecordBatch]


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as the value."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value) -> Broadcast:
    """Broadcast a size-bounded value to every executor. Python workers cache their copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns, casting them to ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def select_keyed_texts(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Select ``doc_id`` (or ``key`` aliased to it) and a non-null ``text`` with invalid UTF-8 replaced."""
    key = F.col("doc_id").cast("bigint") if key is None else key
    return repartition_small_corpus(docs).select(
        key.alias("doc_id"), _valid_utf8_text().alias("text")
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int,
    key: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to slices of ``select_keyed_texts``, returning ``doc_id`` and its output columns per row."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for ids, texts in iter_text_slices(batches, slice_bytes):
            yield ids, *func(texts)

    keyed_df = select_keyed_texts(docs, key)
    return map_batches(
        keyed_df,
        process_partition,
        f"doc_id {dict(keyed_df.dtypes)['doc_id']}, {schema}",
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray], slice_bytes: int
) -> DataFrame:
    """Return the documents whose text satisfies ``predicate``, preserving all columns.

    Only the text column is sent to Python, and only a boolean mask is returned.
    """
    _limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (texts,) in iter_text_slices(
            (pa.record_batch({"text": column}) for column in columns), slice_bytes
        ):
            yield pa.array(predicate(texts))
        _release_unused_memory()

    # Mark the UDF as nondeterministic so that Spark does not push the filter below the repartition.
    return repartition_small_corpus(docs).where(
        predicate_udf.asNondeterministic()(_valid_utf8_text())
    )


def iter_text_slices(batches: Batches, slice_bytes: int) -> Iterator[list[pa.Array]]:
    """Yield the columns of ``select_keyed_texts`` batches in slices of about ``slice_bytes`` of text.

    A text that exceeds the limit gets its own slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + slice_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(int(rows_within_limit), 1), MAX_SLICE_ROWS)
            yield batch.slice(start, num_rows).columns
            start += num_rows


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap, so Spark's default of 64 MB is far too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so that a reused worker does not hold its peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
