"""Binary storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression prevents random access. A
shared dictionary gives per-document frames the ratio of block compression. The directory layout is:

    dictionary      trained on the serialized token ids of a sample of the documents
    shards/*.bin    a magic number and the dictionary's SHA-256, then one frame per document
    index/          Parquet: doc_id, start, n_tokens, shard, and the frame's offset and length
    manifest.json   the hashes, the token id width and the ordered shard list; written last

Documents are sorted by id across shards. Each task attempt writes to a unique file name, and only
successful attempts are listed in the manifest, so executor failures cannot corrupt a store.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.llm.batches import (
    Batches,
    broadcast,
    select_keyed_texts,
    map_batches,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
    to_utf8_buffer,
)
from martwright.llm.corpus import sample_texts
from martwright.llm.tokenizing import SLICE_BYTES, TextEncoder, pack_ids
from martwright.session import get_shuffle_partitions
from martwright.storage.files import Location
from martwright.storage.scratch import spilled
from martwright.storage.task_files import resolve_filesystem

_MAGIC = b"MWTOKEN1"
_MAX_SAMPLE_TOKENS = 2048
_MIN_SHARD_DOCUMENTS = 1000
_READ_BYTES = 2 << 20


class TokenStore:
    """Reader for a fully written token store. Verifies the dictionary's checksum on open."""

    def __init__(self, spark: SparkSession, folder: str):
        location = Location(spark, folder)
        self.spark = spark
        self.folder = location.qualified()
        self.manifest = (location / "manifest.json").read_json()
        fs, path = resolve_filesystem(f"{self.folder}/dictionary")
        with fs.open_input_stream(path) as file:
            self.dictionary = file.read()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {folder} is not the one it was written with"
            )

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and packed ``ids`` for documents whose index rows match the filter.

        ``start`` is the total token count of all preceding documents. Only matching frames are fetched.
        """
        shard_paths = [
            f"{self.folder}/shards/{shard['file']}" for shard in self.manifest["shards"]
        ]
        index_df = (
            self.index()
            .filter(where)
            .repartitionById(max(len(shard_paths), 1), "shard")
        )
        store_bc = broadcast(self.spark, (shard_paths, self.dictionary))
        read_fn = partial(
            _read_frames, store=store_bc, id_bytes=self.manifest["id_bytes"]
        )
        sorted_df = index_df.sortWithinPartitions("shard", "offset")
        return map_batches(
            sorted_df, read_fn, "doc_id bigint, start bigint, ids binary"
        )


def write_token_store(
    docs_df: DataFrame,
    encoder: TextEncoder,
    folder: str,
    *,
    shards: int | None = None,
    sample_documents: int = 2000,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
) -> TokenStore:
    """Tokenize ``(doc_id, text)`` rows and write a store to a new folder accessible to all executors.

    Null or empty text is encoded as just the end token. Duplicate rows are kept and stored adjacently,
    and rows with a null id come last. Empty input produces a store with no shards.

    The dictionary is trained on at most ``sample_documents`` documents. The shard count defaults to the
    number of shuffle partitions, or fewer for a small corpus. Only compressed frames are shuffled.
    """
    spark = docs_df.sparkSession
    location = Location(docs_df.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    folder = location.qualified()
    encoder_bc = broadcast(spark, encoder)
    dictionary = _train_dictionary(
        sample_texts(docs_df, sample_documents), encoder_bc, dictionary_bytes, level
    )
    fs, path = resolve_filesystem(folder)
    fs.create_dir(f"{path}/shards")
    with fs.open_output_stream(f"{path}/dictionary") as file:
        file.write(dictionary)

    bounds = _compute_shard_bounds(docs_df, shards)
    compress_fn = partial(
        _compress_documents,
        encoder=encoder_bc,
        plan=broadcast(spark, (dictionary, bounds)),
        level=level,
    )
    frames_df = map_batches(
        select_keyed_texts(docs_df),
        compress_fn,
        "doc_id bigint, part int, n_tokens bigint, frame binary",
    )
    frames_df = frames_df.repartitionById(len(bounds) + 1, "part").sortWithinPartitions(
        F.asc_nulls_last("doc_id"), "frame"
    )
    write_fn = partial(_write_shard, folder=folder, header=_build_header(dictionary))
    entry_schema = "doc_id bigint, part int, n_tokens bigint, file string, before bigint, offset bigint, length bigint"
    shard_metadata = _write_index(
        spilled(map_batches(frames_df, write_fn, entry_schema)), folder
    )

    (location / "manifest.json").create_json(
        {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": encoder.sha256,
            "id_bytes": encoder.id_bytes,
            "end_id": encoder.end_id,
            "shards": shard_metadata,
        }
    )
    return TokenStore(spark, folder)


def _train_dictionary(
    sample_df: DataFrame, encoder: Broadcast, dictionary_bytes: int, level: int
) -> bytes:
    """Train a zstandard dictionary, capping the tokens per document so long documents do not dominate."""

    def serialize(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        return [
            [
                ids[start:end][-_MAX_SAMPLE_TOKENS:].tobytes()
                for start, end in pairwise(offsets)
            ]
        ]

    samples = (
        map_texts(sample_df, serialize, "ids binary", SLICE_BYTES)
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can hold arbitrary bytes.
        return b"".join([bytes(8), *samples])[:dictionary_bytes]


def _compute_shard_bounds(docs_df: DataFrame, shards: int | None) -> np.ndarray:
    """Return the minimum ``doc_id`` of every shard after the first, reading only the id column."""
    ids_df = docs_df.select(F.col("doc_id").cast("bigint")).dropna()
    shards = shards or min(
        get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(ids_df.count() / _MIN_SHARD_DOCUMENTS),
    )
    partitioned_df = ids_df.repartitionByRange(max(shards, 1), "doc_id").withColumn(
        "range", F.spark_partition_id()
    )
    return np.array(
        sorted(
            min_id
            for _, min_id in partitioned_df.groupBy("range").min("doc_id").collect()
        )[1:],
        np.int64,
    )


def _compress_documents(
    batches: Batches, encoder: Broadcast, plan: Broadcast, level: int
) -> Iterator[tuple]:
    dictionary, bounds = plan.value
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for doc_ids, texts in iter_text_slices(batches, SLICE_BYTES):
        ids, offsets = encoder.value.encode(texts)
        partition_ids = np.searchsorted(
            bounds, doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(), "right"
        )
        frames = [
            compressor.compress(ids[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        yield doc_ids, partition_ids, np.diff(offsets), frames


def _write_shard(batches: Batches, folder: str, header: bytes) -> Iterator[list]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"{first_batch['part'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    fs, path = resolve_filesystem(f"{folder}/shards/{filename}")
    with fs.open_output_stream(path) as file:
        token_count, position = 0, file.write(header)
        for batch in chain([first_batch], batches):
            content, offsets = to_utf8_buffer(batch["frame"])
            token_offsets = token_count + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            yield [
                *batch.columns[:3],
                [filename] * len(batch),
                token_offsets[:-1],
                position + offsets[:-1],
                np.diff(offsets),
            ]
            token_count, position = token_offsets[-1], position + file.write(content)


def _write_index(entries_df: DataFrame, folder: str) -> list[dict]:
    """Write the index with each document's global token offset. Collects and returns one row per shard."""
    totals_df = entries_df.groupBy("part", "file").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    shards = sorted(totals_df.collect())
    starts = accumulate((shard.tokens for shard in shards), initial=0)
    offset_rows = (
        (shard.part, shard_id, start)
        for shard_id, (shard, start) in enumerate(zip(shards, starts))
    )
    offsets_df = F.broadcast(
        create_literal_df(
            entries_df.sparkSession, offset_rows, "part int, shard int, earlier bigint"
        )
    )
    index_df = entries_df.join(offsets_df, "part").selectExpr(
        "doc_id", "earlier + before as start", "n_tokens", "shard", "offset", "length"
    )
    index_df.write.parquet(f"{folder}/index")
    return [
        {"file": shard.file, "documents": shard.documents, "tokens": shard.tokens}
        for shard in shards
    ]


def _read_frames(batches: Batches, store: Broadcast, id_bytes: int) -> Iterator[tuple]:
    """Read and decompress frames, coalescing contiguous ones into range reads of a few megabytes."""
    shard_paths, dictionary = store.value
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "length")
        )
        run_starts = find_run_starts(
            shards, offsets - lengths_to_offsets(lengths)[:-1], offsets // _READ_BYTES
        )
        for run_start, run_end in pairwise([*run_starts, len(batch)]):
            fs, path = resolve_filesystem(shard_paths[shards[run_start]])
            frame_offsets = lengths_to_offsets(lengths[run_start:run_end])
            with fs.open_input_file(path) as file:
                if file.read(len(header)) != header:
                    raise ValueError(f"{path} was not written with this dictionary")
                content = file.read_at(int(frame_offsets[-1]), int(offsets[run_start]))
            documents = [
                decompressor.decompress(content[start:end])
                for start, end in pairwise(frame_offsets)
            ]
            ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}")
            packed = pack_ids(
                ids,
                lengths_to_offsets(np.fromiter(map(len, documents), np.int64))
                // id_bytes,
            )
            yield batch["doc_id"][run_start:run_end], batch["start"][
                run_start:run_end
            ], packed


def _build_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()
