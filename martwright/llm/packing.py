"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task packs its own partition, so there is no shuffle and a retried task replaces only its own
sequences. The trade-off is roughly one partially filled sequence per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    MAX_SLICE_ROWS,
    Batches,
    broadcast,
    select_keyed_texts,
    map_batches,
    lengths_to_offsets,
    iter_text_slices,
)
from martwright.llm.tokenizing import SLICE_BYTES, TextEncoder, pack_ids
from martwright.storage.scratch import spilled

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
_SEQUENCE_BITS = 33


class BestFitPacker:
    """Online bin packer that places each item in the open bin with the tightest fit.

    Open bins are indexed by free space, and a bitset tracks which free-space values are available,
    so the best fit is the lowest set bit at or above the item's length. If no bin fits and the
    ``open_bins`` limit is reached, the fullest bin is closed to make room for a new one.
    """

    def __init__(self, capacity: int, open_bins: int):
        if capacity < 1 or open_bins < 1:
            raise ValueError("capacity and open_bins must be positive")
        self.capacity = capacity
        self.bins = 0
        self._vacancies = open_bins
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item of length 1 to ``capacity`` and return its zero-based bin index and offset in that bin."""
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_index = self._take(free_space)
        else:
            if not self._vacancies and length < self.capacity:
                self._take(_lowest_set_bit(self._bitset))
            bin_index, free_space = self.bins, self.capacity
            self.bins += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_index)
            self._bitset |= 1 << remaining
            self._vacancies -= 1
        return bin_index, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return self._by_free[free_space].pop()


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    *,
    open_bins: int = 4096,
    lookahead_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` rows and assign the resulting pieces to sequences.

    Only documents longer than ``capacity`` tokens are split, into full-length pieces plus a remainder.
    Returns one row per piece with its ``doc_id``, ``piece`` index, ``start`` and ``length`` in the document,
    packed token ``ids``, ``sequence_id`` and ``offset`` in that sequence. Sequences have no gaps.

    Null or empty text encodes to just the end-of-text token. Every row is packed, even if its id is null
    or duplicated. Pieces in each ``lookahead_bytes`` window are placed longest first, with ties in input
    order, so that short pieces fill the remaining space.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    pack = partial(
        _pack_partition,
        encoder=broadcast_encoder,
        capacity=capacity,
        open_bins=open_bins,
        lookahead=lookahead_bytes,
    )
    base_sequence_id = F.shiftleft(
        F.spark_partition_id().cast("bigint"), _SEQUENCE_BITS
    )
    pieces = map_batches(select_keyed_texts(docs), pack, _PIECES_SCHEMA)
    return pieces.withColumn("sequence_id", base_sequence_id + F.col("sequence_id"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Pieces are materialized before the shuffle. A retried packing task may receive its rows in a different
    order, and combining output from both attempts would drop some pieces and duplicate others.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        spilled(pieces.select("sequence_id", "offset", "doc_id", "ids"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def _pack_partition(
    batches: Batches, encoder: Broadcast, capacity: int, open_bins: int, lookahead: int
) -> Iterator[list]:
    packer = BestFitPacker(capacity, open_bins)
    piece_batches = (
        _split_into_pieces(doc_ids, *encoder.value.encode(texts), capacity)
        for doc_ids, texts in iter_text_slices(batches, SLICE_BYTES)
    )
    for pieces in _iter_lookahead_windows(piece_batches, lookahead):
        lengths = pieces["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(order), 2), np.int64)
        placements[order] = list(map(packer.place, lengths[order].tolist()))
        pieces = pieces.append_column("sequence_id", [placements[:, 0]])
        for batch in pieces.append_column("offset", [placements[:, 1]]).to_batches(
            MAX_SLICE_ROWS
        ):
            yield batch.columns


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    piece_offsets = np.append(offsets[doc_index] + piece_index * capacity, offsets[-1])
    columns = [
        doc_ids.take(doc_index),
        piece_index,
        piece_index * capacity,
        np.diff(piece_offsets),
        pack_ids(token_ids, piece_offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _iter_lookahead_windows(batches: Batches, window_bytes: int) -> Iterator[pa.Table]:
    window, buffered_bytes = [], 0
    for batch in batches:
        window.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= window_bytes:
            yield pa.Table.from_batches(window)
            window, buffered_bytes = [], 0
    if window:
        yield pa.Table.from_batches(window)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
