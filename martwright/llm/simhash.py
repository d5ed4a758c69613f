"""Near-duplicate text detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is represented by its Hamming distances to a fixed set of pivot fingerprints.
By the triangle inequality, a pair that differs by more than the maximum distance in any coordinate
cannot match. Those pairs are pruned, and the remaining candidates are verified by exact Hamming distance.

The same table partitions the search. Pivots are grouped into families whose members differ only within
one subset of bits (a zone), and zones are chosen so that every matching pair is identical in at least
one zone. The pair's distances to that family then differ by a constant, so both fingerprints hash to
the same bucket (a cell). Cells can therefore be searched independently without missing any matches.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.batches import Batches, map_batches, map_texts
from martwright.llm.corpus import identity, exclude_documents
from martwright.llm.linking import (
    UnionFind,
    Tiling,
    assign_component_ids,
    iter_complete_tiles,
)
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import spilled

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")
# Text chunk size, small enough that per-bit shingle counts fit in a uint16.
_STRETCH_BYTES = 1 << 16
_SLICE_BYTES = 4 << 20
_PIVOT_SEED = 1
_CELL_ROWS = 64
_MAX_ZONE_WIDTH = 3
_COORDINATE_BATCH_SIZE = 12


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words hashes to 0.
    """
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, key: Column | None = None
) -> DataFrame:
    """Return ``doc_id`` (or ``key`` aliased as ``doc_id``) and the ``fingerprint`` of each full ``text``."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint bigint", _SLICE_BYTES, key)


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each ``doc_id`` and ``text`` row.

    Null, empty and blank texts have fingerprint 0, which is matched like any other value. See
    ``cluster_fingerprints`` for details.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Different texts with the same id are separate documents, with ties broken by text hash. A null-id document
    is kept only if its component has no non-null id. Rows with the same id and text are kept or dropped together.
    """
    clustered = cluster_fingerprints(
        compute_fingerprints(docs, shingle_words, identity()), max_distance
    )
    return exclude_documents(
        docs,
        clustered.filter("doc_id != component_id").selectExpr("doc_id as identity"),
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    *,
    cell_rows: float = _CELL_ROWS,
    tile_rows: int = 1024,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to ``doc_id`` and ``fingerprint`` rows.

    Fingerprints match if their Hamming distance is at most ``max_distance``. They are deduplicated before
    the search, and duplicate rows get the same result. Null ids are ignored when labelling components, so a
    component with only null ids has a null ``component_id``. A null fingerprint matches nothing.

    ``cell_rows`` is the target mean cell size, and cells larger than ``tile_rows`` are split across
    multiple tasks. Neither setting affects the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    fingerprints = spilled(fingerprints.selectExpr("doc_id", "fingerprint as node"))
    nodes = spilled(
        fingerprints.filter("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    )
    families, tiling = _choose_index_layout(nodes, max_distance, cell_rows, tile_rows)
    search = partial(
        _search_tiles, pivots=_interleave_pivots(families), max_distance=max_distance
    )
    forest_edges = map_batches(tiling.rows(), search, "node bigint, root bigint")
    component_lookup = spilled(
        nodes.join(assign_component_ids(nodes, forest_edges), "node", "left")
        .filter("copies > 1 or component_id is not null")
        .selectExpr("node", "coalesce(component_id, least_id) as component_id")
    )
    return lookup_join(fingerprints, component_lookup, ["node"]).selectExpr(
        "doc_id",
        "node as fingerprint",
        "coalesce(component_id, doc_id) as component_id",
    )


def build_pivot_families(max_distance: int, width: int) -> list[np.ndarray]:
    """Build one pivot family for each zone of ``width`` bit segments.

    The bits are split into ``max_distance + width`` segments, and every combination of ``width`` segments is
    a zone. By the pigeonhole principle, a matching pair is identical in at least one zone.
    """
    segments = np.array_split(
        np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64),
        max_distance + width,
    )
    rng = np.random.default_rng(_PIVOT_SEED)
    families = []
    for zone in map(np.concatenate, combinations(segments, width)):
        random_bits = rng.integers(
            1 << _FINGERPRINT_BITS, size=len(zone) // 2 + 2, dtype=np.uint64
        )
        families.append(random_bits[0] ^ (random_bits[1:] & zone.sum()))
    return families


def compute_hamming_distances(
    fingerprints: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)


def _iter_shingles_by_chunk(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield each shingle once, splitting one chunk at a time because word lists use far more memory than raw text."""
    words, start, is_short_text = [], 0, True
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _STRETCH_BYTES)
        end = boundary.start() if boundary else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= width:
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
            words, is_short_text = words[len(words) - width + 1 :], False
    if words and is_short_text:
        yield [b" ".join(words)]


def _choose_index_layout(
    nodes: DataFrame, max_distance: int, cell_rows: float, tile_rows: int
) -> tuple[list[np.ndarray], Tiling]:
    """Choose the narrowest zones that keep cells small enough. Wider zones give smaller cells but more families.

    Cells grow with the number of fingerprints and are skewed by dense clusters of near-duplicates. Such a
    cluster varies in few bits, so wider zones split it up, whereas tiling cost is quadratic in its size.
    """
    num_nodes = nodes.count()
    for width in range(1, _MAX_ZONE_WIDTH + 1):
        if width < _MAX_ZONE_WIDTH and num_nodes > cell_rows * 2 ** (
            _FINGERPRINT_BITS * width / (max_distance + width)
        ):
            continue
        families = build_pivot_families(max_distance, width)
        buckets_sql = f"explode(array({', '.join(map(_cell, families))})) as bucket"
        tiling = Tiling(nodes.selectExpr("node", buckets_sql), tile_rows)
        if (tiling.extra_rows or 0) <= 2 * len(families) * num_nodes:
            break
    return families, tiling


def _cell(family: np.ndarray) -> str:
    """Build the SQL bucket key: a hash of the distances to a family's pivots, relative to the first distance."""
    base_distance, *other_distances = (
        f"bit_count(node ^ {pivot}L)" for pivot in family.view(np.int64)
    )
    return f"xxhash64('{family[0]}', {', '.join(f'{distance} - {base_distance}' for distance in other_distances)})"


def _interleave_pivots(families: Sequence[np.ndarray]) -> np.ndarray:
    """Interleave the families' pivots round-robin, since uncorrelated pivots prune the most candidates."""
    index_in_family = np.concatenate([np.arange(len(family)) for family in families])
    return np.concatenate(families)[np.argsort(index_in_family, kind="stable")]


def _search_tiles(
    batches: Batches, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    for rows, offsets in iter_complete_tiles(batches):
        nodes = rows["node"].to_numpy()
        sides = rows["side"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        union_find = UnionFind(nodes)
        distances = compute_hamming_distances(fingerprints, pivots)
        coordinate_batches = [
            distances[:, start : start + _COORDINATE_BATCH_SIZE].copy()
            for start in range(0, len(pivots), _COORDINATE_BATCH_SIZE)
        ]
        for left, right in _iter_candidate_pairs(
            distances[:, 0], offsets, max_distance
        ):
            is_candidate = sides[left] + sides[right] == 0
            for coordinates in coordinate_batches:
                left = left[is_candidate]
                right = right[is_candidate]
                is_candidate = (
                    np.abs(coordinates[left] - coordinates[right]).max(axis=1)
                    <= max_distance
                )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
        roots = union_find.roots()
        yield union_find.nodes[union_find.nodes != roots], roots[
            union_find.nodes != roots
        ]


def _iter_candidate_pairs(
    coordinate: np.ndarray, offsets: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile row pairs within ``reach`` on one coordinate: adjacent in sort order first, then two apart, etc."""
    sort_keys = (
        np.repeat(np.arange(len(offsets) - 1) * 2 * _FINGERPRINT_BITS, np.diff(offsets))
        + coordinate
    )
    order = np.argsort(sort_keys, kind="stable")
    window_ends = np.searchsorted(sort_keys[order], sort_keys[order] + reach, "right")
    active, step = np.arange(len(order)), 1
    while len(active := active[active + step < window_ends[active]]):
        yield order[active], order[active + step]
        step += 1
