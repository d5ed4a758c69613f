"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is represented by its nearest pivots, in order, and added to the inverted lists of those
pivots. Vectors that share enough pivots become candidate pairs, which are verified by exact cosine
similarity. See Tellez et al., "Succinct nearest neighbor search" (2013), for the index.

Pivots are seeded Gaussian points, ranked by inner product. The probability of finding a pair therefore
depends only on its angle, not on the dimension, the number of vectors or how they are clustered.

Each vector appears in dozens of lists, so postings hold only its pivots and a 32-byte sketch of its
direction. The search has two passes: the first filters candidates by sketch distance, and the second
joins the full vectors to the remaining postings only and computes the cosines.

A dense cluster of near-duplicates would produce a quadratic number of pairs in its lists. However, by
the triangle inequality, all vectors within half the threshold angle of a centre are linked to each other.
Links within such a clique are counted in aggregate, and its members are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    lengths_to_offsets,
    to_utf8_buffer,
)
from martwright.llm.corpus import sample_by_id
from martwright.llm.linking import (
    UnionFind,
    Tiling,
    by_tile,
    assign_component_ids,
    iter_complete_tiles,
)
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import release_spilled, spilled

_BLOCK_ROWS = 128
_ROUNDING_MARGIN = 1e-9
_SKETCH_BITS = 256
# False negative rate of the sketch filter for a pair exactly at the threshold. It is far lower for closer pairs.
_SKETCH_MISS_PROBABILITY = 1e-6
_SHORTLIST_SCHEMA = (
    "node bigint, ranks bigint, bucket bigint, tile bigint, side tinyint"
)
_FOREST_SCHEMA = "node bigint, root bigint, links bigint"
_IS_FINITE_NONZERO_VECTOR = """
    forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)
"""


@dataclass(frozen=True)
class PivotIndex:
    """Configuration of the pivot-permutation index.

    ``pivots`` is the total number of pivots, ``nearest`` is the number that represent each vector,
    and ``shared`` is the number that a candidate pair must have in common.

    The defaults give 99% recall at a cosine of 0.9 and near-perfect recall for closer pairs. For a
    lower threshold, reduce ``pivots`` or ``shared``.
    """

    pivots: int = 4096
    nearest: int = 14
    shared: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.shared <= self.nearest <= min(self.pivots, 63):
            raise ValueError(
                "need 1 <= shared <= nearest <= pivots, and at most 63 nearest"
            )

    def points(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimension]).standard_normal(
            (dimension, self.pivots), np.float32
        )

    def permutations(self, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        similarities = _rescale(vectors).astype(np.float32) @ points
        top_k = np.argpartition(similarities, -self.nearest, axis=1)[:, -self.nearest :]
        return np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(similarities, top_k, 1), axis=1), 1
        )

    def planes(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimension, 1]).standard_normal(
            (dimension, _SKETCH_BITS), np.float32
        )

    def sketches(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash sketch as packed bits, with one sign bit per hyperplane."""
        return np.packbits(_rescale(vectors).astype(np.float32) @ planes > 0, axis=1)

    def pivots_per_list(self, num_vectors: int, tile_rows: int) -> int:
        """Return the number of pivots per inverted list key that minimizes the shuffle size.

        Keys with more pivots need more postings, but keep lists short that would otherwise be split
        into many tiles. The choice does not affect the candidate pairs.
        """

        def estimate_shuffle_cost(key_size: int) -> float:
            num_postings = math.comb(self.nearest, key_size)
            return num_postings * max(
                1,
                num_vectors
                * num_postings
                / math.comb(self.pivots, key_size)
                / tile_rows,
            )

        return min(range(1, self.shared + 1), key=estimate_shuffle_cost)


def max_sketch_distance(min_cosine: float) -> int:
    """Return the maximum Hamming distance allowed between the sketches of a linked pair.

    A random hyperplane separates a pair with probability angle / pi.
    """
    flip_prob = math.acos(min(min_cosine, 1 - _ROUNDING_MARGIN)) / math.pi
    binomial_pmf = (
        math.comb(_SKETCH_BITS, distance)
        * flip_prob**distance
        * (1 - flip_prob) ** (_SKETCH_BITS - distance)
        for distance in range(_SKETCH_BITS)
    )
    return sum(cdf < 1 - _SKETCH_MISS_PROBABILITY for cdf in accumulate(binomial_pmf))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    index: PivotIndex = PivotIndex(),
    *,
    tile_rows: int = 1024,
    pivots_per_list: int | None = None,
    sample_vectors: int = 2048,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    and neither are vectors of different dimensions. Identical vectors, including duplicate rows, are
    deduplicated before the search and are all linked to each other. A null id is never chosen as a
    component id.

    Inverted lists longer than ``tile_rows`` are split across tasks, and dense clusters of that size are
    detected from a sample of at most ``sample_vectors``. Neither these settings nor ``pivots_per_list``,
    which by default is chosen from the number of vectors, can reduce recall.
    """
    embedding_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = vectors.selectExpr(
        "cast(vec_id as bigint) as vec_id",
        f"cast(embedding as {embedding_type}) as embedding",
    )
    df = df.selectExpr(
        "vec_id", f"if({_IS_FINITE_NONZERO_VECTOR}, embedding, null) as embedding"
    )
    distinct_df = (
        df.filter("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    centres = _find_dense_cluster_centres(df, min_cosine, tile_rows, sample_vectors)
    add_signatures = partial(
        _compute_signatures,
        index=index,
        centres=broadcast(vectors.sparkSession, centres),
        min_cosine=half_angle_cosine,
    )
    base_schema = (
        f"embedding {embedding_type}, least_id bigint, copies bigint, node bigint"
    )
    nodes = spilled(
        map_batches(
            distinct_df,
            add_signatures,
            f"{base_schema}, pivots array<int>, sketch binary, clique bigint",
        )
    )

    postings = _postings(
        nodes, index, pivots_per_list or index.pivots_per_list(nodes.count(), tile_rows)
    )
    thresholds = {"shared": index.shared, "reach": max_sketch_distance(min_cosine)}
    shortlist = spilled(
        map_batches(
            Tiling(postings, tile_rows).rows(),
            partial(_shortlist_postings, **thresholds),
            _SHORTLIST_SCHEMA,
        )
    )
    verify = partial(_verify_candidates, **thresholds, min_cosine=min_cosine)
    verified_edges = map_batches(
        by_tile(shortlist.join(nodes.drop("least_id"), "node")), verify, _FOREST_SCHEMA
    )
    forests = spilled(
        verified_edges.union(_build_clique_edges(nodes)) if centres else verified_edges
    )
    release_spilled(shortlist)
    linked_nodes = (
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(assign_component_ids(nodes, forests), "node")
    )
    duplicates = spilled(
        nodes.join(linked_nodes, "node", "left")
        .selectExpr(
            "embedding",
            "copies - 1 + zeroifnull(links) as n_links",
            "nvl(component_id, least_id) as least",
        )
        .filter("n_links > 0")
    )
    return lookup_join(df, duplicates, ["embedding"]).selectExpr(
        "vec_id",
        "zeroifnull(n_links) as n_links",
        "nvl(least, vec_id) as component_id",
        "least is null or least <=> vec_id as kept",
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_dense_cluster_centres(
    df: DataFrame, min_cosine: float, cluster_rows: int, sample_size: int
) -> dict[int, np.ndarray]:
    """Return, by dimension, the unit centres of clusters estimated from a sample to exceed ``cluster_rows``."""
    sample = (
        sample_by_id(df, sample_size, "vec_id")
        .toArrow()["embedding"]
        .combine_chunks()
        .drop_null()
    )
    degree_threshold = max(cluster_rows * min(sample_size / max(df.count(), 1), 1), 2)
    dimensions = sample.value_lengths().to_numpy()
    centres = {}
    for dimension in np.unique(dimensions).tolist():
        vectors = _l2_normalize(_to_matrix(sample.filter(dimensions == dimension)))
        cluster_means = []
        adjacency = vectors @ vectors.T >= min_cosine
        is_candidate = adjacency.sum(axis=1) > degree_threshold
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if is_candidate[row]:
                cluster_means.append(vectors[adjacency[row]].mean(axis=0))
                is_candidate &= ~adjacency[row]
        if cluster_means:
            centres[dimension] = _l2_normalize(np.array(cluster_means))
    return centres


def _compute_signatures(
    batches: Batches, index: PivotIndex, centres: Broadcast, min_cosine: float
) -> Iterator[list]:
    """Append each vector's ``pivots``, ``sketch`` and ``clique``.

    ``clique`` is a positive id if the cosine to a cluster centre is at least ``min_cosine``, and null otherwise.
    """
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        pivots = np.empty((len(batch), index.nearest), np.int32)
        cliques = np.zeros(len(batch), np.int64)
        sketches = np.empty((len(batch), _SKETCH_BITS // 8), np.uint8)
        for dimension in np.unique(dimensions).tolist():
            points = index.points(dimension)
            planes = index.planes(dimension)
            for block in _iter_blocks(np.flatnonzero(dimensions == dimension)):
                vectors = _to_matrix(batch["embedding"].take(block))
                pivots[block], sketches[block] = index.permutations(
                    vectors, points
                ), index.sketches(vectors, planes)
                if dimension in centres.value:
                    cosines = _l2_normalize(vectors) @ centres.value[dimension].T
                    cliques[block] = (dimension << 32 | cosines.argmax(axis=1)) * (
                        cosines.max(axis=1) >= min_cosine
                    )
        pivot_lists = pa.FixedSizeListArray.from_arrays(pivots.ravel(), index.nearest)
        yield [
            *batch.columns,
            pivot_lists,
            list(map(bytes, sketches)),
            pa.array(cliques, mask=cliques == 0),
        ]


def _build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges and link counts within cliques, in the same schema as the search output.

    There are fewer cliques than sampled vectors, so they are safe to broadcast.
    """
    members = nodes.filter("clique is not null")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    star_edges = members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "root", "size - copies as links"
    )
    return star_edges.filter("links > 0")


def _postings(nodes: DataFrame, index: PivotIndex, pivots_per_list: int) -> DataFrame:
    """Return one row per node and inverted list. ``ranks`` is a bitmask of the node's pivots in the list key."""
    if not 1 <= pivots_per_list <= index.shared:
        raise ValueError(
            "pivots_per_list must be from 1 to the number of shared pivots"
        )
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, ranks))})"
        for ranks in combinations(range(index.nearest), pivots_per_list)
    )
    return nodes.selectExpr(
        "*", f"explode(array({combinations_sql})) as choice"
    ).selectExpr(
        "node",
        "pivots",
        "sketch",
        "clique",
        "aggregate(choice, 0L, (bits, rank) -> bits | shiftleft(1L, rank)) as ranks",
        "xxhash64(size(embedding), sort_array(transform(choice, rank -> pivots[rank]))) as bucket",
    )


def _shortlist_postings(batches: Batches, shared: int, reach: int) -> Iterator[list]:
    """Yield the postings that belong to a candidate pair passing the sketch filter in their tile."""
    for batch, offsets in iter_complete_tiles(batches):
        has_candidate = np.zeros(len(batch), bool)
        for tile, left, right in _filter_candidates_by_sketch(
            batch, offsets, shared, reach
        ):
            has_candidate[tile][left] = has_candidate[tile][right] = True
        yield batch.select(["node", "ranks", "bucket", "tile", "side"]).filter(
            has_candidate
        ).columns


def _verify_candidates(
    batches: Batches, shared: int, reach: int, min_cosine: float
) -> Iterator[tuple]:
    """Yield a spanning forest of the candidate pairs that meet ``min_cosine``, with each node's link count."""
    for batch, offsets in iter_complete_tiles(batches):
        copies = batch["copies"].to_numpy()
        forest = UnionFind(batch["node"].to_numpy())
        link_counts = np.zeros(len(forest.nodes), np.int64)
        for tile, left, right in _filter_candidates_by_sketch(
            batch, offsets, shared, reach
        ):
            is_match = (
                _compute_cosines(_to_matrix(batch["embedding"][tile]), left, right)
                >= min_cosine
            )
            left = left[is_match] + tile.start
            right = right[is_match] + tile.start
            forest.link(left, right)
            np.add.at(link_counts, forest.node_of_row[left], copies[right])
            np.add.at(link_counts, forest.node_of_row[right], copies[left])
        yield forest.nodes[link_counts > 0], forest.roots()[
            link_counts > 0
        ], link_counts[link_counts > 0]


def _filter_candidates_by_sketch(
    batch: pa.RecordBatch, offsets: np.ndarray, shared: int, reach: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield, per tile, the candidate pairs within sketch Hamming distance ``reach`` and not in the same clique."""
    nodes, ranks, sides = (batch[name].to_numpy() for name in ("node", "ranks", "side"))
    pivots = _to_matrix(batch["pivots"])
    cliques = batch["clique"].fill_null(0).to_numpy()
    sketch_words = (
        np.frombuffer(to_utf8_buffer(batch["sketch"])[0], np.uint64)
        .reshape(len(batch), -1)
        .T.copy()
    )
    for start, end in pairwise(offsets):
        if end - start < 2:
            continue
        tile = slice(start, end)
        for left, right in _generate_candidate_pairs(
            nodes[tile], pivots[tile], ranks[tile], sides[tile], shared
        ):
            distances = sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
                for word in sketch_words[:, tile]
            )
            mask = (distances <= reach) & (
                (cliques[tile][left] != cliques[tile][right])
                | (cliques[tile][left] == 0)
            )
            if mask.any():
                yield tile, left[mask], right[mask]


def _generate_candidate_pairs(
    nodes: np.ndarray,
    pivots: np.ndarray,
    ranks: np.ndarray,
    sides: np.ndarray,
    shared: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in a tile that share enough pivots, counted via an inverted index of their non-key pivots.

    A pair can occur in several lists but must be counted once. It is assigned to the list keyed by the
    shared pivots that rank first in the smaller node's permutation, so any earlier shared pivot
    excludes it from the current list.
    """
    shifted_ranks = ranks[:, None] >> np.arange(pivots.shape[1])
    weights = np.where(
        shifted_ranks & 1, 0, np.where(shifted_ranks > 0, -pivots.shape[1], 1)
    )
    min_score = shared - int(ranks[0]).bit_count()
    for side in np.unique(sides):
        index_rows, rank = np.nonzero(weights * (sides == -side)[:, None])
        order = np.argsort(pivots[index_rows, rank])
        index_rows, index_pivots = index_rows[order], pivots[index_rows, rank][order]
        for block in _iter_blocks(np.flatnonzero(sides == side)):
            query_rows, rank = np.nonzero(weights[block])
            starts, ends = (
                np.searchsorted(index_pivots, pivots[block[query_rows], rank], bound)
                for bound in ("left", "right")
            )
            lengths = ends - starts
            matched_rows = index_rows[
                np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
                + np.arange(lengths.sum())
            ]
            scores = np.bincount(
                np.repeat(query_rows, lengths) * len(nodes) + matched_rows,
                np.repeat(weights[block[query_rows], rank], lengths),
                len(block) * len(nodes),
            )
            left, right = np.divmod(np.flatnonzero(scores >= min_score), len(nodes))
            mask = (nodes[block[left]] < nodes[right]) & (sides[right] == -side)
            if mask.any():
                yield block[left[mask]], right[mask]


def _compute_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact cosines for pairs of row indices, using one matrix product over only the referenced rows."""
    (left_vectors, left), (right_vectors, right) = (
        _gather_vectors(vectors, indices) for indices in (left, right)
    )
    squared_norm_products = (
        np.square(left_vectors).sum(axis=1)[left]
        * np.square(right_vectors).sum(axis=1)[right]
    )
    return (left_vectors @ right_vectors.T)[left, right] / np.sqrt(
        squared_norm_products
    )


def _gather_vectors(
    vectors: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_used = np.bincount(indices, minlength=len(vectors)) > 0
    return _rescale(vectors[is_used]), (np.cumsum(is_used) - 1)[indices]


def _iter_blocks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _BLOCK_ROWS]
        for start in range(0, len(indices), _BLOCK_ROWS)
    )
