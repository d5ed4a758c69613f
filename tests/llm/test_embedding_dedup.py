import math

import numpy as np
import pytest

from martwright.frames import create_literal_df
from martwright.llm import embedding_dedup
from martwright.llm.embedding_dedup import (
    PivotIndex,
    find_near_duplicate_vectors,
    max_sketch_distance,
)
from martwright.llm.linking import Tiling, by_tile
from martwright.llm.queries import embedding_near_dedup
from tests.llm.support import add_conflicting_columns, min_reachable_ids
from tests.support import assert_rows_equal


def table(spark, rows, element_type="double"):
    return create_literal_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )


def brute_force_dedup(vectors, candidate_mask=True):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ) & candidate_mask
    min_ids = min_reachable_ids(
        list(range(len(vectors))), lambda row, other: adjacency[row, other]
    )
    return [
        (row, int(adjacency[row].sum()) - 1, min_ids[row], min_ids[row] == row)
        for row in range(len(vectors))
    ]


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(spark.read.parquet(f"{sample}/embeddings.parquet").collect())
    assert_rows_equal(
        embedding_near_dedup(spark, sample),
        brute_force_dedup(np.array([row.embedding for row in rows])),
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:1000], 0.9001, rng),
            rotate_to_cosine(base[1000:], 0.8999, rng),
        ]
    )
    result = (
        find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist()), "float"))
        .toPandas()
        .set_index("vec_id")
    )
    assert result.n_links[range(1500, 2500)].mean() >= 0.97
    assert result.n_links[range(2500, 3000)].sum() == 0


@pytest.mark.parametrize("dimension", [3, 8, 768])
def test_recall_does_not_depend_on_the_dimension(dimension):
    rng = np.random.default_rng(1)
    index = PivotIndex()
    base = l2_normalize(rng.standard_normal((400, dimension)))
    left, right = (
        index.permutations(side, index.points(dimension))
        for side in (base, rotate_to_cosine(base, 0.9, rng))
    )
    assert (
        np.mean([len({*a} & {*b}) >= index.shared for a, b in zip(left, right)]) >= 0.95
    )


@pytest.mark.parametrize(
    ("dimension", "cosine"),
    [(2, 0.9), (8, 0.5), (64, 0.9), (64, 0.999), (768, 0.9), (16, 1.0)],
)
def test_sketch_filter_keeps_pairs_at_threshold(dimension, cosine):
    rng = np.random.default_rng(4)
    index = PivotIndex()
    base = l2_normalize(rng.standard_normal((3000, dimension)))
    left, right = (
        index.sketches(side, index.planes(dimension))
        for side in (base, rotate_to_cosine(base, cosine, rng))
    )
    assert (
        np.bitwise_count(left ^ right).sum(axis=1).max()
        <= max_sketch_distance(cosine)
        < 128
    )


def test_only_likely_duplicates_are_shuffled_to_posting_lists(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shuffled_counts = []
    base = l2_normalize(rng.standard_normal((2000, 128)))
    vectors = np.vstack([base, rotate_to_cosine(base[:20], 0.99, rng)])
    monkeypatch.setattr(
        embedding_dedup,
        "by_tile",
        lambda df: shuffled_counts.append(df.count()) or by_tile(df),
    )
    assert (
        find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
        .where("n_links = 1")
        .count()
        == 40
    )
    assert shuffled_counts == [40]


@pytest.mark.parametrize(
    ("tile_rows", "pivots_per_list"), [(20, 1), (1024, 2), (60, 3)]
)
def test_candidate_pairs_are_counted_once_for_any_tiling(
    spark, as_if_huge, tile_rows, pivots_per_list
):
    rng = np.random.default_rng(2)
    index = PivotIndex(pivots=64, nearest=6)
    base = l2_normalize(rng.standard_normal((150, 16)))
    cluster = rotate_to_cosine(base[[0] * 150], 0.95, rng)
    vectors = np.vstack(
        [
            cluster,
            base,
            rotate_to_cosine(base[:50], 0.93, rng),
            base[:5],
            base[:5],
            cluster[:3],
        ]
    )
    pivots = [{*row} for row in index.permutations(vectors, index.points(16))]
    candidate_mask = np.array(
        [[len(a & b) >= index.shared for a in pivots] for b in pivots]
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(
        embeddings_df, 0.9, index, tile_rows=tile_rows, pivots_per_list=pivots_per_list
    )
    assert_rows_equal(result, brute_force_dedup(vectors, candidate_mask))


def test_link_counts_are_exact_for_dense_clusters_and_border_points(spark, as_if_huge):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((200, 32)))
    clusters = [
        rotate_to_cosine(base[[row] * size], cosine, rng)
        for row, size, cosine in [(0, 300, 0.99), (1, 60, 0.999)]
    ]
    vectors = np.vstack(
        [*clusters, base, clusters[0][:9], rotate_to_cosine(base[[0] * 30], 0.92, rng)]
    )
    index = PivotIndex(pivots=256, shared=1)
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), 0.9, index, tile_rows=25
    )
    assert_rows_equal(result, brute_force_dedup(vectors))


def test_tiling_scales_linearly_with_clique_size(spark):
    postings = spark.range(10_050).selectExpr(
        "id as node", "0L as bucket", "if(id < 50, null, 7L) as clique"
    )
    tile_sizes = [
        row["count"]
        for row in Tiling(postings, tile_rows=100)
        .rows()
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert max(tile_sizes) < 300 and sum(tile_sizes) == 10_000 + 50 * 101


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (21, [1e300, 2e300]),
        (None, [1e-310, 2e-310]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (30, [0.0, 3.0, 1.0, 0.0]),
        (31, [0.0, 3.0, 0.0, 1.0]),
    ]
    singletons = [(row, 0, row, True) for row in (*range(len(invalid_vectors)), 22, 23)]
    parallel = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    at_threshold = [(30, 1, 30, True), (31, 1, 30, False)]
    assert_rows_equal(
        find_near_duplicate_vectors(add_conflicting_columns(table(spark, rows))),
        [*singletons, *parallel, *at_threshold],
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
