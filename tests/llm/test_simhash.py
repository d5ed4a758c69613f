import random
import re
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.frames import create_literal_df
from martwright.llm import simhash
from martwright.llm.linking import Tiling
from martwright.llm.queries import simhash_near_dedup
from martwright.llm.simhash import (
    compute_hamming_distances,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
    build_pivot_families,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    min_reachable_ids,
    generate_text,
)
from tests.support import assert_rows_equal

LAYOUTS = [(3, 64, 16), (3, 64, 150), (3, 1e-9, 1024), (5, 0.01, 40)]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def expected_components(ids, fingerprints, max_distance=3):
    return min_reachable_ids(
        ids,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_sample_matches_brute_force(spark, sample):
    ids, texts = zip(
        *spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert_rows_equal(
        simhash_near_dedup(spark, sample),
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            expected_components(ids, fingerprints),
        ),
    )


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, generate_text(1, 3000)),
        (31, generate_text(1, 3000).upper() + " and more"),
        (32, "two words"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    component_ids = expected_components(ids, fingerprints)
    assert component_ids[ids.index(31)] == 30 and component_ids[ids.index(3)] == 1
    assert_rows_equal(
        find_near_duplicates(docs_df),
        zip(ids, map(signed, fingerprints), component_ids),
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in ids if doc_id not in (2, 3, 31)],
    )


def test_keeps_one_document_per_component_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (generate_text(seed, 300) for seed in range(4))
    rows = [(1, first), (2, first.upper()), (None, first), (2, second)]
    rows += [(None, third), (None, third.upper()), (5, fourth), (5, fourth.upper())]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows))
    ).selectExpr("doc_id", "lower(text)")
    assert_rows_equal(
        deduplicated_df, [(1, first), (2, second), (None, third), (5, fourth)]
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("aBé \n\x0b\x1c\u00a0", max_size=40), st.integers(1, 12))
def test_shingles_span_chunk_boundaries(text, chunk_bytes):
    with patch.object(simhash, "_STRETCH_BYTES", chunk_bytes):
        assert simhash.fingerprint(text.encode()) == signed(plain_fingerprint(text))


def test_peak_memory_is_below_input_size_for_long_text():
    text = b"a " * 2_000_000
    tracemalloc.start()
    actual, (_, peak_bytes) = simhash.fingerprint(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == signed(plain_fingerprint("a a a")) and peak_bytes < len(text)


@pytest.mark.parametrize(("max_distance", "cell_rows", "tile_rows"), LAYOUTS)
def test_clusters_match_brute_force_for_each_layout(
    spark, as_if_huge, max_distance, cell_rows, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, num_flips: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(bits, max_distance + i % 2)
        for i, bits in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(4, 9), bit_width=24)
        for _ in range(300)
    ]
    for _ in range(12):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    ids = rng.sample(range(10_000), len(fingerprints))
    fingerprints_df = create_literal_df(
        spark,
        [*zip(ids, map(signed, fingerprints)), (-1, None)],
        "doc_id bigint, fingerprint bigint",
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df, max_distance, cell_rows=cell_rows, tile_rows=tile_rows
    )
    assert_rows_equal(
        clusters_df.drop("fingerprint"),
        [*zip(ids, expected_components(ids, fingerprints, max_distance)), (-1, -1)],
    )


def test_pivots_prune_nearly_all_unrelated_pairs():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=2000, dtype=np.uint64
    ) << np.uint64(16)
    distances = compute_hamming_distances(
        fingerprints, np.concatenate(build_pivot_families(3, width=1))
    )
    assert (np.abs(distances[:1000] - distances[1000:]).max(axis=1) > 3).mean() > 0.99


def test_skewed_bucket_is_split_into_small_tiles(spark):
    tiling = Tiling(
        spark.range(1000).selectExpr("id as node", "0L as bucket"), tile_rows=100
    )
    tile_sizes = [
        row["count"] for row in tiling.rows().groupBy("tile").count().collect()
    ]
    assert max(tile_sizes) < 300 and sum(tile_sizes) == 1000 + tiling.extra_rows


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
