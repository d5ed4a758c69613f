import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.mixing import mix_sources, permute_index
from martwright.llm.queries import source_mixing
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    get_executed_plan,
)
from tests.support import assert_rows_equal, settings

SOURCES = ["hot", "hot", "hot", "Z", "é", "a", None]
ROWS = [
    (n, " ".join(f"{n}.{i}" for i in range(n * 7 % 40)), SOURCES[n % 7])
    for n in range(100, 400)
]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2.0 * source_sizes[name]
            del weights[name]


def assert_on_target(usage, rows):
    usage, source_sizes, sampled_counts = usage.collect(), Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = compute_redistributed_targets(source_sizes)
    expected = [
        (doc_id, count_words(text), source_sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs = add_conflicting_columns(documents(spark, ROWS, "source string"))
    return mix_sources(docs, (3, 1, 2), budget=1.5, block_words=8, shard_blocks=20)


def test_sample_meets_targets_without_python_udfs(spark, sample):
    usage = source_mixing(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(usage)
    )
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_on_target(usage, rows)


def test_edge_case_rows(spark, as_if_huge):
    rows = [
        *((*row, "odd") for row in EDGE_CASE_ROWS),
        (50, "", "wordless"),
        (50, "", "wordless"),
        *ROWS,
    ]
    result = mix_sources(documents(spark, rows, "source string"), (3, 1, 2), budget=1.5)
    assert_on_target(result.usage(), rows)
    assert (
        result.blocks().agg(F.sum(F.size("words"))).first()[0]
        == result.usage().agg(F.sum("taken")).first()[0]
    )


def test_blocks_contain_exactly_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    sampled_counts = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert max(len(block.words) for block in blocks) == 8
    assert sum(len(block.words) < 8 for block in blocks) <= 2 * len({*SOURCES})
    for shard in {block.shard for block in blocks}:
        slots = sorted(block.slot for block in blocks if block.shard == shard)
        assert slots == list(range(len(slots)))


def test_shard_counts_match_multinomial_mean_and_variance(mix):
    sources = mix.sources.toPandas().set_index("source")
    share = sources.slots["hot"] / sources.slots.sum()
    slots = (
        mix.spans.where(f"shard < 40 and source_no = {sources.source_no['hot']}")
        .select("shard", "slot")
        .distinct()
    )
    counts = np.bincount([row.shard for row in slots.collect()], minlength=40)
    assert counts.mean() == pytest.approx(20 * share, rel=0.15)
    assert counts.var() == pytest.approx(20 * share * (1 - share), rel=0.6)


def test_document_level_mix_preserves_schema(mix):
    mixed_df = mix.documents()
    assert mixed_df.dtypes == mix.docs.dtypes
    copies = {row.doc_id: row.copies for row in mix.usage().collect()}
    expected = [row for row in ROWS for _ in range(copies[row[0]])]
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), expected)
    word_totals = [
        sum(count_words(text) for _, text, _ in rows) for rows in (expected, ROWS)
    ]
    assert word_totals[0] == pytest.approx(1.5 * word_totals[1], rel=0.05)


def test_rows_with_null_or_duplicate_ids_are_replicated_independently(spark):
    included_rows = [
        (None, "no id", "a"),
        (None, "no id either", "a"),
        (1, "shares its id", "a"),
    ]
    docs = documents(
        spark,
        [*included_rows, (None, "unwanted", "b"), (1, "unwanted too", "b")],
        "source string",
    )
    assert_rows_equal(
        mix_sources(docs, {"a": 1}, budget=5).documents(), 2 * included_rows
    )


def test_result_is_independent_of_partitioning(spark, mix):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        docs = documents(spark, ROWS[::-1], "source string").repartition(4)
        assert_rows_equal(
            mix_sources(
                docs, (3, 1, 2), budget=1.5, block_words=8, shard_blocks=20
            ).blocks(),
            mix.blocks(),
        )


def test_named_weights_with_budget_capped_by_max_passes(spark):
    docs = documents(
        spark,
        [(1, "a b c", "x"), (2, "d e", None), (3, "f", "unnamed")],
        "source string",
    )
    usage = mix_sources(docs, {"x": 1, None: 5}, budget=10, max_passes=2.5).usage()
    assert_rows_equal(
        usage.select("doc_id", "target", "taken"),
        [(1, 7.5, 7), (2, 5.0, 5), (3, 0.0, 0)],
    )


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_permutations_are_one_to_one_and_depend_on_the_key(spark, size):
    rows = (
        spark.range(size)
        .select(
            *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
        )
        .collect()
    )
    first, second = zip(*rows)
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or first != second


def test_empty_input(spark):
    empty_mix = mix_sources(documents(spark, [], "source string"), (1,))
    assert empty_mix.usage().isEmpty() and empty_mix.documents().isEmpty()
