import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from martwright.llm.queries import best_fit_packing
from martwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    get_executed_plan,
    reference_token_ids,
)
from tests.support import assert_rows_equal

TOKENIZER_NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(TOKENIZER_NAME))


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(reference_token_ids(TOKENIZER_NAME, text), "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                chunk := token_ids[start : start + capacity]
            ), chunk.tobytes()


def assemble_gapless_sequences(pieces, capacity) -> list[list]:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
    return sequences


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packer_matches_brute_force_best_fit(lengths, open_bins):
    packer, free_spaces = BestFitPacker(20, open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        elif length < 20 and len(free_spaces) == open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        assert packer.place(length)[1] == 20 - best_fit_space


def test_sample_packing_is_lossless_near_optimal_and_shuffle_free(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_df = best_fit_packing(spark, sample)
    assert "Exchange" not in get_executed_plan(packed_df)
    pieces = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 2048)],
    )
    assert len(assemble_gapless_sequences(pieces, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in pieces) / 2048
    )


def test_edge_case_rows_across_multiple_tasks(spark, encoder):
    rows = [*EDGE_CASE_ROWS, (20, "a " * 63), (21, "a " * 64)]
    packed_df = pack_documents(
        add_conflicting_columns(documents(spark, rows)),
        encoder,
        64,
        open_bins=2,
        lookahead_bytes=1,
    )
    pieces = packed_df.collect()
    assert_rows_equal([row[:5] for row in pieces], expected_pieces(rows, 64))
    expected = [
        (sequence[0].sequence_id, b"".join(row.ids for row in sequence))
        for sequence in assemble_gapless_sequences(pieces, 64)
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_assembly_truncates_lineage_so_shuffle_retries_do_not_repack(spark, encoder):
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS[:5]).repartition(2), encoder, 64
    )
    assert "MapInArrow" in get_executed_plan(
        packed_df
    ) and "MapInArrow" not in get_executed_plan(assemble_sequences(packed_df))


def test_empty_input(spark, encoder):
    packed_df = pack_documents(documents(spark, []), encoder)
    assert packed_df.isEmpty() and assemble_sequences(packed_df).isEmpty()
