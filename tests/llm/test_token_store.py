import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from martwright.llm.queries import token_output
from martwright.llm.token_store import TokenStore, write_token_store
from martwright.llm.tokenizing import TextEncoder, get_tokenizer_path, unpack_ids
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    generate_text,
    reference_token_ids,
)
from tests.support import assert_rows_equal

TOKENIZER_NAME = "byte_bpe_50k.json"
SHORT_ROWS = [(1000 - n, generate_text(n, 25)) for n in range(600)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(TOKENIZER_NAME))


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("token store")
    write_token_store(
        add_conflicting_columns(documents(spark, [*SHORT_ROWS, *EDGE_CASE_ROWS])),
        encoder,
        str(path),
        shards=4,
    )
    return path


def expected_token_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    token_arrays = [
        np.array(reference_token_ids(TOKENIZER_NAME, text), "<u4") for _, text in rows
    ]
    return [
        (row[0], start, token_ids.tobytes())
        for row, start, token_ids in zip(
            rows, accumulate(map(len, token_arrays), initial=0), token_arrays
        )
    ]


def test_sample_round_trips(spark, small_sample):
    rows = (
        spark.read.parquet(f"{small_sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids))
        for doc_id, start, packed_ids in expected_token_rows(rows)
    ]
    assert_rows_equal(token_output(spark, small_sample), expected)


def test_edge_case_rows_round_trip_in_order_ignoring_orphaned_shards(spark, folder):
    (folder / "shards" / "000001-unfinished.bin").write_bytes(b"half a shard")
    store = TokenStore(spark, str(folder))
    assert len(store.manifest["shards"]) == 4
    assert_rows_equal(store.read(), expected_token_rows([*SHORT_ROWS, *EDGE_CASE_ROWS]))
    start_offsets = [
        row.start for row in store.index().orderBy("shard", "offset").collect()
    ]
    assert start_offsets == sorted(start_offsets)


def test_read_with_filter_returns_only_matching_documents(spark, folder):
    rows = TokenStore(spark, str(folder)).read("doc_id in (500, 502, 999)").collect()
    expected = {
        doc_id: reference_token_ids(TOKENIZER_NAME, dict(SHORT_ROWS)[doc_id])
        for doc_id in (500, 502, 999)
    }
    assert {row.doc_id: unpack_ids(row.ids).tolist() for row in rows} == expected


def test_dictionary_improves_compression_of_short_documents(spark, folder):
    stored_bytes = sum(
        row.length
        for row in TokenStore(spark, str(folder))
        .index()
        .filter("doc_id > 400")
        .collect()
    )
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_bytes = sum(
        len(
            baseline_compressor.compress(
                np.array(reference_token_ids(TOKENIZER_NAME, text), "<u2").tobytes()
            )
        )
        for _, text in SHORT_ROWS
    )
    assert stored_bytes < 0.85 * baseline_bytes


def test_supports_ids_above_uint16_and_rejects_mismatched_dictionary(spark, output):
    store = write_token_store(
        documents(spark, [(1, "a")]),
        TextEncoder(get_tokenizer_path(TOKENIZER_NAME), end_id=70_000),
        output,
    )
    assert unpack_ids(store.read().first().ids).tolist() == [
        reference_token_ids(TOKENIZER_NAME, "a")[0],
        70_000,
    ]
    Path(output, "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, output)


def test_write_fails_if_store_exists(spark, encoder, folder):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), encoder, str(folder))


def test_empty_input(spark, encoder, output):
    assert write_token_store(documents(spark, []), encoder, output).read().isEmpty()
