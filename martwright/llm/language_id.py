"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    map_texts,
    find_run_starts,
    iter_text_slices,
    to_utf8_buffer,
)
from martwright.llm.corpus import repartition_small_corpus, text_or_empty

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix. With many languages, each gets fewer buckets.
_MAX_MATRIX_CELLS = 1 << 23
_LEAST_BUCKET_BITS, _MOST_BUCKET_BITS = 8, 20
_SLICE_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_lowercase else _SPACE
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    ``log_probabilities`` has one row for each of the sorted ``languages`` and one column per hash bucket.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language for each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        scores = np.tile(self.log_priors[:, None], len(texts))
        for rows, buckets, counts in count_ngrams(
            texts, self.longest_ngram, self.bucket_bits
        ):
            starts = find_run_starts(rows)
            for score, log_probabilities in zip(scores, self.log_probabilities):
                score[rows[starts]] += np.add.reduceat(
                    log_probabilities[buckets] * counts, starts
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(self.languages).take(scores.argmax(axis=0))
        return pc.if_else(
            has_letter, predictions, UNDETERMINED
        ), posterior * has_letter.to_numpy(zero_copy_only=False)


def train_language_model(
    labelled_df: DataFrame,
    *,
    longest_ngram: int = 3,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. Rows with a null language are ignored.

    Each task pre-aggregates its counts, so the data shuffled and collected is bounded by the size of
    the matrix. Duplicate rows are each counted.
    """
    if not _LEAST_BUCKET_BITS <= bucket_bits <= _MOST_BUCKET_BITS:
        raise ValueError(
            f"bucket_bits must be from {_LEAST_BUCKET_BITS} to {_MOST_BUCKET_BITS}"
        )
    labelled_df = labelled_df.filter("lang is not null")
    max_languages = _MAX_MATRIX_CELLS >> _LEAST_BUCKET_BITS
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values, which cannot all be languages"
        )
    bucket_bits = min(
        bucket_bits, (_MAX_MATRIX_CELLS // max(len(doc_counts), 1)).bit_length() - 1
    )

    language_ids = create_literal_df(
        labelled_df.sparkSession, enumerate(doc_counts), "number bigint, lang string"
    )
    texts = repartition_small_corpus(labelled_df).select(
        "lang", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    count_partition = partial(
        _count_ngrams_by_language,
        languages=len(doc_counts),
        longest_ngram=longest_ngram,
        bucket_bits=bucket_bits,
    )
    partial_counts = map_batches(
        texts.join(F.broadcast(language_ids), "lang").select("number", "text"),
        count_partition,
        "cell int, n bigint",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.full((len(doc_counts), 1 << bucket_bits), smoothing, np.float64)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    priors = np.fromiter(doc_counts.values(), np.float64) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        list(doc_counts), np.log(priors), log_probabilities, longest_ngram, bucket_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language ``lang_pred`` and its probability ``score`` for each row of ``doc_id`` and ``text``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Rows are scored independently,
    even if their ids are null or duplicated.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )


def count_ngrams(
    texts: pa.Array, longest_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse (rows, buckets, counts) matrices, sorted by row, that sum to the texts' n-gram counts.

    Texts are lowercased and padded with spaces, and each run of non-letter ASCII characters is
    collapsed to a single space. Long texts are processed in chunks.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        to_utf8_buffer(padded)[0]
        .translate(_LETTERS_ONLY_TABLE)
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << bucket_bits,
        pc.utf8_length(padded).to_numpy(),
    )
    keep_mask = np.append(
        True,
        (code_points[1:] != _SPACE)
        | (code_points[:-1] != _SPACE)
        | (row_keys[1:] != row_keys[:-1]),
    )
    code_points = code_points[keep_mask]
    row_keys = row_keys[keep_mask]
    for start in range(0, len(code_points), _SLICE_BYTES):
        hashes = np.ones(_SLICE_BYTES, np.uint32)
        keys = []
        for offset in range(longest_ngram):
            window = slice(start + offset, start + offset + _SLICE_BYTES)
            size = len(code_points[window])
            hashes = (hashes[:size] ^ code_points[window]) * _HASH_MULTIPLIER
            keys.append(
                (row_keys[window] | hashes >> (32 - bucket_bits))[
                    row_keys[window] == row_keys[start : start + size]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts = find_run_starts(keys)
        unique_keys = keys[starts].astype(np.int64)
        yield unique_keys >> bucket_bits, unique_keys & (
            (1 << bucket_bits) - 1
        ), np.diff(starts, append=len(keys))


def _count_ngrams_by_language(
    batches: Batches, languages: int, longest_ngram: int, bucket_bits: int
) -> Iterator[tuple]:
    totals = np.zeros(languages << bucket_bits, np.int64)
    for language_ids, texts in iter_text_slices(batches, _SLICE_BYTES):
        for rows, buckets, counts in count_ngrams(texts, longest_ngram, bucket_bits):
            np.add.at(
                totals, language_ids.to_numpy()[rows] << bucket_bits | buckets, counts
            )
    nonzero_cells = np.flatnonzero(totals)
    yield nonzero_cells, totals[nonzero_cells]
