"""A k-nearest-neighbours document quality classifier using latent semantic analysis (LSA).

Features include hashed words. Because low-quality text differs more in form than in vocabulary, they
also include word shapes, word lengths, document length and repetitiveness. Features are weighted by
TF-IDF and projected onto the top singular vectors of the labelled examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    broadcast,
    filter_texts,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    to_utf8_buffer,
)
from martwright.llm.corpus import sample_by_id, attach_texts
from martwright.storage.scratch import spilled

_SLICE_BYTES = 1 << 20
_BLOCK_ROWS = 256
_NEUTRAL_SCORE = 0.5

# A word's shape is a bitmask of the character classes it contains. Other ASCII characters form one extra class.
_CHAR_CLASSES = (
    ascii_lowercase + "".join(map(chr, range(128, 256))),
    ascii_uppercase,
    digits,
    ".,;:'\"()-",
    "!?",
)
_SHAPE_BITS = bytes(
    (
        0
        if bytes([byte]).isspace()
        else 1
        << next(
            (bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 5
        )
    )
    for byte in range(256)
)

_WORDS = 1024
_SHAPES = 64
_WORD_LENGTHS = 16
_SIZES = 12
_NOVELTIES = 6
_FEATURE_GROUP_OFFSETS = lengths_to_offsets(
    np.array([_WORDS, _SHAPES, _WORD_LENGTHS, _SIZES, _NOVELTIES])
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """Normalized embeddings of the labelled ``examples``, plus the ``idf`` and ``basis`` used to embed new texts."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, frequencies: np.ndarray) -> np.ndarray:
        return _l2_normalize(_apply_tfidf(frequencies, self.idf) @ self.basis)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by a power of cosine similarity."""
        scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else _NEUTRAL_SCORE
        )
        if not len(self.labels):
            return scores
        embeddings = self.embed(compute_term_frequencies(texts))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.examples.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            # The tolerance keeps identical examples tied regardless of floating-point summation order.
            rows, neighbour_indices = np.nonzero(similarities >= kth_similarity - 1e-12)
            weights = (
                np.clip(similarities[rows, neighbour_indices], 0, None)
                ** self.sharpness
            )
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices]
            )
            total_weight = np.bincount(rows, weights)
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 16,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, which bounds the data collected and
    broadcast. Other label values, null ids and labels with no matching document are ignored. Multiple
    labels for the same document are averaged.
    """
    mean_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = spilled(
        sample_by_id(
            mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
        )
    )
    texts = attach_texts(sampled_labels.select("doc_id"), docs)
    features = map_texts(
        texts, _serialize_term_frequencies, "frequencies binary", _SLICE_BYTES
    )
    examples = (
        features.join(F.broadcast(sampled_labels), "doc_id").toArrow().sort_by("doc_id")
    )

    frequencies = np.frombuffer(
        b"".join(examples["frequencies"].to_pylist()), np.float16
    ).reshape(-1, _FEATURE_GROUP_OFFSETS[-1])
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    blocks = np.array_split(frequencies, len(frequencies) // 1024 + 1)
    gram = sum(
        block.T @ block for block in (_apply_tfidf(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    embeddings = np.concatenate(
        [_l2_normalize(_apply_tfidf(block, idf) @ basis) for block in blocks]
    )
    return QualityModel(
        idf, basis, embeddings, examples["label"].to_numpy(), neighbours, sharpness
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return a quality ``score`` from 0 to 1 for each ``doc_id`` and ``text`` row. Higher is better.

    All examples tied with the k-th nearest neighbour are included. Null or empty text is scored as a
    zero-length document. A text with no similar examples gets the mean training label, and a model with no
    examples always returns 0.5. Each row is scored independently, even if its id is null or duplicated.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.score(texts)],
        "score double",
        _SLICE_BYTES,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, with all their columns, in a single pass with no join.

    Each row is filtered on its own text as scored by ``score_quality``, even if its id is null or duplicated.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return filter_texts(
        docs,
        lambda texts: broadcast_model.value.score(texts) >= min_score,
        _SLICE_BYTES,
    )


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return, for each text, the square root of each term's relative frequency within its feature group."""
    content, offsets = to_utf8_buffer(texts)
    rows, hashes, shapes, lengths = _words(content, offsets)
    word_counts = np.bincount(rows, minlength=len(texts))

    def relative_frequencies(terms: np.ndarray, group_size: int) -> np.ndarray:
        counts = np.bincount(
            rows * group_size + terms, minlength=len(texts) * group_size
        )
        return counts.reshape(-1, group_size) / np.maximum(word_counts, 1)[:, None]

    next_hashes = np.where(np.roll(rows, -1) == rows, np.roll(hashes, -1), 0)
    next_hashes[-1:] = 0
    bigrams = np.sort(rows << 32 | hashes * _HASH_MULTIPLIER + next_hashes)
    distinct_bigram_ratio = np.bincount(
        bigrams[find_run_starts(bigrams)] >> 32, minlength=len(texts)
    ) / np.maximum(word_counts, 1)
    feature_groups = [
        relative_frequencies((hashes >> 16) % _WORDS, _WORDS),
        relative_frequencies(shapes, _SHAPES),
        relative_frequencies(np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS),
        _soft_bin(np.log2(1 + word_counts) - 2, _SIZES),
        _soft_bin(distinct_bigram_ratio * (_NOVELTIES - 1), _NOVELTIES),
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float16)


def _words(content: bytes, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each word's row index, hash of its lowercased byte pairs, shape and length."""
    shape_bits = np.frombuffer(content.translate(_SHAPE_BITS), np.uint8)
    in_word = shape_bits > 0
    continues_word = np.zeros(len(shape_bits) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(content.lower(), np.uint8) * in_word
    pair_hashes = (
        (np.roll(lowercased, 1) * continues_word[:-1]).astype(np.uint32) << 8
        | lowercased
    ) * _HASH_MULTIPLIER
    hashes = (
        np.add.reduceat(pair_hashes ^ pair_hashes >> 15, starts, dtype=np.uint32)
        * _HASH_MULTIPLIER
    )
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return rows, hashes, np.bitwise_or.reduceat(shape_bits, starts), ends - starts


def _soft_bin(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Linearly interpolate each value between its two nearest bins, so close values get similar features."""
    return np.clip(
        1 - np.abs(np.clip(values, 0, num_bins - 1)[:, None] - np.arange(num_bins)),
        0,
        None,
    )


def _serialize_term_frequencies(texts: pa.Array) -> Iterator[list[bytes]]:
    yield [row.tobytes() for row in compute_term_frequencies(texts)]


def _apply_tfidf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF weights and L2-normalize each feature group, so the many word features do not dominate."""
    return np.hstack(
        [
            _l2_normalize(frequencies[:, start:end] * idf[start:end])
            for start, end in pairwise(_FEATURE_GROUP_OFFSETS)
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
