"""Text tokenization from a ``tokenizers`` file, with a word-level cache.

Tokenizers that pre-tokenize into words never merge across certain boundaries, such as before a
word's leading space. Texts are split at those boundaries, only words missing from the worker's cache
are encoded, and the per-word ids are concatenated. This produces the same ids several times faster.
"""

import hashlib
import os
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.batches import lengths_to_offsets, to_utf8_buffer

SLICE_BYTES = 4 << 20

_MAX_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 256

_LETTER = 1
_STOP = 2
_GAP = 4
_LINE_END = 8
_VISIBLE = 16
# UTF-8 lead bytes of non-ASCII whitespace. Other characters share these lead bytes too.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in ascii_letters)
    | _STOP * (byte in b'!"#$%&()*,.:;?')
    | _GAP * (byte in b" \n")
    | _LINE_END * (byte in b"\n")
    | _VISIBLE * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    for byte in range(256)
)
_PROBE_FRAGMENTS = ("the", "Été", "12", ".", "!?", "'s", " ", "  ", "\n", "\n\n")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(packed: bytes) -> np.ndarray:
    """Unpack a binary ``ids`` value, which stores token ids as little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed, "<u4")


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token ids into one binary ``ids`` value per offset range."""
    return _to_binary_array(np.ascontiguousarray(ids, "<u4"), offsets * 4)


class TextEncoder:
    """Encodes texts to token ids, appending ``end_id`` to each and adding no other special tokens.

    Special tokens that appear literally in a text map to their ids, unless ``specials_as_text`` is set.
    If probe strings show that the tokenizer merges across the split points, texts are encoded unsplit.
    """

    def __init__(self, path: str, end_id: int = 0, *, specials_as_text: bool = False):
        self.end_id = end_id
        self._definition = Path(path).read_bytes()
        self._specials_as_text = specials_as_text
        self.sha256 = hashlib.sha256(self._definition).hexdigest()
        self._open()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self.cuts_words = self._survives_cutting()

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_words", "_ids")
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._open()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the ``len(texts) + 1`` offsets delimiting them."""
        ids, offsets = (
            self._by_words(texts)
            if self.cuts_words
            else self._by_library(texts.to_pylist(), 1)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _open(self) -> None:
        self._tokenizer = Tokenizer.from_buffer(self._definition)
        self._tokenizer.encode_special_tokens = self._specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], pa.binary())
        # Whitespace before a special token is encoded as trailing whitespace, so it must not be split.
        special_lead_bytes = {
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._kinds = bytes(
            flags & ~_VISIBLE if byte in special_lead_bytes else flags
            for byte, flags in enumerate(_BYTE_CLASSES)
        )

    def _survives_cutting(self) -> bool:
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = ["".join(parts) for parts in product(_PROBE_FRAGMENTS, repeat=3)]
        probes += [
            f"a{sep}{special}{sep}b"
            for special in special_tokens
            for sep in ("", "  ", "\n", "\n\n")
        ]
        return all(
            map(
                np.array_equal,
                self._by_words(pa.array(probes)),
                self._by_library(probes, 1),
            )
        )

    def _by_library(
        self, texts: list[str], batch_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text independently. Batching them as one pre-tokenized sequence only saves calls."""
        ids = [np.empty(0, f"<u{self.id_bytes}")]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ids[0].dtype))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = to_utf8_buffer(texts)
        split_points = _find_split_points(
            np.frombuffer(content.translate(self._kinds), np.uint8), offsets
        )
        words = _to_binary_array(content, split_points).dictionary_encode()
        packed, packed_offsets = to_utf8_buffer(
            self._ids_of(words.dictionary.cast(pa.binary())).take(words.indices)
        )
        return (
            np.frombuffer(packed, f"<u{self.id_bytes}"),
            packed_offsets[np.searchsorted(split_points, offsets)] // self.id_bytes,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words, encoding only cache misses. The newest entries are evicted first."""
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._by_library(
            words.take(misses).cast(pa.string()).to_pylist(), _WORD_BATCH_SIZE
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                _to_binary_array(ids, offsets * self.id_bytes).cast(pa.binary()),
            ]
        )
        return self._ids.take(cache_indices)


def _find_split_points(byte_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of positions within a text that no token spans.

    Texts are split before a space or newline that directly precedes a visible character, after such
    a newline, and between a letter and punctuation.
    """
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    next_is_visible = next_class & _VISIBLE > 0
    is_split = np.zeros(len(byte_classes) + 1, bool)
    is_split[: len(prev_class)] = (prev_class & _GAP > 0) & next_is_visible
    is_split[offsets - 1] = False
    is_split[1 : len(byte_classes)] |= (
        prev_class & _LINE_END > 0
    ) & next_is_visible | (prev_class & _LETTER > 0) & (next_class & _STOP > 0)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
