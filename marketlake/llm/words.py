"""Vectorized word tokenization and shingling for batches of texts, using flat arrays."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marketlake.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_WHITESPACE = make_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = make_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass
class TokenizedBatch:
    """A tokenized batch of texts. Text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``.

    ``codes`` are indices into the ``vocabulary`` of distinct words. ``starts`` and ``ends`` are byte
    offsets into the concatenated batch, in which text ``i`` begins at ``offsets[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][offsets_to_segment_ids(self.bounds)] - np.arange(
            len(self.codes)
        )

    def shingles(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle at each word, truncated at the end of its text."""
        hashes = self.hashes()
        remaining = self.remaining()
        shingles = hashes.copy()
        for step in range(1, width):
            shingles *= HASH_MULTIPLIER
            shingles[:-step] += hashes[step:] * (remaining[:-step] > step)
        return shingles.view(np.int64)

    def character_spans(
        self, row: int, text: bytes, spans: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert one text's sorted, disjoint word spans to code point spans."""
        first_word = self.bounds[row]
        text_offset = self.offsets[row]
        char_offsets, byte_pos, char_pos = [], 0, 0
        for start, end in spans:
            for boundary in (
                self.starts[first_word + start] - text_offset,
                self.ends[first_word + end - 1] - text_offset,
            ):
                char_pos += len(text[byte_pos:boundary].decode(errors="replace"))
                char_offsets.append(char_pos)
                byte_pos = boundary
        return list(zip(char_offsets[::2], char_offsets[1::2], strict=True))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte array and its segment offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, decoded), np.int64, len(decoded))
    )


def split_words(texts: pa.Array, byte_class: bytes) -> TokenizedBatch:
    """Tokenize texts into maximal runs of bytes in ``byte_class``, lowercasing ASCII letters."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(data.translate(byte_class), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    word_bytes = np.frombuffer(data.lower(), np.uint8)[in_word]
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends, offsets
    )


def merge_overlapping_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    result = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result
