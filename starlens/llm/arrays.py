"""Text batches as flat NumPy arrays of bytes, code points, words and n-gram hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
# Byte classes for ``split_words``: split on ASCII whitespace.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
# Byte classes for ``split_words``: words consist of ASCII letters, digits and non-ASCII bytes.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_WORK_BYTES = 1 << 16


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously. Row ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Return a zero-copy Arrow array with one binary value per row."""
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch, each with a ``vocabulary`` index and byte range."""

    text: RaggedArray
    codes: RaggedArray
    vocabulary: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Map each word to the value at its vocabulary index in ``lookup``."""
        return RaggedArray(lookup[self.codes.values], self.codes.offsets)

    def hashes(self) -> RaggedArray:
        return self.mapped(hash_strings(self.vocabulary))

    def spans(
        self, row: int, word_ranges: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert a row's half-open word ranges to code point ranges."""
        if not word_ranges:
            return []
        start_idx, end_idx = (np.array(word_ranges) + self.codes.offsets[row]).T
        byte_spans = (
            np.stack([self.starts[start_idx], self.ends[end_idx - 1]], 1)
            - self.text.offsets[row]
        )
        continuations = np.flatnonzero(is_continuation_byte(self.text[row]))
        return list(
            map(
                tuple,
                (byte_spans - np.searchsorted(continuations, byte_spans)).tolist(),
            )
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the exclusive prefix sums of ``lengths``, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def from_list_array(lists: pa.Array) -> RaggedArray:
    """Convert a numeric Arrow list array to a ragged array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def is_continuation_byte(values: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return values.view(np.int8) < -64


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text, treating null as empty."""
    text = to_utf8_bytes(texts)
    values = np.frombuffer(text.values.tobytes().decode().encode("utf-32-le"), "<u4")
    return RaggedArray(
        values,
        lengths_to_offsets(
            text.lengths - text.count(is_continuation_byte(text.values))
        ),
    )


def classify_bytes(text: RaggedArray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(text.values.tobytes().translate(class_table), np.uint8)


def split_words(texts: pa.Array, class_table: bytes) -> WordBatch:
    """Split texts into maximal runs of same-class bytes, treating class 0 as a delimiter."""
    text = to_utf8_bytes(texts)
    byte_classes = classify_bytes(text, class_table)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    encoded = (
        RaggedArray(text.values, boundaries)
        .to_binary()
        .take(word_runs)
        .dictionary_encode()
    )
    codes = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, text.offsets)
    )
    return WordBatch(
        text, codes, encoded.dictionary.to_numpy(zero_copy_only=False), starts, ends
    )


def hash_strings(strings: np.ndarray | list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string, deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned values in place."""
    shift = 4 * values.itemsize - 1
    shifted = np.empty_like(values)
    for multiplier in _MIX_MULTIPLIERS:
        values ^= np.right_shift(values, shift, out=shifted)
        values *= multiplier.astype(values.dtype)
    values ^= np.right_shift(values, shift, out=shifted)
    return values


def hash_ngrams(
    tokens: RaggedArray, width: int, dtype: type[np.unsignedinteger] = np.uint64
) -> RaggedArray:
    """Hash each row's n-grams of length ``width``. Shorter rows produce no hashes."""
    within_row = np.ones(len(tokens.values), bool)
    for step in range(1, width):
        within_row[tokens.offsets[tokens.offsets >= step] - step] = False
    offsets = lengths_to_offsets(np.maximum(tokens.lengths - width + 1, 0))
    hashes = np.empty(offsets[-1], dtype)
    write_pos = 0
    # Small chunks keep temporary arrays in the CPU cache and reuse memory without new OS pages.
    chunk_size = _WORK_BYTES // hashes.itemsize
    for start in range(0, len(within_row), chunk_size):
        raw_hashes = _rolling_hashes(
            tokens.values[start : start + chunk_size + width - 1].astype(dtype), width
        )
        chunk_hashes = mix_bits(raw_hashes[within_row[start : start + len(raw_hashes)]])
        hashes[write_pos : write_pos + len(chunk_hashes)] = chunk_hashes
        write_pos += len(chunk_hashes)
    return RaggedArray(hashes, offsets)


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash with base ``GOLDEN_RATIO_64`` for each window of size ``width``."""
    hashes = values + GOLDEN_RATIO_64.astype(values.dtype)
    current_width = 1
    while current_width < width:
        # Combine two windows into one up to twice as wide.
        shift = min(current_width, width - current_width)
        shifted = hashes[shift:]
        hashes = hashes[: len(shifted)] * pow(
            int(GOLDEN_RATIO_64), current_width, 256**values.itemsize
        )
        hashes += shifted
        current_width += shift
    return hashes


def shingles(
    tokens: RaggedArray, width: int, dtype: type[np.unsignedinteger] = np.uint64
) -> RaggedArray:
    """Like ``hash_ngrams``, but pad short, non-empty rows so that they produce one shingle."""
    lengths = tokens.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if pad_lengths.any():
        pad_value = np.iinfo(tokens.values.dtype).max
        padded = np.insert(
            tokens.values, np.repeat(tokens.offsets[1:], pad_lengths), pad_value
        )
        tokens = RaggedArray(padded, lengths_to_offsets(lengths + pad_lengths))
    return hash_ngrams(tokens, width, dtype)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index below ``2 ** bits``."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]
