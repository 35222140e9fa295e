"""Byte-level BPE implemented as a tree reduction over a monoid.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. Each piece
is recursively split into small leaves, the leaves are encoded, and the results are joined bottom-up.

The join relies on this property: a token sequence is a valid encoding of its bytes if and only if
every adjacent pair is a valid encoding of its own bytes. This holds because the first merge to cross
a token boundary would also occur with those two tokens alone (cf. Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The join therefore re-encodes a window around the boundary,
doubling it until its outermost tokens are unchanged. Every adjacent pair then comes from a valid
encoding, so nothing outside the window can change. Separate matches of the split pattern are simply
concatenated.
"""

import base64
import heapq
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import RaggedArray, from_list_array, to_utf8_bytes
from starlens.llm.chunks import ChunkEncoder
from starlens.llm.tasks import share, with_computed_columns

# Matches contractions, words, numbers, punctuation and whitespace, as the public rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_MAX_CACHED_WINDOWS = 1 << 17
_MAX_CACHED_WINDOW_BYTES = 32

Tokens = tuple[int, ...]


class BytePairCodec(ChunkEncoder):
    """BPE encoder and decoder for a rank file with one base64 token and its rank per line."""

    def __init__(self, path: str, leaf_bytes: int = 8):
        super().__init__()
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if leaf_bytes < 1 or any(
            bytes([byte]) not in self._ranks for byte in range(256)
        ):
            raise ValueError(
                "leaves must not be empty, and every single byte needs a rank"
            )
        self._leaf_bytes = leaf_bytes
        # The extra last entry is a sentinel for out-of-vocabulary ids.
        self._tokens = [b""] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            self._tokens[rank] = token

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }

    def encode_chunks(self, chunks: list[str]) -> Iterable[Sequence[int]]:
        for chunk in chunks:
            ids: list[int] = []
            for piece in map(str.encode, _SPLIT_REGEX.findall(chunk)):
                ids += (
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self.reduce(piece)
                )
            yield ids

    def reduce(self, piece: bytes) -> Tokens:
        """Encode a piece by recursively encoding and joining its halves."""
        if len(piece) <= self._leaf_bytes:
            return self._remembered(piece)
        middle = len(piece) // 2
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings (the monoid product, with ``()`` as its identity)."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            window_bytes = b"".join([self._tokens[token] for token in window])
            merged = (
                self._remembered
                if len(window_bytes) <= _MAX_CACHED_WINDOW_BYTES
                else self.merge
            )(window_bytes)
            left_stable = n_left >= len(left) or merged[0] == window[0]
            right_stable = n_right >= len(right) or merged[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    @cached_property
    def _remembered(self) -> Callable[[bytes], Tokens]:
        """LRU-cached ``merge``. Leaves and windows repeat far more often than whole words."""
        return lru_cache(_MAX_CACHED_WINDOWS)(self.merge)

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-ranked pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        # ``ends[i]`` is the end offset of the token starting at byte i, or 0 once it is merged away.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self._tokens, pa.large_binary())

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes. Null and unknown ids (e.g. special tokens) are empty.

        Token bytes are gathered into one contiguous buffer, so concatenation is zero-copy: each
        text is the byte range from its first token to its last.
        """
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        token_bytes = to_utf8_bytes(self._token_array.take(lookup_ids.astype(np.int32)))
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without special tokens. Null text is treated as empty.

    The ids are an array, or binary little-endian unsigned 32-bit integers if ``packed`` is set.
    ``round_trip`` also adds ``decoded``, as ``decode_documents`` would, without a second pass.
    """
    shared_codec = share(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> Sequence:
        ids = shared_codec.value.encode(texts)
        columns = [ids.to_binary() if packed else ids.to_lists(), ids.lengths]
        return [*columns, shared_codec.value.decode(ids)] if round_trip else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        docs, encode, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column. Null is treated as empty."""
    shared_codec = share(encoded_df.sparkSession, codec)

    def decode(ids: pa.Array) -> Sequence:
        if pa.types.is_nested(ids.type):
            return [shared_codec.value.decode(from_list_array(ids))]
        packed = to_utf8_bytes(ids)
        return [
            shared_codec.value.decode(
                RaggedArray(packed.values.view("<u4"), packed.offsets // 4)
            )
        ]

    return with_computed_columns(
        encoded_df, decode, "decoded binary", F.col("token_ids")
    )
