"""Tokenize a batch by encoding each distinct word once.

Byte-level BPE never merges across matches of its split pattern. Many match boundaries can be
detected from the two adjacent bytes, so a batch is split there with vectorized operations. Only
chunks missing from the worker's cache are encoded, and the token ids are then reassembled per text.
"""

import json
import os
import struct
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starlens.llm.arrays import RaggedArray, classify_bytes, to_utf8_bytes

_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 64

# UTF-8 lead bytes of every character that any regex engine treats as whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_ALPHANUMERIC = bytes(byte for byte in _VISIBLE_ASCII if chr(byte).isalnum())
# (left, right) byte classes between which the split pattern always has a boundary.
_BOUNDARIES = (
    (_VISIBLE_ASCII, b" \t\r\n"),
    (
        _ALPHANUMERIC,
        bytes(byte for byte in _VISIBLE_ASCII if byte not in _ALPHANUMERIC),
    ),
)
_LEFT_OF, _RIGHT_OF = (
    bytes(
        sum((byte in side) << rule for rule, side in enumerate(sides))
        for byte in range(256)
    )
    for sides in zip(*_BOUNDARIES)
)
_ALLOWS_SPACE_PREFIX = bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_chunk_boundaries(text: RaggedArray) -> np.ndarray:
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[1:-1] = (
        classify_bytes(text, _LEFT_OF)[:-1] & classify_bytes(text, _RIGHT_OF)[1:]
    )
    # A space followed by a non-whitespace character always starts a new match.
    is_boundary[:-2] |= (text.values[:-1] == ord(" ")) & classify_bytes(
        text, _ALLOWS_SPACE_PREFIX
    )[1:].view(bool)
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder(ABC):
    """Base class for batch encoders backed by a bounded cache of encoded chunks."""

    def __init__(self, may_cut: bool = True):
        self._may_cut = may_cut
        self._cache: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> Iterable[Sequence[int]]:
        """Return the token ids of each chunk."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as little-endian uint32 token ids. Null is treated as empty."""
        text = to_utf8_bytes(texts)
        boundaries = (
            _find_chunk_boundaries(text) if self._may_cut else np.unique(text.offsets)
        )
        chunks = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        packed = self._packed(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = to_utf8_bytes(pa.array(packed, pa.large_binary()).take(chunks.indices))
        return RaggedArray(
            ids.values.view("<u4"),
            ids.offsets[boundaries.searchsorted(text.offsets)] // 4,
        )

    def _packed(self, chunks: list[bytes]) -> list[bytes]:
        packed = list(map(self._cache.get, chunks))
        uncached_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_chunks = [chunks[index] for index in uncached_indices]
        encoded = self.encode_chunks([chunk.decode() for chunk in uncached_chunks])
        for index, chunk, ids in zip(uncached_indices, uncached_chunks, encoded):
            packed[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
                self._cache[chunk] = packed[index]
        if len(self._cache) > _CACHED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            while len(self._cache) > _CACHED_CHUNKS * 3 // 4:
                self._cache.popitem()
        return packed


class HuggingFaceEncoder(ChunkEncoder):
    """Encoder for a Hugging Face ``tokenizers`` file, read on the driver and sent to executors.

    Special tokens are never added, and their strings are encoded as ordinary text. Truncation and
    padding are disabled. Chunking is skipped for tokenizers that don't split like byte-level BPE.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        super().__init__(
            may_cut=pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_chunks(self, chunks: list[str]) -> Iterable[Sequence[int]]:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)
