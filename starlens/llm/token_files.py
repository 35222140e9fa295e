"""Read and write token ids as flat binary files that a trainer can memory-map.

Each shard in a folder consists of three headerless little-endian files:

- ``<shard>.tokens``: the documents' concatenated unsigned token ids, ``id_bytes`` bytes each;
- ``<shard>.offsets``: unsigned 64-bit document start offsets, followed by the shard's end offset;
- ``<shard>.docs``: signed 64-bit document ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards in order. A shard's ``base`` is the total token count
of the preceding shards, so shards written in parallel form a single stream. Each task attempt uses
unique file names and only committed attempts are listed, so executor loss can't corrupt the output.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.arrays import RaggedArray, is_run_start
from starlens.llm.chunks import HuggingFaceEncoder
from starlens.llm.tasks import checkpoint_to_storage, share, iter_slices, sanitize_utf8
from starlens.operators.ordering import with_running_total
from starlens.sources.files import Folder

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard string, id_bytes long, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, encoder: HuggingFaceEncoder, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``path`` must be on shared storage that every executor can open with ``pyarrow.fs``, and must not
    already contain token files. Token ids use two bytes if all fit, otherwise four. Null text yields
    only ``end_id``. Null document ids sort last, ties are ordered by text, and duplicates are kept.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists(_MANIFEST):
        raise FileExistsError(folder / _MANIFEST)
    location = folder.path
    encoder_bc = share(docs.sparkSession, encoder)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"][rows],
                _append_end_token(encoder_bc.value.encode(batch["text"][rows]), end_id),
            )
            for batch in batches
            for rows in iter_slices(batch["text"])
        )
        if first_batch := next(encoded_batches, None):
            yield _write_shard(
                location, chain([first_batch], encoded_batches), id_bytes
            )

    sort_order = F.asc_nulls_last("doc_id")
    shards = checkpoint_to_storage(
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        .repartitionByRange(sort_order, F.substring("text", 1, 16))
        .sortWithinPartitions(sort_order, "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest = with_running_total(shards, ["shard"], "n_tokens", "position", "base")
    manifest.withColumn("base", F.col("base") - F.col("n_tokens")).write.parquet(
        folder / _MANIFEST
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Files on a
    mounted file system are memory-mapped; other stores use range reads. The job fails if a
    file's size does not match the manifest.
    """
    folder = Folder(spark, path)
    location = folder.path
    manifest = spark.read.parquet(folder / _MANIFEST)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(location, shard, packed)

    token_ids_type = "binary" if packed else "array<int>"
    return manifest.repartitionByRange(max(manifest.count(), 1), "position").mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
    )


def _append_end_token(token_ids: RaggedArray, end_id: int) -> RaggedArray:
    offsets = token_ids.offsets + np.arange(len(token_ids) + 1)
    return RaggedArray(
        np.insert(token_ids.values, token_ids.offsets[1:], end_id), offsets
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(quote(location, safe="/:@"))
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), root


def _write_shard(
    location: str,
    encoded_batches: Iterable[tuple[pa.Array, RaggedArray]],
    id_bytes: int,
) -> pa.RecordBatch:
    fs, root = _resolve_filesystem(location)
    fs.create_dir(root)
    shard_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex[:12]}"
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{root}/{shard_name}.tokens") as tokens_file,
        fs.open_output_stream(f"{root}/{shard_name}.offsets") as offsets_file,
        fs.open_output_stream(f"{root}/{shard_name}.docs") as docs_file,
    ):
        offsets_file.write(bytes(8))
        for doc_ids, token_ids in encoded_batches:
            tokens_file.write(token_ids.values.astype(f"<u{id_bytes}").tobytes())
            offsets_file.write(
                (n_tokens + token_ids.offsets[1:]).astype("<u8").tobytes()
            )
            docs_file.write(doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(token_ids), n_tokens + len(token_ids.values)
    manifest_row = {
        "shard": shard_name,
        "id_bytes": id_bytes,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_shard(location: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(location)
    shard_path = f"{root}/{shard['shard']}"
    id_bytes = shard["id_bytes"]
    with (
        fs.open_input_file(f"{shard_path}.tokens") as tokens_file,
        fs.open_input_file(f"{shard_path}.offsets") as offsets_file,
        fs.open_input_file(f"{shard_path}.docs") as docs_file,
    ):
        if (tokens_file.size(), offsets_file.size()) != (
            id_bytes * shard["n_tokens"],
            8 * shard["n_docs"] + 8,
        ):
            raise OSError(
                f"the files of {shard_path} don't have the sizes that the manifest states"
            )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        non_null_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        batch_starts = np.flatnonzero(
            is_run_start(offsets[1:] // _TOKENS_PER_BATCH)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], shard["n_docs"]]):
            bounds = offsets[start : end + 1]
            buffer = tokens_file.read_buffer(int(bounds[-1] - bounds[0]) * id_bytes)
            token_ids = RaggedArray(
                np.frombuffer(buffer, f"<u{id_bytes}").astype("<i4"), bounds - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "token_ids": (
                        token_ids.to_binary().cast(pa.binary())
                        if packed
                        else token_ids.to_lists().cast(pa.list_(pa.int32()))
                    ),
                }
            )
