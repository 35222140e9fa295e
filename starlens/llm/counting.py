"""Count hashed features per document and across a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import RaggedArray, is_run_start, top_bits
from starlens.llm.tasks import SLICE_BYTES, iter_slices, sanitize_utf8

# Maps texts to bucket indices, with one ``RaggedArray`` per feature type.
Featurizer = Callable[[pa.Array], Iterable[RaggedArray]]

# Maximum number of counters per task or broadcast model, regardless of corpus size.
MAX_CELLS = 1 << 24


def to_buckets(hashes: RaggedArray, bits: int) -> RaggedArray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return RaggedArray(top_bits(hashes.values, bits), hashes.offsets)


def count_buckets(
    docs: DataFrame,
    featurize: Featurizer,
    bits: int,
    group: Column | None = None,
    groups: int = 1,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Return bucket counts per group as a matrix of shape ``(groups, 2 ** bits)``.

    ``group`` is each row's zero-based group index. Counts are pre-aggregated in each task, so at
    most one row per task and cell is shuffled, regardless of feature frequency.
    """
    if groups << bits > MAX_CELLS:
        raise ValueError(
            f"{groups} classes of 2^{bits} buckets exceed {MAX_CELLS} counters"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(groups << bits, np.int64)
        for batch in batches:
            group_offsets = batch["group"].to_numpy() << bits
            for row_slice in iter_slices(batch["text"], slice_bytes):
                for features in featurize(batch["text"][row_slice]):
                    np.add.at(
                        totals,
                        features.values
                        + np.repeat(group_offsets[row_slice], features.lengths),
                        1,
                    )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    group_index = (F.lit(0) if group is None else group).cast("long")
    cell_counts = (
        docs.select(group_index.alias("group"), sanitize_utf8().alias("text"))
        .mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(groups << bits, np.int64)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts.reshape(groups, 1 << bits)


def sparse_counts(features: RaggedArray, bits: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct buckets and their counts in compressed sparse row (CSR) form."""
    index_dtype = np.promote_types(np.min_scalar_type(len(features) << bits), np.uint32)
    row_starts = (np.arange(len(features) + 1) << bits).astype(index_dtype)
    cells = np.repeat(row_starts[:-1], features.lengths) | features.values.astype(
        index_dtype
    )
    cells.sort()
    first_indices = np.flatnonzero(is_run_start(cells))
    nonzero_cells = cells[first_indices]
    buckets = (nonzero_cells & ((1 << bits) - 1)).astype(np.intp)
    return RaggedArray(buckets, nonzero_cells.searchsorted(row_starts)), np.diff(
        first_indices, append=len(cells)
    )
