"""Helpers for running batch functions in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlens.functions.text import quoted
from starlens.llm.arrays import is_run_start
from starlens.sources.workspace import stage

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string and replace malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether text is only ASCII whitespace. The first-byte check usually skips the regex."""
    return (text < "!") & ~text.rlike(r"\S")


def document_join_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated.

    The key sorts by id, nulls first.
    """
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names not in ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into consecutive row slices of about ``target_size`` bytes or elements.

    Structs are sized by their first field.
    """
    if isinstance(values, pa.StructArray):
        values = values.field(0)
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    cumulative_sizes = np.cumsum(lengths.to_numpy().astype(np.int64) + _ROW_OVERHEAD)
    starts = np.flatnonzero(is_run_start(cumulative_sizes // target_size)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    output_schema: str,
    input_col: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns by applying ``batch_fn`` to slices of ``input_col`` (the text by default).

    ``output_schema`` declares the new columns in DDL. Only the input column is sent to Python, so
    column pruning and predicate pushdown still apply to the other columns.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(columns: Sequence) -> pa.Array:
        typed_columns = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_columns, fields=fields)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield to_struct_array(batch_fn(batch[row_slice]))

    # Wrap the UDF in a generator so it runs once, even if a downstream filter reads its output.
    computed = F.inline(
        F.array(compute_columns(sanitize_utf8() if input_col is None else input_col))
    )
    return df.select(*columns_except(df, schema.names), computed)


def checkpoint_to_storage(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark delete its upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest shuffle.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, staging_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers reuse the object and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
