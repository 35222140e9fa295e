"""Join operators that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import quoted
from starlens.sources.workspace import checkpoint

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SAMPLE_FRACTION = 0.01
# A hot key's salt buckets are sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 8
_MAX_CALENDAR_BROADCAST_BYTES = 8 * 2**20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_calendar(days: DataFrame) -> DataFrame:
    """Broadcast a date table unless it is too large, e.g. when a mistyped year widens its range."""
    return (
        F.broadcast(days)
        if _estimate_size_bytes(days) <= _MAX_CALENDAR_BROADCAST_BYTES
        else days
    )


def filter_to_key_range(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the min/max range of ``keys`` before joining with them.

    The bounds are pushed down to the scan, which skips files and row groups outside the range.
    """
    if fits_broadcast(df):
        return df
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return df.where(F.col(key).between(min_key, max_key))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    sample_from: DataFrame | None = None,
    known_hot_keys: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``.

    A table within the broadcast threshold is joined without a shuffle. Otherwise, rows with hot
    and null keys are salted by the hash of ``spread_by``, and only the lookup rows of hot keys are
    replicated per salt. ``sample_from`` is a cheaper source of the same keys as ``rows``, and
    ``known_hot_keys`` returns a ``find_hot_keys`` result shared by several joins.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, key, "left")

    sample_from = rows if sample_from is None else sample_from
    detected_keys = (
        known_hot_keys() if known_hot_keys else find_hot_keys(sample_from, key)
    )
    hot_keys = F.broadcast(detected_keys.select(key, "_pieces"))
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_groups(df, hot_keys, [key], "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_df = with_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts).cast("int"))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def find_hot_keys(rows: DataFrame, key: str, *other_keys: str) -> DataFrame:
    """Find the keys that need salting, with a salt count ``_pieces`` proportional to row count.

    The salt counts sum to a fixed multiple of the shuffle partitions, which bounds the result size.
    The result is based on a sample, so it is checkpointed: both join sides must see the same keys.

    ``other_keys`` of the same type are checked in the same scan. Their values also appear in the
    ``key`` column, and ``_column`` identifies each value's source column.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_CONF, conf.get("spark.sql.shuffle.partitions"))
    )
    keys = [key, *other_keys]
    sample = rows.select(keys).sample(fraction=_SAMPLE_FRACTION, seed=0)
    counts = sample.unpivot([], keys, "_column", key).groupBy("_column", key).count()
    share = F.col("count") * len(keys) / counts.agg(F.sum("count")).scalar()
    num_salts = (share * num_partitions * _SALTS_PER_PARTITION).cast("int")
    return checkpoint(
        counts.select("_column", key, num_salts.alias("_pieces")).where("_pieces > 1")
    )


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, matching keys as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(aliases[key])}" for key in keys
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def join_group_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's ``totals`` to its rows. Without keys, ``totals`` must be a single row.

    An equivalent window would process each group in one task. With a join, Spark measures the
    totals at runtime, broadcasts them if they are small, and otherwise splits skewed partitions.
    """
    if keys:
        return join_groups(rows, totals, keys, "left")
    return rows.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )
