"""Star schema model and the joins shared by all measures and reports.

Filters propagate from the date, product and customer dimensions to the sales fact. The forecast is
stored at country, brand and year grain, so it is joined on those attributes instead of by key.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cache, cached_property, partial
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.dates import CALENDAR_ATTRIBUTES
from starlens.functions.money import total
from starlens.operators import joins
from starlens.operators.joins import (
    fits_broadcast,
    join_groups,
    lookup_join,
    filter_to_key_range,
)
from starlens.operators.partitions import fan_out_join, tasks_for
from starlens.sources.csv_tables import find_csv, read_csv
from starlens.sources.files import Folder
from starlens.sources.schemas import MART, MODEL, Layout
from starlens.sources.store import Snapshot, TableStore
from starlens.sources.tables import read_table
from starlens.sources.workspace import checkpoint, stage

# Allowed values by attribute: a row must match one value of every attribute. Nulls never match.
Slicers = Mapping[str, Collection]

# Attributes available for grouping and filtering, per dimension, in join order.
# Products are joined last to keep their long names out of the other joins' shuffles.
ATTRIBUTES = {
    "date": tuple(CALENDAR_ATTRIBUTES),
    "customer": tuple(MART["customer"].columns),
    "product": tuple(MART["product"].columns),
}

# The attribute that joins each dimension to the forecast.
FORECAST_GRAIN = {
    "date": "calendar_year",
    "product": "brand",
    "customer": "country_region",
}
# Forecast-only dimensions, mapped to the attribute that each provides.
CONFORMED_ATTRIBUTES = {"geography": "country_region", "brand": "brand"}
# Attributes whose cardinality grows with the size of their dimension.
_HIGH_CARDINALITY_ATTRIBUTES = {
    "product": {"product_key", "product_name"},
    "customer": {"customer_key", "customer_code", "customer_name", "city"},
}

# Parquet copy of the sales fact, organised by date. Stored in its CSV folder; CSV readers skip it.
COLUMNAR_COPY = "_columnar/by_date"
# File that records the path of the star a store was initialised from.
_ORIGIN = "_origin"


class RequestError(ValueError):
    """Raised when a requested grouping, slicer or measure is not supported."""


def get_dimension_attributes(dimension: str, names: Iterable[str]) -> list[str]:
    """Return the distinct attribute names that belong to the dimension."""
    names = list(dict.fromkeys(names))
    unknown = set(names).difference(*ATTRIBUTES.values())
    if unknown:
        raise RequestError(f"unknown attributes: {', '.join(sorted(unknown))}")
    return [name for name in names if name in ATTRIBUTES[dimension]]


def get_high_cardinality_dimensions(names: Collection[str]) -> list[str]:
    """Return the dimensions that have a high-cardinality attribute in ``names``."""
    return [
        dimension
        for dimension, attrs in _HIGH_CARDINALITY_ATTRIBUTES.items()
        if not attrs.isdisjoint(names)
    ]


def clear_slicers(slicers: Slicers | None, names: Collection[str]) -> Slicers:
    """Return the slicers without those on the given attributes."""
    return {
        name: values for name, values in (slicers or {}).items() if name not in names
    }


def intersect_slicers(slicers: Slicers | None, selection: Slicers) -> Slicers:
    """Cross-filter the slicers by a chart selection, keeping only values that both allow."""
    result = dict(slicers or {})
    for name, values in selection.items():
        result[name] = [value for value in values if value in result.get(name, values)]
    return result


def apply_slicers(rows: DataFrame, slicers: Slicers | None) -> DataFrame:
    """Filter the rows by the slicers, ignoring any slicer whose column is absent."""
    for name, values in (slicers or {}).items():
        if isinstance(values, str):
            raise TypeError(f"slicer {name} needs a collection of values, not one text")
        if name in rows.columns:
            rows = rows.where(F.col(name).isin(list(values)))
    return rows


def _role(name: str) -> property:
    return property(lambda star: star.table(name), doc=f"The {name} table.")


class Star:
    """A star schema of five dimensions and two facts, each uniquely keyed by its first column.

    ``open_table`` loads the table for a role. It is called lazily and cached, so a report only
    lists the files it needs. ``resolved`` names the attributes already present on the sales fact.
    """

    date = _role("date")
    product = _role("product")
    customer = _role("customer")
    geography = _role("geography")
    brand = _role("brand")
    sales = _role("sales")
    forecast = _role("forecast")

    def __init__(
        self, open_table: Callable[[str], DataFrame], resolved: Collection[str] = ()
    ):
        self.table = cache(open_table)
        self._resolved = frozenset(resolved)
        self._unfiltered = self
        self._hot_keys: dict[tuple, dict[str, DataFrame]] = {}
        self._hot_keys_lock = Lock()

    @classmethod
    def of(cls, **tables: DataFrame) -> Self:
        """Create a star from DataFrames keyed by role."""
        return cls(tables.__getitem__)

    def replacing(
        self, resolved: Collection[str] | None = None, **tables: DataFrame
    ) -> Self:
        """Return a star with the tables for the given roles replaced."""
        return type(self)(
            lambda role: tables[role] if role in tables else self.table(role),
            self._resolved if resolved is None else resolved,
        )

    def pinned(self) -> Self:
        """Return a star with all tables opened eagerly, so files added later are ignored."""
        return self.replacing(**{role: self.table(role) for role in MODEL})

    def tables(self, layout: Layout) -> dict[str, DataFrame]:
        """Return all seven tables, keyed by their names in the layout."""
        return {table.name: self.table(role) for role, table in layout.items()}

    def where(self, condition: Column | str) -> Self:
        """Return a star with sales filtered by a condition on the fact's own columns."""
        filtered = self.replacing(sales=self.sales.where(condition))
        filtered._unfiltered = self._unfiltered
        return filtered

    def booked(self) -> Self:
        """Return a star with sales filtered to non-null amounts, including returns."""
        return self.where("sales_amount IS NOT NULL")

    def purchases(self) -> Self:
        """Return a star with sales filtered to positive amounts."""
        return self.where("sales_amount > 0")

    def tasks_for(self, by: Collection[str]) -> int | None:
        """Return the task count needed to group on ``by``, or None if there are few groups."""
        return (
            tasks_for(self.sales, self._unfiltered._line_count)
            if get_high_cardinality_dimensions(by)
            else None
        )

    def clustered_for(
        self, by: Collection[str], slicers: Slicers | None = None
    ) -> Self:
        """Return a star with sales repartitioned to limit the number of ``by`` groups per task.

        Sales are range-partitioned by product or customer, with hot keys split across partitions.
        This is skipped when a join with a large dimension will shuffle the rows anyway.
        """
        for dimension, names in self._missing([*by, *(slicers or {})]).items():
            if dimension != "date" and not fits_broadcast(
                self._dimension(dimension, names)
            ):
                return self
        unresolved = set(by) - self._resolved
        num_tasks = self.tasks_for(unresolved)
        if num_tasks is None or num_tasks <= self.sales.rdd.getNumPartitions():
            return self
        keys = [
            f"{dimension}_key"
            for dimension in get_high_cardinality_dimensions(unresolved)
        ]
        clustered = self.replacing(
            sales=self.sales.repartitionByRange(num_tasks, *keys, "sales_key")
        )
        clustered._unfiltered = self._unfiltered
        return clustered

    def members(
        self, dimension: str, attributes: Sequence[str], slicers: Slicers | None = None
    ) -> DataFrame:
        """Return a filtered dimension's distinct attribute values, with or without sales."""
        dim_df = self._dimension(
            dimension,
            get_dimension_attributes(dimension, [*attributes, *(slicers or {})]),
        )
        return (
            apply_slicers(dim_df, slicers)
            .selectExpr(*dict.fromkeys(attributes))
            .distinct()
        )

    def lines(self, *attributes: str, slicers: Slicers | None = None) -> DataFrame:
        """Return the sales rows matching the slicers, enriched with the given attributes.

        Only the required dimensions are joined. Attributes are null for rows with an unmatched
        foreign key, including the key itself when it is requested as an attribute.
        """
        df = self._sales_near(slicers)
        missing = self._missing([*attributes, *(slicers or {})])
        tables = {role: self._dimension(role, names) for role, names in missing.items()}
        tables |= {
            role: _stage_filtered_dimension(tables[role], slicers)
            for role in tables
            if role != "date"
        }
        large_dims = [
            role
            for role in tables
            if role != "date" and not fits_broadcast(tables[role])
        ]
        for dimension, dim_df in tables.items():
            join_key = f"{dimension}_key"
            df = df.withColumn("_key", F.expr(join_key)).drop(*missing[dimension])
            if dimension == "date":
                df = df.join(joins.broadcast_calendar(dim_df), "_key", "left")
            else:
                get_hot_keys = partial(
                    self._unfiltered._find_hot_keys, dimension, large_dims, slicers
                )
                df = lookup_join(
                    df,
                    dim_df,
                    "_key",
                    spread_by="sales_key",
                    known_hot_keys=get_hot_keys,
                )
        return apply_slicers(df.drop("_key"), slicers)

    def amounts(self, *attributes: str, slicers: Slicers | None = None) -> DataFrame:
        """Return rows whose ``sales_amount`` sums to the sales for each attribute combination.

        The fact is pre-aggregated before joining the last dimension that is too large to broadcast.
        This leaves few rows to shuffle even for hot keys, and raw lines are shuffled at most once.
        """
        for dimension, names in reversed(
            self._missing([*attributes, *(slicers or {})]).items()
        ):
            dim_df = self._dimension(dimension, names)
            if dimension != "date" and not fits_broadcast(dim_df):
                other_attrs = [
                    name for name in dict.fromkeys(attributes) if name not in names
                ]
                return (
                    self.booked()
                    .lines(*other_attrs, slicers=clear_slicers(slicers, names))
                    .groupBy(F.expr(f"{dimension}_key AS _key"), *other_attrs)
                    .agg(total("sales_amount").alias("sales_amount"))
                    .join(dim_df, "_key", "left")
                    .transform(apply_slicers, slicers)
                )
        return (
            self.booked()
            .clustered_for(attributes, slicers)
            .lines(*attributes, slicers=slicers)
        )

    def sales_by(self, by: Sequence[str], slicers: Slicers | None = None) -> DataFrame:
        """Return total ``sales`` per non-empty group, or a grand total if ``by`` is empty."""
        return _sum_sales(self.amounts(*by, slicers=slicers), by)

    def sales_per_customer(self, slicers: Slicers | None = None) -> DataFrame:
        """Return the customer dimension rows that have sales lines, with their total ``sales``."""
        customer_sales = _sum_sales(
            self.booked().lines(slicers=slicers), ["customer_key"]
        )
        return self.customer.join(customer_sales, "customer_key")

    def named_forecast(self) -> DataFrame:
        """Return the forecast with country and brand names, which are null for unmatched keys."""
        df = self.forecast
        for dimension, name in CONFORMED_ATTRIBUTES.items():
            if name not in self.forecast.columns:
                df = df.join(self.table(dimension), f"{dimension}_key", "left")
        return df.selectExpr(
            "forecast_key", *CONFORMED_ATTRIBUTES.values(), "forecast_year", "forecast"
        )

    def forecast_entries(self) -> DataFrame:
        """Return forecast rows with a non-null amount, using the same attribute names as sales."""
        forecast_df = self.named_forecast().where("forecast IS NOT NULL")
        return forecast_df.withColumnRenamed("forecast_year", "calendar_year")

    def forecast_by(
        self, by: Sequence[str], slicers: Slicers | None = None
    ) -> DataFrame:
        """Return the ``forecast`` total and ``forecast_rows`` count for each group.

        A group matches the years, brands and countries of its dimension rows. Forecasts are not
        allocated to a finer grain: a state gets its country's full forecast and a month its year's,
        so the results may be non-additive.

        Any product can pair with any customer, so when ``by`` has high-cardinality attributes from
        both dimensions, only the groups with sales are returned.
        """
        members_by_key = {
            join_key: self.members(
                dimension, [join_key, *get_dimension_attributes(dimension, by)], slicers
            )
            for dimension, join_key in FORECAST_GRAIN.items()
        }
        forecast_df = self.forecast_entries()
        high_cardinality_dims = get_high_cardinality_dimensions(by)
        if len(high_cardinality_dims) < len(_HIGH_CARDINALITY_ATTRIBUTES):
            for dimension, join_key in FORECAST_GRAIN.items():
                if dimension not in high_cardinality_dims:
                    forecast_df = forecast_df.join(members_by_key[join_key], join_key)
            for dimension in high_cardinality_dims:
                join_key, dim_attrs = FORECAST_GRAIN[
                    dimension
                ], get_dimension_attributes(dimension, by)
                forecast_df = fan_out_join(
                    members_by_key[join_key],
                    stage(forecast_df),
                    join_key,
                    spread_by=dim_attrs,
                )
        else:
            groups = self.sales_by(by, slicers).select(*by)
            for join_key, members in members_by_key.items():
                if group_keys := [name for name in members.columns if name in by]:
                    groups = join_groups(groups, stage(members), group_keys, "inner")
                else:
                    forecast_df = forecast_df.join(members, join_key)
            forecast_df = groups.join(
                stage(forecast_df),
                [key for key in members_by_key if key in groups.columns],
            )
        return forecast_df.groupBy(*by).agg(
            total("forecast").alias("forecast"), F.expr("count(*) AS forecast_rows")
        )

    def condensed(self, *attributes: str, slicers: Slicers | None = None) -> Self:
        """Return a star with sales pre-aggregated by the given attributes.

        The result serves ``sales_by`` queries on those attributes without rescanning the fact.
        """
        names = list(dict.fromkeys(attributes))
        sales = self.sales_by(names, slicers).withColumnRenamed("sales", "sales_amount")
        return self.replacing(resolved=names, sales=checkpoint(sales))

    @cached_property
    def _line_count(self) -> int:
        return self.sales.count()

    def _find_hot_keys(
        self, dimension: str, large_dims: Sequence[str], slicers: Slicers | None
    ) -> DataFrame:
        """Return the fact's hot keys for one of the dimensions in ``large_dims``.

        Keys for all of ``large_dims`` are sampled in a single scan and cached per date filter.
        """
        date_slicers = {
            name: tuple(slicers[name])
            for name in get_dimension_attributes("date", slicers or {})
        }
        with self._hot_keys_lock:
            cached = self._hot_keys.setdefault(tuple(date_slicers.items()), {})
            if keys := [
                f"{role}_key" for role in large_dims if f"{role}_key" not in cached
            ]:
                hot_keys = joins.find_hot_keys(self._sales_near(date_slicers), *keys)
                hot_keys = hot_keys.withColumnRenamed(keys[0], "_key")
                cached |= {key: hot_keys.where(F.col("_column") == key) for key in keys}
        return cached[f"{dimension}_key"]

    def _sales_near(self, slicers: Slicers | None) -> DataFrame:
        """Return the fact, pruned to the selected date key range when that reduces the scan."""
        date_attrs = self._missing(list(slicers or {})).get("date")
        if date_attrs is None:
            return self.sales
        dates_df = apply_slicers(self._dimension("date", date_attrs), slicers)
        return filter_to_key_range(
            self.sales, dates_df.withColumnRenamed("_key", "date_key"), "date_key"
        )

    def _missing(self, attributes: Sequence[str]) -> dict[str, list[str]]:
        """Return the attributes that still require a join, grouped by dimension."""
        unresolved = [name for name in attributes if name not in self._resolved]
        attrs_by_dim = {
            dimension: get_dimension_attributes(dimension, unresolved)
            for dimension in ATTRIBUTES
        }
        return {dimension: names for dimension, names in attrs_by_dim.items() if names}

    def _dimension(self, dimension: str, names: Sequence[str]) -> DataFrame:
        columns = [f"{CALENDAR_ATTRIBUTES.get(name, name)} AS {name}" for name in names]
        return self.table(dimension).selectExpr(f"{dimension}_key AS _key", *columns)


def _stage_filtered_dimension(dim_df: DataFrame, slicers: Slicers | None) -> DataFrame:
    """Filter and stage a large dimension, since the result may be small enough to broadcast."""
    if set(dim_df.columns).isdisjoint(slicers or {}) or fits_broadcast(dim_df):
        return dim_df
    return stage(apply_slicers(dim_df, slicers))


def _sum_sales(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(total("sales_amount").alias("sales"))


def read_star(spark: SparkSession, path: str) -> Star:
    """Read a star from a load's CSV output, a store's latest version, or Parquet mart tables.

    Tables missing from a store are read from the star it was initialised from.
    """
    folder = Folder(spark, path)
    store = TableStore(spark, path)
    if store.exists():
        origin = (
            read_star(spark, folder.read_text(_ORIGIN))
            if folder.exists(_ORIGIN)
            else None
        )
        return read_snapshot_star(store.snapshot(), origin)
    if find_csv(folder, MODEL["sales"]):
        star = read_star_csv(spark, path)
        parquet_path = f"{MODEL['sales'].name}/{COLUMNAR_COPY}"
        if folder.exists(parquet_path):
            sales = spark.read.schema(MODEL["sales"].ddl).parquet(folder / parquet_path)
            return star.replacing(sales=sales)
        return star
    return Star(lambda role: read_table(spark, path, MART[role]))


def read_snapshot_star(snapshot: Snapshot, origin: Star | None = None) -> Star:
    """Read a star from a store snapshot, falling back to ``origin`` for missing tables."""

    def open_table(role: str) -> DataFrame:
        name = MODEL[role].name
        return (
            snapshot.read(name)
            if name in snapshot or origin is None
            else origin.table(role)
        )

    return Star(open_table)


def copy_star(store: TableStore, origin: str, roles: Iterable[str]) -> TableStore:
    """Initialise a store with the given tables from the star at ``origin``, unless it has them."""
    star = read_star(store.spark, origin)
    tables = {role: star.table(role).select(MART[role].columns) for role in roles}
    if "sales" in tables:
        tables["sales"] = tables["sales"].withColumn(
            "export_id", F.expr("string(NULL)")
        )
    origin = Folder(store.spark, origin).path
    if origin != store.folder.path and not store.folder.exists(_ORIGIN):
        store.folder.write_text(_ORIGIN, origin)
    store.initialise({MODEL[role].name: df for role, df in tables.items()})
    return store


def read_star_csv(spark: SparkSession, path: str, layout: Layout = MODEL) -> Star:
    """Read a star from CSV folders named ``<name>`` or single files named ``<name>.csv``."""
    return Star(lambda role: read_csv(spark, path, layout[role]))
