"""Export, import and profile a star schema stored as seven CSV tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.reshape import stack, union_all
from starlens.sources.csv_tables import write_csv
from starlens.sources.publishing import publish
from starlens.sources.schemas import MODEL, Layout, Table
from starlens.star import COLUMNAR_COPY, Star, read_star_csv


def write_star_csv(star: Star, path: str, layout: Layout = MODEL) -> None:
    """Write each table as CSV to the folder ``<path>/<name>``, overwriting existing output.

    The ``MODEL`` layout also gets a Parquet copy of sales, so reports scan only the dates needed.
    """
    writers = {
        table.name: partial(write_csv, star.table(role), table)
        for role, table in layout.items()
    }
    if layout is MODEL:
        writers[MODEL["sales"].name] = partial(_write_sales, star.sales)
    publish(star.sales.sparkSession, path, writers)


def _write_sales(sales: DataFrame, path: str) -> None:
    write_csv(sales, MODEL["sales"], path)
    sorted_sales = sales.select(MODEL["sales"].columns).orderBy("date_key", "sales_key")
    sorted_sales.write.parquet(f"{path}/{COLUMNAR_COPY}")


def import_star(spark: SparkSession, path: str, layout: Layout = MODEL) -> Star:
    """Read a star schema from CSV and register its seven tables as temporary views."""
    star = read_star_csv(spark, path, layout)
    for name, df in star.tables(layout).items():
        df.createOrReplaceTempView(name)
    return star


def denormalize_sales(star: Star) -> DataFrame:
    """Join date, product and customer attributes onto sales, keeping unmatched sales rows."""
    attributes = ["calendar_date", "product_name", "brand"]
    attributes += ["customer_code", "customer_name", "country_region"]
    lines = star.lines(*attributes)
    return lines.select(
        "sales_key", *attributes, "quantity", "net_price", "sales_amount"
    )


def profile_star_columns(star: Star, layout: Layout) -> DataFrame:
    """Profile row count, empty fields and text length per column to detect transfer corruption."""
    return union_all(
        _profile_table(star.table(role), table) for role, table in layout.items()
    )


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    agg_exprs = ["count(*) AS row_count"]
    stack_rows = []
    for position, (name, label) in enumerate(zip(table.columns, table.labels), start=1):
        if name in table.text_columns:
            non_empty = f"count_if({name} != '')"
            length = f"coalesce(sum(length({name})), 0)"
        else:
            non_empty = f"count({name})"
            length = "bigint(NULL)"
        column_metrics = {
            f"empty_{name}": f"count(*) - {non_empty}",
            f"length_{name}": length,
        }
        agg_exprs += [f"{expr} AS {alias}" for alias, expr in column_metrics.items()]
        stack_rows.append((f"'{label}'", str(position), "row_count", *column_metrics))
    output_columns = [
        "column_name",
        "column_position",
        "row_count",
        "empty_fields",
        "text_length",
    ]
    return (
        df.selectExpr(*agg_exprs)
        .select(stack(output_columns, stack_rows))
        .selectExpr(f"'{table.name}' AS table_name", "*")
    )
