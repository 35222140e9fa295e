"""Customer location history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.dedup import last_per_key
from starlens.sources.schemas import SOURCE_ORDER


def build_location_history(lines_df: DataFrame) -> DataFrame:
    """Build one row per location version, valid from its first order date until the next version.

    The last line of each day determines that day's location. Lines are deduplicated first, so the
    window functions process at most one row per customer and day.
    """
    location_sql = "struct(city, state_name, country_region) AS place"
    locations_df = lines_df.where("customer_key IS NOT NULL").selectExpr(
        "customer_key", "order_date", SOURCE_ORDER, location_sql
    )
    customer_window = Window.partitionBy("customer_key").orderBy("order_date")
    return (
        last_per_key(locations_df, ["customer_key", "order_date"], [SOURCE_ORDER])
        .withColumn("previous", F.lag("place").over(customer_window))
        .where("place IS DISTINCT FROM previous")
        .select(
            "customer_key",
            F.row_number().over(customer_window).alias("version_number"),
            "place.*",
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(customer_window).alias("valid_to"),
        )
    )
