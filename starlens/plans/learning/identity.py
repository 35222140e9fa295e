"""Identity resolution for people registered under multiple customer keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import zero_if_null, total
from starlens.functions.text import UNKNOWN
from starlens.operators.components import connected_components
from starlens.operators.joins import lookup_join
from starlens.operators.reshape import stack
from starlens.sources.workspace import stage
from starlens.star import Star

# Two keys belong to the same person if they match on all columns of any one identifier.
IDENTIFIERS = (("customer_code",), ("customer_name", "city", "country_region"))


def build_identity_links(customer: DataFrame) -> DataFrame:
    """Link each customer key to ``first_key``, the smallest key sharing each of its identifiers.

    Linking to the smallest key connects n keys with n - 1 edges instead of one per pair.
    """
    identifier_exprs = []
    for columns in IDENTIFIERS:
        all_known = " AND ".join(f"{name} NOT IN ('', '{UNKNOWN}')" for name in columns)
        identifier_exprs.append(
            [f"if({all_known}, to_json(array({', '.join(columns)})), NULL)"]
        )
    identifiers = customer.select(
        "customer_key", stack(["identifier"], identifier_exprs)
    ).dropna()
    min_keys = identifiers.groupBy("identifier").agg(
        F.expr("min(customer_key) AS first_key")
    )
    return lookup_join(identifiers, min_keys, "identifier", spread_by="customer_key")


def build_identity_clusters(star: Star) -> DataFrame:
    """Return each customer key with the smallest key, size and sales of its connected component."""
    components = connected_components(
        build_identity_links(star.customer), "customer_key", "first_key"
    )
    customer_sales = star.sales.groupBy("customer_key").agg(
        total("sales_amount").alias("sales")
    )
    members = stage(
        star.customer.join(
            components.toDF("customer_key", "root"), "customer_key", "left"
        )
        .join(customer_sales, "customer_key", "left")
        .selectExpr(
            "customer_key", "coalesce(root, customer_key) AS cluster_key", "sales"
        )
    )
    clusters = members.groupBy("cluster_key").agg(
        F.expr("count(*) AS cluster_size"),
        zero_if_null(total("sales")).alias("cluster_sales"),
    )
    return lookup_join(
        members, clusters, "cluster_key", spread_by="customer_key"
    ).select("customer_key", "cluster_key", "cluster_size", "cluster_sales")
