"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import total
from starlens.sources.workspace import checkpoint
from starlens.star import Star

_FEATURES = "array(recency_days, ln(purchase_days), ln(spend))"
# The fit converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def compute_rfm_features(star: Star) -> DataFrame:
    """Compute recency, distinct purchase days and total spend per buyer.

    Recency is the number of days from the buyer's last purchase to the latest one by any buyer.
    """
    buyers = checkpoint(
        star.purchases()
        .lines("calendar_date")
        .where("calendar_date IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.expr("max(calendar_date) AS last_purchase"),
            F.expr("count(DISTINCT calendar_date) AS purchase_days"),
            total("sales_amount").alias("spend"),
        )
        .join(star.customer, "customer_key", "left_semi")
    )
    latest_date = F.lit(buyers.agg(F.max("last_purchase")).first()[0])
    recency = F.datediff(latest_date, "last_purchase").alias("recency_days")
    return buyers.select("customer_key", recency, "purchase_days", "spend")


def segment_customers(star: Star, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the RFM features with a ``segment``, numbered by ascending centroid spend."""
    rfm = compute_rfm_features(star)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(1))
    features = rfm.withColumn("raw", array_to_vector(F.expr(_FEATURES)))
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    features = scaler.fit(features).transform(features)
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, tol=_TOLERANCE, maxIter=100, solver="row"
    ).fit(features)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features).select(*rfm.columns, segment.alias("segment"))
