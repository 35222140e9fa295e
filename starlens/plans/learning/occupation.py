"""Predict a customer's occupation from their purchases using multinomial naive Bayes.

Training is a count aggregation and scoring is a join and a sum, so neither the customers nor the
features have to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import UNKNOWN, row_hash
from starlens.operators.joins import lookup_join
from starlens.sources.workspace import checkpoint, stage
from starlens.star import RequestError, Star

# One in this many customers with a known occupation is held out for evaluation.
_HOLDOUT_MODULUS = 5


def predict_occupations(
    star: Star, attributes: Sequence[str] = ("category",), max_occupations: int = 10_000
) -> DataFrame:
    """Return each customer's dataset split (``customer_role``) and ``predicted_occupation``.

    A feature is one combination of the product ``attributes``. Customers without usable purchases
    get the most frequent occupation. Every purchase is scored for every occupation, so exceeding
    ``max_occupations`` raises ``RequestError``: such a column is free text, not a class label.
    """
    split_expr = f"""
        CASE WHEN occupation = '{UNKNOWN}' THEN 'unknown'
             WHEN customer_key % {_HOLDOUT_MODULUS} = 0 THEN 'holdout'
             ELSE 'train' END
    """
    customers = star.customer.selectExpr(
        "customer_key", "occupation", f"{split_expr} AS customer_role"
    )
    train_customers = customers.where("customer_role = 'train'")
    priors = checkpoint(
        train_customers.groupBy("occupation").agg(F.expr("ln(count(*)) AS prior"))
    )
    if (occupation_count := priors.count()) > max_occupations:
        raise RequestError(
            f"{occupation_count} occupations are more than the {max_occupations} allowed"
        )
    feature_counts = checkpoint(
        star.lines(*attributes)
        .groupBy("customer_key", F.expr(f"{row_hash(attributes)} AS feature"))
        .agg(F.expr("count(*) AS lines"))
    )
    model = _compute_log_likelihoods(
        feature_counts.join(train_customers, "customer_key"), priors
    )
    predictions = (
        lookup_join(feature_counts, model, "feature", spread_by="customer_key")
        .selectExpr("customer_key", "lines", "inline(evidence)")
        .groupBy("customer_key", "occupation")
        .agg(F.expr("max(prior) + sum(lines * likelihood) AS score"))
        .groupBy("customer_key")
        .agg(F.expr("min_by(occupation, struct(-score, occupation)) AS best"))
    )
    majority_class = priors.selectExpr(
        "min_by(occupation, struct(-prior, occupation))"
    ).scalar()
    return customers.join(predictions, "customer_key", "left").select(
        *customers.columns,
        F.coalesce("best", majority_class).alias("predicted_occupation"),
    )


def _compute_log_likelihoods(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each occupation's log prior and Laplace-smoothed log likelihood per feature."""
    # Weight each customer by the square root of their line count, so one bulk buyer can't dominate
    # an occupation. Each window partition holds one row per feature.
    weight = "lines / sqrt(sum(lines) OVER (PARTITION BY customer_key))"
    counts = checkpoint(
        examples.withColumn("weight", F.expr(weight))
        .groupBy("feature", "occupation")
        .agg(F.expr("sum(weight) AS seen"))
    )
    occupations = (
        priors.join(counts, "occupation", "left")
        .groupBy("occupation", "prior")
        .agg(F.expr("coalesce(sum(seen), 0) AS all_seen"))
        .selectExpr("collect_list(struct(occupation, prior, all_seen))")
    )
    log_likelihood = (
        "ln((coalesce(seen[one.occupation], 0) + 1) / (one.all_seen + features))"
    )
    return stage(
        counts.groupBy("feature")
        .agg(F.expr("map_from_entries(collect_list(struct(occupation, seen))) AS seen"))
        .withColumn("occupations", occupations.scalar())
        .withColumn("features", counts.selectExpr("count(DISTINCT feature)").scalar())
        .selectExpr(
            "feature",
            "transform(occupations, one -> named_struct('occupation', one.occupation,"
            f" 'prior', one.prior, 'likelihood', {log_likelihood})) AS evidence",
        )
    )
