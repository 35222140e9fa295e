"""Validation queries for the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starlens.plans.validation import integrity, invariants, totals
from starlens.sources.schemas import MART
from starlens.star import read_star


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the six quality gate checks and whether the load may proceed."""
    return integrity.build_quality_gate_report(read_star(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys missing from their dimensions, with affected row counts and amounts."""
    return integrity.find_all_orphan_keys(read_star(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, fact totals and the range of the date dimension."""
    return totals.compute_table_totals(read_star(spark, data_dir), MART)


def model_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seven consistency checks not covered by the quality gate."""
    return invariants.build_invariant_report(read_star(spark, data_dir))
