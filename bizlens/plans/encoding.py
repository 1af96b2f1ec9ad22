"""Encoded views of the cohort: sparse indicators, level lists, the wide block,
positional row numbers and the adoption lift of each attribute level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.encoding import (
    collect_levels,
    indicator_name,
    level_table,
    one_hot_cells,
    storable_names,
    wide_indicators,
)
from bizlens.operators.indexing import ordinal_index
from bizlens.plans.cohort import ENCODED_COLUMNS, business_cohort, covid_status_clean, labelled_cohort
from bizlens.plans.reports import attribute_adoption_lift
from bizlens.sources.tables import load_inputs


def entity_one_hot(cohort: DataFrame) -> DataFrame:
    """Sparse one-hot cells of the cohort's fifteen encoded columns."""
    return one_hot_cells(cohort, "business_id", ENCODED_COLUMNS)


def attribute_levels(cohort: DataFrame) -> DataFrame:
    """Levels of each encoded column, their business counts and block positions."""
    return level_table(entity_one_hot(cohort)).select("attribute", "level", "n_businesses", "position")


def entity_features(cohort: DataFrame) -> DataFrame:
    """Key, category count and one 0/1 column per observed level of each encoded column.

    Columns are named ``attribute_level``; a name equal to an earlier one when
    case is ignored gets a ``__2`` suffix so every column can be referenced.
    """
    pairs = collect_levels(attribute_levels(cohort), ENCODED_COLUMNS)
    names = storable_names([indicator_name(a, lv) for a, lv in pairs])
    cols = [c.alias(n) for c, n in zip(wide_indicators(cohort, pairs), names)]
    return cohort.select("business_id", "num_of_categories", *cols)


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return business_cohort(load_inputs(spark, base_dir, names=("business",)).business)


def business_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort businesses with category count and the fifteen encoded columns."""
    return _cohort(spark, base_dir)


def entity_one_hot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cohort business and encoded column, naming the level set."""
    return entity_one_hot(_cohort(spark, base_dir))


def attribute_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of the encoded cohort columns with business counts and positions."""
    return attribute_levels(_cohort(spark, base_dir))


def entity_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide cohort block: key, category count, one indicator per level."""
    return entity_features(_cohort(spark, base_dir))


def row_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort businesses numbered 1..n by business id, without gaps."""
    cohort = _cohort(spark, base_dir).select("business_id")
    return ordinal_index(cohort, [("business_id", True)], name="row_index")


def attribute_adoption_lift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share per encoded attribute level and its lift over the cohort's."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    return attribute_adoption_lift(one_hot_cells(members, "label", ENCODED_COLUMNS))
