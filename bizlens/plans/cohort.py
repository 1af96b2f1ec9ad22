"""The cohort, the status snapshot and the labelled cohort.

The cohort is the set of businesses that offered neither delivery nor takeout
before the pandemic.  The status snapshot says, per business, whether it offered
one during the pandemic (the label) plus seven other status flags.  The labelled
cohort, cohort joined with status, is the population of every adoption report
and of the feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.flags import exact_flag, text_as_boolean
from bizlens.functions.text import raw_item_count
from bizlens.operators.cleaning import first_row_per_key
from bizlens.sources.schemas import COVID_STATUS_COLUMNS, HOURS_FIELDS

# Flat column names given to the business attributes: the source name with the
# prefix dropped, or a shorter spelling.  Listed in the source's field order.
ATTRIBUTE_NAMES = {
    "AcceptsInsurance": "AcceptsInsurance",
    "AgesAllowed": "AgesAllowed",
    "Alcohol": "Alcohol",
    "Ambience": "Ambience",
    "BYOB": "BYOB",
    "BYOBCorkage": "BYOBCorkage",
    "BestNights": "BestNights",
    "BikeParking": "BikeParking",
    "BusinessAcceptsBitcoin": "Bitcoin",
    "BusinessAcceptsCreditCards": "BusinessAcceptsCreditCards",
    "BusinessParking": "Parking",
    "ByAppointmentOnly": "AppOnly",
    "Caters": "Caters",
    "CoatCheck": "Coat_check",
    "Corkage": "Cortage",
    "DietaryRestrictions": "Restriction",
    "DogsAllowed": "DogsAllowed",
    "DriveThru": "Drivethru",
    "GoodForDancing": "GoodForDancing",
    "GoodForKids": "GoodForKids",
    "GoodForMeal": "GoodForMeal",
    "HairSpecializesIn": "HairSpecializeIn",
    "HappyHour": "HappyHour",
    "HasTV": "Has_TV",
    "Music": "Music",
    "NoiseLevel": "NoiseLevel",
    "Open24Hours": "24/7",
    "OutdoorSeating": "OutdoorSeating",
    "RestaurantsAttire": "Attire",
    "RestaurantsCounterService": "CounterService",
    "RestaurantsDelivery": "Delivery",
    "RestaurantsGoodForGroups": "GoodForGroups",
    "RestaurantsPriceRange2": "PriceRange",
    "RestaurantsReservations": "Reservation",
    "RestaurantsTableService": "TableService",
    "RestaurantsTakeOut": "TakeOut",
    "Smoking": "Smoking",
    "WheelchairAccessible": "Wheelchair",
    "WiFi": "Wifi",
}

# Source attributes whose values are encoded for the cohort, in source order.
ENCODED_ATTRIBUTES = [
    "AcceptsInsurance", "Alcohol", "BikeParking", "BusinessAcceptsCreditCards",
    "ByAppointmentOnly", "Caters", "DietaryRestrictions", "DriveThru", "HappyHour",
    "Open24Hours", "OutdoorSeating", "RestaurantsCounterService",
    "RestaurantsReservations", "RestaurantsTableService",
]
# Output names of the fifteen encoded columns: the fourteen attributes, then state.
ENCODED_COLUMNS = [ATTRIBUTE_NAMES[a] for a in ENCODED_ATTRIBUTES] + ["state"]

# The two attributes that define the cohort: neither may be true.
COHORT_FLAGS = ("RestaurantsDelivery", "RestaurantsTakeOut")

# Token that stands for a missing text value in the cohort's encoded columns.
MISSING = "Missing"

# Status columns in snapshot order (key first) and the output order of flags.
STATUS_ORDER = COVID_STATUS_COLUMNS[1:]
LABEL_SOURCE = "delivery_or_takeout"
STATUS_FLAGS = [
    "call_to_action_enabled", "covid_banner", "grubhub_enabled",
    "request_a_quote_enabled", "temporary_closed_until", "virtual_services_offered",
    "highlights",
]


def flatten_business(business: DataFrame) -> DataFrame:
    """Flatten ``attributes`` and ``hours`` into top-level columns.

    Attributes take the names of ``ATTRIBUTE_NAMES``; hours become
    ``hours_<Day>``.  A null struct makes all of its fields null.
    """
    nested = [c for c in business.columns if c not in ("attributes", "hours")]
    return business.select(
        *[F.col(c) for c in nested],
        *[F.col("attributes").getField(src).alias(dst) for src, dst in ATTRIBUTE_NAMES.items()],
        *[F.col("hours").getField(d).alias(f"hours_{d}") for d in HOURS_FIELDS],
    )


def cohort_condition(unknown: str = "drop"):
    """True for businesses whose two cohort flags are both false.

    A missing flag counts as false.  Text that is neither true nor false (such
    as ``None``) is unknown: such businesses are dropped, or kept with
    ``unknown='keep'``.
    """
    conds = []
    for flag in COHORT_FLAGS:
        value = text_as_boolean(F.coalesce(F.col("attributes").getField(flag), F.lit("False")))
        conds.append(~value if unknown == "drop" else ~F.coalesce(value, F.lit(False)))
    return conds[0] & conds[1]


def business_cohort(business: DataFrame, unknown: str = "drop") -> DataFrame:
    """Cohort businesses with their category count and fifteen encoded columns.

    Columns: ``business_id, num_of_categories``, the fourteen encoded attributes
    under their output names, then ``state``.  Missing text in the encoded
    columns reads ``Missing``; a null category list counts -1 items.
    """
    encoded = [
        F.coalesce(F.col("attributes").getField(src), F.lit(MISSING)).alias(ATTRIBUTE_NAMES[src])
        for src in ENCODED_ATTRIBUTES
    ]
    return business.where(cohort_condition(unknown)).select(
        "business_id",
        raw_item_count(F.col("categories")).alias("num_of_categories"),
        *encoded,
        F.coalesce(F.col("state"), F.lit(MISSING)).alias("state"),
    )


def kept_status_rows(covid: DataFrame) -> DataFrame:
    """One raw status row per business: the first by the other columns in order.

    Rows without a business id are dropped.  Ordering is ascending by code point
    with nulls last, so identical copies are harmless and conflicts resolve the
    same way on every run.
    """
    rows = covid.where(F.col("business_id").isNotNull())
    return first_row_per_key(rows, "business_id", STATUS_ORDER)


def encode_status(kept: DataFrame) -> DataFrame:
    """Encode the label and the seven flags as 0/1 (only exact ``TRUE`` is 1)."""
    return kept.select(
        "business_id",
        exact_flag(F.col(LABEL_SOURCE)).alias("label"),
        *[exact_flag(F.col(c)).alias(c) for c in STATUS_FLAGS],
    )


def covid_status_clean(covid: DataFrame) -> DataFrame:
    """Deduplicated, encoded status: one row per business with label and flags."""
    return encode_status(kept_status_rows(covid))


def split_target(status: DataFrame, key: str = "business_id", target: str = "label") -> tuple[DataFrame, DataFrame]:
    """Separate ``(key, target)`` from the other status flags: ``(labels, flags)``."""
    return status.select(key, target), status.drop(target)


def labelled_cohort(cohort: DataFrame, status: DataFrame) -> DataFrame:
    """Cohort businesses that have a status row, with their label and flags.

    Both sides hold one row per business, so the join is one-to-one; adaptive
    execution broadcasts a side only when its measured size is small.
    """
    return cohort.join(status, "business_id", "inner")


def covid_status_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, encoded status; writes the label table and the flag table.

    The full status is stored first, so the snapshot is read and deduplicated
    once; both tables are written from it and it is returned.
    """
    from bizlens.session import write_result
    from bizlens.sources.tables import load_inputs

    status = write_result(
        covid_status_clean(load_inputs(spark, base_dir, names=("covid",)).keyed("covid")), "covid_status_clean")
    labels, flags = split_target(status)
    write_result(labels, "covid_status_clean", "labels")
    write_result(flags, "covid_status_clean", "status_flags")
    return status


def flat_business_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business with its attributes and hours as plain columns, for tools without structs."""
    from bizlens.sources.tables import load_inputs

    return flatten_business(load_inputs(spark, base_dir, names=("business",)).business)
