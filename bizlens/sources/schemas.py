"""Declared schemas of the six raw inputs.

Jobs never infer schemas: every read names its columns and types here, so a
missing column or a changed type fails fast instead of silently yielding nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Field names of business.attributes, in the order the source stores them.
ATTRIBUTE_FIELDS = [
    "AcceptsInsurance", "AgesAllowed", "Alcohol", "Ambience", "BYOB", "BYOBCorkage",
    "BestNights", "BikeParking", "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards",
    "BusinessParking", "ByAppointmentOnly", "Caters", "CoatCheck", "Corkage",
    "DietaryRestrictions", "DogsAllowed", "DriveThru", "GoodForDancing", "GoodForKids",
    "GoodForMeal", "HairSpecializesIn", "HappyHour", "HasTV", "Music", "NoiseLevel",
    "Open24Hours", "OutdoorSeating", "RestaurantsAttire", "RestaurantsCounterService",
    "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsPriceRange2",
    "RestaurantsReservations", "RestaurantsTableService", "RestaurantsTakeOut", "Smoking",
    "WheelchairAccessible", "WiFi",
]

# Field names of business.hours.
HOURS_FIELDS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


BUSINESS = StructType(
    _strings("business_id", "name", "address", "city", "state", "postal_code")
    + [
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("stars", DoubleType(), True),
        StructField("review_count", LongType(), True),
        StructField("is_open", LongType(), True),
        StructField("attributes", StructType(_strings(*ATTRIBUTE_FIELDS)), True),
        StructField("categories", StringType(), True),
        StructField("hours", StructType(_strings(*HOURS_FIELDS)), True),
    ]
)

# Status snapshot columns; all text, as the source writes them.
COVID_STATUS_COLUMNS = [
    "business_id", "highlights", "delivery_or_takeout", "grubhub_enabled",
    "call_to_action_enabled", "request_a_quote_enabled", "covid_banner",
    "temporary_closed_until", "virtual_services_offered",
]
COVID = StructType(_strings(*COVID_STATUS_COLUMNS))

REVIEWS = StructType(
    _strings("review_id", "user_id", "business_id")
    + [
        StructField("stars", DoubleType(), True),
        StructField("useful", LongType(), True),
        StructField("funny", LongType(), True),
        StructField("cool", LongType(), True),
    ]
    + _strings("text", "date")
)

TIP = StructType(
    _strings("business_id", "user_id", "text", "date")
    + [StructField("compliment_count", LongType(), True)]
)

CHECKIN = StructType(_strings("business_id", "date"))

USERS = StructType(
    _strings("user_id", "name")
    + [StructField("review_count", LongType(), True)]
    + _strings("member_since")
    + [
        StructField("useful", LongType(), True),
        StructField("funny", LongType(), True),
        StructField("cool", LongType(), True),
    ]
    + _strings("elite", "friends")
    + [
        StructField("fans", LongType(), True),
        StructField("average_stars", DoubleType(), True),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "business": BUSINESS,
    "covid": COVID,
    "reviews": REVIEWS,
    "tip": TIP,
    "checkin": CHECKIN,
    "users": USERS,
}

# The key column audited for each input.
KEYS: dict[str, str] = {
    "business": "business_id",
    "covid": "business_id",
    "reviews": "review_id",
    "tip": "business_id",
    "checkin": "business_id",
    "users": "user_id",
}

# Inputs kept whole on load: business rows are entities and are never dropped.
KEEP_EMPTY_ROWS = frozenset({"business"})
