"""SQL statements of the data-quality jobs, for comparison with another engine."""

from pyspark.sql.types import StructType

from bizlens.sources.schemas import ATTRIBUTE_FIELDS, SCHEMAS

_NOT_EMPTY_REVIEWS = (
    "NOT (review_id IS NULL AND user_id IS NULL AND business_id IS NULL AND stars IS NULL "
    "AND useful IS NULL AND funny IS NULL AND cool IS NULL AND text IS NULL AND date IS NULL)"
)
_NOT_EMPTY_COVID = (
    "NOT (business_id IS NULL AND highlights IS NULL AND delivery_or_takeout IS NULL "
    "AND grubhub_enabled IS NULL AND call_to_action_enabled IS NULL AND request_a_quote_enabled IS NULL "
    "AND covid_banner IS NULL AND temporary_closed_until IS NULL AND virtual_services_offered IS NULL)"
)

FLAG_DISTRIBUTION_SQL = """
SELECT 'RestaurantsDelivery' AS flag, attributes.RestaurantsDelivery AS value, count(*) AS n
FROM business GROUP BY 2
UNION ALL
SELECT 'RestaurantsTakeOut', attributes.RestaurantsTakeOut, count(*) FROM business GROUP BY 2
"""

ATTRIBUTE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, attributes.{a} AS value, count(*) AS n_businesses FROM business GROUP BY 2"
    for a in ATTRIBUTE_FIELDS
)

REVIEW_DUPLICATES_SQL = f"""
WITH d AS (SELECT review_id, count(*) AS n FROM reviews WHERE {_NOT_EMPTY_REVIEWS} AND review_id IS NOT NULL
           GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT review_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct_rows, count(*) = 1 AS identical
FROM d GROUP BY review_id HAVING sum(n) > 1
""".replace(
    "ALL_COLUMNS_PLACEHOLDER", "review_id, user_id, business_id, stars, useful, funny, cool, text, date"
)

COVID_CONFLICTS_SQL = f"""
WITH c AS (SELECT * FROM covid WHERE {_NOT_EMPTY_COVID} AND business_id IS NOT NULL),
d AS (SELECT business_id, count(*) AS n FROM c
      GROUP BY business_id, highlights, delivery_or_takeout, grubhub_enabled, call_to_action_enabled,
               request_a_quote_enabled, covid_banner, temporary_closed_until, virtual_services_offered),
l AS (SELECT business_id, count(DISTINCT coalesce(delivery_or_takeout, chr(0) || 'null')) AS nl FROM c
      GROUP BY business_id)
SELECT business_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct_rows, max(l.nl) > 1 AS label_disagrees
FROM d JOIN l USING (business_id) GROUP BY business_id HAVING count(*) > 1
"""

BAD_DATES_QUARANTINE_SQL = f"""
SELECT 'reviews' AS "table", business_id, date, count(*) AS n_rows FROM reviews
WHERE {_NOT_EMPTY_REVIEWS}
  AND (CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                 AND CAST(substr(date, 18, 2) AS INTEGER) < 60
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END) IS NULL
GROUP BY business_id, date
UNION ALL
SELECT 'tip', business_id, date, count(*) FROM tip
WHERE NOT (business_id IS NULL AND user_id IS NULL AND text IS NULL AND date IS NULL AND compliment_count IS NULL)
  AND (CASE WHEN regexp_matches(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}($|[ T])')
            THEN try_strptime(substr(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), 1, 10), '%Y-%m-%d') END) IS NULL
GROUP BY business_id, date
UNION ALL
SELECT 'checkin', business_id, date, count(*) FROM checkin
WHERE NOT (business_id IS NULL AND date IS NULL)
  AND NOT coalesce(regexp_full_match(substr(replace(date, ' ', ''), 1, 4), '\\d{{4}}'), false)
GROUP BY business_id, date
"""

USER_REVIEW_RECONCILIATION_SQL = """
WITH r AS (SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, count(*) AS n FROM tip WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.review_count AS listed_review_count,
       coalesce(r.n, 0) AS n_review_rows, coalesce(t.n, 0) AS n_tip_rows,
       u.review_count - coalesce(r.n, 0) AS gap
FROM users u LEFT JOIN r USING (user_id) LEFT JOIN t USING (user_id)
WHERE u.user_id IS NOT NULL
"""

_EMPTY = {
    "covid": _NOT_EMPTY_COVID,
    "reviews": _NOT_EMPTY_REVIEWS,
    "tip": "NOT (business_id IS NULL AND user_id IS NULL AND text IS NULL AND date IS NULL "
           "AND compliment_count IS NULL)",
    "checkin": "NOT (business_id IS NULL AND date IS NULL)",
    "users": "NOT (user_id IS NULL AND name IS NULL AND review_count IS NULL AND member_since IS NULL "
             "AND useful IS NULL AND funny IS NULL AND cool IS NULL AND elite IS NULL AND friends IS NULL "
             "AND fans IS NULL AND average_stars IS NULL)",
}
_WIDTH = {"business": 14, "covid": 9, "reviews": 9, "tip": 5, "checkin": 2, "users": 11}

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'business' AS \"table\", count(*) AS n_rows, CAST(0 AS BIGINT) AS n_dropped, 14 AS n_columns FROM business"]
    + [
        f"SELECT '{t}', count(*) FILTER (WHERE {cond}), count(*) FILTER (WHERE NOT ({cond})), {_WIDTH[t]} FROM {t}"
        for t, cond in _EMPTY.items()
    ]
)

_KEYS = {"business": "business_id", "covid": "business_id", "reviews": "review_id",
         "tip": "business_id", "checkin": "business_id", "users": "user_id"}

KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{k}' AS key_column, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       count({k}) AS n_keys, count(DISTINCT {k}) AS n_distinct_keys
FROM (SELECT *, count(*) AS n FROM {t} {('WHERE ' + _EMPTY[t]) if t in _EMPTY else ''} GROUP BY ALL)"""
    for t, k in _KEYS.items()
)


def _null_profile_parts():
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            yield table, f.name, f'"{f.name}"'
            if isinstance(f.dataType, StructType):
                for sub in f.dataType.fields:
                    yield table, f"{f.name}.{sub.name}", f'"{f.name}"."{sub.name}"'


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{name}' AS "column", count(*) FILTER (WHERE {expr} IS NULL) AS n_null, """
    f"count(*) AS n_rows FROM {t}"
    for t, name, expr in _null_profile_parts()
)
