"""SQL statements of the per-business rollups and the feature table.

Standard SQL over the raw inputs ``reviews``, ``tip``, ``checkin``, ``business``
and ``covid``; used to compare the DataFrame jobs with an independent engine.
Means are rounded half up with integer arithmetic so engines that round binary
fractions differently still agree.
"""

from bizlens.plans.cohort_sql import COVID_STATUS_CLEAN_SQL

_NOT_EMPTY_REVIEWS = (
    "NOT (review_id IS NULL AND user_id IS NULL AND business_id IS NULL AND stars IS NULL "
    "AND useful IS NULL AND funny IS NULL AND cool IS NULL AND text IS NULL AND date IS NULL)"
)

REVIEW_FEATURES_SQL = f"""
WITH r AS (
  SELECT business_id, cool, funny, useful, stars,
         CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                   AND CAST(substr(date, 18, 2) AS INTEGER) < 60
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM reviews WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL
)
SELECT business_id,
       CAST(sum(cool) AS BIGINT) AS sum_cool,
       CAST(sum(funny) AS BIGINT) AS sum_funny,
       CAST(sum(useful) AS BIGINT) AS sum_useful,
       CAST((2000 * CAST(sum(stars) AS BIGINT) + count(stars)) // (2 * count(stars)) AS DOUBLE) / 1000
         AS avg_stars,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2021-04-15') AS INTEGER) AS review_recency
FROM r GROUP BY business_id
"""

TIP_FEATURES_SQL = """
WITH t AS (
  SELECT business_id, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS d
  FROM tip
  WHERE NOT (business_id IS NULL AND user_id IS NULL AND text IS NULL AND date IS NULL
             AND compliment_count IS NULL)
    AND business_id IS NOT NULL
),
a AS (
  SELECT business_id,
         CASE WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{2}($|[ T])')
              THEN date_diff('day', CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE), DATE '2021-04-15')
         END AS age
  FROM t
)
SELECT business_id,
       CAST(min(age) AS INTEGER) AS min_date_diff,
       CAST(max(age) AS INTEGER) AS max_date_diff,
       count(age) AS count_tip,
       avg(age) AS avg_date_diff,
       CAST(max(age) - min(age) AS INTEGER) AS diff_date_diff
FROM a GROUP BY business_id
"""

CHECKIN_FEATURES_SQL = """
WITH c AS (
  SELECT business_id, substr(replace(date, ' ', ''), 1, 4) AS head
  FROM checkin
  WHERE NOT (business_id IS NULL AND date IS NULL) AND business_id IS NOT NULL
),
y AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(head, '\\d{4}') THEN CAST(head AS INTEGER) END AS year
  FROM c
)
SELECT business_id, count(*) AS count_checkin,
       CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year,
       CAST(max(year) - min(year) AS INTEGER) AS checkin_diff
FROM y GROUP BY business_id
"""

_COHORT_SQL = """
SELECT business_id,
       CAST(CASE WHEN categories IS NULL THEN -1 ELSE len(string_split(categories, ',')) END AS INTEGER)
         AS num_of_categories
FROM business
WHERE NOT TRY_CAST(coalesce(attributes.RestaurantsDelivery, 'False') AS BOOLEAN)
  AND NOT TRY_CAST(coalesce(attributes.RestaurantsTakeOut, 'False') AS BOOLEAN)
"""

_FEATURE_SELECT = """
SELECT s.business_id,
       c.count_checkin, c.min_year, c.max_year, c.checkin_diff,
       r.sum_cool, r.sum_funny, r.sum_useful, r.avg_stars, r.review_recency,
       t.min_date_diff, t.max_date_diff, t.count_tip, t.avg_date_diff, t.diff_date_diff,
       s.call_to_action_enabled, s.covid_banner, s.grubhub_enabled, s.request_a_quote_enabled,
       s.temporary_closed_until, s.virtual_services_offered, s.highlights,
       b.num_of_categories, s.label
"""

FEATURE_TABLE_SQL = f"""
WITH c AS ({CHECKIN_FEATURES_SQL}), r AS ({REVIEW_FEATURES_SQL}), t AS ({TIP_FEATURES_SQL}),
     s AS ({COVID_STATUS_CLEAN_SQL}), b AS ({_COHORT_SQL})
{_FEATURE_SELECT}
FROM c JOIN r USING (business_id) JOIN t USING (business_id)
     JOIN s USING (business_id) JOIN b USING (business_id)
"""

FEATURE_TABLE_LEFT_SQL = f"""
WITH c0 AS ({CHECKIN_FEATURES_SQL}), r AS ({REVIEW_FEATURES_SQL}), t0 AS ({TIP_FEATURES_SQL}),
     s AS ({COVID_STATUS_CLEAN_SQL}), b AS ({_COHORT_SQL}),
     c AS (SELECT b.business_id, coalesce(c0.count_checkin, 0) AS count_checkin, c0.min_year,
                  c0.max_year, c0.checkin_diff
           FROM b LEFT JOIN c0 USING (business_id)),
     t AS (SELECT b.business_id, t0.min_date_diff, t0.max_date_diff,
                  coalesce(t0.count_tip, 0) AS count_tip, t0.avg_date_diff, t0.diff_date_diff
           FROM b LEFT JOIN t0 USING (business_id))
{_FEATURE_SELECT}
FROM b JOIN s USING (business_id) JOIN c USING (business_id) JOIN t USING (business_id)
     LEFT JOIN r USING (business_id)
"""
