"""SQL statements of the segment reports, for comparison with an independent engine.

Standard SQL over the raw inputs named ``business``, ``covid`` and ``reviews``.
"""

from bizlens.plans.cohort_sql import LABELLED_COHORT_SQL
from bizlens.plans.encoding_sql import ENTITY_ONE_HOT_SQL

_ITEMS = """
  SELECT DISTINCT business_id, regexp_replace(item, '^\\s+|\\s+$', '', 'g') AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS item FROM business)
"""

_CATEGORIES = f"SELECT * FROM ({_ITEMS}) WHERE category <> ''"

_NOT_EMPTY_REVIEWS = (
    "NOT (review_id IS NULL AND user_id IS NULL AND business_id IS NULL AND stars IS NULL "
    "AND useful IS NULL AND funny IS NULL AND cool IS NULL AND text IS NULL AND date IS NULL)"
)

ADOPTION_BY_CATEGORY_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}), c AS ({_CATEGORIES}),
r AS (
  SELECT category, count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all
  FROM m JOIN c USING (business_id) GROUP BY category
)
SELECT category, n_new, n_all, (n_new / n_all) * 100.0 AS percentage,
       CAST(row_number() OVER (ORDER BY (n_new / n_all) * 100.0 DESC, n_all DESC, category ASC) AS INTEGER) AS rank
FROM r
"""

ADOPTION_BY_CITY_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}),
c AS (SELECT business_id, nullif(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS city FROM business)
SELECT state, city, count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all,
       (count(*) FILTER (WHERE label = 1) / count(*)) * 100.0 AS percentage
FROM m JOIN c USING (business_id) GROUP BY state, city
"""

COVID_FLAG_RATES_BY_STATE_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}),
u AS (
  UNPIVOT m ON call_to_action_enabled, covid_banner, grubhub_enabled, request_a_quote_enabled,
             temporary_closed_until, virtual_services_offered, highlights
  INTO NAME flag VALUE v
)
SELECT state, flag, count(*) FILTER (WHERE v = 1) AS n_flagged, count(*) AS n_all,
       (count(*) FILTER (WHERE v = 1) / count(*)) * 100.0 AS percentage
FROM u GROUP BY state, flag
"""

STATE_SEGMENT_SUMMARY_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}),
r AS (SELECT business_id, count(*) AS n, count(stars) AS ns, sum(stars) AS ss
      FROM reviews WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL GROUP BY business_id)
SELECT state, count(*) AS n_all, count(*) FILTER (WHERE label = 1) AS n_new,
       (count(*) FILTER (WHERE label = 1) / count(*)) * 100.0 AS percentage,
       CAST(sum(review_count) AS BIGINT) AS total_review_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
       sum(ss) / sum(ns) AS mean_review_stars
FROM m LEFT JOIN r USING (business_id) GROUP BY state
"""

CATEGORY_REVIEW_STATS_SQL = f"""
WITH c AS ({_CATEGORIES}),
r AS (SELECT business_id, count(*) AS n, count(stars) AS ns, sum(stars) AS ss
      FROM reviews WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL GROUP BY business_id)
SELECT category, count(*) AS n_businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
       sum(ss) / sum(ns) AS mean_stars
FROM c LEFT JOIN r USING (business_id) GROUP BY category
"""

TOP_REVIEWED_PER_STATE_SQL = f"""
WITH r AS (SELECT business_id, count(*) AS n_reviews FROM reviews
           WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL GROUP BY business_id),
k AS (SELECT b.state, r.business_id, r.n_reviews,
             row_number() OVER (PARTITION BY b.state ORDER BY r.n_reviews DESC, r.business_id ASC) AS rank
      FROM r JOIN business b USING (business_id))
SELECT state, CAST(rank AS INTEGER) AS rank, business_id, n_reviews FROM k WHERE rank <= 10
"""

ATTRIBUTE_ADOPTION_LIFT_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}),
cells AS ({ENTITY_ONE_HOT_SQL}),
base AS (SELECT (count(*) FILTER (WHERE label = 1) / count(*)) * 100.0 AS pct FROM m),
r AS (SELECT attribute, level, count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all
      FROM cells JOIN m USING (business_id) GROUP BY attribute, level)
SELECT attribute, level, n_new, n_all, (n_new / n_all) * 100.0 AS percentage,
       CASE WHEN base.pct <> 0 THEN ((n_new / n_all) * 100.0) / base.pct END AS lift
FROM r, base
"""

STATE_ADOPTION_TREND_SQL = f"""
WITH m AS ({LABELLED_COHORT_SQL}),
r AS (
  SELECT business_id,
         max(CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                       AND CAST(substr(date, 18, 2) AS INTEGER) < 60
                  THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END) AS latest
  FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT state, CAST(year(latest) AS INTEGER) AS last_review_year,
       count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all,
       (count(*) FILTER (WHERE label = 1) / count(*)) * 100.0 AS percentage
FROM m LEFT JOIN r USING (business_id) GROUP BY state, year(latest)
"""
