"""SQL statements of the cohort and status rules, for checking jobs in other engines.

Each constant is standard SQL over tables named ``business`` and ``covid``, as
read from the raw inputs.  They restate what the DataFrame jobs compute so the
results can be compared row for row with an independent SQL engine.
"""

from bizlens.plans.cohort import ATTRIBUTE_NAMES
from bizlens.sources.schemas import HOURS_FIELDS

_FLAT_FIELDS = ", ".join([
    *[f'attributes."{source}" AS "{name}"' for source, name in ATTRIBUTE_NAMES.items()],
    *[f'hours."{day}" AS "hours_{day}"' for day in HOURS_FIELDS],
])
FLAT_BUSINESS_SQL = f"SELECT business.* EXCLUDE (attributes, hours), {_FLAT_FIELDS} FROM business"

# The labelled cohort: cohort businesses with their deduplicated, encoded status.
LABELLED_COHORT_SQL = """
WITH cohort AS (
  SELECT business_id, review_count,
         CASE WHEN categories IS NULL THEN -1
              ELSE len(string_split(categories, ',')) END AS num_of_categories,
         coalesce(state, 'Missing') AS state
  FROM business
  WHERE NOT TRY_CAST(coalesce(attributes.RestaurantsDelivery, 'False') AS BOOLEAN)
    AND NOT TRY_CAST(coalesce(attributes.RestaurantsTakeOut, 'False') AS BOOLEAN)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY business_id
    ORDER BY highlights ASC NULLS LAST, delivery_or_takeout ASC NULLS LAST,
             grubhub_enabled ASC NULLS LAST, call_to_action_enabled ASC NULLS LAST,
             request_a_quote_enabled ASC NULLS LAST, covid_banner ASC NULLS LAST,
             temporary_closed_until ASC NULLS LAST, virtual_services_offered ASC NULLS LAST
  ) AS rn
  FROM covid
  WHERE business_id IS NOT NULL
),
status AS (
  SELECT business_id,
         CASE WHEN delivery_or_takeout = 'TRUE' THEN 1 ELSE 0 END AS label,
         CASE WHEN call_to_action_enabled = 'TRUE' THEN 1 ELSE 0 END AS call_to_action_enabled,
         CASE WHEN covid_banner = 'TRUE' THEN 1 ELSE 0 END AS covid_banner,
         CASE WHEN grubhub_enabled = 'TRUE' THEN 1 ELSE 0 END AS grubhub_enabled,
         CASE WHEN request_a_quote_enabled = 'TRUE' THEN 1 ELSE 0 END AS request_a_quote_enabled,
         CASE WHEN temporary_closed_until = 'TRUE' THEN 1 ELSE 0 END AS temporary_closed_until,
         CASE WHEN virtual_services_offered = 'TRUE' THEN 1 ELSE 0 END AS virtual_services_offered,
         CASE WHEN highlights = 'TRUE' THEN 1 ELSE 0 END AS highlights
  FROM ranked WHERE rn = 1
)
SELECT c.business_id, c.state, c.review_count, c.num_of_categories, s.*  EXCLUDE (business_id)
FROM cohort c JOIN status s USING (business_id)
"""

COVID_STATUS_CLEAN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY business_id
    ORDER BY highlights ASC NULLS LAST, delivery_or_takeout ASC NULLS LAST,
             grubhub_enabled ASC NULLS LAST, call_to_action_enabled ASC NULLS LAST,
             request_a_quote_enabled ASC NULLS LAST, covid_banner ASC NULLS LAST,
             temporary_closed_until ASC NULLS LAST, virtual_services_offered ASC NULLS LAST
  ) AS rn
  FROM covid
  WHERE business_id IS NOT NULL
)
SELECT business_id,
       CASE WHEN delivery_or_takeout = 'TRUE' THEN 1 ELSE 0 END AS label,
       CASE WHEN call_to_action_enabled = 'TRUE' THEN 1 ELSE 0 END AS call_to_action_enabled,
       CASE WHEN covid_banner = 'TRUE' THEN 1 ELSE 0 END AS covid_banner,
       CASE WHEN grubhub_enabled = 'TRUE' THEN 1 ELSE 0 END AS grubhub_enabled,
       CASE WHEN request_a_quote_enabled = 'TRUE' THEN 1 ELSE 0 END AS request_a_quote_enabled,
       CASE WHEN temporary_closed_until = 'TRUE' THEN 1 ELSE 0 END AS temporary_closed_until,
       CASE WHEN virtual_services_offered = 'TRUE' THEN 1 ELSE 0 END AS virtual_services_offered,
       CASE WHEN highlights = 'TRUE' THEN 1 ELSE 0 END AS highlights
FROM ranked WHERE rn = 1
"""

ADOPTION_REPORT_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}),
rates AS (
  SELECT state, count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all
  FROM members GROUP BY state
)
SELECT state, n_new, n_all, (n_new / n_all) * 100.0 AS percentage,
       CAST(row_number() OVER (ORDER BY (n_new / n_all) * 100.0 DESC, state ASC) AS INTEGER) AS rank
FROM rates WHERE n_new > 0
"""

ADOPTION_REPORT_KEEP_ZERO_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}),
rates AS (
  SELECT state, count(*) FILTER (WHERE label = 1) AS n_new, count(*) AS n_all
  FROM members GROUP BY state
)
SELECT state, n_new, n_all, (n_new / n_all) * 100.0 AS percentage,
       CAST(row_number() OVER (ORDER BY (n_new / n_all) * 100.0 DESC, state ASC) AS INTEGER) AS rank
FROM rates
"""

STATE_REVIEW_TOTALS_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}),
totals AS (SELECT state, CAST(sum(review_count) AS BIGINT) AS total_review_count FROM members GROUP BY state)
SELECT state, total_review_count,
       CAST(row_number() OVER (ORDER BY total_review_count DESC NULLS LAST, state ASC) AS INTEGER) AS rank
FROM totals
"""
