"""SQL statements of the event activity jobs, for comparison with another engine."""

from bizlens.plans.cohort_sql import LABELLED_COHORT_SQL

_NOT_EMPTY_REVIEWS = (
    "NOT (review_id IS NULL AND user_id IS NULL AND business_id IS NULL AND stars IS NULL "
    "AND useful IS NULL AND funny IS NULL AND cool IS NULL AND text IS NULL AND date IS NULL)"
)
_REVIEW_TIME = (
    "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "AND CAST(substr(date, 18, 2) AS INTEGER) < 60 "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"
)

MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH r AS (SELECT business_id, stars, {_REVIEW_TIME} AS ts FROM reviews
           WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL)
SELECT business_id, strftime(ts, '%Y-%m') AS month, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM r WHERE ts IS NOT NULL GROUP BY business_id, strftime(ts, '%Y-%m')
"""

BUSINESS_YEARLY_ACTIVITY_SQL = f"""
WITH e AS (
  SELECT business_id, year({_REVIEW_TIME}) AS year, 'r' AS t FROM reviews WHERE {_NOT_EMPTY_REVIEWS}
  UNION ALL
  SELECT business_id,
         CASE WHEN regexp_matches(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}($|[ T])')
              THEN year(try_strptime(substr(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), 1, 10), '%Y-%m-%d')) END,
         't'
  FROM tip WHERE NOT (business_id IS NULL AND user_id IS NULL AND text IS NULL AND date IS NULL
                      AND compliment_count IS NULL)
  UNION ALL
  SELECT business_id,
         CASE WHEN regexp_full_match(substr(replace(date, ' ', ''), 1, 4), '\\d{{4}}')
              THEN CAST(substr(replace(date, ' ', ''), 1, 4) AS INTEGER) END,
         'c'
  FROM checkin WHERE NOT (business_id IS NULL AND date IS NULL)
)
SELECT business_id, CAST(year AS INTEGER) AS year,
       count(*) FILTER (WHERE t = 'r') AS n_reviews,
       count(*) FILTER (WHERE t = 't') AS n_tips,
       count(*) FILTER (WHERE t = 'c') AS n_checkins
FROM e WHERE business_id IS NOT NULL AND year IS NOT NULL GROUP BY business_id, year
""".replace("{{", "{").replace("}}", "}")

CHECKIN_EVENTS_EXPLODED_SQL = """
WITH p AS (
  SELECT business_id, regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS piece
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM checkin
        WHERE business_id IS NOT NULL)
)
SELECT business_id, try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS checkin_time
FROM p
WHERE regexp_full_match(piece, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND CAST(substr(piece, 18, 2) AS INTEGER) < 60
  AND try_strptime(piece, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

DAILY_REVIEW_COUNTS_SQL = f"""
WITH r AS (SELECT business_id, stars, {_REVIEW_TIME} AS ts FROM reviews
           WHERE {_NOT_EMPTY_REVIEWS} AND business_id IS NOT NULL)
SELECT business_id, CAST(ts AS DATE) AS day, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM r WHERE ts IS NOT NULL GROUP BY business_id, CAST(ts AS DATE)
"""

REVIEW_STREAM_DEDUP_SQL = f"""
SELECT DISTINCT * FROM reviews WHERE {_NOT_EMPTY_REVIEWS} AND review_id IS NOT NULL
"""

TIP_STREAM_DEDUP_SQL = """
SELECT DISTINCT * FROM tip
WHERE NOT (business_id IS NULL AND user_id IS NULL AND text IS NULL AND date IS NULL AND compliment_count IS NULL)
"""

DATED_EVENTS_SQL = f"""
SELECT business_id, {_REVIEW_TIME} AS ts, 'r' AS kind, stars FROM reviews
UNION ALL
SELECT business_id,
       CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}($|[ T])')
            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END, 't', NULL
FROM (SELECT business_id, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS date FROM tip)
UNION ALL
SELECT business_id, checkin_time, 'c', NULL FROM ({CHECKIN_EVENTS_EXPLODED_SQL})
"""

ADOPTER_MONTHLY_ACTIVITY_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}), events AS ({DATED_EVENTS_SQL})
SELECT strftime(ts, '%Y-%m') AS month, label, count(DISTINCT business_id) AS n_active,
       count(*) FILTER (WHERE kind = 'r') AS n_reviews, count(*) FILTER (WHERE kind = 't') AS n_tips,
       count(*) FILTER (WHERE kind = 'c') AS n_checkins, avg(stars) AS mean_stars
FROM events JOIN members USING (business_id) WHERE ts IS NOT NULL GROUP BY ALL
"""

SILENCE_ALERTS_SQL = f"""
WITH days AS (
  SELECT DISTINCT business_id, CAST(ts AS DATE) AS day FROM ({DATED_EVENTS_SQL})
  WHERE business_id IS NOT NULL AND CAST(ts AS DATE) <= DATE '2021-04-15'
),
silences AS (
  SELECT business_id, day, lead(day) OVER (PARTITION BY business_id ORDER BY day) AS resumed,
         CAST(count(*) OVER (PARTITION BY business_id ORDER BY day
                             RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS INTEGER) AS n_active_days
  FROM days
)
SELECT business_id, day AS last_active, resumed,
       CAST(coalesce(resumed, DATE '2021-04-15') - day AS INTEGER) AS days_silent, n_active_days
FROM silences WHERE coalesce(resumed, DATE '2021-04-15') - day >= 60 AND n_active_days >= 10
"""

REVIEW_WORD_ADOPTION_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}),
used AS (
  SELECT DISTINCT business_id, label, lower(word) AS word
  FROM (SELECT business_id, unnest(regexp_extract_all(text, '\\p{{L}}[\\p{{L}}\\p{{M}}]*')) AS word FROM reviews)
  JOIN members USING (business_id)
),
overall AS (SELECT sum(label) / count(*) * 100 AS share FROM (SELECT DISTINCT business_id, label FROM used))
SELECT word, CAST(sum(label) AS BIGINT) AS n_new, count(*) AS n_all, sum(label) / count(*) * 100 AS percentage,
       sum(label) / count(*) * 100 / nullif(any_value(share), 0) AS lift
FROM used, overall GROUP BY word
"""
