"""Reference SQL (DuckDB) for the business profile jobs."""

HOURS_FEATURES_SQL = r"""
WITH days AS (
    SELECT business_id, unnest([
        hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
        hours.Friday, hours.Saturday, hours.Sunday]) AS day
    FROM business
), parts AS (
    SELECT business_id, regexp_extract(
        regexp_replace(day, '^\s+|\s+$', '', 'g'),
        '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', ['h1', 'm1', 'h2', 'm2']) AS p
    FROM days
), numbers AS (
    SELECT business_id, TRY_CAST(p.h1 AS INT) AS h1, TRY_CAST(p.m1 AS INT) AS m1,
           TRY_CAST(p.h2 AS INT) AS h2, TRY_CAST(p.m2 AS INT) AS m2
    FROM parts
), spans AS (
    SELECT business_id, CASE WHEN h1 < 24 AND h2 < 24 AND m1 < 60 AND m2 < 60 THEN
        CASE WHEN h2 * 60 + m2 > h1 * 60 + m1 THEN h2 * 60 + m2 - h1 * 60 - m1
             ELSE 1440 + h2 * 60 + m2 - h1 * 60 - m1 END END AS minutes
    FROM numbers
)
SELECT business_id, CAST(count(minutes) AS INT) AS days_open,
       CAST(count(*) FILTER (WHERE minutes = 1440) AS INT) AS full_days,
       coalesce(sum(minutes), 0) / 60.0 AS weekly_hours
FROM spans GROUP BY business_id
"""

REVIEWER_FEATURES_SQL = r"""
WITH pairs AS (
    SELECT DISTINCT business_id, user_id FROM reviews WHERE business_id IS NOT NULL
)
SELECT p.business_id, count(u.user_id) AS n_authors,
       avg(CASE WHEN u.user_id IS NULL THEN NULL
                WHEN regexp_matches(coalesce(u.elite, ''), '\S') THEN 1.0 ELSE 0.0 END) AS elite_share,
       avg(u.review_count) AS mean_review_count, avg(u.average_stars) AS mean_average_stars
FROM pairs p LEFT JOIN users u ON p.user_id = u.user_id
GROUP BY p.business_id
"""
