"""SQL statements of the neighbour and effect jobs, for checking them in other engines.

Both compare all pairs of members, which small tables allow.
"""

from bizlens.plans.activity_sql import DATED_EVENTS_SQL
from bizlens.plans.cohort_sql import LABELLED_COHORT_SQL

ADOPTION_EFFECT_SQL = f"""
WITH members AS ({LABELLED_COHORT_SQL}),
active AS (
  SELECT business_id,
         count(*) FILTER (WHERE CAST(ts AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2020-02-29') AS before,
         count(*) FILTER (WHERE CAST(ts AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2021-02-28') AS after
  FROM ({DATED_EVENTS_SQL}) GROUP BY business_id
),
listed AS (
  SELECT DISTINCT business_id, regexp_replace(item, '^\\s+|\\s+$', '', 'g') AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS item FROM business)
),
changed AS (
  SELECT category, state, business_id, label, coalesce(before, 0) AS before,
         coalesce(after, 0) - coalesce(before, 0) AS change
  FROM members JOIN listed USING (business_id) LEFT JOIN active USING (business_id) WHERE category <> ''
),
pairs AS (
  SELECT a.category, a.business_id, a.change, p.change AS peer_change,
         rank() OVER (PARTITION BY a.category, a.business_id ORDER BY abs(a.before - p.before)) AS nearness
  FROM changed a JOIN changed p ON a.category = p.category AND a.state = p.state AND a.label = 1 AND p.label = 0
),
compared AS (
  SELECT category, business_id, any_value(change) AS change, avg(peer_change) AS peer_change
  FROM pairs WHERE nearness = 1 GROUP BY category, business_id
)
SELECT category, count(*) AS n_adopters, round(avg(change), 9), round(avg(peer_change), 9),
       round(avg(change) - avg(peer_change), 9)
FROM compared GROUP BY category
"""

NEARBY_ADOPTION_SQL = f"""
WITH members AS (
  SELECT business_id, label, radians(latitude) AS lat, radians(longitude) AS lon
  FROM ({LABELLED_COHORT_SQL}) JOIN (SELECT business_id, latitude, longitude FROM business) USING (business_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.business_id, b.label, b.business_id AS other,
         2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM members a JOIN members b ON a.business_id <> b.business_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY km, other) AS nearness FROM pairs)
SELECT m.business_id, CAST(count(r.label) AS INTEGER), CAST(coalesce(sum(r.label), 0) AS INTEGER),
       avg(r.label) * 100, max(km)
FROM members m LEFT JOIN ranked r ON m.business_id = r.business_id AND nearness <= 10
GROUP BY m.business_id
"""
