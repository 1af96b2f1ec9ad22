"""SQL statements of the timeline jobs, for checking them in other engines.

They compare every tip with every review of its business and try every month as a break,
which small tables allow.
"""

from bizlens.plans.activity_sql import DATED_EVENTS_SQL

TIP_RATINGS_SQL = f"""
WITH rated AS (
  SELECT business_id, CAST(ts AS DATE) AS day, stars FROM ({DATED_EVENTS_SQL})
  WHERE kind = 'r' AND ts IS NOT NULL AND stars IS NOT NULL
),
tips AS (
  SELECT row_number() OVER () AS id, business_id, user_id, CAST(ts AS DATE) AS day
  FROM (SELECT business_id, user_id,
               CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}($|[ T])')
                    THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS ts
        FROM (SELECT business_id, user_id, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS date FROM tip))
  WHERE business_id IS NOT NULL AND ts IS NOT NULL
)
SELECT any_value(t.business_id), any_value(t.user_id), any_value(t.day), count(r.stars), avg(r.stars)
FROM tips t LEFT JOIN rated r ON r.business_id = t.business_id AND r.day < t.day GROUP BY t.id
"""

VOLUME_BREAKS_SQL = f"""
WITH dated AS (
  SELECT business_id, year(ts) * 12 + month(ts) - 1 AS month FROM ({DATED_EVENTS_SQL})
  WHERE kind = 'r' AND ts < DATE '2021-04-01' AND business_id IS NOT NULL
),
span AS (
  SELECT business_id, min(month) AS first, 2021 * 12 + 3 AS stop, count(*) AS n FROM dated GROUP BY business_id
),
cuts AS (SELECT *, unnest(range(first + 1, stop)) AS cut FROM span),
halves AS (
  SELECT c.business_id, n, first, stop, cut, count(*) FILTER (WHERE month < cut) AS a,
         count(*) FILTER (WHERE month >= cut) AS b
  FROM cuts c JOIN dated d ON c.business_id = d.business_id GROUP BY ALL
),
scored AS (
  SELECT *, round(CASE WHEN a > 0 THEN a * ln(a / (cut - first)) ELSE 0 END
                  + CASE WHEN b > 0 THEN b * ln(b / (stop - cut)) ELSE 0 END
                  - n * ln(n / (stop - first)), 9) AS evidence
  FROM halves
)
SELECT business_id, n, format('{{:04d}}-{{:02d}}', cut // 12, cut % 12 + 1), a / (cut - first), b / (stop - cut), evidence
FROM scored QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY evidence DESC, cut) = 1
"""

# Exact counts, which the estimates of the job come close to.
YEARLY_REACH_SQL = f"""
WITH dated AS (
  SELECT state, user_id, year(ts) * 12 + month(ts) - 1 AS month
  FROM (SELECT business_id, user_id, CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
               AND CAST(substr(date, 18, 2) AS INTEGER) < 60 THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts
        FROM reviews) JOIN (SELECT business_id, state FROM business) USING (business_id)
  WHERE ts IS NOT NULL
),
spans AS (SELECT state, user_id, unnest(range(month, month + 12)) AS month FROM dated)
SELECT state, format('{{:04d}}-{{:02d}}', month // 12, month % 12 + 1) AS month, count(*), count(DISTINCT user_id)
FROM spans WHERE month < 2021 * 12 + 3 GROUP BY ALL
"""
