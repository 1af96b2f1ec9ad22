"""SQL statements of the label, coverage and stand-in metric jobs, for comparison
with another engine.  Standard SQL over the raw inputs."""

from bizlens.plans.features_sql import FEATURE_TABLE_SQL, FEATURE_TABLE_LEFT_SQL

LABEL_BALANCE_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT label, count(*) AS n FROM ft GROUP BY label
"""

LABEL_INDEX_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}), c AS (SELECT label, count(*) AS n FROM ft GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) - 1 AS INTEGER) AS class_index FROM c
"""

JOIN_COVERAGE_SQL = f"""
WITH pop AS (SELECT business_id FROM ({FEATURE_TABLE_LEFT_SQL})),
c AS (SELECT DISTINCT business_id FROM checkin WHERE business_id IS NOT NULL),
r AS (SELECT DISTINCT business_id FROM reviews WHERE business_id IS NOT NULL),
t AS (SELECT DISTINCT business_id FROM tip WHERE business_id IS NOT NULL)
SELECT c.business_id IS NOT NULL AS has_checkin, r.business_id IS NOT NULL AS has_review,
       t.business_id IS NOT NULL AS has_tip, count(*) AS n_businesses
FROM pop LEFT JOIN c USING (business_id) LEFT JOIN r USING (business_id) LEFT JOIN t USING (business_id)
GROUP BY ALL
"""

HARD_PREDICTION_METRICS_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
k AS (
  SELECT count(*) FILTER (WHERE avg_stars >= 4.0 AND label = 1) AS tp,
         count(*) FILTER (WHERE avg_stars >= 4.0 AND label <> 1) AS fp,
         count(*) FILTER (WHERE avg_stars < 4.0 AND label = 1) AS fn,
         count(*) FILTER (WHERE avg_stars < 4.0 AND label <> 1) AS tn
  FROM ft WHERE avg_stars IS NOT NULL
),
m AS (
  SELECT *, tp + fp + fn + tn AS n, tp / (tp + fn) AS r, tn / (tn + fp) AS tnr,
         (tp + fn) / (tp + fp + fn + tn) AS prev,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE (tp + fn) / (tp + fp + fn + tn) END AS p
  FROM k
)
SELECT n, tp, fp, fn, tn, (tp + tn) / n AS accuracy, 1 - (tp + tn) / n AS test_error,
       CASE WHEN tp + fn = 0 THEN 0.0 WHEN tn + fp = 0 THEN 1.0 ELSE (r + tnr) / 2 END AS area_roc,
       CASE WHEN tp + fn = 0 THEN 0.0 WHEN tn + fp = 0 THEN 1.0
            ELSE r * p + (1 - r) * (p + prev) / 2 END AS area_pr
FROM m
"""

BINARY_CURVE_AREAS_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
p AS (SELECT avg_stars AS s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg
      FROM ft WHERE avg_stars IS NOT NULL GROUP BY avg_stars),
c AS (SELECT *, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM p),
t AS (SELECT sum(pos) AS big_p, sum(neg) AS big_n FROM p)
SELECT CAST(big_p + big_n AS BIGINT) AS n, CAST(big_p AS BIGINT) AS n_pos,
       sum(neg * (2 * tp - pos)) / (2.0 * big_p * big_n) AS area_roc,
       sum(pos * (tp / (tp + fp)
                  + coalesce((tp - pos) / nullif(tp - pos + fp - neg, 0), tp / (tp + fp)))) / (2.0 * big_p)
         AS area_pr
FROM c, t GROUP BY big_p, big_n
"""
