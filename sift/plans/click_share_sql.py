"""Reference SQL (DuckDB, over the export tables registered as views) for the analyses in
click_share and for publishing checked days. Tests compare with it."""

from sift.plans.reference_sql import RUN_QUALITY_CHECKS_SQL, day_sql, metric_sql, ratio_sql

# Each day's counts, counted anew for every day on which something was delivered.
METRICS_AS_KNOWN_SQL = f"""WITH sa AS (SELECT id, batchid, min({day_sql('arrived_at')}) AS k FROM search_arrivals GROUP BY ALL),
ca AS (SELECT clickid, min({day_sql('arrived_at')}) AS k FROM click_arrivals GROUP BY ALL),
s AS (
  SELECT DISTINCT {day_sql('e.datetime')} AS date, e.id, e.visitid, k FROM search_events e
  JOIN sa ON sa.id = e.id AND sa.batchid IS NOT DISTINCT FROM e.batchid WHERE e.datetime IS NOT NULL),
c AS (SELECT searchid, visitid, min(k) AS k FROM click_events JOIN ca USING (clickid) GROUP BY ALL),
m AS (SELECT s.*, c.k AS ck FROM s LEFT JOIN c ON c.searchid = s.id AND c.visitid = s.visitid),
o AS (SELECT k AS known_on FROM sa UNION SELECT k FROM ca),
n AS (
  SELECT date, known_on, count(DISTINCT id) AS total_searches, count(DISTINCT id) FILTER (WHERE ck <= known_on) AS searches_w_ckick
  FROM o JOIN m ON k <= known_on GROUP BY ALL)
SELECT *, {metric_sql(ratio_sql('searches_w_ckick', 'total_searches') + ' * 100')} AS percentage_search FROM n
QUALIFY total_searches != lag(total_searches, 1, 0) OVER (PARTITION BY date ORDER BY known_on)
  OR searches_w_ckick != lag(searches_w_ckick, 1, 0) OVER (PARTITION BY date ORDER BY known_on)"""

# Each value's share of the distance from the moving average, window by window.
CLICK_SHARE_DRIVERS_SQL = f"""WITH r AS (
  SELECT {day_sql('datetime')} AS date, id, c_product, browser, country, devicecategory, querypipeline,
    EXISTS (SELECT 1 FROM click_events c WHERE c.searchid = s.id AND c.visitid = s.visitid) AS hit
  FROM search_events s WHERE datetime IS NOT NULL),
d AS (SELECT date, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (WHERE hit) AS c FROM r GROUP BY ALL HAVING c > 0),
o AS (SELECT *, row_number() OVER (ORDER BY date) AS k, 100.0::DOUBLE * c / n AS p FROM d),
w AS (
  SELECT a.date, a.n, a.p, b.date AS other, b.n AS other_n, avg(b.p) OVER (PARTITION BY a.date) AS m
  FROM o a JOIN o b ON b.k BETWEEN a.k - 6 AND a.k),
v AS (
  SELECT date, id, hit, unnest(['c_product', 'browser', 'country', 'devicecategory', 'querypipeline']) AS dimension,
    unnest([c_product, browser, country, devicecategory, querypipeline]) AS value FROM r),
g AS (SELECT date, dimension, value, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (WHERE hit) AS c FROM v GROUP BY ALL),
q AS (SELECT DISTINCT w.date, dimension, value FROM w JOIN g ON g.date = w.other),
e AS (
  SELECT w.date, w.other, w.p, w.m, q.dimension, q.value, coalesce(g.n, 0) AS n, coalesce(g.c, 0) AS c,
    (100 * coalesce(g.c, 0) - w.m * coalesce(g.n, 0)) / w.other_n AS e
  FROM w JOIN q ON q.date = w.date
  LEFT JOIN g ON g.date = w.other AND g.dimension = q.dimension AND g.value IS NOT DISTINCT FROM q.value)
SELECT date, dimension, value, CAST(sum(n) FILTER (WHERE other = date) AS BIGINT) AS searches,
  CAST(sum(c) FILTER (WHERE other = date) AS BIGINT) AS clicked_searches,
  CAST(round(CAST(any_value(p - m) AS DECIMAL(28,10)), 6) AS DECIMAL(18,6)) AS share_change,
  CAST(round(CAST(sum(e) FILTER (WHERE other = date) - avg(e) AS DECIMAL(28,10)), 6) AS DECIMAL(18,6)) AS contribution
FROM e GROUP BY date, dimension, value"""

# Which of the five tables pass their rules, and have what they are built from.
PUBLISH_CHECKED_DAY_SQL = f"""WITH checks AS ({RUN_QUALITY_CHECKS_SQL}),
t AS (SELECT unnest(['search_clicks', 'daily_search_metrics', 'daily_top_lists', 'search_report', 'search_report_v2']) AS target_table),
f AS (
  SELECT target_table, count(*) FILTER (WHERE status = 'fail') AS failed FROM t LEFT JOIN checks USING (target_table) GROUP BY ALL),
bad AS (SELECT target_table FROM f WHERE failed > 0),
s AS (
  SELECT *, CASE
    WHEN target_table IN ('daily_search_metrics', 'daily_top_lists', 'search_report_v2') AND 'search_clicks' IN (FROM bad) THEN 'skipped'
    WHEN target_table = 'search_report_v2' AND ('daily_search_metrics' IN (FROM bad) OR 'daily_top_lists' IN (FROM bad)) THEN 'skipped'
    WHEN failed > 0 THEN 'rejected' ELSE 'published' END AS status FROM f)
SELECT target_table, status, CASE WHEN status != 'skipped' THEN failed END AS failed_rules FROM s"""
