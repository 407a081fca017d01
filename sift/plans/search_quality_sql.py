"""Reference SQL (DuckDB, over the export tables registered as views) for the
analyses in search_quality and for tables that loads keep. Tests compare with it."""

from sift.plans.reference_sql import CLICK_TABLE_CTES, METRICS_CTES

# Rewordings of a query without a click that got one.
QUERY_REFORMULATIONS_SQL = """WITH q AS (
  SELECT visitid, id, min(datetime) AS t, min(queryexpression) AS query FROM search_events
  WHERE datetime IS NOT NULL AND visitid IS NOT NULL GROUP BY ALL),
f AS (
  SELECT *, EXISTS (SELECT 1 FROM click_events c WHERE c.searchid = q.id AND c.visitid = q.visitid) AS hit FROM q),
n AS (
  SELECT visitid, query, hit, lead(query) OVER w AS next_query, lead(hit) OVER w AS next_hit
  FROM f WINDOW w AS (PARTITION BY visitid ORDER BY t, id))
SELECT query AS from_query, next_query AS to_query, count(*) AS rewrites, count(DISTINCT visitid) AS visits
FROM n WHERE NOT hit AND next_hit AND query != next_query AND query != '' AND next_query != '' GROUP BY ALL"""

# Ten documents per keyword that most searches led to.
KEYWORD_BEST_DOCUMENTS_SQL = """WITH led AS (
  SELECT DISTINCT s.id, c.documenturl FROM search_events s
  JOIN click_events c ON c.searchid = s.id AND c.visitid = s.visitid WHERE c.documenturl IS NOT NULL),
n AS (
  SELECT keyword, documenturl, count(DISTINCT id) AS clicked_searches
  FROM led JOIN search_keywords ON searchid = id WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY clicked_searches DESC, documenturl) AS position,
  documenturl, clicked_searches FROM n QUALIFY position <= 10"""

# Versions of each split test against the first.
SPLIT_TEST_RESULTS_SQL = f"""WITH {CLICK_TABLE_CTES},
b AS (SELECT id, min(clickrank) FILTER (WHERE clickrank >= 1) AS best FROM sc GROUP BY id),
l AS (
  SELECT DISTINCT splittestrunname AS test, splittestrunversion AS version, id FROM search_events
  WHERE splittestrunname IS NOT NULL AND splittestrunversion IS NOT NULL),
v AS (
  SELECT test, version, count(*) AS searches, count(b.id) AS clicked_searches,
    avg(coalesce(1.0 / best, 0)) AS mean_reciprocal_rank
  FROM l LEFT JOIN b ON b.id = l.id GROUP BY ALL),
c AS (
  SELECT *, clicked_searches / searches AS click_share, first(version) OVER w AS v0, first(searches) OVER w AS m,
    first(clicked_searches) OVER w AS k FROM v WINDOW w AS (PARTITION BY test ORDER BY version)),
d AS (
  SELECT *, (clicked_searches + k) / (searches + m) AS p, CASE WHEN version != v0 THEN click_share - k / m END AS share_difference
  FROM c)
SELECT test, version, searches, clicked_searches, click_share, mean_reciprocal_rank, share_difference,
  share_difference / nullif(sqrt(p * (1 - p) * (1 / searches + 1 / m)), 0) AS z_score FROM d"""

# Users active in the last 1, 7 and 30 days, new ones and those who returned.
ACTIVE_USERS_SQL = """WITH u AS (
  SELECT DISTINCT CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS date, userid FROM search_events WHERE datetime IS NOT NULL),
d AS (SELECT DISTINCT date FROM u),
p AS (
  SELECT d.date, u.userid, max(u.date) AS latest, min(u.date) AS first,
    max(u.date) FILTER (WHERE u.date < d.date) AS previous
  FROM d JOIN u ON u.date <= d.date AND u.userid IS NOT NULL GROUP BY ALL)
SELECT d.date, count(*) FILTER (WHERE latest = d.date) AS active_1_day,
  count(*) FILTER (WHERE latest > d.date - 7) AS active_7_days, count(*) FILTER (WHERE latest > d.date - 30) AS active_30_days,
  count(*) FILTER (WHERE first = d.date) AS new_users,
  count(*) FILTER (WHERE latest = d.date AND previous < d.date - 30) AS returning_users
FROM d LEFT JOIN p ON p.date = d.date GROUP BY ALL"""

# Distinct searches of each visit up to each of its days, and the latest of them.
VISIT_SUMMARY_STORE_SQL = """WITH q AS (SELECT DISTINCT id, visitid, datetime FROM search_events WHERE datetime IS NOT NULL),
d AS (
  SELECT visitid, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS own, max(datetime) AS latest_search
  FROM q GROUP BY ALL)
SELECT visitid, date, CAST(sum(own) OVER (PARTITION BY visitid ORDER BY date) AS BIGINT) AS searches, latest_search FROM d"""

# The ten best days of each product, source and browser.
BEST_DAYS_STORE_SQL = f"""WITH {CLICK_TABLE_CTES},
v AS (
  SELECT date, id, unnest(['c_product', 'sourcename', 'browser']) AS dimension, unnest([c_product, sourcename, browser]) AS value
  FROM sc),
n AS (SELECT dimension, value, date, count(DISTINCT id) AS clicked_searches FROM v GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY dimension, value ORDER BY clicked_searches DESC) AS day_rank
FROM n QUALIFY day_rank <= 10"""

# The stored metrics with their open days merged, for the run of 2025-03-06.
MERGE_OPEN_DAYS_SQL = f"""WITH {METRICS_CTES},
fresh AS (SELECT * FROM metrics WHERE date >= DATE '2025-03-05')
SELECT * FROM fresh UNION ALL
SELECT * FROM stored_daily_metrics WHERE date < DATE '2025-03-05' OR date NOT IN (SELECT date FROM fresh)"""
