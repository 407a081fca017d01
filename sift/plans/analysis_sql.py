"""Reference SQL for the analyses, storage jobs and checks (DuckDB, over the
export tables registered as views under their names). Tests compare the
Spark jobs with these."""

from __future__ import annotations

from sift.plans.reference_sql import (
    CLICK_TABLE_CTES,
    METRICS_CTES,
    day_sql,
    metric_sql,
    ms_sql,
    ratio_sql,
)

_DATED = f"dated AS (SELECT *, {day_sql('datetime')} AS date FROM search_events WHERE datetime IS NOT NULL)"

# First and last search, duration, searches and day rank per visit and day.
VISIT_DURATIONS_SQL = f"""WITH {_DATED},
vd AS (
  SELECT visitid, date, min(datetime) AS first_search, max(datetime) AS last_search,
         CAST({ms_sql('max(datetime)')} - {ms_sql('min(datetime)')} AS BIGINT) AS duration_ms,
         CAST(count(DISTINCT id) AS BIGINT) AS searches
  FROM dated GROUP BY visitid, date)
SELECT *, CAST(rank() OVER (PARTITION BY visitid ORDER BY date) AS BIGINT) AS visit_day_rank FROM vd"""

# Searches, clicked searches and the rest per day of the search log.
ZERO_CLICK_SEARCHES_SQL = f"""WITH {CLICK_TABLE_CTES}, {_DATED},
t AS (SELECT date, count(DISTINCT id) AS total FROM dated GROUP BY date),
c AS (SELECT date, count(DISTINCT id) AS clicked FROM sc WHERE date IS NOT NULL GROUP BY date)
SELECT t.date, CAST(t.total AS BIGINT) AS total_searches,
       CAST(coalesce(c.clicked, 0) AS BIGINT) AS clicked_searches,
       CAST(t.total - coalesce(c.clicked, 0) AS BIGINT) AS unclicked_searches
FROM t LEFT JOIN c USING (date)"""

# Clicks with no search of the same visit, with the reason.
ORPHAN_CLICKS_SQL = """SELECT c.clickid, c.searchid, c.visitid,
  CASE WHEN c.searchid IS NULL OR c.visitid IS NULL THEN 'no_key'
       WHEN NOT EXISTS (SELECT 1 FROM search_events s WHERE s.id = c.searchid) THEN 'no_search'
       ELSE 'other_visit' END AS reason
FROM click_events c
WHERE NOT EXISTS (SELECT 1 FROM search_events s WHERE s.id = c.searchid AND s.visitid = c.visitid)"""

# Clicks recorded on a later UTC day than their search, per search day.
LATE_CLICKS_SQL = f"""SELECT {day_sql('s.datetime')} AS date, CAST(count(DISTINCT c.clickid) AS BIGINT) AS late_clicks,
  CAST(max({day_sql('c.datetime')} - {day_sql('s.datetime')}) AS BIGINT) AS max_days_late
FROM search_events s JOIN click_events c ON c.searchid = s.id AND c.visitid = s.visitid
WHERE {day_sql('c.datetime')} > {day_sql('s.datetime')}
GROUP BY 1"""


def _share(dim: str) -> str:
    return f"""
  SELECT d.date, '{dim}' AS dimension, d.{dim} AS value, count(DISTINCT d.id) AS searches,
    (SELECT count(DISTINCT sc.id) FROM sc WHERE sc.date = d.date AND sc.{dim} IS NOT DISTINCT FROM d.{dim}) AS clicked
  FROM dated d GROUP BY d.date, d.{dim}"""


# Click share of searches per day, product and browser.
DIMENSION_CLICK_SHARE_SQL = f"""WITH {CLICK_TABLE_CTES}, {_DATED},
shares AS ({_share('c_product')} UNION ALL {_share('browser')})
SELECT date, dimension, value, CAST(searches AS BIGINT) AS searches, CAST(clicked AS BIGINT) AS clicked_searches,
  {metric_sql(ratio_sql('clicked', 'searches') + ' * 100')} AS click_share
FROM shares"""

# Searches with a keyword, those clicked and the share, per day and keyword.
KEYWORD_CLICK_SHARE_SQL = f"""WITH {CLICK_TABLE_CTES}, {_DATED},
pairs AS (SELECT DISTINCT d.date, d.id, k.keyword FROM dated d JOIN search_keywords k ON k.searchid = d.id),
clicked AS (SELECT DISTINCT date, id FROM sc WHERE date IS NOT NULL),
agg AS (
  SELECT p.date, p.keyword, count(*) AS searches, count(c.id) AS clicked
  FROM pairs p LEFT JOIN clicked c ON c.date = p.date AND c.id = p.id GROUP BY p.date, p.keyword)
SELECT date, keyword, CAST(searches AS BIGINT) AS searches, CAST(clicked AS BIGINT) AS clicked_searches,
  {metric_sql(ratio_sql('clicked', 'searches') + ' * 100')} AS click_share
FROM agg"""

# Monday-to-Sunday weeks of searches, visits and clicked searches.
WEEKLY_SEARCH_METRICS_SQL = f"""WITH {CLICK_TABLE_CTES}, {_DATED},
w AS (SELECT date - CAST((isodow(date) - 1) AS INTEGER) AS week_start, count(DISTINCT id) AS ts,
        count(DISTINCT visitid) AS tv FROM dated GROUP BY 1),
c AS (SELECT date - CAST((isodow(date) - 1) AS INTEGER) AS week_start, count(DISTINCT id) AS clicked
      FROM sc WHERE date IS NOT NULL GROUP BY 1)
SELECT w.week_start, CAST(ts AS BIGINT) AS total_searches, CAST(tv AS BIGINT) AS total_visits,
  CAST(coalesce(clicked, 0) AS BIGINT) AS clicked_searches,
  {metric_sql(ratio_sql('coalesce(clicked, 0)', 'ts') + ' * 100')} AS percentage_search
FROM w LEFT JOIN c USING (week_start)"""

# Per user of the search log: searches, visits, clicked searches, activity span.
USER_ACTIVITY_SQL = f"""WITH {CLICK_TABLE_CTES},
u AS (SELECT userid, count(DISTINCT id) AS searches, count(DISTINCT visitid) AS visits,
        min(datetime) AS first_seen, max(datetime) AS last_seen FROM search_events GROUP BY userid),
c AS (SELECT userid, count(DISTINCT id) AS clicked FROM sc GROUP BY userid)
SELECT u.userid, CAST(searches AS BIGINT) AS searches, CAST(visits AS BIGINT) AS visits,
  CAST(coalesce(c.clicked, 0) AS BIGINT) AS clicked_searches, first_seen, last_seen
FROM u LEFT JOIN c ON c.userid IS NOT DISTINCT FROM u.userid"""

# Searches and visits per UTC hour of each day.
HOURLY_SEARCH_VOLUME_SQL = f"""WITH {_DATED}
SELECT date, CAST((epoch_us(datetime) // 3600000000) % 24 AS INTEGER) AS hour,
  CAST(count(DISTINCT id) AS BIGINT) AS searches, CAST(count(DISTINCT visitid) AS BIGINT) AS visits
FROM dated GROUP BY 1, 2"""

# Visit-days with at least 1000 distinct searches.
HEAVY_VISITS_SQL = f"""WITH {_DATED}
SELECT visitid, date, CAST(count(DISTINCT id) AS BIGINT) AS searches, CAST(count(DISTINCT userid) AS BIGINT) AS users
FROM dated WHERE visitid IS NOT NULL GROUP BY visitid, date HAVING count(DISTINCT id) >= 1000"""

# Clicks and clicked searches per day and result position.
CLICK_RANK_DISTRIBUTION_SQL = f"""WITH {CLICK_TABLE_CTES}
SELECT date, clickrank, CAST(count(DISTINCT clickid) AS BIGINT) AS clicks,
  CAST(count(DISTINCT id) AS BIGINT) AS clicked_searches
FROM sc GROUP BY date, clickrank"""

# Repeated search and click ids of the click table.
UNIQUE_VIOLATIONS_SQL = f"""WITH {CLICK_TABLE_CTES}
SELECT 'id' AS column_name, id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM sc
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'clickid', clickid, count(*) FROM sc WHERE clickid IS NOT NULL GROUP BY clickid HAVING count(*) > 1"""

# The drift check as written: every non-NULL difference qualifies.
METRIC_DRIFT_CHECK_SQL = f"""WITH {METRICS_CTES}
SELECT date, percentage_search, mavg_perc_7days, percentage_difference FROM metrics
WHERE percentage_difference < 10 OR percentage_difference > -10"""

# The drift check as intended: differences of ten or more either way.
METRIC_DRIFT_CHECK_INTENDED_SQL = f"""WITH {METRICS_CTES}
SELECT date, percentage_search, mavg_perc_7days, percentage_difference FROM metrics
WHERE percentage_difference >= 10 OR percentage_difference <= -10"""

_STORED_COLUMNS = (
    "date, searches_w_ckick, total_searches, vistis_w_click, total_visits, percentage_search, "
    "percentage_difference, mavg_perc_7days, click_rate, bounce_rate, avg_time_spent, avg_sess_visit, avg_sess_clicks"
)

# Stored rows against a fresh build, as multisets.
RECONCILE_STORED_METRICS_SQL = f"""WITH {METRICS_CTES}
SELECT 'missing' AS side, * FROM (SELECT {_STORED_COLUMNS} FROM stored_daily_metrics EXCEPT ALL SELECT {_STORED_COLUMNS} FROM metrics)
UNION ALL
SELECT 'extra' AS side, * FROM (SELECT {_STORED_COLUMNS} FROM metrics EXCEPT ALL SELECT {_STORED_COLUMNS} FROM stored_daily_metrics)"""

# The stored metrics after merging a fresh build by date.
UPSERT_DAILY_METRICS_SQL = f"""WITH {METRICS_CTES}
SELECT {_STORED_COLUMNS} FROM metrics
UNION ALL
SELECT {_STORED_COLUMNS} FROM stored_daily_metrics WHERE date NOT IN (SELECT date FROM metrics)"""

# The stored metrics after dropping days older than thirty days before the
# day after the last stored day.
EXPIRE_OLD_DAYS_SQL = f"""SELECT {_STORED_COLUMNS} FROM stored_daily_metrics
WHERE date >= (SELECT max(date) FROM stored_daily_metrics) + 1 - 30"""

# Typed loads: kept rows with their UTC date.
LOAD_SEARCH_EVENTS_SQL = f"SELECT *, {day_sql('datetime')} AS date FROM search_events WHERE id IS NOT NULL AND datetime IS NOT NULL"
LOAD_CLICK_EVENTS_SQL = f"SELECT *, {day_sql('datetime')} AS date FROM click_events WHERE clickid IS NOT NULL AND datetime IS NOT NULL"
LOAD_SEARCH_KEYWORDS_SQL = "SELECT searchid, keyword FROM search_keywords WHERE searchid IS NOT NULL"

# Streaming results once all input is consumed.
STREAM_DAILY_ENGAGEMENT_SQL = f"""WITH {CLICK_TABLE_CTES}, {_DATED},
t AS (SELECT date, count(DISTINCT id) AS ts, count(DISTINCT visitid) AS tv FROM dated GROUP BY date),
c AS (SELECT date, count(DISTINCT id) AS a, count(DISTINCT visitid) AS v FROM sc WHERE date IS NOT NULL GROUP BY date)
SELECT t.date, CAST(ts AS BIGINT) AS total_searches, CAST(tv AS BIGINT) AS total_visits,
  CAST(coalesce(a, 0) AS BIGINT) AS searches_w_ckick, CAST(coalesce(v, 0) AS BIGINT) AS vistis_w_click
FROM t LEFT JOIN c USING (date)"""

STREAM_KEYWORD_COUNTS_SQL = f"""WITH {_DATED}
SELECT d.date, k.keyword, CAST(count(DISTINCT d.id) AS BIGINT) AS searches
FROM dated d JOIN search_keywords k ON k.searchid = d.id GROUP BY d.date, k.keyword"""

# Exact counts the approximate jobs are held to: distinct visits and users
# per day, and (search, keyword) pairs per day and keyword.
EXACT_DAILY_VISITS_SQL = f"""WITH {_DATED} SELECT date, count(DISTINCT visitid) AS n FROM dated GROUP BY date"""
EXACT_DAILY_USERS_SQL = f"""WITH {_DATED} SELECT date, count(DISTINCT userid) AS n FROM dated GROUP BY date"""
EXACT_KEYWORD_PAIRS_SQL = f"""WITH {_DATED}
SELECT d.date, k.keyword, count(*) AS c, sum(count(*)) OVER (PARTITION BY d.date) AS total
FROM dated d JOIN search_keywords k ON k.searchid = d.id GROUP BY d.date, k.keyword"""


# Connected components of visitor ids linked through shared user ids, as a
# transitive closure over visitors (quadratic: for checking small tables).
VISITOR_STITCHING_SQL = """WITH RECURSIVE
edges AS (SELECT DISTINCT visitorid AS v, userid AS u FROM search_events
          WHERE visitorid IS NOT NULL AND userid IS NOT NULL),
visitors AS (SELECT DISTINCT visitorid AS v FROM search_events WHERE visitorid IS NOT NULL),
linked AS (SELECT DISTINCT a.v AS a, b.v AS b FROM edges a JOIN edges b ON a.u = b.u),
reach(a, b) AS (
  SELECT v, v FROM visitors
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON l.a = r.b),
component AS (SELECT a AS visitorid, min(b) AS person_id FROM reach GROUP BY a),
sizes AS (
  SELECT c.person_id, count(DISTINCT c.visitorid) AS component_visitors FROM component c GROUP BY c.person_id),
users AS (
  SELECT c.person_id, count(DISTINCT e.u) AS component_users
  FROM component c JOIN edges e ON e.v = c.visitorid GROUP BY c.person_id)
SELECT c.visitorid, c.person_id, CAST(s.component_visitors AS BIGINT) AS component_visitors,
  CAST(coalesce(u.component_users, 0) AS BIGINT) AS component_users
FROM component c JOIN sizes s USING (person_id) LEFT JOIN users u USING (person_id)"""

# Top-level (key, value) pairs of the searches' JSON custom data objects.
CUSTOM_DATA_PAIRS_SQL = """SELECT s.id, j.key AS json_key,
  CASE WHEN j.type = 'NULL' THEN NULL
       WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
       ELSE CAST(j.value AS VARCHAR) END AS json_value
FROM search_events s, json_each(s.searchcustomdata) j
WHERE json_valid(s.searchcustomdata) AND json_type(s.searchcustomdata) = 'OBJECT'"""

# Searches, clicked searches and share per day and search origin page.
ORIGIN_CLICK_SHARE_SQL = f"""WITH {_DATED},
clicked AS (
  SELECT DISTINCT {day_sql('s.datetime')} AS date, s.id FROM search_events s
  JOIN click_events c ON c.searchid = s.id AND c.visitid = s.visitid WHERE s.datetime IS NOT NULL),
pairs AS (SELECT DISTINCT date, id, searchoriginlevel1 AS origin FROM dated),
agg AS (
  SELECT p.date, p.origin, count(*) AS searches, count(c.id) AS clicked
  FROM pairs p LEFT JOIN clicked c ON c.date = p.date AND c.id = p.id GROUP BY p.date, p.origin)
SELECT date, origin, CAST(searches AS BIGINT) AS searches, CAST(clicked AS BIGINT) AS clicked_searches,
  {metric_sql(ratio_sql('clicked', 'searches') + ' * 100')} AS click_share
FROM agg"""
