"""Fixed schemas of the site-search exports and of the tables the jobs build.

Columns are lower case and in export order. Readers check incoming data
against these and fail on a missing column or a changed type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_L = T.LongType()
_TS = T.TimestampType()
_D = T.DateType()
_M = T.DecimalType(18, 6)
_STRINGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per search as exported by the search service (42 columns).
SEARCH_EVENTS = _struct(
    ("id", _S), ("datetime", _TS), ("useragent", _S), ("searchiscontextual", _B),
    ("isinternal", _B), ("actioncause", _S), ("operatingsystemwithversion", _S),
    ("country", _S), ("city", _S), ("batchid", _S), ("language", _S),
    ("browserwithversion", _S), ("username", _S), ("numberofresults", _L),
    ("splittestrunversion", _S), ("anonymous", _B), ("browser", _S),
    ("responsetimems", _L), ("searchcustomdata", _S), ("searchoriginlevel1", _S),
    ("searchoriginlevel2", _S), ("withresults", _B), ("userid", _S),
    ("origincontext", _S), ("originlevel3", _S), ("causev2", _S),
    ("querypipeline", _S), ("devicecategory", _S), ("originlevel2", _S),
    ("originlevel1", _S), ("region", _S), ("splittestrunname", _S),
    ("advancedqueryexpression", _S), ("customdatas", _S), ("visitorid", _S),
    ("queryexpression", _S), ("withclicks", _B), ("mobile", _B), ("visitid", _S),
    ("c_jsuiversion", _S), ("c_product", _S), ("c_facetvalue", _S),
)

# One row per click on a search result (41 columns).
CLICK_EVENTS = _struct(
    ("clickid", _S), ("searchid", _S), ("datetime", _TS), ("useragent", _S),
    ("isinternal", _B), ("operatingsystemwithversion", _S), ("country", _S),
    ("city", _S), ("language", _S), ("browserwithversion", _S), ("username", _S),
    ("clickrank", _L), ("splittestrunversion", _S), ("anonymous", _B),
    ("documentauthor", _S), ("browser", _S), ("systemurihash", _S),
    ("documenturl", _S), ("rankingmodifier", _S), ("documentcategory", _S),
    ("userid", _S), ("origincontext", _S), ("originlevel3", _S), ("causev2", _S),
    ("querypipeline", _S), ("devicecategory", _S), ("originlevel2", _S),
    ("originlevel1", _S), ("sourcename", _S), ("region", _S),
    ("splittestrunname", _S), ("clickoriginlevel2", _S), ("clickoriginlevel1", _S),
    ("customdatas", _S), ("collectionname", _S), ("visitorid", _S),
    ("clickcustomdata", _S), ("mobile", _B), ("documenttitle", _S), ("visitid", _S),
    ("clickcause", _S),
)

# One row per keyword of a search.
SEARCH_KEYWORDS = _struct(("searchid", _S), ("keyword", _S))

# When each row of the two event exports was delivered.
SEARCH_ARRIVALS = _struct(("id", _S), ("batchid", _S), ("datetime", _TS), ("arrived_at", _TS))
CLICK_ARRIVALS = _struct(("clickid", _S), ("searchid", _S), ("arrived_at", _TS))

_TIMING = T.ArrayType(_struct(("name", _S), ("started_at", _S), ("completed_at", _S)))
_RESULT = _struct(
    ("node", _struct(("unique_id", _S))),
    ("status", _S),
    ("message", _S),
    ("execution_time", T.DoubleType()),
    ("failures", _L),
    ("adapter_response", _struct(("rows_affected", _L))),
    ("timing", _TIMING),
)

# One row per command run by the batch tool, with its results.
INVOCATION_RESULTS = _struct(
    ("invocation_id", _S),
    ("generated_at", _TS),
    ("args", _struct(("which", _S), ("select", _STRINGS))),
    ("results", T.ArrayType(_RESULT)),
)

# The daily engagement table (misspelt names are the service's own).
DAILY_METRICS = _struct(
    ("date", _D), ("searches_w_ckick", _L), ("total_searches", _L),
    ("vistis_w_click", _L), ("total_visits", _L), ("percentage_search", _M),
    ("percentage_difference", _M), ("mavg_perc_7days", _M), ("click_rate", _M),
    ("bounce_rate", _M), ("avg_time_spent", _M), ("avg_sess_visit", _M),
    ("avg_sess_clicks", _M),
)

# Data-quality rules on output tables.
QUALITY_RULES = _struct(
    ("rule_id", _L), ("target_table", _S), ("column_name", _S), ("rule_kind", _S),
    ("accepted", _STRINGS), ("expected_count", _L), ("scope", _S),
)

# The click-level table.
SEARCH_CLICKS = _struct(
    ("date", _D), ("id", _S), ("visitid", _S), ("clickid", _S), ("clickrank", _L),
    ("c_product", _S), ("sourcename", _S), ("browser", _S), ("search_rank", _L),
    ("diff_time_search", _L), ("userid", _S),
)

TOP_LISTS = _struct(
    ("date", _D), ("top_10_keywords", _STRINGS), ("top_items", _STRINGS),
    ("top_sources", _STRINGS), ("top_browsers", _STRINGS), ("top_users", _STRINGS),
)

RUN_LOG = _struct(
    ("date", _D), ("model", _S), ("run_id", _S), ("status", _S), ("message", _S),
    ("execution_time", T.DoubleType()), ("rows_affected", _L),
)

CHECK_LOG = _struct(
    ("date", _D), ("model", _S), ("test_name", _S), ("status", _S), ("message", _S),
    ("execution_time", T.DoubleType()), ("rows_affected", _L), ("number_of_failures", _L),
)

CHECK_RESULTS = _struct(
    ("rule_id", _L), ("target_table", _S), ("status", _S), ("failures", _L),
)

# Export tables by name, with the schema each must have.
EXPORTS: dict[str, T.StructType] = {
    "search_events": SEARCH_EVENTS,
    "click_events": CLICK_EVENTS,
    "search_keywords": SEARCH_KEYWORDS,
    "search_arrivals": SEARCH_ARRIVALS,
    "click_arrivals": CLICK_ARRIVALS,
    "invocation_results": INVOCATION_RESULTS,
    "stored_daily_metrics": DAILY_METRICS,
    "quality_rules": QUALITY_RULES,
}
