"""DuckDB SQL equivalents of the queries in :mod:`visitmill.plans.reports`."""

from visitmill.plans.common_sql import (
    VISITS,
    count_distinct_with_null,
    referral_flow_ctes,
)

STOP_DAY = "day = DATE '2016-08-07'"

# Reusable report queries that expect a table or CTE named ``visits``.
HOURLY_VISITS = f"""
SELECT strftime(started, '%Y%m%d%H') AS time, count(*) AS visits FROM visits WHERE {STOP_DAY} GROUP BY 1"""
HOURLY_VISITORS = f"""
SELECT strftime(started, '%Y%m%d%H') AS time, {count_distinct_with_null('fullVisitorId')} AS visitors
FROM visits WHERE {STOP_DAY} GROUP BY 1"""
HOUR_PROFILE = (
    "SELECT strftime(started, '%H') AS time, count(*) AS visits FROM visits GROUP BY 1"
)
_BREAKDOWN = "SELECT strftime(day, '%Y%m%d') AS time, {}, count(*) AS count FROM visits GROUP BY 1, 2"
SYSTEMS = _BREAKDOWN.format("device.operatingSystem AS os")
BROWSERS = _BREAKDOWN.format("device.browser AS browser")
COUNTRIES = _BREAKDOWN.format("geoNetwork.country AS country")
DURATION = """
SELECT strftime(day, '%Y%m%d') AS time, sum(last_ms)::DOUBLE / 1000 / count(*) AS duration
FROM visits WHERE last_ms <> 0 GROUP BY 1"""
PAGES = """
SELECT strftime(day, '%Y%m%d') AS date, pagePath, count(*) AS count
FROM (SELECT day, unnest(paths) AS pagePath FROM visits) GROUP BY 1, 2"""

VISITS_PER_HOUR = f"WITH {VISITS} {HOURLY_VISITS}"
VISITORS_PER_HOUR = f"WITH {VISITS} {HOURLY_VISITORS}"
HOUR_OF_DAY_PROFILE = f"WITH {VISITS} {HOUR_PROFILE}"
VISITS_BY_OS = f"WITH {VISITS} {SYSTEMS}"
VISITS_BY_BROWSER = f"WITH {VISITS} {BROWSERS}"
VISITS_BY_COUNTRY = f"WITH {VISITS} {COUNTRIES}"
MEAN_VISIT_SECONDS = f"WITH {VISITS} {DURATION}"
PAGE_HITS = f"WITH {VISITS} {PAGES}"

CHART_SERIES = f"""
WITH {VISITS}
SELECT 'visit_per_hour' AS chart, 'visits' AS series, strptime(time, '%Y%m%d%H') AS time, visits::DOUBLE AS value
FROM ({HOURLY_VISITS})
UNION ALL SELECT 'visitor_per_hour', 'visitors', strptime(time, '%Y%m%d%H'), visitors FROM ({HOURLY_VISITORS})
UNION ALL SELECT 'popular_os', os, strptime(time, '%Y%m%d'), count FROM ({SYSTEMS}) WHERE os <> ''
UNION ALL SELECT 'popular_browser', browser, strptime(time, '%Y%m%d'), count FROM ({BROWSERS}) WHERE browser <> ''
UNION ALL SELECT 'average_visit_duration', 'duration', strptime(time, '%Y%m%d'), duration FROM ({DURATION})"""

BAR_CHART_DATA = f"""
WITH {VISITS}
SELECT chart, bar, day, dense_rank() OVER (PARTITION BY chart ORDER BY bar NULLS FIRST)::INT AS position,
       (sum(value) OVER (PARTITION BY chart, bar ORDER BY day) - value)::BIGINT AS base, value
FROM (SELECT 'country_dist' AS chart, nullif(geoNetwork.country, '') AS bar, day, count(*) AS value
      FROM visits GROUP BY ALL
      UNION ALL SELECT 'hourly_visit_pattern', time, NULL, visits FROM ({HOUR_PROFILE}))"""

_FLOW = f"WITH {VISITS}, {referral_flow_ctes('visits')}"

REFERRAL_FLOW = f"{_FLOW} SELECT source, target, value FROM flow WHERE {STOP_DAY}"
REFERRAL_FLOW_BACKFILL = f"{_FLOW} SELECT * FROM flow"
TOP_REFERRERS = f"{_FLOW} SELECT * FROM leaders"
REFERRAL_NODES = f"""{_FLOW}
SELECT row_number() OVER (ORDER BY pooled, side, rank)::INT AS position, name
FROM (SELECT false AS pooled, side, rank, name FROM leaders WHERE {STOP_DAY}
      UNION ALL VALUES (true, 'source', 1, 'other source'), (true, 'target', 1, 'other target'))"""
