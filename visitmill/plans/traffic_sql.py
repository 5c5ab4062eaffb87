"""DuckDB SQL equivalents of the queries in :mod:`visitmill.plans.traffic`."""

from visitmill.plans.common_sql import ALL_VISITS, VISITS, count_distinct_with_null

_VISITORS = count_distinct_with_null("fullVisitorId")
_MEAN_SECONDS = "sum(nullif(last_ms, 0))::DOUBLE / 1000 / count(nullif(last_ms, 0))"

VISIT_FACTS = f"""
WITH {ALL_VISITS}
SELECT fullVisitorId, visitStartTime, strftime(started, '%Y%m%d%H%M%S') AS local_time,
       strftime(started, '%Y%m%d') AS local_day, strftime(started, '%Y%m%d%H') AS local_hour,
       device.browser AS browser, device.deviceCategory AS deviceCategory, device.isMobile AS isMobile,
       device.operatingSystem AS os, geoNetwork.country AS country, referrer AS referral_label, landing_page,
       last_ms AS last_hit_ms
FROM all_visits"""

HIT_FACTS = f"""
WITH {ALL_VISITS}
SELECT fullVisitorId, visitStartTime, strftime(started, '%Y%m%d%H') AS local_hour, hit_no::INT AS hit_no,
       hit.page.pagePath AS pagePath, make_timestamp((visitStartTime * 1000 + hit.time) * 1000) AS hit_at
FROM (SELECT fullVisitorId, visitStartTime, started, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
      FROM all_visits)"""

TRAFFIC_PER_MINUTE = f"""
WITH {VISITS}
SELECT strftime(started, '%Y%m%d%H%M') AS time, count(*) AS visits, {_VISITORS} AS visitors FROM visits GROUP BY 1"""

TRAFFIC_PER_HOUR = f"""
WITH {VISITS}
SELECT strftime(started, '%Y%m%d%H') AS time, count(*) AS visits, {_VISITORS} AS visitors FROM visits GROUP BY 1"""

MEAN_VISIT_SECONDS_HOURLY = f"""
WITH {VISITS}
SELECT date_trunc('hour', started) AS time, {_MEAN_SECONDS} AS duration FROM visits WHERE last_ms <> 0 GROUP BY 1"""

DAILY_OVERVIEW = f"""
WITH {VISITS}
SELECT day, count(*) AS visits, {_VISITORS} AS visitors,
       count(DISTINCT fullVisitorId) FILTER (day = first_day) AS new_visitors, sum(hit_count)::BIGINT AS hits,
       count(*) FILTER (last_ms = 0) / count(*) AS bounce_rate, {_MEAN_SECONDS} AS mean_seconds
FROM (SELECT *, min(day) OVER (PARTITION BY fullVisitorId) AS first_day FROM visits) GROUP BY day"""

CONCURRENT_VISITS = f"""
WITH {VISITS},
spans AS (SELECT row_number() OVER () AS id, visitStartTime, least(greatest(last_ms, 0) // 1000, 86400) AS length
          FROM visits),
seconds AS (SELECT id, unnest(generate_series(visitStartTime, visitStartTime + length)) AS s FROM spans)
SELECT date_trunc('minute', make_timestamp(s * 1000000)) AS begin, count(DISTINCT id) AS active, max(at_once) AS peak
FROM (SELECT *, count(*) OVER (PARTITION BY s) AS at_once FROM seconds) GROUP BY 1"""

TRAFFIC_ANOMALIES = f"""
WITH {VISITS},
hours AS (SELECT unnest(range(min(day)::TIMESTAMP, (max(day) + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS h FROM visits),
counts AS (SELECT h, count(started) AS n FROM hours LEFT JOIN visits ON date_trunc('hour', started) = h GROUP BY h),
compared AS (
    SELECT c.h, c.n AS visits, median(e.n)::DOUBLE AS expected
    FROM counts c JOIN (SELECT unnest([h + INTERVAL (7 * w) DAY FOR w IN [1, 2, 3, 4]]) AS h, n FROM counts) e USING (h)
    GROUP BY c.h, c.n HAVING count(*) = 4)
SELECT strftime(h, '%Y%m%d%H') AS time, visits, expected,
       CASE WHEN visits > 2 * expected + 3 THEN 'spike' WHEN expected > 2 * visits + 3 THEN 'drop'
            ELSE 'normal' END AS verdict
FROM compared"""

_DIMENSIONS = f"""{VISITS},
dimensions AS (
    SELECT started, day, unnest(['os', 'browser', 'category', 'country']) AS dimension,
           unnest([device.operatingSystem, device.browser, device.deviceCategory, geoNetwork.country]) AS value
    FROM visits)"""

DEVICE_VISITS_HOURLY = f"""
WITH {_DIMENSIONS}
SELECT dimension, strftime(started, '%Y%m%d%H') AS time, value AS name, count(*) AS num
FROM dimensions WHERE dimension IN ('os', 'browser') GROUP BY ALL"""

DIMENSION_VALUES = f"""
WITH {_DIMENSIONS}
SELECT dimension, value, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
FROM dimensions GROUP BY ALL"""

_DAY_COLUMNS = ", ".join(
    f"nullif(count(*) FILTER (day = '2016-08-0{n}'), 0) AS d2016080{n}"
    for n in range(1, 8)
)
COUNTRY_DAY_MATRIX = f"""
WITH {VISITS}
SELECT geoNetwork.country AS country, {_DAY_COLUMNS}
FROM visits WHERE day BETWEEN '2016-08-01' AND '2016-08-07' GROUP BY 1"""

AUDIENCE_CUBE = f"""
WITH {VISITS}
SELECT concat(1 - grouping(month), 1 - grouping(country), 1 - grouping(category), 1 - grouping(source)) AS grain,
       month, country, category, source, count(*) AS visits, {_VISITORS} AS visitors,
       count(*) FILTER (last_ms = 0) AS bounces, {_MEAN_SECONDS} AS mean_seconds
FROM (SELECT strftime(day, '%Y%m') AS month, geoNetwork.country AS country, device.deviceCategory AS category,
             trafficSource.source AS source, fullVisitorId, last_ms
      FROM visits)
GROUP BY CUBE (month, country, category, source) HAVING count(*) > 0"""
