"""DuckDB reference queries for :mod:`visitmill.plans.exports`."""

from visitmill.plans import reports_sql
from visitmill.plans.common_sql import (
    ALL_VISITS,
    IS_DELIVERED,
    IS_VISIT,
    LINES,
    LOCAL_START,
    VISITS,
    count_distinct_with_null,
    exported_visits_cte,
    file_name_in_range,
    referral_flow_ctes,
)

_SELECTED = exported_visits_cte(file_name_in_range())
_CSV_REPORTS = {
    "visit_per_hour": reports_sql.HOURLY_VISITS,
    "visitor_per_hour": reports_sql.HOURLY_VISITORS,
    "hourly_visit_pattern": reports_sql.HOUR_PROFILE,
    "popular_os": reports_sql.SYSTEMS,
    "popular_browser": reports_sql.BROWSERS,
    "country_dist": reports_sql.COUNTRIES,
    "average_visit_duration": reports_sql.DURATION,
    "popular_page": reports_sql.PAGES,
}

RUN_REPORTS = f"""
WITH {_SELECTED}
SELECT 'referral_path' AS report, 'out/referral_path20160807.json' AS path, 1::BIGINT AS row_count
""" + "\n".join(
    f"UNION ALL SELECT '{name}', 'out/{name}20160807', count(*) FROM ({sql})"
    for name, sql in _CSV_REPORTS.items()
)

DAILY_REPORTS = f"""
WITH {_SELECTED}, {referral_flow_ctes('visits')}
SELECT 'referral_path' AS report, NULL::VARCHAR AS time, source, target, value FROM flow WHERE {reports_sql.STOP_DAY}
UNION ALL SELECT 'visit_per_hour', time, NULL, NULL, visits FROM ({reports_sql.HOURLY_VISITS})
UNION ALL SELECT 'visitor_per_hour', time, NULL, NULL, visitors FROM ({reports_sql.HOURLY_VISITORS})"""

MONTHLY_REPORTS = f"""
WITH {_SELECTED}
SELECT 'average_visit_duration' AS report, time, NULL::VARCHAR AS label, duration AS value FROM ({reports_sql.DURATION})
UNION ALL SELECT 'hourly_visit_pattern', time, NULL, visits FROM ({reports_sql.HOUR_PROFILE})
UNION ALL SELECT 'popular_os', * FROM ({reports_sql.SYSTEMS})
UNION ALL SELECT 'popular_browser', * FROM ({reports_sql.BROWSERS})
UNION ALL SELECT 'country_dist', * FROM ({reports_sql.COUNTRIES})
UNION ALL SELECT 'popular_page', * FROM ({reports_sql.PAGES})"""

_VISITORS = count_distinct_with_null("fullVisitorId")
TRAFFIC_RANGE_EXPORTS = f"""
WITH {exported_visits_cte(file_name_in_range(stop='20160803'))}
SELECT 'visitsPerHour' AS report, strftime(started, '%Y%m%d%H') AS time, count(*) AS value FROM visits GROUP BY 2
UNION ALL SELECT 'visitsPerMin', strftime(started, '%Y%m%d%H%M'), count(*) FROM visits GROUP BY 2
UNION ALL SELECT 'visitorsPerHour', strftime(started, '%Y%m%d%H'), {_VISITORS} FROM visits GROUP BY 2
UNION ALL SELECT 'visitorsPerMin', strftime(started, '%Y%m%d%H%M'), {_VISITORS} FROM visits GROUP BY 2
UNION ALL SELECT 'visitsPattern', strftime(started, '%H'), count(*) FROM visits GROUP BY 2"""

LOAD_SESSION_FILES = f"""
WITH {_SELECTED}
SELECT file_name, day, fullVisitorId, visitStartTime, device.*, geoNetwork.*, trafficSource.*,
       hit_count::INT AS hit_count, landing_page, last_ms AS last_hit_ms
FROM visits"""

NOTEBOOK_ANALYSES = f"""
WITH {exported_visits_cte(file_name_in_range(stop='20160803'))}, hourly AS (SELECT *, date_trunc('hour', started) AS time FROM visits)
SELECT 'os' AS analysis, time, device.operatingSystem AS label, count(*)::DOUBLE AS value, NULL::INT AS rank
FROM hourly GROUP BY 2, 3
UNION ALL SELECT 'browser', time, device.browser, count(*), NULL FROM hourly GROUP BY 2, 3
UNION ALL SELECT 'duration', time, NULL, avg(last_ms) / 1000, NULL FROM hourly WHERE last_ms <> 0 GROUP BY 2
UNION ALL SELECT 'top_pages', day, page, count(*),
                 row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, page NULLS FIRST)::INT AS rank
FROM (SELECT day, unnest(paths) AS page FROM visits) GROUP BY 2, 3 QUALIFY rank <= 10"""

_MERGED = f"""{ALL_VISITS}, {_SELECTED},
winners AS (
    SELECT * FROM visits
    QUALIFY fullVisitorId IS NULL
         OR row_number() OVER (PARTITION BY fullVisitorId, visitStartTime ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT *, 'kept' AS origin FROM all_visits ANTI JOIN winners USING (fullVisitorId, visitStartTime)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS origin FROM winners SEMI JOIN all_visits USING (fullVisitorId, visitStartTime)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM winners ANTI JOIN all_visits USING (fullVisitorId, visitStartTime))"""

MERGE_REEXPORTED_VISITS = f"""
WITH {_MERGED} SELECT fullVisitorId, visitStartTime, origin, hit_count::INT AS hit_count, landing_page FROM merged"""

RESTATE_REPORTS = f"""
WITH {_MERGED},
sides AS (SELECT *, false AS is_new FROM all_visits UNION ALL BY NAME SELECT *, true AS is_new FROM merged)
SELECT report, strftime(day, '%Y%m%d') AS time, label,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT day, is_new, 'popular_os' AS report, device.operatingSystem AS label FROM sides
      UNION ALL SELECT day, is_new, 'popular_browser', device.browser FROM sides
      UNION ALL SELECT day, is_new, 'country_dist', geoNetwork.country FROM sides
      UNION ALL SELECT day, is_new, 'popular_page', unnest(paths) FROM sides)
WHERE day IS NOT NULL GROUP BY ALL"""

REFRESH_PAGE_REPORT = f"""
WITH {VISITS}, {exported_visits_cte(IS_DELIVERED, 'delivered')}
SELECT strftime(day, '%Y%m%d') AS date, pagePath, count(*) AS count, count(*) FILTER (is_new) AS added
FROM (SELECT day, unnest(paths) AS pagePath, false AS is_new FROM visits
      UNION ALL SELECT day, unnest(paths), true FROM delivered)
GROUP BY ALL"""

SORT_SESSION_FILES = f"""
WITH {LINES}
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY visitStartTime, line) AS position, visitStartTime, line
FROM (SELECT file_name, visitStartTime, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS line FROM lines)
WHERE visitStartTime IS NOT NULL"""

SAMPLE_SESSION_FILES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position, line
FROM session_lines QUALIFY position % 100 = 0"""

EXPORT_FILE_AUDIT = f"""
WITH {LINES},
checked AS (SELECT *, {IS_VISIT} AS is_visit, regexp_full_match(line, '[ \\t]*') AS is_blank FROM lines)
SELECT file_name, {file_name_in_range()} AS selected, count(*) AS line_count, count(*) FILTER (is_blank) AS blank,
       count(*) FILTER (NOT is_blank AND NOT is_visit) AS invalid, count(*) FILTER (is_visit) AS visits,
       count(*) FILTER (is_visit) - count(DISTINCT line) FILTER (is_visit) AS repeated,
       count(*) FILTER (is_visit AND coalesce(json_array_length(doc, '$.hits'), 0) = 0) AS without_hits,
       count(*) FILTER (CASE WHEN is_visit THEN NOT contains(file_name, strftime({LOCAL_START}, '%Y%m%d')) END)
           AS other_day
FROM checked GROUP BY file_name"""

_PAGE_RECORDS = r"""
fields AS (
    SELECT folder, unnest(regexp_extract(line, '^(\d{8}|"\d{8}"),("(?:[^"]|"")*"|[^",]*),(\d{1,18}|"\d{1,18}")$',
                                         ['day', 'path', 'hits']))
    FROM page_report_lines),
records AS (
    SELECT folder, try_strptime(trim(day, '"'), '%Y%m%d')::DATE AS date,
           nullif(CASE WHEN path LIKE '"%' THEN replace(path[2:-2], '""', '"') ELSE path END, '') AS pagePath,
           TRY_CAST(trim(hits, '"') AS BIGINT) AS count
    FROM fields WHERE date >= DATE '0001-01-01')"""

TOP_PAGES_FROM_REPORTS = f"""
WITH {_PAGE_RECORDS}
SELECT date, pagePath, count,
       row_number() OVER (PARTITION BY date ORDER BY count DESC, pagePath NULLS FIRST)::INT AS rank
FROM records WHERE starts_with(folder, 'out/popular_page') QUALIFY rank <= 10"""

REPORT_DIFF = f"""
WITH {_PAGE_RECORDS}
SELECT regexp_replace(folder, '^(out|prev)/', '') AS report, date, pagePath, count,
       count(*) FILTER (starts_with(folder, 'out/')) AS out_rows,
       count(*) FILTER (starts_with(folder, 'prev/')) AS prev_rows
FROM records GROUP BY 1, 2, 3, 4 HAVING out_rows <> prev_rows"""
