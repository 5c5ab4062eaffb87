"""DuckDB SQL equivalents of the queries in :mod:`visitmill.plans.visitors`."""

from visitmill.plans.common_sql import KNOWN_VISITS

VISITOR_PROFILES = f"""
WITH {KNOWN_VISITS}
SELECT fullVisitorId, min(visitStartTime) AS first_start, max(visitStartTime) AS last_start, count(*) AS visits,
       count(DISTINCT day) AS active_days, sum(hit_count)::BIGINT AS hits,
       sum(greatest(last_ms, 0))::BIGINT AS total_ms,
       first(referrer ORDER BY visitStartTime, referrer) AS first_source,
       first(device.browser ORDER BY uses DESC, device.browser) AS usual_browser
FROM (SELECT *, count(device.browser) OVER (PARTITION BY fullVisitorId, device.browser) AS uses FROM known)
GROUP BY fullVisitorId"""

WEEKLY_RETENTION = f"""
WITH {KNOWN_VISITS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT fullVisitorId, date_trunc('week', min(day))::DATE AS cohort_week FROM known GROUP BY 1))
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT fullVisitorId) AS visitors, cohort_size,
       count(DISTINCT fullVisitorId) / cohort_size AS share
FROM known JOIN cohorts USING (fullVisitorId) GROUP BY 1, 2, 4"""

ROLLING_ACTIVE_VISITORS = f"""
WITH {KNOWN_VISITS},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM known)
SELECT c.day, count(DISTINCT fullVisitorId) FILTER (k.day = c.day) AS active_1,
       count(DISTINCT fullVisitorId) FILTER (k.day > c.day - 7) AS active_7, count(DISTINCT fullVisitorId) AS active_28
FROM calendar c LEFT JOIN known k ON k.day BETWEEN c.day - 27 AND c.day GROUP BY c.day"""

STITCH_VISITS = f"""
WITH {KNOWN_VISITS},
spans AS (
    SELECT fullVisitorId, visitStartTime AS s, visitStartTime + greatest(last_ms, 0) // 1000 AS e, hit_count
    FROM known),
marked AS (
    SELECT *, s - max(e) OVER (PARTITION BY fullVisitorId ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
    FROM spans),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY fullVisitorId ORDER BY s) AS n FROM marked)
SELECT fullVisitorId, min(s) AS session_start, max(e) AS session_end, count(*) AS visits, sum(hit_count)::BIGINT AS hits
FROM numbered GROUP BY fullVisitorId, n"""

HEAVY_VISITORS = f"""
WITH {KNOWN_VISITS}
SELECT day, fullVisitorId, count(*) AS visits, count(*) / max(of_day) AS share,
       count(*) FILTER (last_ms = 0) AS bounces,
       max(burst) AS peak_10min
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS of_day,
             count(*) OVER (PARTITION BY day, fullVisitorId ORDER BY visitStartTime
                            RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING) AS burst
      FROM visits)
WHERE fullVisitorId IS NOT NULL GROUP BY day, fullVisitorId HAVING count(*) >= 5"""

CONVERSION_ATTRIBUTION = f"""
WITH {KNOWN_VISITS},
touches AS (
    SELECT fullVisitorId, referrer, coalesce(list_contains(paths, '/checkout/done'), false) AS converts,
           row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, converts, referrer) AS place
    FROM known),
closed AS (
    SELECT *, min(place) FILTER (converts) OVER (PARTITION BY fullVisitorId ORDER BY place DESC) AS goal
    FROM touches QUALIFY goal IS NOT NULL),
journeys AS (SELECT *, count(*) OVER (PARTITION BY fullVisitorId, goal) AS length FROM closed)
SELECT referrer AS source, count(*) FILTER (place = goal - length + 1) AS first_touch,
       count(*) FILTER (converts) AS last_touch, sum(1 / length) AS linear
FROM journeys GROUP BY referrer"""
