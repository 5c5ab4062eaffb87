"""DuckDB reference queries for :mod:`visitmill.plans.pages`."""

from visitmill.plans.common_sql import VISITS

_HITS = f"""{VISITS},
hits AS MATERIALIZED (
    SELECT id, day, hit_count, last_ms, place, hit.page.pagePath AS pagePath, hit.time AS ms
    FROM (SELECT id, day, hit_count, last_ms, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
          FROM (SELECT row_number() OVER () AS id, * FROM all_visits)))"""

_LINKS = f"""{_HITS},
links AS (
    SELECT a.pagePath AS source, b.pagePath AS target, count(*) AS steps
    FROM hits a JOIN hits b ON a.id = b.id AND a.place + 1 = b.place AND a.pagePath <> b.pagePath GROUP BY ALL)"""

TOP_PAGES = f"""
WITH {_HITS}
SELECT day AS date, pagePath, count(*) AS count,
       row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, pagePath NULLS FIRST)::INT AS rank
FROM hits WHERE day IS NOT NULL GROUP BY day, pagePath QUALIFY rank <= 10"""

WEEKLY_PAGE_MOVERS = f"""
WITH {_HITS},
weeks AS (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM visits),
counts AS (SELECT date_trunc('week', day)::DATE AS week, pagePath, count(*) AS n
           FROM hits WHERE pagePath IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT week, pagePath, coalesce(n, 0) AS hits, coalesce(before, 0) AS previous_hits
    FROM counts FULL JOIN (SELECT week + 7 AS week, pagePath, n AS before FROM counts) USING (week, pagePath))
SELECT week, CASE WHEN hits > previous_hits THEN 'up' ELSE 'down' END AS direction,
       row_number() OVER (PARTITION BY week, direction ORDER BY abs(hits - previous_hits) DESC, pagePath)::INT AS rank,
       pagePath, hits, previous_hits
FROM moves
WHERE hits <> previous_hits AND week IN (FROM weeks) AND week - 7 IN (FROM weeks) QUALIFY rank <= 10"""

SECTION_ROLLUP = f"""
WITH {_HITS},
split AS (
    SELECT id, day, [piece FOR piece IN string_split(regexp_extract(pagePath, '^[^?#]*'), '/') IF piece <> ''] AS pieces
    FROM hits WHERE pagePath IS NOT NULL AND day IS NOT NULL)
SELECT strftime(day, '%Y%m') AS month, '/' || coalesce(array_to_string(pieces[:depth], '/'), '') AS section,
       depth::INT AS depth, count(*) AS hits, count(DISTINCT id) AS visits
FROM (SELECT *, unnest(generate_series(0, least(len(pieces), 3))) AS depth FROM split) GROUP BY ALL"""

PAGE_ENGAGEMENT = f"""
WITH {_HITS}
SELECT pagePath, count(*) AS hits, count(DISTINCT id) AS visits, count(*) FILTER (place = 1) AS entrances,
       count(*) FILTER (place = hit_count) AS exits, count(*) FILTER (place = 1 AND last_ms = 0) AS bounces,
       avg(dwell) FILTER (dwell >= 0) / 1000 AS mean_dwell_seconds
FROM (SELECT *, lead(ms) OVER (PARTITION BY id ORDER BY place) - ms AS dwell FROM hits)
WHERE pagePath IS NOT NULL GROUP BY pagePath"""

CHECKOUT_FUNNEL = f"""
WITH {VISITS},
routes AS (
    SELECT day, device.deviceCategory AS category,
           array_to_string([list_position(['/cart', '/checkout/address', '/checkout/payment', '/checkout/done'], path)
                            FOR path IN paths], '') AS route
    FROM visits)
SELECT day, category, count(*) AS visits, count(*) FILTER (route LIKE '%1%') AS cart,
       count(*) FILTER (route LIKE '%1%2%') AS address, count(*) FILTER (route LIKE '%1%2%3%') AS payment,
       count(*) FILTER (route LIKE '%1%2%3%4%') AS done
FROM routes GROUP BY ALL"""

PAGE_TRANSITIONS = f"WITH {_LINKS} SELECT *, steps / sum(steps) OVER (PARTITION BY source) AS share FROM links"

CLICK_DEPTH = f"""
WITH RECURSIVE {_LINKS},
reached(pagePath, depth, via) USING KEY (pagePath) AS (
    SELECT '/start', 0, NULL::VARCHAR
    UNION ALL
    SELECT target, min(depth) + 1, min(source) FROM reached JOIN links ON source = pagePath
    WHERE target NOT IN (SELECT pagePath FROM recurring.reached) GROUP BY target)
SELECT pagePath, depth, via
FROM (SELECT DISTINCT pagePath FROM hits WHERE pagePath IS NOT NULL) LEFT JOIN reached USING (pagePath)"""

PAGES_VIEWED_TOGETHER = f"""
WITH {_HITS},
seen AS (SELECT *, count(*) OVER (PARTITION BY pagePath) AS n FROM (SELECT DISTINCT id, pagePath FROM hits))
SELECT a.pagePath AS page_a, b.pagePath AS page_b, count(*) AS together, a.n AS visits_a, b.n AS visits_b,
       count(*) * (SELECT count(*) FROM web_visits) / (a.n * b.n) AS lift
FROM seen a JOIN seen b ON a.id = b.id AND a.pagePath < b.pagePath
GROUP BY a.pagePath, b.pagePath, a.n, b.n
HAVING count(*) >= 2 AND count(*) * 2000 >= (SELECT count(*) FROM web_visits)"""


def _frequent_routes(length: int) -> str:
    """Build a CTE of each visit's frequent sequences of ``length`` pages, with their earliest end position."""
    return f"""
    routes_{length} AS (
        SELECT * FROM (SELECT id, list_append(route, pagePath) AS route, min(h.place) AS place
                       FROM routes_{length - 1} r JOIN hits h USING (id)
                       WHERE h.place > r.place AND pagePath IS NOT NULL GROUP BY ALL)
        QUALIFY count(*) OVER (PARTITION BY route) >= greatest(10, (SELECT count(*) FROM web_visits) / 100))"""


FREQUENT_PAGE_SEQUENCES = f"""
WITH {_HITS}, routes_0 AS (SELECT DISTINCT id, []::VARCHAR[] AS route, 0 AS place FROM hits),
{', '.join(_frequent_routes(length) for length in range(1, 5))}
SELECT route[1] AS page_1, route[2] AS page_2, route[3] AS page_3, route[4] AS page_4, count(*) AS visits
FROM (FROM routes_2 UNION ALL FROM routes_3 UNION ALL FROM routes_4) GROUP BY ALL"""
