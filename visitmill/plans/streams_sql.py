"""DuckDB SQL queries that reproduce the final results of :mod:`visitmill.plans.streams`."""

from visitmill.plans import reports_sql
from visitmill.plans.common_sql import (
    ALL_MESSAGES,
    IS_DELIVERED,
    IS_VISIT,
    LINES,
    LOCAL_START,
    MESSAGES,
    count_distinct_with_null,
    exported_visits_cte,
    integer_at,
    file_name_in_range,
    referral_flow_ctes,
    text_at,
)

_MINUTE = "make_timestamp(minute_start * 1000000)"
_HOUR = "make_timestamp(visitStartTime // 3600 * 3600000000)"

REPLAY_SESSION_FILES = f"""
WITH {LINES}
SELECT file_name, make_timestamp(visitStartTime * 1000000) AS event_time, line AS value
FROM lines WHERE usable AND {file_name_in_range()}"""

_CLOCK_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$"
_UPDATES = f"""updates AS (
    SELECT *, {integer_at('doc', '$.num')} AS num,
           try_strptime(regexp_extract({text_at('doc', '$.begin')}, '{_CLOCK_TIME}', 1), '%Y-%m-%dT%H:%M:%S') AS begin
    FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc FROM count_messages))"""

UPSERT_MINUTE_COUNTS = f"""
WITH {_UPDATES},
latest AS (
    SELECT begin, num FROM updates WHERE begin >= TIMESTAMP '0001-01-01' AND num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY begin ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT begin, num FROM latest UNION ALL SELECT begin, num FROM served_minutes ANTI JOIN latest USING (begin)"""

LIVE_COUNTS_END_TO_END = f"""
WITH {LINES},
counts AS (SELECT {_MINUTE} AS begin, count(*) AS num FROM lines WHERE usable AND {file_name_in_range()} GROUP BY 1)
SELECT begin, num FROM counts UNION ALL SELECT begin, num FROM served_minutes ANTI JOIN counts USING (begin)"""

REPAIR_MINUTE_COUNTS = f"""
WITH {MESSAGES}, recount AS (SELECT {_MINUTE} AS begin, count(*) AS n FROM messages GROUP BY 1)
SELECT begin, s.num AS old_num, coalesce(n, s.num) AS num,
       CASE WHEN n IS NULL THEN 'kept' WHEN s.begin IS NULL THEN 'inserted' WHEN n = s.num THEN 'confirmed'
            ELSE 'updated' END AS action
FROM recount FULL JOIN served_minutes s USING (begin)"""

LATE_MESSAGE_AUDIT = f"""
WITH {MESSAGES}
SELECT {_MINUTE} AS begin, count(*) AS messages, count(*) FILTER (newest >= minute_start + 660) AS late_messages,
       max(newest - visitStartTime) AS max_lag_seconds
FROM (SELECT *, max(visitStartTime) OVER (ORDER BY arrived_at) AS newest FROM messages) GROUP BY 1"""

FEED_EXPORT_RECONCILIATION = f"""
WITH {LINES}, {MESSAGES},
filed AS (SELECT fullVisitorId, visitStartTime FROM lines WHERE usable),
streamed AS (SELECT fullVisitorId, visitStartTime FROM messages)
SELECT strftime({LOCAL_START}, '%Y%m%d%H') AS time, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'files') AS only_exported, count(*) FILTER (side = 'topic') AS only_streamed
FROM (SELECT *, 'both' AS side FROM (FROM filed INTERSECT FROM streamed)
      UNION ALL SELECT *, 'files' FROM (FROM filed EXCEPT FROM streamed)
      UNION ALL SELECT *, 'topic' FROM (FROM streamed EXCEPT FROM filed))
GROUP BY 1"""

_NO_OBJECT = "WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'"
REJECTED_INPUT_CAUSES = f"""
WITH {LINES}, {ALL_MESSAGES}, {_UPDATES},
checked AS (
    SELECT 'export files' AS input,
           CASE {_NO_OBJECT} WHEN NOT usable THEN 'no usable start'
                WHEN NOT ({IS_VISIT}) THEN 'wrong type' END AS problem
    FROM lines WHERE NOT regexp_full_match(line, '[ \\t]*')
    UNION ALL SELECT 'visit topic', CASE {_NO_OBJECT} WHEN NOT usable THEN 'no usable start' END FROM all_messages
    UNION ALL SELECT 'count topic',
           CASE {_NO_OBJECT} WHEN (begin >= TIMESTAMP '0001-01-01') IS NOT TRUE THEN 'no usable begin'
                WHEN num IS NULL THEN 'no usable num' END
    FROM updates)
SELECT input, problem, count(*) AS rejected, count(*) / sum(count(*)) OVER (PARTITION BY input) AS share
FROM checked GROUP BY input, problem QUALIFY problem IS NOT NULL"""

STREAM_ARCHIVE_VISITS = f"""
WITH {ALL_MESSAGES}
SELECT partition_id, msg_offset, usable AS valid,
       CASE WHEN usable THEN make_timestamp(visitStartTime * 1000000) END AS event_time,
       CASE WHEN usable THEN fullVisitorId END AS visitorId
FROM all_messages"""

STREAM_DEDUPLICATE_VISITS = f"""
WITH {MESSAGES}
SELECT partition_id, msg_offset, fullVisitorId, visitStartTime FROM messages
QUALIFY fullVisitorId IS NULL
     OR row_number() OVER (PARTITION BY fullVisitorId, visitStartTime
                           ORDER BY arrived_at, partition_id, msg_offset) = 1"""

STREAM_ACTIVE_VISITORS = f"""
WITH {MESSAGES}
SELECT make_timestamp((visitStartTime // 300 - back) * 300000000) AS begin, count(*) AS visits,
       {count_distinct_with_null('fullVisitorId')} AS visitors
FROM (SELECT fullVisitorId, visitStartTime, unnest(range(6)) AS back FROM messages) GROUP BY 1"""

STREAM_TOP_PAGES = f"""
WITH {MESSAGES},
hits AS (
    SELECT {_HOUR} AS begin,
           unnest([{text_at('hit', '$.page.pagePath')} FOR hit IN json_extract(doc, '$.hits[*]')]) AS pagePath
    FROM messages)
SELECT begin, row_number() OVER (PARTITION BY begin ORDER BY count(*) DESC, pagePath NULLS FIRST)::INT AS rank,
       pagePath, count(*) AS count
FROM hits GROUP BY begin, pagePath QUALIFY rank <= 10"""

STREAM_REFERRAL_FLOW = f"""
WITH {MESSAGES},
arrivals AS (
    SELECT {LOCAL_START}::DATE AS day, {text_at('doc', '$.hits[0].page.pagePath')} AS landing_page,
           coalesce({text_at('doc', '$.trafficSource.source')}, 'None')
               || coalesce(nullif({text_at('doc', '$.trafficSource.referralPath')}, '/'), '') AS referrer
    FROM messages),
{referral_flow_ctes('arrivals')}
SELECT * FROM flow"""

STREAM_VISITOR_SESSIONS = f"""
WITH {MESSAGES},
marked AS (
    SELECT fullVisitorId, visitStartTime AS s, s - lag(s) OVER (PARTITION BY fullVisitorId ORDER BY s) AS pause
    FROM messages WHERE fullVisitorId IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY fullVisitorId ORDER BY s) AS n FROM marked)
SELECT fullVisitorId, min(s) AS first_start, max(s) AS last_start, count(*) AS visits
FROM numbered GROUP BY fullVisitorId, n"""

STREAM_RETURNING_VISITS = f"""
WITH {MESSAGES}
SELECT {_HOUR} AS begin,
       CASE WHEN fullVisitorId IS NULL THEN 'unknown'
            WHEN EXISTS (FROM web_visits w
                         WHERE w.fullVisitorId = m.fullVisitorId AND w.visitStartTime < m.visitStartTime)
            THEN 'returning' ELSE 'new' END AS kind,
       count(*) AS visits
FROM messages m GROUP BY 1, 2"""

STREAM_SPIKE_ALERTS = f"""
WITH {MESSAGES}
SELECT {_MINUTE} AS begin, count(*) AS num,
       coalesce(sum(count(*)) OVER (ORDER BY minute_start
                                    RANGE BETWEEN 1800 PRECEDING AND 60 PRECEDING), 0)::BIGINT AS previous
FROM messages GROUP BY minute_start QUALIFY num >= 3 AND num * 10 > previous"""

STREAM_DAILY_BREAKDOWNS = f"""
WITH {exported_visits_cte(IS_DELIVERED)}
SELECT 'popular_os' AS report, time, os AS label, count FROM ({reports_sql.SYSTEMS})
UNION ALL SELECT 'popular_browser', * FROM ({reports_sql.BROWSERS})
UNION ALL SELECT 'country_dist', * FROM ({reports_sql.COUNTRIES})"""
