"""DuckDB CTEs and SQL helpers shared by the ``*_sql`` modules for querying the tables in a data directory."""

LOCAL_START = "timezone('US/Pacific', to_timestamp(visitStartTime))"


def with_derived_columns(relation: str) -> str:
    """Build a query adding local time, referral label, page, hit count and duration columns to the visits in ``relation``."""
    return f"""
    SELECT *, {LOCAL_START} AS started, {LOCAL_START}::DATE AS day,
           coalesce(trafficSource.source, 'None')
               || CASE WHEN trafficSource.referralPath <> '/' THEN trafficSource.referralPath ELSE '' END AS referrer,
           [hit.page.pagePath FOR hit IN hits] AS paths,
           hits[1].page.pagePath AS landing_page,
           coalesce(len(hits), 0) AS hit_count,
           hits[-1].time AS last_ms
    FROM {relation}"""


ALL_VISITS = f"all_visits AS ({with_derived_columns('web_visits')})"
VISITS = f"{ALL_VISITS}, visits AS (SELECT * FROM all_visits WHERE visitStartTime IS NOT NULL)"
KNOWN_VISITS = (
    f"{VISITS}, known AS (SELECT * FROM visits WHERE fullVisitorId IS NOT NULL)"
)

IS_DELIVERED = "ends_with(file_name, '.json')"


def file_name_in_range(start: str = "20160801", stop: str = "20160807") -> str:
    in_range = (
        f"file_name BETWEEN 'ga_sessions_{start}.json' AND 'ga_sessions_{stop}.json'"
    )
    return f"({in_range} AND contains(file_name, 'json'))"


def _has_json_type(document: str, path: str, *types: str) -> str:
    allowed_types = ", ".join(f"'{name}'" for name in (*types, "NULL"))
    return f"coalesce(json_type({document}, '{path}'), 'NULL') IN ({allowed_types})"


def text_at(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def integer_at(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string({document}, '{path}') AS BIGINT) END"""


def _with_visit_keys(table: str, json_expr: str) -> str:
    return f"""
    SELECT *, coalesce(visitStartTime BETWEEN 0 AND 9999999999, false) AS usable,
           visitStartTime // 60 * 60 AS minute_start
    FROM (SELECT *, {integer_at('doc', '$.visitStartTime')} AS visitStartTime,
                 CASE WHEN json_type(doc, '$.fullVisitorId') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN json_extract_string(doc, '$.fullVisitorId') END AS fullVisitorId
          FROM (SELECT *, CASE WHEN json_valid({json_expr}) THEN {json_expr} END AS doc FROM {table}))"""


LINES = f"lines AS ({_with_visit_keys('session_lines', 'line')})"
ALL_MESSAGES = (
    f"all_messages AS ({_with_visit_keys('visit_messages', 'try(decode(value))')})"
)
MESSAGES = f"{ALL_MESSAGES}, messages AS (SELECT * FROM all_messages WHERE usable)"

_IS_VALID_HIT = " AND ".join(
    [
        _has_json_type("hit", "$", "OBJECT"),
        f"({_has_json_type('hit', '$.time')} OR {integer_at('hit', '$.time')} IS NOT NULL)",
        _has_json_type("hit", "$.page", "OBJECT"),
        _has_json_type("hit", "$.page.pagePath", "VARCHAR"),
    ]
)
IS_VISIT = " AND ".join(
    [
        "usable",
        f"(fullVisitorId IS NOT NULL OR {_has_json_type('doc', '$.fullVisitorId')})",
        *[
            _has_json_type("doc", f"$.{name}", "OBJECT")
            for name in ("device", "geoNetwork", "trafficSource")
        ],
        *[
            _has_json_type("doc", f"$.device.{name}", "VARCHAR")
            for name in ("browser", "deviceCategory", "operatingSystem")
        ],
        *[
            _has_json_type("doc", f"$.trafficSource.{name}", "VARCHAR")
            for name in ("source", "referralPath")
        ],
        _has_json_type("doc", "$.device.isMobile", "BOOLEAN"),
        _has_json_type("doc", "$.geoNetwork.country", "VARCHAR"),
        _has_json_type("doc", "$.hits", "ARRAY"),
        f"coalesce(list_bool_and([{_IS_VALID_HIT} FOR hit IN json_extract(doc, '$.hits[*]')]), true)",
    ]
)
_VISIT_JSON_SCHEMA = """{
    "device": {"browser": "VARCHAR", "deviceCategory": "VARCHAR", "isMobile": "BOOLEAN", "operatingSystem": "VARCHAR"},
    "geoNetwork": {"country": "VARCHAR"},
    "trafficSource": {"source": "VARCHAR", "referralPath": "VARCHAR"},
    "hits": [{"time": "BIGINT", "page": {"pagePath": "VARCHAR"}}]}"""


def exported_visits_cte(file_filter: str, cte_name: str = "visits") -> str:
    """Build a CTE named ``cte_name`` with the valid visits from export files matching ``file_filter``."""
    parsed = f"""(SELECT file_name, line_no, fullVisitorId, visitStartTime, unnest(from_json(doc, '{_VISIT_JSON_SCHEMA}'))
                  FROM lines WHERE {file_filter} AND {IS_VISIT})"""
    return f"{LINES}, {cte_name} AS MATERIALIZED ({with_derived_columns(parsed)})"


def count_distinct_with_null(column: str) -> str:
    return f"(count(DISTINCT {column}) + max(({column} IS NULL)::INT))::BIGINT"


def referral_flow_ctes(relation: str) -> str:
    """Build the daily ``leaders`` and ``flow`` CTEs. ``relation`` must have ``day``, ``referrer`` and ``landing_page``."""
    return f"""
    leaders AS (
        SELECT *, row_number() OVER (PARTITION BY day, side ORDER BY visits DESC, name)::INT AS rank
        FROM (SELECT day, 'source' AS side, referrer AS name, count(*) AS visits FROM {relation} GROUP BY ALL
              UNION ALL
              SELECT day, 'target', landing_page, count(*) FROM {relation} WHERE landing_page IS NOT NULL GROUP BY ALL)
        QUALIFY rank <= 5),
    flow AS (
        SELECT v.day, coalesce(s.name, 'other source') AS source, coalesce(t.name, 'other target') AS target,
               count(*) AS value
        FROM {relation} v
        LEFT JOIN leaders s ON s.side = 'source' AND s.day = v.day AND s.name = v.referrer
        LEFT JOIN leaders t ON t.side = 'target' AND t.day = v.day AND t.name = v.landing_page
        GROUP BY ALL)"""
