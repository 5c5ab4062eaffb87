"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from visitmill.schema import VISIT_SCHEMA

Record = dict[str, Any]

_LINE_FIELDS = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line", pa.string()),
]
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "partition_id": pa.int64(),
        "arrived_at": _UTC_TIMESTAMP,
        "value": pa.binary(),
    }
)
TABLE_SCHEMAS = {
    "web_visits": to_arrow_schema(VISIT_SCHEMA),
    "session_lines": pa.schema(_LINE_FIELDS),
    "page_report_lines": pa.schema([("folder", pa.string()), *_LINE_FIELDS]),
    "visit_messages": _MESSAGE_SCHEMA,
    "count_messages": _MESSAGE_SCHEMA,
    "served_minutes": pa.schema({"begin": pa.timestamp("us"), "num": pa.int64()}),
}


def local_to_epoch(local_time: str) -> int:
    """Convert a US/Pacific local time such as ``2016-08-07 13:00`` to epoch seconds."""
    return int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo("US/Pacific"))
        .timestamp()
    )


def epoch_to_utc(epoch_seconds: int) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def visit(
    start: int | str | None,
    visitor: str | None = "1",
    pages: Sequence[str | None] = ("/start",),
    ms: int | None = 0,
    source: str | None = "search",
    referral_path: str | None = None,
    browser: str | None = "Kite",
    country: str | None = "Utopia",
) -> Record:
    """Build a visit record whose last hit occurs ``ms`` milliseconds after ``start``."""
    hits = [{"time": 0, "page": {"pagePath": page}} for page in pages]
    if hits:
        hits[-1]["time"] = ms
    return {
        "fullVisitorId": visitor,
        "visitStartTime": local_to_epoch(start) if isinstance(start, str) else start,
        "device": {
            "browser": browser,
            "deviceCategory": "desktop",
            "isMobile": False,
            "operatingSystem": "Plan",
        },
        "geoNetwork": {"country": country},
        "trafficSource": {"source": source, "referralPath": referral_path},
        "hits": hits,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Record], table: str = "web_visits"
) -> DataFrame:
    schema = from_arrow_schema(TABLE_SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]), schema
    )


def to_json_line(value: Record | str) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def make_message(
    offset: int,
    value: Record | str | bytes | None,
    arrival_seconds: float | None = None,
    partition_id: int = 0,
) -> Record:
    """Build a message that arrives ``arrival_seconds`` after a fixed base time; by default, in offset order."""
    arrived_at = datetime(2016, 8, 7, tzinfo=UTC) + timedelta(
        seconds=offset if arrival_seconds is None else arrival_seconds
    )
    payload = (
        value
        if value is None or isinstance(value, bytes)
        else f"{to_json_line(value)}\n".encode()
    )
    return {
        "msg_offset": offset,
        "partition_id": partition_id,
        "arrived_at": arrived_at,
        "value": payload,
    }


def write_export(export_dir: Path, name: str, lines: Iterable[Record | str]) -> None:
    """Write ``lines`` to the export file ``ga_sessions_<name>``."""
    export_dir.mkdir(exist_ok=True)
    (export_dir / f"ga_sessions_{name}").write_text(
        "".join(f"{to_json_line(line)}\n" for line in lines), encoding="utf-8"
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[Record]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_records(data_dir: str, table: str = "web_visits") -> list[Record]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_page_paths(record: Record) -> list[str | None]:
    return [
        ((hit or {}).get("page") or {}).get("pagePath") for hit in record["hits"] or []
    ]


def get_last_hit_ms(record: Record) -> int | None:
    return ((record["hits"] or [None])[-1] or {}).get("time")
