"""Validate raw lines and messages and parse them into typed columns.

Every parser preserves all input rows and columns. It adds a ``valid`` flag and the failure reason in
``problem``, so that a job can quarantine invalid rows instead of failing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    from_csv,
    from_json,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, VariantType

from visitmill.functions.clock import DAY, parse_time_label
from visitmill.functions.json_text import (
    is_text,
    parse_json_object,
    may_be_invalid_id,
    may_be_no_text,
    get_json_member,
    get_string_at_path,
    decode_utf8,
)
from visitmill.schema import (
    PAGE_PATH,
    START,
    VISIT_SCHEMA,
    VISITOR_ID,
    struct_of,
    visit_schema,
)

# Larger start times are assumed not to be in epoch seconds.
MAX_START_TIME = 9_999_999_999

# Raw string fields of a page report; ``misfit`` is the corrupt record column for rows with the wrong field count.
PAGE_FIELDS_SCHEMA = "date string, pagePath string, count string, misfit string"

_NOT_OBJECT_ERROR = "not a JSON object"

_KEYS_SCHEMA = StructType([VISIT_SCHEMA[VISITOR_ID], VISIT_SCHEMA[START]])
_SOURCE_SCHEMA = VISIT_SCHEMA["trafficSource"].dataType
_PAGES_SCHEMA = ArrayType(struct_of(page=struct_of(pagePath=StringType())))
_KEYS_AND_PAGES_SCHEMA = StructType(
    [*_KEYS_SCHEMA, *struct_of(trafficSource=_SOURCE_SCHEMA, hits=_PAGES_SCHEMA)]
)

# ISO 8601 timestamp; group 1 captures the date and time without fractional seconds or UTC offset.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def is_blank_line() -> Column:
    """Return whether ``line`` is empty or contains only spaces and tabs."""
    return col("line").rlike(r"\A[ \t]*\z")


def clear_raw_if_valid(parsed: DataFrame, column: str) -> DataFrame:
    """Set the raw ``column`` to null in valid rows to reduce their size; only quarantined rows need it."""
    return parsed.withColumn(column, when(~col("valid"), col(column)))


def _apply_checks(
    parsed: DataFrame, columns: Sequence[Column | str], checks: Mapping[str, Column]
) -> DataFrame:
    """Select ``columns`` and add ``problem`` (the name of the first failed check) and ``valid``."""
    problem = coalesce(
        *[when(condition, None).otherwise(name) for name, condition in checks.items()]
    )
    return parsed.select(*columns, problem.alias("problem")).withColumn(
        "valid", col("problem").isNull()
    )


def _start_checks() -> dict[str, Column]:
    record = col("record")
    return {
        _NOT_OBJECT_ERROR: record.isNotNull(),
        "no usable start": record[START].between(0, MAX_START_TIME),
    }


def _visitor_id(text: Column) -> Column:
    """Return the visitor id as a string, using the digits of a numeric id; null for any other type."""
    parsed_id = col("record")[VISITOR_ID]
    return (
        when(
            may_be_invalid_id(parsed_id),
            get_string_at_path(get_json_member(text, VISITOR_ID), "$"),
        )
        .otherwise(parsed_id)
        .alias(VISITOR_ID)
    )


def _text_fields(
    record: Column,
    struct_names: Sequence[str] = ("device", "geoNetwork", "trafficSource"),
) -> Column:
    """Return the string fields of the given structs and the visit's page paths as one array."""
    fields = [
        (struct_name, field)
        for struct_name in struct_names
        for field in VISIT_SCHEMA[struct_name].dataType
    ]
    string_cols = [
        record[struct_name][field.name]
        for struct_name, field in fields
        if field.dataType == StringType()
    ]
    return concat(
        array(*string_cols), coalesce(record["hits"]["page"][PAGE_PATH], array())
    )


def filter_json_objects(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` is exactly one JSON object, regardless of its fields."""
    parsed = df.select("*", parse_json_object(decode_utf8(col(column)), _KEYS_SCHEMA))
    return parsed.filter(col("record").isNotNull()).select(*df.columns)


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into visit columns and add a ``blank`` flag.

    A line is valid if it is a JSON object whose known fields all have the declared types and whose
    start time is an integer from 0 to ``MAX_START_TIME``. Missing fields, extra fields and numeric
    visitor ids are allowed.
    """
    text = decode_utf8(col("line"))
    record = col("record")
    needs_type_check = exists(_text_fields(record), may_be_no_text)
    variant_records = array(from_json(text, visit_schema(VariantType())))
    has_valid_strings = forall(
        variant_records,
        lambda variant_record: forall(_text_fields(variant_record), is_text),
    )
    has_valid_id = record[VISITOR_ID].eqNullSafe(_visitor_id(text))
    has_valid_types = (
        col("fits")
        & has_valid_id
        & when(needs_type_check, has_valid_strings).otherwise(True)
    )
    columns = [*lines.columns, is_blank_line().alias("blank"), "record.*"]
    return _apply_checks(
        lines.select("*", parse_json_object(text, VISIT_SCHEMA)),
        columns,
        {**_start_checks(), "wrong type": has_valid_types},
    )


def parse_visit_keys(df: DataFrame, column: str) -> DataFrame:
    """Parse the visitor id and start time from ``column``, which holds a visit as a JSON string or bytes.

    Only the start time is validated. An out-of-range integer start time is still returned.
    """
    text = decode_utf8(col(column))
    columns = [*df.columns, _visitor_id(text), f"record.{START}"]
    return _apply_checks(
        df.select("*", parse_json_object(text, _KEYS_SCHEMA)), columns, _start_checks()
    )


def parse_visit_pages(df: DataFrame, column: str) -> DataFrame:
    """Parse the same fields as :func:`parse_visit_keys`, plus ``trafficSource`` and the pages of ``hits``.

    Values of the wrong type in those two columns become null; the rest of the visit is preserved.
    """
    text = decode_utf8(col(column))
    record = col("record")
    needs_fallback = ~col("fits") | exists(
        _text_fields(record, ["trafficSource"]), may_be_no_text
    )

    def extract_page(hit: Column) -> Column:
        return struct(
            struct(get_string_at_path(hit, "$.page.pagePath").alias(PAGE_PATH)).alias(
                "page"
            )
        )

    source = get_json_member(text, "trafficSource")
    hits = get_json_member(text, "hits")
    fallbacks = {
        "trafficSource": struct(
            *[
                get_string_at_path(source, f"$.{name}").alias(name)
                for name in _SOURCE_SCHEMA.names
            ]
        ),
        "hits": transform(try_variant_get(hits, "$", "array<variant>"), extract_page),
    }
    nested_cols = [
        when(needs_fallback, fallback).otherwise(record[name]).alias(name)
        for name, fallback in fallbacks.items()
    ]
    columns = [*df.columns, _visitor_id(text), f"record.{START}", *nested_cols]
    return _apply_checks(
        df.select("*", parse_json_object(text, _KEYS_AND_PAGES_SCHEMA)),
        columns,
        _start_checks(),
    )


def parse_count_updates(messages: DataFrame) -> DataFrame:
    """Add ``begin`` and ``num`` to messages like ``{"begin":"2016-06-15T04:13:00.000Z","num":25}``.

    ``begin`` is the clock time as written: a fraction or an offset is dropped, not applied.
    """
    schema = struct_of(begin=StringType(), num=LongType())
    record = col("record")
    begin = regexp_extract(record["begin"], _ISO_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    parsed = messages.select(
        "*", parse_json_object(decode_utf8(col("value")), schema)
    ).withColumn("begin", begin)
    checks = {
        _NOT_OBJECT_ERROR: record.isNotNull(),
        "no usable begin": col("begin").isNotNull(),
        "no usable num": record["num"].isNotNull(),
    }
    return _apply_checks(parsed, [*messages.columns, "begin", "record.num"], checks)


def parse_page_records(lines: DataFrame) -> DataFrame:
    """Parse ``date``, ``pagePath`` and ``count`` from the lines of CSV page reports."""
    fields = from_csv(
        "line",
        PAGE_FIELDS_SCHEMA,
        {"escape": '"', "columnNameOfCorruptRecord": "misfit"},
    )
    return parse_page_fields(lines.select("*", inline(array(fields))), *lines.columns)


def parse_page_fields(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast and validate the ``PAGE_FIELDS_SCHEMA`` columns of a CSV page report, keeping ``passthrough_cols``.

    A valid record has exactly three fields: a valid ``yyyyMMdd`` date, a path (empty means null) and a count
    of 1 to 18 digits. Header rows are marked invalid.
    """
    typed_cols = {
        "date": parse_time_label("date", DAY).cast("date"),
        PAGE_PATH: nullif(PAGE_PATH, lit("")),
        "count": when(
            col("count").rlike(r"\A[0-9]{1,18}\z"), col("count").try_cast("bigint")
        ),
    }
    checks = {
        "not three fields": col("misfit").isNull(),
        "no usable date": col("date").isNotNull(),
        "no usable count": col("count").isNotNull(),
    }
    return _apply_checks(
        df.withColumns(typed_cols), [*passthrough_cols, *typed_cols], checks
    )


def valid_page_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse page report lines and return only the valid records, keeping ``passthrough_cols``."""
    return (
        parse_page_records(lines)
        .filter("valid")
        .select(*passthrough_cols, "date", PAGE_PATH, "count")
    )
