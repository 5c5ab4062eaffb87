"""Check Spark-side validation against Python's JSON parser, using synthetic malformed input."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StructType

from tests.awkward import MALFORMED_LINES
from tests.builders import make_df, make_message, visit
from tests.compare import collect_sorted_rows
from visitmill.functions.visit import page_paths, referral_label
from visitmill.operators import parsing
from visitmill.schema import START, VISIT_SCHEMA, VISITOR_ID
from visitmill.session import create_local_df

MIXED_TYPE_VALUES = [
    None,
    True,
    0,
    -3,
    2**63,
    "",
    "7",
    "true",
    "[x",
    "a\nb",
    [],
    [1],
    [{}],
    {},
    {"page": 1},
]
EDGE_CASE_LINES = [
    '{"visitStartTime":5},{}]}',
    '{"visitStartTime":5}]}',
    '{"visitStartTime":5},{"visitStartTime":6}',
    '{"visitStartTime":5}],"x":[1',
    '{"visitStartTime":5}],"x":[{}',
    '{"visitStartTime":5},{}],"x":[{}',
    '{"visitStartTime":5}],"~end":true} junk',
    '{"visitStartTime":5,}',
    '{"fullVisitorId":"\\q,"visitStartTime":5}',
    '{"visitStartTime":05}',
    '{"visitStartTime":5e0}',
    '{"visitStartTime":5,"extra":NaN}',
    '{"visitStartTime":5,"extra":"raw\ttab"}',
    '{"visitStartTime":5,"extra":"\\q"}',
    '{"visitStartTime":5,"misfit":"x","extra":1e400}',
    '{"visitStartTime":4,"visitStartTime":5}',
    '{"visit\\u0053tartTime":5,"fullVisitorId":"\\u00e9\\/"}',
    '{"VisitStartTime":5}',
    f'{{"visitStartTime":5,"fullVisitorId":{10**50 + 1}}}',
    '\ufeff{"visitStartTime":5}',
    '{"visitStartTime":9999999999}',
    '{"visitStartTime":10000000000}',
]


def mutate_value(value, rng: random.Random):
    """Replace the value, or one of its nested elements, with a random value of a possibly different type."""
    if not isinstance(value, dict | list) or rng.random() < 0.15:
        return rng.choice(MIXED_TYPE_VALUES)
    mutated = value.copy()
    key = rng.choice(list(value) if isinstance(value, dict) else range(len(value)))
    mutated[key] = mutate_value(value[key], rng)
    return mutated


def mutate_text(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    return (
        text[:index]
        + rng.choice(["", *'{}[]",:\\ 0e-'])
        + text[index + rng.choice([0, 1, 1, 30, 999]) :]
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(7)
    valid_record = visit(
        1470553200, "007", ["/start", "/cart"], ms=40, referral_path="/x"
    )
    value_mutations = [json.dumps(mutate_value(valid_record, rng)) for _ in range(2000)]
    text_mutations = [
        mutate_text(text, rng)
        for text in value_mutations + [json.dumps(valid_record)] * 2000
    ]
    separators = ["", ",", "]", "]}", '],"x":[', '],"x":', "}]}", ",{}]}", '],"x":[[']
    valid_json = json.dumps(valid_record)
    spliced = [
        valid_json[:end] + sep + valid_json[start:]
        for sep in separators
        for end in (-1, None)
        for start in (0, -1, -9)
    ]
    return sorted(
        {
            *value_mutations,
            *text_mutations,
            *spliced,
            *MALFORMED_LINES,
            *EDGE_CASE_LINES,
        }
    )


@pytest.fixture(scope="module")
def lines(spark, texts):
    return create_local_df(spark, [(text,) for text in texts], "line string")


def parse_valid_record(text: str) -> dict | None:
    try:
        record = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    start_time = record.get(START) if isinstance(record, dict) else None
    return (
        record if type(start_time) is int and 0 <= start_time <= 9_999_999_999 else None
    )


def matches_type(value, data_type: DataType) -> bool:
    match data_type:
        case _ if value is None:
            return True
        case StructType():
            return isinstance(value, dict) and all(
                matches_type(value.get(field.name), field.dataType)
                for field in data_type
            )
        case ArrayType():
            return isinstance(value, list) and all(
                matches_type(element, data_type.elementType) for element in value
            )
        case LongType():
            return type(value) is int and -(2**63) <= value < 2**63
    return isinstance(value, bool if data_type == BooleanType() else str)


def stringify_visitor_id(record: dict) -> dict:
    return (
        {**record, VISITOR_ID: str(record[VISITOR_ID])}
        if type(record.get(VISITOR_ID)) is int
        else record
    )


def get_string_at_path(value, *path: str) -> str | None:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def test_visit_line_requires_start_time_and_matching_schema(lines, texts):
    records = {text: parse_valid_record(text) for text in texts}
    expected = {
        text
        for text, record in records.items()
        if record and matches_type(stringify_visitor_id(record), VISIT_SCHEMA)
    }
    assert {
        line
        for (line,) in collect_sorted_rows(
            parsing.parse_visit_lines(lines).filter("valid").select("line")
        )
    } == expected
    assert 500 < len(expected) < len(texts) - 500


def test_message_requires_only_start_time(lines, texts):
    records = {
        text: stringify_visitor_id(record)
        for text in texts
        if (record := parse_valid_record(text))
    }
    expected = {
        (text, get_string_at_path(record, VISITOR_ID), record[START])
        for text, record in records.items()
    }
    parsed_df = parsing.parse_visit_keys(lines, "line").filter("valid")
    assert (
        set(collect_sorted_rows(parsed_df.select("line", VISITOR_ID, START)))
        == expected
    )


def test_message_parsing_nulls_only_fields_with_type_mismatches(lines, texts):
    def get_label_and_pages(record: dict) -> tuple:
        source, path = (
            get_string_at_path(record, "trafficSource", name)
            for name in ("source", "referralPath")
        )
        label = ("None" if source is None else source) + (
            "" if path in (None, "/") else path
        )
        hits = record.get("hits")
        return label, (
            [get_string_at_path(hit, "page", "pagePath") for hit in hits]
            if isinstance(hits, list)
            else None
        )

    parsed_df = (
        parsing.parse_visit_pages(lines, "line")
        .filter("valid")
        .select("line", referral_label(), page_paths())
    )
    expected = {
        text: get_label_and_pages(record)
        for text in texts
        if (record := parse_valid_record(text))
    }
    assert {
        line: (label, pages) for line, label, pages in parsed_df.collect()
    } == expected


def test_count_updates_preserve_wall_clock_time(spark):
    valid_times = [
        "2016-06-15T04:13:00",
        "2016-06-15T04:13:00.999Z",
        "2016-06-15T04:13:00-07:00",
    ]
    invalid_times = [
        "2016-06-15 04:13:00",
        "2016-02-30T04:13:00Z",
        "2016-06-15T24:00:00",
        "2016-06-15T04:13:60",
        5,
        None,
    ]
    payloads = [{"begin": begin, "num": 1} for begin in valid_times + invalid_times]
    payloads += [
        {"begin": valid_times[0], "num": num} for num in ("1", 1.0, 2**63, None)
    ] + [None, b"\xff"]
    messages = make_df(
        spark, [make_message(*entry) for entry in enumerate(payloads)], "count_messages"
    )
    parsed_df = (
        parsing.parse_count_updates(messages)
        .filter("valid")
        .select("msg_offset", "begin", "num")
    )
    assert collect_sorted_rows(parsed_df) == [
        (offset, datetime(2016, 6, 15, 4, 13), 1) for offset in range(len(valid_times))
    ]


def test_page_records_require_exactly_three_valid_fields(spark):
    valid_lines = ["20160630,,007", '20160630,"/a,""b""",1', "20160630, /c\\ ,2"]
    invalid_lines = [
        "date,pagePath,count",
        "",
        "20160631,/a,1",
        "20160630,/a",
        "20160630,/a,1,",
        "20160630,/a,-1",
    ]
    parsed_df = parsing.parse_page_records(
        create_local_df(
            spark, [(line,) for line in valid_lines + invalid_lines], "line string"
        )
    )
    day = date(2016, 6, 30)
    expected = [(day, None, 7), (day, " /c\\ ", 2), (day, '/a,"b"', 1)]
    assert (
        collect_sorted_rows(
            parsed_df.filter("valid").select("date", "pagePath", "count")
        )
        == expected
    )
