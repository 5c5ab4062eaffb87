"""Check the schema profile against a reference built on Python's JSON parser. Edge-case lines are synthetic."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest

from tests.builders import Record, make_df, read_records
from tests.compare import assert_same_rows, collect_sorted_rows
from visitmill.operators.shapes import profile_schema
from visitmill.plans import exports

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
}
EDGE_CASE_LINES = [
    '{"a": 1, "a": {"b": "x", "b": [null]}, "a.b": [true, "true", "{", ""]}',
    f'{{"n": [0, -0, 10, 1.0, -1e3, 2E-400, {10**50}, "7"], "k1": [[], [[1]], {{}}]}}',
    r'{"q\"1\\" : "v\\", "\u00e9": "\":2,\"", "é": "again" , "": {"": null}, "🎁": {"🎁": 1}}',
    json.dumps({"escapes": '"\n' * 50_000, "many": ["x"] * 50_000, "after": 1}),
    '{"deep":' * 12 + "{}" + "}" * 12,
    *["{}", "[1]", '{"cut": 1', '{"a":1} {"a":2}'],
]


def iter_path_types(value, path: str) -> Iterator[tuple[str, str]]:
    if isinstance(value, dict | list):
        children = (
            [(f".{key}", value[key]) for key in value]
            if isinstance(value, dict)
            else [("[]", x) for x in value]
        )
        for segment, child in children:
            yield path + segment, JSON_TYPE_NAMES.get(type(child), "null")
            yield from iter_path_types(child, path + segment)


def reference_schema_profile(lines: list[Record]) -> list[tuple]:
    occurrences = Counter()
    line_counts = Counter()
    type_counts = defaultdict(Counter)
    for line in lines:
        try:
            record = json.loads(line["line"])
        except ValueError:
            continue
        path_types = [
            (line["file_name"], *entry)
            for entry in iter_path_types(record, "$")
            if isinstance(record, dict)
        ]
        occurrences.update(path_types)
        line_counts.update(set(path_types))
    for (_, path, json_type), count in occurrences.items():
        type_counts[path][json_type] += count * (json_type != "null")
    dominant_types = {
        path: max(sorted(+counts), key=counts.get, default=None)
        for path, counts in type_counts.items()
    }
    return [
        (*key, count, line_counts[key], dominant_types[key[1]])
        for key, count in occurrences.items()
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_export_schema_profile_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = reference_schema_profile(read_records(data_dir, "session_lines"))
    assert_same_rows(
        collect_sorted_rows(exports.export_schema_profile(spark, data_dir)), expected
    )


def test_profile_handles_duplicate_keys_escapes_numbers_and_deep_nesting(spark):
    lines = [{"file_name": "odd", "line": line} for line in EDGE_CASE_LINES]
    assert_same_rows(
        collect_sorted_rows(profile_schema(make_df(spark, lines, "session_lines"))),
        reference_schema_profile(lines),
    )
