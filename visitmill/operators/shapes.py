"""Infer and profile the actual schema of raw export lines.

Each line is first normalized to its shape: the same JSON with string values emptied and digit runs replaced by 0.
Most lines share a shape with many others, so only the distinct shapes are flattened, one nesting level at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_replace,
    struct,
    unhex,
    when,
    xxhash64,
)

from visitmill.functions.json_text import JSON_SPACE
from visitmill.operators.joins import salted_join
from visitmill.operators.parsing import filter_json_objects
from visitmill.sources.scratch import materialize, materialize_and_count

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Group 1 captures a key (a string followed by a colon). Group 2 captures the opening quote of any other string.
_KEY_OR_VALUE_PATTERN = rf'({_STRING_PATTERN}\s*+:)|(?=(")){_STRING_PATTERN}'
# Group 1 captures everything between the previous match and the next digits outside a string.
_UP_TO_DIGITS_PATTERN = rf'\G([^"0-9]*+(?:{_STRING_PATTERN}[^"0-9]*+)*+)[0-9]++'


def _json_shape(line: Column) -> Column:
    with_empty_strings = regexp_replace(
        btrim(line, lit(JSON_SPACE)), _KEY_OR_VALUE_PATTERN, "$1$2$2"
    )
    return regexp_replace(with_empty_strings, _UP_TO_DIGITS_PATTERN, r"$1\0")


def _json_type(text: Column) -> Column:
    """Infer the JSON type of a value in a shape from the string the JSON reader returns for it."""
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.isin("0", "-0"), "integer")
        .otherwise("float")
    )


def _explode_children(values: DataFrame) -> DataFrame:
    """Explode objects and arrays one level, merging identical children per shape. Duplicate keys keep the last value."""
    text = col("text")
    objects = values.filter(text.startswith("{")).withColumn("object", xxhash64(text))
    members = objects.select(
        "*",
        posexplode(from_json(text, "map<string, string>")).alias("at", "key", "child"),
    )
    by_key = members.groupBy("shape", "path", "object", "times", "key")
    members = by_key.agg(max_by("child", "at").alias("last"))
    elements = values.filter(text.startswith("[")).withColumn(
        "text", explode(from_json(text, "array<string>"))
    )
    children = elements.select(
        "shape", concat("path", lit("[]")).alias("path"), "text", "times"
    ).union(members.select("shape", concat("path", lit("."), "key"), "last", "times"))
    return children.groupBy("shape", "path", "text").agg(F.sum("times").alias("times"))


def profile_schema(lines: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``line_count`` per file, ``path`` (e.g. ``$.hits[].page``) and ``json_type``.

    Only lines that are a single JSON object are included. ``usual_type`` is the path's most frequent non-null type
    across all files, with ties broken alphabetically, so a row with a different type indicates schema drift.
    """
    line_shapes = filter_json_objects(lines, "line").select(
        "file_name", _json_shape(col("line")).alias("text")
    )
    shape_counts = line_shapes.groupBy("file_name", "text").agg(
        count("*").alias("lines")
    )
    shape_counts = materialize(shape_counts.withColumn("shape", unhex(md5("text"))))
    roots = (
        shape_counts.select("shape", "text")
        .distinct()
        .withColumns({"path": lit("$"), "times": lit(1).cast("bigint")})
    )
    levels, row_count = [roots], 1
    while row_count:
        level, row_count = materialize_and_count(_explode_children(levels[-1]))
        levels.append(level)
    values = reduce(DataFrame.union, levels[1:]).withColumn(
        "json_type", _json_type(col("text"))
    )
    fields = values.groupBy("shape", "path", "json_type").agg(
        F.sum("times").alias("times")
    )
    profile = materialize(
        salted_join(shape_counts.drop("text"), fields, ["shape"])
        .groupBy("file_name", "path", "json_type")
        .agg(
            F.sum(col("lines") * col("times")).alias("occurrences"),
            F.sum("lines").alias("line_count"),
        )
    )
    type_counts = (
        profile.filter("json_type <> 'null'")
        .groupBy("path", "json_type")
        .agg(F.sum("occurrences").alias("total"))
    )
    most_frequent_types = type_counts.groupBy("path").agg(
        F.min(struct(-col("total"), "json_type"))["json_type"].alias("usual_type")
    )
    return profile.join(most_frequent_types, "path", "left").select(
        *profile.columns, "usual_type"
    )
