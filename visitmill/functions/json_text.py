"""Strict JSON parsing that runs entirely in the JVM.

``from_json`` alone is too permissive for validation: it ignores content after the first value,
continues after a syntax error inside a field, and coerces any value to a string when the schema
expects one. The input is therefore parsed as the first element of an array whose second element must be a sentinel.
Rare ambiguous inputs are parsed again, either to check syntax only or as variants, which preserve the JSON type.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructType,
    VariantType,
)

from visitmill.schema import struct_of

JSON_SPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Key for both the array and its sentinel element. Randomized so input cannot forge the sentinel and close the array.
_SENTINEL = f"seal_{token_hex(8)}"


def _parse_with_envelope(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into an array of its values followed by the sentinel, setting ``misfit`` on any error."""
    element_schema = StructType([*schema, *struct_of(**{_SENTINEL: BooleanType()})])
    envelope_schema = struct_of(
        **{_SENTINEL: ArrayType(element_schema)}, misfit=StringType()
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Return a generator expression that parses ``text`` into one row with columns ``record`` and ``fits``.

    ``record`` is null unless the text is exactly one JSON object. Fields whose type does not match
    ``schema`` become null and set ``fits`` to false. Using a generator blocks predicate pushdown,
    which would otherwise repeat the parse for each field that a downstream filter references.
    """
    has_valid_syntax = _parse_with_envelope(text, StructType())["misfit"].isNull()

    def unwrap(parsed: Column) -> Column:
        matches_schema = parsed["misfit"].isNull()
        values = parsed[_SENTINEL]
        is_object = get(values, 1)[_SENTINEL] & (matches_schema | has_valid_syntax)
        return struct(
            when(is_object, get(values, 0).dropFields(_SENTINEL)).alias("record"),
            matches_schema.alias("fits"),
        )

    return inline(transform(array(_parse_with_envelope(text, schema)), unwrap))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def _is_boolean_or_begins_with(parsed: Column, characters: str) -> Column:
    return F.ascii(parsed).isin(
        [ord(character) for character in characters]
    ) | parsed.isin("true", "false")


def may_be_no_text(parsed: Column) -> Column:
    """Cheaply flag a field that may have been coerced to a string. Unflagged fields were JSON strings or null."""
    return _is_boolean_or_begins_with(parsed, "[{-0123456789")


def may_be_invalid_id(parsed: Column) -> Column:
    """Apply the same check as :func:`may_be_no_text`, but treat numbers as valid."""
    return _is_boolean_or_begins_with(parsed, "[{")


def get_json_member(text: Column, name: str) -> Column:
    """Extract one member of a JSON object as a variant."""
    return from_json(text, struct_of(**{name: VariantType()}))[name]


def is_text(value: Column) -> Column:
    """Check whether a variant is a JSON string, a JSON null or missing."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def get_string_at_path(value: Column, path: str) -> Column:
    """Return the string at a JSON path in a variant, or null for other types, as only strings cast to binary."""
    return try_variant_get(value, path, "binary").cast("string")
