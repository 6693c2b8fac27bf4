"""Strict JSON parsing using only Spark's built-in parser.

Fields are parsed leniently and independently: a missing or mistyped field becomes null, and a
string field reads any other value as its JSON text, preserving the original digits of numbers.
Documents are parsed strictly: anything but exactly one well-formed object is rejected.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tailback.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = r"[ \t\r\n]*+"
# Numbers that Spark would reformat: those with a fraction or an exponent, and negative zero.
_LOSSY_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"
# The name is random so that input documents cannot spoof the marker.
_END_MARKER = f"end_{secrets.token_hex(8)}"


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE}\z")


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def read_members(text: Column, schema: str) -> Column:
    """Parse JSON that is already known to be well formed."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def quote_lossy_numbers(text: Column, schema: str) -> Column:
    """Quote numbers in the schema's string fields that Spark would otherwise reformat."""
    string_fields = [
        field.name
        for field in StructType.fromDDL(schema)
        if field.dataType == StringType()
    ]
    pattern = rf'("(?:{"|".join(string_fields)})"{_WHITESPACE}:{_WHITESPACE})({_LOSSY_NUMBER_PATTERN})(?={_WHITESPACE}[,}}])'
    return F.regexp_replace(text, pattern, '$1"$2"') if string_fields else text


def _insert_end_marker(text: Column) -> Column:
    """Insert a marker field before the final closing brace.

    Spark's parser ignores content after the first object, and returns the same nulls for malformed
    JSON as for type mismatches. It reaches the marker only if everything before it is well formed
    and that brace closes the first object.
    """
    marker = f'"{_END_MARKER}":true}}'
    return F.when(
        text.rlike(rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"), "{" + marker
    ).otherwise(F.regexp_replace(text, rf"\}}{_WHITESPACE}\z", "," + marker))


def is_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object. Never returns null."""
    return read_members(_insert_end_marker(text), f"{_END_MARKER} boolean")[
        _END_MARKER
    ].isNotNull()


def parse_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct, or null if it is not a single well-formed JSON object."""
    parsed = read_members(
        quote_lossy_numbers(_insert_end_marker(text), schema),
        f"{schema}, {_END_MARKER} boolean",
    )
    return let(
        parsed, lambda obj: F.when(obj[_END_MARKER], obj.dropFields(_END_MARKER))
    )


def nullify_non_objects(elements: Column, document: Column, field_name: str) -> Column:
    """Null out non-object elements in a field parsed as ``array<string>``.

    After parsing, a string containing JSON is indistinguishable from an object. The rare document
    with such a string is parsed again with the string's opening brace masked to tell them apart.
    """
    masked_json = F.replace(document, F.lit('"{'), F.lit('"_'))
    masked_elements = F.when(
        document.contains('"{'),
        read_members(masked_json, f"{field_name} array<string>")[field_name],
    ).otherwise(elements)
    return F.zip_with(
        elements,
        masked_elements,
        lambda text, masked: F.when(masked.startswith("{"), text),
    )


def non_string_json(json_object: Column, field_name: str) -> Column:
    """Extract a field's JSON text, prefixing strings with ``_`` so they cannot parse as JSON."""
    prefixed_json = F.regexp_replace(
        json_object, rf'("{field_name}"{_WHITESPACE}:{_WHITESPACE}")', "$1_"
    )
    return read_members(prefixed_json, f"{field_name} string")[field_name]


def read_variant_members(compact_object: Column, schema: str) -> Column:
    """Parse ``variant`` fields so that each value keeps its JSON type on a round trip.

    A variant drops the fractional part of ``12.0``, turning a decimal into an integer. Rewritten
    as ``12e0``, the number is stored as a double and serialized as ``12.0`` again.
    """
    return read_members(
        F.regexp_replace(compact_object, r'(?<=\w)(":-?\d++)\.0(?=[,}])', "$1e0"),
        schema,
    )


def write_object(*columns: Column) -> Column:
    """Serialize the named columns as a JSON object with explicit nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def member_types(json_object: Column) -> Column:
    """Return the distinct top-level ``(field_name, json_type)`` pairs of a well-formed object.

    Every string, including keys, is prefixed with a letter that no other JSON value starts with.
    The first character of each value then identifies its type.
    """

    def describe_field(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    prefixed_json = F.regexp_replace(json_object, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    entries = F.map_entries(read_members(prefixed_json, "map<string,string>"))
    return F.array_distinct(F.transform(entries, describe_field))
