"""Strict parsing and lightweight editing of JSON strings.

When ``from_json`` returns a value as a string, it round-trips decimals through a double and strips the quotes
from strings. To avoid this, such numbers are first escaped as sentinel-delimited strings and, where quotes matter,
string values are wrapped in sentinel-keyed objects. Both survive parsing intact and are restored afterwards.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    forall,
    from_json,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from erario.functions.binding import let
from erario.schema import TEXT, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = f"Z{uuid4().hex[-15:]}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches numeric values, except integers that round-trip unchanged.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type`` (struct, map or array). Return null unless it is exactly one such JSON value.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input.
    The text is therefore parsed as the first of two entries in an envelope. The input cannot forge the second
    entry's sentinel key, so that key comes next only if the text holds exactly one value.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":{{"":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            map_keys(parsed[_SENTINEL]) == lit(["", _SENTINEL])
        )
        return when(is_valid, parsed[_SENTINEL][""])

    return let(
        from_json(
            envelope,
            f"{_SENTINEL} map<string, {data_type}>, error string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def is_object(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON object. Returns false for null."""
    return parse(text, "struct<>").isNotNull()


def extract_json_fields(record: Column, names: Sequence[str]) -> Column:
    """Extract top-level fields into a struct: strings as is, other values as JSON with numbers preserved verbatim.

    All fields are null unless ``record`` is a single well-formed object.
    """
    fields = parse(
        _escape_numbers(record), f"struct<{to_ddl(dict.fromkeys(names, TEXT))}>"
    )
    field_values = let(
        fields,
        lambda parsed: transform(
            array(*(parsed[name] for name in names)), _unescape_numbers
        ),
    )
    return let(
        field_values,
        lambda values: struct(
            *(values[index].alias(name) for index, name in enumerate(names))
        ),
    )


def elements(text: Column, field: str | None = None) -> Column:
    """Split a JSON array into one JSON string per element. The array is ``text`` itself, or its ``field`` if given.

    Numbers are preserved verbatim. Returns null if the JSON is malformed or the value is not an array.
    """

    def parse_array(source: Column) -> Column:
        return (
            parse(source, f"struct<{field}: array<string>>")[field]
            if field
            else parse(source, "array<string>")
        )

    def restore_elements(items: Column) -> Column:
        all_objects = items.isNull() | (
            forall(items, lambda item: item.startswith("{"))
            & ~may_have_object_like_string
        )
        return when(all_objects, transform(items, _unescape_numbers)).otherwise(
            transform(parse_array(_wrap_values(text)), _unwrap_values)
        )

    may_have_object_like_string = text.contains('"{') | text.contains('"\\u007')
    return let(parse_array(_escape_numbers(text)), restore_elements)


def set_integer_field(element: Column, field: str, value: Column) -> Column:
    """Set a top-level integer field on an item from :func:`elements`. Non-objects are nested under a ``value`` key."""

    def serialise_entry(entry: Column) -> Column:
        return concat(
            to_json(entry["key"].cast("variant")),
            lit(":"),
            _unwrap_values(entry["value"]),
        )

    entries = map_entries(from_json(_wrap_values(element), "map<string, string>"))
    other_fields = transform(
        F.filter(entries, lambda entry: entry["key"] != field), serialise_entry
    )
    # Most records lack the field, so it is appended without parsing them.
    existing_fields = (
        when(~element.startswith("{"), concat(lit('"value":'), element))
        .when(element.contains(f'"{field}"'), array_join(other_fields, ","))
        .otherwise(substring(element, 2, length(element) - 2))
    )
    new_field = concat(lit(f'"{field}":'), coalesce(value.cast("string"), lit("null")))
    return concat(
        lit("{"),
        array_join(array_remove(array(existing_fields, new_field), ""), ","),
        lit("}"),
    )


def _escape_numbers(text: Column) -> Column:
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++)*+)({_LOSSY_NUMBER_PATTERN})'
    return regexp_replace(text, next_number_pattern, f'$1"{_SENTINEL}$2{_SENTINEL}"')


def _unescape_numbers(text: Column) -> Column:
    unquoted = replace(replace(text, lit(f'"{_SENTINEL}')), lit(f'{_SENTINEL}"'))
    return when(text.contains(_SENTINEL), replace(unquoted, lit(_SENTINEL))).otherwise(
        text
    )


def _wrap_values(text: Column) -> Column:
    next_string_value_pattern = (
        rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+)({_STRING_PATTERN})'
    )
    return _escape_numbers(
        regexp_replace(text, next_string_value_pattern, f'$1{{"{_SENTINEL}":$2}}')
    )


def _unwrap_values(text: Column) -> Column:
    return coalesce(
        _unescape_numbers(
            regexp_replace(text, rf'\{{"{_SENTINEL}":({_STRING_PATTERN})\}}', "$1")
        ),
        lit("null"),
    )
