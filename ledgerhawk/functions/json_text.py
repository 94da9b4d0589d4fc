"""Strict parsing and serialization of JSON objects.

``from_json`` alone is too permissive for payments. It ignores text after the closing brace,
continues after a syntax error within a field, and cannot distinguish null from a type mismatch.
These functions validate that the input is exactly one object, and parse members as variants to
preserve their JSON types.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    octet_length,
    regexp_extract_all,
    right,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from ledgerhawk.functions.numbers import finite
from ledgerhawk.functions.shaping import let, alias_columns
from ledgerhawk.schema import to_ddl

_CORRUPT_RECORD_COLUMN = "_misfit"
_SENTINEL_FIELD = "_seal"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Text up to and including the next bracket that is not inside a string.
_NEXT_BRACKET_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\]]++)*+[{}\[\]]'


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, allowing unquoted NaN and infinity.

    The text is wrapped in an array, followed by a sentinel containing its checksum. The sentinel
    is parsed as the second element only if the text is exactly one JSON value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"'), checksum, lit('"}]')
    )

    def is_single_object(elements: Column) -> Column:
        has_sentinel = (size(elements) == 2) & get(elements, 1)[
            _SENTINEL_FIELD
        ].eqNullSafe(checksum)
        return get(elements, 0).isNotNull() & has_sentinel

    return let(
        from_json(wrapped, f"array<struct<{_SENTINEL_FIELD}: string>>", _READ_OPTIONS),
        is_single_object,
    )


def parse_object(text: Column, members: Mapping[str, str]) -> Column:
    """Parse the given variant or string members; null unless ``text`` is exactly one object.

    The variant parser fails on a duplicate key in a nested object, and ``from_json`` would then
    treat the rest of that object as top-level members. A result marked as corrupt is therefore
    discarded, and the text is parsed again with its nested values emptied.
    """
    parsed = coalesce(
        _parse_strict(text, members),
        _parse_permissive(_empty_nested_values(text), members),
    )
    return coalesce(_parse_flat_object(text, members), when(is_object(text), parsed))


def parse_record(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a struct of int, double and string fields; null unless ``text`` is exactly one object.

    A numeric field that is non-finite or has the wrong JSON type becomes null without affecting
    other fields. Nearly all records need a single typed parse; the rest fall back to per-field
    conversion.
    """

    def convert_fields(
        record: Column, **converters: Callable[[Column], Column]
    ) -> Column:
        values = {
            name: converters.get(dtype, lit)(record[name])
            for name, dtype in fields.items()
        }
        return when(record.isNotNull(), struct(*alias_columns(values)))

    members = {
        name: dtype if dtype == "string" else "variant"
        for name, dtype in fields.items()
    }
    typed = _parse_flat_object(text, fields)
    fallback = parse_object(text, members)
    return coalesce(
        let(typed, lambda record: convert_fields(record, double=finite)),
        let(
            fallback,
            lambda record: convert_fields(record, int=as_int, double=as_double),
        ),
    )


def _parse_flat_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a flat JSON object, returning null for nested objects or parse errors."""
    # If the first closing brace is also the last character, nothing can follow the object.
    brace_offset = octet_length(substring_index(text, "}", 1))
    is_flat = text.startswith("{") & (brace_offset + 1 == octet_length(text))
    return when(is_flat, _parse_strict(text, fields))


def _parse_strict(text: Column, fields: Mapping[str, str]) -> Column:
    return let(
        _parse_permissive(text, fields),
        lambda record: when(record[_CORRUPT_RECORD_COLUMN].isNull(), record),
    )


def _empty_nested_values(text: Column) -> Column:
    """Replace nested objects and arrays in a well-formed JSON object with ``{}`` and ``[]``."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        bracket = right(segment, lit(1))
        depth = acc["depth"]
        output = acc["kept"]
        is_opening = bracket.isin("{", "[")
        output = (
            when(depth <= 1, concat(output, segment))
            .when((depth == 2) & ~is_opening, concat(output, bracket))
            .otherwise(output)
        )
        return struct(
            (depth + when(is_opening, 1).otherwise(-1)).alias("depth"),
            output.alias("kept"),
        )

    segments = regexp_extract_all(text, lit(_NEXT_BRACKET_PATTERN), 0)
    return aggregate(
        segments, struct(*alias_columns({"depth": 0, "kept": ""})), merge_segment
    )["kept"]


def _parse_permissive(text: Column, fields: Mapping[str, str]) -> Column:
    return from_json(
        text, to_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}), _READ_OPTIONS
    )


def member_names(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object."""
    return array_distinct(
        map_keys(from_json(text, "map<string, string>", _READ_OPTIONS))
    )


def is_string(member: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(member) == "STRING"


def as_string(member: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    return when(is_string(member), member.try_cast("string"))


def as_int(member: Column) -> Column:
    """Extract a 32-bit JSON integer from a variant; null for anything else, including ``12.0``."""
    return when(schema_of_variant(member) == "BIGINT", member.try_cast("int"))


def as_double(member: Column) -> Column:
    """Extract a finite JSON number; null for anything else, including strings like ``"2.5"``."""
    would_be_coerced = schema_of_variant(member).isin("STRING", "BOOLEAN")
    return when(~would_be_coerced, let(member.try_cast("double"), finite))


def as_number_or_boolean(member: Column) -> Column:
    """Cast a JSON number (finite or not) or boolean (as 1 or 0) to double; null otherwise."""
    return when(~is_string(member), member.try_cast("double"))


def to_json_object(*members: Column | str, indented: bool = False) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return to_json(struct(*members), {"ignoreNullFields": "false", "pretty": indented})
