"""String expressions for CSV splitting, padding and UUID generation."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    encode,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    sha1,
    split,
    transform,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields; null if its quoting is malformed.

    Unlike ``from_csv``, this needs no schema, so each file can have its own header.
    """
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def pad_left(text: Column, width: int) -> Column:
    """Left-pad a string with spaces. Unlike ``lpad``, this never truncates longer strings."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def name_based_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Return the version 5 UUID of ``name`` (RFC 4122) as a lowercase string."""
    digest = sha1(concat(lit(namespace.bytes), encode(name, "UTF-8")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
