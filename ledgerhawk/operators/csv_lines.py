"""Parse lines from CSV exports where each file has its own header."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ledgerhawk.functions.numbers import parse_decimal, parse_integer
from ledgerhawk.functions.shaping import let, alias_columns
from ledgerhawk.functions.text import split_csv
from ledgerhawk.plans.materialize import evaluate_once, pin
from ledgerhawk.schema import PAYMENT_FIELDS

_PARSERS = {
    "int": parse_integer,
    "double": parse_decimal,
    "string": lambda text: when(text != "", text),
}


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse each file's data lines (``file_id``, ``line_no``, ``line_text``) into typed columns.

    Adds ``status`` and the eleven payment fields, which are null unless the status is 'ok':

    - 'bad_header': line 1 of the file does not contain each field name exactly once;
    - 'bad_shape': the quoting is malformed, or the column count differs from the header's;
    - 'bad_number': a non-empty numeric field cannot be parsed as its type.

    Blank lines are skipped. Headers are joined to lines, so a file can be split across tasks.
    """
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    with_headers = data_lines.join(pin(_parse_valid_headers(lines)), "file_id", "left")
    parsed = evaluate_once(
        with_headers, "_line", let(split_csv(col("line_text")), _parse_cells)
    )
    status = (
        when(col("_width").isNull(), "bad_header")
        .when(col("_line").isNull(), "bad_shape")
        .when(col("_line.fields").isNull(), "bad_number")
        .otherwise("ok")
    )
    return parsed.select(*lines.columns, status.alias("status"), "_line.fields.*")


def _parse_cells(cells: Column) -> Column:
    """Return a struct with ``fields`` (null if a number is invalid), or null if malformed."""
    raw_values = {name: get(cells, col("_places")[name]) for name in PAYMENT_FIELDS}
    typed_values = {
        name: _PARSERS[dtype](raw_values[name])
        for name, dtype in PAYMENT_FIELDS.items()
    }

    def null_if_invalid(fields: Column) -> Column:
        checks = (
            fields[name].isNotNull() | (text == "") for name, text in raw_values.items()
        )
        return when(reduce(operator.and_, checks), fields)

    fields = let(struct(*alias_columns(typed_values)), null_if_invalid)
    return when(size(cells) == col("_width"), struct(fields.alias("fields")))


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the column count and field indices for each file with a valid header."""
    names = col("_names")
    required = lit(sorted(PAYMENT_FIELDS))
    is_valid = (
        sort_array(F.filter(names, lambda name: array_contains(required, name)))
        == required
    )
    indices = {
        name: (array_position(names, name) - 1).cast("int") for name in PAYMENT_FIELDS
    }
    headers = lines.filter(col("line_no") == 1)
    return (
        evaluate_once(headers, "_names", split_csv(col("line_text")))
        .filter(is_valid)
        .select(
            "file_id",
            *alias_columns(
                {"_width": size(names), "_places": struct(*alias_columns(indices))}
            )
        )
    )
