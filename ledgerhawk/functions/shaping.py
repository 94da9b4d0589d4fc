"""Helpers for aliasing and binding expressions, and for exploding columns into rows."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    inline,
    lit,
    struct,
    transform,
    when,
)


def alias_columns(values: Mapping[str, Any]) -> list[Column]:
    """Alias each expression or literal with its key, for use in ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in values.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and bind it for reuse in ``body``.

    This also excludes the body from whole-stage code generation, where a parser with a dozen
    fields would become a single method too large for the JVM to compile.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per record. In ``agg``, all records are computed in a single pass."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions in input order; an empty array if none match."""
    names = array(
        *[when(cond, name).otherwise("") for name, cond in conditions.items()]
    )
    return array_remove(names, "")
