"""Parse the JSON ``body`` of scoring requests, reporting invalid requests instead of raising."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    rint,
    size,
    sort_array,
    struct,
    when,
)

from ledgerhawk.functions import json_text
from ledgerhawk.functions.numbers import finite, flag, parse_plain_decimal
from ledgerhawk.functions.payments import type_flags
from ledgerhawk.functions.shaping import let, alias_columns, matching_condition_names
from ledgerhawk.operators.encoding import Vocabulary
from ledgerhawk.plans.materialize import evaluate_once
from ledgerhawk.schema import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    REQUEST_FIELDS,
    TYPE_FLAGS,
    require_columns,
)

_INTEGER_FIELDS = ("step", "isFlaggedFraud")


def coerce_requests(requests: DataFrame) -> DataFrame:
    """Add the eight request fields, listing missing, null or invalid ones in ``failed_fields``.

    ``type`` must be a string. The others must be numbers or plain decimal strings, and are
    cast to double; ``step`` and ``isFlaggedFraud`` must have integer values.
    """

    def coerce(name: str, member: Column) -> Column:
        text = json_text.as_string(member)
        if name == "type":
            return text
        number = coalesce(json_text.as_double(member), let(text, parse_plain_decimal))
        return (
            when(number == rint(number), number) if name in _INTEGER_FIELDS else number
        )

    return _with_failed_fields(requests, REQUEST_FIELDS, coerce)


def reject_unknown_types(coerced: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``type`` to ``failed_fields`` for requests whose type is not in the vocabulary."""
    unknown = matching_condition_names({"type": col(vocabulary.code_column).isNull()})
    failed = sort_array(array_union("failed_fields", unknown))
    return (
        vocabulary.look_up(coerced)
        .withColumn("failed_fields", failed)
        .drop(vocabulary.code_column)
    )


def read_feature_records(requests: DataFrame) -> DataFrame:
    """Add the ten model features; ``failed_fields`` lists any not a finite number or boolean."""
    return _with_failed_fields(requests, MODEL_FEATURES, _feature_or_type)


def require_features(df: DataFrame) -> DataFrame:
    """Validate the table schema, raising an error that lists any missing feature columns."""
    return require_columns(df, MODEL_FEATURES, "the feature table")


def validate_features(requests: DataFrame) -> DataFrame:
    """Validate each record against the model's features.

    Adds the sorted arrays ``missing_features``, ``wrong_type`` and ``extra_fields``, plus
    ``is_valid``, which ignores extra fields. A ``type`` field can replace the four type flags.
    """
    parsed = _parse(
        requests,
        MODEL_FEATURES,
        lambda _, member: json_text.as_number_or_boolean(member),
    )
    required = when(_has_field("type"), lit(sorted(NUMERIC_FEATURES))).otherwise(
        lit(sorted(MODEL_FEATURES))
    )
    present = array_intersect(required, "_names")
    validation_cols = {
        "missing_features": array_except(required, "_names"),
        "wrong_type": array_intersect(present, _null_fields(MODEL_FEATURES)),
        "extra_fields": sort_array(
            array_except("_names", lit([*MODEL_FEATURES, "type"]))
        ),
    }
    validated = _with_field_names(parsed).select(
        *requests.columns, *alias_columns(validation_cols)
    )
    return validated.withColumn(
        "is_valid", size("missing_features") + size("wrong_type") == 0
    )


def align_features(requests: DataFrame) -> DataFrame:
    """Extract the ten features from each JSON object in model order, filling missing ones with 0.

    ``filled`` counts the zero-filled features. A feature that is present but non-numeric is null.
    If a record has ``type`` instead of the type flags, the flags are derived from it.
    """
    parsed = _parse(requests, [*MODEL_FEATURES, "type"], _feature_or_type).dropna(
        subset="_fields"
    )
    is_missing = {name: col("_absent")[name] for name in (*MODEL_FEATURES, "type")}
    missing_mask = let(
        json_text.member_names(col("body")),
        lambda keys: struct(
            *alias_columns({name: ~array_contains(keys, name) for name in is_missing})
        ),
    )

    flags = type_flags(col("_fields.type"))
    should_derive_flags = ~is_missing["type"] & is_missing[next(iter(TYPE_FLAGS))]
    features, n_filled = {}, lit(0)
    for name in MODEL_FEATURES:
        is_filled = is_missing[name]
        features[name] = when(is_filled, 0.0).otherwise(col("_fields")[name])
        if name in flags:
            is_filled &= ~should_derive_flags
            features[name] = when(should_derive_flags, flags[name]).otherwise(
                features[name]
            )
        n_filled += flag(is_filled)
    aligned_cols = alias_columns(features | {"filled": n_filled})
    return evaluate_once(parsed, "_absent", missing_mask).select(
        *requests.columns, *aligned_cols
    )


def _parse(
    requests: DataFrame, names: Sequence[str], convert: Callable[[str, Column], Column]
) -> DataFrame:
    """Add ``_fields``, a struct of the converted fields (null if the body is not a JSON object)."""

    def convert_fields(members: Column) -> Column:
        converted = {name: convert(name, members[name]) for name in names}
        return when(members.isNotNull(), struct(*alias_columns(converted)))

    members = json_text.parse_object(col("body"), dict.fromkeys(names, "variant"))
    return evaluate_once(requests, "_fields", let(members, convert_fields))


def _with_failed_fields(
    requests: DataFrame, names: Sequence[str], convert: Callable[[str, Column], Column]
) -> DataFrame:
    failed = _null_fields(names).alias("failed_fields")
    return _parse(requests, names, convert).select(
        *requests.columns, "_fields.*", failed
    )


def _with_field_names(parsed: DataFrame) -> DataFrame:
    """Add ``_names``, the body's top-level keys (empty if the body is not a JSON object)."""
    names = when(col("_fields").isNotNull(), json_text.member_names(col("body")))
    return evaluate_once(parsed, "_names", coalesce(names, array()))


def _feature_or_type(name: str, member: Column) -> Column:
    if name == "type":
        return json_text.as_string(member)
    return let(json_text.as_number_or_boolean(member), finite)


def _null_fields(names: Iterable[str]) -> Column:
    return matching_condition_names(
        {name: col("_fields")[name].isNull() for name in sorted(names)}
    )


def _has_field(name: str) -> Column:
    return array_contains("_names", name)
