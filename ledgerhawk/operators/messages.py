"""Encode and decode payments as JSON messages for a topic."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, java_method, lit

from ledgerhawk.functions import json_text
from ledgerhawk.functions.numbers import finite
from ledgerhawk.functions.text import name_based_uuid
from ledgerhawk.functions.times import format_event_time, parse_event_time
from ledgerhawk.plans.materialize import evaluate_once
from ledgerhawk.schema import MESSAGE_FIELDS, PAYMENT_FIELDS


def decode(messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS) -> DataFrame:
    """Parse ``payload`` in a batch or streaming DataFrame; add ``is_object`` and typed ``fields``.

    A field that is missing, non-finite or of the wrong JSON type is null; others are unaffected.
    All fields are null if the payload is not a single complete JSON object. If ``timestamp`` is
    requested, its parsed value is also added as ``event_time``.
    """
    field_types = {name: MESSAGE_FIELDS[name] for name in fields}
    parsed = evaluate_once(
        messages, "_record", json_text.parse_record(col("payload"), field_types)
    )
    is_object = col("_record").isNotNull().alias("is_object")
    decoded = parsed.select(*messages.columns, is_object, "_record.*")
    if "timestamp" in field_types:
        decoded = evaluate_once(
            decoded, "event_time", parse_event_time(col("timestamp"))
        )
    return decoded


def may_contain_word(word: str) -> Column:
    """Build a cheap pre-decode filter, false only if no string in ``payload`` contains ``word``.

    ``word`` must consist of letters, digits and underscores, whose only alternative JSON
    encoding is a Unicode escape.
    """
    return col("payload").contains(word) | col("payload").contains("\\u")


def with_message_metadata(payments: DataFrame, source: str) -> DataFrame:
    """Add the message ``transaction_id`` and ``timestamp`` to each ledger row.

    The ID is derived from the source, ``row_id`` and row content. It is unique even for identical
    payments and stable across retries, so consumers can deduplicate on it. The timestamp is read
    per row on the executor and is non-deterministic, so stage the result before reusing it.
    """
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, source)
    now = java_method(lit("java.time.Instant"), lit("now")).cast("timestamp")
    keyed = evaluate_once(
        payments, "transaction_id", concat_ws(" ", "row_id", encode_payload())
    )
    return keyed.withColumns(
        {
            "transaction_id": name_based_uuid(namespace, col("transaction_id")),
            "timestamp": format_event_time(now),
        }
    )


def encode_payload(fields: Iterable[str] = PAYMENT_FIELDS) -> Column:
    """Serialise ``fields`` to a JSON object ``payload``, writing non-finite numbers as null."""
    columns = [
        finite(name).alias(name) if MESSAGE_FIELDS[name] == "double" else name
        for name in fields
    ]
    return json_text.to_json_object(*columns).alias("payload")
