"""Tests for decoding JSON messages and request bodies. Malformed payloads are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import lit

from ledgerhawk.errors import SchemaError
from ledgerhawk.operators import requests
from ledgerhawk.operators.messages import decode, may_contain_word
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import MODEL_FEATURES, REQUEST_FIELDS
from tests.support import collect_by_key, payment


def decode_payloads(spark, payloads) -> dict:
    messages_df = create_local_dataframe(
        spark, [{"payload": text} for text in payloads], "payload string"
    )
    return {
        row[0]: row[1:]
        for row in decode(messages_df, ["step", "amount", "type"]).collect()
    }


def create_bodies_df(spark, *bodies):
    records = [{"number": index, "body": body} for index, body in enumerate(bodies)]
    return create_local_dataframe(spark, records, "number int, body string")


def test_decode_requires_single_well_formed_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        '[{"step": 1}]',
        '{"step": 1',
        '{"step": 1,}',
        '{"step": 01}',
        "{'step': 1}",
        '{"step": 1} trailing',
        '{"step": 1}{"step": 2}',
        '{"step": 1},{"step": 2}',
        '{"step": 1},{"_seal": "0"}] }',
        '{"type": "raw\ttab"}',
    ]
    assert decode_payloads(spark, invalid_payloads) == dict.fromkeys(
        invalid_payloads, (False, None, None, None)
    )


def test_decode_nulls_invalid_fields_and_preserves_valid_fields(spark):
    cases = {
        "{}": (None, None, None),
        ' {"step": 1, "amount": 3}\n': (1, 3.0, None),
        '{"step": 12.0, "amount": 2.5}': (None, 2.5, None),
        '{"step": 1e1, "amount": "2.5", "type": " x "}': (None, None, " x "),
        '{"step": 2147483648, "amount": 1e999}': (None, None, None),
        '{"step": NaN, "amount": -Infinity, "type": "\\u00e9}"}': (None, None, "é}"),
        '{"Step": 1, "fee": {"amount": 2}, "amount": true}': (None, None, None),
    }
    assert decode_payloads(spark, cases) == {
        text: (True, *fields) for text, fields in cases.items()
    }


def test_decode_uses_last_value_for_duplicate_keys(spark):
    cases = {
        '{"step": 1, "step": 2}': 2,
        '{"step": 1, "step": "two"}': None,
        '{"step": 1, "step": null}': None,
        '{"step": "one", "step": 2}': 2,
    }
    assert {
        text: fields[1] for text, fields in decode_payloads(spark, cases).items()
    } == cases


def test_nested_duplicate_keys_do_not_affect_other_fields(spark):
    cases = {
        '{"amount":3,"step":{"a":{"b":1,"b":2},"amount":9}}': (None, 3.0, None),
        '{"amount":5,"amount":{"a":1,"a":2},"step":2}': (2, None, None),
        ' {"step":[[{"b":"}","b":2}],{"type":"x"}],"type":"a{[","amount":1} ': (
            None,
            1.0,
            "a{[",
        ),
    }
    assert decode_payloads(spark, cases) == {
        text: (True, *fields) for text, fields in cases.items()
    }


def generate_fuzzed_payloads(count: int) -> set[str]:
    """Generate random JSON objects and apply random character mutations to most of them."""
    rng = random.Random(3)
    values = [
        "1",
        "-0",
        "2.50",
        "1E2",
        "3000000000",
        "1" * 45,
        "0.1234567890123456789",
        "1e400",
    ]
    values += ["NaN", "-Infinity", "null", "true", '"7"', '"}"', '"\\""']
    values += ["[1]", "{}", '{"step": 1}', '[{"k": 1, "k": 2}, {"amount": 4}]']
    values += [
        '{"a": {"k": 1, "k": 2}, "amount": 9, "step": 8}',
        '{"]": "\\\\", "]": "\\"{"}',
    ]
    payloads = set()
    for _ in range(count):
        keys = rng.choices(["step", "amount", "other"], k=rng.randrange(4))
        text = "{" + ", ".join(f'"{key}": {rng.choice(values)}' for key in keys) + "}"
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \n0.e+-'])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        payloads.add(text)
    return payloads


def reference_decode(payload: str) -> tuple:
    try:
        # Spark accepts an unquoted +Infinity, but Python's JSON parser does not.
        parsed = json.loads(payload.replace("+Infinity", "-Infinity"))
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None, None
    step = parsed.get("step")
    amount = parsed.get("amount")
    is_valid_step = type(step) is int and -(2**31) <= step < 2**31
    is_valid_amount = type(amount) in (int, float) and math.isfinite(amount)
    return (
        True,
        step if is_valid_step else None,
        float(amount) if is_valid_amount else None,
        None,
    )


def test_decode_matches_python_json_on_fuzzed_payloads(spark):
    actual = decode_payloads(spark, generate_fuzzed_payloads(20_000))
    assert {
        text: row for text, row in actual.items() if row != reference_decode(text)
    } == {}


def test_word_filter_keeps_payloads_with_unicode_escapes(spark):
    payloads = [
        '{"type": "TRANSFER"}',
        '{"type": "\\u0054RANSFER"}',
        '{"type": "DEBIT"}',
    ]
    messages_df = create_local_dataframe(
        spark, [{"payload": text} for text in payloads], "payload string"
    )
    assert [
        text for (text,) in messages_df.filter(may_contain_word("TRANSFER")).collect()
    ] == payloads[:2]


def test_coerce_requests_casts_values_and_reports_failed_fields(spark):
    bodies_df = create_bodies_df(
        spark,
        json.dumps(payment(step="12.0", amount="-3.50", isFlaggedFraud=1.0)),
        json.dumps(payment(step=1.5, amount="1e3", type=3, isFlaggedFraud=True)),
        "[]",
    )
    coerced = collect_by_key(requests.coerce_requests(bodies_df), "number")
    assert (coerced[0]["step"], coerced[0]["amount"], coerced[0]["failed_fields"]) == (
        12,
        -3.5,
        [],
    )
    assert coerced[1]["failed_fields"] == ["amount", "isFlaggedFraud", "step", "type"]
    assert coerced[2]["failed_fields"] == sorted(REQUEST_FIELDS)


def test_require_features_raises_on_missing_columns(spark):
    df = spark.range(1).withColumns({name: lit(0) for name in MODEL_FEATURES})
    assert requests.require_features(df) is df
    with pytest.raises(SchemaError, match="amount, type_DEBIT$"):
        requests.require_features(df.drop("amount", "type_DEBIT"))


def test_validate_features_reports_each_error_once(spark):
    valid_body = json.dumps(dict.fromkeys(MODEL_FEATURES, 1))
    invalid_body = (
        valid_body[:-1] + ', "é": 1, "b": 1, "b": 2, "step": NaN, "amount": "1"}'
    )
    results = collect_by_key(
        requests.validate_features(create_bodies_df(spark, valid_body, invalid_body)),
        "number",
    )
    assert results[0]["is_valid"] and not results[1]["is_valid"]
    assert results[1]["missing_features"] == []
    assert results[1]["wrong_type"] == ["amount"]
    assert results[1]["extra_fields"] == ["b", "é"]
