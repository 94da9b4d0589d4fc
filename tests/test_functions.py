"""Edge-case tests for column expressions."""

import csv
import math
import uuid
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from ledgerhawk.functions import numbers, payments, text, times
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import PAYMENT_FIELDS, to_ddl
from tests.support import payment, collect_sorted_rows


def assert_maps_cases(spark, function, data_type: str, cases: dict) -> None:
    input_df = create_local_dataframe(
        spark, [{"x": value} for value in cases], f"x {data_type}"
    )
    actual = [
        row["y"]
        for row in collect_sorted_rows(input_df.select(function(col("x")).alias("y")))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def evaluate_expression(spark, expression, **overrides):
    df = create_local_dataframe(spark, [payment(**overrides)], to_ddl(PAYMENT_FIELDS))
    return df.select(expression).first()[0]


def test_parse_decimal_rejects_malformed_and_non_finite_values(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0}
    invalid = [
        "",
        " 1",
        "1\n",
        "1,000",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "١",
        None,
    ]
    assert_maps_cases(
        spark, numbers.parse_decimal, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_plain_decimal_rejects_plus_sign_and_exponent(spark):
    invalid = dict.fromkeys(["+1", "1e2", ".5", "1.", "9" * 400])
    assert_maps_cases(
        spark, numbers.parse_plain_decimal, "string", {"-1.50": -1.5} | invalid
    )


def test_parse_integer_requires_32_bit_range(spark):
    cases = {
        "+7": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    }
    assert_maps_cases(spark, numbers.parse_integer, "string", cases)


def test_parse_event_time_requires_timezone_and_valid_date(spark):
    valid = {
        "2025-03-06T21:00:00.000001Z": datetime(2025, 3, 6, 21, 0, 0, 1, UTC),
        "2025-03-06T21:00:00.5-04:30": datetime(2025, 3, 7, 1, 30, 0, 500_000, UTC),
        "2024-02-29T00:00:00+00:00": datetime(2024, 2, 29, tzinfo=UTC),
    }
    invalid = [
        "2025-03-06T21:00:00",
        "2025-03-06 21:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-03-06T24:00:00Z",
        "2025-03-06T23:59:60Z",
        "2025-03-06T21:00:00.1234567Z",
        "2025-03-06T21:00:00Z\n",
    ]
    assert_maps_cases(
        spark, times.parse_event_time, "string", valid | dict.fromkeys(invalid)
    )


def test_period_start_and_utc_day_handle_pre_epoch_timestamps(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    hourly_cases = {instant: datetime(1969, 12, 31, 23, tzinfo=UTC)}
    assert_maps_cases(
        spark, lambda x: times.period_start(x, 3600), "timestamp", hourly_cases
    )
    assert_maps_cases(spark, times.utc_day, "timestamp", {instant: date(1969, 12, 31)})


def test_csv_lines_split_on_unquoted_commas(spark):
    long_field = 'x",' * 100_000
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        '"' + long_field.replace('"', '""') + '",z': [long_field, "z"],
        '"open,b': None,
        '"a"b,c': None,
        'a"b,c': None,
    }
    assert_maps_cases(spark, text.split_csv, "string", cases)


def test_split_csv_matches_python_csv_reader(spark):
    def is_well_quoted(line: str, fields: list[str]) -> bool:
        quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
        unquoted = (field.replace('"', "") for field in fields)
        return line in map(",".join, product(*zip(quoted, unquoted, strict=True)))

    cases = {}
    for line in map("".join, product('a,"', repeat=7)):
        (fields,) = csv.reader([line])
        cases[line] = fields if is_well_quoted(line, fields) else None
    assert_maps_cases(spark, text.split_csv, "string", cases)


def test_name_based_uuid_matches_uuid5(spark):
    names = [*map(str, range(60)), "é"]
    cases = {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names}
    assert_maps_cases(
        spark, lambda x: text.name_based_uuid(uuid.NAMESPACE_DNS, x), "string", cases
    )


def test_risk_features_for_large_transfer(spark):
    overrides = dict(amount=180e3, oldbalanceOrg=500e3, newbalanceOrig=320e3)
    overrides |= dict(oldbalanceDest=10e3, newbalanceDest=190e3)
    features = evaluate_expression(
        spark, array(*payments.risk_features().values()), **overrides
    )
    assert features == pytest.approx([180e3, 180e3, 0.359999, 0, 0], abs=1e-6)


def test_amount_balance_ratio_is_null_when_balance_is_minus_one(spark):
    assert (
        evaluate_expression(spark, payments.amount_balance_ratio(), oldbalanceOrg=-1.0)
        is None
    )


@pytest.mark.parametrize(
    ("changes", "faults"),
    [
        (dict(amount=0.0, oldbalanceOrg=-1.0, nameOrig=None, isFraud=None), []),
        (dict(amount=-math.inf), ["missing_amount"]),
        (dict(amount=-0.01, type="transfer"), ["bad_type", "negative_amount"]),
        (dict(step=None, newbalanceDest=math.nan), ["missing_step", "missing_balance"]),
    ],
)
def test_payment_is_valid_iff_it_has_no_validation_errors(spark, changes, faults):
    assert evaluate_expression(spark, payments.faults(), **changes) == faults
    assert bool(evaluate_expression(spark, payments.is_valid(), **changes)) == (
        not faults
    )


def test_severity_thresholds_are_exclusive(spark):
    expected = {
        -0.81: "HIGH",
        -0.8: "MEDIUM",
        -0.41: "MEDIUM",
        -0.4: "LOW",
        0.0: None,
        None: None,
    }
    records = [{"anomaly_score": score} for score in expected]
    scores_df = create_local_dataframe(spark, records, "anomaly_score double")
    assert (
        dict(scores_df.select("anomaly_score", payments.severity()).collect())
        == expected
    )


def test_format_log_line_pads_without_truncating(spark):
    null_fields = dict.fromkeys(PAYMENT_FIELDS)
    assert evaluate_expression(spark, payments.format_log_line(), **null_fields) == (
        "[   UNKNOWN] amount=        0.00  fraud=?  ? → ?"
    )
    assert evaluate_expression(
        spark, payments.format_log_line(), type="STANDING_ORDER", amount=-1e12
    ) == ("[STANDING_ORDER] amount=-1000000000000.00  fraud=0  C1 → M1")
