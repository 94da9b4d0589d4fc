"""Small synthetic test tables with far more dirty data and skew than real ones."""

import json
import math
import random
from pathlib import Path

from ledgerhawk.schema import (
    MODEL_FEATURES,
    MONETARY_FIELDS,
    PAYMENT_TYPES,
    REQUEST_FIELDS,
)
from tests.support import append_table_file, at, make_message, theft

ACCOUNTS = ["C0"] * 4 + [f"C{number}" for number in range(8)] + ["M1"]
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, -250.5, 200_000.0)
EDGE_CASE_TEXTS = (None, "", " PAYMENT", "transfer", "DÉBIT", "𝔗RANSFER", 'a,"b"')
EDGE_CASE_JSON = (
    None,
    "2.5",
    "12",
    "1,5",
    "",
    True,
    False,
    [1],
    {"amount": 1},
    12.0,
    12.5,
    2**40,
)
MALFORMED_JSON = (
    None,
    "",
    "[]",
    "null",
    "7",
    "ping",
    '{"step": 1',
    '{"step": 1} x',
    "{}",
)


def write_edge_case_tables(data_dir: Path) -> None:
    """Write edge-case data for every table except the stored models."""
    rng = random.Random(7)
    ledger = _make_ledger(rng)
    tables = {
        "txn_history": ledger,
        "txn_messages": [_make_message(rng, offset) for offset in range(400)],
        "score_requests": [_make_request(rng, i) for i in range(400)],
        "holdout_scores": _make_scores(rng, ledger),
        "experiments": [
            dict(model_id=name, contamination=0.01, n_estimators=10)
            for name in ("exp01", "exp02", "unscored")
        ],
        "fraud_alerts": [_make_alert(rng, i) for i in range(150)],
        "prediction_log": [_make_log_entry(rng) for _ in range(200)],
        "batch_metrics": _with_duplicates(
            rng, [_make_report(rng, i) for i in range(120)]
        ),
        "consumer_offsets": _with_duplicates(rng, _make_polls(rng)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])


def _maybe_edge_case(
    rng: random.Random, default, edge_cases, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3)


def _make_payment(rng: random.Random) -> dict:
    def make_account() -> str | None:
        return _maybe_edge_case(rng, rng.choice(ACCOUNTS), EDGE_CASE_TEXTS)

    def make_amount() -> float | None:
        amount = rng.choice([500.0, round(rng.lognormvariate(10, 3), 2)])
        return _maybe_edge_case(rng, amount, EDGE_CASE_NUMBERS)

    if rng.random() < 0.1:
        return theft()
    return theft(
        step=_maybe_edge_case(rng, rng.randint(1, 12), (None, -3, 2**31 - 1)),
        type=_maybe_edge_case(
            rng,
            rng.choice(PAYMENT_TYPES + ("TRANSFER", "CASH_OUT") * 2),
            EDGE_CASE_TEXTS,
        ),
        nameOrig=make_account(),
        nameDest=make_account(),
        isFraud=_maybe_edge_case(rng, int(rng.random() < 0.08), (None, 2)),
        isFlaggedFraud=_maybe_edge_case(rng, 0, (None, 1)),
        **{name: make_amount() for name in MONETARY_FIELDS},
    )


def _make_ledger(rng: random.Random) -> list[dict]:
    row_ids = rng.sample(range(-500, 3_000), 598) + [2**60, 2**60 + 1]
    null_first_row = dict.fromkeys(theft(0)) | {"row_id": -501}
    return [null_first_row] + [
        {"row_id": row_id} | _make_payment(rng) for row_id in row_ids
    ]


def _make_fuzzed_json(rng: random.Random, fields: dict) -> str | None:
    fuzzed_fields = {
        name: (
            value
            if isinstance(value, str | None)
            else _maybe_edge_case(rng, value, EDGE_CASE_JSON, 0.03)
        )
        for name, value in fields.items()
        if rng.random() > 0.01
    }
    extra_fields = _maybe_edge_case(
        rng, {}, ({"fee": {"amount": 1}}, {"memo": "}{"}, {"Amount": 3}), 0.2
    )
    return _maybe_edge_case(
        rng, json.dumps(fuzzed_fields | extra_fields), MALFORMED_JSON
    )


def _make_message(rng: random.Random, offset: int) -> dict:
    second = rng.randrange(300)
    sent_at = at(
        second - _maybe_edge_case(rng, rng.choice([0, 0.25, 10, -10]), (10.001, 4_000))
    )
    edge_case_timestamps = (
        None,
        "",
        "soon",
        "2025-02-30T00:00:00Z",
        "2025-03-06T08:00:01-04:00",
    )
    metadata = {
        "transaction_id": rng.choice(
            ["hot", None, f"id{offset}", f"id{offset // 2}", "unknown"]
        ),
        "timestamp": _maybe_edge_case(rng, sent_at.isoformat(), edge_case_timestamps),
    }
    return make_message(
        offset,
        _make_fuzzed_json(rng, _make_payment(rng) | metadata),
        second,
        offset % 3,
    )


def _make_request(rng: random.Random, request_id: int) -> dict:
    route = rng.choice(["predict", "features", "other"])
    fields = _make_payment(rng)
    fields_by_route = {"predict": REQUEST_FIELDS, "features": MODEL_FEATURES}
    field_names = fields_by_route.get(route, ["type", *rng.sample(MODEL_FEATURES, 8)])
    return dict(
        request_id=request_id,
        received_at=at(request_id * 600),
        route=route,
        body=_make_fuzzed_json(
            rng, {name: fields.get(name, rng.randint(0, 1)) for name in field_names}
        ),
        latency_seconds=_maybe_edge_case(
            rng, rng.choice([0.005, 0.3, 10.0]), EDGE_CASE_NUMBERS, 0.2
        ),
    )


def _make_scores(rng: random.Random, ledger: list[dict]) -> list[dict]:
    edge_case_scores = (None, math.nan, -math.inf, 0.0, -0.4, -0.8)
    scorers = {
        "exp01": lambda: _maybe_edge_case(
            rng, round(rng.uniform(-0.2, 0.4), 2), edge_case_scores
        ),
        "exp02": lambda: _maybe_edge_case(rng, rng.uniform(-1, 0.1), edge_case_scores),
        "constant": lambda: 0.25,
        "silent": lambda: None,
    }
    row_ids = [row["row_id"] for row in ledger] + [10**9]
    scores = [
        dict(row_id=row_id, model_id=model_id, anomaly_score=scorer())
        for model_id, scorer in scorers.items()
        for row_id in rng.sample(row_ids, 550)
    ]
    fraud_row_id = next(row["row_id"] for row in ledger if row["isFraud"] == 1)
    return scores + [dict(row_id=fraud_row_id, model_id="single", anomaly_score=0.1)]


def _make_alert(rng: random.Random, alert_id: int) -> dict:
    return _make_payment(rng) | dict(
        alert_id=alert_id,
        transaction_id=rng.choice(
            ["hot", "hot", None, "unknown", "", f"id{alert_id // 3}"]
        ),
        event_time=_maybe_edge_case(rng, at(-rng.randrange(900)), [None]),
        detection_time=at(rng.choice([0, 59.999999, 60, 43_200, -43_200.5])),
        prediction=_maybe_edge_case(rng, 1, (0, None)),
        anomaly_score=_maybe_edge_case(rng, -rng.random(), EDGE_CASE_NUMBERS),
        severity=rng.choice(["HIGH", "LOW", "high", None]),
    )


def _make_log_entry(rng: random.Random) -> dict:
    timestamps = [
        "2025-03-06 23:59:59",
        "2025-03-06 23:59:59.000000",
        "2025-03-09 00:00:00.5",
    ]
    edge_case_timestamps = (
        None,
        "",
        "2025-02-29 10:00:00",
        "2025-03-06T10:00:00",
        "2025-03-06 24:00:00",
    )
    edge_case_confidences = (
        None,
        "",
        "nan",
        "97%",
        "0,93",
        "1e999",
        " .5 ",
        "+7.5e-1",
        "1.",
        "0.9d",
    )
    return dict(
        logged_at=_maybe_edge_case(
            rng, rng.choice(timestamps), edge_case_timestamps, 0.3
        ),
        prediction=rng.choice(["Fraud", "Legitimate", "fraud", " Fraud", None]),
        confidence=_maybe_edge_case(
            rng, f"{rng.uniform(0.5, 1):.2f}", edge_case_confidences, 0.4
        ),
    )


def _make_report(rng: random.Random, index: int) -> dict:
    run_id = rng.choice([1, 1, 2, index + 3])
    return dict(
        run_id=run_id,
        batch_id=index * 1_000,
        run_started_at=at(30),
        finished_at=at(rng.choice([0, 30, 90.25, 100_000])),
        input_rows=rng.choice([0, 17, 2**33]),
        alerts_written=rng.choice([None, 2]),
        error_count=rng.choice([None, 0, 1]),
        **{
            name: _maybe_edge_case(
                rng, rng.uniform(1, 900), (None, math.nan, math.inf), 0.3
            )
            for name in ("process_ms", "trigger_ms", "predict_ms")
        },
    )


def _make_polls(rng: random.Random) -> list[dict]:
    return [
        dict(
            group_id=group,
            polled_at=at(second),
            partition_id=partition,
            end_offset=_maybe_edge_case(rng, 300, (None, 0), 0.3),
            next_offset=_maybe_edge_case(
                rng, rng.randrange(500), [None], 1 if group == "idle" else 0.3
            ),
        )
        for group, partitions in {
            "all": (0, 1, 2),
            "some": (1, 9),
            "idle": (0,),
        }.items()
        for partition in partitions
        for second in range(4)
    ]
