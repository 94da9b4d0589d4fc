"""Round-trip tests for publishing ledger rows as messages."""

import json
import math
import re
import uuid

import pytest

from ledgerhawk.jobs.ingestion import decode_messages, import_json_lines
from ledgerhawk.jobs.publishing import publish_history_messages, publish_sample_messages
from ledgerhawk.schema import MESSAGE_FIELDS, PAYMENT_FIELDS
from tests.support import (
    append_table_file,
    collect_by_key,
    read_json,
    payment,
    collect_sorted_rows,
    read_table_rows,
)


def to_expected_payload(row: dict) -> dict:
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {name: nullify_non_finite(row[name]) for name in PAYMENT_FIELDS}


def read_published_lines(output_dir) -> list[str]:
    files = (output_dir / "messages").glob("*.txt")
    return sorted(
        line for file in files for line in file.read_text().split("\n") if line
    )


def test_publishes_all_rows_with_stable_ids_across_retries(spark, tmp_path, out):
    ledger = [
        payment(1),
        payment(2),
        payment(-3, amount=math.nan, oldbalanceOrg=-math.inf, step=None, type=None),
        payment(
            2**62,
            amount=0.1 + 0.2,
            oldbalanceOrg=1e300,
            nameOrig=' "é"\n\\} ',
            nameDest="",
        ),
    ]
    data_dir = append_table_file(tmp_path, "txn_history", ledger)
    first_run_ids = collect_by_key(
        publish_history_messages(spark, data_dir, str(out)), "row_id", "transaction_id"
    )
    published = collect_by_key(
        publish_history_messages(spark, data_dir, str(out)), "row_id"
    )

    for source_row in ledger:
        row = published[source_row["row_id"]]
        payload = json.loads(row["payload"], parse_constant=pytest.fail)
        assert list(payload.items()) == [(name, row[name]) for name in MESSAGE_FIELDS]
        assert {name: payload[name] for name in PAYMENT_FIELDS} == to_expected_payload(
            source_row
        )
        assert payload["transaction_id"] == str(
            uuid.UUID(first_run_ids[source_row["row_id"]])
        )
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00", payload["timestamp"]
        )
    assert len({row["timestamp"] for row in published.values()}) > 1
    assert (
        len(set(first_run_ids.values()))
        == read_json(out / "sent.json")["messages"]
        == 4
    )
    assert read_published_lines(out) == sorted(
        row["payload"] for row in published.values()
    )


def test_messages_are_counted_without_extra_scan(spark, tmp_path, out, rows_read):
    data_dir = append_table_file(
        tmp_path, "txn_history", [payment(n) for n in range(20)]
    )
    published = collect_sorted_rows(publish_history_messages(spark, data_dir, str(out)))
    assert len(published) == read_json(out / "sent.json")["messages"] == 20
    assert rows_read.value == 3 * 20


@pytest.mark.parametrize(
    "ledger", [[], [payment(1), payment(1), {"row_id": 2}, payment()]]
)
def test_sent_count_handles_empty_ledger_duplicate_ids_and_nulls(
    spark, tmp_path, out, ledger
):
    data_dir = append_table_file(tmp_path, "txn_history", ledger)
    published = collect_sorted_rows(publish_history_messages(spark, data_dir, str(out)))
    assert len(published) == read_json(out / "sent.json")["messages"] == len(ledger)
    assert read_published_lines(out) == sorted(row["payload"] for row in published)


def test_transaction_ids_depend_on_payment_content_not_path_format(spark, tmp_path):
    def publish_and_get_id(data_dir: str, **kwargs) -> str:
        return (
            publish_history_messages(spark, data_dir, **kwargs).first().transaction_id
        )

    original_dir = append_table_file(tmp_path / "first", "txn_history", [payment(1)])
    modified_dir = append_table_file(
        tmp_path / "second", "txn_history", [payment(1, amount=101.0)]
    )
    assert publish_and_get_id(original_dir) == publish_and_get_id(
        f"file://{original_dir}/../first/"
    )
    assert publish_and_get_id(original_dir, source_name="same") != publish_and_get_id(
        modified_dir, source_name="same"
    )


def test_sample_payloads_contain_only_payment_fields(spark, medium_tables, out):
    ledger = {
        row["row_id"]: row for row in read_table_rows(medium_tables, "txn_history")
    }
    sample = collect_by_key(
        publish_sample_messages(spark, medium_tables, str(out)), "row_id"
    )
    assert sorted(row["send_no"] for row in sample.values()) == list(range(1, 1_001))
    assert all(
        json.loads(row["payload"]) == to_expected_payload(ledger[row_id])
        for row_id, row in sample.items()
    )
    assert read_published_lines(out) == sorted(
        row["payload"] for row in sample.values()
    )


def test_published_lines_can_be_imported_as_a_topic(spark, small_tables, tmp_path, out):
    published_df = publish_history_messages(spark, small_tables, str(out)).select(
        *MESSAGE_FIELDS
    )
    for _ in range(2):
        import_json_lines(spark, str(out / "messages"), str(tmp_path / "topic"))
    decoded_df = decode_messages(spark, str(tmp_path / "topic")).select(*MESSAGE_FIELDS)
    assert collect_by_key(decoded_df, "transaction_id") == collect_by_key(
        published_df, "transaction_id"
    )
