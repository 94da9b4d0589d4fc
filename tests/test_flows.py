"""Tests for matching transfers to cash-outs and tracing transaction chains."""

from pyspark.sql.functions import col, lit, when

from ledgerhawk.operators import flows
from ledgerhawk.operators.flows import match_first_cashouts, trace_chains
from ledgerhawk.plans import materialize
from ledgerhawk.plans.materialize import create_local_dataframe
from ledgerhawk.schema import to_ddl
from ledgerhawk.sources.tables import TABLE_SCHEMAS
from tests.support import collect_by_key, payment


def transfer(row_id, step, sender, receiver, fraud=0):
    accounts = dict(nameOrig=sender, nameDest=receiver)
    return payment(row_id, type="TRANSFER", step=step, isFraud=fraud, **accounts)


def cashout(row_id, step, sender):
    return payment(
        row_id, type="CASH_OUT", step=step, nameOrig=sender, nameDest="agent"
    )


def ledger(spark, *rows):
    return create_local_dataframe(spark, rows, to_ddl(TABLE_SCHEMAS["txn_history"]))


def test_transfer_matches_first_cashout_in_same_or_next_step(spark):
    transactions_df = ledger(
        spark,
        cashout(5, 1, "A"),
        transfer(10, 1, "x", "A"),
        transfer(11, 1, "x", "A"),
        cashout(12, 1, "A"),
        transfer(13, 1, "x", "A"),
        cashout(2, 2, "A"),
        cashout(14, 2, "A"),
        transfer(20, 1, "x", "B"),
        cashout(21, 3, "B"),
        transfer(30, 1, "x", ""),
        cashout(31, 1, ""),
    )
    assert collect_by_key(
        match_first_cashouts(transactions_df), "transfer_row_id", "cashout_row_id"
    ) == {10: 12, 11: 12, 13: 2}


def test_trace_prefers_shortest_chain_then_lowest_origin_id(spark):
    transactions_df = ledger(
        spark,
        transfer(1, 1, "victim", "A", fraud=1),
        transfer(2, 1, "A", "B"),
        transfer(3, 2, "victim", "B", fraud=1),
        transfer(4, 2, "victim", "B", fraud=1),
        transfer(5, 2, "B", "A"),
        transfer(6, 3, "A", "C"),
        cashout(7, 4, "C"),
        transfer(8, 4, "agent", "D"),
        cashout(9, 5, "C"),
    )
    traces_by_id = {
        row.row_id: (row.hops, row.origin_row_id)
        for row in trace_chains(transactions_df).collect()
    }
    assert traces_by_id == {
        1: (0, 1),
        2: (1, 1),
        3: (0, 3),
        4: (0, 4),
        5: (1, 3),
        6: (2, 3),
        7: (3, 3),
    }


def test_traces_every_hop_of_long_chain(spark):
    transfers = [
        transfer(100 - n, n, f"C{n}", f"C{n + 1}", fraud=int(n == 0)) for n in range(12)
    ]
    traced_df = trace_chains(ledger(spark, *transfers))
    assert collect_by_key(traced_df, "row_id", "hops") == {
        100 - n: n for n in range(12)
    }


def test_skewed_account_does_not_cause_join_explosion(spark, monkeypatch):
    monkeypatch.setattr(flows, "MAX_UNSLICED_ROWS", 1_000)
    monkeypatch.setattr(materialize, "MAX_BROADCAST_ROWS", 1_000)
    row_id = col("row_id")
    transactions_df = (
        spark.range(200_000)
        .toDF("row_id")
        .withColumns(
            {
                "type": when(row_id % 2 == 0, "TRANSFER").otherwise("CASH_OUT"),
                "isFraud": (row_id < 100_000).cast("int"),
                **dict.fromkeys(("nameOrig", "nameDest"), lit("busy")),
                "step": lit(1),
                "amount": lit(1.0),
            }
        )
    )
    gap_counts_df = (
        match_first_cashouts(transactions_df)
        .groupBy(col("cashout_row_id") - col("transfer_row_id"))
        .count()
    )
    assert gap_counts_df.collect() == [(1, 100_000)]
    hop_counts_df = trace_chains(transactions_df).groupBy("hops").count()
    assert collect_by_key(hop_counts_df, "hops", "count") == {0: 50_000, 1: 150_000}
