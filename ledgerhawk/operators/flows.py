"""Trace the flow of funds between accounts.

A payment *follows* a transfer if it is sent from the transfer's destination account, comes later
in (``step``, ``row_id``) order, and falls in the same step or the next. Joining on the account
would be quadratic for hot accounts, pairing every incoming transfer with every outgoing payment.
Instead, both sides are unioned into one timeline per account and step, and matched with a
running minimum. The cost stays linear in the row count regardless of account skew.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, explode, lit, struct

from ledgerhawk.functions.payments import is_fraud
from ledgerhawk.operators.running import (
    RunningAggregate,
    RangePartitioner,
    with_running,
)
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.schema import LABEL

# Range partitioning doubles the stages per hop, so skip it for searches up to this many rows.
MAX_UNSLICED_ROWS = 500_000

_HOPS_PER_CHECKPOINT = 8
_MAX_LISTED_STEPS = 100
_START_OF_STEP = -(2**63)


def match_first_cashouts(ledger: DataFrame) -> DataFrame:
    """Pair each transfer with the first cash-out that follows it, if there is one."""
    transfers = _filter_by_type(ledger, "TRANSFER")
    cashouts = _filter_by_type(ledger, "CASH_OUT")
    cashouts = _filter_recently_funded(cashouts, transfers, keep=stage)
    cashouts = stage(cashouts.select("nameOrig", "step", "row_id", "amount", LABEL))

    # Reverse the sort order so that the lookahead from a transfer becomes a lookback.
    period = bitwise_not("step").cast("bigint")
    position = bitwise_not("row_id")
    order_cols = [period.alias("period"), position.alias("position")]
    details = struct("step", "row_id", "amount", LABEL)
    pairs = _min_over_lookback(
        offers=cashouts.select(
            col("nameOrig").alias("account"), *order_cols, details.alias("offer")
        ),
        askers=transfers.select(
            col("nameDest").alias("account"), *order_cols, details.alias("ask")
        ),
        slicer=RangePartitioner.fit(ledger, position),
    )
    transfer, cashout = col("ask"), col("offer")
    return pairs.select(
        transfer["row_id"].alias("transfer_row_id"),
        cashout["row_id"].alias("cashout_row_id"),
        "account",
        (cashout["step"] - transfer["step"]).alias("step_gap"),
        transfer["amount"].alias("transfer_amount"),
        cashout["amount"].alias("cashout_amount"),
        (transfer[LABEL].eqNullSafe(1) & cashout[LABEL].eqNullSafe(1)).alias(
            "both_fraud"
        ),
    )


def trace_chains(ledger: DataFrame) -> DataFrame:
    """Find all rows reachable from a fraudulent transfer through a chain of following payments.

    ``hops`` is the shortest distance from an origin transfer, and ``origin_row_id`` is the lowest
    origin ID at that distance. The breadth-first search runs until the frontier is empty. Each hop
    is staged, so plans stay short and losing an executor costs at most one hop. Candidates are
    stored sorted by step, and each hop reads only the steps reachable from its frontier.
    """
    transfers = _filter_by_type(ledger, "TRANSFER")
    payment_cols = ["row_id", "type", "step", "nameDest"]
    outflows = _filter_recently_funded(
        _filter_by_type(ledger, "TRANSFER", "CASH_OUT"), transfers, keep=stage
    )
    candidates = _stage_by_step(outflows.select(*payment_cols, "nameOrig"))
    origins = transfers.filter(is_fraud()).select(
        *payment_cols, col("row_id").alias("origin_row_id")
    )
    level = stage(origins)
    visited = level.withColumn("hops", lit(0))
    recently_visited = level

    row_ids = candidates.select("row_id").union(level.select("row_id"))
    slicer = (
        RangePartitioner.fit(row_ids, "row_id")
        if row_ids.count() > MAX_UNSLICED_ROWS
        else RangePartitioner()
    )
    order_cols = [
        col("step").cast("bigint").alias("period"),
        col("row_id").alias("position"),
    ]
    inflow_cols = [
        col("nameDest").alias("account"),
        *order_cols,
        col("origin_row_id").alias("offer"),
    ]
    outflow_cols = [
        col("nameOrig").alias("account"),
        *order_cols,
        struct(*payment_cols).alias("ask"),
    ]

    for hops in count(1):
        frontier = level.filter(col("type") == "TRANSFER")
        if (step_filter := _frontier_step_filter(frontier)) is None:
            break
        hop_candidates = _filter_recently_funded(
            candidates.filter(step_filter), frontier, keep=pin
        )
        hop_candidates = hop_candidates.join(
            recently_visited.filter(step_filter), "row_id", "left_anti"
        )
        successors = _min_over_lookback(
            frontier.select(*inflow_cols), hop_candidates.select(*outflow_cols), slicer
        )
        level = stage(successors.select("ask.*", col("offer").alias("origin_row_id")))
        visited = visited.unionByName(level.withColumn("hops", lit(hops)))
        recently_visited = recently_visited.unionByName(level)
        if hops % _HOPS_PER_CHECKPOINT == 0:
            candidates = _stage_by_step(
                candidates.join(recently_visited, "row_id", "left_anti")
            )
            visited, recently_visited = stage(visited), level
    return visited.select("row_id", "type", "hops", "origin_row_id")


def _stage_by_step(df: DataFrame) -> DataFrame:
    return stage(df.orderBy("step", "row_id"))


def _frontier_step_filter(frontier: DataFrame) -> Column | None:
    """Build a predicate for each frontier step and the next, or None if the frontier is empty.

    With many steps, a single range predicate works just as well and keeps the plan small.
    """
    step_col = col("step")
    steps = [
        step
        for (step,) in frontier.select(step_col).distinct().take(_MAX_LISTED_STEPS + 1)
    ]
    if len(steps) > _MAX_LISTED_STEPS:
        min_step, max_step = frontier.agg(F.min(step_col), F.max(step_col)).first()
        return step_col.between(min_step, max_step + 1)
    return (
        step_col.isin(sorted({*steps, *(step + 1 for step in steps)}))
        if steps
        else None
    )


def _filter_by_type(ledger: DataFrame, *types: str) -> DataFrame:
    return ledger.filter(col("step").isNotNull() & col("type").isin(*types))


def _filter_recently_funded(
    payments: DataFrame, transfers: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return payments whose sender received one of the transfers in the same or previous step.

    This drops most rows before the timelines are built. ``keep`` materialises the funded
    accounts before the join, so Spark can broadcast them if they are few, or split skewed keys
    otherwise.
    """
    step = col("step").cast("bigint")
    funded_accounts = transfers.filter(col("nameDest") != "").select(
        col("nameDest").alias("nameOrig"), explode(array(step, step + 1)).alias("step")
    )
    return payments.join(
        keep(funded_accounts.distinct()), ["nameOrig", "step"], "left_semi"
    )


def _min_over_lookback(
    offers: DataFrame, askers: DataFrame, slicer: RangePartitioner
) -> DataFrame:
    """Match each ``askers`` row to the minimum ``offer`` for its account in a lookback window.

    The window covers earlier rows of the same ``period``, by ``position``, and the whole previous
    period. Unmatched rows and rows with a null or empty account are dropped.
    """
    previous_period_min = (
        offers.groupBy("account", (col("period") + 1).alias("period"))
        .agg(F.min("offer").alias("offer"))
        .withColumn("position", lit(_START_OF_STEP))
    )
    timeline = (
        offers.unionByName(previous_period_min)
        .unionByName(askers, allowMissingColumns=True)
        .filter(col("account") != "")
    )
    running_min = {"offer": RunningAggregate.min("offer")}
    with_min = with_running(
        timeline, ["account", "period"], "position", running_min, slicer
    )
    return with_min.filter(col("ask").isNotNull() & col("offer").isNotNull())
