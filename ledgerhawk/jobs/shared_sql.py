"""Shared SQL fragments for the DuckDB reference queries that define expected job output.

The queries read the input tables as views of the same names. They deliberately use simple
full-table windows and joins, so that they verify the jobs independently of their implementation.
"""

from collections.abc import Iterable

from ledgerhawk.schema import (
    MESSAGE_FIELDS,
    MODEL_FEATURES,
    MONETARY_FIELDS,
    PAYMENT_FIELDS,
    PAYMENT_TYPES,
    TYPE_FLAGS,
)


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division that returns 0 for a zero denominator or a null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


FIELDS = expand_template("@", PAYMENT_FIELDS)
MONEY_FIELDS = expand_template("@", MONETARY_FIELDS)
TYPE_FLAG_COLUMNS = ", ".join(
    f"(type IS NOT DISTINCT FROM '{t}')::INT AS {f}" for f, t in TYPE_FLAGS.items()
)
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

IS_WELL_FORMED = f"type IN {PAYMENT_TYPES} AND amount >= 0 AND {expand_template('@ IS NOT NULL', MONETARY_FIELDS, ' AND ')}"
IS_VALID = f"step IS NOT NULL AND {IS_WELL_FORMED}"

LEDGER = f"""(
    SELECT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @ END AS @", MONETARY_FIELDS)}) FROM txn_history
)"""
VALID_LEDGER = f"(SELECT *, {TYPE_FLAG_COLUMNS} FROM {LEDGER} WHERE {IS_VALID})"
DISTINCT_LEDGER = (
    f"(SELECT min(row_id) AS row_id, {FIELDS} FROM {LEDGER} GROUP BY {FIELDS})"
)

SCORED_PAYMENTS = f"""(
    SELECT * FROM holdout_scores JOIN {LEDGER} USING (row_id) WHERE isfinite(anomaly_score)
)"""
LABELLED_SCORES = f"(SELECT * FROM {SCORED_PAYMENTS} WHERE isFraud IN (0, 1))"

SEVERITY = """CASE WHEN anomaly_score < -0.8 THEN 'HIGH'
                   WHEN anomaly_score < -0.4 THEN 'MEDIUM' ELSE 'LOW' END"""

RESPONSE_COLUMNS = """(anomaly_score < 0)::INT AS prediction, round(anomaly_score, 6) AS anomaly_score,
    anomaly_score < 0 AS is_fraud,
    CASE WHEN anomaly_score < 0 THEN 'FRAUD' WHEN anomaly_score >= 0 THEN 'NORMAL' END AS label"""

OUTCOME_COUNTS = """
    count(*) FILTER (isFraud = 1 AND anomaly_score < 0) AS true_positives,
    count(*) FILTER (isFraud = 1 AND anomaly_score >= 0) AS false_negatives,
    count(*) FILTER (isFraud = 0 AND anomaly_score < 0) AS false_positives,
    count(*) FILTER (isFraud = 0 AND anomaly_score >= 0) AS true_negatives"""

TOTAL_OUTCOMES = "true_positives + false_negatives + false_positives + true_negatives"

OUTCOME_METRICS = f"""
    {safe_divide("true_positives + true_negatives", TOTAL_OUTCOMES)} AS accuracy,
    {safe_divide("true_positives", "true_positives + false_positives")} AS precision,
    {safe_divide("true_positives", "true_positives + false_negatives")} AS recall,
    {safe_divide("2 * true_positives", "2 * true_positives + false_positives + false_negatives")}
        AS f1_score"""

SUMMARY_STATS = """count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value"""


def risk_features(high_value_threshold: str) -> str:
    """Build the select list for the five engineered risk features."""
    return f"""oldbalanceOrg - newbalanceOrig AS origin_balance_diff,
        newbalanceDest - oldbalanceDest AS dest_balance_diff,
        amount / nullif(oldbalanceOrg + 1, 0) AS amount_balance_ratio,
        coalesce(newbalanceOrig = 0, false)::INT AS account_drained,
        coalesce(amount > {high_value_threshold}, false)::INT AS high_value_txn"""


LEDGER_WITH_FEATURES = f"""(
    SELECT *, {risk_features("high_value_threshold")}
    FROM (SELECT *, (SELECT quantile_cont(amount, 0.95) FROM {LEDGER}) AS high_value_threshold
          FROM {LEDGER})
)"""


def unpivot(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and its value ``x``."""
    columns = list(columns)
    return f"""(
        SELECT *, unnest({columns}) AS column_name, unnest([{expand_template("@::DOUBLE", columns)}]) AS x
        FROM {source}
    )"""


def histogram(source: str, n_bins: int) -> str:
    """Build a subquery for an equal-width histogram of ``x`` per ``series`` in ``source``."""
    return f"""(
        WITH spans AS (
            SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                   max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM {source} WHERE x IS NOT NULL GROUP BY series
        ), counts AS (
            SELECT series, least(floor({n_bins} * (x - lo) / (hi - lo)), {n_bins - 1}) AS bin,
                   count(*) AS n_rows
            FROM {source} JOIN spans USING (series) WHERE x IS NOT NULL GROUP BY ALL
        )
        SELECT series, bin::INT AS bin, lo + bin * (hi - lo) / {n_bins} AS lower_edge,
               lo + (bin + 1) * (hi - lo) / {n_bins} AS upper_edge, coalesce(n_rows, 0) AS n_rows
        FROM (SELECT *, unnest(range({n_bins})) AS bin FROM spans)
        LEFT JOIN counts USING (series, bin)
    )"""


def _expected_path_length(n_rows: str) -> str:
    return f"""CASE WHEN {n_rows} <= 2 THEN {n_rows} - 1
        ELSE 2 * (ln({n_rows} - 1) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows} END"""


def scored(source: str, model_filter: str = "model_id = 'optimized'") -> str:
    """Build a subquery with raw and anomaly scores per ``source`` row and matching stored model."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT row_number() OVER () AS payment_no, * FROM {source}
        ), tree_nodes AS MATERIALIZED (
            SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true)
            FROM stored_trees
        ), inputs AS MATERIALIZED (
            SELECT payment_no, model_id,
                   list_transform([{expand_template("@::DOUBLE", MODEL_FEATURES)}], lambda x, i:
                       (x - feature_means[i]) / coalesce(nullif(feature_scales[i], 0), 1)) AS x
            FROM numbered JOIN stored_models ON {model_filter}
        ), walks AS (
            SELECT payment_no, model_id, tree_id, 0 AS node, -1 AS edges, 0 AS n_rows
            FROM inputs JOIN stored_trees USING (model_id)
            UNION ALL
            SELECT payment_no, model_id, tree_id,
                   if(x[feature + 1] <= threshold, left_child, right_child),
                   edges + 1, tree_nodes.n_rows
            FROM walks JOIN tree_nodes USING (tree_id, node)
            JOIN inputs USING (payment_no, model_id)
        ), paths AS (
            SELECT payment_no, model_id,
                   favg(edges + {_expected_path_length("n_rows")}) AS mean_path
            FROM walks WHERE node = -1 GROUP BY ALL
        )
        SELECT numbered.* EXCLUDE (payment_no), model_id,
               -pow(2, -mean_path / {_expected_path_length("sample_size")}) AS raw_score,
               raw_score - score_offset AS anomaly_score
        FROM numbered JOIN paths USING (payment_no) JOIN stored_models USING (model_id)
    )"""


def json_object(text: str) -> str:
    """Build an expression that casts ``text`` to JSON, or is null if it is not a valid object."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def json_member(name: str, data_type: str) -> str:
    """Build an expression that extracts ``name`` from ``doc``, or is null on a type mismatch."""
    json_type = f"json_type(doc, '$.{name}')"
    text = f"(doc ->> '$.{name}')"
    number = f"try_cast({text} AS DOUBLE)"
    return {
        "string": f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END",
        "int": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS INT) END",
        "double": f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({number})
            THEN {number} END""",
        "flag": f"CASE WHEN {json_type} = 'BOOLEAN' THEN ({text} = 'true')::INT END",
    }[data_type]


_DECODED_FIELDS = ", ".join(
    f'{json_member(name, data_type)} AS "{name}"'
    for name, data_type in MESSAGE_FIELDS.items()
)
_EVENT_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

MESSAGES = f"""(
    SELECT *, CASE WHEN regexp_full_match("timestamp", '{_EVENT_TIME_PATTERN}')
                   THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_time
    FROM (
        SELECT partition_id, msg_offset, broker_time, doc IS NOT NULL AS is_object,
               {_DECODED_FIELDS}
        FROM (SELECT *, {json_object("payload")} AS doc FROM txn_messages)
    )
)"""
VALID_MESSAGES = f"(SELECT *, {TYPE_FLAG_COLUMNS} FROM {MESSAGES} WHERE {IS_VALID})"

IS_FIRST_ARRIVAL = """transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY broker_time, partition_id, msg_offset) = 1"""


def period_start(timestamp: str, seconds: int | str) -> str:
    """Build an expression that floors a timestamp to a UTC period of the given length."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / (1e6 * {seconds})) * {seconds})"
