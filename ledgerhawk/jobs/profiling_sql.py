"""DuckDB reference queries for the profiling jobs."""

from ledgerhawk.functions.payments import RISK_FEATURES
from ledgerhawk.jobs.shared_sql import (
    LEDGER_WITH_FEATURES,
    FIELDS,
    LEDGER,
    MONEY_FIELDS,
    SUMMARY_STATS,
    VALID_LEDGER,
    unpivot,
    expand_template,
    histogram,
)
from ledgerhawk.schema import (
    MODEL_FEATURES,
    MONETARY_FIELDS,
    NUMERIC_FIELDS,
    PAYMENT_FIELDS,
)

_CATEGORICAL_COLUMNS = ["type", "nameOrig", "nameDest", "isFraud", "isFlaggedFraud"]
_CORRELATION_COLUMNS = [*NUMERIC_FIELDS, *RISK_FEATURES]

VALIDATE_DATASET = f"""
WITH payments AS (
    SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", MONETARY_FIELDS)}) FROM txn_history
)
SELECT unnest({list(PAYMENT_FIELDS)}) AS column_name, unnest(range(1, 12))::INT AS column_no,
       unnest({list(PAYMENT_FIELDS.values())}) AS data_type,
       unnest([{expand_template("count(*) - count(@)", PAYMENT_FIELDS)}]) AS missing_values,
       count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {FIELDS} FROM payments)) AS duplicate_rows
FROM payments
"""

FIRST_FRAUD_ROWS = f"""
SELECT row_id, (row_number() OVER (ORDER BY row_id))::INT AS place, type, {MONEY_FIELDS},
       count(*) OVER () AS total_frauds
FROM {LEDGER} WHERE isFraud = 1 QUALIFY place <= 10
"""

COLUMN_VALUE_FREQUENCIES = f"""
SELECT column_name, value_text, count(*) AS n_rows,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS place
FROM (SELECT unnest({_CATEGORICAL_COLUMNS}) AS column_name,
             unnest([{expand_template("@::VARCHAR", _CATEGORICAL_COLUMNS)}]) AS value_text FROM txn_history)
WHERE value_text IS NOT NULL GROUP BY column_name, value_text
"""

FRAUD_BY_TYPE = """
SELECT type, count(*) FILTER (isFraud = 0) AS normal_rows,
       count(*) FILTER (isFraud = 1) AS fraud_rows, count(*) AS total_rows,
       100 * avg(isFraud) AS fraud_rate_pct
FROM txn_history WHERE type IS NOT NULL AND isFraud IN (0, 1) GROUP BY type
"""

FRAUD_BY_AMOUNT_BAND = f"""
SELECT band, pow(10, band / 4) - 1 AS lower_edge, pow(10, (band + 1) / 4) - 1 AS upper_edge,
       count(*) FILTER (isFraud = 0) AS normal_rows, count(*) FILTER (isFraud = 1) AS fraud_rows,
       100 * avg(isFraud) AS fraud_rate_pct
FROM (SELECT isFraud, floor(4 * log10(amount + 1))::INT AS band FROM {VALID_LEDGER})
WHERE isFraud IN (0, 1) GROUP BY band
"""

RISK_SUMMARY_BY_TYPE = f"""
SELECT type, count(*) AS payments, sum(amount) AS total_amount,
       count(*) FILTER (isFraud = 1) AS frauds,
       100 * avg(isFraud) FILTER (isFraud IN (0, 1)) AS fraud_rate_pct,
       count(*) FILTER (newbalanceOrig = 0) AS drained,
       count(*) FILTER (amount > 200000) AS high_value,
       count(*) FILTER (newbalanceOrig = 0 AND amount > 200000) AS drained_high_value
FROM {VALID_LEDGER} GROUP BY type
"""

DESCRIBE_NUMERIC = f"""
WITH wanted AS (
    SELECT subset, unnest({list(NUMERIC_FIELDS)}) AS column_name
    FROM (SELECT unnest(['all', 'fraud']) AS subset)
)
SELECT subset, wanted.column_name, {SUMMARY_STATS}
FROM wanted LEFT JOIN {unpivot(LEDGER, NUMERIC_FIELDS)} AS found
    ON found.column_name = wanted.column_name AND (subset = 'all' OR isFraud = 1)
GROUP BY ALL
"""

DESCRIBE_RISK_FEATURES = f"""
SELECT column_name, {SUMMARY_STATS}
FROM (SELECT unnest({list(RISK_FEATURES)}) AS column_name)
LEFT JOIN {unpivot(LEDGER_WITH_FEATURES, RISK_FEATURES)} USING (column_name) GROUP BY ALL
"""

CLASS_FEATURE_MEANS = f"""
SELECT isFraud, count(*) AS n_rows, {expand_template("avg(@) AS mean_@", ("amount", *RISK_FEATURES))}
FROM {LEDGER_WITH_FEATURES} WHERE isFraud IS NOT NULL GROUP BY isFraud
"""

FEATURE_CONTRIBUTION = f"""
WITH standardised AS (
    SELECT column_name AS feature, isFraud,
           (x - avg(x) OVER whole) / coalesce(nullif(stddev_pop(x) OVER whole, 0), 1) AS z
    FROM {unpivot(VALID_LEDGER, MODEL_FEATURES)} WHERE isFraud IN (0, 1)
    WINDOW whole AS (PARTITION BY column_name)
), means AS (
    SELECT feature, avg(z) FILTER (isFraud = 1) AS fraud, avg(z) FILTER (isFraud = 0) AS normal,
           stddev_samp(z) FILTER (isFraud = 1) AS spread
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature) LEFT JOIN standardised USING (feature)
    GROUP BY feature
)
SELECT feature, round(fraud, 4) AS fraud_mean, round(normal, 4) AS normal_mean,
       round(abs(fraud - normal), 4) AS abs_difference, round(spread, 4) AS fraud_std,
       (row_number() OVER (ORDER BY abs_difference DESC NULLS LAST,
                           list_position({list(MODEL_FEATURES)}, feature)))::INT AS place
FROM means
"""

CORRELATION_MATRIX = f"""
WITH names AS (SELECT unnest({_CORRELATION_COLUMNS}) AS column_a), pairs AS (
    SELECT column_name AS column_a, x AS a, unnest({_CORRELATION_COLUMNS}) AS column_b,
           unnest([{expand_template("@::DOUBLE", _CORRELATION_COLUMNS)}]) AS b
    FROM {unpivot(LEDGER_WITH_FEATURES, _CORRELATION_COLUMNS)}
)
SELECT column_a, column_b, count(a) AS n_rows,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM (SELECT column_a, unnest({_CORRELATION_COLUMNS}) AS column_b FROM names)
LEFT JOIN (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL) USING (column_a, column_b)
GROUP BY ALL
"""

AMOUNT_HISTOGRAM = f"""
SELECT * EXCLUDE (series) FROM {histogram(f"(SELECT 0 AS series, amount AS x FROM {LEDGER})", 50)}
"""

AMOUNT_DENSITY = f"""
WITH amounts AS (SELECT amount AS x FROM {LEDGER} WHERE amount IS NOT NULL), points AS (
    SELECT unnest(range(200))::INT AS point_no, min(x) AS lo, max(x) AS hi,
           stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM amounts HAVING lo < hi
), curve AS (
    SELECT point_no, lo + point_no * (hi - lo) / 199 AS amount,
           (SELECT avg(exp(-0.5 * pow((lo + point_no * (hi - lo) / 199 - x) / h, 2))) FROM amounts)
               / (h * sqrt(2 * pi())) AS density
    FROM points
)
SELECT point_no, amount, if(density < 1e-30, 0, density) AS density FROM curve
"""

AMOUNT_BOX_STATS = f"""
WITH amounts AS (
    SELECT isFraud, amount AS x FROM {LEDGER} WHERE amount IS NOT NULL AND isFraud IS NOT NULL
), boxes AS (
    SELECT isFraud, {SUMMARY_STATS}, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM amounts GROUP BY isFraud
)
SELECT isFraud, count(*) AS n_rows, q1, median, q3,
       least(min(x) FILTER (x >= lo), q1) AS lower_whisker,
       greatest(max(x) FILTER (x <= hi), q3) AS upper_whisker,
       count(*) FILTER (x < lo) AS low_outliers, count(*) FILTER (x > hi) AS high_outliers
FROM amounts JOIN boxes USING (isFraud) GROUP BY isFraud, q1, median, q3
"""
