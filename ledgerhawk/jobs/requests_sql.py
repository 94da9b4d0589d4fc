"""DuckDB reference queries for the request jobs."""

from ledgerhawk.jobs.shared_sql import (
    RESPONSE_COLUMNS,
    TYPE_FLAG_COLUMNS,
    expand_template,
    json_member,
    json_object,
    scored,
)
from ledgerhawk.schema import (
    MODEL_FEATURES,
    MONETARY_FIELDS,
    NUMERIC_FEATURES,
    REQUEST_FIELDS,
    TYPE_FLAGS,
)

_REQUESTS = f"""(
    SELECT request_id, route, {json_object("body")} AS doc, coalesce(json_keys(doc), []) AS names
    FROM score_requests
)"""
_NUMBER_OR_BOOLEAN = (
    f"coalesce({json_member('@', 'double')}, {json_member('@', 'flag')})"
)
_NUMBER_OR_NUMERIC_STRING = rf"""coalesce({json_member("@", "double")},
    try_cast(regexp_extract({json_member("@", "string")}, '^-?\d+(\.\d+)?$') AS DOUBLE))"""
_ZERO_FILLED = f"if('@' IN names, {_NUMBER_OR_BOOLEAN}, 0)"
_TYPE_FLAG_TEMPLATE = "('type_' || type IS NOT DISTINCT FROM '@')::INT"

CHECK_FEATURE_CONTRACT = f"""
WITH records AS (
    SELECT *, if('type' IN names, {sorted(NUMERIC_FEATURES)}, {sorted(MODEL_FEATURES)}) AS needed
    FROM {_REQUESTS}
), checked AS (
    SELECT request_id, list_filter(needed, lambda name: name NOT IN names) AS missing_features,
           list_filter(needed, lambda name: name IN names AND json_type(doc, '$.' || name)
               NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')) AS wrong_type,
           list_sort(list_distinct(list_filter(
               names, lambda name: name NOT IN {("type", *MODEL_FEATURES)}))) AS extra_fields
    FROM records
)
SELECT request_id, len(missing_features || wrong_type) = 0 AS is_valid, * EXCLUDE (request_id)
FROM checked
"""

ALIGN_FEATURES_ZERO_FILL = f"""
WITH records AS (
    SELECT *, 'type' IN names AND 'type_CASH_OUT' NOT IN names AS by_type,
           {json_member("type", "string")} AS type
    FROM {_REQUESTS} WHERE doc IS NOT NULL
)
SELECT request_id, {expand_template(f"{_ZERO_FILLED} AS @", NUMERIC_FEATURES)},
       {expand_template(f"if(by_type, {_TYPE_FLAG_TEMPLATE}, {_ZERO_FILLED}) AS @", TYPE_FLAGS)},
       len(list_filter(if(by_type, {list(NUMERIC_FEATURES)}, {list(MODEL_FEATURES)}),
                       lambda name: name NOT IN names))::INT AS filled
FROM records
"""

SCORE_API_REQUESTS = f"""
WITH numbers AS (
    SELECT request_id, {json_member("type", "string")} AS type,
           {expand_template(f"{_NUMBER_OR_NUMERIC_STRING} AS @", ("step", *MONETARY_FIELDS, "isFlaggedFraud"))}
    FROM {_REQUESTS} WHERE route = 'predict'
), coerced AS (
    SELECT * REPLACE ({expand_template("if(@ = floor(@), @, NULL) AS @", ("step", "isFlaggedFraud"))}), {TYPE_FLAG_COLUMNS}
    FROM numbers
), checked AS (
    SELECT *, list_filter([{expand_template("if(@ IS NULL, '@', NULL)", sorted(REQUEST_FIELDS))}],
                          lambda name: name IS NOT NULL) AS failed_fields
    FROM coerced
)
SELECT request_id, checked.failed_fields, {RESPONSE_COLUMNS}
FROM checked LEFT JOIN {scored("(FROM checked WHERE len(failed_fields) = 0)")} USING (request_id)
"""

SCORE_FEATURE_REQUESTS = f"""
WITH accepted AS (
    SELECT request_id, {expand_template(f"{_NUMBER_OR_BOOLEAN} AS @", MODEL_FEATURES)} FROM {_REQUESTS}
    WHERE route = 'features' AND {expand_template("@ IS NOT NULL", MODEL_FEATURES, " AND ")}
)
SELECT request_id, {RESPONSE_COLUMNS}, model_version
FROM {scored("accepted")} JOIN stored_models USING (model_id)
"""
