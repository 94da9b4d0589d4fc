"""DuckDB SQL for the expected output of the feature stream once it has caught up."""

from ledgerhawk.jobs.shared_sql import (
    TYPE_FLAG_COLUMNS,
    IS_WELL_FORMED,
    MESSAGES,
    expand_template,
    risk_features,
)
from ledgerhawk.schema import MODEL_FEATURES

_SCALED = """(@ - feature_means[list_position(feature_names, '@')])
    / coalesce(nullif(feature_scales[list_position(feature_names, '@')], 0), 1) AS scaled_@"""

STREAM_FEATURE_TABLE = f"""
SELECT partition_id, msg_offset, transaction_id, {risk_features("200000")}, {TYPE_FLAG_COLUMNS},
       {expand_template(_SCALED, MODEL_FEATURES)}
FROM {MESSAGES} JOIN stored_models ON model_id = 'optimized' WHERE {IS_WELL_FORMED}
"""
