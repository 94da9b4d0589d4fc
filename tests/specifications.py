"""Mapping of jobs to the reference SQL that specifies their output."""

import importlib
import importlib.util

from ledgerhawk.catalog import get_all_jobs
from ledgerhawk.jobs import alerts_sql, preparation_sql
from ledgerhawk.streaming import alerting_sql

JOBS = get_all_jobs()


def _find_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


# Job name -> (reference SQL, columns that depend on randomness or the current time).
SPECIFICATIONS = {name: (sql, ()) for name in JOBS if (sql := _find_job_sql(name))} | {
    "alert_records": (alerts_sql.GRADED_ALERTS, ["detection_time"]),
    "stream_fraud_alerts": (
        alerting_sql.FIRST_ALERT_PER_TRANSACTION,
        ["detection_time"],
    ),
    "build_feature_split": (preparation_sql.BALANCE_FEATURES, ["split"]),
    "prepare_anomaly_data": (preparation_sql.STANDARDISED_FEATURES, ["split"]),
}
