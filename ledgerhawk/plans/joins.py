"""Helpers for joining per-group aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group aggregates onto each row; unmatched groups get nulls.

    ``summary_df`` has one row per group and should be materialized with ``pin``. Without keys
    it has at most one row, whose values are added as literals.
    """
    if keys:
        return null_safe_join(df, summary_df, keys, "left")
    summary_values = summary_df.first() or [None] * len(summary_df.columns)
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(summary_df.schema, summary_values, strict=True)
        }
    )
