"""Helpers for running a step in an isolated session without affecting the caller's session."""

from pyspark.sql import DataFrame, SparkSession


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone a session on the same SparkContext. Unlike ``newSession``, keep its current config."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan to another session in the same application, without moving data."""
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )
