"""MongoDB sink for exporting rows to dashboards."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgerhawk.sources.stores import with_retries


@dataclass(frozen=True)
class DocumentCollection:
    """A MongoDB collection identified by a ``mongodb://host/database.collection`` URI.

    Requires the MongoDB Spark connector on the classpath.
    """

    uri: str

    def upsert(self, df: DataFrame, document_id: Column) -> None:
        """Upsert rows from the executors. Repeated writes replace documents with the same ID."""
        options = {
            "connection.uri": self.uri,
            "operationType": "replace",
            "ordered": "false",
        }
        writer = (
            df.withColumn("_id", document_id).write.format("mongodb").options(**options)
        )
        with_retries(writer.mode("append").save)
