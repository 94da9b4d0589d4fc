"""Corpus table readers and the text and word definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

from ledgerhawk.functions.numbers import as_column
from ledgerhawk.llm.tasks.batches import SLICE_BYTES
from ledgerhawk.plans.parallelism import repartition_if_small
from ledgerhawk.schema import require_columns
from ledgerhawk.sources.tables import table_location

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_TABLES = {
    "documents": DOCUMENT_COLUMNS,
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "findings": ("value", "before", "after", "path", "is_secret"),
}

# ASCII whitespace. A word is a sequence of any other characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, raising if the table or a required column is missing."""
    location = table_location(spark, data_dir, name)
    df = require_columns(
        spark.read.parquet(str(location)), CORPUS_TABLES[name], f"table {name}"
    )
    return repartition_if_small(df.select(*CORPUS_TABLES[name]), location)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_corpus_table(spark, data_dir, "documents")


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, for operators that use it as a sort or join key."""
    return documents.filter(col("doc_id").isNotNull())


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as non-null UTF-8 bytes, the input format that tasks expect."""
    return empty_if_null(text).cast("binary").alias("text")


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``SLICE_BYTES``, unless a limit is already set.

    Spark's default is tens of megabytes of text, buffered off-heap and again in each Python worker.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("long")
