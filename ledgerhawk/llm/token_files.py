"""Store a corpus as binary files of token ids, packed to the vocabulary's minimum bit width.

A folder contains shard files, named in ascending document id order, and a ``manifest`` table with
one row per shard. See ``tasks.token_shards`` for the file format and a random-access reader.
Executors access the folder through PyArrow, so it must be on a file system that both PyArrow and
Spark support: a shared mount, HDFS, ``s3://`` or ``gs://``.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.llm.corpus import drop_null_doc_ids, limit_text_batches, text_bytes
from ledgerhawk.llm.tasks.token_shards import read_shards, write_shards
from ledgerhawk.llm.tokenizer import PreparedTokenizer
from ledgerhawk.location import Location
from ledgerhawk.operators.running import RangePartitioner
from ledgerhawk.plans.parallelism import fixed_task_count

# Target shard size for large corpora. Small corpora get smaller shards to use all cores.
DOCUMENTS_PER_SHARD = 50_000

MANIFEST = "manifest"
_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame, tokenizer: PreparedTokenizer, folder: Location, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Shards are range-partitioned with boundaries computed from ``doc_id`` alone, so the texts are
    read and shuffled only once. The folder is published only if the whole write succeeds.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored,
    ordered by text. Rows with a null id cannot be ordered and are dropped.
    """
    if not 0 <= end_id < tokenizer.n_ids:
        raise ConfigurationError(
            f"end_id must be one of the tokenizer's {tokenizer.n_ids} ids"
        )
    spark = documents.sparkSession
    bits = max((tokenizer.n_ids - 1).bit_length(), 1)
    limit_text_batches(spark)
    texts = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), text_bytes()
    )
    sorted_texts = (
        RangePartitioner.fit(texts, "doc_id", DOCUMENTS_PER_SHARD)
        .assign(texts, "doc_id", "shard")
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
    )
    # An unpartitioned window is safe: there is one row per shard and the shard count is bounded.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    with folder.publishing() as staging:
        write_fn = partial(
            write_shards, staging.uri, tokenizer.ship(spark), bits, end_id
        )
        manifest = sorted_texts.mapInArrow(write_fn, _SHARD_SCHEMA).withColumn(
            "start", start_offset
        )
        manifest.write.parquet(str(staging / MANIFEST))


def read_token_files(folder: Location, as_bytes: bool = False) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian 32-bit integers if ``as_bytes`` is set.
    """
    spark = folder.spark
    manifest = spark.read.parquet(str((folder / MANIFEST).require("token manifest")))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    shard_files = manifest.select("file", "start").repartition(fixed_task_count(spark))
    return shard_files.mapInArrow(partial(read_shards, folder.uri, as_bytes), schema)
