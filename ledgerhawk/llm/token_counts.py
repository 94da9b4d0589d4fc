"""Exact token counting with minimal BPE merging."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import LongType, StructField, StructType

from ledgerhawk.llm.corpus import limit_text_batches, text_bytes
from ledgerhawk.llm.tasks.tokens import count_batches
from ledgerhawk.llm.tokenizer import PreparedTokenizer

_COUNT_COLUMNS = ("n_bytes", "n_tokens", "n_whole_tokens")


def count_tokens(
    documents: DataFrame,
    tokenizer: PreparedTokenizer,
    keep_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` plus ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` for each text.

    Counts match the tokenizer library's, excluding leading and trailing special tokens. Pre-tokens
    known to encode as a single token skip BPE merging; ``n_whole_tokens`` reports how many did.
    The rest are merged once per distinct value. No shuffle is required.

    Each input row yields one output row, including duplicates and rows with a null id. Null and
    empty texts have zero tokens, and long texts are never truncated.
    """
    limit_text_batches(documents.sparkSession)
    texts = documents.select(struct(*keep_columns).alias("kept"), text_bytes())
    schema = StructType(
        [
            texts.schema["kept"],
            *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
        ]
    )
    count_fn = partial(count_batches, tokenizer.ship(documents.sparkSession))
    return texts.mapInArrow(count_fn, schema).select("kept.*", *_COUNT_COLUMNS)
