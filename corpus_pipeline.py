"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All but the last return the ``documents`` schema. Extra columns
are ignored regardless of name, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from ledgerhawk.llm.jobs import COUNTING_TOKENIZER, SOURCE_WEIGHTS
from ledgerhawk.llm.line_dedup import drop_repeated_lines
from ledgerhawk.llm.mixing import SourceMix, cycled_weights, document_sizes
from ledgerhawk.llm.near_dedup import drop_near_duplicates
from ledgerhawk.llm.packing import pack_documents
from ledgerhawk.llm.tokenizer import prepare_tokenizer
from ledgerhawk.llm.toxicity import ToxicityModel
from ledgerhawk.sources.output import JobOutput


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Null text is scored as
    an empty string.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = ToxicityModel.fit(read_documents(spark, sf_dir), labels)
    return model.drop_toxic(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of them.

    Documents that lose all their words are dropped. Rows with no lines removed are unchanged.
    """
    return drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Documents with no words are kept without clustering. The result has one row per id and no
    null ids.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts match the source weights.

    Copies keep their id. A null source forms its own group, and null text counts as zero words.
    """
    sizes = document_sizes(docs)
    mix = SourceMix.plan(sizes, cycled_weights(sizes, SOURCE_WEIGHTS))
    return mix.apply(docs.select(*DOCUMENT_COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, with copies of a text in separate sequences.

    Longer documents are split into chunks. Rows with null or empty text are returned without a
    sequence.
    """
    return pack_documents(docs, prepare_tokenizer(COUNTING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    Each stage's output is written to a Parquet table named after it, which the next stage reads.
    Without ``output_dir``, tables are written to the session's shared scratch directory.
    """
    output = JobOutput(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs = output.table(name, apply_stage(spark, docs, sf_dir))
    return docs
