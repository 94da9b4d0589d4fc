"""Jobs that apply the corpus operators to a data directory. Run with ``python -m ledgerhawk.llm``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from ledgerhawk.llm.corpus import read_corpus_table, read_documents
from ledgerhawk.llm.fingerprints import HammingSearch, simhash
from ledgerhawk.llm.line_dedup import (
    LineDedupConfig,
    find_duplicate_lines,
    remove_lines,
)
from ledgerhawk.llm.mixing import SourceMix, MixConfig, cycled_weights, document_sizes
from ledgerhawk.llm.near_dedup import SimilarityConfig, near_duplicate_components
from ledgerhawk.llm.packing import PackingConfig, pack_documents
from ledgerhawk.llm.secret_scan import SecretFilter, SecretTrainingConfig
from ledgerhawk.llm.token_counts import count_tokens
from ledgerhawk.llm.token_files import read_token_files, write_token_files
from ledgerhawk.llm.tokenizer import prepare_tokenizer
from ledgerhawk.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainingConfig
from ledgerhawk.llm.vector_search import PivotIndex, quantize
from ledgerhawk.sources.output import JobOutput

COUNTING_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), prepare_tokenizer(tokenizer))
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def pack_training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack all documents into training sequences, keeping duplicate texts separate."""
    return pack_documents(
        read_documents(spark, data_dir), prepare_tokenizer(tokenizer), rules
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query's exact top ``k`` matches by inner product, excluding self-matches.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    index = PivotIndex.build(quantize(read_corpus_table(spark, data_dir, "embeddings")))
    return index.search(index.table.filter(col("vec_id") % query_every == 0), k)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Fit the toxicity model, save it as ``toxicity.json`` and score every document.

    A quarter of the ids are ``held_out`` for evaluation; their labels are excluded from training.
    """
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = ToxicityModel.fit(documents, labels, training)
    model.save(JobOutput(spark, output_dir) / "toxicity.json")
    held_out = _is_held_out().alias("held_out")
    score = model.score().alias("score")
    scored = documents.select("doc_id", held_out, score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fingerprint_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: HammingSearch = HammingSearch(),
) -> DataFrame:
    """Write document SimHashes to ``fingerprints`` and return pairs within the search radius."""
    fingerprints = simhash(read_documents(spark, data_dir))
    return search.pairs(
        JobOutput(spark, output_dir).table("fingerprints", fingerprints)
    )


def scan_for_secrets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: SecretTrainingConfig = SecretTrainingConfig(),
) -> DataFrame:
    """Scan all documents for credentials, filtering out false positives.

    The filter is fitted to the labelled table ``findings`` and saved as ``secret_filter.json``.
    """
    secret_filter = SecretFilter.fit(
        read_corpus_table(spark, data_dir, "findings"), training
    )
    secret_filter.save(JobOutput(spark, output_dir) / "secret_filter.json")
    return secret_filter.scan(read_documents(spark, data_dir))


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's number of ``copies`` and sampled word count in a weighted mix.

    ``weights`` are assigned round-robin to the sources, sorted by name.
    """
    sizes = document_sizes(read_documents(spark, data_dir))
    mix = SourceMix.plan(
        sizes, cycled_weights(sizes, weights), MixConfig(share, max_repeats, seed)
    )
    sample_counts = mix.copies(sizes).withColumn("taken", col("copies") * col("size"))
    return sample_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def report_repeated_lines(
    spark: SparkSession, data_dir: str, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    documents = read_documents(spark, data_dir)
    dedup_result = remove_lines(documents, find_duplicate_lines(documents, rules))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return dedup_result.select("row.doc_id", "n_lines", "n_dropped", digest)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as bit-packed token ids to ``tokens``, and read the files back.

    Returns each stored document's offset, length and the CRC-32 of its ids as 32-bit integers.
    """
    tokens_dir = JobOutput(spark, output_dir) / "tokens"
    write_token_files(
        read_documents(spark, data_dir),
        prepare_tokenizer(tokenizer),
        tokens_dir,
        end_id,
    )
    stored_tokens = read_token_files(tokens_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    likeness: SimilarityConfig = SimilarityConfig(threshold=0.85),
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_components(read_documents(spark, data_dir), likeness)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
