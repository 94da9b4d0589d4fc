"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007).

Uses only built-in DataFrame operations, so no text leaves the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import as_column
from ledgerhawk.llm.corpus import empty_if_null
from ledgerhawk.plans.materialize import stage

BITS = 64

# A term is an alphanumeric sequence or any other non-whitespace character. Longer terms are rarer
# and more informative, so terms are weighted by length, capped so that no single term dominates.
TERM_PATTERN = r"[a-z0-9\p{L}\p{M}\p{N}]+|\S"
MAX_WEIGHT = 12

# Each 64-bit sum packs two weight totals: bit n in the lower half and bit n + 32 in the upper.
_HALF_BITS = BITS // 2
_BOTH_HALVES_MASK = 1 << _HALF_BITS | 1


def simhash(documents: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` columns and a 64-bit SimHash ``fingerprint`` of ``text``.

    Each distinct lowercase term adds its weight to the bits set in its hash and subtracts it from
    the others. A fingerprint bit is set only if its net weight is positive, so ties give 0.
    Fingerprints depend only on the text and are comparable across corpora. Weights are aggregated
    map-side, so only one row per document is shuffled.

    Null text or text without terms gives 0. Rows with equal keys, including null keys, are
    aggregated into one row, so duplicating a row does not change its fingerprint.
    """
    key_aliases = [f"key_{n}" for n in range(len(keys))]
    df = documents.select(*keys, "text").toDF(*key_aliases, "text")
    terms = regexp_extract_all(lower(empty_if_null("text")), lit(TERM_PATTERN), 0)
    weighted_terms = df.select(
        *key_aliases, explode_outer(array_distinct(terms)).alias("term")
    ).select(
        *key_aliases,
        xxhash64("term").alias("hash"),
        least(length(empty_if_null("term")), lit(MAX_WEIGHT))
        .cast("long")
        .alias("weight"),
    )
    sum_exprs = [
        f"sum((hash >>> {n} & {_BOTH_HALVES_MASK}) * weight) AS ayes_{n}"
        for n in range(_HALF_BITS)
    ]
    bit_weights = weighted_terms.groupBy(*key_aliases).agg(
        F.sum("weight").alias("total"), *map(expr, sum_exprs)
    )
    fingerprint_expr = " | ".join(
        f"(if({_net_bit_weight(bit)} > 0, 1L, 0L) << {bit})" for bit in range(BITS)
    )
    return bit_weights.selectExpr(*key_aliases, fingerprint_expr).toDF(
        *keys, "fingerprint"
    )


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(as_column(left).bitwiseXOR(as_column(right)))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


@dataclass(frozen=True)
class HammingSearch:
    """Finds all fingerprint pairs within a Hamming distance of ``radius``.

    Fingerprints are split into ``n_blocks`` blocks. A matching pair differs in at most ``radius``
    blocks, so it shares a bucket in the permuted table keyed on the remaining blocks.
    More blocks mean more tables and smaller buckets; six suit tens of billions of fingerprints.
    Large buckets are split into chunks of about ``chunk_size``, which are compared in separate
    rows. Fingerprints are deduplicated and nulls are dropped before the search.
    """

    radius: int = 3
    n_blocks: int = 6
    chunk_size: int = 512

    def __post_init__(self):
        if not 0 <= self.radius < self.n_blocks <= BITS or self.chunk_size < 1:
            raise ConfigurationError(
                "need 0 <= radius < n_blocks <= 64 and a positive chunk_size"
            )

    def pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return (fingerprint, neighbour, distance) per matching pair of distinct fingerprints.

        Each pair appears once. Join back to the input to find the corresponding documents.
        """
        matches = self._neighbours(fingerprints).withColumn(
            "neighbour", explode("neighbours")
        )
        distance = hamming_distance("fingerprint", "neighbour").alias("distance")
        return matches.filter("fingerprint < neighbour").select(
            "fingerprint", "neighbour", distance
        )

    def neighbour_counts(self, fingerprints: DataFrame) -> DataFrame:
        """Return (fingerprint, n_neighbours) for nonzero counts, without exploding the pairs."""
        grouped = self._neighbours(fingerprints).groupBy("fingerprint")
        counts = grouped.agg(F.sum(size("neighbours")).alias("n_neighbours"))
        return counts.filter("n_neighbours > 0")

    def _neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Return (fingerprint, neighbours) rows, listing each neighbour once per fingerprint."""
        masks = array(*(lit(mask).cast("long") for mask in self._key_masks()))
        probe = col("fingerprint")

        def is_new_neighbour(candidate: Column) -> Column:
            key_differences = transform(
                masks, lambda m: probe.bitwiseXOR(candidate).bitwiseAND(m)
            )
            is_first_matching_table = (
                array_position(key_differences, 0) == col("table") + 1
            )
            return (
                hamming_distance(probe, candidate).between(1, self.radius)
                & is_first_matching_table
            )

        chunks = self._chunks(fingerprints, masks)
        chunk_ids = explode(sequence(lit(0), col("n_chunks") - 1)).alias("chunk")
        probe_chunks = chunks.select(
            "table", "key", col("members").alias("visitors"), chunk_ids
        )
        chunk_pairs = probe_chunks.join(chunks, ["table", "key", "chunk"])
        probes = chunk_pairs.select(
            "table", "members", explode("visitors").alias("fingerprint")
        )
        return probes.select(
            probe, F.filter("members", is_new_neighbour).alias("neighbours")
        )

    def _chunks(self, fingerprints: DataFrame, masks: Column) -> DataFrame:
        """Bucket fingerprints per table, drop singleton buckets and split the rest into chunks."""
        distinct = stage(fingerprints.select("fingerprint").dropna().distinct())
        entries = distinct.select(
            "fingerprint", posexplode(masks).alias("table", "mask")
        )
        entries = entries.selectExpr(
            "`table`", "fingerprint & mask AS key", "fingerprint"
        )
        candidate_buckets = stage(
            entries.groupBy("table", "key").count().filter("count > 1")
        )
        return stage(
            entries.join(candidate_buckets, ["table", "key"])
            .withColumn("n_chunks", ceil(col("count") / self.chunk_size))
            .withColumn("chunk", pmod(xxhash64("fingerprint"), "n_chunks"))
            .groupBy("table", "key", "n_chunks", "chunk")
            .agg(collect_list("fingerprint").alias("members"))
        )

    def _key_masks(self) -> list[int]:
        """Return the bitmask of each table's key blocks as a signed 64-bit integer."""
        boundaries = [
            1 << (BITS * n // self.n_blocks) for n in range(self.n_blocks + 1)
        ]
        block_masks = [high - low for low, high in pairwise(boundaries)]
        masks = map(sum, combinations(block_masks, self.n_blocks - self.radius))
        return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _net_bit_weight(bit: int) -> str:
    """Build SQL for the weight of terms with ``bit`` set minus the weight of terms without it."""
    half, sum_index = divmod(bit, _HALF_BITS)
    return f"2 * (ayes_{sum_index} >>> {half * _HALF_BITS} & {(1 << _HALF_BITS) - 1}) - total"
