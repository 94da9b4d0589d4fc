"""Near-duplicate detection with HyperMinHash, verified against the full shingle sets.

1. Sketch every text. Documents with identical shingle sets collapse to one representative.
2. Generate candidates with LSH: documents that match on at least one band of registers.
3. Cluster the candidates whose collision-corrected Jaccard estimate could meet the threshold.
4. Recompute shingles for clustered documents only, and verify their edges exactly.

Documents that share a long passage land in the same buckets without being near-duplicates. To
avoid an all-pairs comparison, these oversized groups are regrouped by their rare shingles, which
loses no edges, and go through steps 3 and 4 again.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    to_json,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.llm.components import (
    OversizedGroupLinker,
    blocks_with_sample,
    connect_within_groups,
)
from ledgerhawk.llm.corpus import (
    wrap_in_struct,
    drop_null_doc_ids,
    limit_text_batches,
    text_bytes,
)
from ledgerhawk.llm.tasks.links import judge_by_sets, judge_by_sketches, rarest_shingles
from ledgerhawk.llm.tasks.sketches import (
    N_BUCKETS,
    LSHBandHasher,
    shingle_batches,
    sketch_batches,
)
from ledgerhawk.plans.materialize import pin, stage

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>"
)
_SHINGLE_SET_SCHEMA = "node long, n_shingles long, registers binary, shingles binary"
_RARE_KEYS_SCHEMA = "node long, label long, keys array<long>, n_leading long"

# A document takes one slot in a block per this many shingles, capped at the block size.
_SHINGLES_PER_LOAD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.
    Shingles are the distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    text with fewer words is a single shingle. LSH bands are as long as possible while keeping the
    false negative rate at the threshold at most ``miss_chance``; the rate drops steeply for more
    similar pairs. ``block_documents`` bounds task memory and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-5
    block_documents: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_documents) < 1
        ):
            raise ConfigurationError(
                "threshold must be in (0, 1], and sizes at least 1"
            )

    @property
    def band_rows(self) -> int:
        """The number of registers per LSH band."""
        valid_band_sizes = (
            rows
            for rows in range(1, N_BUCKETS + 1)
            if (1 - self.threshold**rows) ** (N_BUCKETS // rows) <= self.miss_chance
        )
        return max(valid_band_sizes, default=1)


def near_duplicate_components(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Rows with a duplicate id are each compared
    and returned under that id. Rows with a null id are dropped.
    """
    limit_text_batches(documents.sparkSession)
    texts = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), text_bytes()
    )
    sketch_fn = partial(
        sketch_batches, likeness.shingle_words, LSHBandHasher(likeness.band_rows)
    )
    sketches = stage(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))

    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("n_rows")
    )
    sketches = sketches.join(
        pin(stage(digest_groups.filter("n_rows > 1"))), "digest", "left"
    )
    sketches = sketches.withColumn("node", coalesce("first", "doc_id"))

    representatives = sketches.filter("node = doc_id AND n_shingles > 0")
    clusters = _cluster_candidates(
        _find_band_candidates(representatives),
        representatives,
        likeness,
        _as_single_cluster,
    )
    sets = _build_shingle_sets(texts, clusters, likeness)
    components = _verify_clusters(
        clusters, sets, likeness, partial(_link_oversized_groups, sets, likeness)
    )
    component_id = coalesce("root", "node")
    return sketches.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per component, with all its columns; see ``near_duplicate_components``.

    Rows that share a retained id are deduplicated deterministically.
    """
    doc_status = near_duplicate_components(documents, likeness).groupBy("doc_id")
    doc_status = doc_status.agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicates = stage(doc_status.filter("NOT kept OR n_rows > 1"))
    rows = wrap_in_struct(drop_null_doc_ids(documents)).select("row", "row.doc_id")
    deduped = rows.join(pin(duplicates.select("doc_id")), "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        versions = rows.join(pin(repeated_ids), "doc_id").groupBy("doc_id")
        deduped = deduped.unionByName(
            versions.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduped.select("row.*")


def _find_band_candidates(sketches: DataFrame) -> DataFrame:
    bands = sketches.select("node", explode("bands").alias("key"))
    return _find_bucket_candidates(bands, F.min("node") < F.max("node"))


def _find_rare_shingle_candidates(
    crowds: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    blocks = stage(blocks_with_sample(crowds, likeness.block_documents)).join(
        sets, "node"
    )
    blocks = blocks.drop("registers").repartition("group", "block")
    prefix_fn = partial(rarest_shingles, _as_fraction(likeness.threshold))
    prefixes = stage(
        blocks.sortWithinPartitions("group", "block").mapInArrow(
            prefix_fn, _RARE_KEYS_SCHEMA
        )
    )
    entries = prefixes.select("*", posexplode("keys").alias("place", "key"))
    return _find_bucket_candidates(
        entries, expr("min(label) < max(label) AND any(place < n_leading)")
    )


def _find_bucket_candidates(entries: DataFrame, bucket_filter: Column) -> DataFrame:
    """Map (node, key) to (group, node) for buckets that pass the aggregate ``bucket_filter``.

    Buckets with the same minimum node are merged into one group, so a pair that shares many keys
    is not shuffled once per key.
    """
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("group"), bucket_filter.alias("may_link")
    )
    candidate_buckets = stage(buckets.filter("may_link").drop("may_link"))
    return stage(
        entries.join(candidate_buckets, "key").select("group", "node").distinct()
    )


def _cluster_candidates(
    candidates: DataFrame,
    sketches: DataFrame,
    likeness: SimilarityConfig,
    oversized_linker: OversizedGroupLinker | None = None,
) -> DataFrame:
    """Cluster candidates into connected components by estimated similarity, as (group, node)."""
    edges = connect_within_groups(
        candidates.withColumn("load", lit(1)),
        sketches.select("node", "n_shingles", "registers").distinct(),
        partial(judge_by_sketches, _as_fraction(likeness.threshold)),
        likeness.block_documents,
        oversized_linker,
    )
    roots = edges.select("root", col("root").alias("node")).distinct()
    return stage(edges.unionByName(roots).withColumnRenamed("root", "group"))


def _as_single_cluster(crowds: DataFrame) -> DataFrame:
    """Treat each oversized group as one cluster; finding rare shingles requires the full sets."""
    return crowds.select("node", col("group").alias("root"))


def _build_shingle_sets(
    texts: DataFrame, clusters: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = texts.withColumnRenamed("doc_id", "node")
    clustered_texts = texts.join(
        pin(clusters.select("node")), "node", "left_semi"
    ).distinct()
    sets = clustered_texts.mapInArrow(
        partial(shingle_batches, likeness.shingle_words), _SHINGLE_SET_SCHEMA
    )
    return stage(sets.filter("n_shingles > 0"))


def _verify_clusters(
    clusters: DataFrame,
    sets: DataFrame,
    likeness: SimilarityConfig,
    oversized_linker: OversizedGroupLinker | None = None,
) -> DataFrame:
    """Return (node, root) for the connected components under exact Jaccard similarity."""
    load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD)
    loads = sets.select(
        "node", least(load, lit(likeness.block_documents)).alias("load")
    )
    return connect_within_groups(
        stage(clusters.join(loads, "node")),
        sets,
        partial(judge_by_sets, _as_fraction(likeness.threshold)),
        likeness.block_documents,
        oversized_linker,
    )


def _link_oversized_groups(
    sets: DataFrame, likeness: SimilarityConfig, crowds: DataFrame
) -> DataFrame:
    candidates = _find_rare_shingle_candidates(crowds, sets, likeness)
    return _verify_clusters(
        _cluster_candidates(candidates, sets, likeness), sets, likeness
    )


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)
