"""Connected components from an edge list or from pairwise matching within groups."""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerhawk.llm.tasks.links import PairVerifier, contract_links, link_tiles
from ledgerhawk.plans.materialize import stage

LINKS_PER_TASK = 500_000
_LINKS = "node long, root long"

# A group is oversized if the nodes outside its largest component need more blocks than this.
MAX_OUTER_BLOCKS = 8

# Maps the (group, node, load, label) rows of oversized groups to (node, root) edges within them.
OversizedGroupLinker = Callable[[DataFrame], DataFrame]


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given (node, root) edges, map each non-root node to ``root``, its component's smallest node.

    Each task contracts its partition of the edges into stars, so a high-degree node emits one edge
    per task. Until the stars are disjoint, each edge is redirected to its root's parent and the
    edges are repartitioned by node. These are the two steps of Kiveris et al. (2014), which halve
    path lengths in every iteration. Each iteration is materialized to shared storage.
    """
    edges_df = stage(edges_df)
    n_tasks = max(math.ceil(edges_df.count() / links_per_task), 1)
    stars_df = stage(edges_df.repartition(n_tasks).mapInArrow(contract_links, _LINKS))
    while not _are_disjoint(stars_df):
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        relinked_df = stars_df.join(stage(parents_df), "root", "left")
        relinked_df = relinked_df.select(
            "node", coalesce("above", "root").alias("root")
        )
        stars_df = stage(
            relinked_df.repartition(n_tasks, "node").mapInArrow(contract_links, _LINKS)
        )
    return stars_df


def connect_within_groups(
    members: DataFrame,
    features_df: DataFrame,
    make_verifier: Callable[[pa.RecordBatch], PairVerifier],
    block_load: int,
    link_oversized_groups: OversizedGroupLinker | None = None,
) -> DataFrame:
    """Compute connected components over all within-group pairs that the verifier accepts.

    ``members`` has (group, node, load) and ``features_df`` has the verifier's inputs for each node.
    Candidate pairs are never materialized, no task holds more than two blocks of about
    ``block_load``, and a pair is skipped only if it is already connected:

    1. Groups are split into blocks, and each block is matched independently. This resolves all
       single-block groups. Larger groups are hashed with two salts, so their blocks overlap and a
       cluster of similar nodes merges into one component at a cost linear in its size.
    2. If a large group still has several components, the nodes outside the largest are compared
       with the whole group, one block pair at a time. The cost is their count times the group size,
       so oversized groups, which have many such nodes, go to ``link_oversized_groups`` if provided.
    """

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        tile_key = ["group", "left", "right"]
        df = tiles_df.select(*tile_key, "block", "node", "label").join(
            features_df, "node"
        )
        df = df.repartition(*tile_key).sortWithinPartitions(*tile_key, "block", "node")
        return df.mapInArrow(partial(link_tiles, make_verifier), _LINKS)

    large_groups_df = stage(_block_counts(members, block_load).filter("n_blocks > 1"))
    components_df = connected_components(
        find_edges(_overlapping_blocks(members, large_groups_df))
    )
    if large_groups_df.isEmpty():
        return components_df

    labelled_df = members.join(large_groups_df, "group").join(
        components_df, "node", "left"
    )
    label = coalesce("root", "node").alias("label")
    labelled_df = stage(labelled_df.select("group", "node", "load", label))
    unresolved_df = stage(_largest_components(labelled_df, block_load))
    if unresolved_df.isEmpty():
        return components_df
    is_oversized = col("outer_blocks") > MAX_OUTER_BLOCKS
    if link_oversized_groups and not unresolved_df.filter(is_oversized).isEmpty():
        oversized_df = labelled_df.join(
            unresolved_df.filter(is_oversized), "group", "left_semi"
        )
        components_df = components_df.unionByName(link_oversized_groups(oversized_df))
        unresolved_df = unresolved_df.filter(~is_oversized)
    cross_edges_df = find_edges(
        _crossing_blocks(labelled_df.join(unresolved_df, "group"))
    )
    return connected_components(components_df.unionByName(cross_edges_df))


def blocks_with_sample(members: DataFrame, block_load: int) -> DataFrame:
    """Split each group into blocks and replicate its first block to each, flagged ``is_sample``."""
    n_blocks = col("n_blocks")
    blocks_df = members.join(stage(_block_counts(members, block_load)), "group")
    blocks_df = blocks_df.withColumns(
        {"block": _assign_block(3, n_blocks), "is_sample": lit(False)}
    )
    all_blocks = explode(sequence(lit(0), n_blocks - 1))
    sample_df = blocks_df.filter("block = 0").withColumns(
        {"block": all_blocks, "is_sample": lit(True)}
    )
    return blocks_df.unionByName(sample_df).drop("n_blocks")


def _block_counts(members: DataFrame, block_load: int) -> DataFrame:
    return members.groupBy("group").agg(
        ceil(F.sum("load") / block_load).alias("n_blocks")
    )


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    roles_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_leaf, as_root)"
    )
    counts_df = roles_df.groupBy("id").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("n_roles")
    )
    return not counts_df.filter("n_roles > 1").count()


def _assign_block(salt: int, n_blocks: Column) -> Column:
    return pmod(xxhash64(lit(salt), "group", "node"), n_blocks)


def _overlapping_blocks(members: DataFrame, large_groups_df: DataFrame) -> DataFrame:
    n_blocks = coalesce("n_blocks", lit(1))
    block_ids = array_distinct(
        array(_assign_block(0, n_blocks), _assign_block(1, n_blocks))
    )
    blocks_df = members.join(large_groups_df, "group", "left").withColumn(
        "block", explode(block_ids)
    )
    return blocks_df.selectExpr("*", "block AS left", "block AS right", "node AS label")


def _largest_components(labelled_df: DataFrame, block_load: int) -> DataFrame:
    """For multi-component groups, return the largest (``core``) and core and outer block counts."""
    component_loads_df = labelled_df.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    groups_df = component_loads_df.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("core"),
        ceil(F.max("load") / block_load).alias("core_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
    )
    return groups_df.filter("outer_blocks > 0")


def _crossing_blocks(members: DataFrame) -> DataFrame:
    """Replicate each node to every tile (block pair) containing it, except core-core pairs."""
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    in_core = col("label") == col("core")
    block = when(in_core, n_outer + _assign_block(2, n_core)).otherwise(
        _assign_block(2, n_outer)
    )
    n_partners = when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .selectExpr(
            "*", "least(block, partner) AS left", "greatest(block, partner) AS right"
        )
    )
