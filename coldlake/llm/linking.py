"""Link similar members within each group without materializing all pairs.

Members are compared in *tiles* of bounded weight. Each tile emits a spanning forest, with at most
one edge per member, and skips comparisons between members that are already connected. Most groups
fit in one tile. Larger groups are processed in two passes:

1. The group is split into chunks, and a sample of its members is replicated to every chunk. If the
   group consists of near duplicates, this connects almost all of it at linear cost.
2. Members outside the group's largest component are compared with all others, block by block. The
   cost is quadratic in their number, so the caller may first regroup a group that has many.

The resulting components are the same as those of an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_partitions
from coldlake.llm.components import connected_components
from coldlake.operators.joins import lookup_join, salted_join
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import materialize

# Takes a member's index in a tile and candidate indices, and returns the candidates that match it.
type Alike = Callable[[int, np.ndarray], np.ndarray]

# Approximate ratio of a chunk's weight to the weight of the members replicated in the first pass.
_CHUNK_TO_REPLICA_RATIO = 4
# Up to this many blocks outside the main component, comparing them all is cheaper than regrouping.
_SMALL_BLOCK_COUNT = 4


def link_within_groups(
    members: DataFrame,
    attributes: DataFrame,
    matcher_factory: Callable[..., Alike],
    chunk_weight: int,
    regroup: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Link similar ids that share a group and return their ``connected_components``.

    Args:
        members: ``group``, ``id`` (a bigint) and a positive ``weight``, all non-null.
        attributes: ``id``, followed by the columns used to compare members.
        matcher_factory: Builds a tile's matcher from one sequence of values per comparison column.
        chunk_weight: Target weight of a chunk. A tile holds at most about two chunks.
        regroup: Takes members and the chunk weight, and splits the members into smaller groups
            without separating any pair that must be linked.
    """
    group_sizes = materialize(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / chunk_weight).alias("chunks"),
        )
        .filter("size > 1")
    )
    skewed_keys = detect_skewed_keys(group_sizes, ["group"], "size")
    with_chunk_counts = salted_join(
        members, group_sizes.drop("size"), ["group"], "inner", skewed_keys
    )
    enriched_members = materialize(with_chunk_counts.join(attributes, "id"))

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = (
            tile_assignments.select(
                "group", "tile", "component", *attributes.columns[1:]
            )
            .repartition("group", "tile")
            .sortWithinPartitions("group", "tile", "component")
        )
        return map_partitions(
            tiles, partial(_link_tiles, matcher_factory), "node long, component long"
        )

    components = connected_components(
        find_edges(_chunks_with_replicas(enriched_members))
    )
    if group_sizes.filter("chunks > 1").isEmpty():
        return components

    labelled_members = materialize(
        enriched_members.filter("chunks > 1")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    layouts = materialize(_group_layouts(labelled_members, chunk_weight))
    unresolved = lookup_join(labelled_members, layouts, ["group"], "inner")
    needs_regroup = F.lit(regroup is not None) & (
        F.col("outer_blocks") > _SMALL_BLOCK_COUNT
    )
    new_edges = materialize(
        find_edges(_remaining_block_pairs(unresolved.filter(~needs_regroup)))
    )
    if not layouts.filter(needs_regroup).isEmpty():
        regrouped = regroup(
            unresolved.filter(needs_regroup).select("group", "id", "weight"),
            chunk_weight,
        )
        new_edges = new_edges.union(
            link_within_groups(regrouped, attributes, matcher_factory, chunk_weight)
        )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _chunks_with_replicas(members: DataFrame) -> DataFrame:
    n_chunks = F.col("chunks")
    is_replicated = _hash_bucket(n_chunks * _CHUNK_TO_REPLICA_RATIO, "visitor") == 0
    tiles = F.when(is_replicated, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array(_hash_bucket(n_chunks, "own"))
    )
    return members.select(
        "*", F.col("id").alias("component"), F.explode(tiles).alias("tile")
    )


def _group_layouts(labelled_members: DataFrame, chunk_weight: int) -> DataFrame:
    """Return each group's largest (``main``) component and the block counts inside and outside it.

    Groups with only one component are omitted.
    """
    return (
        labelled_members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            F.ceil(F.max("weight") / chunk_weight).alias("inner_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / chunk_weight).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )


def _remaining_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Assign a tile to each pair of blocks with at least one block outside the main component."""
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    is_outer = F.col("component") != F.col("main")
    block = F.when(is_outer, _hash_bucket(n_outer, "own")).otherwise(
        n_outer + _hash_bucket(n_inner, "own")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile = F.greatest(block, "met") * n_outer + F.least(block, "met")
    return unresolved.withColumn("met", F.explode(paired_blocks)).withColumn(
        "tile", tile
    )


def _hash_bucket(n_buckets: Column, salt: str) -> Column:
    """Return a uniform hash bucket in ``[0, n_buckets)``, deterministic across task retries."""
    return F.pmod(F.xxhash64("group", "id", F.lit(salt)), n_buckets)


def _link_tiles(
    matcher_factory: Callable, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        _, _, components, *attributes = zip(*dict.fromkeys(tile_rows))
        if components[0] != components[-1]:
            yield from _spanning_links(components, matcher_factory(*attributes))


def _spanning_links(
    components: tuple[int, ...], find_matches: Callable
) -> Iterator[tuple[int, int]]:
    """Search breadth-first from the lowest unvisited component id, linking those reached to it."""
    indices_by_component: dict[int, list[int]] = {}
    for index, component in enumerate(components):
        indices_by_component.setdefault(component, []).append(index)
    unvisited = np.ones(len(components), bool)
    for root in list(indices_by_component):
        queue = indices_by_component.pop(root, [])
        unvisited[queue] = False
        for member_index in queue:
            if not indices_by_component:
                return
            for match_index in find_matches(
                member_index, np.flatnonzero(unvisited)
            ).tolist():
                if merged_indices := indices_by_component.pop(
                    components[match_index], None
                ):
                    unvisited[merged_indices] = False
                    queue.extend(merged_indices)
                    yield components[match_index], root
