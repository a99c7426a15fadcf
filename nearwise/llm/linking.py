"""Cluster similar texts that share a hash bucket without materializing all pairs in a bucket.

1. Deduplicate items by digest, keeping one representative of each.
2. Merge buckets that have the same minimum node (their *hub*), so texts that share many buckets
   are compared once.
3. Hash-partition each hub's items into tiles, replicating the hub to every tile. A task compares
   all items in a tile and emits only a spanning forest of the edges. This fully resolves every hub
   that fits in one tile.
4. A larger hub may still contain several components. Compare the items outside its largest
   component (the *core*) with all of its items, one pair of blocks at a time.

Buckets are never truncated and every edge that could merge two components is checked, yet the cost
of a near-duplicate cluster is linear in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import to_numpy
from nearwise.llm.components import connected_components
from nearwise.llm.salting import get_duplicate_rows, salted_lookup
from nearwise.operators.tasks import shuffle_partitions
from nearwise.storage.scratch import Workspace

DIGEST_COLUMNS = ["digest_high", "digest_low"]

FetchFn = Callable[[DataFrame], DataFrame]
"""Maps a subset of the items to ``node`` and the columns needed to compare, one row per node."""

BucketingFn = Callable[[DataFrame], DataFrame]
"""Maps deduplicated items to ``(hub, node, size)`` candidate groups, each including its hub."""

Comparison = Callable[[pa.RecordBatch], tuple[np.ndarray, Callable[[int, int], bool]]]
"""Maps a tile to a candidate pair matrix and a predicate that verifies a single pair."""


@dataclass(frozen=True)
class Linker:
    """Alternative to ``Comparison`` that maps all tiles in a task to edges between components."""

    links: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class Tiling:
    """Approximate limits on the number of texts and characters a task compares at once."""

    hub_rows: int = 128
    block_rows: int = 1024
    chars: int = 4 << 20

    def share(self, target_rows: int) -> Column:
        """Return the fraction of a tile that an item occupies, given ``target_rows`` per tile."""
        return F.least(
            F.lit(1.0), F.greatest(F.lit(1 / target_rows), F.col("size") / self.chars)
        )


def find_similar_groups(
    items_df: DataFrame,
    buckets: Column | BucketingFn,
    fetch_fn: FetchFn,
    compare: Comparison | Linker,
    work: Workspace,
    tiling: Tiling,
) -> DataFrame:
    """Return ``(node, component)`` for each item linked directly or transitively to a smaller node.

    ``items_df`` must be materialized and have a unique ``node``, the two ``DIGEST_COLUMNS`` and a
    ``size`` in characters. ``buckets`` is either an array of longs or a function that assigns hubs
    itself. Each component is identified by its minimum node.
    """
    duplicates_df = get_duplicate_rows(
        items_df.select("node", *DIGEST_COLUMNS),
        DIGEST_COLUMNS,
        ["node"],
        component=F.min("node"),
    )
    duplicates_df = work.store(
        duplicates_df.filter("node != component").select("node", "component")
    )
    deduplicated_df = items_df.join(
        duplicates_df.hint("shuffle_hash"), "node", "left_anti"
    )
    if isinstance(buckets, Column):
        exploded_df = deduplicated_df.select(
            "node", "size", F.explode(buckets).alias("bucket")
        )
        members_df = get_duplicate_rows(
            exploded_df, ["bucket"], ["node"], hub=F.min("node")
        )
    else:
        members_df = buckets(deduplicated_df)
    members_df = work.store(members_df.select("hub", "node", "size").distinct())
    contents_df = work.store(
        fetch_fn(items_df.join(members_df.hint("shuffle_hash"), "node", "left_semi"))
    )

    def find_components(tiles_df: DataFrame, *tile_key: str) -> DataFrame:
        joined_df = tiles_df.join(contents_df.hint("merge"), "node")
        joined_df = joined_df.repartition(
            shuffle_partitions(tiles_df), *tile_key
        ).sortWithinPartitions(*tile_key)
        link_fn = partial(_find_links, key=tile_key, compare=compare)
        return connected_components(
            joined_df.mapInArrow(link_fn, "one long, other long"), work
        )

    num_tiles = F.ceil(F.sum(tiling.share(tiling.hub_rows)))
    hub_members_df = work.store(
        get_duplicate_rows(members_df, ["hub"], ["node"], parts=num_tiles)
    )
    components_df = find_components(_build_hub_tiles(hub_members_df), "hub", "part")
    unresolved_df, totals = work.store_with_totals(
        _get_unresolved_items(hub_members_df, components_df), rows=F.count("*")
    )
    if totals["rows"]:
        merges_df = find_components(
            _build_block_tiles(unresolved_df, tiling), "core", "low", "high"
        )
        components_df = work.store(_compose_labels(components_df, merges_df))
    return _compose_labels(duplicates_df, components_df)


def _build_hub_tiles(hub_members_df: DataFrame) -> DataFrame:
    tile_ids_expr = "if(node = hub, sequence(0L, parts - 1), array(pmod(xxhash64(node, hub), parts)))"
    return hub_members_df.selectExpr(
        "hub", f"explode({tile_ids_expr}) AS part", "node", "node AS component"
    )


def _get_unresolved_items(
    hub_members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return items of hubs with multiple tiles and components, keyed by the largest component."""
    multi_tile_df = hub_members_df.filter("parts > 1").join(
        components_df, "node", "left"
    )
    multi_tile_df = multi_tile_df.withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes_df = multi_tile_df.groupBy("hub", "component").count()
    largest_component = F.max_by("component", F.struct("count", "component")).alias(
        "core"
    )
    cores_df = component_sizes_df.groupBy("hub").agg(
        largest_component, F.count("*").alias("components")
    )
    unresolved_df = salted_lookup(
        multi_tile_df, cores_df.filter("components > 1"), "hub", ["node"]
    )
    return unresolved_df.select("core", "node", "component", "size").distinct()


def _build_block_tiles(unresolved_df: DataFrame, tiling: Tiling) -> DataFrame:
    """Pair each non-core block with every block. Core blocks are never paired with each other."""
    tile_fraction = tiling.share(tiling.block_rows)
    in_core = F.col("component") == F.col("core")
    with_block_counts_df = get_duplicate_rows(
        unresolved_df,
        ["core"],
        ["node"],
        inside=F.ceil(F.sum(F.when(in_core, tile_fraction))),
        outside=F.ceil(F.sum(F.when(~in_core, tile_fraction))),
    )
    num_core_blocks = F.col("inside")
    num_other_blocks = F.col("outside")
    node_hash = F.xxhash64("node", "core")
    block_id = F.when(
        in_core, num_other_blocks + F.pmod(node_hash, num_core_blocks)
    ).otherwise(F.pmod(node_hash, num_other_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(in_core, num_other_blocks).otherwise(num_other_blocks + num_core_blocks)
        - 1,
    )
    block_pairs_df = with_block_counts_df.select(
        "*", block_id.alias("block"), F.explode(paired_block_ids).alias("partner")
    )
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return block_pairs_df.select("core", *tile_key, "block", "node", "component")


def _find_links(
    batches: Iterator[pa.RecordBatch],
    key: tuple[str, ...],
    compare: Comparison | Linker,
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for a task's tiles. Most tiles are tiny, so I/O is batched."""
    if isinstance(compare, Linker):
        edges = compare.links(_iter_tiles(batches, key))
    else:
        edges = (
            edge
            for tile in _iter_tiles(batches, key)
            for edge in _build_spanning_forest(tile, compare)
        )
    while edge_batch := list(islice(edges, 1 << 16)):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), ["one", "other"])


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], key: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each group of consecutive rows with the same ``key``."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(to_numpy(rows[name])) != 0 for name in key], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield from (rows.slice(start, stop - start) for start, stop in pairwise(starts))
        remainder = rows.slice(starts[-1])
    if remainder:
        yield remainder


def tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray | bool:
    """Return a mask of the pairs to compare: cross-block pairs in a two-block tile, else all."""
    if tile.schema.get_field_index("block") < 0 or tile["low"][0] == tile["high"][0]:
        return True
    block_ids = to_numpy(tile["block"])
    return block_ids[:, None] != block_ids


def _build_spanning_forest(
    tile: pa.RecordBatch, compare: Comparison
) -> Iterator[tuple[int, int]]:
    """Return edges from each component in the tile to the smallest one it is connected to."""
    initial_labels = to_numpy(tile["component"])
    labels = initial_labels.copy()
    candidate_mask, is_match = compare(tile)
    candidate_mask &= tile_pair_mask(tile)
    for i in range(1, len(labels)):
        for j in (
            (candidate_mask[i, :i] & (labels[:i] != labels[i])).nonzero()[0].tolist()
        ):
            if labels[i] != labels[j] and is_match(i, j):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return (
        (old, new)
        for old, new in set(zip(initial_labels.tolist(), labels.tolist()))
        if old != new
    )


def _compose_labels(labels_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Combine two component mappings, where ``merges_df`` merges components of ``labels_df``."""
    relabelled_df = salted_lookup(
        labels_df, merges_df.toDF("component", "merged"), "component", ["node"], "left"
    )
    return relabelled_df.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).union(merges_df)


def with_group_totals(
    items_df: DataFrame, groups_df: DataFrame, work: Workspace, **aggregations: Column
) -> DataFrame:
    """Return the items linked by ``find_similar_groups``, with per-component ``aggregations``."""
    endpoints_df = groups_df.select(
        F.explode(F.array("node", "component")).alias("node"), "component"
    )
    linked_df = work.store(
        items_df.join(
            endpoints_df.dropDuplicates(["node"]).hint("shuffle_hash"), "node"
        )
    )
    return get_duplicate_rows(linked_df, ["component"], ["node"], **aggregations)
