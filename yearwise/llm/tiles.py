"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size.

The candidates for each ``pivot`` are hash-partitioned into blocks, and a tile is a pair of blocks.
Each tile emits only a spanning forest of its matches rather than all matching pairs.
"""

import itertools
import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from yearwise.llm.batches import Batches, blocks
from yearwise.llm.min_max_hash import NearDuplicateConfig
from yearwise.session import get_parallelism

# Bit flags: a tile compares its left members with its right members, and a member can be on both sides.
_LEFT, _RIGHT = 1, 2
_LINKS_PER_BATCH = 10_000


def block_count(config: NearDuplicateConfig) -> Column:
    """Return an aggregate of the members' total ``size`` in blocks, capping each member at one block."""
    return F.sum(least(col("size"), lit(config.tile_shingles))) / config.tile_shingles


def _assign_tiles(members: DataFrame, among_outsiders: bool) -> DataFrame:
    """Emit one row per member and ``tile`` of its block, with its ``side``. Inner blocks have negative IDs."""
    block = "if(outside, pmod(xxhash64(doc_id), outer_blocks), -1 - pmod(xxhash64(doc_id), inner_blocks))"
    last_block = "outer_blocks - 1" if among_outsiders else "-1"
    other_blocks = f"if(outside, sequence(-inner_blocks, {last_block}), sequence(0, outer_blocks - 1))"
    return members.selectExpr(
        "*", f"{block} AS block", f"explode({other_blocks}) AS other"
    ).selectExpr(
        "array(pivot, least(block, other), greatest(block, other)) AS tile",
        "doc_id",
        "component",
        f"if(block <= other, {_LEFT}, 0) + if(block >= other, {_RIGHT}, 0) AS side",
    )


def _tile_links(
    members: Sequence[tuple], config: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    """Yield the tile's matching pairs as edges, skipping pairs that are already connected."""
    _, ids, components, sides, sets = zip(*members)
    components = np.array(components)
    sides = np.array(sides)
    sizes = np.array([len(shingles) for shingles in sets])
    right_idx = np.flatnonzero(sides & _RIGHT)
    distinct, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    right_shingle_ids = shingle_ids[(sides & _RIGHT > 0).repeat(sizes)]
    right_starts = np.cumsum(sizes[right_idx]) - sizes[right_idx]
    for left in np.flatnonzero(sides & _LEFT):
        disconnected = components[right_idx] != components[left]
        if not disconnected.any():
            continue
        in_left = np.zeros(len(distinct), bool)
        in_left[sets[left]] = True
        overlap = np.add.reduceat(
            in_left.take(right_shingle_ids), right_starts, dtype=np.int64
        )
        matches = right_idx[
            disconnected
            & config.reached(overlap, sizes[left] + sizes[right_idx] - overlap)
        ]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        yield from ((ids[right], ids[left]) for right in matches[first_idx])
        components[np.isin(components, matched_components)] = components[left]


def confirm_links(
    members: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    among_outsiders: bool,
) -> DataFrame:
    """Compare each pivot's ``outside`` members with its inner members and return verified edges as ID pairs.

    If ``among_outsiders`` is set, ``outside`` members are also compared with each other. The two groups
    are partitioned into ``outer_blocks`` and ``inner_blocks``. Members of the same ``component`` are
    already connected. ``texts`` provides the ``data`` for each ``doc_id``.
    """

    def add_shingles(batches: Batches) -> Iterator[tuple]:
        for block in blocks(batches):
            *columns, data = block.to_pydict().values()
            yield from (
                member
                for member in zip(*columns, config.shingle_sets(data))
                if len(member[-1])
            )

    def find_edges(batches: Batches) -> Batches:
        tiles = itertools.groupby(add_shingles(batches), operator.itemgetter(0))
        edges = (edge for _, tile in tiles for edge in _tile_links(list(tile), config))
        while chunk := list(itertools.islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), ["node", "parent"])

    return (
        texts.join(
            _assign_tiles(members, among_outsiders).hint("shuffle_hash"), "doc_id"
        )
        .select("tile", "doc_id", "component", "side", "data")
        .repartition(get_parallelism(members.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "node long, parent long")
    )
