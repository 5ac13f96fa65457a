"""Tile pairwise comparisons to bound task size for any group, and reduce matches to few edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starwright.llm.groups import with_group_aggregates

TILE_KEY = ("group", "left_slice", "right_slice")


def slice_count(condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of slices needed by rows matching ``condition``.

    A row's ``load`` is the fraction of a slice it occupies, capped at 1.
    """
    return ceil(F.sum(when(lit(condition), least("load", lit(1.0)))))


def replicate_to_tiles(members: DataFrame, id_column: str) -> DataFrame:
    """Replicate rows so that every ``left``/``right`` pair within a ``group`` shares a tile.

    A tile pairs one left slice with one right slice of a group and is keyed by ``TILE_KEY``. In the
    result, ``left`` and ``right`` flag which side of the tile a row is on; it may be on both.
    """
    id_hash = xxhash64(id_column)
    left_slice, right_slice = (
        pmod(id_hash, col(f"{side}_slices")) for side in ("left", "right")
    )

    def build_side_tiles(side: str, other_side: str) -> Column:
        def build_tile(other_slice: Column) -> Column:
            left, right = (
                (left_slice, other_slice)
                if side == "left"
                else (other_slice, right_slice)
            )
            return struct(left.alias("left_slice"), right.alias("right_slice"))

        side_tiles = transform(
            sequence(lit(0), col(f"{other_side}_slices") - 1), build_tile
        )
        return when(col(side), side_tiles).otherwise(array())

    tiles = array_union(
        build_side_tiles("left", other_side="right"),
        build_side_tiles("right", other_side="left"),
    )
    slice_counts = (
        slice_count(col(side)).alias(f"{side}_slices") for side in ("left", "right")
    )
    has_pairs = "size > 1 AND left_slices > 0 AND right_slices > 0"
    members_with_counts = with_group_aggregates(
        members, "group", *slice_counts, having=has_pairs
    )
    return members_with_counts.select("*", inline(tiles)).select(
        *TILE_KEY,
        id_column,
        (col("left") & (col("left_slice") == left_slice)).alias("left"),
        (col("right") & (col("right_slice") == right_slice)).alias("right"),
    )


def find_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component.

    ``src`` and ``dst`` hold the edge endpoints as row indices within the tile.
    """
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
