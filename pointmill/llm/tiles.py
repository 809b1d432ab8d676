"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tiles.

A group's members have one of three roles. *Core* members are already known to be connected, so
they need not be compared with each other. *Rim* members are compared with all members. *Visitors*
belong to other groups and are compared only with core and rim members. The members of each role
are hash-partitioned into blocks, and a tile is a pair of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions.columns import alias_columns

CORE, RIM, VISITOR = range(3)

TILE_KEY = ["left_block", "right_block"]


def tile_columns(block: Column, other_block: Column) -> list[Column]:
    """Return the tile key for a member's block and another block, plus the member's side flags.

    When a block is paired with itself, both `on_left` and `on_right` are true.
    """
    return alias_columns(
        left_block=F.least(block, other_block),
        right_block=F.greatest(block, other_block),
        on_left=block <= other_block,
        on_right=block >= other_block,
    )


def replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to its tiles, so that every required pair shares exactly one tile.

    `members` must have `node`, `role`, and the per-group counts `n_core`, `n_rim` and `n_visitors`.
    The result adds the columns from `tile_columns`.
    """

    def num_blocks(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / block_size)

    def assign_block(first_block: Column, count_col: str) -> Column:
        return first_block + F.pmod(F.xxhash64("node"), num_blocks(count_col))

    def block_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    first_rim_block = num_blocks("n_core")
    first_visitor_block = first_rim_block + num_blocks("n_rim")
    total_blocks = first_visitor_block + num_blocks("n_visitors")
    role = F.col("role")
    block = (
        F.when(role == CORE, assign_block(F.lit(0), "n_core"))
        .when(role == RIM, assign_block(first_rim_block, "n_rim"))
        .otherwise(assign_block(first_visitor_block, "n_visitors"))
    )
    other_blocks = block_range(
        F.when(role == CORE, first_rim_block).otherwise(0),
        F.when(role == VISITOR, first_visitor_block).otherwise(total_blocks),
    )
    replicated = members.withColumn("other_block", F.explode(other_blocks))
    return replicated.select(
        *members.columns, *tile_columns(block, F.col("other_block"))
    )
