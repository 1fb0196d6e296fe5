"""Tiled self-join for pairwise comparisons within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)


def generate_group_pairs(
    members: DataFrame, group_by: Sequence[str], distinct_by: str, members_per_tile: int
) -> DataFrame:
    """Return each unordered pair of group members that differ in `distinct_by` once, as structs `a` and `b`.

    `members` should be read directly from storage and must include the group's `size`. Members are hashed
    into tiles and each pair of tiles is a separate join key, which spreads a large group over many tasks.
    A filter on the result is pushed down into the join.
    """
    member = struct(
        *(column for column in members.columns if column not in (*group_by, "size"))
    )
    num_tiles = ceil(col("size") / members_per_tile)
    tile_id = pmod(xxhash64(member), num_tiles)
    high_tiles = explode(sequence(tile_id, num_tiles - 1))
    low_tiles = explode(sequence(lit(0), tile_id))
    left = members.select(
        *group_by, member.alias("a"), tile_id.alias("low"), high_tiles.alias("high")
    )
    right = members.select(
        *group_by, member.alias("b"), tile_id.alias("high"), low_tiles.alias("low")
    )
    pairs = left.join(right.hint("merge"), [*group_by, "low", "high"])
    a_value = col("a")[distinct_by]
    b_value = col("b")[distinct_by]
    return pairs.filter(
        (a_value < b_value) | ((a_value > b_value) & (col("low") < col("high")))
    ).drop("low", "high")
