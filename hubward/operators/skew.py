"""Salt skewed join keys to bound the number of rows that any key sends to one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.operators.sizing import broadcast_if_small, is_small, materialize_small
from hubward.settings import HOT_KEY_ROWS

SALT_COLUMNS = ["_left_part", "_right_part"]


@dataclass(frozen=True)
class SaltedTables:
    """Two salted tables whose join on ``keys`` yields the same matches as the unsalted join."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    left_is_split: bool = False
    right_is_split: bool = False


def _add_salt(
    table: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Hash each row to a salt bucket on its side, and replicate it across the other side's buckets."""
    return table.join(hot_keys, keys, "left").select(
        *table.columns,
        F.pmod(F.xxhash64(*table.columns), F.expr(f"nvl(_{side}_parts, 1)")).alias(
            f"_{side}_part"
        ),
        F.expr(
            f"explode(sequence(0, nvl(_{other_side}_parts, 1) - 1)) AS _{other_side}_part"
        ),
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    split_right: bool = True,
    known_rows: int | None = None,
) -> SaltedTables:
    """Count rows per key and split keys above ``max_rows`` into salt buckets of about that size.

    The salt is a hash of the row, so a retried task sends each row to the same bucket.
    Without ``split_right``, every left bucket sees all right rows for its key, as outer and anti
    joins require. ``known_rows`` is an upper bound on rows per key; counting is skipped if it is
    within ``max_rows``.
    """
    keys = list(keys)
    if known_rows is not None and known_rows <= max_rows:
        return SaltedTables(left, right, keys)
    key_rows = left.select(*keys, F.expr("true AS _is_left"))
    if split_right:
        key_rows = key_rows.union(right.select(*keys, F.lit(False)))
    bucket_counts = key_rows.groupBy(*keys).agg(
        F.expr(f"greatest(ceil(count_if(_is_left) / {max_rows}), 1) AS _left_parts"),
        F.expr(
            f"greatest(ceil(count_if(NOT _is_left) / {max_rows}), 1) AS _right_parts"
        ),
    )
    hot_keys, n_hot_keys = materialize_small(
        bucket_counts.filter("_left_parts > 1 OR _right_parts > 1")
    )
    if not n_hot_keys:
        return SaltedTables(left, right, keys)
    is_split = [
        not hot_keys.filter(f"_{side}_parts > 1").isEmpty()
        for side in ("left", "right")
    ]
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    return SaltedTables(
        _add_salt(left, hot_keys, keys, "left", "right"),
        _add_salt(right, hot_keys, keys, "right", "left"),
        keys + SALT_COLUMNS,
        *is_split,
    )


def lookup_join(
    table: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``table`` of distinct rows to a lookup table with few rows per key.

    The lookup table is broadcast if ``lookup_rows`` shows it is small. Otherwise hot keys are salted.
    """
    if lookup_rows is not None and is_small(lookup, lookup_rows):
        return table.join(F.broadcast(lookup), list(keys), how)
    salted = salt_hot_keys(
        table, lookup, keys, HOT_KEY_ROWS.of(table), split_right=False
    )
    return salted.left.join(salted.right, salted.keys, how).drop(*SALT_COLUMNS)


def partitioned_cross_join(
    left: DataFrame, right: DataFrame, right_rows: int
) -> DataFrame:
    """Cross join ``left`` with ``right_rows`` distinct rows, for results that need every pair.

    ``right`` is hashed into small buckets, and each left row is replicated once per bucket.
    """
    n_buckets = right_rows // math.isqrt(HOT_KEY_ROWS.of(left)) + 1
    replicated = left.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    bucketed = right.withColumn(
        "_part", F.pmod(F.hash(*right.columns), F.lit(n_buckets))
    )
    return lookup_join(replicated, bucketed, ["_part"], lookup_rows=right_rows).drop(
        "_part"
    )
