"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a lookup table of any size.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
    directly from a shuffle. A table just grouped by the join key does not, because Spark reuses its
    partitioning. A no-op concat on the first key column, which must be a string, forces a separate
    shuffle, whose runtime size also tells Spark whether the table is small enough to broadcast.
    """
    first_key, *other_keys = [join_key] if isinstance(join_key, str) else join_key
    key_aliases = {name: f"_looked_up_{name}" for name in (first_key, *other_keys)}
    conditions = [col(first_key) == concat(key_aliases[first_key], lit(""))]
    conditions += [col(name) == col(key_aliases[name]) for name in other_keys]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
