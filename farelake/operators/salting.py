"""Joins that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.sizing import is_small
from farelake.session import get_shuffle_partitions
from farelake.sources.scratch import materialize_with_metrics

_SALTS_PER_PARTITION = 4
_SAMPLES_PER_PARTITION = 200
_MAX_HOT_PARTNERS = 100_000


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    either_side: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` with a `table` of any size. Join key types must match.

    A small table is broadcast. Otherwise rows with hot keys, including exact duplicates, avoid the
    shuffle by broadcasting only their matches in `table`, while all other rows use a shuffle join.
    If there are too many matches to broadcast, the hot keys are salted.

    `how` is as for `salted_join`. Set `either_side` (inner joins only) if `table` may be skewed
    too. Both sides are read several times, so they should be stored tables or cheap views of them.
    """
    keys = list(keys)
    if is_small(table):
        return rows.join(F.broadcast(table), keys, how)

    def join_unskewed(unskewed: DataFrame) -> DataFrame:
        joined = unskewed.join(table, keys, how)
        return (
            skew_join(table, unskewed, keys).select(joined.columns)
            if either_side
            else joined
        )

    hot_hashes = _find_hot_key_hashes(rows, keys)
    if not hot_hashes:
        return join_unskewed(rows)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_matches, metrics = materialize_with_metrics(
        table.filter(is_hot), "hot-partners"
    )
    if metrics["rows"] <= _MAX_HOT_PARTNERS:
        hot_joined = rows.filter(is_hot).join(F.broadcast(hot_matches), keys, how)
    else:
        hot_joined = salted_join(rows.filter(is_hot), hot_matches, keys, ["*"], how)
    return hot_joined.unionByName(join_unskewed(rows.filter(~is_hot)))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` with `table` on `keys`, salting each key with a hash of `salt_cols`.

    A row of `table` is replicated only for the salts that occur with its key, so a rare key costs
    one copy and a hot key spreads across all partitions. Neither broadcasts nor adaptive execution
    are needed. Rows with equal `keys` and `salt_cols` share a partition, so pre-aggregate them.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. `rows` is read twice.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys larger than an average partition, so at most about one per partition.

    Key frequencies are estimated from a sample. Misclassifying a key cannot change the join result.
    """
    row_count = rows.count()
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * num_partitions / (row_count + 1))
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy("hash")
        .count()
        .filter(F.col("count") > row_count * fraction / num_partitions)
    )
    return [row.hash for row in hot_keys.collect()]
