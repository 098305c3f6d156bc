"""Join and union helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook.functions.predicates import all_not_null
from rollbook.operators.partitions import estimate_partitions
from rollbook.session import shuffle_partitions

MAX_SALTED_KEYS = 1_000
ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 8


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys anywhere in the plan.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An input that was just grouped or joined
    on ``key``, or a subsequent ``groupBy`` on it, silently disables this. Adding a hash to the join
    key forces dedicated shuffles and gives the sorts a selective leading column. The result is
    equivalent to ``left.join(right, key, how)``.

    For non-inner joins only ``left`` can be split, so pass the skewed table as ``left``.

    Raises:
        TypeError: A key column's type differs between sides, so equal values would hash differently.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"key {name} is both {left_types[name]} and {right_types[name]}"
            )
    key_hash = xxhash64(*key)
    return (
        left.withColumn("_route", key_hash)
        .join(right.withColumn("_route", key_hash), ["_route", *key], how)
        .drop("_route")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    sizes: DataFrame,
    size: str,
    spread_by: Sequence[str],
    max_keys: int = MAX_SALTED_KEYS,
) -> DataFrame:
    """Inner-join with salting to distribute the hottest keys of ``facts`` across partitions.

    When AQE splits a skewed partition, every split rereads the whole matching partition of the
    other side. Salting replicates only the hot key's ``lookup`` rows, at most once per thousand
    fact rows. Any key outside the hottest ``max_keys`` has less than ``1 / max_keys`` of the fact
    rows. The partition count scales with ``facts``, keeping partition size bounded.

    Args:
        sizes: The fact row count per key, in column ``size``.
        size: The row count column. ``lookup`` must also contain it, with the same values. It is
            dropped from the result.
        spread_by: Columns of ``facts`` hashed to derive the salt. They should vary within a key.
    """
    num_partitions = estimate_partitions(facts)
    salted_key = [*key, "_salt"]
    max_salts = SALTS_PER_PARTITION * max(
        num_partitions, shuffle_partitions(facts.sparkSession)
    )
    num_salts = expr(f"least(ceil(coalesce({size}, 1) / {ROWS_PER_SALT}), {max_salts})")
    hot_keys = (
        sizes.filter(col(size) > ROWS_PER_SALT).orderBy(desc(size)).limit(max_keys)
    )
    salted_facts = facts.join(broadcast(hot_keys), list(key), "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: broadcasting a moderately sized ``facts`` would defeat the salting.
    joined = salted_facts.repartition(num_partitions, *salted_key).join(
        replicated_lookup.repartition(num_partitions, *salted_key).hint("merge"),
        salted_key,
    )
    return joined.drop("_salt", size)


def repartition_with_salt(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], *, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both tables by ``key`` and a new ``_salt`` column.

    Hot keys are salted as in :func:`salted_join`, with their ``lookup`` rows replicated for each
    salt. Either table can then be grouped, and the two joined, by ``key`` and ``_salt`` without
    another shuffle. Fact rows with a null in their key never match and can go to any partition.
    """
    num_partitions = estimate_partitions(facts, lookup)
    salted_key = [*key, "_salt"]
    required_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(SALTS_PER_PARTITION * num_partitions)
    )
    key_counts = facts.groupBy(*key).count().filter(col("count") > ROWS_PER_SALT)
    hot_keys = key_counts.orderBy(desc("count"), *key).limit(MAX_SALTED_KEYS)
    hot_keys = broadcast(hot_keys.select(*key, required_salts.alias("_salts")))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, list(key), "left").select(
            *df.columns, salt.alias("_salt")
        )
        return salted.repartition(num_partitions, *salted_key)

    num_salts = coalesce("_salts", lit(1))
    num_fact_salts = when(all_not_null(*key), num_salts).otherwise(
        SALTS_PER_PARTITION * num_partitions
    )
    return (
        salt_and_repartition(facts, pmod(xxhash64(*spread_by), num_fact_salts)),
        salt_and_repartition(lookup, explode(sequence(lit(0), num_salts - 1))),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup`` by broadcast, falling back to salting if it is too large.

    AQE would leave a hot key in one task for up to 256 MB of compressed rows. The fallback passes
    both tables through :func:`repartition_with_salt` instead, which reads ``facts`` twice.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(key), "left")
    facts, lookup = repartition_with_salt(facts, lookup, key, spread_by=spread_by)
    return facts.join(lookup.hint("merge"), [*key, "_salt"], "left").drop("_salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a ``groupBy`` can replace an outer join of several aggregates. It shuffles
    once and pre-aggregates hot keys on the map side.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
