"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cupel.execution import checkpoint
from cupel.operators.cleaning import all_not_null
from cupel.operators.shaping import union_widening

MAX_SALTED_KEYS = 10_000
MAX_SALTS = 1_024


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key of ``df`` across tasks, but only if both sides
    come directly from a shuffle and nothing downstream depends on the join's partitioning. A plain
    join with an aggregate on the same keys meets neither condition. The null-safe comparison hashes
    differently from a grouping, so this join always gets its own shuffles and can be split.
    Spark still broadcasts the lookup if its measured size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def id_join(df: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join like ``lookup_join`` on a single non-null key, for jobs that run many small joins.

    A lookup broadcast on a null-safe key takes a full memory page, up to 64 MB, on every executor,
    regardless of its row count. A broadcast on a single integer key takes only the memory it needs.
    Comparing the bitwise complements of the keys still gives the join its own shuffles.
    """
    if not all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (df, lookup)
    ):
        return lookup_join(df, lookup, [key], how)
    key_alias = f"_lookup_{key}"
    join_condition = F.bitwise_not(key) == F.bitwise_not(key_alias)
    return df.join(lookup.withColumnRenamed(key, key_alias), join_condition, how).drop(
        key_alias
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = 500,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a many-to-many left or inner join, salting the hot keys.

    A key that repeats on both sides has small input and huge output, so AQE, which detects skew by
    input size, misses it. This join distributes the left rows of each hot key across several salts
    and replicates its right rows to each. Only the hashes of the ``MAX_SALTED_KEYS`` most frequent
    keys are broadcast. The rest join unsalted, and the result is the same either way.

    Salts are assigned by row position so that exact duplicates are distributed too. A retried task
    must therefore see ``left`` in the same order: pass materialized data, or a projection of it.
    If the rows of a key differ in some columns, pass those as ``dealt_by`` to salt on them instead.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    salts_per_key = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)
    ).alias("_salts")
    frequent_keys = left.groupBy(key_hash).count().where(F.col("count") > rows_per_salt)
    top_keys = frequent_keys.orderBy(F.desc("count"), "_key").limit(MAX_SALTED_KEYS)
    hot_keys = checkpoint(top_keys.select("_key", salts_per_key))
    if hot_keys.isEmpty():
        return left.join(right, list(keys), how)

    # An explicit partition count stops AQE from coalescing the small salted partitions.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        salted = with_salt_counts.withColumn("_salt", salt).withColumn(
            "_slot", F.xxhash64("_key", "_salt")
        )
        return salted.drop("_key", "_salts", "_salt").repartition(n_partitions, "_slot")

    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*dealt_by or [F.monotonically_increasing_id()])
    salted_left = repartition_by_salt(left, F.pmod(row_hash, n_salts))
    replicated_right = repartition_by_salt(
        right.where(all_not_null(*keys)), F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    key_aliases = {name: f"_right_{name}" for name in (*keys, "_slot")}
    # Express key equality as a range predicate so that Spark does not reshuffle on the keys.
    key_conditions = [
        F.col(key).between(F.col(key_aliases[key]), F.col(key_aliases[key]))
        for key in keys
    ]
    join_condition = [F.col("_slot") == F.col(key_aliases["_slot"]), *key_conditions]
    joined = salted_left.join(
        replicated_right.withColumnsRenamed(key_aliases), join_condition, how
    )
    return joined.drop("_slot", *key_aliases.values())


def full_outer_first(
    tables: Mapping[str, DataFrame], keys: Sequence[str], order_by: str
) -> DataFrame:
    """Full outer join any number of tables, keeping each one's first row per key by ``order_by``.

    The result has the keys and one struct column per table, null where the table lacks the key,
    so columns of the same name cannot collide. Deduplicating and then joining would shuffle every
    table twice; a union followed by an aggregation does both in one shuffle, after partial
    aggregation has reduced each task's rows to one per key.
    """
    unioned = union_widening(
        df.select(
            *keys, F.struct(order_by, *df.drop(*keys, order_by).columns).alias(name)
        )
        for name, df in tables.items()
    )
    return unioned.groupBy(*keys).agg(*(F.min(name).alias(name) for name in tables))
