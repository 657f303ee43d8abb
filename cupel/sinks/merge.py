"""Idempotent appends, upserts and merges that read only the affected partitions.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.joins import lookup_join
from cupel.operators.pruning import build_key_range_filter
from cupel.operators.ranking import last_per_key
from cupel.sinks.table import Partition, Table
from cupel.sources import filesystem

_PUBLISHING = "publishing"
_PUBLISHED = "published"


def append_missing(
    table: Table, df: DataFrame, keys: Sequence[str] | None = None, prune: bool = True
) -> None:
    """Append the distinct rows not already in the table, using null-safe equality.

    Rows are matched on ``keys`` (default: all columns); rows with equal keys must be exact
    duplicates. Partition pruning takes an extra pass over ``df``, so disable ``prune`` when a full
    table scan is cheaper.
    """
    keys = list(keys or df.columns)
    missing_df = df.distinct()
    if table.exists():
        if prune:
            existing_df = table.read_partitions(table.partitions_of(df), df.schema)
        else:
            existing_df = table.read(df.schema)
        missing_df = lookup_join(
            missing_df, existing_df.select(*keys), keys, "left_anti"
        )
    table.append(missing_df)


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    least: Sequence[str] = (),
) -> None:
    """Upsert ``df``, keeping the last row per key by ``order`` across existing and incoming rows.

    Columns in ``least`` retain the minimum value ever seen for the key. Merges are idempotent and
    order-independent.

    If the partition columns are not all in ``keys``, each key stays in the partition it was first
    written to. Locating that partition scans the key columns of files whose key range overlaps
    the incoming keys, and requires non-null keys.
    """
    if set(table.partition_by) <= set(keys):
        merge_partitions(
            table, df, lambda combined_df: last_per_key(combined_df, keys, order, least)
        )
        return

    def tag_partition(input_df: DataFrame, is_new: bool) -> DataFrame:
        return input_df.withColumn(
            "_home", F.struct(F.lit(is_new), *table.partition_by)
        )

    def deduplicate(combined_df: DataFrame) -> DataFrame:
        original_partition = {name: F.col("_home")[name] for name in table.partition_by}
        return (
            last_per_key(combined_df, keys, order, [*least, "_home"])
            .withColumns(original_partition)
            .drop("_home")
        )

    incoming_df = tag_partition(df, is_new=True)
    recover_interrupted_rewrite(table, df.schema)
    if not table.exists():
        table.overwrite(deduplicate(incoming_df))
        return
    candidates_df = table.read(df.schema).where(build_key_range_filter(df, keys[0]))
    matched_df = candidates_df.join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    affected_df = table.read_partitions(
        table.partitions_of(matched_df.unionByName(df)), df.schema
    )
    rewrite_partitions(
        table,
        deduplicate(tag_partition(affected_df, is_new=False).unionByName(incoming_df)),
    )


def merge_partitions(
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    partitions: Sequence[Partition] | None = None,
) -> None:
    """Merge ``df`` into the partitions it affects; pass them as ``partitions`` if already known.

    ``merge_fn`` receives the union of existing and incoming rows and returns the new partition
    contents. The merge is idempotent as long as duplicate input rows do not change that result.
    """
    recover_interrupted_rewrite(table, df.schema)
    if not table.exists():
        table.overwrite(merge_fn(df))
        return
    existing_df = table.read_partitions(
        partitions or table.partitions_of(df), df.schema
    )
    rewrite_partitions(table, merge_fn(existing_df.unionByName(df)))


def recover_interrupted_rewrite(table: Table, schema: StructType) -> None:
    """Complete an interrupted ``rewrite_partitions``. Call before reading for the next rewrite."""
    if filesystem.read_marker(table.spark, _get_state_path(table)) == _PUBLISHING:
        _publish(table, schema)


def rewrite_partitions(table: Table, df: DataFrame) -> None:
    """Overwrite partitions with ``df``, which was derived from those same partitions.

    Spark's partition overwrite is not atomic, so an interruption could lose the only copy of some
    rows. The data is therefore staged in ``<path>_redo`` first, which lets the next merge complete
    an interrupted overwrite.
    """
    _get_redo_table(table).overwrite(df)
    filesystem.write_line(table.spark, _get_state_path(table), _PUBLISHING)
    _publish(table, df.schema)


def _publish(table: Table, schema: StructType) -> None:
    table.replace_partitions(_get_redo_table(table).read(schema))
    filesystem.write_line(table.spark, _get_state_path(table), _PUBLISHED)


def _get_redo_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path.rstrip('/')}_redo")


def _get_state_path(table: Table) -> str:
    return f"{_get_redo_table(table).path}/_state"
