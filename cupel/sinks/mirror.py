"""Sync a warehouse table with a lake table by reloading only the slices that differ."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.sinks.warehouse import Warehouse, WarehouseTable
from cupel.sources.schemas import INT, LONG, struct_type

log = logging.getLogger(__name__)

_CHECKSUM_AGGREGATES = {
    "n_rows": ("COUNT", "row_hash"),
    "hash_sum": ("SUM", "row_hash"),
}


@dataclass(frozen=True)
class WarehouseMirror:
    """A warehouse replica: its name, schema and the SQL expression for each row's slice ID.

    Every row is loaded with a ``load_slice`` and a ``row_hash``, so the warehouse can compute
    per-slice checksums without transferring rows. No other state is kept: an interrupted load
    simply shows up as a checksum mismatch.
    """

    name: str
    schema: StructType
    sliced_by: str

    def update(self, warehouse: Warehouse, df: DataFrame) -> set[int]:
        """Sync the mirror to match ``df``, including duplicates, and return the reloaded slices."""
        sliced_df = df.select(
            *self.schema.names,
            F.coalesce(F.expr(self.sliced_by).try_cast("int"), F.lit(-1)).alias(
                "load_slice"
            ),
            F.hash(F.to_json(F.struct(*self.schema.names)))
            .cast("long")
            .alias("row_hash"),
        )
        source_checksums = (
            sliced_df.groupBy("load_slice")
            .agg(F.count("*"), F.sum("row_hash"))
            .collect()
        )
        warehouse.create(self._table)
        target_checksums = warehouse.totals(self._table, _CHECKSUM_AGGREGATES).collect()
        stale_slices = {
            row.load_slice for row in set(source_checksums) ^ set(target_checksums)
        }
        if stale_slices:
            warehouse.load(sliced_df, self._table, stale_slices)
        log.info(
            "Reloaded %d of the %d slices of %s",
            len(stale_slices),
            len(source_checksums),
            self.name,
        )
        return stale_slices

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the mirrored table from the warehouse."""
        slices = [
            row.load_slice
            for row in warehouse.totals(self._table, _CHECKSUM_AGGREGATES).collect()
        ]
        return warehouse.read(self._table, slices).select(*self.schema.names)

    @property
    def _table(self) -> WarehouseTable:
        target_schema = StructType(
            [*self.schema, *struct_type(load_slice=INT, row_hash=LONG)]
        )
        return WarehouseTable(self.name, target_schema, "load_slice")
