"""Track the completed steps of a long run so that a restart can skip them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cupel.sources import filesystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunJournal:
    """Record each completed step of a run as a marker file in ``folder``.

    Give each run its own folder and reuse it only to resume that run. Without a folder, no progress
    is saved and a restart reruns every step, which takes longer but produces the same tables.
    """

    spark: SparkSession
    folder: str | None = None

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless this run has already completed ``step``."""
        if self.folder and filesystem.exists(self.spark, f"{self.folder}/{step}"):
            log.info("Step %s is already done", step)
            return
        action()
        if self.folder:
            filesystem.write_line(self.spark, f"{self.folder}/{step}", "done")
