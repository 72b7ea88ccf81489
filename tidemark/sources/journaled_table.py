"""A keyed merge-on-read table for frequent small upserts, whose cost scales with update size rather than table size.

Updates are appended to a journal alongside the base table and merged by key at read time. The journal is compacted
once it reaches half the base table's size, which keeps total rewrite cost proportional to the data ingested.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.sources.files import Files
from tidemark.sources.stored_table import StoredTable, by_bucket

_JOURNAL, _FOLDED = "_journal", "_FOLDED"
_COMPACTION_THRESHOLD_RATIO = 0.5


@dataclass(frozen=True)
class JournaledTable:
    """A merge-on-read table. ``resolve`` must reduce versions to one row per key, unaffected by order or duplicates."""

    stored: StoredTable
    resolve: Callable[[DataFrame], DataFrame]

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to ``partitions``."""
        base_df = self.stored.read(partitions)
        journal = self._journal()
        if journal.is_empty():
            return base_df
        updates_df = journal.read()
        if partitions is not None:
            updates_df = updates_df.where(self.stored.partition().isin(partitions))
        unmatched_df, matched_df = (
            base_df.join(updates_df, list(self.stored.key), how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched_df.unionByName(
            self.resolve(matched_df.unionByName(updates_df))
        ).select(*base_df.columns)

    def update(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` into the table. This operation is idempotent."""
        self.recover()
        if self.stored.is_empty():
            self.stored.append(self.resolve(updates_df))
            return
        journal = self._journal()
        journal.append(self.resolve(updates_df))
        if journal.size() >= _COMPACTION_THRESHOLD_RATIO * self.stored.size():
            self.fold()

    def fold(self) -> None:
        """Compact the journal into the base table, so other tools can read it directly, and start a new journal."""
        journal = self._journal()
        self.stored.merge(journal.read_for_update(), self.resolve)
        Files(journal.spark, journal.path).touch(f"{journal.path}/{_FOLDED}")

    def recover(self) -> None:
        """Complete any pending commits left by an interrupted writer."""
        self.stored.recover()
        self._journal().recover()

    def _journal(self) -> StoredTable:
        """Return the current numbered journal. It has a single partition so that a small update writes one file."""
        journal_dir = f"{self.stored.path}/{_JOURNAL}"
        sequence_number = len(
            Files(self.stored.spark, journal_dir).find(journal_dir, f"*/{_FOLDED}")
        )
        return replace(
            self.stored,
            path=f"{journal_dir}/{sequence_number}",
            levels=[by_bucket(self.stored.key[0], 1)],
        )
