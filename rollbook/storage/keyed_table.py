"""Upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.keyed import last_row_per_key
from rollbook.storage.filesystem import (
    is_done,
    join,
    mark_done,
    list_subfolders,
    unique_name,
)

MergeFunction = Callable[[DataFrame], DataFrame]


def make_keep_latest_merge(
    keys: Sequence[str], order_by: Sequence[str]
) -> MergeFunction:
    return lambda df: last_row_per_key(df, keys, order_by)


class _Part(NamedTuple):
    """A folder containing the merged rows of versions ``first`` through ``last``."""

    path: str
    last: int
    first: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts versioned from 0.

    ``merge`` reduces rows to one per key and must be associative. Each upsert writes only its own rows to a
    new folder, and reads merge the folders. Tiered compaction limits the folder count: every
    ``fold_every``-th upsert compacts the preceding upserts, every ``fold_every``-th compaction merges the
    preceding compactions, and so on. Each row is therefore rewritten only a logarithmic number of times.

    A folder is committed by its completion marker, so an interrupted write leaves the table unchanged and
    retrying a committed upsert is a no-op. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction
    fold_every: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.last for part in self._live_parts()), default=-1)

    def read(self) -> DataFrame:
        parts = self._live_parts()
        return self.merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def upsert(self, df: DataFrame, version: int, one_per_key: bool = False) -> bool:
        """Upsert ``df`` as ``version``, or return False if the table is already at or past that version.

        Missing columns are filled with nulls. Set ``one_per_key`` for deduplicated input to skip the shuffle
        when no compaction is due.
        """
        parts = self._live_parts()
        if any(part.last >= version for part in parts):
            return False
        compaction_span = 1
        while (version + 1) % (compaction_span * self.fold_every) == 0:
            compaction_span *= self.fold_every
        parts_to_compact = [
            part for part in parts if part.first > version - compaction_span
        ]

        df = df.to(StructType.fromDDL(self.schema))
        if parts_to_compact or not one_per_key:
            df = self.merge(
                df.unionByName(self._scan(parts_to_compact)) if parts_to_compact else df
            )
        first_version = min((part.first for part in parts_to_compact), default=version)
        folder = join(self.path, f"{version:012d}-{first_version:012d}-{unique_name()}")
        df.write.parquet(folder)
        mark_done(self.spark, folder)
        return True

    def superseded_folders(self) -> list[str]:
        """Return committed folders that are no longer read, for a retention policy to archive or delete."""
        live_parts = self._live_parts()
        return [
            part.path
            for part in self._parts()
            if part not in live_parts and is_done(self.spark, part.path)
        ]

    def _parts(self) -> list[_Part]:
        matches = (
            re.fullmatch(r".*/(\d{12})-(\d{12})-[^/]+", path)
            for path in list_subfolders(self.spark, self.path)
        )
        return [
            _Part(match[0], int(match[1]), int(match[2])) for match in matches if match
        ]

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in reversed(self._parts()):
            if (not live_parts or part.last < live_parts[-1].first) and is_done(
                self.spark, part.path
            ):
                live_parts.append(part)
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )
