"""Snapshot cache: versioned writes, part compaction and folder retention.

Each version stores the newly fetched schools and merges in older parts that are small or mostly superseded.
Each school is therefore rewritten a logarithmic number of times, and readers open only a few folders regardless of
history length. A cache supports one writer at a time.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.diff import combined_digest
from rollbook.operators.joins import lookup_join
from rollbook.session import run_concurrently
from rollbook.sources.crawl import crawl
from rollbook.sources.journal import JOURNAL_LABEL, Journal
from rollbook.sources.service import ReplySource
from rollbook.sources.snapshot import (
    BUCKETED_TABLES,
    DIGESTS,
    LAYOUT,
    MANIFEST,
    ReplyEntityTables,
    SnapshotLayout,
    SnapshotPart,
    Snapshot,
    get_bucket_keys,
)
from rollbook.storage.bucketed import write_bucketed
from rollbook.storage.filesystem import (
    ManagedFolder,
    ensure_folder,
    is_done,
    is_file,
    join,
    mark_done,
    list_subfolders,
)
from rollbook.storage.notices import write_notices

# Retain the previous snapshot for diffing against the latest, and for jobs that are still reading it.
RETAINED_SNAPSHOTS = 2
MAX_PARTS = 8
# Caps the list of superseded schools used to filter a part. A part that would exceed it is rewritten.
MOST_SUPERSEDED = 50_000
FEWEST_BUCKETS, REPLIES_PER_BUCKET = 4, 2_000_000

_VERSIONS, _JOURNALS = "snapshots", "crawls"


def list_snapshots(
    spark: SparkSession, cache_dir: str, newest: int | None = None
) -> list[Snapshot]:
    """List a cache's committed snapshots, oldest first, optionally limited to the last ``newest`` versions."""
    folders = reversed(list_subfolders(spark, join(cache_dir, _VERSIONS)))
    committed = (
        folder
        for folder in folders
        if is_done(spark, folder) and is_file(spark, join(folder, LAYOUT))
    )
    return [Snapshot(spark, folder) for folder in islice(committed, newest)][::-1]


def select_retained_parts(
    parts: Sequence[SnapshotPart], reply_count: int
) -> list[SnapshotPart]:
    """Select the parts to leave in place when writing a version of ``reply_count`` replies. The rest are compacted.

    Mostly superseded parts are compacted first. The smallest remaining part is then merged in for as long as doing
    so at least doubles the size of the part holding its schools, or the part count would exceed ``MAX_PARTS``.
    """
    retained = sorted(
        (part for part in parts if 2 * part.live > part.stored),
        key=lambda part: -part.live,
    )
    merged_size = reply_count + sum(part.live for part in parts if part not in retained)
    while retained and (retained[-1].live <= merged_size or len(retained) >= MAX_PARTS):
        merged_size += retained.pop().live
    return retained


class SnapshotCache:
    """Manages a snapshot cache folder for a single run.

    After each refresh, it deletes the versions and journals it created that the latest ``keep`` snapshots no longer
    need. Folders written by other runs are never deleted; ``folders`` reports which of them are safe to remove.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep: int = RETAINED_SNAPSHOTS
    ):
        if keep < 1:
            raise ValueError("at least the newest snapshot is kept")
        self._spark = spark
        self._folder = str(folder)
        self._keep = keep
        self._own: dict[str, ManagedFolder] = {}

    def newest(self) -> Snapshot | None:
        return next(iter(list_snapshots(self._spark, self._folder, newest=1)), None)

    def refresh(self, source: ReplySource, reload: bool = False) -> Snapshot:
        """Fetch the source's uncached schools, or all of them if ``reload`` is set, and return the latest snapshot.

        Each school is stored atomically and keeps its previous records if its new pull is incomplete. An
        interrupted crawl is resumed if the source allows it.
        """
        ensure_folder(self._spark, self._folder)
        snapshot, pulls = self.newest(), source.pulls()
        if snapshot and not reload:
            pulls = lookup_join(pulls, snapshot.schools(), ["school_id"], "left_anti")
            if pulls.isEmpty():
                return snapshot

        if journal := Journal.unfinished(
            self._spark, join(self._folder, _JOURNALS), source.resume_within
        ):
            pulls = journal.continued(pulls)
        else:
            journal = Journal(self._spark, self._new_folder(_JOURNALS, JOURNAL_LABEL))
        crawl_result = crawl(source, pulls, journal.folder)
        updates, _ = run_concurrently(
            self._spark,
            lambda: ReplyEntityTables.of(crawl_result),
            lambda: write_notices(
                [crawl_result.pull_notices(), crawl_result.request_notices()],
                self._folder,
            ),
        )
        if not snapshot or not updates.replies.isEmpty():
            snapshot = self.store(updates)
        journal.close()
        self.free()
        return snapshot

    def store(self, updates: ReplyEntityTables) -> Snapshot:
        """Upsert the schools in ``updates`` as a new version, committed only after all its tables are written."""
        previous = self.newest()
        reply_count = updates.replies.count()
        folder = self._new_folder(_VERSIONS, "version")
        version = posixpath.basename(folder)
        previous_parts = previous.layout.parts if previous else []
        retained, compacted_reply_count = (
            _plan_compaction(previous, updates.schools(), reply_count)
            if previous
            else ([], 0)
        )
        parts_to_compact = [
            part
            for part in previous_parts
            if part.version not in {p.version for p in retained}
        ]
        size = reply_count + compacted_reply_count
        # All parts must share the same bucket count, so it is only recomputed on a full rewrite.
        bucket_count = (
            previous.layout.buckets
            if retained
            else max(FEWEST_BUCKETS, math.ceil(size / REPLIES_PER_BUCKET))
        )

        def exclude_updated_schools(df: DataFrame) -> DataFrame:
            return lookup_join(df, updates.schools(), ["school_id"], "left_anti")

        def write_table(name: str) -> None:
            df = updates.digests() if name == DIGESTS else updates.table(name)
            if compacted_reply_count:
                df = df.unionByName(
                    exclude_updated_schools(previous.live_rows(name, parts_to_compact))
                )
            write_bucketed(df, join(folder, name), get_bucket_keys(name), bucket_count)

        def write_manifest() -> dict[str, str]:
            entries = updates.manifest().withColumn("version", F.lit(version))
            if previous:
                version_map = {part.version: version for part in parts_to_compact}
                existing = exclude_updated_schools(previous.manifest())
                entries = entries.unionByName(
                    existing.replace(version_map, subset="version")
                    if version_map
                    else existing
                )
            entries.write.parquet(join(folder, MANIFEST))
            by_entity = Snapshot(self._spark, folder).manifest().groupBy("entity")
            return dict(by_entity.agg(combined_digest("school_id", "digest")).collect())

        digests, *_ = run_concurrently(
            self._spark,
            write_manifest,
            *(partial(write_table, name) for name in BUCKETED_TABLES),
        )
        SnapshotLayout(
            bucket_count, [*retained, SnapshotPart(version, size, size)], digests
        ).write(self._spark, folder)
        mark_done(self._spark, folder)
        return Snapshot(self._spark, folder)

    def folders(self) -> dict[str, bool]:
        """Map each version and journal folder to whether it is still needed.

        A version is needed if a retained snapshot references it, or if it is newer than all of them and may still be
        in progress. Only the latest journal is needed, either to resume from or as the record of the last fetch.
        """
        retained_snapshots = list_snapshots(self._spark, self._folder, self._keep)
        referenced = {
            version for snapshot in retained_snapshots for version in snapshot.versions
        }
        latest_version = max(referenced, default="")
        versions, journals = (
            list_subfolders(self._spark, join(self._folder, kind))
            for kind in (_VERSIONS, _JOURNALS)
        )
        needed = {
            path: (name := posixpath.basename(path)) in referenced
            or name > latest_version
            for path in versions
        }
        return needed | {path: path == journals[-1] for path in journals}

    def free(self) -> None:
        """Delete the folders created by this instance that are no longer needed."""
        for path, is_needed in self.folders().items():
            if not is_needed and path in self._own:
                self._own.pop(path).remove()

    def _new_folder(self, kind: str, label: str) -> str:
        folder = ManagedFolder(self._spark, join(self._folder, kind), label)
        self._own[folder.path] = folder
        return folder.path


def _plan_compaction(
    previous: Snapshot, schools: DataFrame, reply_count: int
) -> tuple[list[SnapshotPart], int]:
    """Return the parts to retain when upserting ``schools``, and the live reply count of the parts to compact."""
    replaced_entries = lookup_join(
        previous.manifest(), schools, ["school_id"], "left_semi"
    )
    is_school = F.col("entity") == "school"
    version_counts = replaced_entries.groupBy("version").agg(
        F.sum("requests"), F.count_if(is_school)
    )
    replaced_by_version = {
        version: counts for version, *counts in version_counts.collect()
    }

    candidates, live_count = [], 0
    for part in previous.layout.parts:
        replaced_reply_count, replaced_school_count = replaced_by_version.get(
            part.version, (0, 0)
        )
        live_count += part.live - replaced_reply_count
        if len(part.superseded) + replaced_school_count <= MOST_SUPERSEDED:
            candidates.append(replace(part, live=part.live - replaced_reply_count))
    retained = select_retained_parts(
        candidates, reply_count + live_count - sum(part.live for part in candidates)
    )

    if affected_versions := [
        part.version for part in retained if part.version in replaced_by_version
    ]:
        replaced_schools = replaced_entries.where(
            is_school & F.col("version").isin(affected_versions)
        )
        replaced_ids = dict(
            replaced_schools.groupBy("version")
            .agg(F.collect_list("school_id"))
            .collect()
        )
        retained = [
            replace(
                part,
                superseded=sorted(part.superseded + replaced_ids.get(part.version, [])),
            )
            for part in retained
        ]
    return retained, live_count - sum(part.live for part in retained)


def refresh_cached_snapshot(
    spark: SparkSession, source: ReplySource, cache_dir: str, reload: bool = False
) -> Snapshot:
    """Refresh the cache in ``cache_dir`` once. See ``SnapshotCache.refresh``."""
    return SnapshotCache(spark, cache_dir).refresh(source, reload)
