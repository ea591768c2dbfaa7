"""Snapshots: the typed records from each school's latest complete pull, stored as bucketed Parquet tables.

A snapshot also has a hash tree, with digests per reply, per school and entity, and per entity. Each level is an
order-independent hash of the one below, so identical replies give identical digests however and whenever stored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import sql_literal, string_array_literal
from rollbook.operators.diff import combined_digest
from rollbook.operators.keyed import union_by_name
from rollbook.sources.crawl import CrawlResult
from rollbook.sources.entities import ENTITIES
from rollbook.sources.replies import parse_records
from rollbook.sources.service import PULL_KEYS
from rollbook.storage.bucketed import read_bucketed
from rollbook.storage.filesystem import join, parent_of, read_text, write_text
from rollbook.storage.workspace import materialize_partitioned

RECORD_METADATA_COLUMNS = ("school_id", "parent_id", "source_pos")
REPLY_KEYS = ("school_id", "entity", "parent_id")
MANIFEST = "manifest"
DIGESTS = "digests"
LAYOUT = "layout.json"
BUCKETED_TABLES = (*ENTITIES, DIGESTS)

_MANIFEST_SCHEMA = "school_id bigint, pull_id bigint, entity string, requests bigint, digest string, version string"


def get_bucket_keys(table: str) -> list[str]:
    """Return a table's bucket columns: ``school_id`` plus the record or parent ID, where there is one.

    This co-locates list records with their details and spreads each school across many buckets.
    """
    if table == "school":
        return ["school_id"]
    return [
        "school_id",
        "parent_id" if table == DIGESTS or ENTITIES[table].parent else "ID",
    ]


def _get_table_schema(table: str) -> str:
    if table == DIGESTS:
        return "school_id bigint, entity string, parent_id string, digest binary"
    return f"school_id bigint, parent_id string, source_pos int, {ENTITIES[table].stored_fields}"


class EntityTables(Protocol):
    def table(self, entity: str) -> DataFrame:
        """Return an entity's typed records with ``school_id``, ``parent_id`` and their position in the reply."""

    def schools(self) -> DataFrame:
        """Return the ``school_id`` of each school in the tables."""


@dataclass(frozen=True)
class ReplyEntityTables:
    """Entity tables parsed on demand from the usable replies of one pull per school."""

    replies: DataFrame

    @classmethod
    def of(
        cls, crawl: CrawlResult, pulls: DataFrame | None = None
    ) -> ReplyEntityTables:
        """Build the tables from the given pulls, defaulting to each school's latest complete pull."""
        return cls(
            materialize_partitioned(
                crawl.answers(pulls or crawl.newest_complete_pulls()), "entity"
            )
        )

    def table(self, entity: str) -> DataFrame:
        exploded = self.replies.where(F.col("entity") == entity).select(
            "school_id",
            "parent_id",
            F.posexplode(parse_records(entity)).alias("source_pos", "record"),
        )
        records = exploded.select(*RECORD_METADATA_COLUMNS, "record.*")
        return records.withColumns(
            {flag: _parse_integer(F.col(flag)) for flag in ENTITIES[entity].flags}
        )

    def digests(self) -> DataFrame:
        return self.replies.select(*REPLY_KEYS, "digest")

    def manifest(self) -> DataFrame:
        """Return the ``requests`` count and combined reply ``digest`` per school, pull and entity."""
        digest = combined_digest("parent_id", "digest")
        return self.replies.groupBy(*PULL_KEYS, "entity").agg(
            F.count("*").alias("requests"), digest.alias("digest")
        )

    def schools(self) -> DataFrame:
        return self.replies.where(F.col("entity") == "school").select("school_id")


def _parse_integer(text: Column) -> Column:
    """Parse a flag such as ``1``, ``"01"`` or ``1.0`` as an integer. Non-integer values become null."""
    number = text.try_cast("decimal(38, 20)")
    return F.when(number == F.floor(number), number.try_cast("int"))


@dataclass(frozen=True)
class SnapshotPart:
    """A snapshot's reference to the tables in one ``version`` directory.

    ``stored`` counts the replies they were built from; ``live`` excludes the replies of ``superseded`` schools.
    """

    version: str
    stored: int
    live: int
    superseded: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class SnapshotLayout:
    """The metadata needed to open a snapshot's tables, plus the top level of its hash tree."""

    buckets: int
    parts: list[SnapshotPart]
    digests: dict[str, str]

    @classmethod
    def read(cls, spark: SparkSession, snapshot_dir: str) -> SnapshotLayout:
        metadata = json.loads(read_text(spark, join(snapshot_dir, LAYOUT)))
        return cls(
            metadata["buckets"],
            [SnapshotPart(**part) for part in metadata["parts"]],
            metadata["digests"],
        )

    def write(self, spark: SparkSession, snapshot_dir: str) -> None:
        write_text(spark, join(snapshot_dir, LAYOUT), json.dumps(asdict(self)))


@dataclass(frozen=True)
class Snapshot:
    """One committed version of a cache.

    Each table is the union of a few parts: the snapshot's own directory, plus older ones excluding schools that
    have since been refetched. The manifest covers all schools and records which ``version`` holds each one.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def layout(self) -> SnapshotLayout:
        return SnapshotLayout.read(self.spark, self.folder)

    @property
    def versions(self) -> list[str]:
        """The names of the version directories this snapshot depends on."""
        return sorted(part.version for part in self.layout.parts)

    def table(self, entity: str) -> DataFrame:
        return self.live_rows(entity, self.layout.parts)

    def digests(self) -> DataFrame:
        """Return the ``digest`` of each source reply."""
        return self.live_rows(DIGESTS, self.layout.parts)

    def live_rows(self, table: str, parts: Sequence[SnapshotPart]) -> DataFrame:
        """Read a table's non-superseded rows from the given parts in one scan, since a union would lose bucketing."""
        table_spec = (
            _get_table_schema(table),
            get_bucket_keys(table),
            self.layout.buckets,
        )
        return read_bucketed(
            self.spark, self._folders(parts, table), *table_spec
        ).where(_live_rows_predicate(parts))

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            join(self.folder, MANIFEST)
        )

    def schools(self) -> DataFrame:
        return self.manifest().where(F.col("entity") == "school").select("school_id")

    def summary(self) -> DataFrame:
        """Return the pull ID, request count and stored record count per school and entity."""
        parts = self.layout.parts
        stored_rows = self.spark.read.schema("school_id bigint").parquet(
            *(self._folders(parts, name) for name in ENTITIES)
        )
        records = stored_rows.where(_live_rows_predicate(parts)).selectExpr(
            "school_id", f"{_folder_name_sql(1)} AS entity", "1 AS record"
        )
        manifest = self.manifest()
        school_entities = manifest.where(F.col("entity") == "school")
        school_entities = school_entities.select(
            *PULL_KEYS, F.explode(string_array_literal(ENTITIES)).alias("entity")
        )
        return (
            union_by_name([school_entities, manifest, records])
            .groupBy("school_id", "entity")
            .agg(
                F.max("pull_id").alias("pull_id"),
                F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
                F.count("record").alias("records"),
            )
        )

    def _folders(self, parts: Sequence[SnapshotPart], table: str) -> str:
        versions = ",".join(part.version for part in parts)
        return join(
            parent_of(self.folder),
            versions if len(parts) == 1 else f"{{{versions}}}",
            table,
        )


def _folder_name_sql(levels_up: int) -> str:
    return f"split_part(_metadata.file_path, '/', {-1 - levels_up})"


def _live_rows_predicate(parts: Sequence[SnapshotPart]) -> str:
    superseded_predicates = (
        f"school_id IN ({', '.join(map(str, part.superseded))}) AND {_folder_name_sql(2)} = {sql_literal(part.version)}"
        for part in parts
        if part.superseded
    )
    return f"NOT ({' OR '.join(superseded_predicates) or 'false'})"
