"""Sharding with a fixed set of virtual slots.

A document's id always hashes to the same one of a few thousand slots. A small persisted map assigns each slot to
a shard so that the shards have nearly equal byte sizes. When the corpus or the number of shards changes,
rebalancing updates a few entries and saves a new version of the map. Only the documents in the reassigned slots
change shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read_documents, text_bytes, unpack_row, pack_row
from rollbook.operators.ordering import number_rows
from rollbook.storage.filesystem import (
    list_completed_folders,
    join,
    mark_done,
    unique_name,
)
from rollbook.storage.workspace import resolve_output_folder

NUM_SHARDS = 8
# A slot is the smallest unit of rebalancing, so use far more slots than the maximum expected number of shards.
NUM_SLOTS = 4096
# Rebalancing stops once shard sizes differ by at most this fraction of their mean.
TOLERANCE = 0.005


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    shard_of: tuple[int, ...]

    def moved_since(self, previous: SlotMap) -> list[int]:
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]

    def store(self, spark: SparkSession, folder: str) -> None:
        """Write this version of the map under ``folder``. It is visible to readers only once the write completes."""
        path = join(folder, f"v{self.version:06}-{unique_name()}")
        entries = spark.range(0, len(self.shard_of), 1, 1).select(
            F.col("id").cast("int").alias("virtual_slot")
        )
        entries.withColumns(
            {
                "shard": _lookup_by_slot(self.shard_of).cast("int"),
                "shards": F.lit(self.shards),
                "version": F.lit(self.version),
            }
        ).write.parquet(path)
        mark_done(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (by default the latest) from ``folder``, or return None if it does not exist."""
        prefix = join(folder, "v" if version is None else f"v{version:06}-")
        paths = [
            path
            for path in list_completed_folders(spark, folder)
            if path.startswith(prefix)
        ]
        if not paths:
            return None
        entries = sorted(spark.read.parquet(paths[-1]).collect())
        return cls(
            entries[0].version,
            entries[0].shards,
            tuple(entry.shard for entry in entries),
        )


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Look up a row's ``virtual_slot`` in a constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        F.col("virtual_slot")
    ]


def document_size() -> Column:
    """Return the text length in bytes, plus one for its separator."""
    return F.length(text_bytes()).cast("bigint") + 1


def virtual_slot(slots: int) -> Column:
    """Hash the id to a slot so that duplicate texts do not cause skew. Hash the text only if the id is null."""
    key_hash = F.when(F.isnull("doc_id"), F.xxhash64(text_bytes())).otherwise(
        F.xxhash64(F.col("doc_id").cast("bigint"))
    )
    return F.pmod(key_hash, slots).cast("int").alias("virtual_slot")


def compute_slot_sizes(docs: DataFrame, slots: int) -> list[int]:
    sizes = dict(
        docs.groupBy(virtual_slot(slots)).agg(F.sum(document_size())).collect()
    )
    return [sizes.get(slot, 0) for slot in range(slots)]


def rebalance_slots(
    slot_sizes: Sequence[int],
    shards: int,
    previous: SlotMap | None = None,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Return the next map version for the given slot sizes, or ``previous`` itself if nothing changes.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move one at a time from larger shards
    to the smallest for as long as that reduces a size gap exceeding the tolerance.
    """
    if not 1 <= shards <= len(slot_sizes):
        raise ValueError(f"there can be from 1 to {len(slot_sizes)} shards")
    shard_of = list(previous.shard_of) if previous else [shards] * len(slot_sizes)
    shard_slots: list[set[int]] = [set() for _ in range(shards)]
    shard_sizes = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        shard_slots[shard].add(slot)
        shard_sizes[shard] += slot_sizes[slot]

    for slot in sorted(
        range(len(slot_sizes)),
        key=lambda slot: (shard_of[slot] >= shards, -slot_sizes[slot]),
    ):
        if shard_of[slot] < shards:
            assign_slot(slot, shard_of[slot])
        else:
            assign_slot(
                slot,
                (
                    shard_sizes.index(min(shard_sizes))
                    if slot_sizes[slot]
                    else slot % shards
                ),
            )
    while (
        slot := _choose_slot_to_move(slot_sizes, shard_slots, shard_sizes, tolerance)
    ) is not None:
        source_shard = shard_of[slot]
        assign_slot(slot, shard_sizes.index(min(shard_sizes)))
        shard_slots[source_shard].remove(slot)
        shard_sizes[source_shard] -= slot_sizes[slot]

    if previous and (previous.shards, previous.shard_of) == (shards, tuple(shard_of)):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, shards, tuple(shard_of))


def _choose_slot_to_move(
    slot_sizes: Sequence[int],
    shard_slots: Sequence[set[int]],
    shard_sizes: Sequence[int],
    tolerance: float,
) -> int | None:
    """From the largest eligible shard, pick the slot that brings it or the smallest shard closest to the mean size."""
    min_size = min(shard_sizes)
    mean_size = sum(shard_sizes) / len(shard_sizes)
    for source_shard in sorted(
        range(len(shard_sizes)), key=lambda shard: -shard_sizes[shard]
    ):
        gap = shard_sizes[source_shard] - min_size
        if gap <= tolerance * mean_size:
            break
        target_size = min(
            abs(shard_sizes[source_shard] - mean_size), mean_size - min_size, gap / 2
        )
        if candidates := [
            slot for slot in shard_slots[source_shard] if 0 < slot_sizes[slot] < gap
        ]:
            return min(
                candidates, key=lambda slot: (abs(slot_sizes[slot] - target_size), slot)
            )
    return None


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    shards: int = NUM_SHARDS,
    slots: int = NUM_SLOTS,
    columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, the zero-based ``position`` within the shard, and ``map_version``.

    The latest map in ``map_folder`` is rebalanced for these documents and saved as a new version if it changed;
    ``slots`` only applies to the first version. ``columns`` selects which columns are passed through.

    Shards are ordered by slot and id, and row numbering is distributed across tasks even within a slot. Null text is
    treated as empty and duplicate rows are adjacent. A slot is never split across shards, so a very large document or
    a very frequent id causes skew. Empty input produces empty output, but still a map.
    """
    spark = docs.sparkSession
    previous = SlotMap.load(spark, map_folder)
    slots = len(previous.shard_of) if previous else slots
    slot_map = rebalance_slots(compute_slot_sizes(docs, slots), shards, previous)
    if slot_map is not previous:
        slot_map.store(spark, map_folder)

    row = F.struct(*columns).alias("row") if columns else pack_row(docs)
    slotted = docs.select(
        row, virtual_slot(slots), "doc_id", F.xxhash64(text_bytes()).alias("variant")
    )
    sharded = slotted.withColumn(
        "shard", _lookup_by_slot(slot_map.shard_of).cast("int")
    )
    numbered = number_rows(
        sharded, ["shard"], ["virtual_slot", "doc_id", "variant"], "turn"
    )
    extra_columns = {
        "position": F.col("turn") - 1,
        "map_version": F.lit(slot_map.version),
    }
    return unpack_row(
        numbered.withColumns(extra_columns), "virtual_slot", "shard", *extra_columns
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int = NUM_SHARDS, slots: int = NUM_SLOTS
) -> str:
    """Write Parquet partitioned by shard to a new subfolder, using and updating the ``slot_map`` in ``folder``.

    Returns the subfolder's path. Each task writes its own range of positions, so a shard consists of many files.
    """
    path = join(folder, "shards", unique_name())
    assign_shards(docs, join(folder, "slot_map"), shards, slots).write.partitionBy(
        "shard"
    ).parquet(path)
    mark_done(docs.sparkSession, path)
    return path


def shard_report(
    spark: SparkSession, data_dir: str, map_folder: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. ``slot`` is its position in the shard."""
    summary_columns = [
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    ]
    folder = resolve_output_folder(spark, map_folder, "slot_map")
    assignments = assign_shards(
        read_documents(spark, data_dir), folder, columns=summary_columns
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
