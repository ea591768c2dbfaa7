import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance_slots,
    shard_report,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    make_skewed_documents,
    make_edge_case_rows,
    has_python_operator,
    spark_hash,
    utf8,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    executed_plan,
    largest_partition_fraction,
    rows_of,
    read_table_rows,
)


def sum_shard_sizes(shards_and_sizes):
    size_by_shard = Counter()
    for shard, size in shards_and_sizes:
        size_by_shard[shard] += size
    return [size_by_shard[shard] for shard in sorted(size_by_shard)]


def has_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_report_has_eight_balanced_contiguous_shards_and_no_python_operators(
    spark, sample_dir
):
    report_df = shard_report(spark, sample_dir)
    texts = {
        row["doc_id"]: utf8(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert to_multiset(report_df.select("doc_id", "size", "text_crc32")) == to_multiset(
        expected
    )
    sizes = sum_shard_sizes(rows_of(report_df.select("shard", "size")))
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert has_contiguous_positions(
        rows_of(report_df.select("shard", "slot"))
    ) and not has_python_operator(executed_plan(report_df))


@pytest.mark.parametrize(
    ("shards", "least_share"), [(9, 1 / 9), (7, 1 / 8), (16, 1 / 2)]
)
def test_resharding_keeps_data_movement_near_minimum(dice, shards, least_share):
    sizes = [dice.randint(0, 1000) for _ in range(2048)]
    previous_map = rebalance_slots(sizes, 8)
    new_map = rebalance_slots(sizes, shards, previous_map)
    loads = sum_shard_sizes(zip(new_map.shard_of, sizes))
    assert (
        new_map.version == 2 and len(loads) == shards and max(loads) < 1.01 * min(loads)
    )
    assert sum(
        sizes[slot] for slot in new_map.moved_since(previous_map)
    ) < 1.05 * least_share * sum(sizes)


def test_oversized_slot_gets_dedicated_shard():
    sizes = [10**6] + [10] * 300
    for previous_map in (None, rebalance_slots([10] * 301, 4)):
        assert sorted(
            sum_shard_sizes(
                zip(
                    rebalance_slots(sizes, 4, previous_map, tolerance=0).shard_of, sizes
                )
            )
        ) == [1000] * 3 + [10**6]


def test_persisted_slot_map_changes_only_when_rebalancing_is_needed(
    spark, tmp_path, many_tasks
):
    map_dir = str(tmp_path)
    rows = [(doc_id, "the same text") for doc_id in range(3000)]
    initial_assignments = to_multiset(
        assign_shards(documents(spark, rows), map_dir, 4, slots=512)
    )
    assert (
        to_multiset(assign_shards(documents(spark, rows[::-1]), map_dir, 4))
        == initial_assignments
    )
    (tmp_path / "v000009-unfinished").mkdir()

    rebalanced_df = assign_shards(
        documents(spark, [*rows, (5000, "x" * 6000)]), map_dir, 4
    )
    previous_map = SlotMap.load(spark, map_dir, version=1)
    latest_map = SlotMap.load(spark, map_dir)
    assert (previous_map.version, latest_map.version) == (1, 2) and 0 < len(
        latest_map.moved_since(previous_map)
    ) < 100
    assert all(
        latest_map.shard_of[slot] == shard
        for slot, shard in rows_of(rebalanced_df.select("virtual_slot", "shard"))
    )


def test_skewed_slot_positions_are_assigned_across_multiple_tasks(
    spark, tmp_path, many_tasks
):
    sharded_df = assign_shards(make_skewed_documents(spark), str(tmp_path), 2, slots=64)
    positions = rows_of(sharded_df.select("shard", "position"))
    assert len(positions) == 8000 and has_contiguous_positions(positions)
    assert (
        largest_partition_fraction(
            sharded_df.where("position >= 0"), F.spark_partition_id()
        )
        < 0.5
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    written_df = spark.read.parquet(
        write_shards(
            with_conflicting_columns(documents(spark, make_edge_case_rows())),
            str(tmp_path),
            3,
        )
    )
    assert to_multiset(
        written_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(make_edge_case_rows())
    assert has_contiguous_positions(rows_of(written_df.select("shard", "position")))


def test_empty_input_produces_balanced_slot_map(spark, tmp_path):
    assert rows_of(assign_shards(documents(spark, []), str(tmp_path))) == []
    assert set(Counter(SlotMap.load(spark, str(tmp_path)).shard_of).values()) == {512}


def test_slots_shards_and_positions_match_reference(spark, sample_dir, tmp_path):
    report_df = shard_report(spark, sample_dir, str(tmp_path))
    shard_by_slot = SlotMap.load(spark, str(tmp_path)).shard_of
    shard_row_counts = Counter()
    expected = []
    ids = (row["doc_id"] for row in read_table_rows(sample_dir, "documents"))
    for slot, doc_id in sorted(
        (spark_hash(key.to_bytes(8, "little")) % 4096, key) for key in ids
    ):
        expected.append(
            (doc_id, slot, shard_by_slot[slot], shard_row_counts[shard_by_slot[slot]])
        )
        shard_row_counts[shard_by_slot[slot]] += 1
    assert to_multiset(
        report_df.select("doc_id", "virtual_slot", "shard", "slot")
    ) == to_multiset(expected)
