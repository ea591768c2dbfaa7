from itertools import chain, product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import hamming_join
from rollbook.llm.hamming_join import (
    BitPartitioning,
    allocate_thresholds,
    unpack_bits,
    group_bits,
    find_hamming_edges,
    choose_part_count,
)
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_report,
    simhash,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    utf8,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, rows_of, read_table_rows


def reference_fingerprint(data):
    words = data.lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, distance):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]


@given(st.text("aB Äİ\t\n\v\f\r\x1c\xa0", max_size=30))
def test_fingerprints_match_reference(text):
    assert simhash(utf8(text)) % 2**64 == reference_fingerprint(utf8(text))


def test_chunking_long_text_preserves_all_shingles(dice):
    for text in (
        generate_text(dice, 3500),
        "a b" + " " * 600_000 + "c",
        (" " * 262_143).join(["ab"] * 5),
    ):
        assert simhash(utf8(text)) % 2**64 == reference_fingerprint(utf8(text))


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: query_costs[range(3), allocation].sum(),
        )


def test_correlated_bits_share_a_part_and_larger_corpora_get_wider_parts():
    bits = np.random.default_rng(1).integers(0, 2, (500, 4))[:, np.arange(64) % 4]
    assert sorted(map(sorted, group_bits(bits.T @ bits, 500, 4))) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
    assert [
        choose_part_count(size, 4) for size in (10**3, 10**5, 10**7, 10**8, 10**11)
    ] == [4, 3, 2, 3, 2]


def test_unmatched_probes_are_not_materialized(spark, dice, monkeypatch):
    materialized_dfs = []
    original_settle = hamming_join.settle
    monkeypatch.setattr(
        hamming_join,
        "settle",
        lambda df: materialized_dfs.append(original_settle(df)) or materialized_dfs[-1],
    )
    values = [dice.getrandbits(63) for _ in range(2000)]
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in [*values, values[0] ^ 0b1111]],
    )
    assert set(chain(*rows_of(find_hamming_edges(fingerprints_df, 4, 2)))) == {
        values[0],
        values[0] ^ 0b1111,
    }
    assert materialized_dfs[0].where("is_probe").count() < 10 * len(values)


def test_constant_bit_partition_is_not_probed(spark, dice):
    values = np.array([dice.getrandbits(48) for _ in range(9000)])
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    partitioning = BitPartitioning.measure(fingerprints_df, len(values), 4, parts=4)
    thresholds = partitioning.thresholds(unpack_bits(values))
    constant_part_index = [sorted(part) for part in partitioning.parts].index(
        list(range(48, 64))
    )
    assert (thresholds[constant_part_index] == -1).all() and (
        thresholds.sum(axis=0) == 1
    ).all()


@pytest.mark.parametrize(
    ("distance", "parts", "pairs_per_tile"),
    [(4, None, 100), (3, 2, 10**6), (6, 3, 10**6)],
)
def test_connected_components_match_brute_force(
    spark, dice, distance, parts, pairs_per_tile
):
    values = [dice.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        values.append(
            dice.choice(values)
            ^ sum(1 << bit for bit in dice.sample(range(64), dice.randint(1, 8)))
        )
    values = {value - 2**63 for value in values} | set(range(128))
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = rows_of(
        find_hamming_edges(fingerprints_df, distance, parts, pairs_per_tile)
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(utf8(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    min_id_by_component = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_component[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert max(map(len, components.values())) > 1 and to_multiset(
        near_duplicate_report(spark, sample_dir)
    ) == to_multiset(expected)


def test_edge_case_rows(spark, many_tasks):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    expected_leader_ids = [1, 1, 1, 1, 3, 3, 3, 1, None, 3, 6, 6, -8, 2**62]
    clusters_df = find_near_duplicates(docs).selectExpr(
        "key.doc_id", "leader.doc_id AS leader_id"
    )
    assert to_multiset(clusters_df) == to_multiset(
        [(row[0], leader_id) for row, leader_id in zip(rows, expected_leader_ids)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset([row[:4] for row in rows_of(deduplicated_df)]) == to_multiset(
        [rows[i] for i in (0, 2, 4, 8, 10, 12, 13)]
    )


def test_empty_input(spark):
    assert rows_of(drop_near_duplicates(documents(spark, []))) == []
