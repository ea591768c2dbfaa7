from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.count_tree import CountTree, Tile, count_vector
from rollbook.llm.jaccard_join import (
    find_similar_documents,
    find_similar_pairs,
    similar_document_report,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_query,
    utf8,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows_of


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = utf8(text).lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_jaccard_join(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets = [shingles(row[1], shingle_size) for row in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, sets, min_ids)
    ]


def run_jaccard_join(spark, rows: list[tuple], *args: int) -> list[tuple]:
    result = find_similar_documents(
        with_conflicting_columns(documents(spark, rows)), *args
    )
    return rows_of(
        result.select("key.doc_id", "size", result["leader.doc_id"].alias("leader"))
    )


def apply_random_edits(rng, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.choice([0, 1, 1, 6])] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def families(rng) -> list[tuple]:
    """Generate near-duplicate clusters, edit chains and prefixes of varying length, with many pairs above and below any threshold."""
    texts = []
    for size in (3, 9, 30, 120, 250, 260, 520, 1100):
        base = generate_text(rng, size // 4 + 1).split()[:size]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, size // 25 + 2))
            for _ in range(25)
        ]
        for _ in range(12):
            texts.append(base := apply_random_edits(rng, base, size // 60 + 1))
        texts += [base[: rng.randint(size // 2, size)] for _ in range(5)]
    ids = rng.sample(range(100, 10_000), len(texts))
    return [(doc_id, " ".join(words), None, None) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize(
    ("length", "percent", "per_tile"), [(5, 80, 750_000), (5, 80, 2000), (2, 55, 5000)]
)
def test_components_match_brute_force_for_any_tile_size(
    spark, dice, length, percent, per_tile
):
    rows = families(dice) + make_edge_case_rows()
    expected = reference_jaccard_join(rows, length, percent)
    assert 10 < len({component_id for _, _, component_id in expected}) < len(rows) - 100
    assert to_multiset(
        run_jaccard_join(spark, rows, length, percent, per_tile)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("length", "percent", "per_tile"), [(5, 80, 750_000), (2, 55, 5000)]
)
def test_pairs_and_link_counts_match_brute_force(
    spark, dice, length, percent, per_tile
):
    rows = families(dice) + make_edge_case_rows()
    sets = [frozenset(shingles(row[1], length)) for row in rows]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(overlap := len(left & right)) and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    min_ids = {}
    for row, shingle_set in sorted(
        zip(rows, sets), key=lambda entry: (entry[0][0] is None, entry[0][0] or 0)
    ):
        min_ids.setdefault(shingle_set, row[0])
    similar = [
        (left, right)
        for left, right in combinations(min_ids, 2)
        if is_similar(left, right)
    ]
    expected_pairs = [
        (
            min_ids[left],
            min_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in similar
    ]
    link_counts = [
        sum(is_similar(left, right) for right in sets) - bool(left) for left in sets
    ]
    expected_members = [
        (row[0], len(shingle_set), min_ids[shingle_set] if shingle_set else row[0], n)
        for row, shingle_set, n in zip(rows, sets, link_counts)
    ]

    pairs, members = find_similar_pairs(
        with_conflicting_columns(documents(spark, rows)), length, percent, per_tile
    )
    assert len(expected_pairs) > 100
    assert to_multiset(
        pairs.selectExpr(
            "one.doc_id AS one", "other.doc_id AS other", "overlap", "jaccard"
        )
    ) == to_multiset(expected_pairs)
    assert to_multiset(
        members.selectExpr(
            "key.doc_id", "size", "representative.doc_id AS first", "links"
        )
    ) == to_multiset(expected_members)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += ["X  y", "x\ty", "x y z", "", ""]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    sizes = [100, 80, 100, 79, 1, 1, 1, 0, 0]
    component_ids = [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert sorted(run_jaccard_join(spark, rows)) == list(
        zip(range(9), sizes, component_ids)
    )


def test_multi_megabyte_texts_are_compared_in_full(spark, dice):
    prefix, suffix_a, suffix_b = (generate_text(dice, 25_000) for _ in range(3))
    rows = [
        (1, prefix + suffix_a, None, None),
        (2, prefix + suffix_b, None, None),
        (3, f"new {prefix}{suffix_b}", None, None),
    ]
    assert sorted(run_jaccard_join(spark, rows)) == reference_jaccard_join(rows)


def test_finds_duplicates_throughout_multi_megabyte_batch(spark, dice):
    texts = [
        " ".join(
            dice.randbytes(200).hex().upper() for _ in range(dice.randint(60, 140))
        )
        for _ in range(70)
    ]
    rows = list(
        enumerate([*texts, *map(str.lower, texts), *(f"new {text}" for text in texts)])
    )
    result = find_similar_documents(documents(spark, rows).repartition(1))
    assert to_multiset(
        result.selectExpr("key.doc_id", "size", "leader.doc_id AS first")
    ) == to_multiset(reference_jaccard_join(rows))


def test_empty_input(spark):
    assert run_jaccard_join(spark, []) == []
    assert [rows_of(df) for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_tree_search_returns_exactly_the_points_satisfying_overlap_bound():
    rng = np.random.default_rng(1)
    centres = rng.poisson(2, (12, 64))
    points = centres[rng.integers(12, size=700)] + rng.poisson(0.3, (700, 64))
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    for point, size in zip(points[:60], sizes):
        overlap_bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            100 * overlap_bounds >= 80 * (size + sizes - overlap_bounds)
        )
        assert (
            sorted(tree.search(point, size, 80)) == list(expected)
            and len(expected) < 100
        )


def test_count_vectors_prune_sets_that_only_share_a_passage():
    rng = np.random.default_rng(2)
    passage = rng.integers(2**63, size=200, dtype=np.uint64)
    count = 200
    sets = [
        np.r_[passage, rng.integers(2**63, size=size, dtype=np.uint64)]
        for size in range(250, 249 + count)
    ]
    sets.append(sets[65][10:])
    full_mask = np.ones(count, bool)
    tile = Tile(
        np.array([len(hashes) for hashes in sets]),
        np.arange(count),
        full_mask,
        full_mask,
        80,
    )
    assert list(
        np.flatnonzero(tile.survivors([count_vector(hashes) for hashes in sets]))
    ) == [65, count - 1]


def test_near_duplicate_cluster_yields_linear_number_of_links():
    count, full_mask = 500, np.ones(500, bool)
    sets = [
        np.r_[np.arange(100), 1000 + i].astype("<u8").tobytes() for i in range(count)
    ]
    assert (
        len(
            list(
                Tile(
                    np.full(count, 101), np.arange(count), full_mask, full_mask, 80
                ).links(sets)
            )
        )
        == count - 1
    )


def test_report_matches_reference_sql(spark, tiny_dir):
    result = similar_document_report(spark, tiny_dir)
    expected = run_reference_query(tiny_dir, "similar_document_report", "documents")
    assert result.columns == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
