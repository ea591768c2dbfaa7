import math

import pytest

from rollbook.llm.vector_search import (
    nearest_neighbour_report,
    quantize,
    top_k_by_inner_product,
    build_voronoi_tiles,
)
from tests.llm.corpora import run_reference_query, with_conflicting_columns
from tests.support import to_multiset, make_df, rows_of

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_nearest_neighbors(queries, data, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return to_multiset(neighbors)


def search(spark, queries, data, k, **options):
    input_dfs = (
        with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
        for rows in (queries, data)
    )
    return top_k_by_inner_product(*input_dfs, k, **options)


@pytest.fixture
def clustered(dice):
    vectors = (
        [1000 * (axis == vec_id % 8) + dice.randint(-30, 30) for axis in range(8)]
        for vec_id in range(1600)
    )
    return list(enumerate(vectors))


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(sample_dir, "nearest_neighbour_report", "embeddings")
    report_df = nearest_neighbour_report(spark, sample_dir)
    assert report_df.columns == expected.column_names and to_multiset(
        report_df
    ) == to_multiset(expected)


def test_clustered_vectors_have_low_replication_and_full_recall(spark, clustered):
    queries = clustered[::7]
    query_tiles_df, data_tiles_df = build_voronoi_tiles(
        make_df(spark, VECTOR_SCHEMA, queries),
        make_df(spark, VECTOR_SCHEMA, clustered),
        6,
    )
    assert (
        data_tiles_df.count()
        < len(clustered) * query_tiles_df.select("group").distinct().count() / 3
    )
    assert to_multiset(
        search(spark, queries, clustered, 5)
    ) == reference_nearest_neighbors(queries, clustered, 5)


def test_pruning_bounds_stay_tight_with_varied_norms_and_an_outlier(
    spark, clustered, dice
):
    scales = [300, *(dice.uniform(1, 10) for _ in clustered)]
    data = [
        (vec_id, [int(scale * value) for value in vector])
        for (vec_id, vector), scale in zip(clustered, scales)
    ]
    queries = [*data[::7], (-1, [0])]
    query_tiles_df, data_tiles_df = build_voronoi_tiles(
        make_df(spark, VECTOR_SCHEMA, queries), make_df(spark, VECTOR_SCHEMA, data), 6
    )
    assert (
        query_tiles_df.join(
            data_tiles_df, ["group", "query_block", "data_block"]
        ).count()
        < len(queries) * len(data) / 10
    )
    assert to_multiset(search(spark, queries, data, 5)) == reference_nearest_neighbors(
        queries, data, 5
    )


def test_unclustered_vectors_are_replicated_once_per_query_tile(spark, dice):
    data = [
        (vec_id, [dice.randint(-99, 99) for _ in range(64)]) for vec_id in range(2000)
    ]
    _, data_tiles_df = build_voronoi_tiles(
        make_df(spark, VECTOR_SCHEMA, data[::2]),
        make_df(spark, VECTOR_SCHEMA, data),
        6,
        (500, 1000),
    )
    assert data_tiles_df.count() == 2 * len(data)


def test_rare_high_dimensional_vectors_are_not_truncated(spark, dice):
    data = [
        (vec_id, [dice.randint(-9, 9) for _ in range(3 if vec_id % 70 else 50_000)])
        for vec_id in range(200)
    ]
    assert to_multiset(
        search(spark, data[::10], data, 3)
    ) == reference_nearest_neighbors(data[::10], data, 3)


def test_small_tiles_ties_and_widely_varying_norms(spark, dice, many_tasks):
    vectors = [
        [dice.randint(-3, 3) * dice.choice([1, 1, 40]) for _ in range(2)]
        for _ in range(400)
    ]
    data = list(enumerate(vectors + [[5, 5]] * 200 + [[0, 0]] * 6))
    assert to_multiset(
        search(spark, data[::3], data, 4, tile=(20, 150))
    ) == reference_nearest_neighbors(data[::3], data, 4)


def test_edge_case_rows_and_scores_exceeding_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [1]),
        (4, []),
        (5, [-1, 0, 7]),
    ]
    edge_case_rows = [
        *valid_rows,
        (3, [1]),
        (3, [9, 9]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
    ]
    assert to_multiset(
        search(spark, edge_case_rows, edge_case_rows, 9)
    ) == reference_nearest_neighbors(valid_rows, valid_rows, 9)


def test_self_matches_can_be_included_and_scores_saturate(spark):
    rows = [(1, [2**40]), (2, [-1]), (3, [2**60]), (4, [2**60 + 1])]
    result_df = search(spark, rows[:1], rows, 4, exclude_own=False, tile=(1, 2))
    max_int64 = 2**63 - 1
    assert sorted(rows_of(result_df)) == [
        (1, 1, 4, max_int64),
        (1, 2, 3, max_int64),
        (1, 3, 1, max_int64),
        (1, 4, 2, -(2**40)),
    ]


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        (1, [0.5, -0.001, 0.0]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
    ]
    assert rows_of(
        quantize(make_df(spark, "vec_id bigint, embedding array<float>", rows))
    ) == [(1, [128, -1, 0])]


def test_empty_queries_or_data(spark):
    assert (
        rows_of(search(spark, [], [(1, [1])], 5))
        == rows_of(search(spark, [(1, [1])], [], 5))
        == []
    )
