"""Test DataFrame operators against brute-force implementations on skewed data spread across many partitions."""

import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from rollbook.operators import columns, diff, graph, joins, keyed, ordering, similarity
from rollbook.operators.holdout import build_holdout_condition
from rollbook.operators.heavy_hitters import find_heavy_hitters
from rollbook.plans.roster import families
from rollbook.sources.tables import TABLE_SCHEMAS, Roster
from tests.support import (
    to_multiset,
    executed_plan,
    make_df,
    largest_partition_fraction,
    rows_of,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.fixture
def skewed(dice):
    """Return (team, position, value) rows skewed toward team 1."""
    return [
        (
            dice.choice([1, 1, 1, 1, 2, 3, None]),
            position,
            dice.choice("aaab") if position % 9 else None,
        )
        for position in range(400)
    ]


SKEWED_SCHEMA = "team int, position int, value string"


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    expected = [
        (*row, sum(other[0] == row[0] and other[1] <= row[1] for other in skewed))
        for row in skewed
    ]
    assert to_multiset(
        ordering.number_rows(
            make_df(spark, SKEWED_SCHEMA, skewed), ["team"], ["position"], "n"
        )
    ) == to_multiset(expected)


def test_number_rows_distributes_tied_rows_across_partitions(spark):
    df = spark.range(0, 4000, 1, 16).select(
        F.lit(1).alias("team"), F.lit("same").alias("value")
    )
    numbered_df = ordering.number_rows(df, ["team"], ["value"], "n")
    assert sorted(rows_of(numbered_df)) == [
        (1, "same", index + 1) for index in range(4000)
    ]
    assert largest_partition_fraction(numbered_df, F.spark_partition_id()) < 0.6


def test_ties_share_a_rank_and_nulls_come_last(spark, skewed):
    rows = [(team, position // 7 or None, value) for team, position, value in skewed]
    expected = [
        (
            *row,
            1
            + sum(
                other[0] == row[0] and (other[1] or 999) < (row[1] or 999)
                for other in rows
            ),
        )
        for row in rows
    ]
    assert to_multiset(
        ordering.rank_rows(
            make_df(spark, SKEWED_SCHEMA, rows), ["team"], ["position"], "rank"
        )
    ) == to_multiset(expected)


def test_collapse_runs_merges_runs_across_partitions(spark, skewed):
    rows = skewed + [(1, position, None) for position in range(400, 700)]
    expected = []
    for team in {row[0] for row in rows}:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == team), key=lambda row: row[2]
            )
        ]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (team, index + 1, run[0][2], starts[index], starts[index + 1], len(run))
            for index, run in enumerate(runs)
        ]
    assert to_multiset(
        ordering.collapse_runs(
            make_df(spark, SKEWED_SCHEMA, rows), ["team"], ["position"], "value"
        )
    ) == to_multiset(expected)


def test_deduplication_keeps_first_or_last_row_per_key(spark, skewed):
    df = make_df(spark, SKEWED_SCHEMA, skewed)
    assert to_multiset(
        keyed.last_row_per_key(df, ["team"], ["position"])
    ) == to_multiset(list({row[0]: row for row in skewed}.values()))
    assert to_multiset(
        keyed.first_row_per_key(df, ["team"], ["position"])
    ) == to_multiset(list({row[0]: row for row in skewed[::-1]}.values()))


def test_union_with_precedence_takes_entire_row_from_later_table(spark):
    base_df = make_df(
        spark,
        "id int, phone string, position int",
        [(1, "old", 1), (1, "new", 2), (2, "lost", 9)],
    )
    merged_df = keyed.union_with_precedence(
        [base_df, make_df(spark, "id int", [(2,)])], ["id"], ["position"]
    )
    assert to_multiset(merged_df) == to_multiset([(1, "new", 2), (2, None, None)])


def test_top_rows_per_key_applies_limit_before_shuffle(spark, skewed):
    top_df = keyed.top_rows_per_key(
        make_df(spark, SKEWED_SCHEMA, skewed), ["team"], ["position"], 3
    )
    assert "row_number(), 3, Partial" in executed_plan(top_df)


def test_lookup_join_on_aggregated_table_supports_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    assert "skew=true" in executed_plan(
        joins.lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    )


def test_lookup_does_not_match_null_join_keys(spark):
    keys_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    matched_df, unmatched_df = joins.lookup_required(
        keys_df,
        make_df(spark, "key int, name string", [(1, "one"), (None, "none")]),
        ["key"],
    )
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset([(1, "one")]),
        to_multiset([(2,), (None,)]),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("pairs_per_tile", [3, 10**6])
def test_tiled_join_returns_each_pair_once(spark, how, pairs_per_tile):
    left_rows = list(enumerate([None] * 30 + [1] * 40 + [2, 3, 4, 4]))
    right_rows = list(enumerate([None] * 20 + [1] + [2] * 40 + [3, 5]))
    expected = [
        (left_id, key, right_id)
        for left_id, key in left_rows
        for right_id, right_key in right_rows
        if key == right_key
    ]
    expected += [
        (left_id, key, None) for left_id, key in left_rows if key == 4 and how == "left"
    ]
    input_dfs = make_df(spark, "a int, key int", left_rows), make_df(
        spark, "b int, key int", right_rows
    )
    assert to_multiset(
        joins.tiled_join(
            *input_dfs, ["key"], F.col("a"), F.col("b"), how, pairs_per_tile
        )
    ) == to_multiset(expected)


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).select(F.col("id").alias(name), F.lit(1).alias("key"))
        for name in "ab"
    )
    pairs_df = joins.tiled_join(
        left_df, right_df, ["key"], F.col("a"), F.col("b"), pairs_per_tile=500
    )
    partition_sizes = [
        row_count
        for _, row_count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


@pytest.mark.parametrize(("how", "rows"), [("left", 1_160_000), ("inner", 160_000)])
def test_tiled_join_distributes_or_drops_unmatched_hot_key(spark, how, rows):
    join_key = (F.col("id") >= 400).cast("int").alias("key")
    left_df = spark.range(1_000_400).select(F.col("id").alias("a"), join_key)
    right_df = spark.range(400).select("id", join_key)
    pairs_df = joins.tiled_join(
        left_df, right_df, ["key"], F.col("a"), F.col("id"), how, pairs_per_tile=10_000
    )
    partition_sizes = [
        row_count
        for _, row_count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) < rows / 3
    assert (
        joins.Tiling(left_df, right_df, ["key"])
        .place_left(F.col("a"))
        .where("key = 1")
        .isEmpty()
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark, dice):
    values = [dice.randrange(100) for _ in range(500)]
    df = make_df(
        spark, "place int, value int", dice.sample(list(enumerate(values)), len(values))
    )
    expected = [
        (index, value, sum(values[:index])) for index, value in enumerate(values)
    ]
    assert (
        sorted(
            rows_of(ordering.add_exclusive_prefix_sum(df, ["place"], "value", "before"))
        )
        == expected
    )


def test_heavy_hitters_spread_across_partitions_are_found_and_counted_exactly(spark):
    id_col = F.col("id")
    key_col = (
        F.when(id_col % 500 == 0, None)
        .when(id_col % 400 == 1, -1)
        .otherwise(id_col)
        .alias("key")
    )
    tables = {
        "many": spark.range(0, 10**6, 1, 40).select(key_col),
        "few": spark.range(-1, 100).toDF("key"),
    }
    assert to_multiset(find_heavy_hitters(tables, ["key"], 1000)) == to_multiset(
        [(None, 2000, 0), (-1, 2500, 1)]
    )
    assert find_heavy_hitters(tables, ["key"], 20_000) is None

    estimates = {
        row.key: row
        for row in find_heavy_hitters(tables, ["key"], 1000, most_suspects=1).collect()
    }
    assert (
        estimates.keys() == {None, -1}
        and 1300 < estimates[None].many < 3000
        and estimates[None].few > 0
    )


def test_contact_student_join_distributes_large_family_across_partitions(
    spark, monkeypatch
):
    ids = [str(index) for index in range(1000)]
    tables = {
        "families": [
            {"school_id": 1, "family_id": "f", "source_pos": 0, "student_ids": ids}
        ],
        "family_contacts": [
            {
                "school_id": 1,
                "family_id": "f",
                "source_pos": 0,
                "contact_id": contact_id,
            }
            for contact_id in ids
        ],
    }
    roster = Roster(lambda name: make_df(spark, TABLE_SCHEMAS[name], tables[name]))
    # Skip the deduplication shuffles so the result keeps the join's output partitioning.
    monkeypatch.setattr(families, "last_row_per_key", lambda df, *_: df)
    pairs_df = families.join_contacts_to_students(roster.family_contacts, roster)
    partition_sizes = [
        row_count
        for _, row_count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10**6 and max(partition_sizes) < 10**6 / 2


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    chain = dice.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    edges += [(dice.randrange(200, 300), dice.randrange(200, 300)) for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (1, node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    edges_df = make_df(
        spark,
        "school int, a int, b int",
        [(1, *edge) for edge in edges] + [(2, 0, 199)],
    )
    assert to_multiset(
        graph.connected_components(edges_df, ["school"], "a", "b")
    ) == to_multiset([*expected, (2, 199, 0)])


def test_resolve_roots_detects_roots_missing_parents_and_cycles(spark):
    parents = {node: max(node - 1, 0) for node in range(40)}
    parents |= {node: node + 1 for node in range(100, 120)} | {130: None, 131: 130}
    parents |= {200: 201, 201: 202, 202: 203, 203: 200, 204: 200}
    expected = [(1, node, "ok", 0, node) for node in parents if node < 100]
    expected += [
        (1, node, "broken" if node < 200 else "cycle", None, None)
        for node in parents
        if node >= 100
    ]
    staff_df = make_df(
        spark,
        "school int, id int, boss int",
        [(1, *edge) for edge in parents.items()] + [(2, 50, 0)],
    )
    assert to_multiset(
        graph.resolve_roots(staff_df, ["school"], "id", "boss")
    ) == to_multiset([*expected, (2, 50, "broken", None, None)])


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, dice, max_edits):
    rows = [
        (row_id % 7 == 0, row_id, "".join(dice.choices("ab𠃣", k=dice.randrange(10))))
        for row_id in range(250)
    ]
    expected = [
        (left[0], left[1], right[1], edits)
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
        and (edits := edit_distance(left[2], right[2])) <= max_edits
    ]
    pairs_df = similarity.find_edit_distance_pairs(
        make_df(spark, "scope boolean, n int, name string", rows),
        ["scope"],
        "n",
        "name",
        max_edits,
    )
    assert to_multiset(
        pairs_df.select("scope", "id_a", "id_b", "edits")
    ) == to_multiset(expected)


def test_diff_distinguishes_null_from_empty_string_and_ignores_unchanged_rows(spark):
    old_df = make_df(
        spark, "id int, a string, b int", [(1, None, 1), (2, "x", None), (3, "x", 1)]
    )
    new_df = make_df(
        spark, "id int, a string, b int", [(1, "", 2), (2, "x", None), (4, None, None)]
    )
    assert to_multiset(
        diff.explode_field_changes(
            diff.diff_tables(old_df, new_df, ["id"], ["a", "b"]), ["id"]
        )
    ) == to_multiset(
        [
            (1, "a", "changed", None, ""),
            (1, "b", "changed", "1", "2"),
            (3, "", "removed", None, None),
            (4, "", "added", None, None),
        ]
    )
    assert diff.diff_tables(old_df, old_df, ["id"], ["a", "b"]).isEmpty()


def test_fill_defaults_conform_columns_and_insert_column(spark):
    df = make_df(
        spark, "`a.b` int, count int, share double", [(None, None, None), (1, 2, 0.5)]
    )
    filled_df = columns.fill_defaults(
        df, {"a.b": "none", "count": "-1", "share": "1.5"}
    )
    assert rows_of(filled_df) == [("none", -1, 1.5), ("1", 2, 0.5)]
    conformed_df = columns.insert_column(
        columns.conform_columns(df, ["absent", "a.b"]), "new", "x", after="absent"
    )
    assert (conformed_df.columns, rows_of(conformed_df)[1]) == (
        ["absent", "new", "a.b"],
        (None, "x", 1),
    )


@pytest.mark.parametrize("size", [5, 20, 3000])
def test_holdout_selects_20_percent_of_small_and_large_datasets(spark, size):
    df = spark.range(size)
    assert df.where(build_holdout_condition(df, ["id"])).count() == pytest.approx(
        size / 5, abs=size / 1000
    )
