from collections import defaultdict

from pyspark.sql import functions as F

from rollbook.llm import exact_dedup
from rollbook.llm.corpus import document_key, filter_documents_by_key
from rollbook.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copy_report,
    find_exact_duplicates,
)
from rollbook.storage.workspace import materialize
from tests.llm.corpora import (
    documents,
    make_skewed_documents,
    make_edge_case_rows,
    has_python_operator,
    run_reference_query,
    utf8,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    executed_plan,
    largest_partition_fraction,
    rows_of,
)


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[utf8(text).lower()].append(doc_id)
    sorted_groups = (
        sorted(ids, key=lambda x: (x is not None, x or 0), reverse=True)
        for ids in ids_by_text.values()
    )
    return to_multiset(
        [
            (member_id, ids[0], len(ids), rank == 0)
            for ids in sorted_groups
            for rank, member_id in enumerate(ids)
        ]
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(sample_dir, "exact_copy_report", "documents")
    report = exact_copy_report(spark, sample_dir)
    assert report.columns == expected.column_names and to_multiset(
        report
    ) == to_multiset(expected)


def test_prefixes_and_reordered_blocks_are_not_duplicates(spark, dice):
    texts = ["".join(dice.choices("abAé", k=dice.randint(0, 5))) for _ in range(400)]
    rows = list(enumerate([*texts, "É", "é", "abab", "ababab", "abababab", "abab\0"]))
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), block_bytes=2)
    ) == reference_exact_dedup(rows)


def test_salted_hot_block_gets_single_id(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OCCURRENCES_PER_SLICE", 5)
    monkeypatch.setattr(exact_dedup, "SLICES", 7)
    rows = list(
        enumerate(["same text", "SAME TEXT", "same tex", "same test"] * 40 + ["other"])
    )
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), block_bytes=5)
    ) == reference_exact_dedup(rows)


def test_block_id_assignment_spreads_hot_key_across_partitions(
    spark, many_tasks, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "settle",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(exact_dedup, "OCCURRENCES_PER_SLICE", 10)
    docs = make_skewed_documents(spark)
    assert to_multiset(find_exact_duplicates(docs)) == reference_exact_dedup(
        rows_of(docs)
    )
    assert largest_partition_fraction(materialized_dfs[0], F.col("name")) < 0.25


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert to_multiset(find_exact_duplicates(docs, 1 << 16)) == reference_exact_dedup(
        make_edge_case_rows()
    )


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    rows = [
        (1, "a", "aa", "web"),
        (2, "A", "aa", "web"),
        (2, "A", "aa", "books"),
        (2, "b", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and {
        row[:4] for row in rows_of(deduplicated)
    } == set(rows[2:])


def count_shuffled_text_rows(node):
    """Yield the number of rows written by each shuffle in an executed plan that includes the text column."""
    while node.nodeName().endswith("QueryStage"):
        node = node.plan()
    if node.nodeName() == "Exchange" and "text:string" in node.schema().catalogString():
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from count_shuffled_text_rows(node.children().apply(i))


def test_filter_by_key_uses_single_small_text_shuffle(spark, tiny_dir, many_tasks):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    expected = docs.where("doc_id % 10 > 0")
    filtered = filter_documents_by_key(
        docs, materialize(expected.select(document_key()))
    )
    assert not has_python_operator(executed_plan(filtered))
    (num_shuffled,) = count_shuffled_text_rows(
        filtered._jdf.queryExecution().executedPlan().executedPlan()
    )
    assert num_shuffled <= 1.5 * (docs.count() - expected.count()) and to_multiset(
        filtered
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert rows_of(drop_exact_duplicates(documents(spark, []))) == []
