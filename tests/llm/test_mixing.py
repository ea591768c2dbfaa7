import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import (
    fixed_weights,
    mix_sources,
    compute_sampling_rates,
    mix_by_temperature,
    temperature_weights,
)
from tests.llm.corpora import (
    documents,
    make_skewed_documents,
    make_edge_case_rows,
    has_python_operator,
    spark_hash,
    with_conflicting_columns,
)
from tests.support import (
    executed_plan,
    largest_partition_fraction,
    rows_of,
    read_table_rows,
)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 400 + ["spam"] * 100
    return documents(
        spark,
        [(doc_id, "some text", "aa", source) for doc_id, source in enumerate(sources)],
    )


def test_sampling_rates_match_target_weights(docs):
    weights = fixed_weights({"web": 3, "books": 6, None: 1, "absent": 5})
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(docs, weights, epochs=2).collect()
    }
    assert rates == pytest.approx({"web": 0.8, "books": 6.4, None: 4, "spam": 0})


def test_copy_counts_follow_poisson_distribution(docs, many_tasks):
    mixed = mix_sources(docs, fixed_weights({"web": 3, "books": 1}), epochs=1.5)
    assert not has_python_operator(executed_plan(mixed))
    rows = rows_of(mixed.select("source", "doc_id", "copy_no"))
    assert len(set(rows)) == len(rows)
    assert Counter(source for source, *_ in rows) == pytest.approx(
        {"web": 9000, "books": 3000}, rel=0.06
    )
    frequencies = Counter(
        Counter(doc_id for source, doc_id, _ in rows if source == "web").values()
    )
    for num_copies in range(1, 6):
        expected = 6000 * math.exp(-1.5) * 1.5**num_copies / math.factorial(num_copies)
        assert abs(frequencies[num_copies] - expected) < 4 * math.sqrt(expected)


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    def collect_mixed_ids(df, seed):
        return [
            doc_id
            for doc_id, *_ in rows_of(mix_sources(df, temperature_weights(), seed=seed))
        ]

    baseline = collect_mixed_ids(docs, 1)
    assert baseline == collect_mixed_ids(
        docs.repartition(5), 1
    ) and baseline != collect_mixed_ids(docs, 2)
    assert sum(prev < curr for prev, curr in zip(baseline, baseline[1:])) / len(
        baseline
    ) == pytest.approx(0.5, abs=0.03)


def test_handles_sampling_rate_that_underflows_exp(spark):
    rows = [(1, "x" * 39_999, "aa", "large"), (2, "", "aa", "tiny")]
    mixed = mix_sources(documents(spark, rows), temperature_weights(0)).where(
        "source = 'tiny'"
    )
    copy_numbers = sorted(copy_no for (copy_no,) in rows_of(mixed.select("copy_no")))
    assert (
        copy_numbers == list(range(len(copy_numbers)))
        and abs(len(copy_numbers) - 20_000) < 600
    )


def test_sort_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    mixed = mix_sources(
        make_skewed_documents(spark), temperature_weights(), epochs=3
    ).withColumn("task", F.spark_partition_id())
    assert (
        largest_partition_fraction(
            mixed.where("doc_id = 0 AND copy_no = 0"), F.col("task")
        )
        < 0.75
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed = mix_sources(docs, temperature_weights(1), epochs=15, numbered=False)
    assert mixed.columns == docs.columns and set(rows_of(mixed)) == set(rows_of(docs))


def test_empty_input_and_empty_or_negative_weights(spark, docs):
    assert rows_of(mix_sources(documents(spark, []), temperature_weights())) == []
    assert rows_of(mix_sources(docs, fixed_weights({}))) == []
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"web": -1})


def test_one_epoch_approximates_corpus_size(spark, sample_dir):
    corpus_size = len(read_table_rows(sample_dir, "documents"))
    assert mix_by_temperature(spark, sample_dir).count() == pytest.approx(
        corpus_size, rel=0.15
    )


def test_copy_counts_match_inverse_poisson_cdf_of_document_hash(spark):
    rows = [(i, f"text {i:04}", "aa", "web" if i % 5 else "books") for i in range(1000)]
    rates = {"web": 0.25 * 3 / 0.8, "books": 0.75 * 3 / 0.2}
    expected = Counter()
    for doc_id, text, _, source in rows:
        uniform = (
            spark_hash(
                (7).to_bytes(4, "little"), doc_id.to_bytes(8, "little"), text.encode()
            )
            >> 11
        ) / 2**53
        pmf = (
            math.exp(-rates[source]) * rates[source] ** count / math.factorial(count)
            for count in range(60)
        )
        expected[doc_id] = sum(cdf <= uniform for cdf in accumulate(pmf))
    mixed = mix_sources(
        documents(spark, rows), fixed_weights({"web": 1, "books": 3}), epochs=3, seed=7
    )
    assert Counter(doc_id for (doc_id,) in rows_of(mixed.select("doc_id"))) == expected
