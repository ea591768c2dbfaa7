import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.bloom import build_bloom_filter
from rollbook.llm.collocations import (
    collocation_report,
    mine_collocations,
    build_chunk_dictionary,
    score_phrases,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, rows_of


def reference_collocations(
    rows: list[tuple], max_words: int = 3, min_count: int = 10
) -> list[tuple]:
    counts_by_lang: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        ngram_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, max_words + 1):
                ngram_counts.update(zip(*(words[offset:] for offset in range(length))))

    results = []
    for lang, freq in counts_by_lang.items():
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * freq[longer] >= 50 * freq[longer[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            score, k = min(
                (10**6 * freq[words] ** 2 // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            scored.append(
                (
                    -score,
                    -freq[words],
                    " ".join(words).encode(),
                    freq[words[:k]],
                    freq[words[k:]],
                )
            )
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (score, count, phrase, *split_counts) in enumerate(sorted(scored), 1):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    *split_counts,
                    total_words,
                    -score,
                )
            )
    return results


def generate_repetitive_text(rng, num_terms: int) -> str:
    """Generate text from a small vocabulary of words and phrases to produce many frequent n-grams and tied scores."""
    vocabulary = [
        "a",
        "A",
        "b",
        "Ä",
        "ä",
        "\U0001f600",
        "￮",
        "x\xa0y",
        "\0",
        "new york city",
        "new york",
        "so so so",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\v\f\r", ". "]
    return "".join(
        rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_terms)
    )


@pytest.mark.parametrize(
    ("most_words", "least_count", "modulus"),
    [(3, 10, 32), (3, 2, 1), (2, 1, 3), (5, 3, 4)],
)
def test_collocations_match_brute_force_regardless_of_chunking(
    spark, dice, most_words, least_count, modulus
):
    rows = make_edge_case_rows() + [
        (9, generate_repetitive_text(dice, dice.randrange(200)), lang, None)
        for lang in ["aa", "und", None, ""] * 15
    ]
    rows += [rows[-1]] * 3 + [(0, "la " * 5000, "aa", None), (0, "...", "dd", None)]
    result = mine_collocations(
        with_conflicting_columns(documents(spark, rows)),
        most_words,
        least_count,
        modulus=modulus,
    )
    assert to_multiset(result) == to_multiset(
        reference_collocations(rows, most_words, least_count)
    )


def test_chunk_dictionary_deduplicates_passage_at_any_offset(spark, dice):
    passage = generate_text(dice, 300)
    rows = [
        (doc_id, f"{generate_text(dice, 1)} {passage}", "aa", None)
        for doc_id in range(50)
    ]
    dictionary = build_chunk_dictionary(documents(spark, rows))
    stored_length, max_frequency = dictionary.agg(
        F.sum(F.length("chunk")), F.max("frequency")
    ).first()
    assert max_frequency == 50 and stored_length < 0.1 * sum(
        len(row[1]) for row in rows
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15
    left_count = 10**15 + 1
    right_count = 10**15
    counts = [
        ("aa", "x y", 2, phrase_count),
        ("aa", "x", 1, left_count),
        ("aa", "y", 1, right_count),
    ]
    scored = score_phrases(
        make_df(spark, "lang string, phrase string, words int, count bigint", counts)
    )
    assert rows_of(scored) == [
        (
            "aa",
            1,
            "x y",
            phrase_count,
            left_count,
            right_count,
            left_count + right_count,
            999_999,
        )
    ]


def test_multi_megabyte_text_is_not_truncated(spark, dice):
    rows = [(1, generate_repetitive_text(dice, 700_000), "aa", None)]
    assert to_multiset(mine_collocations(documents(spark, rows))) == to_multiset(
        reference_collocations(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "aa", None)]])
def test_empty_input_returns_no_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows)).isEmpty()


def test_report_matches_reference_sql(spark, tiny_dir):
    result = collocation_report(spark, tiny_dir)
    expected = run_reference_query(tiny_dir, "collocation_report", "documents")
    assert result.columns == expected.column_names and expected.num_rows > 0
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(("expected", "most_passed"), [(10_000, 0.02), (10, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, expected, most_passed
):
    might_contain = build_bloom_filter(
        spark.range(-5000, 5000), lambda batch: batch["id"].to_numpy(), expected
    )
    assert might_contain(np.arange(-5000, 5000)).all()
    assert might_contain(np.arange(5000, 100_000)).mean() <= most_passed
