import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.batches import split_batch_by_size, rebatch_by_key
from rollbook.llm.repeat_dedup import remove_repeats, repeat_removal_report
from rollbook.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    utf8,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows_of, read_table_rows


def reference_repeat_dedup(rows, length):
    """Yield each row's document ID, removed spans and remaining bytes, computed by brute force."""
    texts = [utf8(row[1]) for row in rows]
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield row[0], spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def outcome(result_df):
    rows = rows_of(result_df.select("doc_id", "removed_spans", "kept_bytes"))
    return to_multiset(
        [
            (doc_id, tuple(tuple(span.values()) for span in spans), kept_bytes)
            for doc_id, spans, kept_bytes in rows
        ]
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), max_size=12).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_repeat_lengths(passages):
    index = RunLengthIndex(passages, reach=20)
    match_lengths = index.matching_statistics()
    substring_counts = Counter(
        text[offset:end]
        for text in passages
        for offset in range(len(text))
        for end in range(offset + 1, len(text) + 1)
    )
    for passage, start in zip(passages, index.starts):
        for offset in range(len(passage)):
            expected_length = sum(
                substring_counts[passage[offset:end]] > 1
                for end in range(offset + 1, len(passage) + 1)
            )
            assert min(match_lengths[start + offset], 20) == min(expected_length, 20)


def test_duplicate_passages_add_no_runs_to_index(dice):
    passage = utf8(generate_text(dice, 20))
    single_index = RunLengthIndex([passage], 200)
    repeated_index = RunLengthIndex([passage] * 50, 200)
    assert repeated_index.run_symbols.tolist() == single_index.run_symbols.tolist()
    assert (
        repeated_index.run_lengths.tolist() == (50 * single_index.run_lengths).tolist()
    )


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 9))
def test_rebatching_preserves_rows_and_key_groups(keys, batch_rows, target_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_key(
        table.to_batches(batch_rows),
        "key",
        lambda rows: np.ones(len(rows)),
        target_size,
    )
    groups = [batch["key"].to_pylist() for batch in batches]
    assert sum(groups, []) == sorted(keys) and sum(
        len(set(group)) for group in groups
    ) == len(set(keys))
    assert all(group.index(group[-1]) < target_size for group in groups)

    sizes = np.array(keys, int)
    slices = [
        part["size"].to_pylist()
        for part in split_batch_by_size(
            pa.record_batch({"size": sizes}), sizes, target_size
        )
    ]
    assert sum(slices, []) == keys and all(
        sum(part[:-1]) <= target_size for part in slices
    )


def test_report_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(utf8(text)),
            len(utf8(text)) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_repeat_dedup(rows, 200)
        )
    ]
    assert any(row[2] for row in expected) and to_multiset(
        repeat_removal_report(spark, tiny_dir)
    ) == to_multiset(expected)


def test_edge_case_rows_overlaps_and_length_threshold(spark, dice):
    shared_text = generate_text(dice, 10)
    split_text = generate_text(dice, 10)
    rows = [
        *make_edge_case_rows(),
        *(
            (10, f"1{shared_text[:200]}1"),
            (11, f"2{shared_text[:200]}2"),
            (12, f"3{shared_text[-199:]}"),
            (13, f"4{shared_text[-199:]}"),
        ),
        *(
            (14, "y" * 200),
            (15, "z" * 201),
            (16, "abc" * 67 + "a"),
            (17, "def" * 68),
            (18, "0123456789" * 4000),
        ),
        *((19, split_text[:150]), (20, split_text[150:300]), (21, split_text[:300])),
        *((22, "ä" + shared_text[210:410]), (23, "Ĥ" + shared_text[210:410])),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert outcome(remove_repeats(docs)) == to_multiset(
        list(reference_repeat_dedup(rows, 200))
    )


@pytest.mark.parametrize("length", [5, 60])
def test_skewed_anchors_are_refined_to_fit_bucket_limit(
    spark, dice, many_tasks, length
):
    line = generate_text(dice, 5)[:50]
    passage = generate_text(dice, 3)
    texts = [
        f"{generate_text(dice, 1)} {dice.choice([line, passage])} {generate_text(dice, 1)}"
        for _ in range(80)
    ]
    rows = list(enumerate(texts + [texts[0]] * 40))
    result_df = remove_repeats(documents(spark, rows), length, copies_per_bucket=3)
    assert outcome(result_df) == to_multiset(list(reference_repeat_dedup(rows, length)))


def test_empty_input(spark):
    assert rows_of(remove_repeats(documents(spark, []))) == []
