import hashlib
import re
from collections import Counter
from functools import cache, reduce
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.fragments import (
    EMPTY_FRAGMENT,
    UNALIGNED_FRAGMENT,
    compose,
    compose_fragments,
    extract_fragment,
    finalize_tape,
)
from rollbook.llm.token_alignment import (
    Aligner,
    align_tokens,
    split_byte_ranges,
    compute_link_statistics,
    token_alignment_report,
)
from rollbook.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows_of, read_table_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.'x7é語",
    " ",
    "  ",
    "'s",
    " the",
    "ing",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "\U0001f600",
]
EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "lost ▁ mark",
    " ",
    "  a  ",
    "a \n  b\xa0  c ",
    "語" * 300,
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=40).map("".join)


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_definition, b_model = Aligner().definitions()
    a_tokenizer = Tokenizer.from_str(a_definition)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_proto=b_model)


@cache
def pair() -> TokenizerPair:
    return TokenizerPair(*Aligner().definitions(), remembered_bytes=20_000)


@cache
def plain_groups(text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Return (A token IDs, B token IDs, end offset) for each alignment group, tokenizing the text without chunking."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_bytes)))
    a_id_by_end = dict(zip(a_ends, a_encoding.ids))
    b_id_by_end = dict(zip(b_ends, b_ids))
    groups, a_pending, b_pending = [], [], []
    for end in sorted({*a_ends, *b_ends}):
        a_pending += [a_id_by_end[end]] if end in a_id_by_end else []
        b_pending += [b_id_by_end[end]] if end in b_id_by_end else []
        if end in a_id_by_end and end in b_id_by_end:
            groups.append((a_pending, b_pending, end - 1))
            a_pending, b_pending = [], []
    return groups


def reference_interleaved_tokens(text: str) -> list[int]:
    return [
        entry
        for a, b, _ in plain_groups(text)
        for entry in [2 * token_id for token_id in a]
        + [2 * token_id + 1 for token_id in b]
    ]


def reference_alignment(doc_id: int | None, text: str | None) -> tuple:
    a_groups, b_groups, ends = (
        (list(column) for column in zip(*plain_groups(text)))
        if plain_groups(text)
        else ([], [], [])
    )
    flattened_ids = [
        [token for group in side for token in group] for side in (a_groups, b_groups)
    ]
    return (
        doc_id,
        *flattened_ids,
        *(list(accumulate(map(len, side))) for side in (a_groups, b_groups)),
        ends,
    )


def reference_statistics(rows: list[tuple]) -> list[tuple]:
    link_counts = Counter(
        (a[-1], b[-1]) for _, text, *_ in rows for a, b, _ in plain_groups(text)
    )
    max_count_by_b_id = {
        b: count for (_, b), count in reversed(link_counts.most_common())
    }
    results = []
    for doc_id, text, *_ in rows:
        groups = plain_groups(text)
        links = [(a[-1], b[-1]) for a, b, _ in groups]
        serialized = ";".join(
            f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups
        )
        results.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(links),
                sum(link_counts[link] == max_count_by_b_id[link[1]] for link in links),
                sum(link_counts[link] for link in links),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return results


@settings(max_examples=300, deadline=None)
@given(texts, st.integers(1, 24))
def test_chunked_tokenization_matches_reference_for_any_chunk_size(text, chunk_bytes):
    chunks = split_byte_ranges(text.encode(), chunk_bytes)
    token_streams = pair().tapes([chunk["data"] for chunk in chunks])
    fragments = [
        extract_fragment(tokens, pair().lengths, chunk["start"], chunk["end"])
        for tokens, chunk in zip(token_streams, chunks)
    ]
    assert finalize_tape(
        compose_fragments(fragments)
    ).tolist() == reference_interleaved_tokens(text)


@settings(max_examples=200, deadline=None)
@given(texts, st.lists(st.integers(0, 60), min_size=4, max_size=4).map(sorted))
def test_fragments_form_a_monoid(text, offsets):
    (tokens,) = pair().tapes([text.encode()])
    first, second, third = (
        extract_fragment(tokens, pair().lengths, *span)
        for span in zip(offsets, offsets[1:])
    )
    full_fragment = extract_fragment(tokens, pair().lengths, offsets[0], offsets[-1])
    assert (
        compose(compose(first, second), third)
        == compose(first, compose(second, third))
        == full_fragment
    )
    assert (
        compose(EMPTY_FRAGMENT, full_fragment)
        == full_fragment
        == compose(full_fragment, EMPTY_FRAGMENT)
    )
    assert reduce(compose, [first, UNALIGNED_FRAGMENT, third]) == UNALIGNED_FRAGMENT


def test_chunk_boundaries_can_split_alignment_groups(dice):
    chunks = split_byte_ranges(generate_text(dice, 200, "bb").encode(), 100)
    token_streams = pair().tapes([chunk["data"] for chunk in chunks])
    assert {chunk["end"] - chunk["start"] for chunk in chunks[:-1]} == {100}
    assert any(
        extract_fragment(tokens, pair().lengths, chunk["start"], chunk["end"]).suffix
        for tokens, chunk in zip(token_streams, chunks)
    )


@pytest.mark.parametrize("aligner", [Aligner(), Aligner(chunk_bytes=101, fan_in=6)])
def test_edge_case_rows_match_brute_force_at_any_merge_tree_depth(spark, aligner):
    rows = make_edge_case_rows() + [
        (100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_row = rows[10]
    rows += [long_row, (long_row[0], long_row[1] + " ▁", None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(compute_link_statistics(docs, aligner).documents) == to_multiset(
        reference_statistics(rows)
    )
    expected = [reference_alignment(*row[:2]) for row in rows]
    assert sorted(map(repr, rows_of(align_tokens(docs, aligner)))) == sorted(
        map(repr, expected)
    )


def test_tied_pairs_are_all_marked_best(spark, dice):
    rows = [(doc_id, generate_text(dice, 3, "cc"), None, None) for doc_id in range(6)]
    link_counts = Counter(
        (a[-1], b[-1]) for row in rows for a, b, _ in plain_groups(row[1])
    )
    max_count_by_b_id = {
        b: count for (_, b), count in reversed(link_counts.most_common())
    }
    expected = [
        (a, b, count, count == max_count_by_b_id[b])
        for (a, b), count in link_counts.items()
    ]
    assert max(Counter(b for _, b, _, is_best in expected if is_best).values()) > 1
    assert to_multiset(
        compute_link_statistics(documents(spark, rows)).pairs
    ) == to_multiset(expected)


def test_large_document_is_fully_aligned(spark, dice):
    rows = [(1, generate_text(dice, 30_000), None, None)]
    assert len(rows[0][1]) > 1_500_000
    assert rows_of(
        compute_link_statistics(documents(spark, rows)).documents
    ) == reference_statistics(rows)


def test_empty_input_and_invalid_utf8(spark):
    assert compute_link_statistics(documents(spark, [])).documents.isEmpty()
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("6120FF62")).cast("string").alias("text"),
    )
    assert rows_of(compute_link_statistics(invalid_utf8_df).documents) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ]


def test_report_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert to_multiset(token_alignment_report(spark, tiny_dir)) == to_multiset(
        reference_statistics(rows)
    )
