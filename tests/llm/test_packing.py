import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.packing import pack_sequences, packing_report, place_pieces
from rollbook.llm.packing_plan import (
    enumerate_exact_packings,
    nonnegative_least_squares,
    plan_windows,
)
from rollbook.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, rows_of, read_table_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(placements):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows_of(placements.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(dice, name):
    path = Path(default_tokenizer_path()).with_name(name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text(encoding="utf-8"), remembered_bytes=500)
    fragments = [
        *" \t\n\r\v\f\x1c\x85\xa0 ́\0.,'Σİß7\U0001f600",
        "'s",
        "The",
        "word",
        "<|endoftext|>",
        " ",
        " ",
    ]
    for _ in range(30):
        texts = [
            "".join(dice.choices(fragments, k=dice.randint(0, 30)))
            for _ in range(dice.randint(1, 40))
        ]
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected


def test_packings_are_exact_distinct_and_include_all_triples():
    sizes, counts = enumerate_exact_packings(12, most_pieces=4)
    packings = [
        tuple(np.repeat(piece_sizes, piece_counts))
        for piece_sizes, piece_counts in zip(sizes, counts)
    ]
    assert len(set(packings)) == len(packings) and all(
        sum(packing) == 12 for packing in packings
    )
    assert Counter(map(len, packings)) == {1: 1, 2: 6, 3: 12, 4: 5}


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    sizes, counts = enumerate_exact_packings(40)
    matrix = np.array(
        [
            np.bincount(piece_sizes, piece_counts, 41)
            for piece_sizes, piece_counts in zip(sizes, counts)
        ]
    ).T
    target = np.r_[0, np.random.default_rng(1).integers(0, 1000, 40)].astype(float)
    solution = nonnegative_least_squares(sizes, counts, target)
    neg_gradient = matrix.T @ (
        target - matrix[:, list(solution)] @ list(solution.values())
    )
    assert (
        min(solution.values()) >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[list(solution)]).max() < 0.01
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_places_every_piece_exactly_once(counts):
    placed_counts = Counter()
    for pieces, repeats in plan_windows(np.array([0, *counts])):
        assert 0 < sum(size * count for size, count in pieces.items()) <= len(counts)
        placed_counts.update({size: count * repeats for size, count in pieces.items()})
    assert placed_counts == Counter(dict(enumerate(counts, 1)))


def test_report_covers_every_token_once_with_little_padding(spark, sample_dir, ids_of):
    report = packing_report(spark, sample_dir)
    expected = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    tokens_covered = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(rows_of(report)):
        assert (start, doc_tokens) == (tokens_covered[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        tokens_covered[doc_id] += length
    assert tokens_covered == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(report)
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)


def test_packs_skewed_lengths_when_window_is_not_multiple_of_granularity(
    spark, many_tasks, dice
):
    lengths = [300] * 2000 + [1025] + [dice.randint(1, 725) for _ in range(4000)]
    pieces = make_df(
        spark,
        "doc_id bigint, start bigint, length bigint",
        [(None, 0, length) for length in lengths],
    )
    packed_lengths = sequence_lengths(place_pieces(pieces, window=1025))
    assert max(packed_lengths) <= 1025 and sum(packed_lengths) == sum(
        lengths
    ) > 0.98 * 1025 * len(packed_lengths)


@pytest.mark.parametrize(
    ("count", "shortest", "longest"),
    [
        (400, 2100, 2100),
        (2000, 2100, 2600),
        (2000, 1400, 1600),
        (50_000, 5, 20),
        (50_000, 3, 3),
    ],
)
def test_pieces_that_pack_poorly_are_split_to_fit(
    spark, dice, count, shortest, longest
):
    pieces = [(doc_id, 0, dice.randint(shortest, longest)) for doc_id in range(count)]
    packed_lengths = sequence_lengths(
        place_pieces(
            make_df(spark, "doc_id bigint, start bigint, length bigint", pieces)
        )
    )
    assert max(packed_lengths) <= 4096 and sum(packed_lengths) == sum(
        length for *_, length in pieces
    )
    assert len(packed_lengths) <= 1.02 * sum(packed_lengths) / 4096 + 1


def test_exact_packing_uses_minimum_windows_without_splitting(spark):
    lengths = [7, 6, 6, 4, 4, 3, 5, 5]
    min_windows = min(
        len(set(assignment))
        for assignment in product(range(5), repeat=len(lengths))
        if np.bincount(assignment, lengths).max() <= 10
    )
    pieces = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    placements = place_pieces(
        make_df(spark, "doc_id bigint, start bigint, length bigint", pieces), window=10
    )
    assert len(sequence_lengths(placements)) == min_windows and to_multiset(
        placements.select("doc_id", "start", "length")
    ) == to_multiset(pieces)


def test_duplicates_are_adjacent_no_more_often_than_chance(spark, dice):
    originals = [
        (doc_id, 0, min(int(dice.lognormvariate(6.2, 0.8)), 4096))
        for doc_id in range(5000)
    ]
    pieces = [piece for piece in originals for _ in range(dice.choice([1, 1, 2, 3]))]
    placements = place_pieces(
        make_df(spark, "doc_id bigint, start bigint, length bigint", pieces)
    )
    first_pieces = sorted(
        rows_of(
            placements.where("start = 0").select("doc_id", "copy_no", "sequence_id")
        )
    )
    gaps = [
        abs(prev[2] - curr[2])
        for prev, curr in pairwise(first_pieces)
        if prev[0] == curr[0]
    ]
    expected_adjacent = (
        3 * len(gaps) / max(sequence_id for *_, sequence_id in first_pieces)
    )
    assert len(gaps) == len(pieces) - len(originals)
    assert (
        sum(gap <= 1 for gap in gaps) <= expected_adjacent + 3 * expected_adjacent**0.5
    )


@pytest.mark.parametrize(
    ("window", "id_bytes", "sentences"), [(64, 4, 1), (4096, 2, 40_000)]
)
def test_edge_case_rows_round_trip_through_packing(
    spark, ids_of, dice, window, id_bytes, sentences
):
    rows = [*make_edge_case_rows(), (6, generate_text(dice, sentences), None, None)]
    pieces = []
    docs = with_conflicting_columns(documents(spark, rows))
    for sequence in pack_sequences(
        docs, window, padding_id=9, id_bytes=id_bytes
    ).collect():
        ids = np.frombuffer(sequence.ids, f"<u{id_bytes}").tolist()
        assert ids[sequence.tokens :] == [9] * (window - sequence.tokens)
        pieces += [
            (piece, ids[piece.offset : piece.offset + piece.length])
            for piece in sequence.pieces
        ]
    reassembled = defaultdict(list)
    for piece, ids in sorted(pieces, key=lambda entry: entry[0].start):
        assert piece.start == len(reassembled[piece.doc_id, piece.copy_no])
        reassembled[piece.doc_id, piece.copy_no] += ids
    expected = [(doc_id, *ids_of(text)) for doc_id, text, *_ in rows]
    assert to_multiset(
        [(doc_id, *ids) for (doc_id, _), ids in reassembled.items()]
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert rows_of(pack_sequences(documents(spark, []))) == []
