import re
from collections import Counter
from itertools import accumulate
from string import whitespace

import pyarrow as pa
import pytest

from rollbook.llm import bloom
from rollbook.llm.corpus import select_keyed_texts
from rollbook.llm.sentence_dedup import (
    LONG_PASSAGE_RULE,
    SpanRule,
    find_repeated_sentences,
    remove_repeated_sentences,
    sentence_removal_report,
)
from rollbook.llm.word_runs import _hash_segments, _join_texts, find_repeated_runs
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    generate_sentence,
    utf8,
    with_conflicting_columns,
    write_documents,
)
from tests.support import (
    to_multiset,
    executed_plan,
    rows_of,
    shuffled_rows,
    read_table_rows,
)


def run_sentence_dedup(spark, texts, rule=SpanRule()):
    result_df = remove_repeated_sentences(
        documents(spark, list(enumerate(texts))[::-1]), rule
    )
    return [
        text for _, text in sorted(rows_of(result_df.select("doc_id", "kept_text")))
    ]


def reference_split_sentences(text: str) -> list[str]:
    """Split text into sentences by scanning each character. Assumes no leading whitespace."""
    sentences, sentence_ended = [""], False
    for character in text:
        if sentence_ended and character not in whitespace:
            sentences.append("")
            sentence_ended = False
        follows_terminator = sentences[-1].rstrip("\"')]").endswith((".", "!", "?"))
        sentence_ended |= character in "\n。！？" or (
            character in whitespace and follows_terminator
        )
        sentences[-1] += character
    return sentences


def reference_sentence_dedup(texts: list[str]) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        sentences, removed_indices = (
            reference_split_sentences(text.lstrip(whitespace)),
            set(),
        )
        for i in range(len(sentences) - 2):
            if (
                span := tuple(
                    word
                    for sentence in sentences[i : i + 3]
                    for word in utf8(sentence).split()
                )
            ) in seen:
                removed_indices |= {i, i + 1, i + 2}
            seen.add(span)
        leading_whitespace = text.removesuffix("".join(sentences))
        deduplicated.append(
            leading_whitespace
            + "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return deduplicated


def reference_passage_dedup(texts: list[str], length: int = 51) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        data, sentences = utf8(text), [
            utf8(sentence)
            for sentence in reference_split_sentences(text.lstrip(whitespace))
        ]
        sentence_bounds = list(
            accumulate(map(len, sentences), initial=len(data) - len(data.lstrip()))
        )
        word_starts = [
            *(word.start() for word in re.finditer(rb"\S+", data)),
            len(data),
        ]
        spans = [
            ("sentences", data[start:end], start, end)
            for start, end in zip(sentence_bounds, sentence_bounds[3:])
        ]
        spans += [
            ("words", data[start:end].lower(), start, end)
            for start, end in zip(word_starts, word_starts[length:])
        ]
        removal_mask = bytearray(len(data))
        for kind, words, start, end in spans:
            if (span := (kind, b" ".join(words.split()))) in seen:
                removal_mask[start:end] = b"\1" * (end - start)
            seen.add(span)
        deduplicated.append(
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ).decode()
        )
    return deduplicated


def test_three_sentence_dedup_matches_brute_force(spark, dice, many_tasks):
    sentence_pool = [
        f"{generate_sentence(dice, word_count)} "
        for word_count in (1, 1, 2, 3, 3, 9, 40)
    ]
    sentence_pool += ["今日は晴れ。", "本当？", "はい！", "Buy now! ", "Menu\n"]
    corpus = [
        dice.choices(sentence_pool, k=dice.randint(1, 12)) for _ in range(200)
    ] + [sentence_pool] * 100
    texts = [
        *map("".join, corpus),
        generate_text(dice, 40_000) + " " + "".join(sentence_pool),
    ]
    assert run_sentence_dedup(spark, texts) == reference_sentence_dedup(texts)


def test_detects_sentence_boundaries():
    data = utf8(' One. "Two!" 3.5 e.g.x?\n\nA line\n日本。語')
    sentences = [data[start:end].decode() for _, start, end in SpanRule(1).spans(data)]
    assert sentences == [
        "One. ",
        '"Two!" ',
        "3.5 e.g.x?\n\n",
        "A line\n",
        "日本。",
        "語",
    ]


def test_passage_dedup_keeps_first_occurrences_single_sentences_and_short_spans(
    spark, dice
):
    passage = generate_text(dice, 8)
    long_sentence = generate_sentence(dice, 60)
    short_passage = "Yes. No. Why? Because."
    unique_texts = [generate_text(dice, 4) for _ in range(6)]
    cases = {
        f"{unique_texts[0]} {passage} {short_passage}": None,
        f"{unique_texts[1]} {passage.replace(' ', '  ')}\n{unique_texts[2]} {short_passage}": f"{unique_texts[1]} {unique_texts[2]} {short_passage}",
        f"{long_sentence} {unique_texts[3]}": None,
        f"{unique_texts[4]} {long_sentence}": None,
        f"{unique_texts[5]} {unique_texts[5]}": f"{unique_texts[5]} ",
    }
    expected = [deduplicated or text for text, deduplicated in cases.items()]
    assert run_sentence_dedup(spark, cases, SpanRule(fewest_characters=30)) == expected


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    expected = [row[:2] for row in rows]
    expected[2], expected[11] = (1, ""), (7, rows[11][1].rpartition(". ")[2])
    result_df = remove_repeated_sentences(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(result_df.select("doc_id", "kept_text")) == to_multiset(expected)


def test_report_matches_brute_force_and_leaves_most_documents_unchanged(
    spark, sample_dir
):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    report = sorted(sentence_removal_report(spark, sample_dir).collect())
    assert [row[:2] for row in report] == list(
        zip(texts, reference_passage_dedup(list(texts.values())))
    )
    assert all(
        len(utf8(texts[row.doc_id])) - len(utf8(row.text)) == row.n_removed
        for row in report
    )
    assert sum(row.text == texts[row.doc_id] for row in report) > 0.7 * len(report)


def test_report_removes_repeats_over_fifty_words_within_a_sentence(
    spark, dice, tmp_path
):
    long_phrase, short_phrase = (
        generate_sentence(dice, word_count).rstrip(".") for word_count in (51, 50)
    )
    texts = [
        f"One {long_phrase} ends.",
        f"Two {long_phrase} stops.",
        f"Three {short_phrase} ends.",
        f"Four {short_phrase} stops.",
        "",
        None,
    ]
    report_df = sentence_removal_report(
        spark, write_documents(tmp_path, [*enumerate(texts), (0, texts[0])])
    )
    expected = [*enumerate([texts[0], "Two stops.", *texts[2:]]), (0, texts[0])]
    assert to_multiset(report_df.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("length", [4, 51])
def test_word_ngram_dedup_matches_brute_force(spark, dice, many_tasks, length):
    word_pool = [
        *generate_sentence(dice, 900).split(),
        *["ha"] * 90,
        *generate_text(dice, 30, "bb").split(),
        *["tick", "TOCK"] * 60,
    ]

    def sample_excerpt() -> str:
        start = dice.randrange(len(word_pool))
        return dice.choice([" ", " \t"]).join(
            word_pool[start : start + dice.randint(1, 2 * length + 9)]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(dice.randint(0, 4)))
        + dice.choice(["", " "])
        for _ in range(60)
    ]
    expected = reference_passage_dedup(texts, length)
    assert expected != reference_sentence_dedup(texts)
    assert run_sentence_dedup(spark, texts, SpanRule(passage_words=length)) == expected


def test_empty_input(spark):
    assert run_sentence_dedup(spark, []) == []


@pytest.mark.parametrize("rows_per_batch", [1, 7, 1000])
def test_keeps_first_occurrence_regardless_of_batch_size(
    spark, dice, configure, many_tasks, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    # Combine one phrase with a few prefixes and suffixes so an anchor has many distinct segments, each repeated.
    phrase = generate_sentence(dice, 9).rstrip(".")
    contexts = [generate_sentence(dice, 6).rstrip(".") for _ in range(5)]
    endings = ["", ". Yes. No. Why? ", f". {generate_text(dice, 4)}"]
    texts = [
        f"{dice.choice(contexts)} {phrase} {dice.choice(contexts)}{dice.choice(endings)}"
        for _ in range(60)
    ]
    ids = [None, -(2**62), *range(56), 2**62, 2**62 + 1]
    expected = dict(zip(ids, reference_passage_dedup(texts, 12))) | {98: "", 99: None}
    rows = [*zip(ids, texts), (98, ""), (99, None)]
    rows += rows[:3] * 4 + rows[::3]
    dice.shuffle(rows)
    result_df = remove_repeated_sentences(
        documents(spark, rows).coalesce(2), SpanRule(passage_words=12)
    )
    assert to_multiset(result_df.select("doc_id", "kept_text")) == to_multiset(
        [(doc_id, expected[doc_id]) for doc_id, _ in rows]
    )


def test_each_hashed_span_is_shuffled_once(spark, dice, many_tasks):
    docs = documents(
        spark, [(doc_id, generate_text(dice, 102)) for doc_id in range(50)]
    )
    with shuffled_rows(spark) as rows_per_stage:
        assert find_repeated_sentences(docs).isEmpty()
    assert sum(rows_per_stage) == 50 * 100


def test_shared_passage_is_not_shuffled_per_document(spark, dice, many_tasks):
    passage = generate_text(dice, 30)
    docs = documents(
        spark, [(doc_id, f"Own{doc_id} {passage}") for doc_id in range(1000)]
    ).coalesce(2)
    with shuffled_rows(spark) as rows_per_stage:
        repeats_df = find_repeated_sentences(docs, LONG_PASSAGE_RULE)
    assert repeats_df.count() == 999 and max(rows_per_stage) < 10 * 1000


def test_texts_without_shared_passages_are_not_shuffled_for_ngram_comparison(
    spark, dice, many_tasks
):
    passage = generate_sentence(dice, 80)
    texts = [
        f"{generate_sentence(dice, 40)} {passage} {generate_sentence(dice, 40)}"
        for _ in range(2)
    ]
    texts += [generate_sentence(dice, 30) for _ in range(5000)]
    with shuffled_rows(spark) as rows_per_stage:
        repeats_df = find_repeated_runs(documents(spark, list(enumerate(texts))), 51)
    assert set(rows_of(repeats_df.select("key.doc_id"))) == {(1,)}
    assert max(rows_per_stage) < 500


def test_broadcast_join_skips_python_prefilter(spark):
    texts_df = select_keyed_texts(documents(spark, make_edge_case_rows()))
    plan = executed_plan(_join_texts(texts_df.select("key").limit(1), texts_df))
    assert "BroadcastHashJoin" in plan and "MapInArrow" not in plan


def test_ngrams_between_edits_are_not_shuffled_individually(spark, dice, many_tasks):
    words = generate_sentence(dice, 6000).split()
    edited_words = ["edit" if i % 130 == 0 else word for i, word in enumerate(words)]
    texts = [" ".join(words), " ".join(edited_words)]
    with shuffled_rows(spark) as rows_per_stage:
        deduplicated = run_sentence_dedup(spark, texts, LONG_PASSAGE_RULE)
    assert deduplicated == reference_passage_dedup(texts)
    assert max(rows_per_stage) < 1.2 * len(words)


@pytest.mark.parametrize("most_blocks", [1, bloom.MOST_BLOCKS])
def test_deduplicates_edge_case_passages_regardless_of_bloom_filter_saturation(
    spark, dice, many_tasks, monkeypatch, most_blocks
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    passage = generate_sentence(dice, 51).rstrip(".")
    ids = [None, 1, 1, *range(2, 60)]
    rows = [(doc_id, f"Start{i} {passage} end{i}") for i, doc_id in enumerate(ids)]
    expected = [
        rows[0],
        *((doc_id, text.replace(f"{passage} ", "")) for doc_id, text in rows[1:]),
    ]
    unchanged_rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, generate_sentence(dice, 70)),
    ]
    result_df = remove_repeated_sentences(
        documents(spark, rows + rows[:3] + unchanged_rows), LONG_PASSAGE_RULE
    )
    assert to_multiset(result_df.select("doc_id", "kept_text")) == to_multiset(
        expected + expected[:3] + unchanged_rows
    )


def test_hot_anchor_group_is_capped_at_two_segments_per_batch(dice):
    phrase = generate_sentence(dice, 40)
    texts = [
        utf8(f"{generate_sentence(dice, 40)} {phrase} {generate_sentence(dice, 40)}")
        for _ in range(200)
    ]
    keys = [{"doc_id": doc_id, "variant": 0} for doc_id in range(200)]
    (hashed_batch,) = _hash_segments(
        51, [pa.record_batch({"key": keys, "data": texts, "offset": [0] * 200})]
    )
    shuffled = [row for row in hashed_batch.to_pylist() if not row["is_repeat"]]
    assert max(Counter(row["anchor"] for row in shuffled).values()) > 20
    assert (
        max(
            Counter(row["anchor"] for row in shuffled if not row["is_surplus"]).values()
        )
        == 2
    )
