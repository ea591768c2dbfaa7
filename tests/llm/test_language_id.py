import random
import zlib

import pytest
import zstandard

from rollbook.llm.corpus import read_documents
from rollbook.llm.language_id import (
    EXCERPT_CHARACTERS,
    LEAST_MARGIN,
    LanguageClassifier,
    drop_unidentified,
    identify_languages,
    language_report,
    learn_dictionaries,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    generate_sentence,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset, rows_of, read_table_rows


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [
        (doc_id, generate_text(rng, 5, language), language)
        for doc_id, language in enumerate([*SYLLABLES, "bb"] * 60)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, labelled):
    return learn_dictionaries(documents(spark, labelled))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    report = language_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in report
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(correct) / len(correct) > 0.95


@pytest.mark.parametrize("hidden", ["fr", "es"])
def test_unseen_language_is_rejected(spark, sample_dir, hidden):
    docs = read_documents(spark, sample_dir)
    predictions = identify_languages(
        docs, learn_dictionaries(docs.where(docs.lang != hidden))
    )
    rejection_rates = dict(
        rows_of(
            predictions.selectExpr(f"lang = '{hidden}' AS own", "int(rejected) AS r")
            .groupBy("own")
            .avg()
        )
    )
    assert rejection_rates[True] >= 0.9 and rejection_rates[False] < 0.04


def test_predicts_language_with_smallest_compressed_size(dictionaries, dice):
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=17,
        write_content_size=False,
    )

    def compressed_size(text: str, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        frame = compressor.compress(f" {text.lower()} ".encode() + bytes(32))
        return len(frame) - zstandard.frame_header_size(frame) - 3

    for text in (
        generate_text(dice, dice.randint(1, 4), language)
        for language in [*SYLLABLES] * 20
    ):
        sizes = {
            language: compressed_size(text, content)
            for language, content in dictionaries.items()
        }
        smallest, second_smallest, *_ = sorted(
            [*sizes.values(), compressed_size(text, b"")]
        )
        assert LanguageClassifier(dictionaries).classify(text) == (
            min(sizes, key=sizes.get),
            1 - smallest / second_smallest,
        )


def test_held_out_labels_do_not_affect_predictions(spark, labelled, tmp_path_factory):
    relabelled = [
        (doc_id, text, "zz" if is_held_out(doc_id) else language)
        for doc_id, text, language in labelled
    ]
    data_dirs = [
        write_documents(tmp_path_factory.mktemp("corpus"), rows)
        for rows in (labelled, relabelled[::-1])
    ]
    assert to_multiset(language_report(spark, data_dirs[0])) == to_multiset(
        language_report(spark, data_dirs[1])
    )


def test_classifier_uses_full_text(dictionaries, dice):
    assert (
        LanguageClassifier(dictionaries)
        .classify(generate_text(dice, 10_000, "aa") + generate_text(dice, 30_000, "cc"))
        .language
        == "cc"
    )


def test_two_word_texts_are_identified_with_sufficient_margin(dictionaries, dice):
    classifier = LanguageClassifier(dictionaries)
    predictions = [
        (language, classifier.classify(generate_sentence(dice, 2, language)))
        for language in [*SYLLABLES] * 100
    ]
    correct = [
        prediction.language == language and prediction.score >= LEAST_MARGIN
        for language, prediction in predictions
    ]
    assert sum(correct) / len(correct) > 0.8


def test_low_margins_are_rejected_and_ties_resolve_to_most_common_language(
    spark, dictionaries, dice
):
    rows = [
        (1, generate_text(dice, 3, "cc")),
        (2, "Ω"),
        (3, "zzz " * 500),
        (4, "12 34 !"),
        (5, None),
        (6, ""),
    ]
    predictions = identify_languages(documents(spark, rows), dictionaries).select(
        "doc_id", "lang_pred", "rejected"
    )
    expected = [
        (1, "cc", False),
        (2, "bb", True),
        (3, "bb", True),
        (4, "und", True),
        (5, "und", True),
        (6, "und", True),
    ]
    assert sorted(rows_of(predictions)) == expected


def test_mislabelled_document_is_excluded_from_dictionary(spark, labelled, dice):
    mislabelled_text = generate_text(dice, 5, "cc")[:EXCERPT_CHARACTERS]
    assert (
        mislabelled_text.lower().encode()
        not in learn_dictionaries(
            documents(spark, [*labelled, (999, mislabelled_text, "aa")])
        )["aa"]
    )


def test_training_respects_size_and_language_limits(spark, labelled):
    docs = documents(spark, labelled)
    sampled_dicts = learn_dictionaries(docs, sample_documents=4)
    assert all(
        len(content.decode()) <= 4 * (EXCERPT_CHARACTERS + 2)
        for content in sampled_dicts.values()
    )
    with pytest.raises(ValueError, match="more than 2"):
        learn_dictionaries(docs, most_languages=2)
    full_text_dicts = learn_dictionaries(docs, excerpt_characters=None)
    assert all(
        text.lower().encode() in full_text_dicts[language]
        for _, text, language in labelled
    )


def test_learns_language_from_single_heavily_duplicated_row(spark, labelled):
    docs = documents(spark, labelled + [(7, "ελληνικά", "el")] * 50_000)
    assert "ελληνικά" in learn_dictionaries(docs, sample_documents=2)["el"].decode()


def test_edge_case_rows(spark, dictionaries):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert set(learn_dictionaries(docs)) == set(SYLLABLES)
    predictions = identify_languages(docs, dictionaries)
    assert predictions.columns.count("score") == 1 and len(rows_of(predictions)) == len(
        make_edge_case_rows()
    )
    identified = drop_unidentified(docs, dictionaries)
    assert identified.columns == docs.columns
    assert to_multiset([row[0] for row in rows_of(identified)]) == to_multiset(
        [1, 1, 1, 2, None, None, 6, 7]
    )


def test_empty_input_and_empty_dictionaries(spark, dictionaries):
    assert learn_dictionaries(documents(spark, [])) == {}
    assert rows_of(identify_languages(documents(spark, []), dictionaries)) == []
    assert identify_languages(documents(spark, [(1, "text")]), {}).first()[-3:] == (
        "und",
        0.0,
        True,
    )
