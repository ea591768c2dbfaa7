"""Tests for multi-megabyte texts that share a long prefix. All text and PII is synthetic."""

import hashlib
import random
import zlib

import pytest

from rollbook.llm.exact_dedup import exact_copy_report
from rollbook.llm.mixing import fixed_weights, mix_sources
from rollbook.llm.personal_data import pii_report
from rollbook.llm.repeat_dedup import repeat_removal_report
from rollbook.llm.sharding import shard_report
from rollbook.llm.simhash import near_duplicate_report
from tests.llm.corpora import documents, generate_text, utf8, write_documents
from tests.llm.test_personal_data import reference_pii_summary
from tests.llm.test_simhash import reference_fingerprint
from tests.support import to_multiset, rows_of

PII_SUFFIX = " Ä kim@home.example 10.0.0.1 or 4111 1111 1111 1111 or +44 20 7946 0000"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return a base text, a lowercase copy, a copy with PII appended, and a text sharing only the first half."""
    rng = random.Random(3)
    prefix, suffix, other_suffix = (generate_text(rng, 20_000) for _ in range(3))
    return [
        f"{prefix}<{suffix}",
        f"{prefix}<{suffix}".lower(),
        f"{prefix}<{suffix}{PII_SUFFIX}",
        f"{prefix}>{other_suffix}",
    ]


@pytest.fixture(scope="module")
def long_dir(spark, texts, tmp_path_factory) -> str:
    assert min(map(len, texts)) > 2 << 20
    return write_documents(tmp_path_factory.mktemp("long"), list(enumerate(texts)))


def test_exact_dedup_compares_full_text(spark, long_dir):
    result = exact_copy_report(spark, long_dir).select("doc_id", "keep_id")
    assert sorted(rows_of(result)) == [(0, 1), (1, 1), (2, 2), (3, 3)]


def test_fingerprints_include_every_shingle(spark, texts, long_dir):
    result = sorted(
        rows_of(
            near_duplicate_report(spark, long_dir).select(
                "doc_id", "fingerprint", "component_id"
            )
        )
    )
    assert [component for *_, component in result] == [0, 0, 0, 3]
    assert result[2][1] == f"{reference_fingerprint(utf8(texts[2])):016x}"


def test_megabyte_long_repeat_is_removed_as_single_span(spark, texts, tmp_path):
    rows = [(0, texts[2]), (1, texts[3])]
    prefix_length = texts[0].index("<")
    expected = [
        (
            doc_id,
            len(utf8(text)),
            prefix_length,
            1,
            hashlib.sha256(utf8(text[prefix_length:])).hexdigest(),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        repeat_removal_report(spark, write_documents(tmp_path, rows))
    ) == to_multiset(expected)


def test_pii_detection_handles_end_of_text_and_thousands_of_matches(
    spark, texts, tmp_path
):
    rows = [(0, texts[2]), (1, PII_SUFFIX * 20_000)]
    result = pii_report(spark, write_documents(tmp_path, rows))
    assert to_multiset(result.drop("spans")) == to_multiset(
        [reference_pii_summary(*row) for row in rows]
    )


def test_shard_report_sizes_and_checksums_cover_full_text(spark, texts, long_dir):
    expected = [
        (doc_id, len(utf8(text)) + 1, zlib.crc32(utf8(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(
        shard_report(spark, long_dir).select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected)


def test_upsampling_preserves_full_text(spark, texts):
    docs = documents(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )
    mixed = rows_of(
        mix_sources(docs, fixed_weights({"web": 1}), epochs=3).select("doc_id", "text")
    )
    assert len(mixed) > len(texts) and all(
        text == texts[doc_id] for doc_id, text in mixed
    )
