"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from excerpts of labelled documents. A text is assigned
the language whose dictionary compresses it best. Its score is the fraction of bytes saved over the next best
option, either another dictionary or no dictionary. Texts with a low margin are rejected: mixed-language texts,
languages unseen in training, and repetitive junk. The threshold is calibrated by holding out one language at a
time and measuring the margins its texts reach when classified as another.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import recode
from rollbook.llm.batches import release_memory
from rollbook.llm.corpus import (
    UNDETERMINED_LANGUAGE,
    read_documents,
    text_bytes,
    unpack_row,
    pack_row,
)
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of training documents per language. Each contributes one excerpt.
SAMPLE_DOCUMENTS = 1000
EXCERPT_CHARACTERS = 160
# Together with the sample size, this bounds the size of the dictionaries broadcast to every executor.
MAX_LANGUAGES = 500
# The calibrated margin rejects this fraction of a held-out language's excerpts, and is never below LEAST_MARGIN.
REJECTED_SHARE, LEAST_MARGIN = 0.95, 0.02
# Compress texts in chunks; otherwise a long text would soon act as its own dictionary.
CHUNK_BYTES = 1024
_FRAME_OVERHEAD = 5
# Zstandard does not search for matches in the last bytes of a block, and stores a block uncompressed if the gain is
# small. Without trailing padding, texts of a few words would compress to the same size in every language.
_PADDING = bytes(32)
_SAMPLING_RANGE = 1 << 62


class LanguagePrediction(NamedTuple):
    language: str
    score: float


class LanguageDictionaries(dict[str, bytes]):
    """Compression dictionaries keyed by language, with the minimum margin required to accept a prediction."""

    least_margin = LEAST_MARGIN


class LanguageClassifier:
    """Classifies texts by their compressed size under each dictionary. Ties go to the language listed first."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._compressors = [
            _build_compressor(content) for content in (*dictionaries.values(), b"")
        ]

    def classify(self, text: str) -> LanguagePrediction:
        if not self._languages or not any(map(str.isalpha, text)):
            return LanguagePrediction(UNDETERMINED_LANGUAGE, 0.0)
        data = memoryview(_normalize_text(text) + _PADDING)
        chunks = [
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            - _FRAME_OVERHEAD * len(chunks)
            for compressor in self._compressors
        ]
        best_index = sizes.index(min(sizes[:-1]))
        best_size = sizes.pop(best_index)
        return LanguagePrediction(
            self._languages[best_index], max(0.0, 1 - best_size / min(sizes))
        )


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that stores literals uncompressed, so that only matches reduce the output size."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=17,
        window_log=max(len(content).bit_length() + 1, 17),
        write_content_size=False,
        write_dict_id=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def learn_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    most_languages: int = MAX_LANGUAGES,
    excerpt_characters: int | None = EXCERPT_CHARACTERS,
) -> LanguageDictionaries:
    """Train a dictionary for each ``lang``, ordered by descending document count.

    Each is built from at most ``sample_documents`` documents sampled by hash, using one excerpt per document at a
    hash-derived offset, or the full text if ``excerpt_characters`` is None. Rows with a null language or no letters
    are ignored. More than ``most_languages`` labels raise ``ValueError`` instead of being truncated.
    """
    length = (
        F.length("text") if excerpt_characters is None else F.lit(excerpt_characters)
    )
    valid_docs = labelled_docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    sample_hash = F.pmod(F.xxhash64("doc_id", "text"), _SAMPLING_RANGE)
    start = (
        F.pmod(F.hash(sample_hash), F.greatest(F.length("text") - length, F.lit(0)) + 1)
        + 1
    )
    excerpts = valid_docs.select(
        F.col("lang").cast("string"),
        sample_hash.alias("draw"),
        F.substring("text", start, length).alias("excerpt"),
    )
    language_stats = excerpts.groupBy("lang").agg(
        F.count("*").alias("documents"), F.min("draw").alias("least_draw")
    )
    by_frequency = language_stats.orderBy(F.desc("documents"), "lang").take(
        most_languages + 1
    )
    if len(by_frequency) > most_languages:
        raise ValueError(f"there are more than {most_languages} different languages")
    if not by_frequency:
        return LanguageDictionaries()

    # Pre-filter by hash so that only about twice the sample size is shuffled, however common a language is.
    cutoffs = {
        row.lang: max(
            row.least_draw,
            min(
                _SAMPLING_RANGE,
                _SAMPLING_RANGE * (2 * sample_documents + 100) // row.documents,
            ),
        )
        for row in by_frequency
    }
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    ranked = excerpts.where(F.col("draw") <= recode("lang", cutoffs)).withColumn(
        "turn", sample_rank
    )
    samples: dict[str, list[str]] = {row.lang: [] for row in by_frequency}
    for row in sorted(ranked.where(F.col("turn") <= sample_documents).collect()):
        samples[row.lang].append(row.excerpt)
    cleaned = _drop_misclassified_samples(samples)
    dictionaries = _build_dictionaries(cleaned)
    dictionaries.least_margin = _calibrate_margin(dictionaries, cleaned)
    return dictionaries


def _build_dictionaries(samples: Mapping[str, Sequence[str]]) -> LanguageDictionaries:
    return LanguageDictionaries(
        {
            language: _normalize_text(" ".join(excerpts))
            for language, excerpts in samples.items()
        }
    )


def _calibrate_margin(
    dictionaries: Mapping[str, bytes], samples: Mapping[str, Sequence[str]]
) -> float:
    """Calibrate the minimum margin by holding out one language at a time.

    Uses the median across languages, so that two labels for nearly the same language do not raise it for all.
    """
    margins = []
    for held_out, excerpts in samples.items():
        classifier = LanguageClassifier(
            {
                language: content
                for language, content in dictionaries.items()
                if language != held_out
            }
        )
        margins.append(
            np.quantile(
                [classifier.classify(excerpt).score for excerpt in excerpts],
                REJECTED_SHARE,
            )
        )
    return max(LEAST_MARGIN, float(np.median(margins)))


def _drop_misclassified_samples(
    samples: Mapping[str, Sequence[str]],
) -> dict[str, Sequence[str]]:
    """Drop excerpts that two-fold cross-validation assigns to another language, such as quotations."""
    cleaned: dict[str, list[str]] = {language: [] for language in samples}
    for fold in (0, 1):
        classifier = LanguageClassifier(
            _build_dictionaries(
                {
                    language: excerpts[1 - fold :: 2] or excerpts
                    for language, excerpts in samples.items()
                }
            )
        )
        for language, excerpts in samples.items():
            for excerpt in excerpts[fold::2]:
                prediction = classifier.classify(excerpt)
                if prediction.language == language or prediction.score < LEAST_MARGIN:
                    cleaned[language].append(excerpt)
    return {
        language: cleaned[language] or excerpts
        for language, excerpts in samples.items()
    }


def _predict_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float | None
) -> DataFrame:
    if min_margin is None:
        min_margin = (
            dictionaries.least_margin
            if isinstance(dictionaries, LanguageDictionaries)
            else LEAST_MARGIN
        )
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def classify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = LanguageClassifier(broadcast_dictionaries.value)
        for batch in texts:
            predictions = [
                classifier.classify(data.as_py().decode(errors="replace"))
                for data in batch
            ]
            yield pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )
        release_memory()

    # Marked nondeterministic only to stop Spark from evaluating the UDF a second time for a filter.
    classify_udf = F.arrow_udf(
        classify, "language string, score double"
    ).asNondeterministic()
    is_rejected = (F.col("verdict.language") == UNDETERMINED_LANGUAGE) | (
        F.col("verdict.score") < min_margin
    )
    return docs.select(
        pack_row(docs), classify_udf(text_bytes()).alias("verdict")
    ).select(
        "row",
        F.col("verdict.language").alias("lang_pred"),
        "verdict.score",
        is_rejected.alias("rejected"),
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float | None = None
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and a ``rejected`` flag.

    Predictions use only the text, without truncation. A text that is null or has no letters is labelled ``und`` and
    rejected, as is every text if there are no dictionaries. A text scoring below ``min_margin`` (by default the
    calibrated margin) is rejected but keeps its predicted language. Ties go to the first dictionary. Each input row
    produces one output row regardless of text length, and empty input gives empty output.
    """
    return unpack_row(
        _predict_languages(docs, dictionaries, min_margin),
        "lang_pred",
        "score",
        "rejected",
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float | None = None
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return unpack_row(
        _predict_languages(docs, dictionaries, min_margin).where(~F.col("rejected"))
    )


def is_held_out() -> Column:
    """Return a predicate selecting a 25% holdout set by id hash. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def language_report(
    spark: SparkSession, data_dir: str, **training_options: int | None
) -> DataFrame:
    """Report every document's predicted language. Training excludes the 25% held out for measuring accuracy.

    Keyword arguments are passed to ``learn_dictionaries``.
    """
    docs = read_documents(spark, data_dir)
    dictionaries = learn_dictionaries(docs.where(~is_held_out()), **training_options)
    predictions = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
