"""Collocation mining: find phrases of strongly associated words using a prefix-free parse of the corpus.

The parse follows Boucher et al., "Prefix-free parsing for building big BWTs", 2019. A window of words whose hash is
divisible by a modulus is a trigger, and a chunk runs from one trigger to the end of the next, so repeated text yields
the same chunks at any position. Phrases are counted once per distinct chunk and weighted by its frequency. Adjacent
chunks overlap by one trigger, so no phrase is split; phrases starting in the overlap count towards the later chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import rebatch_by_bytes
from rollbook.llm.bloom import Membership, build_bloom_filter
from rollbook.llm.corpus import UNDETERMINED_LANGUAGE, read_documents, text_bytes
from rollbook.llm.words import Words, compute_ngram_hashes
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.operators.ordering import number_rows
from rollbook.session import register_module_by_value
from rollbook.storage.workspace import materialize, settle

register_module_by_value(__name__)

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is dropped if a longer phrase accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
# Mean chunk length in words. Shorter chunks deduplicate better, but have proportionally more overlap.
MODULUS = 32

# Phrases never span these delimiters. In a chunk, each is normalised to a standalone "." token.
_BREAKS, _BREAK = b".,;:!?\n\v\f\r", b"."
_BREAK_TRANSLATION = bytes.maketrans(_BREAKS, _BREAK * len(_BREAKS))
_BYTES_PER_BATCH = 3 << 20
_PHRASE_KEY = ("lang", "phrase")


def build_chunk_dictionary(
    docs: DataFrame, overlap: int = MAX_WORDS - 1, modulus: int = MODULUS
) -> DataFrame:
    """Return each distinct UTF-8 ``chunk`` per ``lang``, with its ``frequency`` in the parse.

    The last ``overlap`` words of a chunk also start the next one. Each text is padded with that many trailing delimiters.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_bytes().alias("data"))
    chunks = texts.mapInArrow(
        partial(_parse_chunks, overlap, modulus), "lang string, chunk binary"
    )
    return settle(chunks.groupBy("lang", "chunk").agg(F.count("*").alias("frequency")))


def _parse_chunks(
    overlap: int, modulus: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    padded_break = b" " + _BREAK + b" "
    for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_BATCH):
        normalised = (
            data.translate(_BREAK_TRANSLATION) + _BREAK * overlap
            for data in batch["data"].to_pylist()
        )
        words = Words.of(
            pa.array(
                [data.replace(_BREAK, padded_break) for data in normalised],
                pa.large_binary(),
            )
        )
        row_ids = words.owners()
        text_ends = words.bounds[1:] - overlap
        is_chunk_start = compute_ngram_hashes(words.hashes(), overlap) % modulus == 0
        is_chunk_start[words.bounds[:-1]] = True
        starts = np.flatnonzero(is_chunk_start)
        starts = starts[starts < text_ends[row_ids[starts]]]
        ends = (
            np.minimum(
                np.append(starts, len(is_chunk_start))[1:], text_ends[row_ids[starts]]
            )
            + overlap
        )
        chunks = words.spelled(starts, ends - starts)
        yield pa.record_batch(
            {"lang": batch["lang"].take(row_ids[starts]), "chunk": chunks}
        )


def _count_weighted_phrases(
    length: int,
    overlap: int,
    may_be_frequent: Membership | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``length`` words that start before a chunk's overlap, weighted by chunk frequency."""
    for batch in rebatch_by_bytes(batches, "chunk", _BYTES_PER_BATCH):
        words = Words.of(batch["chunk"])
        row_ids = words.owners()
        starts = np.flatnonzero(
            np.arange(len(row_ids)) < (words.bounds[1:] - overlap)[row_ids]
        )
        breaks_before = np.r_[0, np.cumsum(words.equal_to(_BREAK))]
        starts = starts[breaks_before[starts] == breaks_before[starts + length]]
        if may_be_frequent:
            is_candidate = may_be_frequent(
                compute_ngram_hashes(words.hashes(), length - 1)
            )
            starts = starts[is_candidate[starts] & is_candidate[starts + 1]]

        group_keys = {
            f"word{offset}": words.numbers[starts + offset] for offset in range(length)
        }
        group_keys["lang"] = (
            batch["lang"].dictionary_encode().indices.take(row_ids[starts])
        )
        occurrences = pa.table(
            group_keys
            | {"start": starts, "weight": batch["frequency"].take(row_ids[starts])}
        )
        counts = occurrences.group_by(list(group_keys), use_threads=False).aggregate(
            [("start", "min"), ("weight", "sum")]
        )
        first_starts = counts["start_min"].to_numpy()
        phrases = words.spelled(first_starts, np.full(len(first_starts), length))
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_ids[first_starts]),
                "phrase": phrases,
                "count": counts["weight_sum"].to_numpy(),
            }
        )


def _hash_phrases(length: int, phrases: pa.RecordBatch) -> np.ndarray:
    words = Words.of(phrases["phrase"])
    return compute_ngram_hashes(words.hashes(), length)[words.bounds[:-1]]


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return ``lang``, ``phrase``, its length in ``words`` and its exact ``count``, including overlapping occurrences.

    The result has all unigrams, plus longer phrases that occur at least ``min_count`` times. Lengths are counted in
    increasing order for Apriori pruning: an n-gram can only be frequent if both of its (n-1)-grams are.
    """
    if max_words < 2 or min_count < 1 or modulus < 1:
        raise ValueError(
            "a phrase has at least two words, and the least count and the modulus are positive"
        )
    overlap = max_words - 1
    dictionary = build_chunk_dictionary(docs, overlap, modulus)
    levels = []
    for length in range(1, max_words + 1):
        # Nearly every word in a text is frequent, so the Bloom filter only helps for trigrams and longer.
        subphrases = levels[-1].select("phrase") if length > 2 else None
        bloom_filter = subphrases and build_bloom_filter(
            subphrases, partial(_hash_phrases, length - 1), subphrases.count()
        )
        count_fn = partial(_count_weighted_phrases, length, overlap, bloom_filter)
        partial_counts = dictionary.mapInArrow(
            count_fn, "lang string, phrase binary, count bigint"
        )
        counts = partial_counts.groupBy(*_PHRASE_KEY).agg(
            F.lit(length).alias("words"), F.sum("count").alias("count")
        )
        levels.append(
            settle(counts.where(F.col("count") >= (min_count if length > 1 else 1)))
        )
    return union_by_name(levels).withColumn("phrase", F.col("phrase").cast("string"))


def _slice_words(phrase_col: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase_col, " "), start, length), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, max_words: int, percent: int
) -> DataFrame:
    """Drop a candidate if a longer one accounts for at least ``percent`` percent of its occurrences."""
    spans = [
        (start, length)
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    if not spans:
        return candidates
    num_words = F.col("words")
    subphrases = (
        F.when(
            (num_words > length) & (num_words >= start + length - 1),
            _slice_words("phrase", F.lit(start), F.lit(length)),
        )
        for start, length in spans
    )
    exploded = candidates.select(
        "lang", F.explode(F.array_compact(F.array(*subphrases))).alias("phrase"), "a"
    )
    joined = candidates.join(
        exploded.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("longer")),
        list(_PHRASE_KEY),
        "left",
    )
    return joined.where(
        F.isnull("longer") | (100 * F.col("longer") < percent * F.col("a"))
    ).drop("longer")


def _find_min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the ``score`` and the part counts ``l`` and ``r`` of each candidate's lowest-scoring split."""
    split_pos = F.col("cut")
    num_words = F.col("words")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    for side, part in (
        ("l", _slice_words("phrase", F.lit(1), split_pos)),
        ("r", _slice_words("phrase", split_pos + 1, num_words)),
    ):
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        splits = lookup_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    score = F.expr(
        f"CAST(a AS decimal(38, 0)) * a * {SCORE_SCALE} div (CAST(l AS decimal(38, 0)) * r)"
    )
    min_split = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return (
        splits.groupBy(*_PHRASE_KEY, "a")
        .agg(min_split.alias("weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.*")
        .drop("cut")
    )


def score_phrases(
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Score and rank the output of ``count_phrases``. See ``mine_collocations`` for the result columns."""
    totals = materialize(
        counts.where(F.col("words") == 1).groupBy("lang").agg(F.sum("count").alias("n"))
    )
    frequent = counts.where(F.col("count") >= min_count)
    candidates = frequent.where(F.col("words") > 1).withColumnRenamed("count", "a")
    scored = settle(
        _find_min_score_splits(
            _drop_subsumed_phrases(candidates, max_words, subsumption_percent), frequent
        )
    )
    with_sort_keys = scored.withColumns(
        {"by_score": -F.col("score"), "by_count": -F.col("a")}
    )
    ranked = number_rows(
        with_sort_keys, ["lang"], ["by_score", "by_count", "phrase"], "rank"
    )
    return lookup_join(ranked, totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return each frequent ``phrase`` that is not subsumed by a longer one, with its 1-based ``rank`` within ``lang``.

    A-Z are lowercased, spaces and tabs separate words, and no phrase spans a line break or any of ``.,;:!?``.
    ``a`` is the phrase count and ``n`` is the language's total word count. For a two-way split, ``l`` and ``r`` are
    the counts of the parts, and ``score`` is the exact floor of ``1_000_000 * a * a / (l * r)``. The lowest-scoring
    split is used, with ties going to the first. Ranking is by score descending, ``a`` descending, then phrase bytes.

    A null language is treated as ``und`` and a null text as empty. Texts are never truncated, and duplicate rows
    are all counted. IDs and other columns are ignored. Empty input produces an empty result.
    """
    counts = count_phrases(docs, max_words, min_count, modulus)
    return score_phrases(counts, max_words, min_count, subsumption_percent)


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two or three words for each language in the corpus."""
    return mine_collocations(read_documents(spark, data_dir)).where(
        F.col("rank") <= PHRASES_PER_LANGUAGE
    )
