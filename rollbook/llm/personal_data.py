"""Detect and mask PII using only native Spark expressions, without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords raise or lower their
score. Formats that are common in non-PII text start below the threshold and need a supporting keyword to be reported.

Regex matching dominates the runtime, so each pattern only runs on texts that pass a cheaper prefilter.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import null_as_empty
from rollbook.llm.corpus import read_documents
from rollbook.llm.expressions import let, prefix_sums

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex that must not match the empty string. ``cues`` and ``doubts`` are case-insensitive
    regexes for context keywords that raise and lower the score, respectively. ``screen`` is a cheap prefilter that
    must accept every text with a valid match; detectors with the same prefilter share its result.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    cues: str | None = None
    doubts: str | None = None
    screen: Callable[[Column], Column] = F.isnotnull

    def rate(self, value: Column, context: Column) -> Column:
        """Return the score of a match, or null if it fails validation."""
        score = F.lit(self.score)
        for keywords, weight in (
            (self.cues, CONTEXT_WEIGHT),
            (self.doubts, -CONTEXT_WEIGHT),
        ):
            if keywords:
                score += context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int") * weight
        score = F.least(score, F.lit(1.0))
        return F.when(self.confirms(value), score) if self.confirms else score


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int")
        return acc + F.when(position % 2 == 1, digit).when(
            digit < 5, 2 * digit
        ).otherwise(2 * digit - 9)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN's mod-97 checksum, in which letters map to 10 through 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _make_card_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda value: let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(min_len, max_len) & passes_luhn(digits),
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _has_at_sign(text: Column) -> Column:
    return text.contains("@")


def _has_long_number(text: Column) -> Column:
    """Check for a digit followed by six digits or separators, as in ``1.2.3.4``, or for an IBAN prefix."""
    return text.rlike("[0-9](?:[ ().0-9-]{6}|(?<=[A-Z]{2}.)[0-9])")


def _has_key_or_assignment(text: Column) -> Column:
    return text.contains("AKIA") | text.contains("=") | text.contains(":")


_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta"
)
_PHONE_KEYWORDS = "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono"
_SERIAL_KEYWORDS = "order|invoice|serial|tracking|isbn|sku"

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# A match ends at its country's IBAN length, even if more groups follow. The fallback matches groups greedily.
_IBAN_BODIES = (
    *(
        f"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# These meet the default threshold regardless of context. Possessive quantifiers and lookbehinds do not change the
# matches, but keep runtime linear and stack depth bounded on very long runs of letters or digits.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.875,
        cues="e-?mail|contact|write|courriel|correo",
        doubts="sample|placeholder",
        screen=_has_at_sign,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        _is_ip_address,
        cues="ip|address|host|server|client|login",
        doubts="version|release|section",
        screen=_has_long_number,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.875,
        _make_card_validator(16, 19),
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        _has_long_number,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone_number,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
        _has_long_number,
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_BODIES)})\b",
        0.875,
        passes_mod_97,
        cues="iban|account|bank|konto|compte|cuenta",
        screen=_has_long_number,
    ),
    Detector(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.375,
        _make_card_validator(13, 15),
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        _has_long_number,
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        0.375,
        cues=_PHONE_KEYWORDS,
        doubts=_SERIAL_KEYWORDS,
        screen=_has_long_number,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.375,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        cues="ssn|social security",
        doubts=_SERIAL_KEYWORDS,
        screen=_has_long_number,
    ),
    Detector(
        "credential",
        r"""AKIA[A-Z0-9]{16}\b|(?i:password|passwd|secret|token|api_?key) ?[=:] ?["']?[\w+/-]{12,}+["']?""",
        0.625,
        doubts="sample|placeholder",
        screen=_has_key_or_assignment,
    ),
)


def personal_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans (``kind``, ``start``, ``end``, ``score``), ordered by detector and then by start.

    Offsets are zero-based and counted in code points, with exclusive ends. Each detector takes its leftmost
    non-overlapping matches, and substrings of a rejected match are not retried. Spans of different kinds may overlap.
    """
    prefilters = list(dict.fromkeys(detector.screen for detector in detectors))

    def find_candidates(detector: Detector) -> Column:
        def attach_gaps(values: Column) -> Column:
            gaps = F.split(text, detector.pattern, -1).alias("gaps")
            kind = F.lit(detector.kind).alias("kind")
            return F.when(
                F.size(values) > 0, F.struct(kind, values.alias("values"), gaps)
            )

        return let(
            F.regexp_extract_all(null_as_empty(text), F.lit(detector.pattern), 0),
            attach_gaps,
        )

    def run_detectors(prefilter_results: Column) -> Column:
        return F.array(
            *(
                F.when(
                    prefilter_results[prefilters.index(d.screen)], find_candidates(d)
                )
                for d in detectors
            )
        )

    def score_span(span: Column) -> Column:
        scores = (
            F.when(span["kind"] == d.kind, d.rate(span["value"], span["context"]))
            for d in detectors
        )
        return span.dropFields("value", "context").withField(
            "score", F.coalesce(*scores)
        )

    matches = let(
        F.array(*(prefilter(text) for prefilter in prefilters)), run_detectors
    )
    candidates = F.flatten(F.transform(F.array_compact(matches), _locate_matches))
    return F.filter(
        F.transform(candidates, score_span), lambda span: span["score"] >= min_score
    )


def _locate_matches(found: Column) -> Column:
    """Add context and offsets to each match, deriving offsets from the lengths of the matches and surrounding gaps."""
    values, gaps = found["values"], found["gaps"]

    def build_span(value: Column, i: Column, end: Column) -> Column:
        context_length = F.lit(CONTEXT_CHARACTERS)
        return F.struct(
            found["kind"].alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.concat_ws(
                " ",
                F.right(gaps[i], context_length),
                F.left(gaps[i + 1], context_length),
            ).alias("context"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(
        prefix_sums(segment_lengths), lambda end, i: build_span(values[i], i, end)
    )


def masked(text: Column, spans: Column) -> Column:
    """Replace each span with a mask naming its kind, such as ``[EMAIL]``. Overlapping spans share one mask."""

    def apply_masks(inputs: Column) -> Column:
        utf32, ends = inputs["wide"], inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so that decoding does not strip one that the slice happens to start with.
            encoded = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(encoded, "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= ends[i],
                F.concat(slice_text(ends[i], span["start"]), mask),
            )

        suffix = slice_text(F.element_at(ends, -1), F.shiftright(F.length(utf32), 2))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_gap_and_mask), ""), suffix
        )

    # Fixed-width UTF-32 allows constant-time offset lookups, whereas a string must be scanned from the start.
    inputs = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.array_sort(spans, lambda left, right: left["start"] - right["start"]).alias(
            "spans"
        ),
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(inputs, apply_masks)).otherwise(text)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_spans`` and ``masked_text`` columns.

    Rows are processed independently, so ids and duplicates have no effect. Texts without spans, including null and
    empty ones, are unchanged. Texts are scanned in full regardless of length.
    """
    with_spans = docs.withColumn(
        "personal_spans", personal_spans(F.col("text"), detectors, min_score)
    )
    return with_spans.withColumn(
        "masked_text", masked(F.col("text"), F.col("personal_spans"))
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Mask PII in ``text`` as ``find_pii`` does, preserving all rows and columns."""
    return docs.withColumn(
        "text",
        let(personal_spans(F.col("text")), lambda spans: masked(F.col("text"), spans)),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, the SHA-256 of those spans, and all spans."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )
