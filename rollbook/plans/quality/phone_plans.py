"""Validate contact phone numbers against national numbering plans.

A plan defines the trunk prefix and national number pattern for one calling code. The bundled
``numbering_plans.csv`` covers the larger countries by length and leading digits, and can be replaced by a
file with the same schema. Numbers with any other assigned calling code are reported as unchecked.
Validation cannot tell whether a number is in service.
"""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.phones import PHONE_COLUMNS, e164_phone, preferred_phone
from rollbook.functions.text import (
    empty_as_null,
    is_blank,
    null_string,
    null_as_empty,
    single_spaced,
)
from rollbook.operators.joins import lookup_join
from rollbook.sources.tables import Roster, SchoolIds, read_table
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize

DEFAULT_PLANS_PATH = Path(__file__).with_name("numbering_plans.csv")

# Calling codes assigned to countries, territories and global services. No code is a prefix of another.
CALLING_CODE_PATTERN = (
    "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|21[1-368]|2[2-46]\d|25[0-8]|29[017-9]|35\d|37[0-8]|38[0-35-79]|42[013]|5[09]\d"
    r"|67[02-9]|68[0-35-9]|69[0-2]|80[08]|85[02356]|870|88[0-36]|96[0-8]|97[0-79]|99[2-68]"
)
FALLBACK_NATIONAL_PATTERN = r"\d{4,14}"
MAX_DIGITS = 15

# The syntax of a trailing extension, and the letter-to-digit mapping of a telephone keypad.
EXTENSION_PATTERN = r"(?i)(?<![a-z])(?:;ext=|extension|extn?|x|#|,,)[ .:]*(\d{1,7})#?\z"
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYPAD_DIGITS = "22233344455566677778889999"
TRAILING_COMMENT_PATTERN = r" ?\([^\d()]*+\)\z"

# Regex subset allowed in stored plans: alternations of digit and digit-class sequences, with optional quantifiers.
_ASCENDING_RANGE_PATTERN = "|".join(f"{digit}-[{digit}-9]" for digit in range(10))
_DIGIT_SEQUENCE_PATTERN = (
    rf"(?:(?:\d|\[(?:{_ASCENDING_RANGE_PATTERN}|\d)++\])(?:\{{\d\d?(?:,\d\d?)?\}})?)++"
)
STORED_PATTERN_SYNTAX = (
    rf"^{_DIGIT_SEQUENCE_PATTERN}(?:\|{_DIGIT_SEQUENCE_PATTERN})*+\z"
)


def _build_number_pattern(trunk_prefix: Column, national_pattern: Column) -> Column:
    """Build a full-number regex that captures the national part and consumes the trunk prefix only if needed."""
    return F.format_string(
        "^%s(?:%s)??(%s)$", "calling_code", trunk_prefix, national_pattern
    )


def read_plans(spark: SparkSession, path: str | Path = DEFAULT_PLANS_PATH) -> DataFrame:
    """Read a local plan file for ``check_numbers``, adding a fallback plan for each assigned code it omits."""
    with open(path, encoding="utf-8", newline="") as file:
        file_plans = list(csv.DictReader(file))
    file_codes = {plan["calling_code"] for plan in file_plans}
    if invalid_codes := sorted(
        code for code in file_codes if not re.fullmatch("[0-9]{1,3}", code)
    ):
        raise ValueError(f"{path} lists impossible calling codes: {invalid_codes}")
    assigned_codes = {
        code
        for code in map(str, range(1000))
        if re.fullmatch(CALLING_CODE_PATTERN, code)
    }
    schema = pa.schema(
        dict.fromkeys(
            ("calling_code", "region", "trunk_prefix", "national_number"), pa.string()
        )
    )
    plans = pa.Table.from_pylist(
        file_plans
        + [{"calling_code": code} for code in sorted(assigned_codes - file_codes)],
        schema,
    )
    pattern = _build_number_pattern(
        null_as_empty("trunk_prefix"),
        F.coalesce("national_number", F.lit(FALLBACK_NATIONAL_PATTERN)),
    )
    is_fallback = F.isnull("national_number").alias("is_stand_in")
    return spark.createDataFrame(plans).select(
        "calling_code", "region", pattern.alias("shape"), is_fallback
    )


def parse_stored_plans(plans: DataFrame) -> DataFrame:
    """Convert the ``numbering_plans`` table to plans for ``check_numbers``. Malformed patterns match nothing."""
    quantifier_bounds = F.transform(
        F.regexp_extract_all("number_pattern", F.lit(r"\d+,\d+"), 0),
        lambda x: F.split(x, ","),
    )
    has_valid_bounds = F.forall(
        quantifier_bounds,
        lambda bounds: bounds[0].try_cast("int") <= bounds[1].try_cast("int"),
    )
    is_valid = F.col("number_pattern").rlike(STORED_PATTERN_SYNTAX) & has_valid_bounds
    pattern = _build_number_pattern(
        F.regexp_extract(null_as_empty("trunk_prefix"), r"^\d*\z", 0),
        F.col("number_pattern"),
    )
    patterns = plans.select(
        "calling_code", F.when(is_valid, pattern).alias("shape")
    ).distinct()
    return patterns.withColumns({"region": null_string(), "is_stand_in": F.lit(False)})


def _normalize_numbers(numbers: DataFrame, home_code: str, exit_code: str) -> DataFrame:
    """Parse ``number`` into ``extension`` and ``_digits``, the full number starting with its calling code."""
    cleaned = F.regexp_replace(single_spaced("number"), TRAILING_COMMENT_PATTERN, "")
    base_number = F.regexp_extract(
        F.regexp_replace(cleaned, EXTENSION_PATTERN, ""), r"[+\d].*", 0
    )
    parsed = numbers.withColumns(
        {
            "extension": empty_as_null(F.regexp_extract(cleaned, EXTENSION_PATTERN, 1)),
            "_dialled": base_number,
        }
    ).withColumn("_digits", _to_keypad_digits(F.col("_dialled")))

    international_digits = (
        F.when(F.col("_dialled").startswith("+"), F.col("_digits"))
        .when(
            F.col("_digits").startswith(exit_code),
            F.substr("_digits", F.lit(len(exit_code) + 1)),
        )
        .when(F.col("_digits") != "", F.concat(F.lit(home_code), "_digits"))
    )
    return parsed.withColumn("_digits", null_as_empty(international_digits))


def check_numbers(
    numbers: DataFrame, plans: DataFrame, home_code: str = "1", exit_code: str = "011"
) -> DataFrame:
    """Parse ``number`` as dialled from the home country and validate it against its country's plans.

    Adds ``calling_code``, ``region``, ``extension``, ``verdict`` and, for valid numbers, ``e164_phone``. A number
    is ``valid`` if it matches any plan, either as is or with the trunk prefix removed. It is ``unchecked`` if it
    matches only a fallback plan. Any other verdict is the failure reason.
    """
    normalized = materialize(_normalize_numbers(numbers, home_code, exit_code))
    candidate_codes = F.explode(
        F.array(*(F.substring("_digits", 1, length) for length in (1, 2, 3)))
    )
    candidates = (
        normalized.select("_digits")
        .distinct()
        .withColumn("calling_code", candidate_codes)
        .join(plans, "calling_code")
    )
    # Check the length first: wide quantifiers could cause excessive backtracking on very long input.
    matches = F.when(
        F.length("_digits") <= 2 * MAX_DIGITS,
        F.regexp_extract_all("_digits", F.col("shape"), 1),
    )
    matched_number = F.concat("calling_code", F.get(matches, 0))
    match_length = F.when(
        F.length("accepted") <= MAX_DIGITS, F.length("accepted")
    ).alias("fit")
    best_match = F.max(
        F.struct(match_length, "calling_code", "accepted", "region", "is_stand_in")
    ).alias("_best")
    match_results = (
        candidates.withColumn("accepted", matched_number)
        .groupBy("_digits")
        .agg(best_match)
    )

    has_match = F.isnotnull("_best.fit")
    verdict = (
        F.when(F.col("_digits") == "", "not_a_number")
        .when(F.isnull("_best"), "unknown_country")
        .when(has_match & F.col("_best.is_stand_in"), "unchecked")
        .when(has_match, "valid")
        .otherwise("not_in_plan")
    )
    return lookup_join(normalized, match_results, ["_digits"], "left").select(
        *numbers.columns,
        "_best.calling_code",
        "_best.region",
        "extension",
        verdict.alias("verdict"),
        F.when(verdict == "valid", F.concat(F.lit("+"), "_best.accepted")).alias(
            "e164_phone"
        ),
    )


def remove_invalid_phones(roster: Roster, plans: DataFrame) -> tuple[Roster, DataFrame]:
    """Null out all phones of contacts whose preferred number is well-formed but matches no plan.

    Returns the updated roster and the warning notices.
    """
    validated = check_numbers(
        roster.family_contacts.withColumn("number", e164_phone(preferred_phone())),
        plans,
    )
    is_invalid = F.isnotnull("number") & ~F.col("verdict").isin("valid", "unchecked")
    validated = materialize(validated.withColumn("is_unfit", is_invalid))
    phones = {
        column: F.when(~F.col("is_unfit"), F.col(column))
        for column in PHONE_COLUMNS.values()
    }
    contacts = validated.withColumns(phones).select(roster.family_contacts.columns)
    return (
        Roster(
            lambda name: contacts if name == "family_contacts" else roster.load(name),
            roster.chosen,
        ),
        build_notices(
            validated.where("is_unfit"),
            Outcome.WARNING,
            "phone_not_in_plan",
            "contact_id",
            "number",
        ),
    )


def _to_keypad_digits(text: Column) -> Column:
    """Extract the digits, mapping letters to keypad digits if there are three or more, as in 1-800-FLOWERS."""
    translated = F.translate(
        text, KEYPAD_LETTERS + KEYPAD_LETTERS.lower(), KEYPAD_DIGITS * 2
    )
    return F.regexp_replace(
        F.when(F.regexp_count(text, F.lit("[A-Za-z]")) >= 3, translated).otherwise(
            text
        ),
        r"\D",
        "",
    )


def phone_numbering_plan_check(
    spark: SparkSession,
    data_dir: str,
    *,
    plans_file: str | None = None,
    schools: SchoolIds = None,
) -> DataFrame:
    """Validate every non-blank contact phone number, as dialled from the US, and format valid ones as E.164."""
    contacts = read_table(spark, data_dir, "family_contacts", schools)
    phones = [F.col(column).alias(kind) for kind, column in PHONE_COLUMNS.items()]
    id_columns = ["school_id", "source_pos", "contact_id"]
    numbers = (
        contacts.select(*id_columns, *phones)
        .distinct()
        .unpivot(id_columns, list(PHONE_COLUMNS), "phone_kind", "number")
    )
    return check_numbers(
        numbers.where(~is_blank("number")),
        read_plans(spark, plans_file or DEFAULT_PLANS_PATH),
    )


def form_phone_check(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Validate additional phone numbers from contact forms against the ``numbering_plans`` table in ``data_dir``."""
    form_phones = read_table(spark, data_dir, "contact_phones", schools)
    numbers = form_phones.select(
        "school_id", "source_pos", "contact_id", F.col("form_phone").alias("number")
    ).distinct()
    plans = parse_stored_plans(read_table(spark, data_dir, "numbering_plans"))
    return check_numbers(numbers.where(~is_blank("number")), plans).drop("region")
