"""Tests for column expressions, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook import Site
from rollbook.functions import (
    codes,
    dates,
    forms,
    json_text,
    names,
    phones,
    postal,
    scores,
    text,
)
from tests.support import make_df


def parts(split_fn):
    return lambda name: F.array(*split_fn(name))


CASES = {
    "strip": (
        text.strip_text,
        {" \t\xa0a b\u2003\x1f\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    ),
    "single_spaced": (text.single_spaced, {" a \xa0\x1c b\n": "a b", "": ""}),
    "given_name": (
        names.given_name_token,
        {" Mary Ann ": "MaryAnn", "D'Arcy": "DArcy", '"Jörg"': "Jörg"},
    ),
    "surname": (
        names.surname_token,
        {
            "Müller": "Mueller",
            "Özil": "Özil",
            "van der Berg": "vanderBerg",
            "Freiin von Berg Tal": "VonBerg-Tal",
            "Freiin von Berg zu Tal": "VonBerg-zu-Tal",
            "Graf zu Stein": "GrafzuStein",
            "De La Cruz": "DeLaCruz",
            "Tran Nguyen": "TranNguyen",
            "Nguyen Tran": "Nguyen-Tran",
            "O'Neil  Smith": "ONeil--Smith",
            None: None,
        },
    ),
    "verbatim_address": (
        lambda name: names.verbatim_student_email(
            name, name, Site(student_domain="pupils.example")
        ),
        {'"Mü" O\'Neil': '"Mü"ONeil."Mü"-ONeil@pupils.example'},
    ),
    "staff_address": (
        lambda email: names.staff_address(F.lit("Jo"), F.lit("Voß"), email),
        {
            " j@school.example\t": "j@school.example",
            "j@School.example": "Jo.Voss@school.example",
            None: "Jo.Voss@school.example",
        },
    ),
    "last_word": (
        parts(names.split_name_last_word),
        {
            "Ann Marie Lee": ["Ann Marie", "Lee"],
            " Ann  Lee ": ["Ann ", "Lee"],
            "Lee": ["", "Lee"],
            None: [None, None],
        },
    ),
    "first_word": (
        parts(names.split_name_first_word),
        {"Ann  Marie Lee": ["Ann", "Marie Lee"], "Lee": ["Lee", ""]},
    ),
    "comma": (
        parts(names.split_name_comma),
        {
            "Doe, Jane": ["Jane", "Doe"],
            "Doe, Jr., Jane": ["Jr.", "Doe"],
            "Doe,Jane": [None, "Doe,Jane"],
        },
    ),
    "address_case": (
        postal.address_case,
        {
            "12TH MAIN ST.": "12th Main St.",
            "o'neil-ray rd": "O Neil-ray Rd",
            "Mühle": "M Hle",
            "a𠃣#b": "A #b",
        },
    ),
    "state": (
        postal.state_code,
        {
            " massachusetts ": "MA",
            "ny": "NY",
            "Maine": "MAINE",
            "Meißen": "MEISSEN",
            None: "",
        },
    ),
    "street": (
        lambda line: postal.street_address(F.lit("1 main st"), line),
        {
            "1 MAIN ST ": "1 Main St",
            "apt 2": "1 Main St, Apt 2",
            ",": "1 Main St",
            None: "1 Main St",
        },
    ),
    "class_label": (
        codes.class_label,
        {"DSD II 1. Jahr": "DSD II 1.J", "3/4 Jahr": "3.4 Jahr"},
    ),
    "grade": (
        codes.grade_code,
        {
            "10th (no DSD 2)": "12",
            "Preschool": "Prekindergarten",
            "Adult": "Adult",
            None: "",
        },
    ),
    "guardian_role": (
        codes.guardian_role,
        {" Aunt": "Relative", "Helper": "Parent", "aunt": "Parent", None: "Parent"},
    ),
    "relationship_role": (
        codes.relationship_role,
        {"Helper": "aide", "aunt": "other", " ": "parent", None: "parent"},
    ),
    "staff_role": (
        codes.staff_role,
        {"Substitute ": "substitute", "": "other", None: "teacher"},
    ),
    "date": (
        dates.parse_date,
        {"2024-2-29": date(2024, 2, 29)}
        | dict.fromkeys(
            ["2025-02-29", "2025", "2025-01-01\n", "0000-01-01", "٢٠٢٥-1-1"]
        ),
    ),
    "term_end": (
        lambda term: dates.format_us_date(
            dates.term_end(term, F.lit(date(2025, 1, 25)))
        ),
        {"First": "01/18/2025", "Full Year": None},
    ),
    "compact_phone": (
        phones.compact_phone,
        {"(617) 555-0142": "6175550142", "+1 617.555.0142\t": "+1617.555.0142"},
    ),
    "e164_phone": (
        phones.e164_phone,
        {
            "(617) 555-0142": "+16175550142",
            "1.617.555.0142": "+16175550142",
            "+49 30 23125 001": "+493023125001",
        }
        | dict.fromkeys(["12345", "(117) 555-0142", "+1 617 555 014", "+0 1234 5678"]),
    ),
    "shift_code": (
        forms.shift_code,
        {
            "ABZ1239-z": "BCA2340~a",
            "ÿ-𠃣": "Ā~𠃤",
            "\t\ud7ff\U0010ffff": "\n\ue000\U0010ffff",
            "": "",
            None: None,
        },
    ),
    "score": (
        scores.score_numerator,
        {"42/50": "42", "42": "0", "1/2/3": "0", "/50": "", None: "0"},
    ),
    "level": (
        lambda heading: scores.exam_level(F.array(F.lit("Student"), heading)),
        {
            "2023 Level 2 Reading": "2",
            "Exam 2023 Level 2 Reading": "0",
            "2023 Level 2 ": "0",
        },
    ),
    "escapes": (
        json_text.repair_escapes,
        {
            r"M\u00fcller \u0141\/": "Müller /",
            r"\u00FC": "u00FC",
            r"\\u00e4": "ä",
            r"\u005cu0041": "u0041",
            "": "",
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_expression(spark, name):
    column_fn, cases = CASES[name]
    input_df = make_df(spark, "value string", [(value,) for value in cases])
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_custom_field_default_applies_only_when_field_is_missing(spark):
    field_lists = [
        [("Allergies", None), ("Allergies", "nuts")],
        [None, ("Allergies", "")],
        [("Other", "x")],
        [],
        None,
    ]
    students_df = make_df(
        spark,
        "fields array<struct<field_name string, field_value string>>",
        [(fields,) for fields in field_lists],
    )
    rows = students_df.select(
        forms.get_custom_field("fields", "Allergies", "not asked")
    ).collect()
    assert [value for (value,) in rows] == [
        None,
        "",
        "not asked",
        "not asked",
        "not asked",
    ]


def test_string_array_literal_preserves_special_characters(spark):
    values = [
        "it's",
        "back\\slash",
        "\\n",
        "${spark.master}",
        "100%",
        "line\nbreak",
        "",
    ]
    assert spark.range(1).select(
        text.string_array_literal(values), text.string_array_literal([])
    ).first() == (values, [])
