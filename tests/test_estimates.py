"""Test estimation, search and prediction jobs against exact results and held-out rows."""

from collections import defaultdict
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rollbook import Roster
from rollbook.plans.quality import phone_plans
from rollbook.plans.quality.duplicates import near_duplicate_families
from rollbook.plans.quality.grade_model import (
    GRADES,
    missing_grade_model,
    suggest_grades,
)
from rollbook.plans.reports.reach import approx_guardian_reach
from tests.support import (
    to_multiset,
    make_df,
    read_csv_parts,
    rows_of,
    read_table_rows,
    write_tables,
)


def test_near_duplicate_families_has_high_recall_and_no_false_positives(
    spark, data_dir
):
    trigrams_by_school = defaultdict(dict)
    for family in read_table_rows(data_dir, "families"):
        if (family["family_name"] or "").strip() and (family["address"] or "").strip():
            text = " ".join(
                f"{family['family_name']} {family['address']}".lower().split()
            )
            trigrams_by_school[family["school_id"]][family["family_id"]] = {
                text[start : start + 3] for start in range(len(text) - 2)
            }
    true_pairs = {
        (left, right, school_id, similarity)
        for school_id, trigrams in trigrams_by_school.items()
        for left, right in combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right])
        )
        >= 0.7
    }
    detected_pairs = rows_of(near_duplicate_families(spark, data_dir))
    assert true_pairs and len(set(detected_pairs)) == len(detected_pairs) >= 0.95 * len(
        true_pairs
    )
    assert (
        {pair for pair in true_pairs if pair[3] == 1}
        <= set(detected_pairs)
        <= true_pairs
    )


def test_approx_distinct_email_counts_are_within_tolerance(spark, data_dir):
    emails_by_scope = defaultdict(list)
    for contact in read_table_rows(data_dir, "family_contacts"):
        for scope in (
            (str(contact["school_id"]), "all")
            if "@" in (contact["email"] or "")
            else ()
        ):
            emails_by_scope[scope].append(contact["email"].strip().lower())
    expected = {
        scope: (len(emails), pytest.approx(len(set(emails)), rel=0.03))
        for scope, emails in emails_by_scope.items()
    }
    assert {
        row[0]: row[1:] for row in rows_of(approx_guardian_reach(spark, data_dir))
    } == expected


def test_grade_model_predicts_most_held_out_grades_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = missing_grade_model(spark, sample_dir, str(tmp_path))
    rows = predictions.collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(read_table_rows(sample_dir, "students"))
    assert len(held_out) == pytest.approx(
        sum(row.known_grade is not None for row in rows) / 5, abs=2
    )
    accuracy = mean(row.predicted_grade == row.known_grade for row in held_out)
    (report,) = (tmp_path / "scores").iterdir()
    assert accuracy > 0.5 and float(read_csv_parts(report)[1][1]) == pytest.approx(
        accuracy
    )

    roster = Roster.read(spark, sample_dir)
    is_held_out = F.col("student_id").isin([row.student_id for row in held_out])
    relabeled = F.when(
        is_held_out, F.col("details").withField("grade", F.lit("1st"))
    ).otherwise(F.col("details"))
    roster.students = roster.students.withColumn("details", relabeled).repartition(5)
    assert to_multiset(suggest_grades(roster).drop("known_grade")) == to_multiset(
        predictions.drop("known_grade")
    )


def test_grade_model_predicts_for_every_student_despite_missing_features(
    spark, messy_dir
):
    rows = missing_grade_model(spark, messy_dir).collect()
    assert len(rows) == len(read_table_rows(messy_dir, "students")) and all(
        row.predicted_grade in GRADES for row in rows
    )


def test_grade_model_predicts_null_without_training_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, students=[{"student_id": "1", "school_id": 1}])
    assert rows_of(missing_grade_model(spark, data_dir)) == [
        ("1", 1, None, False, None)
    ]


# Synthetic numbers, taken from ranges reserved for fictional use where the country has one.
PHONE_NUMBER_CASES = {
    "(617) 555-0142": ("valid", "+16175550142", None),
    "1-617-555-0142 ext. 12": ("valid", "+16175550142", "12"),
    "tel: 617.555.0142x7": ("valid", "+16175550142", "7"),
    "1-800-555-KIDS": ("valid", "+18005555437", None),
    "+49 (0)30 23125 001": ("valid", "+493023125001", None),
    "011 44 20 7946 0001": ("valid", "+442079460001", None),
    "+39 02 0000 0001": ("valid", "+390200000001", None),
    "+7 800 000 0001": ("valid", "+78000000001", None),
    "+298 200001": ("unchecked", None, None),
    "+800 0000 0001": ("unchecked", None, None),
    "(555) 555-0142": ("not_in_plan", None, None),
    "555-0142": ("not_in_plan", None, None),
    "(911) 555-0142": ("not_in_plan", None, None),
    "+44 20 7946 001": ("not_in_plan", None, None),
    "+298 2000 0100 0000 1": ("not_in_plan", None, None),
    "+999 1234 5678": ("unknown_country", None, None),
    "ask office": ("not_a_number", None, None),
}


def test_validates_phones_against_country_numbering_plan(spark):
    result_df = phone_plans.check_numbers(
        make_df(spark, "number string", [(number,) for number in PHONE_NUMBER_CASES]),
        phone_plans.read_plans(spark),
    )
    assert {
        row.number: (row.verdict, row.e164_phone, row.extension)
        for row in result_df.collect()
    } == PHONE_NUMBER_CASES


def test_validates_form_phones_against_stored_numbering_plans(spark, tmp_path):
    # The numbering plans are also synthetic. All patterns for country code 28 are malformed.
    plans = [
        ("1", "1", "231[2-9][0-9]{6}"),
        ("214", "0", "9[0-35-9]{5,6}"),
        ("214", "0", "0[0-9]{6}|77"),
    ]
    plans += [
        ("28", None, pattern)
        for pattern in ("[9-0]{3}", "[0-9]{4,2}", "to follow (", ".*", "123|", None)
    ]
    expected = {
        "231-JJJ-01AB x7 (desk)": ("valid", "+12315550122", "7"),
        "1 231 155 0122": ("not_in_plan", None, None),
        "011 214 (0) 912 3567": ("valid", "+2149123567", None),
        "+214 091 2356": ("valid", "+2140912356", None),
        "+214 944 4444": ("not_in_plan", None, None),
        "+28 123": ("not_in_plan", None, None),
        "+49 30 1234": ("unknown_country", None, None),
        "none": ("not_a_number", None, None),
    }
    phones = [
        ("31", 1, position, number)
        for position, number in enumerate([*expected, " ", None])
    ] * 2
    data_dir = write_tables(
        tmp_path,
        contact_phones=phones,
        numbering_plans=[(1, *plan) for plan in plans * 2],
    )
    result_df = phone_plans.form_phone_check(spark, data_dir).select(
        "number", "verdict", "e164_phone", "extension"
    )
    assert to_multiset(result_df) == to_multiset(
        [(number, *outcome) for number, outcome in expected.items()]
    )


def test_validates_each_non_blank_phone_once(spark, data_dir):
    non_blank_phones = {
        (contact["school_id"], contact["source_pos"], kind, contact[f"{kind}_phone"])
        for contact in read_table_rows(data_dir, "family_contacts")
        for kind in ("cell", "work", "home")
        if (contact[f"{kind}_phone"] or "").strip()
    }
    result_df = phone_plans.phone_numbering_plan_check(spark, data_dir)
    assert to_multiset(
        result_df.select("school_id", "source_pos", "phone_kind", "number")
    ) == to_multiset(list(non_blank_phones))
    for number, formatted in rows_of(
        result_df.where("verdict = 'valid'").select("number", "e164_phone")
    ):
        assert formatted.endswith("".join(filter(str.isdigit, number)))
