"""Tests for exam score sheets and analyses, compared with a pure Python reference over the same HTML reports."""

import functools
import re
from collections import defaultdict, namedtuple
from statistics import mean

import pytest

from rollbook import Roster
from rollbook.plans.exams import analysis, scores
from rollbook.plans.exams.percentile_model import (
    exam_percentile_model,
    predict_percentiles,
)
from tests.plain_html import parse_table_rows
from tests.support import (
    to_multiset,
    make_df,
    read_notice_keys,
    read_csv_file,
    read_csv_parts,
    rows_of,
    shuffled_rows,
    read_table_rows,
    write_tables,
)

Score = namedtuple(
    "Score",
    "path row_no school first last listening reading points percentile award level school_name",
)


def raw_rows(lines):
    headings = lines[1] if lines and len(lines) > 1 else []
    column_index = {}
    for position, heading in enumerate(headings):
        topics = (
            ["Points"]
            if heading.startswith("Points")
            else [word for word in ("Reading", "Listen") if word in heading]
        )
        column_index.setdefault((topics or [heading])[0], position)
    if not {"Student", "Points", "Reading", "Listen"} <= set(column_index):
        return
    levels = [
        match[1]
        for heading in headings
        if (match := re.match(r"\d{4} Level (\d) \w", heading))
    ]
    for row_no, cells in enumerate(lines[2:], start=1):
        name_parts = [
            part.strip() for part in cells[column_index["Student"]].split(", ")
        ]
        marks = [cells[column_index[topic]] for topic in ("Listen", "Reading")]
        marks = [mark.split("/")[0] if mark.count("/") == 1 else "0" for mark in marks]
        if len(name_parts) > 1:
            yield row_no, name_parts[1], name_parts[0], *marks, cells[
                column_index["Points"]
            ], "na", " ", (levels or ["0"])[0]


def final_rows(lines):
    for row_no, cells in enumerate((lines or [])[1:], start=1):
        cells_by_heading = dict(reversed(list(zip(lines[0], cells))))
        yield row_no, *(
            cells_by_heading.get(heading) or None
            for heading in scores.FINAL_HEADINGS.values()
        )


@functools.cache
def plain_scores(data_dir, kind):
    school_names = {
        school["school_id"]: school["school_name"]
        for school in read_table_rows(data_dir, "schools")
    }
    parse_rows, table_index = (raw_rows, 7) if kind == "raw" else (final_rows, 2)
    return [
        Score(
            report["file_path"],
            row_no,
            report["school_id"],
            *values,
            school_names.get(report["school_id"]),
        )
        for report in read_table_rows(data_dir, "exam_reports")
        if report["report_kind"] == kind and report["file_path"].endswith(".html")
        for row_no, *values in parse_rows(parse_table_rows(report["html"], table_index))
    ]


def total(score):
    return int(score.points) if re.fullmatch("[0-9]{1,3}", score.points or "") else None


@pytest.mark.parametrize(
    ("kind", "job"),
    [("raw", scores.exam_scores_raw), ("final", scores.exam_scores_final)],
)
def test_score_sheet_matches_reference(spark, data_dir, tmp_path, kind, job):
    expected_rows = plain_scores(data_dir, kind)
    assert expected_rows and to_multiset(
        job(spark, data_dir, str(tmp_path / "sheet"))
    ) == to_multiset(expected_rows)

    header, *records = read_csv_parts(tmp_path / "sheet")
    assert tuple(header) == scores.SHEET_COLUMNS
    assert sorted(records) == sorted(
        [value or "" for value in score[3:]] for score in expected_rows
    )
    assert "table_missing" in {
        reason for _, reason, _ in read_notice_keys(spark, tmp_path)
    }


def test_finds_reports_recursively_and_quarantines_invalid_input(spark, tmp_path):
    layout_tables = "<table></table>" * 7
    header_html = "<table><tr><th>Top<tr><th>Student<th>Points<th>2026 Level 4 Reading<th>Listening"
    reports = {
        "a/b/good.html": f"{layout_tables}{header_html}<tr><td>Lee<td>1<tr><td>Lee, Ann<td>70<td>30/50<td>40/50",
        "a/other.html": f"{layout_tables}<table><tr><tr><th>Student",
        "empty.html": "",
        "ignored.htm": "",
    }
    for name, html in reports.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(html)

    for sources in (["in/a/b/good.html"], ["in/empty.html", "in/a/b"], ["in"]):
        paths = [str(tmp_path / source) for source in sources]
        scores.convert_exam_reports(
            spark, paths, str(tmp_path / "out.csv"), kind="raw", school_name="Ours"
        )
        assert read_csv_file(tmp_path / "out.csv")[1:] == [
            ["Ann", "Lee", "40", "30", "70", "na", " ", "4", "Ours"]
        ]
    assert {
        (reason, subject.rsplit("/", 1)[1])
        for _, reason, subject in read_notice_keys(spark, tmp_path)
    } == {
        ("name_not_split", "good.html#1"),
        ("heading_missing", "other.html"),
        ("table_missing", "empty.html"),
    }


def match_exam_results(spark, base_dir, first_names, students, contacts):
    """Match exam results with the given first names against one school's synthetic students and contact emails."""
    defaults = {"school_id": 1, "last_name": "Roe", "primary_parent": 1}
    data_dir = write_tables(
        base_dir,
        students=[
            defaults | dict(zip(("student_id", "first_name", "family_id"), row))
            for row in students
        ],
        family_contacts=[
            defaults | dict(zip(("family_id", "source_pos", "email"), row))
            for row in contacts
        ],
        families=[defaults | {"family_id": "f1"}] * 2,
    )
    schema = (
        "row_no int, school_id bigint, StudentFirstName string, StudentLastName string, "
        "file_path string, Level string, Points_out_of_100 string, Award string"
    )
    results_df = make_df(
        spark,
        schema,
        [(row_no, 1, name, "Roe") for row_no, name in enumerate(first_names)],
    )
    matched_df = analysis.match_to_students(results_df, Roster.read(spark, data_dir))
    outcomes_df = matched_df.select(
        "row_no", "candidates", "status", "student_id", "parent_email"
    )
    return [row[1:] for row in sorted(rows_of(outcomes_df))]


def test_students_without_results_are_shuffled_only_once(spark, tmp_path, many_tasks):
    students = [(f"s{i}", f"Kim{i}", f"f{i}") for i in range(1000)]
    with shuffled_rows(spark) as rows_per_stage:
        actual_rows = match_exam_results(
            spark, tmp_path, ["Kim1"], students, [("f1", 1, "a@home.example")]
        )
    assert actual_rows == [(1, "matched", "s1", "a@home.example")]
    assert sum(rows_per_stage) < 1.1 * len(students)


def test_matching_handles_nulls_blanks_and_duplicates(spark, tmp_path, many_tasks):
    students = [
        ("s1", "Ann", "f1"),
        (None, "Bo", "f1"),
        ("s3", "Cy", None),
        ("s4", "Di", "gone"),
        ("s5", " ", "f1"),
    ]
    students += [("s6", None, "f1"), ("s7", "Ed", "f1"), ("s7", "Ed", "f1")]
    contacts = [
        ("f1", 1, "a@home.example"),
        (None, 2, "b@home.example"),
        ("gone", 3, "c@home.example"),
    ] * 2
    cases = [
        *(
            (name, (1, "matched", "s1", "a@home.example"))
            for name in ("Ann", "Ann", " ANN ")
        ),
        ("Bo", (1, "matched", None, "a@home.example")),
        ("Cy", (1, "matched", "s3", None)),
        ("Di", (1, "matched", "s4", None)),
        ("Ed", (2, "ambiguous", None, None)),
        *(
            (name, (0, "unmatched", None, None))
            for name in (None, "", " ", "Flo", "Flo")
        ),
    ]
    assert match_exam_results(
        spark, tmp_path, [name for name, _ in cases], students, contacts
    ) == [row for _, row in cases]
    assert match_exam_results(spark, tmp_path, [], students, contacts) == []


def test_reports_mismatches_between_raw_and_final_totals(spark, data_dir):
    max_totals = defaultdict(lambda: [None, None])
    for kind_index, kind in enumerate(["raw", "final"]):
        for score in plain_scores(data_dir, kind):
            student_key = (score.school, score.level, score.last, score.first)
            if all(student_key) and total(score):
                max_totals[student_key][kind_index] = max(
                    max_totals[student_key][kind_index] or 0, total(score)
                )
    expected_rows = [
        (
            *student_key,
            raw,
            final,
            "points_differ" if raw and final else "only_raw" if raw else "only_final",
        )
        for student_key, (raw, final) in max_totals.items()
        if raw != final
    ]
    assert to_multiset(
        analysis.exam_raw_final_mismatches(spark, data_dir)
    ) == to_multiset(expected_rows)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    totals = defaultdict(list)
    for score in plain_scores(data_dir, "final"):
        if score.level and total(score) is not None:
            totals[score.level].append(total(score))
    rows = rows_of(analysis.approx_exam_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (level, pct) for level in totals for pct in analysis.QUANTILES
    )
    for level, pct, result_count, points in rows:
        assert result_count == len(totals[level]) and points in totals[level]
        assert (
            sum(value < points for value in totals[level])
            <= (pct + 1) / 100 * result_count
        )
        assert (
            sum(value <= points for value in totals[level])
            >= (pct - 1) / 100 * result_count
        )


def test_holdout_mae_is_well_below_mean_baseline(spark, sample_dir, tmp_path):
    rows = exam_percentile_model(spark, sample_dir, str(tmp_path)).collect()
    assert len(rows) == sum(
        bool(total(score))
        for kind in ("raw", "final")
        for score in plain_scores(sample_dir, kind)
    )
    labels = [row.known_percentile for row in rows if row.known_percentile is not None]
    holdout_rows = [row for row in rows if row.held_out]
    assert len(holdout_rows) == pytest.approx(0.2 * len(labels), abs=2)

    mae = mean(
        abs(row.predicted_percentile - row.known_percentile) for row in holdout_rows
    )
    assert (
        mae
        <= mean(abs(mean(labels) - row.known_percentile) for row in holdout_rows) / 3
    )
    (metrics_dir,) = (tmp_path / "scores").iterdir()
    assert float(read_csv_parts(metrics_dir)[1][1]) == pytest.approx(mae)


RESULT_SCHEMA = (
    "file_path string, row_no int, Level string, points int, known_percentile int"
)


def test_predictions_are_monotonic_in_points_and_cover_unseen_levels(spark):
    labelled = [("a", i, "1", i + 1, i + i % 7) for i in range(60)]
    edge_cases = [("b", 1, None, 999, None), ("b", 2, "unseen", 1, None)]
    rows = (
        predict_percentiles(make_df(spark, RESULT_SCHEMA, labelled + edge_cases))
        .orderBy("points")
        .collect()
    )
    predictions = [row.predicted_percentile for row in rows if row.Level == "1"]
    assert predictions == sorted(predictions) and len(rows) == 62
    assert all(0 <= row.predicted_percentile <= 100 for row in rows)


def test_level_with_few_samples_still_affects_predictions(spark):
    labelled = [("a", i, "common", 50, 20) for i in range(200)]
    labelled += [("b", i, "rare", 50, 80) for i in range(10)]
    predictions_df = predict_percentiles(
        make_df(spark, RESULT_SCHEMA, [*labelled, ("c", 1, "unseen", 50, None)])
    )
    predicted = dict(rows_of(predictions_df.select("Level", "predicted_percentile")))
    assert 20 < predicted["common"] < predicted["unseen"] < predicted["rare"] < 80


def test_predictions_are_null_without_labels(spark):
    predictions_df = predict_percentiles(
        make_df(spark, RESULT_SCHEMA, [("a", 1, "1", 50, None)])
    )
    assert rows_of(predictions_df.select("held_out", "predicted_percentile")) == [
        (False, None)
    ]
