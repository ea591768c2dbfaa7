"""Parse saved preliminary and final exam reports into a score sheet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import split_name_comma
from rollbook.functions.scores import exam_level, score_numerator
from rollbook.functions.text import empty_as_null, null_as_empty
from rollbook.operators.joins import lookup_join
from rollbook.session import repartition_if_small
from rollbook.sources.folders import NO_SCHOOL
from rollbook.sources.html_tables import extract_html_cells, extract_html_table_rows
from rollbook.sources.listing import list_files, read_files
from rollbook.sources.tables import SchoolIds, read_table
from rollbook.storage.delivery import write_result
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize, resolve_output_path

# Score sheet columns, in output order.
SCORE_COLUMNS = (
    "StudentFirstName",
    "StudentLastName",
    "Listening_and_Viewing",
    "Reading",
    "Points_out_of_100",
    "Percentile",
    "Award",
    "Level",
)
SHEET_COLUMNS = (*SCORE_COLUMNS, "Schule")
RESULT_KEY = ("file_path", "row_no", "school_id")

# Zero-based index of the HTML table that contains the scores.
RAW_TABLE, FINAL_TABLE = 7, 2

# Maps each score sheet column to its header in a final report.
FINAL_HEADINGS = {
    "StudentFirstName": "First Name",
    "StudentLastName": "Last Name",
    "Listening_and_Viewing": "Listening and ViewingRaw %ile",
    "Reading": "ReadingRaw %ile",
    "Points_out_of_100": "Total RawScore",
    "Percentile": "Percentile Total Group",
    "Award": "Award",
    "Level": "Level",
}


def raw_scores(pages: DataFrame, table_no: int = RAW_TABLE) -> DataFrame:
    """Parse scores from preliminary reports. ``problem`` holds the reason for each rejected report or row."""

    def classify_header(header: Column) -> Column:
        return (
            F.when(header.startswith("Points"), "points")
            .when(header.contains("Reading"), "reading")
            .when(header.contains("Listen"), "listening")
            .when(header == "Student", "student")
        )

    required_headers = {
        name: name for name in ("student", "points", "reading", "listening")
    }
    reports = extract_html_table_rows(pages, table_no).withColumns(
        {
            "headings": F.transform(F.get("rows", 1), classify_header),
            "Level": exam_level(F.get("rows", 1)),
        }
    )
    has_all_headers = F.size(
        F.array_intersect("headings", F.lit(list(required_headers)))
    ).eqNullSafe(len(required_headers))
    reject_reason = F.when(F.isnull("rows"), "table_missing").when(
        ~has_all_headers, "heading_missing"
    )
    name = split_name_comma(null_as_empty("student"))
    return _extract_body_rows(reports, reject_reason, 2, required_headers).select(
        *RESULT_KEY,
        name.first.alias("StudentFirstName"),
        name.last.alias("StudentLastName"),
        score_numerator("listening").alias("Listening_and_Viewing"),
        score_numerator("reading").alias("Reading"),
        null_as_empty("points").alias("Points_out_of_100"),
        F.lit("na").alias("Percentile"),
        F.lit(" ").alias("Award"),
        "Level",
        F.coalesce("problem", F.when(name.first.isNull(), "name_not_split")).alias(
            "problem"
        ),
    )


def final_scores(pages: DataFrame, table_no: int = FINAL_TABLE) -> DataFrame:
    """Parse scores from final reports. A rejected report yields one row, with the reason in ``problem``."""
    reports = extract_html_table_rows(pages, table_no).withColumn(
        "headings", F.get("rows", 0)
    )
    rows = _extract_body_rows(
        reports, F.when(F.isnull("rows"), "table_missing"), 1, FINAL_HEADINGS
    )
    return rows.select(
        *RESULT_KEY,
        *(empty_as_null(column).alias(column) for column in SCORE_COLUMNS),
        "problem",
    )


SCORE_READERS = {"raw": raw_scores, "final": final_scores}


def _extract_body_rows(
    reports: DataFrame,
    reject_reason: Column,
    header_rows: int,
    column_headers: Mapping[str, str],
) -> DataFrame:
    """Explode each table body into rows, reading each requested column from its first matching header."""
    column_indices = F.array(
        *(
            F.array_position("headings", header).cast("int") - 1
            for header in column_headers.values()
        )
    )
    indexed_reports = reports.withColumns(
        {"problem": reject_reason, "places": column_indices}
    )
    body = F.when(F.isnull("problem"), F.slice("rows", header_rows + 1, F.size("rows")))
    rows = indexed_reports.select(
        "*", F.posexplode_outer(body).alias("position", "cells")
    )
    cells = {
        name: F.get("cells", F.col("places")[index])
        for index, name in enumerate(column_headers)
    }
    return rows.where(F.isnotnull("position") | F.isnotnull("problem")).withColumns(
        {"row_no": F.col("position") + 1} | cells
    )


def saved_pages(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    schools: SchoolIds = None,
) -> DataFrame:
    pages = read_table(spark, data_dir, "exam_reports", schools).where(
        F.col("file_path").endswith(".html")
    )
    if kind:
        pages = pages.where(F.col("report_kind") == kind)
    return repartition_if_small(pages.select("file_path", "school_id", "html"))


def load_valid_scores(
    spark: SparkSession, data_dir: str, kind: str, schools: SchoolIds = None
) -> DataFrame:
    """Load valid score rows from stored reports of the given kind for downstream analysis."""
    scores = SCORE_READERS[kind](saved_pages(spark, data_dir, kind, schools))
    return scores.where(F.isnull("problem")).drop("problem")


def write_score_sheet(scores: DataFrame, path: str) -> DataFrame:
    """Write valid rows as CSV and quarantine the rest, parsing each page only once. Return the valid rows."""
    rows = materialize(scores)
    valid_rows = rows.where(F.isnull("problem")).select(*RESULT_KEY, *SHEET_COLUMNS)
    source_location = F.concat_ws("#", "file_path", "row_no")
    notices = build_notices(
        rows.where(F.isnotnull("problem")),
        Outcome.QUARANTINED,
        F.col("problem"),
        source_location,
    )
    write_result(valid_rows.select(*SHEET_COLUMNS), [notices], path)
    return valid_rows


def convert_exam_reports(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    *,
    kind: str = "final",
    school_name: str | None = None,
) -> DataFrame:
    """Convert saved reports to a score sheet. Folders in ``sources`` are searched recursively for ``*.html``."""
    if kind not in SCORE_READERS:
        raise ValueError(f"reports are {' or '.join(SCORE_READERS)}, not {kind!r}")
    files = list_files(
        spark, [sources] if isinstance(sources, str) else sources, "*.html"
    )
    pages = read_files(files).select(
        "file_path",
        F.lit(NO_SCHOOL).cast("bigint").alias("school_id"),
        F.col("file_text").alias("html"),
    )
    scores = SCORE_READERS[kind](pages).withColumn(
        "Schule", F.lit(school_name).cast("string")
    )
    return write_score_sheet(scores, output)


def _export_stored_scores(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    output: str | None,
    schools: SchoolIds,
) -> DataFrame:
    school_names = read_table(spark, data_dir, "schools", schools).select(
        "school_id", F.col("school_name").alias("Schule")
    )
    scores = SCORE_READERS[kind](saved_pages(spark, data_dir, kind, schools))
    return write_score_sheet(
        lookup_join(scores, school_names, ["school_id"], "left"),
        resolve_output_path(spark, output, "scores"),
    )


def exam_scores_raw(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Write the score sheet for the stored preliminary reports, which have no percentiles or awards yet."""
    return _export_stored_scores(spark, data_dir, "raw", output, schools)


def exam_scores_final(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Write the score sheet for the stored final reports, including percentiles and awards."""
    return _export_stored_scores(spark, data_dir, "final", output, schools)


def html_table_cells(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return all HTML table cells from the saved pages. Useful for inspecting a new report layout."""
    return extract_html_cells(
        saved_pages(spark, data_dir, schools=schools).drop("school_id")
    )
