"""Transform CSV exports with user-defined rules: row filters, derived columns and table functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.user_functions import Step, load_from_python_file
from rollbook.sources.csv_exports import (
    SCHOOL_KEY,
    SOURCE_FILE,
    SOURCE_RECORD,
    CsvExports,
)
from rollbook.sources.tables import SchoolIds
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.workspace import materialize, resolve_output_folder


def reshape_exports(
    exports: CsvExports,
    columns: Sequence[str],
    steps: Sequence[Step],
    output_dir: str | None,
    name: str = "result",
    distinct: bool = False,
    schools: SchoolIds = None,
) -> DataFrame:
    """Read ``columns`` as strings, apply ``steps`` in order, write each school's ``<name>.csv``, and return the rows.

    An underscore in a column name also matches a space in the CSV header. Missing cells and columns are null. If
    ``distinct`` is set, rows are first deduplicated within each school. Ragged records are quarantined. Every school
    with input files gets an output file, even if no rows remain.
    """
    folder = resolve_output_folder(exports.files.sparkSession, output_dir, name)
    normalized_header = F.transform(
        "header", lambda column_name: F.replace(column_name, F.lit(" "), F.lit("_"))
    )
    selected = exports.with_columns(header=normalized_header).table(
        [column.replace(" ", "_") for column in columns]
    )
    selected = selected.drop(SOURCE_FILE, SOURCE_RECORD).toDF(SCHOOL_KEY, *columns)
    result = materialize(
        reduce(
            lambda df, step: step(df),
            steps,
            selected.distinct() if distinct else selected,
        )
    )
    output_file = SchoolFile(name, result, result.drop(SCHOOL_KEY).columns, SCHOOL_KEY)
    publish_school_files(
        [output_file],
        exports.files.select("school_id").distinct(),
        [exports.ragged_notices()],
        folder,
        schools,
    )
    return result


def reshape_csv_files(
    spark: SparkSession,
    output_dir: str,
    *,
    files: Sequence[str],
    columns: Sequence[str],
    rules: str,
    name: str = "result",
    distinct: bool = False,
) -> DataFrame:
    """Transform CSV files, or folders of CSV files, using the ``STEPS`` list from the Python file at ``rules``."""
    steps = load_from_python_file(rules, "STEPS")
    return reshape_exports(
        CsvExports.from_paths(spark, files), columns, steps, output_dir, name, distinct
    )
