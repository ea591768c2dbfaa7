"""Tests for file and table writes, including reruns and partial failures."""

import re
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.session import SharedSettings
from rollbook.sources import written_files
from rollbook.sources.written_files import describe_written_files, read_written_rows
from rollbook.storage import csv_writer, named_files, workspace
from rollbook.storage.csv_writer import SchoolFile, write_csv, write_school_files
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.keyed_table import KeyedTable, make_keep_latest_merge
from rollbook.storage.notices import Outcome, build_notices
from tests.support import (
    to_multiset,
    make_df,
    read_notice_keys,
    read_csv_file,
    read_csv_parts,
)

EDGE_CASE_CELLS = [
    " padded\t",
    'a "quote"',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "#hash",
    "007",
    "ü𠃣",
    "",
    None,
]


@pytest.mark.parametrize("name", ["sheet.csv", "parts"])
@pytest.mark.parametrize("width", [1, 2])
def test_write_csv_round_trips_edge_case_values(spark, tmp_path, name, width):
    header = ["odd, heading", "b"][:width]
    df = (
        make_df(spark, "value string", [(value,) for value in EDGE_CASE_CELLS])
        .select(*["value"] * width)
        .toDF(*header)
    )
    write_csv(df, str(tmp_path / "with space" / name))
    read = read_csv_file if name.endswith(".csv") else read_csv_parts
    assert read(tmp_path / "with space" / name) == [
        header,
        *([value or ""] * width for value in EDGE_CASE_CELLS),
    ]


def test_single_file_write_preserves_order_and_overwrites_existing_file(
    spark, tmp_path, many_tasks
):
    path = tmp_path / "sheet.csv"
    write_csv(
        spark.range(500)
        .withColumn("day", F.lit(date(2025, 1, 2)))
        .orderBy(F.desc("id")),
        str(path),
    )
    assert read_csv_file(path)[1:] == [
        [str(row_id), "2025-01-02"] for row_id in reversed(range(500))
    ]
    write_csv(spark.range(0), str(path))
    assert read_csv_file(path) == [["id"]]
    assert list(tmp_path.iterdir()) == [path]


def test_100_mb_school_output_is_written_as_single_sorted_file(
    spark, tmp_path, many_tasks
):
    def write_students(row_count: int):
        note = F.repeat(
            F.lit("two\nlines "), F.when(F.col("id") == 1, 400_000).otherwise(100)
        )
        students = (
            spark.range(row_count)
            .withColumn("school_id", F.lit(1))
            .union(spark.range(1).withColumn("other", F.lit(3)))
        )
        file = SchoolFile(
            "pupils", students.withColumn("note", note), ["id", "note"], order_by=["id"]
        )
        return write_school_files(
            [file], make_df(spark, "school_id bigint", [(1,), (2,)]), str(tmp_path)
        )

    output_files = write_students(100_000)
    path = tmp_path / "1" / "pupils.csv"
    assert (
        sorted(tmp_path.glob("*/*")) == [path, tmp_path / "2" / "pupils.csv"]
        and path.stat().st_size > 10**8
    )
    assert re.findall(rb'\n(\d+),"', path.read_bytes()) == [
        b"%d" % row_id for row_id in range(100_000)
    ]
    expected_stats = [
        (1, "pupils", "id,note", 100_000, 200_000),
        (2, "pupils", "id,note", 0, 0),
    ]
    assert to_multiset(describe_written_files(output_files)) == to_multiset(
        expected_stats
    )
    assert to_multiset(read_written_rows(write_students(1), ["id"])) == to_multiset(
        [(1, "0")]
    )


def test_only_large_school_files_are_split_across_partitions(
    spark, tmp_path, many_tasks, monkeypatch
):
    partition_counts = {}

    def count_partitions_and_write(lines, *args):
        file_partitions = lines.select("stem", F.spark_partition_id()).distinct()
        partition_counts.update(file_partitions.groupBy("stem").count().collect())
        return named_files.write_named_files(lines, *args)

    monkeypatch.setattr(csv_writer, "write_named_files", count_partitions_and_write)
    students = spark.range(2000).withColumn("school_id", F.col("id") % 20)
    schools = make_df(
        spark,
        "school_id bigint, count bigint",
        [(0, 50_000), *((school_id, 100) for school_id in range(1, 21))],
    )
    write_school_files([SchoolFile("pupils", students, ["id"])], schools, str(tmp_path))
    assert partition_counts.pop("0/pupils") > 1
    assert partition_counts == {f"{school_id}/pupils": 1 for school_id in range(1, 21)}


@pytest.mark.parametrize("small_file_bytes", [0, 64 * 1024])
@pytest.mark.parametrize("columns", [["note"], ["note", "school_id"]])
def test_whole_file_and_streamed_reads_match(
    spark, tmp_path, monkeypatch, small_file_bytes, columns
):
    monkeypatch.setattr(written_files, "_SMALL_FILE_BYTES", small_file_bytes)
    values = [*EDGE_CASE_CELLS, "NULL", "a\0b", "\ufeffa\x0b\x85\u2028b", "\n\n"]
    file = SchoolFile(
        "notes",
        make_df(
            spark, "school_id bigint, note string", [(1, value) for value in values]
        ),
        columns,
    )
    output_files = write_school_files(
        [file], make_df(spark, "school_id bigint", [(1,), (2,)]), str(tmp_path)
    )
    header = ",".join(columns)
    non_empty_count = len(values) * len(columns) - 2
    expected_stats = [
        (1, "notes", header, len(values), non_empty_count),
        (2, "notes", header, 0, 0),
    ]
    assert to_multiset(describe_written_files(output_files)) == to_multiset(
        expected_stats
    )
    assert to_multiset(read_written_rows(output_files, ["note"])) == to_multiset(
        [(1, value or None) for value in values]
    )


def test_files_not_overwritten_by_rerun_are_reported_as_stale(spark, tmp_path):
    def publish_and_get_stale_ids(
        name: str, school_ids: list[int], selected_ids: list[int] | None = None
    ) -> set[int]:
        schools = make_df(
            spark, "school_id bigint", [(school_id,) for school_id in school_ids]
        )
        empty_notices = build_notices(schools.limit(0), Outcome.WARNING, "none")
        publish_school_files(
            [SchoolFile(name, schools, ["school_id"])],
            schools,
            [empty_notices],
            str(tmp_path),
            selected_ids,
        )
        return {
            school_id
            for school_id, reason, _ in read_notice_keys(spark, tmp_path)
            if reason == "stale_file"
        }

    assert (
        publish_and_get_stale_ids("users", [1, 2, 3])
        == publish_and_get_stale_ids("other", [1])
        == set()
    )
    assert publish_and_get_stale_ids("users", [1], selected_ids=[1, 2]) == {2}
    assert (
        publish_and_get_stale_ids("users", [2]) == {1, 3}
        and (tmp_path / "3" / "users.csv").exists()
    )


def test_task_retries_do_not_duplicate_rows(spark, tmp_path, configure):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 20 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    write_csv(
        spark.range(0, 60_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint"),
        str(tmp_path / "sheet.csv"),
    )
    assert read_csv_file(tmp_path / "sheet.csv")[1:] == [
        [str(row_id)] for row_id in range(60_000)
    ]


def raise_error_at_id(row_id: int):
    return (
        F.when(F.col("id") == row_id, F.raise_error(F.lit("made-up failure")))
        .otherwise(F.col("id"))
        .alias("id")
    )


def test_failed_write_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("earlier")
    with pytest.raises(PySparkException):
        write_csv(spark.range(0, 100, 1, 4).select(raise_error_at_id(99)), str(path))
    assert path.read_text() == "earlier"


def test_retried_move_succeeds_only_if_target_exists_with_expected_size(tmp_path):
    staged_path = tmp_path / "piece"
    target_path = tmp_path / "1" / "users.csv"
    staged_path.write_text("rows")
    for _ in range(2):
        named_files._move_into_place(
            fs.LocalFileSystem(), str(staged_path), str(target_path), 4
        )
    assert target_path.read_text() == "rows"
    for retry_path, size in [(tmp_path / "2" / "users.csv", 4), (target_path, 5)]:
        with pytest.raises(FileNotFoundError):
            named_files._move_into_place(
                fs.LocalFileSystem(), str(staged_path), str(retry_path), size
            )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        "id bigint, turn int",
        make_keep_latest_merge(["id"], ["turn"]),
        fold_every=2,
    )


def test_upserts_are_merged_compacted_and_idempotent(spark, table):
    assert table.read().isEmpty() and table.version() == -1
    for version in range(7):
        assert table.upsert(
            spark.range(version, 7).withColumn("turn", F.lit(version)), version=version
        )
    assert not table.upsert(spark.range(9).withColumn("turn", F.lit(9)), version=6)
    assert to_multiset(table.read()) == to_multiset(
        [(row_id, row_id) for row_id in range(7)]
    )
    # Compaction leaves three active folders: versions 0-3, 4-5 and 6.
    assert (table.version(), len(table.superseded_folders())) == (6, 7 - 3)


def test_interrupted_upsert_leaves_table_unchanged(spark, table):
    table.upsert(spark.range(1), version=0)
    for orphan_dir in ("000000000001-000000000001-stopped", "somebody-elses"):
        spark.range(5).write.parquet(f"{table.path}/{orphan_dir}")
    assert to_multiset(table.read()) == to_multiset([(0, None)])
    table.upsert(spark.range(1).withColumn("turn", F.lit(1)), version=1)
    assert to_multiset(table.read()) == to_multiset([(0, 1)])


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_each_iteration_deletes_previous_checkpoint(spark):
    checkpointer = workspace.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert all(path.exists() for path in files)
    assert to_multiset(checkpointer.store(first_df.where("id > 0"))) == to_multiset(
        [(1,), (2,)]
    ) and not any(path.exists() for path in files)


def test_shared_settings_are_restored_after_last_overlapping_context_exits(spark):
    settings = SharedSettings({"spark.sql.shuffle.partitions": "3"})
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(settings.held(spark))
    first_stack.close()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    second_stack.close()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
