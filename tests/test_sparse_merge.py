"""Test merging CSV files that are too wide to represent with one DataFrame column per header field."""

import csv

from rollbook.plans.exports.merging import merge_csv_files
from tests.support import read_csv_file, read_csv_parts


def write(path, *records):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(records)


def test_merge_keeps_values_aligned_across_24000_columns(spark, tmp_path):
    expected = {}
    for file_index in range(4):
        answers = {
            f"q{file_index}-{column_index}": f"a{file_index}-{column_index}"
            for column_index in range(3000)
        }
        write(
            tmp_path / "left" / f"{file_index}.csv",
            ["id", *answers],
            [f"0{9 + file_index}", *answers.values()],
        )
        expected[9 + file_index] = {"id": str(9 + file_index)} | answers
    scores = {
        f"score {column_index}": str(column_index) for column_index in range(12_000)
    }
    write(
        tmp_path / "right.csv",
        [*scores, "id"],
        [*(f"+{score}.0" for score in scores.values()), "10.0"],
    )
    expected[10] |= scores

    paths = (str(tmp_path / name) for name in ("left", "right.csv", "merged.csv"))
    merged_df = merge_csv_files(
        spark,
        *paths,
        left_keys=["id"],
        right_keys=["id"],
        sort_by=["id"],
        max_columns=3,
    )
    header, *records = read_csv_file(tmp_path / "merged.csv")
    assert len(header) == 24_001 and all(
        len(record) == len(header) for record in records
    )
    assert [
        {name: cell for name, cell in zip(header, record) if cell} for record in records
    ] == list(expected.values())

    assert merged_df.columns == [*header[:3], "other_cells"]
    for *cells, other_cells in merged_df.collect():
        assert {
            name: cell for name, cell in zip(header, cells) if cell
        } | other_cells == expected[int(cells[0])]


def test_merge_to_part_files_applies_defaults_suffixes_and_quoting(spark, tmp_path):
    write(
        tmp_path / "left.csv",
        ["k", "N", "t"],
        ["a", "10", 'say "hi",\r\n'],
        ["", "", ""],
        ["c", "9.0", "#"],
    )
    write(tmp_path / "right.csv", ["n", "key", "n"], ["x", "a", ""], ["", "none", "2"])
    options = {
        "left_keys": ["k"],
        "right_keys": ["key"],
        "left_key_defaults": ["none"],
        "default": "0.0",
    }
    paths = (str(tmp_path / name) for name in ("left.csv", "right.csv", "parts"))
    merge_csv_files(spark, *paths, sort_by=["N_x"], **options)
    assert read_csv_parts(tmp_path / "parts") == [
        ["k", "N_x", "t", "n_y", "key", "n.1"],
        ["none", "0", "0.0", "0.0", "none", "2"],
        ["c", "9", "#", "", "", ""],
        ["a", "10", 'say "hi",\r\n', "x", "a", "0"],
    ]
