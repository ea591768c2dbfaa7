"""Test recursive file listing against Spark's built-in file discovery."""

from urllib.parse import unquote

import pytest

from rollbook.plans.exports.catalog import drop_folder_files
from rollbook.sources.listing import list_files, read_files
from tests.support import rows_of

FILE_NAMES = [
    *[
        "7/Orders_1.csv",
        "7/empty.csv",
        "7/notes.txt",
        "7/UPPER.CSV",
        "8/a b+%20é.csv",
        "loose.csv",
        "9.csv/inner.csv",
    ],
    *[
        "7/.hidden.csv",
        "7/_temporary/part.csv",
        "8/_day=1/kept.csv",
        "8/" + "deep/" * 5 + "far.csv",
    ],
    *(f"wide/{index}/file.csv" for index in range(30)),
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    for name in FILE_NAMES:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("" if "empty" in name else "a\n")
    (root / "nothing").mkdir()
    return root


@pytest.mark.parametrize(
    ("paths", "pattern", "per_task"),
    [
        ([""], "*.csv", 64),
        ([""], "*", 3),
        (["7", "7/empty.csv", "loose.csv"], "*.{csv,txt}", 64),
        (["[78]/*e*"], "*", 64),
    ],
)
def test_list_files_matches_spark_file_discovery(spark, tree, paths, pattern, per_task):
    paths = [str(tree / path) for path in paths]
    reference_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    expected = {unquote(uri).replace("///", "/") for uri in reference_df.inputFiles()}
    files_df = list_files(spark, paths, pattern, per_task)
    assert expected and sorted(
        path for (path,) in rows_of(files_df.select("file_path"))
    ) == sorted(expected)


def test_files_are_listed_with_school_table_and_size(spark, tree):
    files_df = drop_folder_files(spark, [str(tree)]).where(
        "school_id = 7 AND modified IS NOT NULL"
    )
    assert sorted(rows_of(files_df.select("table_name", "size"))) == [
        ("Orders", 2),
        ("empty", 0),
    ]


def test_list_files_allows_empty_directory_and_raises_on_missing_path(spark, tree):
    assert list_files(spark, [str(tree / "nothing")]).isEmpty()
    with pytest.raises(ValueError, match="no file or folder"):
        list_files(spark, [str(tree / "absent")])


def test_read_files_returns_full_contents_and_handles_empty_and_deleted_files(
    spark, tmp_path
):
    contents = {
        "empty": "",
        "a b+%20é.gz": "Jörg\r\n",
        "long": "x" * (9 << 20),
        "gone": "soon",
    }
    contents |= {f"page{index}": str(index) for index in range(40)}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    files_df = list_files(spark, [str(tmp_path)])
    (tmp_path / "gone").unlink()

    contents_df = read_files(files_df)
    assert {
        path.rpartition("/")[2]: text for path, text in rows_of(contents_df)
    } == contents | {"gone": None}
    assert not any(str(tmp_path) in path for path in contents_df.inputFiles())
    assert rows_of(read_files(files_df.where("size < 0"))) == []
