"""List files recursively on the executors and return them as a DataFrame.

Each task lists a bounded number of directories and returns the unvisited ones, which are repartitioned for the
next pass. A small tree takes one pass, while a large or skewed tree uses all cores. Each pass is materialized.
"""

from __future__ import annotations

import fnmatch
import math
import posixpath
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import union_by_name
from rollbook.session import register_module_by_value, get_task_count
from rollbook.storage.filesystem import exists, qualify_path
from rollbook.storage.named_files import resolve_arrow_path
from rollbook.storage.workspace import materialize

register_module_by_value(__name__)

FOLDERS_PER_TASK = 64
# Target input size per task, and the estimated cost in bytes of opening a file.
BYTES_PER_TASK = 128 << 20
_BYTES_PER_OPENING = 256 << 10
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
# ``wanted`` is null for a file. For a directory, it holds the glob patterns that the next path segments must match.
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
        "wanted": pa.list_(pa.string()),
    }
)


def matches_glob(name: str, pattern: str) -> bool:
    """Check whether a name matches a Spark-style glob with ``*``, ``?``, ``[a-c]``, ``[^a]`` and ``{a,b}``."""
    if brace_match := re.search(r"\{([^{}]*)\}", pattern):
        prefix = pattern[: brace_match.start()]
        suffix = pattern[brace_match.end() :]
        return any(
            matches_glob(name, prefix + option + suffix)
            for option in brace_match[1].split(",")
        )
    return fnmatch.fnmatchcase(name, pattern.replace("[^", "[!"))


def _is_hidden(name: str) -> bool:
    """Check whether Spark's readers skip a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def list_files(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str = "*",
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively list ``file_path``, ``size`` and ``modified`` for files matching ``pattern``, including empty ones.

    Each path may be a file or a directory and may contain wildcards. Files matched by several paths are deduplicated.
    """
    pending_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [_build_root_entry(spark, path) for path in paths], _ENTRY_SCHEMA
        )
    )
    walk_partition = partial(_walk, pattern, folders_per_task)
    pass_dfs = []
    num_partitions = min(get_task_count(spark), len(paths)) or 1
    while not pass_dfs or not pending_df.isEmpty():
        pass_dfs.append(
            materialize(
                pending_df.repartition(num_partitions, "file_path").mapInArrow(
                    walk_partition, pending_df.schema
                )
            )
        )
        pending_df = pass_dfs[-1].where(F.isnotnull("wanted"))
        num_partitions = get_task_count(spark)
    files_df = union_by_name(pass_dfs).where(F.isnull("wanted")).drop("wanted")
    return files_df.dropDuplicates(["file_path"]) if len(paths) > 1 else files_df


def read_files(files_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """Read the listed files on the executors, returning ``file_path`` and the full ``file_text``.

    Filter the listing first, for example on ``modified``, to avoid opening unneeded files. ``file_text`` is null
    for a file that was deleted after it was listed.
    """
    estimated_bytes = (
        files_df.agg(F.sum(F.col("size") + _BYTES_PER_OPENING)).first()[0] or 0
    )
    num_partitions = max(
        get_task_count(files_df.sparkSession),
        math.ceil(estimated_bytes / bytes_per_task),
    )
    paths_df = files_df.select("file_path").repartition(num_partitions, "file_path")
    contents_df = paths_df.mapInArrow(
        _read_file_batches, "file_path string, content binary"
    )
    return contents_df.select(
        "file_path", F.col("content").cast("string").alias("file_text")
    )


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for paths in (batch["file_path"] for batch in batches):
        buffer, buffered_bytes = [], 0
        for end, uri in enumerate(paths.to_pylist(), 1):
            buffer.append(_read_file_bytes(uri))
            buffered_bytes += len(buffer[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(paths):
                buffered_paths = paths[end - len(buffer) : end]
                yield pa.record_batch(
                    {
                        "file_path": buffered_paths,
                        "content": pa.array(buffer, pa.binary()),
                    }
                )
                buffer, buffered_bytes = [], 0


def _read_file_bytes(uri: str) -> bytes | None:
    filesystem, path = resolve_arrow_path(uri)
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _build_root_entry(spark: SparkSession, path: str) -> dict:
    segments = qualify_path(spark, path).split("/")
    literal_prefix = list(
        takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
    )
    if not exists(spark, root := "/".join(literal_prefix)):
        raise ValueError(f"there is no file or folder {root}")
    return {"file_path": root, "wanted": segments[len(literal_prefix) :]}


def _walk(
    pattern: str, folders_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[dict]:
        folder_budget = folders_per_task
        for root_entry in (row for batch in batches for row in batch.to_pylist()):
            queue = deque([root_entry])
            while queue:
                for entry in _list_children(queue.popleft(), pattern):
                    if "wanted" in entry and folder_budget:
                        queue.append(entry)
                        folder_budget -= 1
                    else:
                        yield entry

    for entry_batch in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch), _ENTRY_SCHEMA)


def _list_children(parent: dict, pattern: str) -> Iterator[dict]:
    """Yield a directory's matching entries, or ``parent`` itself if it is a file. A deleted path yields nothing."""
    folder, (segment_glob, *remaining_globs) = parent["file_path"], parent[
        "wanted"
    ] or ["*"]
    filesystem, path = resolve_arrow_path(folder)
    if (parent_info := filesystem.get_file_info(path)).is_file:
        folder = posixpath.dirname(folder)
        entries = [] if parent["wanted"] else [parent_info]
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    for entry in entries:
        name = entry.base_name
        is_folder = entry.type == fs.FileType.Directory
        is_glob_folder = is_folder and bool(parent["wanted"])
        if not matches_glob(name, segment_glob) or (
            _is_hidden(name) and not is_glob_folder
        ):
            continue
        if is_folder:
            yield {"file_path": posixpath.join(folder, name), "wanted": remaining_globs}
        elif entry.is_file and not remaining_globs and matches_glob(name, pattern):
            yield {
                "file_path": posixpath.join(folder, name),
                "size": entry.size,
                "modified": entry.mtime,
            }
