"""Write CSV files with exact file names from the executors.

Upload services require ``<school>/users.csv`` rather than a folder of part files, even when there are no rows.
Spark renders and orders the lines, and each task stages its portion of a file as a piece. A final step
concatenates each file's pieces with a plain byte copy and renames the result to its final path.

Piece names are unique per task attempt, and files are published by rename. A lost executor or an interrupted job
therefore never leaves a partial file at a final path, and a rerun overwrites existing files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import null_as_empty
from rollbook.session import register_module_by_value, get_task_count
from rollbook.storage.filesystem import ManagedFolder, qualify_path
from rollbook.storage.workspace import materialize, scratch_path, store

register_module_by_value(__name__)

_COPY_BYTES = 8 * 1024 * 1024
_PIECE_TYPES = {"stem": pa.string(), "piece": pa.string()}
_PIECE_TYPES |= dict.fromkeys(("task", "turn", "size", "longest"), pa.int64())


def write_named_files(
    lines: DataFrame,
    folder: str,
    headers: dict[str, str],
    manifest_path: str | None = None,
) -> DataFrame:
    """Write ``(stem, line)`` rows to ``<folder>/<stem>.csv``, preserving row order.

    Rows with the same stem should be contiguous. A null line only ensures that the file is created. ``headers``
    maps each stem's basename to its header line. Returns a manifest with each file's ``stem``, ``file_path``,
    ``size`` and ``longest`` (maximum line length in bytes), stored at ``manifest_path`` if provided.
    """
    spark = lines.sparkSession
    root = qualify_path(spark, folder)
    with ManagedFolder(spark, root, "_pieces") as staging:
        pieces_df = lines.select(
            "stem", null_as_empty(F.concat("line", F.lit("\n"))).alias("line")
        ).mapInArrow(
            partial(_write_pieces, staging, headers),
            "stem string, piece string, task bigint, turn bigint, size bigint, longest bigint",
        )
        # Materialize the piece list so that each file uses output from only one attempt of each task.
        by_stem = (
            materialize(pieces_df)
            .repartition(get_task_count(spark), "stem")
            .groupBy("stem")
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("task", "turn", "piece")))[
            "piece"
        ]
        files_df = by_stem.agg(
            sorted_pieces.alias("pieces"),
            F.sum("size").alias("size"),
            F.max("longest").alias("longest"),
        )
        schema = "stem string, file_path string, size bigint, longest bigint"
        manifest_df = files_df.mapInArrow(
            partial(_publish_files, root, headers), schema
        )
        return store(manifest_df, manifest_path or scratch_path(spark, "files"))


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _encode_header(headers: dict[str, str], stem: str) -> bytes:
    return (headers[posixpath.basename(stem)] + "\n").encode()


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer, int]]:
    """Yield the stem, a zero-copy buffer slice and the maximum line length for each run of lines sharing a stem."""
    for batch in batches:
        lines = batch["line"].cast(pa.large_string())
        _, offsets_buffer, data = lines.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[lines.offset :]
        runs = pc.run_end_encode(batch["stem"])
        bounds = [0, *runs.run_ends.to_pylist()]
        for stem, start, end in zip(runs.values.to_pylist(), bounds, bounds[1:]):
            yield stem, data[offsets[start] : offsets[end]], np.diff(
                offsets[start : end + 1]
            ).max()


def _write_pieces(
    staging: str, headers: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = resolve_arrow_path(staging)
    attempt_dir = posixpath.join(staging_dir, uuid.uuid4().hex)
    filesystem.create_dir(attempt_dir)
    partition_id = TaskContext.get().partitionId()
    pieces = []
    for piece_index, (stem, chunks) in enumerate(
        groupby(_iter_line_chunks(batches), key=itemgetter(0))
    ):
        piece_path = posixpath.join(attempt_dir, str(piece_index))
        with filesystem.open_output_stream(piece_path) as stream:
            size, max_line_bytes = 0, stream.write(_encode_header(headers, stem))
            for _, chunk, chunk_max_line_bytes in chunks:
                size, max_line_bytes = size + stream.write(chunk), max(
                    max_line_bytes, chunk_max_line_bytes
                )
        pieces.append(
            dict(
                zip(
                    _PIECE_TYPES,
                    (stem, piece_path, partition_id, piece_index, size, max_line_bytes),
                )
            )
        )
    yield pa.RecordBatch.from_pylist(pieces, pa.schema(_PIECE_TYPES))


def _publish_files(
    root: str, headers: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_arrow_path(root)

    def publish_file(stem: str, pieces: list[str], size: int, longest: int) -> dict:
        name = f"{stem}.csv"
        header = _encode_header(headers, stem)
        size += len(header)
        _move_into_place(
            filesystem,
            _joined(filesystem, pieces, header),
            posixpath.join(folder, name),
            size,
        )
        return {
            "stem": stem,
            "file_path": posixpath.join(root, name),
            "size": size,
            "longest": longest,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [publish_file(**file) for file in batch.to_pylist()]
        )


def _joined(filesystem: fs.FileSystem, piece_paths: list[str], header: bytes) -> str:
    """Concatenate the pieces into one staged file with a single header, and return its path."""
    if len(piece_paths) == 1:
        return piece_paths[0]
    merged_path = f"{piece_paths[0]}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(merged_path) as target:
        target.write(header)
        for piece_path in piece_paths:
            with filesystem.open_input_stream(piece_path) as source:
                source.read(len(header))
                while block := source.read_buffer(_COPY_BYTES):
                    target.write(block)
    return merged_path


def _move_into_place(
    filesystem: fs.FileSystem, staged_path: str, target_path: str, expected_size: int
) -> None:
    filesystem.create_dir(posixpath.dirname(target_path))
    try:
        filesystem.move(staged_path, target_path)
    except FileNotFoundError:
        # Safe to ignore if a previous attempt of this task already moved the file.
        if filesystem.get_file_info(target_path).size != expected_size:
            raise
