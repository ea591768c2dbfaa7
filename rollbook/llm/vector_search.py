"""Exact top-k inner product search, implemented as a Voronoi join.

Follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012. Queries and
data are each partitioned into cells by nearest pivot. A data cell is represented by its top few rows, whose actual
scores give every query a lower bound. A query cell is summarized by its minimum lower bound and its bounding cone.
A data row is routed only to the query groups with a cone in which it can reach the lower bound (using the bound of
Ram and Gray, 2012).

Distance is angular and each row's bound uses its own norm, so a large-norm vector does not loosen the other bounds.
Query cells with mostly the same candidate rows are grouped to share one copy of them. Unclustered vectors are
therefore compared with every query, but are replicated only once per block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.corpus import read_embeddings
from rollbook.operators.keyed import top_rows_per_key
from rollbook.session import run_concurrently, register_module_by_value
from rollbook.storage.workspace import materialize

register_module_by_value(__name__)

# The pivot count scales with the query count. The upper limit caps the size of the summaries sent to every task.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 512
# Sample size for fitting each pivot. Pivots affect only the number of comparisons, never the results.
SAMPLES_PER_PIVOT = 32
QUERIES_PER_TILE, ROWS_PER_TILE = 4096, 16_384
# Query cells are grouped only if that increases their candidate pairs by at most this fraction.
MAX_GROUPING_OVERHEAD = 0.1
_QUERY_BATCH_SIZE = 256
# Well above the rounding error of an angle, or of a score relative to the norms of its vectors.
_EPSILON = 1e-6
_MAX_SCORE = 2**63 - 1
_TILE_KEY = ("group", "query_block", "data_block")
_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"

type _Lists = pa.Array | pa.ChunkedArray


def quantize(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, dropping vectors that are null or contain null, NaN or infinity."""
    is_finite = F.forall(column, lambda value: F.abs(value.cast("double")) < math.inf)
    vector = F.transform(column, lambda value: F.floor(value.cast("double") * scale))
    return embeddings.where(is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _get_dimensions(vectors: _Lists) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _to_padded_matrix(vectors: _Lists, start: int, stop: int) -> np.ndarray:
    """Return components ``start:stop`` of each vector as a zero-padded matrix."""
    if start or _get_dimensions(vectors).max(initial=0) > stop:
        vectors = pc.list_slice(vectors, start, stop)
    matrix = np.zeros((len(vectors), stop - start), np.int64)
    matrix[np.arange(stop - start) < _get_dimensions(vectors)[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _compute_norms(vectors: _Lists) -> np.ndarray:
    squares = pc.list_flatten(vectors).to_numpy().astype(float) ** 2
    return np.sqrt(
        np.bincount(
            np.repeat(np.arange(len(vectors)), _get_dimensions(vectors)),
            squares,
            len(vectors),
        )
    )


def _to_unit_vectors(vectors: _Lists, dim: int) -> np.ndarray:
    """Normalize vectors and keep the first ``dim`` components. The rest do not affect a dot product with a pivot."""
    return (
        _to_padded_matrix(vectors, 0, dim)
        / np.maximum(_compute_norms(vectors), 1)[:, None]
    )


def _compute_angles(vectors: _Lists, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip(_to_unit_vectors(vectors, pivots.shape[1]) @ pivots.T, -1, 1)
    )


def _fit_pivots(
    sample: np.ndarray, pivot_count: int, iterations: int = 5
) -> np.ndarray:
    """Fit unit-length pivots using farthest-first initialization and a few iterations of spherical k-means."""
    sample = (
        sample[sample.any(axis=1)] if sample.any() else np.ones((1, sample.shape[1]))
    )
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    seed_indices, max_similarity = [0], -1.0
    while len(seed_indices) < min(pivot_count, len(sample)):
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
        seed_indices.append(max_similarity.argmin())
    pivots = sample[seed_indices]
    for _ in range(iterations):
        cells = (sample @ pivots.T).argmax(axis=1)
        for cell in np.unique(cells):
            if (
                norm := np.linalg.norm(total := sample[cells == cell].sum(axis=0))
            ) > _EPSILON:
                pivots[cell] = total / norm
    return pivots


def _materialize_with_columns(
    rows: DataFrame, columns_ddl: str, compute: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Materialize vectors with the extra columns in ``columns_ddl``, calling ``compute`` on each batch to fill them."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns, *compute(batch["vector"])], names=schema.names
            )

    schema = StructType.fromDDL(f"{_VECTOR_SCHEMA}, {columns_ddl}")
    return materialize(rows.mapInArrow(append_columns, schema))


def _select_cell_representatives(
    data: DataFrame, pivots: np.ndarray, wanted: int
) -> np.ndarray:
    """Return the ``wanted`` vectors in each data cell with the largest projection onto the cell's pivot."""

    def project_onto_pivots(vectors: pa.Array) -> tuple:
        projections = _to_padded_matrix(vectors, 0, pivots.shape[1]) @ pivots.T
        return projections.argmax(axis=1), projections.max(axis=1)

    eligible = data.where(F.size("vector") <= pivots.shape[1])
    assigned = _materialize_with_columns(
        eligible, "cell bigint, reach double", project_onto_pivots
    )
    top_vectors = top_rows_per_key(
        assigned, ["cell"], [F.desc("reach")], wanted
    ).toArrow()["vector"]
    return _to_padded_matrix(top_vectors, 0, pivots.shape[1]).astype(float)


def _assign_cells_and_lower_bounds(
    pivots: np.ndarray, champions: np.ndarray, wanted: int, queries: pa.Array
) -> tuple:
    """Return each query's cell, its angle to the pivot, and a lower bound on its top ``wanted`` scores.

    The bound comes from the cell representatives in ``champions`` and is relative to the query's norm. A zero query
    ties on all rows, so it is assigned to an extra cell to avoid loosening the bounds of another.
    """
    angles = _compute_angles(queries, pivots)
    bounds = np.full(len(queries), -np.inf)
    unit_queries = _to_unit_vectors(queries, pivots.shape[1])
    tolerances = _EPSILON * np.linalg.norm(champions, axis=1)
    for start in range(
        0, len(queries) if len(champions) >= wanted else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        bounds[batch] = np.partition(
            unit_queries[batch] @ champions.T - tolerances, -wanted
        )[:, -wanted]
    is_zero = _compute_norms(queries) == 0
    return (
        np.where(is_zero, len(pivots), angles.argmin(axis=1)),
        angles.min(axis=1),
        np.where(is_zero, -np.inf, bounds),
    )


@dataclass(frozen=True)
class _QueryCones:
    """Bounding cones of the query cells, each with an axis, a maximum angle to it and a minimum score lower bound."""

    axes: np.ndarray
    spreads: np.ndarray
    floors: np.ndarray

    def need(self, vectors: _Lists) -> np.ndarray:
        """Return a vector-by-cone mask, true where the score could reach the lower bound for a query in the cone."""
        min_angles = np.maximum(
            _compute_angles(vectors, self.axes) - self.spreads - _EPSILON, 0
        )
        return (
            _compute_norms(vectors)[:, None] * (np.cos(min_angles) + _EPSILON)
            >= self.floors
        )


def _group_cells(candidate_mask: np.ndarray, cell_sizes: np.ndarray) -> np.ndarray:
    """Assign each query cell to a group, based on its candidate rows in a data sample and its query count."""
    groups = np.zeros(len(cell_sizes), int)
    group_masks = np.zeros(candidate_mask.T.shape, bool)
    query_counts, baseline_pairs = np.zeros((2, len(cell_sizes)))
    for cell in np.argsort(-candidate_mask.sum(axis=0), kind="stable"):
        cell_mask = candidate_mask[:, cell]
        separate_pairs = baseline_pairs + cell_sizes[cell] * cell_mask.sum()
        merged_pairs = (query_counts + cell_sizes[cell]) * np.count_nonzero(
            group_masks | cell_mask, axis=1
        )
        group = groups[cell] = (
            merged_pairs <= (1 + MAX_GROUPING_OVERHEAD) * separate_pairs
        ).argmax()
        group_masks[group] |= cell_mask
        query_counts[group], baseline_pairs[group] = (
            query_counts[group] + cell_sizes[cell],
            separate_pairs[group],
        )
    return groups


def _route_to_groups(
    cones: _QueryCones, groups: np.ndarray, vectors: pa.Array
) -> tuple:
    """Return the list of query groups for which each vector is a candidate."""
    rows, group_ids = np.nonzero(
        cones.need(vectors).astype(np.float32)
        @ np.eye(groups.max() + 1, dtype="f4")[groups]
    )
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(vectors) + 1)), group_ids
        ),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    valid = rows.where(
        F.isnotnull("vec_id") & F.forall("vector", lambda value: value.isNotNull())
    )
    typed = valid.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return materialize(typed.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def build_voronoi_tiles(
    queries: DataFrame,
    data: DataFrame,
    wanted: int,
    tile: tuple[int, int] = (QUERIES_PER_TILE, ROWS_PER_TILE),
) -> tuple[DataFrame, DataFrame] | None:
    """Partition queries and data into tiles so that each query shares a tile with each of its top ``wanted`` rows.

    Each query-row pair appears at most once. Returns None if either side has no valid rows.
    """
    spark = data.sparkSession
    queries, data = run_concurrently(
        spark,
        partial(_deduplicate_vectors, queries),
        partial(_deduplicate_vectors, data),
    )
    p90_dim = F.percentile_approx(F.size("vector"), 0.9)
    (query_count, _), (data_count, dim) = run_concurrently(
        spark, *(df.agg(F.count("*"), p90_dim).first for df in (queries, data))
    )
    if not query_count or not data_count:
        return None

    pivot_count = min(max(math.ceil(query_count / tile[0]), FEWEST_PIVOTS), MOST_PIVOTS)
    jobs = (
        df.orderBy(F.xxhash64("vec_id")).limit(pivot_count * SAMPLES_PER_PIVOT).toArrow
        for df in (queries, data)
    )
    samples = [table["vector"] for table in run_concurrently(spark, *jobs)]
    axes, pivots = (
        _fit_pivots(_to_unit_vectors(sample, dim or 1), pivot_count)
        for sample in samples
    )
    assign_cells = partial(
        _assign_cells_and_lower_bounds,
        axes,
        _select_cell_representatives(data, pivots, wanted),
        wanted,
    )
    queries = _materialize_with_columns(
        queries, "cell bigint, angle double, floor double", assign_cells
    )

    cell_stats = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("angle"), F.min("floor"))
        .toArrow()
        .sort_by("cell")
    )
    cells, cell_sizes, max_angles, lower_bounds = (
        column.to_numpy() for column in cell_stats
    )
    cones = _QueryCones(axes[cells % len(axes)], max_angles, lower_bounds)
    groups = _group_cells(cones.need(samples[1]), cell_sizes)
    routed = _materialize_with_columns(
        data, "groups array<bigint>", partial(_route_to_groups, cones, groups)
    )
    routed = routed.withColumn("group", F.explode("groups"))

    # The layout table stays small: at most one row per cell, regardless of input size.
    query_blocks = np.ceil(np.bincount(groups, cell_sizes) / tile[0]).astype(int)
    rows_per_group = dict(routed.groupBy("group").count().collect())
    data_blocks = [math.ceil(rows_per_group[group] / tile[1]) for group in groups]
    layouts = spark.createDataFrame(
        pa.table(
            {
                "cell": cells,
                "group": groups,
                "query_blocks": query_blocks[groups],
                "data_blocks": data_blocks,
            }
        )
    )

    def hash_to_block(side: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block")

    def explode_blocks(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)).alias(
            f"{side}_block"
        )

    query_side = queries.join(F.broadcast(layouts), "cell")
    data_side = routed.join(F.broadcast(layouts.drop("cell").distinct()), "group")
    return (
        query_side.select(
            "group", hash_to_block("query"), explode_blocks("data"), "vec_id", "vector"
        ),
        data_side.select(
            F.col("group").alias("group"),
            explode_blocks("query"),
            hash_to_block("data"),
            "vec_id",
            "vector",
        ),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = True,
    tile: tuple[int, int] = (QUERIES_PER_TILE, ROWS_PER_TILE),
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id. ``exclude_own`` excludes the row
    with the same id as the query. Rows with a null id, vector or component are dropped, duplicate ids keep their
    minimum vector, and short vectors are zero-padded. A score that overflows 64 bits is ranked by its exact value
    and clamped in the output. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    schema = "query_id bigint, vec_id bigint, score bigint, in_full binary"
    fetch_k = k + exclude_own
    if tiles := build_voronoi_tiles(queries, data, fetch_k, tile):
        query_side, data_side = (side.groupBy(*_TILE_KEY) for side in tiles)
        matches = query_side.cogroup(data_side).applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, fetch_k), schema
        )
    else:
        matches = data.sparkSession.createDataFrame([], schema)
    if exclude_own:
        matches = matches.where(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("in_full"), "vec_id"
        )
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, wanted: int) -> pa.Table:
    data = data.sort_by("vec_id")
    k = min(wanted, len(data))
    index_batches = [np.zeros(0, int)]
    score_batches = [np.zeros(0, int)]
    for scores in (
        _iter_inner_products(queries["vector"], data["vector"])
        if len(queries) and k
        else ()
    ):
        query_idx = np.arange(len(scores))
        sentinel = scores.min() - 1
        top_idx = np.zeros((len(scores), k), int)
        top_scores = np.zeros((len(scores), k), scores.dtype)
        for rank in range(k):
            top_idx[:, rank] = scores.argmax(axis=1)
            top_scores[:, rank], scores[query_idx, top_idx[:, rank]] = (
                scores[query_idx, top_idx[:, rank]],
                sentinel,
            )
        index_batches.append(top_idx.ravel())
        score_batches.append(top_scores.ravel())
    exact_scores = np.concatenate(score_batches)
    overflow = [
        (score + 2**255).to_bytes(32) if abs(score) >= _MAX_SCORE else None
        for score in exact_scores.tolist()
    ]
    return pa.table(
        {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), k),
            "vec_id": data["vec_id"].take(np.concatenate(index_batches)),
            "score": np.clip(exact_scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64),
            "in_full": pa.array(overflow, pa.binary()),
        }
    )


def _iter_inner_products(queries: _Lists, data: _Lists) -> Iterator[np.ndarray]:
    """Yield the exact inner products of each batch of queries with all data rows.

    The trailing components of unusually wide vectors are multiplied separately to avoid padding all the others.
    """
    score_bound = _compute_norms(queries).max() * _compute_norms(data).max()
    exact_dtype = np.int64 if score_bound < 2**62 else object
    matmul_dtype = np.float64 if score_bound < 2**52 else exact_dtype
    dims = _get_dimensions(queries), _get_dimensions(data)
    shared_dim = max(min(map(np.max, dims)), 1)
    head_dim = min(shared_dim, 2 * int(np.concatenate(dims).mean()) + 1)
    query_matrix, data_matrix = (
        _to_padded_matrix(side, 0, head_dim).astype(matmul_dtype)
        for side in (queries, data)
    )
    wide_rows = np.flatnonzero(dims[1] > head_dim)
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        scores = (
            query_matrix[start : start + _QUERY_BATCH_SIZE] @ data_matrix.T
        ).astype(exact_dtype)
        if len(wide_rows) and len(
            wide_queries := np.flatnonzero(
                dims[0][start : start + len(scores)] > head_dim
            )
        ):
            wide_vectors = queries.take(start + wide_queries), data.take(wide_rows)
            query_tails, data_tails = (
                _to_padded_matrix(side, head_dim, shared_dim).astype(exact_dtype)
                for side in wide_vectors
            )
            scores[np.ix_(wide_queries, wide_rows)] += query_tails @ data_tails.T
        yield scores


def nearest_neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_embeddings(spark, data_dir))
    return top_k_by_inner_product(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
