"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, epsilon, and
projecting onto the leading principal axes never increases a distance. Vectors are sorted by their
cell in a grid of width epsilon, and the sequence is self-joined by recursively splitting intervals.
Interval pairs whose bounding boxes are more than epsilon apart are pruned. Spark splits down to
block pairs, and each task continues the recursion locally. The join is exact; how much it can prune
depends on the data.
"""

import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.frames import with_running_total
from fundloom.llm.tasks import map_rows
from fundloom.operators.components import connected_components
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.operators.vector_sums import Batches, tree_sum_partitions
from fundloom.sources.files import materialize

# Fit the axes on at most this many leading components. The choice of axes never changes the links.
_MAX_FITTED_COMPONENTS = 2048
# Limits the rows per block for high-dimensional vectors, so a block pair always fits in one task.
_MAX_BLOCK_COMPONENTS = 1 << 21
_BITS_PER_SPLIT = 3
_DISTANCE_TOLERANCE = 1e-6
_BLOCK_SCHEMA = (
    "space string, cell array<int>, first long, low array<double>, high array<double>, "
    "nodes array<long>, copies array<long>"
)


@dataclass(frozen=True)
class GridJoinConfig:
    """Grid join settings. Only ``min_cosine`` affects the result; the others tune performance."""

    min_cosine: float = 0.93
    axes: int = 8
    block_rows: int = 8192
    leaf_rows: int = 512

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.min_cosine) + _DISTANCE_TOLERANCE


def group_similar_vectors(
    vectors_df: DataFrame, config: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, returning (vec_id, n_links, component_id, kept).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is greater than or equal to ``min_cosine``. A vector has no links if its label is null, or if it
    is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id, and
    rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    df = vectors_df.filter("vec_id IS NOT NULL").select("vec_id", "embedding", "label")
    df = first_per_key(df, ["vec_id"], ["embedding", "label"])
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    space = F.concat(
        F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    df = df.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, space).alias("space"),
        "embedding",
    )
    df = materialize(df, "vectors")

    keys = ["space", "embedding"]
    distinct_df = df.filter("space IS NOT NULL").groupBy(*keys)
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct")
    links_df = materialize(_links(distinct_df, config), "links")
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(links_df.select("node", "least"))
    linked_df = distinct_df.join(link_counts_df, "node", "left").join(
        roots_df, "node", "left"
    )

    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component_id = F.coalesce("root", "node", "vec_id")
    # Use two hashes as the join key to avoid shuffling the embeddings again.
    hash_keys = {
        "digest": F.xxhash64(*keys),
        "other_digest": F.xxhash64(*reversed(keys)),
    }
    return lookup_join(
        df.withColumns(hash_keys), linked_df.withColumns(hash_keys), list(hash_keys)
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _links(distinct_df: DataFrame, config: GridJoinConfig) -> DataFrame:
    """Return each linked node's link count and minimum reachable id (``least``) per block pair."""
    axes = _principal_axes(distinct_df, config.axes)
    blocks_df = materialize(_blocks(distinct_df, axes, config), "blocks")
    boxes_df = blocks_df.select("space", "cell", "first", "low", "high")
    boxes_df = with_running_total(
        boxes_df, "block", F.lit(1), ["space"], ["cell", "first"]
    )
    boxes_df = materialize(boxes_df.withColumn("block", F.col("block") - 1), "boxes")

    pairs_df = _candidate_block_pairs(boxes_df, axes.shape[1], config.epsilon)
    payload_cols = ("first", "nodes", "copies", "components")
    for side in ("left", "right"):
        payload_df = blocks_df.select(
            *(F.col(name).alias(f"{side}_{name}") for name in payload_cols)
        )
        pairs_df = lookup_join(pairs_df, payload_df, [f"{side}_first"], "inner")

    def join_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pair in rows:
            yield from _join_blocks(pair, axes, config)

    return map_rows(pairs_df, join_pairs, "node long, links long, least long")


def _blocks(
    distinct_df: DataFrame, axes: np.ndarray, config: GridJoinConfig
) -> DataFrame:
    """Pack grid-ordered vectors into one row per block, with a bounding box and ``first`` node."""

    def compute_cells(embeddings: pa.Array) -> pa.Array:
        points = (
            _project_onto_axes(_l2_normalise(v), axes)
            for v in embeddings.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [(p // config.epsilon).astype(np.int32) for p in points],
            pa.list_(pa.int32()),
        )

    def pack_blocks(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for space, rows in itertools.groupby(sorted_rows, operator.attrgetter("space")):
            for first_row in rows:
                max_extra_rows = min(
                    config.block_rows - 1,
                    _MAX_BLOCK_COMPONENTS // len(first_row.embedding),
                )
                block = [first_row, *itertools.islice(rows, max_extra_rows)]
                vectors = np.stack([row.embedding for row in block])
                nodes, copies = np.array([(row.node, row.copies) for row in block]).T
                points = _project_onto_axes(_l2_normalise(vectors), axes)
                bounding_box = points.min(axis=0), points.max(axis=0)
                yield space, first_row.cell, nodes[
                    0
                ], *bounding_box, nodes, copies, vectors.ravel()

    sort_cols = ("space", "cell", "node")
    cells_df = distinct_df.withColumn(
        "cell", F.arrow_udf(compute_cells, "array<int>")("embedding")
    )
    schema = f"{_BLOCK_SCHEMA}, components {distinct_df.schema['embedding'].dataType.simpleString()}"
    return map_rows(
        cells_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        pack_blocks,
        schema,
    )


def _principal_axes(distinct_df: DataFrame, num_axes: int) -> np.ndarray:
    (max_dim,) = distinct_df.select(F.max(F.size("embedding"))).first()
    dim = min(max_dim or 1, _MAX_FITTED_COMPONENTS)

    def sum_moments(batches: Batches) -> np.ndarray:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            padded = np.zeros((len(batch), dim + 1))
            for row, vector in zip(
                padded, batch.column(0).to_numpy(zero_copy_only=False)
            ):
                row[: min(dim, len(vector))], row[dim] = _l2_normalise(vector)[:dim], 1
            total += padded.T @ padded
        return total

    moments = tree_sum_partitions(
        distinct_df.select("embedding"), sum_moments, (dim + 1) ** 2
    )
    moments = moments.reshape(dim + 1, dim + 1) / max(moments[-1], 1)
    covariance = moments[:dim, :dim] - np.outer(moments[dim, :dim], moments[dim, :dim])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes].copy()


def _candidate_block_pairs(
    blocks_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return each space's block pairs that survive bounding-box pruning, keyed by first node."""
    (max_block,) = blocks_df.select(F.max("block")).first()
    low = F.array(*(F.min(F.col("low")[axis]) for axis in range(dimensions)))
    high = F.array(*(F.max(F.col("high")[axis]) for axis in range(dimensions)))
    part_ids = F.sequence(F.min("part"), F.max("part")).alias("parts")
    max_shift = -(-(max_block or 0).bit_length() // _BITS_PER_SPLIT) * _BITS_PER_SPLIT
    root_parts = F.array(F.lit(0).cast("long"))
    pairs_df = blocks_df.filter("block = 0").withColumns(
        {"left_parts": root_parts, "right_parts": root_parts}
    )
    for shift in range(max_shift, -1, -_BITS_PER_SPLIT):
        parts_df = blocks_df.withColumn(
            "part", F.shiftright("block", max(shift - _BITS_PER_SPLIT, 0))
        )
        intervals_df = parts_df.groupBy("space", F.shiftright("block", shift))
        intervals_df = intervals_df.agg(low, high, part_ids, F.min("first"))
        pairs_df = pairs_df.select(
            "space", F.explode("left_parts").alias("left"), "right_parts"
        )
        pairs_df = pairs_df.select(
            "space", "left", F.explode("right_parts").alias("right")
        )
        pairs_df = pairs_df.filter(F.col("left") <= F.col("right"))
        for side in ("left", "right"):
            side_cols = (f"{side}_{name}" for name in ("low", "high", "parts", "first"))
            pairs_df = lookup_join(
                pairs_df,
                intervals_df.toDF("space", side, *side_cols),
                ["space", side],
                "inner",
            )
        gaps = (
            F.expr(
                f"greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0)"
            )
            for i in range(dimensions)
        )
        pairs_df = pairs_df.filter(sum(gap * gap for gap in gaps) <= epsilon**2)
    return pairs_df.select("left_first", "right_first")


def _join_blocks(
    pair: tuple, axes: np.ndarray, config: GridJoinConfig
) -> Iterator[tuple]:
    sides = [(pair.left_nodes, pair.left_copies, pair.left_components)]
    if pair.left_first != pair.right_first:
        sides.append((pair.right_nodes, pair.right_copies, pair.right_components))
    nodes, copies, components = map(np.concatenate, zip(*sides))
    vectors = _rescale_vectors(components.reshape(len(nodes), -1))
    unit_vectors = _l2_normalise(vectors)
    points = _project_onto_axes(unit_vectors, axes)
    unit_vectors_f32 = unit_vectors.astype(np.float32)
    left = slice(0, len(pair.left_nodes))
    right = slice(len(nodes) - len(pair.right_nodes), len(nodes))

    link_counts = np.zeros(len(nodes), np.int64)
    id_order = np.argsort(nodes)
    ranks = np.argsort(id_order)
    roots = np.arange(len(nodes))
    for left_leaf, right_leaf in candidate_interval_pairs(points, left, right, config):
        left_idx, right_idx = _contenders(
            unit_vectors_f32, left_leaf, right_leaf, config.min_cosine
        )
        if len(left_idx):
            is_linked = (
                _cosine_similarities(vectors[left_idx], vectors[right_idx])
                >= config.min_cosine
            )
            is_linked &= left_idx[:, None] < right_idx
            link_counts[left_idx] += is_linked @ copies[right_idx]
            link_counts[right_idx] += copies[left_idx] @ is_linked
            rows, columns = np.nonzero(is_linked)
            _union_pairs(roots, ranks[left_idx][rows], ranks[right_idx][columns])
    return zip(
        nodes[link_counts > 0],
        link_counts[link_counts > 0],
        nodes[id_order[roots[ranks]]][link_counts > 0],
    )


def _contenders(
    unit_vectors_f32: np.ndarray, left: slice, right: slice, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in each interval that may link to the other, using a float32 prefilter.

    The tolerance is twice the worst-case rounding error of a dot product of two unit vectors.
    """
    tolerance = (unit_vectors_f32.shape[1] + 4) * np.finfo(np.float32).eps
    is_candidate = (
        unit_vectors_f32[left] @ unit_vectors_f32[right].T >= min_cosine - tolerance
    )
    if not is_candidate.any():
        return np.empty(0, np.intp), np.empty(0, np.intp)
    return left.start + np.flatnonzero(
        is_candidate.any(1)
    ), right.start + np.flatnonzero(is_candidate.any(0))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (left, right)
    )
    return left @ right.T / np.sqrt(np.outer(*squared_norms))


def candidate_interval_pairs(
    points: np.ndarray, left: slice, right: slice, config: GridJoinConfig
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals of sorted points into leaf pairs, pruning distant pairs."""
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(min=0)
    if gaps @ gaps > config.epsilon**2:
        return
    if max(len(left_points), len(right_points)) <= config.leaf_rows:
        yield left, right
        return
    for left_part in _split_interval(left, config.leaf_rows):
        for right_part in _split_interval(right, config.leaf_rows):
            if left_part.start <= right_part.start:
                yield from candidate_interval_pairs(
                    points, left_part, right_part, config
                )


def _split_interval(interval: slice, leaf_rows: int) -> list[slice]:
    if interval.stop - interval.start <= leaf_rows:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so that every element's root is the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[..., : len(axes)] @ axes[: unit_vectors.shape[-1]]
