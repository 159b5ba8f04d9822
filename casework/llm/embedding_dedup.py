"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity at least ``t`` are within squared distance ``2 - 2t``. If the
rotated coordinates are split into equal blocks, at least one block must be within its share of
that bound. Each block is therefore range-joined independently, and candidates are verified on the
full vectors. An edge is counted only in the first block that finds it, so the union needs no
shuffle. Tasks emit only edge counts and a spanning forest, never the full list of pairs.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, xxhash64, zeroifnull
from pyspark.sql.types import FloatType

from casework.llm.range_join import (
    Tile,
    partition_into_tiles,
    find_pairs_within_distance,
    squared_distance_to_box,
)
from casework.llm.rows import bounded_sample, deduplicate_by_key
from casework.llm.tasks import (
    Batches,
    map_batches,
    matrix_from_binary,
    matrix_to_binary,
)
from casework.operators.components import connected_components
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet

# Allows for rounding error in the single-precision range joins.
_TOLERANCE = 1e-5
_ROUTED_SCHEMA = "node long, copies long, vector binary, block long, first long, second long, home long"


@dataclass(frozen=True)
class _Subspaces:
    """A random rotation whose output coordinates are split into equal-sized blocks."""

    threshold: float
    blocks: int
    rotation: np.ndarray
    dtype: type

    @property
    def budget(self) -> float:
        return (2 - 2 * self.threshold) / self.blocks + 1e-12

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the deserialized vectors, squared norms, and rotated unit vectors by block."""
        vectors = matrix_from_binary(column, self.dtype).astype(np.float64)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        rotated = vectors @ self.rotation / np.sqrt(sq_norms)[:, None]
        return vectors, sq_norms, rotated.reshape(len(vectors), self.blocks, -1)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    block_dimensions: int = 8,
    tile_rows: int = 16_384,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per vector with ``n_links``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). Each task holds two tiles of about
    ``tile_rows`` rows. Tile boundaries are estimated from at most ``sample_rows`` vectors, which
    affects load balancing but never the result.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Ids are deduplicated with ``deduplicate_by_key``.
    """
    nodes_df = vectors_df.select(col("vec_id").cast("long").alias("node"), "embedding")
    nodes_df = deduplicate_by_key(nodes_df, "node")
    max_dimensions = nodes_df.agg(F.max(array_size("embedding"))).first()[0] or 1
    num_blocks = ceil(max_dimensions / block_dimensions)
    random_matrix = np.random.default_rng(seed).normal(
        size=(num_blocks * block_dimensions,) * 2
    )
    is_float32 = isinstance(
        nodes_df.schema["embedding"].dataType.elementType, FloatType
    )
    dtype = np.float32 if is_float32 else np.float64
    subspaces = _Subspaces(threshold, num_blocks, np.linalg.qr(random_matrix).Q, dtype)

    serialized_df = materialize_to_parquet(_serialize_vectors(nodes_df, subspaces))
    agg_exprs = F.min("node").alias("node"), count("*").alias("copies")
    distinct_df = materialize_to_parquet(
        serialized_df.groupBy("vector").agg(*agg_exprs)
    )
    edges_df = materialize_to_parquet(
        _route_to_tiles(
            distinct_df,
            subspaces,
            _build_tile_layout(distinct_df, subspaces, tile_rows, sample_rows),
        )
        .groupBy("block", "first", "second")
        .applyInArrow(
            lambda tile_pair: _join_tiles(tile_pair, subspaces),
            "node long, links long, other long",
        )
    )

    components_df = connected_components(
        distinct_df.select("node"), edges_df.select("node", "other")
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    degree = (zeroifnull("links") + col("copies") - 1).alias("links")
    labeled_df = distinct_df.join(components_df, "node").join(
        degrees_df, "node", "left"
    )
    linked_df = labeled_df.select("vector", "component", degree).filter("links > 0")
    members_df = lookup_join(serialized_df, linked_df, "vector", how="inner").drop(
        "vector"
    )
    component_id = coalesce("component", "node")
    return (
        nodes_df.select("node")
        .join(members_df, "node", "left")
        .select(
            col("node").alias("vec_id"),
            zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("node")).alias("kept"),
        )
    )


def _serialize_vectors(nodes_df: DataFrame, subspaces: _Subspaces) -> DataFrame:
    """Serialize valid vectors to bytes, scaling each exactly by a power of two to avoid overflow."""

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
            matrix = np.zeros((len(batch), len(subspaces.rotation)))
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            _, exponents = np.frexp(np.abs(matrix[is_valid]).max(axis=1, keepdims=True))
            scaled = np.ldexp(matrix[is_valid], -exponents).astype(subspaces.dtype)
            yield pa.record_batch(
                {
                    "node": batch["node"].filter(is_valid),
                    "vector": matrix_to_binary(scaled),
                }
            )

    return map_batches(nodes_df, serialize_batches, "node long, vector binary")


def _build_tile_layout(
    distinct_df: DataFrame, subspaces: _Subspaces, tile_rows: int, sample_rows: int
) -> list[list[Tile]]:
    row_count = distinct_df.count()
    sample = bounded_sample(distinct_df, "node", sample_rows, row_count).toArrow()[
        "vector"
    ]
    points = np.zeros(
        (1, subspaces.blocks, len(subspaces.rotation) // subspaces.blocks)
    )
    if len(sample):
        *_, points = subspaces.unpack(sample.combine_chunks())
    samples_per_tile = len(points) * tile_rows / max(row_count, 1)
    return [
        partition_into_tiles(points[:, block], samples_per_tile)
        for block in range(subspaces.blocks)
    ]


def _route_to_tiles(
    distinct_df: DataFrame, subspaces: _Subspaces, layout: list[list[Tile]]
) -> DataFrame:
    """Per block, replicate each vector to every pair of its home tile and a tile within range."""

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            *_, rotated = subspaces.unpack(batch["vector"])
            node_hashes = batch["draw"].to_numpy()
            rows = batch.select(["node", "copies", "vector"])
            for block, tiles in enumerate(layout):
                points = rotated[:, block]
                home_ids = np.zeros(len(batch), np.int64)
                for tile_id, tile in enumerate(tiles):
                    home_ids[tile.holds(points, node_hashes)] = tile_id
                for tile_id, tile in enumerate(tiles):
                    in_range = (
                        squared_distance_to_box(points, tile.low, tile.high)
                        <= subspaces.budget + _TOLERANCE
                    )
                    routed_home_ids = home_ids[in_range]
                    yield pa.record_batch(
                        {
                            **dict(
                                zip(
                                    rows.column_names,
                                    rows.filter(in_range).columns,
                                    strict=True,
                                )
                            ),
                            "block": np.full(len(routed_home_ids), block),
                            "first": np.minimum(routed_home_ids, tile_id),
                            "second": np.maximum(routed_home_ids, tile_id),
                            "home": routed_home_ids,
                        }
                    )

    return map_batches(
        distinct_df.withColumn("draw", xxhash64("node")), route_batches, _ROUTED_SCHEMA
    )


def _join_tiles(tile_pair: pa.Table, subspaces: _Subspaces) -> pa.Table:
    """Return each node's count of edges first found in this block (``links``) and root (``other``)."""
    block, first_tile, second_tile = (
        tile_pair[name][0].as_py() for name in ("block", "first", "second")
    )
    nodes, copies, home_ids = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors, sq_norms, rotated = subspaces.unpack(tile_pair["vector"].combine_chunks())
    left_rows = np.flatnonzero(home_ids == first_tile)
    right_rows = (
        None if first_tile == second_tile else np.flatnonzero(home_ids == second_tile)
    )
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    points = rotated[:, block].astype(np.float32)
    for left, right in find_pairs_within_distance(
        points, left_rows, right_rows, subspaces.budget + _TOLERANCE
    ):
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_similar = (
            dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
            >= subspaces.threshold
        )
        left, right = left[is_similar], right[is_similar]
        diffs = rotated[left, : block + 1] - rotated[right, : block + 1]
        in_range = np.einsum("ijk,ijk->ij", diffs, diffs) <= subspaces.budget
        is_first_match = in_range[:, block] & ~in_range[:, :block].any(axis=1)
        left = left[is_first_match]
        right = right[is_first_match]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        _union_pairs(roots, left, right)
    has_edges = degrees > 0
    return pa.table(
        {
            "node": nodes[has_edges],
            "links": degrees[has_edges],
            "other": nodes[roots[has_edges]],
        }
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs into ``roots`` in place using vectorized union-find with full path compression."""
    while ((left := roots[left]) != (right := roots[right])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
