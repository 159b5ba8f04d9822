"""Exact top-k inner-product search by pivot-table elimination (Micó, Oncina and Vidal, 1994).

The table stores every vector's distance to each pivot. By the triangle inequality, the largest
difference between a query's and a vector's pivot distances is a lower bound on their distance,
which together with their norms gives an upper bound on their inner product. Candidates are scored
in descending order of that bound, until the next bound falls below the k-th score.

The same bound reduces shuffling. Nearby vectors are clustered into regions, and each query first
probes one shard of its own region. The k-th score from that shard is a lower bound, and the query
is then routed only to the regions whose pivot distance ranges allow a score at least that high.

Both the table and the queries may be of any size: a task searches one shard for one query block.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from casework.llm.rows import bounded_sample, deduplicate_by_key
from casework.llm.tasks import Batches, map_batches
from casework.operators.lineage import materialize_to_parquet
from casework.operators.versions import top_n_per_group

# Capped because region stats are sent to all tasks. Beyond the cap, regions grow by adding shards.
MAX_REGIONS = 512

# Below this squared norm, no inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_NO_LOWER_BOUND = -(2**63)
# Bounds are widened by this fraction of the squared terms, which far exceeds any rounding error.
_TOLERANCE = 1e-12
_MAX_TASKS = 65_536
_ROW_SCHEMA = "vec_id long, vector array<long>, distances array<double>, square double, region long"
_ROUTED_SCHEMA = "vec_id long, vector array<long>, floor long, regions array<long>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


class Shard:
    """One task's subset of the pivot table. ``evaluated`` counts the inner products computed."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        pivots: np.ndarray,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._pivots = pivots
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = _squared_norm_upper_bounds(vectors, distances)
        self.evaluated = 0

    def best(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None,
        min_score: int = _NO_LOWER_BOUND,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores that reach ``min_score``, skipping ``exclude_id``."""
        query_dists = pivot_distances(query[None], self._pivots)
        min_dists = np.zeros(len(self._ids))
        for vector_dists, query_dist in zip(
            self._by_pivot, query_dists[0], strict=True
        ):
            np.maximum(min_dists, np.abs(vector_dists - query_dist), out=min_dists)
        upper_bounds = (
            _squared_norm_upper_bounds(query[None], query_dists)
            + self._squares
            - min_dists**2
        ) / 2
        candidates = np.flatnonzero(
            (upper_bounds >= min_score) & (self._ids != exclude_id)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        ids = scores = np.empty(0, np.int64)
        batch_size = 4 * k
        while len(candidates) and upper_bounds[candidates[0]] >= min_score:
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_scores = np.einsum("ij,j->i", self._vectors[batch], query)
            self.evaluated += len(batch)
            meets_threshold = batch_scores >= min_score
            ids = np.concatenate([ids, self._ids[batch[meets_threshold]]])
            scores = np.concatenate([scores, batch_scores[meets_threshold]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = min(2 * batch_size, 2_048)
            if len(ids) == k:
                min_score = scores[-1]
        return ids, scores


class RegionStats(NamedTuple):
    """Each region's centre, row count, maximum squared norm and distance range for each pivot."""

    centres: np.ndarray
    sizes: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each region, given its pivot distances."""
        min_dists = np.zeros((len(queries), len(self.sizes)))
        for query_dists, low, high in zip(
            distances.T[..., None], self.low.T, self.high.T, strict=True
        ):
            np.maximum(
                min_dists,
                np.maximum(low - query_dists, query_dists - high),
                out=min_dists,
            )
        return (
            _squared_norm_upper_bounds(queries, distances)[:, None]
            + self.squares
            - min_dists**2
        ) / 2


@dataclass(frozen=True)
class PivotTable:
    """Materialized ``rows`` with pivot ``distances`` and ``region``, plus pivots and region stats."""

    rows: DataFrame
    pivots: np.ndarray
    regions: RegionStats

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        shard_rows: int = 8_192,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return each query's ``k`` highest inner products, or all of them if there are fewer.

        Queries have the same schema and validation rules as the indexed vectors. Returns
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
        """
        pivots, regions = self.pivots, self.regions

        def search_shard(table: pa.Table, query_block: pa.Table) -> pa.Table:
            hits = [np.empty((3, 0), np.int64)]
            if len(table) and len(query_block):
                distances = _column_to_matrix(table, "distances")
                shard = Shard(
                    table["vec_id"].to_numpy(),
                    _column_to_matrix(table),
                    distances,
                    pivots,
                )
                columns = (
                    query_block["vec_id"].to_pylist(),
                    _column_to_matrix(query_block),
                    query_block["floor"].to_pylist(),
                )
                for query_id, query, min_score in zip(*columns, strict=True):
                    ids, scores = shard.best(
                        query, k, query_id if skip_own_id else None, min_score
                    )
                    hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
            return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

        cogroup_shards = partial(
            self._meet, shard_rows=shard_rows, block_rows=block_rows
        )
        queries = _resize_vectors(_filter_valid_vectors(queries), pivots.shape[1])
        queries = materialize_to_parquet(
            _with_pivot_distances(queries, pivots, regions.centres)
        )
        min_scores_df = (
            cogroup_shards(
                queries.withColumn("floor", lit(_NO_LOWER_BOUND)), every_shard=False
            )
            .applyInArrow(search_shard, _HIT_SCHEMA)
            .groupBy(col("query_id").alias("vec_id"))
            .agg(when(F.count("*") == k, F.min("score")).alias("floor"))
        )
        routed_df = materialize_to_parquet(
            _route_queries(queries.join(min_scores_df, "vec_id", "left"), regions)
        )
        probes_df = routed_df.withColumn("region", explode("regions")).drop("regions")
        hits_df = cogroup_shards(probes_df, every_shard=True).applyInArrow(
            search_shard, _HIT_SCHEMA
        )
        top_k_df = top_n_per_group(
            hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _meet(
        self, probes_df: DataFrame, every_shard: bool, shard_rows: int, block_rows: int
    ) -> PandasCogroupedOps:
        """Cogroup each query probe with one shard, or every shard, of its ``region``.

        A region's rows are replicated once per query block. Regions with no probes are skipped.
        """
        probe_counts = np.zeros_like(self.regions.sizes)
        for region, count in probes_df.groupBy("region").count().collect():
            probe_counts[region] = count
        shards = np.maximum(np.ceil(self.regions.sizes / shard_rows), 1)
        blocks = np.ceil(probe_counts / (1 if every_shard else shards) / block_rows)
        cells = shards * blocks
        num_partitions = int(np.clip(cells.sum(), 1, _MAX_TASKS))
        num_shards, num_blocks, cell_offset = map(
            _lookup_by_region, (shards, blocks, np.cumsum(cells) - cells)
        )

        def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            assigned_df = (
                df.where(num_blocks > 0)
                .withColumn("shard", shard)
                .withColumn("block", block)
            )
            cell = (cell_offset + col("shard") * num_blocks + col("block")).cast("int")
            # Cells are compute-heavy for their size, so Spark must not coalesce the partitions.
            return (
                assigned_df.withColumn("cell", cell)
                .repartitionById(num_partitions, "cell")
                .groupBy("cell")
            )

        probe_shard = (
            _explode_buckets(num_shards)
            if every_shard
            else _hash_bucket(num_shards, "shard")
        )
        index_groups = group_by_cell(
            self.rows, _hash_bucket(num_shards, "shard"), _explode_buckets(num_blocks)
        )
        return index_groups.cogroup(
            group_by_cell(probes_df, probe_shard, _hash_bucket(num_blocks, "block"))
        )


def build_pivot_table(
    vectors: DataFrame,
    pivots: int = 32,
    sample_rows: int = 4_096,
    region_rows: int = 16_384,
) -> PivotTable:
    """Build a search index over integer vectors (``vec_id``, ``vector``).

    Pivots are selected by farthest-first traversal of at most ``sample_rows`` vectors. The same
    sample provides one region centre per ``region_rows`` vectors, up to ``MAX_REGIONS``. These
    settings affect only performance. Vectors that are null, empty or contain a null are dropped, as
    are those with a norm of 2**31 or more, whose scores could overflow. Vectors with fewer
    dimensions are zero-padded. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    valid_df = materialize_to_parquet(_filter_valid_vectors(vectors))
    num_rows, max_dims = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    padded_df = _resize_vectors(valid_df, max_dims or 1)
    sample = bounded_sample(padded_df, "vec_id", sample_rows, num_rows).toArrow()
    candidates = (
        _column_to_matrix(sample) if len(sample) else np.zeros((1, max_dims or 1))
    )
    pivot_vectors = _select_farthest_first(candidates, pivots)
    centres = candidates[: min(ceil(num_rows / region_rows) or 1, MAX_REGIONS)].astype(
        np.float64
    )
    index_df = materialize_to_parquet(
        _with_pivot_distances(padded_df, pivot_vectors, centres)
    )
    return PivotTable(
        index_df,
        pivot_vectors,
        _compute_region_stats(index_df, centres, len(pivot_vectors)),
    )


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    if len(vectors) < len(pivots):
        return pivot_distances(pivots, vectors).T
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _with_pivot_distances(
    df: DataFrame, pivots: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Add pivot ``distances``, a squared norm bound (``square``) and the nearest ``region``."""

    def compute_distances(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _column_to_matrix(pa.table(batch))
            distances = pivot_distances(vectors, pivots)
            distance_lists = pa.FixedSizeListArray.from_arrays(
                distances.ravel(), len(pivots)
            )
            partial_centre_dists = (
                np.square(centres).sum(axis=1) - 2 * vectors @ centres.T
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "distances": distance_lists.cast(pa.list_(pa.float64())),
                    "square": _squared_norm_upper_bounds(vectors, distances),
                    "region": partial_centre_dists.argmin(axis=1),
                }
            )

    return map_batches(df, compute_distances, _ROW_SCHEMA)


def _compute_region_stats(
    index_df: DataFrame, centres: np.ndarray, pivots: int
) -> RegionStats:
    def agg_per_pivot(agg_func) -> Column:
        return array(*(agg_func(get("distances", pivot)) for pivot in range(pivots)))

    sizes = np.zeros(len(centres), np.int64)
    max_sq_norms = np.full(len(centres), -np.inf)
    low, high = np.zeros((2, len(centres), pivots))
    agg_exprs = (
        F.count("*"),
        F.max("square"),
        agg_per_pivot(F.min),
        agg_per_pivot(F.max),
    )
    for region, *stats in index_df.groupBy("region").agg(*agg_exprs).collect():
        sizes[region], max_sq_norms[region], low[region], high[region] = stats
    return RegionStats(centres, sizes, max_sq_norms, low, high)


def _route_queries(queries: DataFrame, regions: RegionStats) -> DataFrame:
    """List the ``regions`` in which each query could reach its minimum score (``floor``)."""

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            table = pa.table(batch)
            upper_bounds = regions.bounds(
                _column_to_matrix(table), _column_to_matrix(table, "distances")
            )
            region_ids = map(
                np.flatnonzero, upper_bounds >= batch["floor"].to_numpy()[:, None]
            )
            region_lists = pa.array(region_ids, pa.list_(pa.int64()))
            yield batch.drop_columns("distances").append_column("regions", region_lists)

    min_score = coalesce("floor", lit(_NO_LOWER_BOUND)).alias("floor")
    input_df = queries.select("vec_id", "vector", min_score, "distances")
    return map_batches(input_df, route_batches, _ROUTED_SCHEMA)


def _squared_norm_upper_bounds(
    vectors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    return sq_norms + _TOLERANCE * (sq_norms + distances.max(axis=1) ** 2)


def _select_farthest_first(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    selected = []
    min_dists = np.full(len(sample), np.inf)
    while len(selected) < num_pivots and min_dists.max() > 0:
        selected.append(sample[min_dists.argmax()])
        min_dists = np.minimum(min_dists, np.linalg.norm(sample - selected[-1], axis=1))
    return np.array(selected)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return deduplicate_by_key(df, "vec_id").where(
        (size("vector") > 0) & (sq_norm < _MAX_SQUARED_NORM)
    )


def _resize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    padded = concat("vector", array_repeat(lit(0).cast("long"), dimensions))
    return df.withColumn("vector", F.slice(padded, 1, dimensions))


def _column_to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _lookup_by_region(numbers: np.ndarray) -> Column:
    return get(lit(numbers.astype(np.int64)), col("region").cast("int"))


def _hash_bucket(num_buckets: Column, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
