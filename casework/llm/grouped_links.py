"""Connect similar members of arbitrarily large candidate groups without materializing all pairs.

Each group is partitioned into task-sized tiles, and each task emits only a spanning forest of its
tile. A small sample of members (hubs) is replicated to every tile of the group, so a large group of
near-duplicates is connected in a single linear-cost pass. Members left outside their group's
largest component (unmatched members) are compared against every tile of the group in a second pass.
Two members of a group therefore end up in different components only if they were compared and
found dissimilar.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from casework.llm.tasks import Batches, map_batches, iter_sorted_groups
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet

# Similarity predicate within a tile: (row index, candidate row indices) -> mask of similar rows.
Test = Callable[[int, np.ndarray], np.ndarray]

# Hub replication grows each tile by roughly 1 / _HUB_SAMPLING_FACTOR of its size.
_HUB_SAMPLING_FACTOR = 8
_PASSTHROUGH_COLUMNS = ("group", "node", "load", "tiles", "tile", "label")
_TILES_PER_BATCH = 2_000


def find_spanning_edges(
    members_df: DataFrame,
    features_df: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], Test],
    capacity: int,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as all similar in-group pairs.

    ``members_df`` has ``group``, ``node`` and ``load`` columns; each tile holds a total load of about
    ``capacity``. ``features_df`` has one row per ``node``, with the columns ``make_predicate`` reads.
    """
    group_sizes_df = members_df.groupBy("group").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    tile_counts_df = group_sizes_df.filter("size > 1").select(
        "group", _tile_count(col("load"), capacity).alias("tiles")
    )
    hash_bucket = pmod(xxhash64("group", "node"), col("tiles") * _HUB_SAMPLING_FACTOR)
    is_hub = hash_bucket == 0
    home_tile = hash_bucket % col("tiles")
    target_tiles = when(is_hub, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(home_tile)
    )
    tiled_df = (
        lookup_join(members_df, tile_counts_df, "group", how="inner")
        .join(features_df, "node")
        .withColumns({"label": col("node"), "leads": is_hub})
        .withColumn("tile", explode(target_tiles))
    )
    first_pass_df = materialize_to_parquet(
        _connect_tiles(tiled_df, make_predicate).filter("tiles > 1 OR label != root")
    )

    multi_tile_df = first_pass_df.filter(
        (col("tiles") > 1) & (col("tile") == home_tile)
    )
    edges_df = first_pass_df
    if not multi_tile_df.isEmpty():
        edges_df = first_pass_df.unionByName(
            _connect_tiles(
                _pair_unmatched_tiles(multi_tile_df, features_df, capacity),
                make_predicate,
            )
        )
    return edges_df.filter("label != root").selectExpr("label AS node", "root AS other")


def _pair_unmatched_tiles(
    multi_tile_df: DataFrame, features_df: DataFrame, capacity: int
) -> DataFrame:
    """Pair each tile of unmatched members (numbered first) with every tile in its group."""
    members_df = multi_tile_df.selectExpr("group", "node", "load", "root AS label")
    component_loads_df = members_df.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    group_loads_df = component_loads_df.groupBy("group").agg(
        F.max(struct("load", "label")).alias("core"), F.sum("load").alias("load")
    )
    unmatched_tile_count = _tile_count(col("load") - col("core.load"), capacity)
    unresolved_groups_df = group_loads_df.filter(unmatched_tile_count > 0).select(
        "group",
        col("core.label").alias("core"),
        unmatched_tile_count.alias("stray_tiles"),
        (unmatched_tile_count + _tile_count(col("core.load"), capacity)).alias("tiles"),
    )

    unmatched_tiles = col("stray_tiles")
    total_tiles = col("tiles")
    other_tile = col("partner")
    is_unmatched = col("label") != col("core")
    node_hash = xxhash64("node")
    home_tile = when(is_unmatched, pmod(node_hash, unmatched_tiles)).otherwise(
        unmatched_tiles + pmod(node_hash, total_tiles - unmatched_tiles)
    )
    target_tiles = sequence(
        lit(0), when(is_unmatched, total_tiles).otherwise(unmatched_tiles) - 1
    )
    tile_pair_id = least(home_tile, other_tile) * total_tiles + greatest(
        home_tile, other_tile
    )
    return (
        lookup_join(members_df, unresolved_groups_df, "group", how="inner")
        .join(features_df, "node")
        .withColumn("partner", explode(target_tiles))
        .withColumns({"tile": tile_pair_id, "leads": is_unmatched})
    )


def _tile_count(load: Column, capacity: int) -> Column:
    return ceil(load / capacity)


def _connect_tiles(
    tiled_df: DataFrame, make_predicate: Callable[[pa.RecordBatch], Test]
) -> DataFrame:
    """Find connected components per tile, setting ``root`` to the label of each one's first row."""

    def assign_roots(batches: Batches) -> Batches:
        buffer = []
        for tile in iter_sorted_groups(batches, ["group", "tile"]):
            roots = _find_component_roots(
                tile["label"].to_numpy(), make_predicate(tile)
            )
            buffer.append(
                tile.select(_PASSTHROUGH_COLUMNS).append_column("root", pa.array(roots))
            )
            if len(buffer) == _TILES_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_df = (
        tiled_df.withColumns(
            {name: col(name).cast("long") for name in _PASSTHROUGH_COLUMNS}
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("leads"), "node")
    )
    schema = ", ".join(f"{name} long" for name in (*_PASSTHROUGH_COLUMNS, "root"))
    return map_batches(sorted_df, assign_roots, schema)


def _find_component_roots(labels: np.ndarray, are_similar: Test) -> np.ndarray:
    """Merge same-label or similar rows and return root labels, skipping already connected pairs."""
    first_row_by_label: dict[int, int] = {}
    roots = np.array(
        [
            first_row_by_label.setdefault(label, i)
            for i, label in enumerate(labels.tolist())
        ]
    )
    for row in range(len(roots) - 1):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        if not len(candidates):
            break
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[roots[row]] = merge_mask[
            roots[candidates[are_similar(row, candidates)]]
        ] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return labels[roots]
