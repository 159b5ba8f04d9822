"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration assigns new pseudo-random ranks to the nodes and contracts every node into the
lowest-ranked node it is known to be connected to. The graph shrinks by a constant factor per
iteration, so even a long chain converges in a logarithmic number of iterations, and fully
contracted components need no further processing.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet

# Number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_BATCH = 500_000


def connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, edges_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID) and component ``size``.

    ``nodes_df`` must contain each node exactly once. ``edges_df`` holds undirected edges in the
    columns ``node`` and ``other``. Self-loops and duplicate edges are ignored.
    """
    mappings = []
    edges_df = materialize_to_parquet(_simplify_edges(edges_df))
    while True:
        num_partitions = max(ceil(edges_df.count() / edges_at_once), 1)
        mapping_df = materialize_to_parquet(
            _find_local_components(
                edges_df.coalesce(num_partitions), edges_at_once, seed=len(mappings)
            )
        )
        mappings.append(mapping_df)
        if num_partitions == 1:
            break
        edges_df = materialize_to_parquet(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "node", mapping_df), "other", mapping_df
                )
            )
        )

    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    members_df = mappings.pop()
    for mapping_df in reversed(mappings):
        members_df = materialize_to_parquet(
            _relabel_nodes(mapping_df, "group", members_df)
        )
    groups_df = members_df.groupBy("group").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return nodes_df.join(
        lookup_join(members_df, groups_df, "group"), "node", "left"
    ).select(
        "node",
        coalesce("least", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges_df.where(col("node") != col("other")).select(*endpoints).distinct()


def _find_local_components(
    edges_df: DataFrame, edges_at_once: int, seed: int
) -> DataFrame:
    """Map each ``node`` to a ``group``: the lowest-ranked connected node found by any task.

    Each task runs union-find on the edges in its own partition. On a large graph this finds little
    more than direct neighbours, but it saves many final iterations once the graph is small.
    """

    # Nested so they are pickled by value and executors do not need this package installed.
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([edges_pdf["node"], edges_pdf["other"]])
        ranks = np.concatenate([edges_pdf["node_rank"], edges_pdf["other_rank"]])
        nodes_by_rank = pd.Index(endpoints.iloc[ranks.argsort()].unique())
        left, right = nodes_by_rank.get_indexer(endpoints).reshape(2, -1)
        root = np.arange(len(nodes_by_rank))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        return pd.DataFrame({"node": nodes_by_rank, "group": nodes_by_rank[root]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield union_find(pd.concat(buffer))
                buffer = []
        if buffer:
            yield union_find(pd.concat(buffer))

    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    schema = edges_df.withColumnRenamed("other", "group").schema
    local_groups_df = edges_df.withColumns(ranks).mapInPandas(
        contract_partition, schema
    )
    min_rank_group = min_by("group", xxhash64(lit(seed), "group"))
    return local_groups_df.groupBy("node").agg(min_rank_group.alias("group"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its group, leaving unmapped nodes unchanged."""
    groups_df = mapping_df.select(
        col("node").alias(column), col("group").alias("_merged")
    )
    joined_df = lookup_join(df, groups_df, column)
    return joined_df.withColumn(column, coalesce("_merged", column)).drop("_merged")
