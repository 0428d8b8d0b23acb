"""Connected components: union-find within each partition, then merging across partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import ship_library
from tillhouse.operators.components import connected_components

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


class UnionFind:
    """Disjoint sets with path halving; each set's root is its smallest node."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing `node`."""
        parents = self.parents
        while (parent := parents.get(node)) is not None:
            grandparent = parents[node] = parents.get(parent, parent)
            node = grandparent
        return node

    def unite(self, edges: Iterable[tuple[int, int]]) -> None:
        """Merge the sets containing the endpoints of each edge."""
        for edge in edges:
            low, high = sorted(map(self.find, edge))
            if low != high:
                self.parents[high] = low

    def stars(self) -> pa.RecordBatch:
        """Return a (`node`, `root`) edge for each non-root node."""
        nodes = list(self.parents)
        return pa.record_batch(
            [nodes, [self.find(node) for node in nodes]], _EDGE_SCHEMA
        )


def find_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two integer columns and should be persisted, as it is read twice. Each task reduces
    about `links_per_task` edges to star graphs; overlapping stars are then merged by joins.
    """

    def union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = UnionFind()
        for batch in batches:
            forest.unite(zip(*(column.to_pylist() for column in batch.columns)))
            if len(forest.parents) > links_per_task:
                yield forest.stars()
                forest = UnionFind()
        yield forest.stars()

    ship_library(edges.sparkSession)
    n_partitions = edges.count() // links_per_task + 1
    star_edges = edges.coalesce(n_partitions).mapInArrow(
        union_partition, "node long, root long"
    )
    return connected_components(star_edges, "node", "root")
