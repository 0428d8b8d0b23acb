"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the two codes identify its cell. A
query uses a heap to probe cells in order of the summed distance to their two centroids, until it
has enough candidates. The candidates are then reranked by exact distance.

Cells are partitioned into shards of bounded size, with large cells spanning several shards. Each
query is routed to the shards it probes, and each task handles one shard and one bounded block of
its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.clustering import kmeans, nearest_centroids, squared_distances
from tillhouse.llm.hashing import mix64
from tillhouse.llm.tasks import ship_library
from tillhouse.operators.sequences import spread
from tillhouse.session import materialize

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 8
_MAX_CALIBRATION_QUERIES = 200
# Well above the rounding error of a dot product, relative to the squared norms of its vectors.
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "query_id long, vec_id long, cell long, score double"

Batches = Iterator[pa.RecordBatch]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        halves = np.hsplit(vectors, [self.first.shape[1]])
        first_codes, second_codes = map(
            nearest_centroids, halves, (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def gaps(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the query to that half's centroids."""
        halves = np.hsplit(query[None], [self.first.shape[1]])
        return [
            row[0] for row in map(squared_distances, halves, (self.first, self.second))
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds one cell per active row."""
        first, second = (
            sorted(zip(dists.tolist(), range(len(dists)))) for dists in self.gaps(query)
        )
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield first[row][1] * len(second) + second[column][1]
            if column == 0 and row + 1 < len(first):
                heappush(heap, (first[row + 1][0] + second[0][0], row + 1, 0))
            if column + 1 < len(second):
                heappush(heap, (first[row][0] + second[column + 1][0], row, column + 1))


@dataclass(frozen=True)
class ShardLayout:
    """The mapping from cells to shards.

    Cell c occupies `sizes[c]` slots starting at `starts[c]`. Each shard spans `shard_size` slots.
    """

    codebooks: Codebooks
    sizes: np.ndarray
    starts: np.ndarray
    shard_size: int

    def shards(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the shard id of each entry."""
        offsets = mix64(ids.view(np.uint64)) % self.sizes[cells].view(np.uint64)
        return (self.starts[cells] + offsets.view(np.int64)) // self.shard_size

    def visits(self, query: np.ndarray, num_candidates: int) -> dict[int, list[int]]:
        """Return the nearest cells covering at least `num_candidates` entries, grouped by shard."""
        cells_by_shard: dict[int, list[int]] = {}
        for cell in self.codebooks.traverse(query):
            if size := self.sizes.item(cell):
                start = self.starts.item(cell)
                for shard in range(
                    start // self.shard_size, -(-(start + size) // self.shard_size)
                ):
                    cells_by_shard.setdefault(shard, []).append(cell)
                if (num_candidates := num_candidates - size) <= 0:
                    break
        return cells_by_shard

    def entries_before(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Count the entries the query scans before reaching each of the given cells."""
        distances = np.add.outer(*self.codebooks.gaps(query)).ravel()
        return [int(self.sizes[distances < distances[cell]].sum()) for cell in cells]


@dataclass(frozen=True)
class MultiIndex:
    """Materialized entries (`vec_id`, `embedding`, `cell`) and their bounded-size shard layout."""

    entries: DataFrame
    layout: Broadcast[ShardLayout]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, total_rows: int, max_rows: int) -> pa.Table:
    """Sample at most `max_rows` rows deterministically by hashing `vec_id`."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(total_rows, 1)))
    return (
        vectors.where(bucket < max_rows)
        .orderBy(bucket, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def build_index(
    vectors: DataFrame, max_values: int = 1_000_000, shard_size: int = 4096
) -> MultiIndex:
    """Index rows (`vec_id`, `embedding`), training the codebooks on at most `max_values` components.

    Rows are dropped if the id is null or the vector is null, is all zeros, differs from the most
    common length, or contains a null or non-finite component. Rows are deduplicated by id, keeping
    the smallest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    valid_vectors = materialize(_clean_vectors(vectors))
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
    sample = _sample_vectors(valid_vectors, count, max(max_values // dimensions, 1))
    matrix = (
        _to_matrix(sample["embedding"], dimensions)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    num_centroids = min(math.isqrt(count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    halves = np.hsplit(matrix, [dimensions // 2])
    codebooks = Codebooks(
        *(kmeans(np.ascontiguousarray(half), num_centroids) for half in halves)
    )

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            cells = codebooks.cells(_to_matrix(batch["embedding"], dimensions))
            yield batch.append_column("cell", pa.array(cells))

    entry_schema = valid_vectors.withColumn("cell", F.lit(None).cast("long")).schema
    entries = materialize(valid_vectors.mapInArrow(assign_cells, entry_schema))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    layout = ShardLayout(codebooks, sizes, np.cumsum(sizes) - sizes, shard_size)
    return MultiIndex(entries, spark.sparkContext.broadcast(layout))


def _shortlist_top_k(estimates: np.ndarray, errors: np.ndarray, k: int) -> np.ndarray:
    """Flag values that could be among the `k` smallest given their error bounds, including ties."""
    bound = (
        np.partition(estimates + errors, k - 1)[k - 1]
        if len(estimates) > k
        else math.inf
    )
    return ~(estimates - errors > bound)


def _rerank(queries: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return the `k` nearest entries for each query, excluding self-matches.

    If `queries` has a `cells` column, only entries in those cells are considered. Dot products
    prune most entries, and exact distances for the rest are computed from vector differences.
    """
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dimensions)
    query_ids = queries["query_id"].to_numpy()
    sq_norms = np.square(vectors).sum(axis=1)
    counts = []
    rows = [np.empty(0, int)]
    scores = [np.empty(0)]
    for i, query in enumerate(_to_matrix(queries["embedding"], dimensions)):
        eligible = ids != query_ids[i]
        if "cells" in queries.column_names:
            eligible &= np.isin(cells, queries["cells"][i].values.to_numpy())
        estimates = sq_norms - 2 * (vectors @ query)
        errors = _ROUNDING_TOLERANCE * (sq_norms + query @ query)
        candidates = np.flatnonzero(eligible)
        candidates = candidates[
            _shortlist_top_k(estimates[candidates], errors[candidates], k)
        ]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        nearest = np.lexsort((ids[candidates], distances))[:k]
        counts.append(len(nearest))
        rows.append(candidates[nearest])
        scores.append(distances[nearest])
    matched = np.concatenate(rows)
    columns = [
        np.repeat(query_ids, counts),
        ids[matched],
        cells[matched],
        np.concatenate(scores),
    ]
    return pa.table(columns, ["query_id", "vec_id", "cell", "score"])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def estimate_candidates_for_recall(
    index: MultiIndex, k: int, target_recall: float
) -> int:
    """Estimate how many candidates a query must rerank to reach `target_recall` at `k`.

    Calibrates on up to 200 indexed vectors, using one brute-force pass to get the ground truth.
    """
    layout = index.layout.value
    dimensions = layout.codebooks.dimensions
    sample = _sample_vectors(
        index.entries, int(layout.sizes.sum()), _MAX_CALIBRATION_QUERIES
    )
    queries = sample.rename_columns({"vec_id": "query_id"})

    def search_brute_force(batches: Batches) -> Batches:
        query_vectors = _to_matrix(queries["embedding"], dimensions)
        for batch in batches:
            distances = squared_distances(
                query_vectors, _to_matrix(batch["embedding"], dimensions)
            )
            nearest = distances.argpartition(min(k, len(batch) - 1), axis=1)[:, : k + 1]
            candidates = pa.table(batch.take(np.unique(nearest)))
            yield from _rerank(queries, candidates, dimensions, k).to_batches()

    ground_truth = _rank_top_k(
        index.entries.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
    )
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    depths = [0]
    for row in queries.to_pylist():
        query = np.array(row["embedding"])
        depths += layout.entries_before(query, cells_by_query.get(row["query_id"], []))
    return int(np.quantile(depths, target_recall, method="higher")) + 1


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    num_candidates: int,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's approximate top `k` as rows (`query_id`, `rank`, `vec_id`, `score`).

    Each query reranks at least `num_candidates` entries, or the whole index if it is smaller,
    excluding the entry with its own id. The score is the double-precision Euclidean distance, and
    ties go to the smaller id. Queries follow the same schema, validation and deduplication rules
    as indexed rows. The result is empty if there are no valid queries.
    """
    layout = index.layout
    dimensions = layout.value.codebooks.dimensions

    def route_queries(batches: Batches) -> Batches:
        for batch in batches:
            for i, query in enumerate(_to_matrix(batch["embedding"], dimensions)):
                if cells_by_shard := layout.value.visits(
                    query, max(num_candidates, k + 1)
                ):
                    replicas = batch.take([i] * len(cells_by_shard))
                    replicas = replicas.append_column(
                        "shard", pa.array(cells_by_shard.keys())
                    )
                    yield replicas.append_column(
                        "cells", pa.array(cells_by_shard.values())
                    )

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            shards = layout.value.shards(
                batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
            )
            yield batch.append_column("shard", pa.array(shards))

    valid_queries = (
        _clean_vectors(queries)
        .where(F.size("embedding") == dimensions)
        .toDF("query_id", "embedding")
    )
    # Queries are small but expensive to route, so repartition instead of relying on size-based
    # partitions. Materialize first, or Spark would reuse the partitioning from the groupBy on id.
    valid_queries = spread(materialize(valid_queries), "query_id")
    null_shard = F.lit(None).cast("long")
    null_cells = F.lit(None).cast("array<long>")
    probe_schema = valid_queries.withColumns(
        {"shard": null_shard, "cells": null_cells}
    ).schema
    probes = materialize(valid_queries.mapInArrow(route_queries, probe_schema))
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts = materialize(block_counts)

    block_id = F.pmod(F.xxhash64("query_id"), "blocks")
    query_blocks = (
        probes.join(block_counts, "shard").withColumn("block", block_id).drop("blocks")
    )
    sharded = index.entries.mapInArrow(
        assign_shards, index.entries.withColumn("shard", null_shard).schema
    )
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    entry_blocks = (
        sharded.join(block_counts, "shard")
        .withColumn("block", all_block_ids)
        .drop("blocks")
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        entry_blocks.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: _rerank(left, right, dimensions, k), _MATCHES_SCHEMA
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")
