"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a sample and then place every vector. A query visits leaves of all trees in the order of one
shared priority queue; what it meets there is ranked by exact distance. The vectors are dealt into blocks, every
block answers all queries with its own nearest, and these few are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.llm.trees import Forest, sample_vectors, usable
from tessera.sources.tables import read_table

TREES, DEPTH = 4, 7
# Share of all leaves that a query visits. Directions without any clusters need this many for a recall of 0.9.
VISITED = 0.45
LEAST_BLOCKS, BLOCK_ROWS = 24, 1 << 17
QUERY_ROWS = 256


def _search(forest: Forest, k: int, budget: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        width = forest.directions.shape[2]
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        rows, row_ids = vectors[~asks], ids[~asks]
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows):
            leaves, squares = forest.leaves(rows), np.einsum("nd,nd->n", rows, rows)
            for at in range(0, int(asks.sum()), QUERY_ROWS):
                some, some_ids = vectors[asks][at:at + QUERY_ROWS], ids[asks][at:at + QUERY_ROWS]
                rough = squares - 2 * (some @ rows.T)
                for query, query_id, near in zip(some, some_ids, rough, strict=True):
                    seen = forest.visited(query, budget)
                    met = seen[0][leaves[:, 0]]
                    for tree in range(1, forest.trees):
                        met |= seen[tree][leaves[:, tree]]
                    met = np.flatnonzero(met & (row_ids != query_id))
                    if len(met) > k:
                        edge = np.partition(near[met], k - 1)[k - 1]
                        met = met[near[met] <= edge + 1e-9 * (1 + abs(edge) + query @ query)]
                    exact = np.sqrt(((rows[met] - query) ** 2).sum(axis=1))
                    best = np.lexsort((row_ids[met], exact))[:k]
                    found.append((np.full(len(best), query_id), row_ids[met][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every query row, by Euclidean distance in double precision.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id under ``id_column`` and ``score``, the distance;
    ties go to the smaller id. Vectors that are null, zero or hold null or non-finite components, and rows
    without an id, take no part; repeated rows count once. All vectors must have one length. With fewer than ``k`` others, all are returned.
    """
    sound = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).dropDuplicates(["id"])
    sound = materialize(sound, "vectors")
    sample = sample_vectors(sound)
    if not len(sample):
        return sound.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    forest = Forest(sample, TREES, DEPTH)
    blocks = max(LEAST_BLOCKS, -(-sound.count() // BLOCK_ROWS))
    rows = sound.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    queries = sound.where("asks").select("id", "vector", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    near = (rows.union(queries).groupBy("block")
            .applyInArrow(_search(forest, k, int(VISITED * TREES * (1 << DEPTH))), "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
