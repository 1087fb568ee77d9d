"""Near-duplicate embeddings by a forest of random-projection trees with overlapping leaves.

1. Equal vectors are represented by the smallest id among them.
2. Trees cut the vectors at random directions; vectors close to a cut go to both sides. Vectors that are nearly
   parallel then share a leaf of at least one tree. Within leaves, in blocks, similar vectors are linked.
3. Linked vectors form cohorts. Within each cohort, in blocks again, all vectors are compared in double precision: this
   counts every vector's links and confirms the links that hold the groups together. Pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.links import connected_components, in_block_pairs
from tessera.llm.storage import materialize
from tessera.llm.trees import SAMPLE_ROWS, Forest, sample_vectors, usable
from tessera.sources.tables import read_table

# Of 200,000 random pairs at cosine 0.95, six trees of six cuts part none, and of 14 cuts 8; three trees part 264.
TREES, OVERLAP = 6, 0.02
LEAST_DEPTH, LEAF_ROWS = 6, 1024
BLOCK_ROWS = 2048
ROUNDING = 0.002


def tree_depth(rows: int) -> int:
    """As many cuts as leave about ``LEAF_ROWS`` vectors in a leaf, so that the work per vector does not grow with the table.

    There are no more cuts than the sample can tell apart; leaves of still larger tables are compared in more blocks.
    """
    return min(max(LEAST_DEPTH, (rows // LEAF_ROWS).bit_length()), SAMPLE_ROWS.bit_length() - 1)


def _place(forest: Forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column("vector"))
                rows, leaves = forest.spilled(unit, OVERLAP)
                short = unit.astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(leaves),
                                                  pa.array([short[i].tobytes() for i in rows], pa.binary())], ["id", "leaf", "short"])
    return run


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spanning_links(ids: np.ndarray, block: np.ndarray, unit: np.ndarray, least: float,
                    weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links that connect what is similar in one pair of blocks, and each vector's weighted number of links."""
    group, found, links = np.arange(len(ids)), [], np.zeros(len(ids), np.int64)
    crossing = block.min() != block.max()
    for x in range(len(ids)):
        near = unit @ unit[x] >= least
        near &= (block != block[x]) if crossing else (np.arange(len(ids)) != x)
        near = np.flatnonzero(near)
        if weights is not None:
            links[x] = weights[near].sum()
        others, first = np.unique(group[near], return_index=True)
        for other, y in zip(others, near[first], strict=True):
            if other != group[x]:
                found.append((ids[x], ids[y]))
                group[group == other] = group[x]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1], links


def _rough_links(least: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        unit = np.frombuffer(b"".join(table.column("short").to_pylist()), np.float16).reshape(table.num_rows, -1)
        a, b, _ = _spanning_links(table.column("id").to_numpy(), table.column("block").to_numpy(), unit.astype(np.float32), least)
        return pa.table({"a": a, "b": b})
    return run


def _exact_links(least: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        a, b, links = _spanning_links(ids, table.column("block").to_numpy(), _unit(table.column("vector")), least,
                                      table.column("copies").to_numpy())
        return pa.table({"a": np.append(a, ids), "b": np.append(b, ids), "links": np.append(np.zeros(len(a), np.int64), links)})
    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors whose cosine reaches the threshold; one row per id.

    Returns ``id_column``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable,
    itself included) and ``kept`` (true for that smallest id). Vectors that are null, zero or hold null or
    non-finite components link with nothing. Rows without an id are left out; of rows that repeat an id, one
    counts. All vectors must have one length.
    """
    rows = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).dropDuplicates(["id"])
    rows = materialize(rows.select("id", F.when(usable(F.col("vector")), F.col("vector")).alias("vector")), "vectors")
    sound = rows.where("vector IS NOT NULL").withColumn("print", F.sha2(F.to_binary(F.array_join("vector", ","), F.lit("utf-8")), 256))
    classes = sound.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = materialize(sound.select("id", "print").join(classes, "print").select("id", "first", "copies"), "classes")
    unique = materialize(rows.join(members.where("id = first").select("id", "copies"), "id"), "vectors")
    sample = sample_vectors(unique)
    if not len(sample):
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    forest = Forest(sample / np.linalg.norm(sample, axis=1, keepdims=True), TREES, tree_depth(unique.count()))
    placed = materialize(unique.select("id", "vector").mapInArrow(_place(forest), "id long, leaf long, short binary"), "leaves")
    rough = (in_block_pairs(placed, "leaf", "id", BLOCK_ROWS).groupBy("leaf", "low", "high")
             .applyInArrow(_rough_links(threshold - ROUNDING), "a long, b long"))
    cohorts = connected_components(rough).select(F.col("node").alias("id"), F.col("component").alias("cohort"))
    exact = materialize(in_block_pairs(cohorts, "cohort", "id", BLOCK_ROWS).join(unique, "id").groupBy("cohort", "low", "high")
                        .applyInArrow(_exact_links(threshold), "a long, b long, links long"), "links")
    groups = connected_components(exact.select("a", "b")).select(F.col("node").alias("first"), "component")
    counts = exact.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    found = (members.join(counts, "first", "left").join(groups, "first", "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return (rows.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col(id_column)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_groups(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
