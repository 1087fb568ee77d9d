"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's true matches.

Anchors of one label that point in similar directions form a cluster. The angle between a row and the centre of a cluster,
less the widest angle of a member, bounds from above what any member can score with that row. So the rows are sorted once per
cluster by this bound, and all members walk the same list; a member stops as soon as the bound falls below what it still
needs. The rows are dealt into blocks and the anchors into parts, every pair of the two is one task, and the best of all
blocks are merged per anchor. A first pass walks rows of the anchor's label and finds its matches, a second walks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.llm.trees import sample_vectors

SCALE = 256
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80
LEAST_BLOCKS, BLOCK_ROWS, PART_ANCHORS = 12, 1 << 15, 1 << 12
MOST_CLUSTERS = 256
STEP = 1024
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def cluster_centres(vectors: np.ndarray, clusters: int, rounds: int = 5, seed: int = 3) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` gather around."""
    unit = _unit(vectors)
    centres = unit[np.random.default_rng(seed).permutation(len(unit))[:clusters]]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.any(sums != 0, axis=1)[:, None], _unit(sums), centres)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; those beyond 64 bits take the nearest 64-bit value."""
    with np.errstate(over="ignore"):
        small = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < 2.0 ** 53
    if small:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def walk_list(anchors: np.ndarray, anchor_ids: np.ndarray, windows: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
              k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of every anchor of one cluster for each of its score windows.

    ``windows`` holds the lowest and highest score of each window, as ``(anchors, windows, 2)``. Yields the anchor's place,
    the window's number, and the ids and scores of its rows, best first and ties to the smaller id.
    """
    lengths, row_lengths = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    units = _unit(anchors)
    centre = _unit(units.sum(axis=0, keepdims=True))[0]
    if not centre.any():
        centre = np.eye(1, anchors.shape[1])[0]
    angle = lambda unit: np.arccos(np.clip(unit @ centre, -1, 1))
    bounds = row_lengths * np.cos(np.maximum(angle(_unit(rows)) - angle(units[lengths > 0]).max(initial=0), 0))
    order = np.argsort(-bounds, kind="stable")
    slack = 1e-6 * row_lengths.max(initial=0)
    needed = np.where(windows[:, :, 0] <= windows[:, :, 1], windows[:, :, 0], _MOST).min(axis=1)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchors)
    walking = np.flatnonzero((windows[:, :, 0] <= windows[:, :, 1]).any(axis=1))
    for at in range(0, len(rows), STEP):
        walking = walking[lengths[walking] * (bounds[order[at]] + slack) >= needed[walking]]
        if not len(walking):
            break
        some = order[at:at + STEP]
        for anchor, scores in zip(walking, inner_products(anchors[walking], rows[some]), strict=True):
            new = (scores >= needed[anchor]) & (row_ids[some] != anchor_ids[anchor])
            if new.any():
                ids = np.append(best[anchor][0], row_ids[some][new])
                scores = np.append(best[anchor][1], scores[new])
                kept = [_best(ids, scores, window, k) for window in windows[anchor]]
                needed[anchor] = min(scores[places[-1]] if len(places) == k else low
                                     for places, (low, high) in zip(kept, windows[anchor], strict=True) if low <= high)
                places = np.unique(np.concatenate(kept))
                best[anchor] = ids[places], scores[places]
    for anchor, (ids, scores) in enumerate(best):
        for number, window in enumerate(windows[anchor]):
            places = _best(ids, scores, window, k)
            if len(places):
                yield anchor, number, ids[places], scores[places]


def _best(ids: np.ndarray, scores: np.ndarray, window: np.ndarray, k: int) -> np.ndarray:
    places = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    if len(places) > k:
        edge = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= edge]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _windows(positives: list[list[int]], least_percent: int) -> np.ndarray:
    """For each score of a positive, from ``least_percent`` percent of it to itself; missing ones get an empty window."""
    windows = np.full((len(positives), max(map(len, positives)), 2), [_MOST, _LEAST])
    for window, scores in zip(windows, positives, strict=True):
        for place, score in enumerate(scores):
            window[place] = -(-least_percent * score // 100), score
    return windows


def _search(k: int, least_percent: int | None = None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a block of rows for a part of the anchors: rows of the same label, or of others with ``least_percent``."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
        if anchors.num_rows and rows.num_rows:
            anchor_vectors, row_vectors = _vectors(anchors["vector"]), _vectors(rows["vector"])
            anchor_ids, row_ids, row_labels = anchors["id"].to_numpy(), rows["id"].to_numpy(), rows["label"].to_numpy()
            if least_percent is None:
                windows = np.tile(np.array([_LEAST, _MOST]), (len(anchor_ids), 1, 1))
            else:
                windows = _windows(anchors["positives"].to_pylist(), least_percent)
            clusters, member_of = np.unique(np.column_stack([anchors["label"], anchors["cluster"]]), axis=0, return_inverse=True)
            for number, (label, _) in enumerate(clusters):
                members = np.flatnonzero(member_of.reshape(-1) == number)
                fits = (row_labels == label) == (least_percent is None)
                for member, window, ids, scores in walk_list(anchor_vectors[members], anchor_ids[members], windows[members],
                                                             row_vectors[fits], row_ids[fits], k):
                    found.append([np.full(len(ids), anchor_ids[members[member]]), np.full(len(ids), window), ids, scores])
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), columns, strict=True)))
    return run


def _nearest_centre(centres: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn vectors into whole numbers and find the centre that each is closest to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = np.floor(_vectors(batch["vector"]) * scale)
                nearest = (_unit(vectors) @ centres.T).argmax(axis=1)
                whole = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1], vectors.reshape(-1))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["asks"], whole, pa.array(nearest)],
                                                 ["id", "label", "asks", "vector", "cluster"])
    return run


def _best_of_all_blocks(anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, k: int, least_percent: int | None = None) -> DataFrame:
    """Let every part of the anchors meet every block of rows, and keep each window's ``k`` best, ranked from 1."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", every(blocks)).groupBy("part", "block")
    right = rows.withColumn("part", every(parts)).toDF(*rows.columns, "part").groupBy("part", "block")
    near = left.cogroup(right).applyInArrow(_search(k, least_percent), "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Rows of other labels that score from ``least_percent`` percent of a positive's score up to that score.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of the whole numbers. Higher
    scores come first, ties by smaller id. An anchor's positives are its ``positives`` best other rows of the same label.
    Returns for each anchor and positive the best ``negatives`` rows that qualify: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score``, ``negative_score``. Where fewer rows exist or qualify, there are fewer.

    Rows without an id or label, and vectors that are null or hold null or non-finite components (also after scaling),
    take no part; zero vectors do. Of rows that repeat an id, the smallest by label and vector counts. Labels are whole
    numbers. All vectors must have one length.
    """
    finite = F.forall(F.col(vector_column), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    sound = vectors.where(finite & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    sound = materialize(sound.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    asking = sound.where("asks")
    anchors, total = asking.count(), sound.count()
    centres = cluster_centres(sample_vectors(asking), min(MOST_CLUSTERS, 1 + int(anchors ** 0.5 / 4))) if anchors else np.ones((1, 1))
    placed = materialize(sound.mapInArrow(_nearest_centre(centres, scale),
                                          "id long, label long, asks boolean, vector array<double>, cluster long"), "clusters")
    # Anchors line up cluster by cluster and are cut into equal parts, so a part holds few clusters, and a large one many parts.
    before, starts = 0, [(0, 0)] * len(centres)
    for cluster, size in placed.where("asks").groupBy("cluster").count().orderBy("cluster").collect():
        starts[cluster], before = (before, size), before + size
    line = F.array(*[F.struct(F.lit(float(s)).alias("start"), F.lit(float(n)).alias("size")) for s, n in starts])
    own = line[F.col("cluster").cast("int")]
    place = own["start"] + own["size"] * (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20))
    asked = placed.where("asks").withColumn("part", F.floor(place / PART_ANCHORS).cast("int")).drop("asks")
    parts, blocks = 1 + anchors // PART_ANCHORS, max(LEAST_BLOCKS, 1 + total // BLOCK_ROWS)
    rows = placed.select("id", "label", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    matches = materialize(_best_of_all_blocks(asked, rows, parts, blocks, positives).select(
        "anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = matches.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))
    asked = asked.join(scores.select(F.col("anchor_id").alias("id"), F.col("found.positive_score").alias("positives")), "id")
    found = _best_of_all_blocks(asked, rows, parts, blocks, negatives, least_percent)
    return found.join(matches.withColumn("window", F.col("rank") - 1).drop("rank"), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
