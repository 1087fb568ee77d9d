import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int, rank int"


def mined(spark, vectors, labels, extra=(), **options):
    rows = [(i, v.tolist(), int(label), "x", 0, 0) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    frame = spark.createDataFrame(rows + rows[:3] + list(extra), SCHEMA)
    found = H.hard_negatives(frame, F.col("vec_id") % 10 == 0, **options)
    return sorted(map(tuple, found.collect()))


def plain(vectors, labels):
    """Every anchor against every row."""
    whole = [[int(np.floor(256 * float(x))) for x in v] for v in vectors]
    rows = []
    for anchor in range(0, len(whole), 10):
        scores = [sum(a * b for a, b in zip(whole[anchor], v, strict=True)) for v in whole]
        ranked = sorted((i for i in range(len(whole)) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            fit = [i for i in ranked if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            rows += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(fit[:5], 1)]
    return sorted(rows)


@pytest.mark.parametrize("kind", ["spread", "clustered", "equal", "huge"])
def test_equals_comparing_all_rows(spark, monkeypatch, kind):
    monkeypatch.setattr(H, "PART_ANCHORS", 16)
    monkeypatch.setattr(H, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 8))
    if kind == "clustered":
        vectors = vectors[rng.integers(0, 12, 600)] * rng.uniform(0.5, 2, (600, 1)) + 0.02 * vectors
    if kind == "equal":
        vectors[:300], vectors[300:320] = vectors[0], 0
    if kind == "huge":
        vectors[::3] *= 3e5
    vectors, labels = vectors.astype(np.float32), rng.integers(0, 4, 600)
    labels[-1] = 77
    odd = [(None, [1.0] * 8), (9000, None), (9001, [None] * 8), (9002, [float("nan")] * 8), (9003, [float("inf")] * 8)]
    extra = [(i, v, 1, None, None, None) for i, v in odd] + [(9010, [1.0] * 8, None, None, None, None)]
    assert mined(spark, vectors, labels, extra) == plain(vectors, labels)


def test_members_stop_before_the_end_of_the_list(monkeypatch):
    rng = np.random.default_rng(9)
    rows = np.repeat(np.floor(1000 * rng.standard_normal((20, 8))), 5000, axis=0) + rng.integers(0, 9, (100_000, 8))
    anchors, compared = rows[:10].copy(), []
    products = H.inner_products
    monkeypatch.setattr(H, "inner_products", lambda a, b: compared.append(len(b)) or products(a, b))
    windows = np.tile(np.array([-(1 << 63), (1 << 63) - 1]), (10, 1, 1))
    found = {place: ids for place, _, ids, _ in H.walk_list(anchors, np.arange(10), windows, rows, np.arange(100_000), 5)}
    assert sum(compared) < 30_000
    scores = (anchors @ rows.T).astype(np.int64)
    scores[np.arange(10), np.arange(10)] = -1 << 62
    for place in range(10):
        assert found[place].tolist() == np.lexsort((np.arange(100_000), -scores[place]))[:5].tolist()


def test_empty_tables(spark):
    none = np.zeros((0, 8), np.float32)
    assert mined(spark, none, []) == []
    assert mined(spark, np.ones((1, 8), np.float32), [1]) == []
