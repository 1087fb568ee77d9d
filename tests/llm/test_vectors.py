import numpy as np
from pyspark.sql import functions as F

from tessera.llm.embedding_duplicates import embedding_groups
from tessera.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"
ODD = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] + [1.0] * 31), (9005, [float("inf")] * 32), (None, [1.0] * 32)]


def table(spark, vectors):
    rows = [(i, v.tolist(), 1, "x", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + rows[:2] + [(i, v, None, None, None) for i, v in ODD], SCHEMA)


def test_recall_of_neighbours_without_clusters(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 32)).astype(np.float32)
    vectors[100:150] = vectors[100]
    found = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(distance[i] - s) < 1e-12 for _, i, s in mine)
        hits += len(set(best) & {i for _, i, _ in mine})
    assert hits >= 0.9 * 600


def test_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 32))
    for i in range(300, 900):
        vectors[i] = vectors[i % 40] + rng.choice([0.0, 0.05, 0.15, 0.25]) * rng.standard_normal(32)
    vectors = vectors.astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, True)
    component = np.arange(900)
    while (lower := np.where(linked, component, 900).min(axis=1)).tolist() != component.tolist():
        component = lower
    got = {r.vec_id: r for r in embedding_groups(table(spark, vectors)).collect()}
    assert len(got) == 905
    assert [got[i].component_id for i in range(900)] == component.tolist()
    assert [got[i].n_links for i in range(900)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i, _ in ODD if i)


def test_empty_tables(spark):
    empty = table(spark, np.zeros((0, 32)))
    for vectors in (empty, empty.limit(0)):
        assert nearest_neighbours(vectors, F.lit(True)).count() == 0
        assert all(r.kept for r in embedding_groups(vectors).collect())
