import numpy as np
import pytest

from tessera.llm import links
from tessera.llm.embedding_duplicates import OVERLAP, TREES, tree_depth
from tessera.llm.trees import Forest


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_filter_keeps_all_members_and_few_others(spark, monkeypatch, bits):
    monkeypatch.setattr(links, "FILTER_BITS", bits)
    rows = spark.range(-5000, 5000).selectExpr("id", "concat('text ', id) AS text", "id AS bucket", "id AS bits")
    members = spark.range(-5000, 5000, 7)
    kept = links.likely_members(rows, members, "id")
    assert kept.columns == rows.columns
    found = {r.id for r in kept.collect()}
    assert found >= set(range(-5000, 5000, 7))
    assert len(found) < (1440 if bits == 1 << 27 else 2000)
    assert links.likely_members(rows, members.limit(0), "id").count() == 0


@pytest.mark.parametrize("rows", [20_000, 1_000_000])
def test_pairs_at_the_threshold_share_a_leaf(rows):
    rng = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a = unit(rng.standard_normal((20_000, 64)))
    across = rng.standard_normal(a.shape)
    b = 0.9505 * a + (1 - 0.9505 ** 2) ** 0.5 * unit(across - (a * across).sum(axis=1, keepdims=True) * a)
    forest = Forest(a, TREES, tree_depth(rows))
    places = [row.astype(np.int64) * (1 << 20) + leaf for row, leaf in (forest.spilled(v, OVERLAP) for v in (a, b))]
    met = np.unique(np.intersect1d(*places) >> 20)
    assert len(met) >= 0.9998 * len(a)
