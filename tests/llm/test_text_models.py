import collections
import math
import pickle
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import likelihood
from tessera.llm.likelihood import likelihood_of_documents, score_texts, train_vectors
from tessera.llm.minhash import near_duplicates
from tessera.llm.toxicity import toxicity_of_documents


def test_likelihood_counts_and_base(spark):
    rows = [(1, "The cat sat", 0), (2, "the CAT ran ran", 0), (None, None, 0), (3, "", 0), (3, "", 0), (4, "dog x cat", 0), (5, "cat " * 40_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    words = lambda text: (text or "").lower().replace(" ", "_").split() + [None]
    seen = collections.Counter(w for _, text, _ in rows[:4] for w in words(text))
    total, kinds = sum(seen.values()), len(seen)
    got = score_texts(docs, docs.limit(4)).collect()
    expected = sorted((len(words(t)), sum(seen[w] > 0 for w in words(t)), sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in words(t)))
                      for _, t, _ in rows)
    for r, (n, known, base) in zip(sorted(got, key=lambda r: (r.n_tokens, r.n_known, r.base_score)), expected, strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert {r.base_score for r in score_texts(docs, docs.limit(0)).collect()} == {0.0}


def test_vectors_learn_what_follows_what():
    follows = np.random.default_rng(1).integers(0, 3, (40, 40)) + 500.0 * np.roll(np.eye(40), 3, axis=1)
    table = np.exp(train_vectors(follows))
    assert np.allclose(table.sum(axis=1), 1)
    assert (table.argmax(axis=1) == (np.arange(40) + 3) % 40).all()


def test_rare_words_have_vectors_of_their_own(spark, monkeypatch):
    texts = [" ".join(f"filler{(i * step) % 1100}" for i in range(1100)) for step in range(1, 40, 2) if step % 5 and step % 11]
    texts += [f"p{g} c{g} rare{g}x{j} c{g}" for g in range(10) for j in range(60) for _ in range(9)]
    training = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pairs = [(g, j, order) for g in range(10) for j in range(5) for order in range(4)]
    docs = spark.createDataFrame([(i, [f"c{g} rare{g}x{j}", f"c{(g + 1) % 10} rare{g}x{j}", f"rare{g}x{j} c{g}", f"rare{g}x{j} c{(g + 1) % 10}"][order])
                                  for i, (g, j, order) in enumerate(pairs)] + [(1000, "unseen c1 rare1x1 unseen")], "doc_id long, text string")
    held = {r.doc_id: r for r in score_texts(docs, training).collect()}
    for i in range(0, len(pairs), 2):
        assert held[i].score > held[i + 1].score + 0.5
    monkeypatch.setattr(likelihood, "HELD_WORDS", 1200)
    for r in score_texts(docs, training).collect():
        assert (r.n_known, r.base_score, r.score) == pytest.approx((held[r.doc_id].n_known, held[r.doc_id].base_score, held[r.doc_id].score), rel=1e-4)


def test_model_beats_unigrams_on_held_out_documents(spark, sf001):
    rows = likelihood_of_documents(spark, sf001).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_of_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcdefghijklmnop"), 60)) for _ in range(40)]
    for i in range(160):
        words = texts[i % 20].split()
        for at in rng.integers(0, 60, rng.integers(0, 6)):
            words[at] = "z"
        texts.append(" ".join(words))
    texts += ["one", "One", "", None, " \t"]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x")], "doc_id long, text string, id string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=2).collect())
    assert got == [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def test_pipeline_passes_on_how_often_to_use_a_document(spark, sf0001):
    rows = [(i, f"word {i} of ten words that make up this text", "en" if i % 10 else "de", "a", 40) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    used = collections.Counter()
    for r in stages["tokens"](spark, stages["mixing"](spark, docs, sf0001), sf0001).collect():
        used[r.lang] += r.mix.weight
    assert used["de"] / used.total() == pytest.approx(0.1 ** 0.7 / (0.1 ** 0.7 + 0.9 ** 0.7), abs=0.01)


def test_pipeline_keeps_columns_and_odd_rows(spark, sf0001):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (2, "a few clean words here", "en", "b", 1)], schema)
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, some, sf0001)
            assert out.columns[:5] == some.columns
            assert out.count() == some.count()


def test_words_of_one_rare_context_keep_finite_vectors():
    """A frequent word that only ever follows one rare context pulls hardest on its vector."""
    rng = np.random.default_rng(3)
    contexts = (rng.standard_normal((likelihood.OUTCOMES, likelihood.DIMENSIONS)) * 2).astype(np.float32)
    share = np.full(likelihood.OUTCOMES, 1 / likelihood.OUTCOMES)
    seen = pa.RecordBatch.from_pydict({"word": pa.array([5, 9]), "other": pa.array([[7] * 50_000, [7, 8]], pa.list_(pa.int16()))})
    fitted = pa.Table.from_batches(list(likelihood._fit_words(contexts, share)(iter([seen]))))
    vectors = likelihood._unpacked(fitted["vector"])
    products = vectors[:, :-1] @ contexts.T + vectors[:, -1:]
    assert fitted["n"].to_pylist() == [50_000, 2]
    assert np.isfinite(np.exp(products)).all() and products[0].argmax() == 7


def test_held_words_are_found_faster_than_by_search():
    rng = np.random.default_rng(4)
    words = np.unique(rng.integers(-2**63, 2**63 - 1, 400_000))
    counts = np.append(rng.zipf(1.5, len(words)) % 10**9 + 1, 0)
    held = likelihood.Held(words, counts, counts, counts, counts)
    asked = np.append(rng.choice(words, 3_000_000, p=counts[:-1] / counts.sum()), rng.integers(-2**63, 2**63 - 1, 100_000))
    assert (held.find(words) == np.arange(len(words))).all()
    begun = time.process_time()
    searched = np.searchsorted(words, asked)
    between = time.process_time()
    found = held.find(asked)
    assert time.process_time() - between < between - begun
    assert (found == np.where(np.append(words, 0)[searched] == asked, searched, len(words))).all()


def test_tasks_get_only_what_they_need_of_held_words():
    n = 10_000
    held = likelihood.Held(np.arange(n), np.ones(n + 1, np.int64), np.zeros(n + 1, np.int16), np.zeros(n + 1, np.int16),
                           np.ones((n + 1, likelihood.DIMENSIONS + 1), np.float16))
    assert held.find(np.array([5, n + 5])).tolist() == [5, n]
    assert len(pickle.dumps(held.for_tasks())) < 25 * n
    assert len(pickle.dumps(held.for_tasks(vectors=True))) < 100 * n
    assert held.for_tasks().find(np.array([5, n + 5])).tolist() == [5, n]
