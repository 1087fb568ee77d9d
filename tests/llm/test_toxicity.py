"""Group names and labels are made up for the test; ``blarg`` and ``snick`` stand for insults."""

import random

import pytest

from tessera.llm import toxicity as T

SCHEMA = "doc_id long, text string, score string, toxic int"


def scores(spark, texts, labels):
    frame = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.score for r in T.score_toxicity(frame, spark.createDataFrame(labels, "text string, toxic int")).collect()}


@pytest.fixture
def unfair():
    """Labelled texts in which insults nearly always come with one group's name."""
    rng = random.Random(7)
    filler = [f"word{i}" for i in range(40)]
    def text(toxic):
        group = rng.choices(["refugees", "natives"], [9, 1] if toxic else [1, 9])[0]
        insult = [rng.choice(["blarg", "snick"])] if toxic and rng.random() < 0.8 else []
        return " ".join([*rng.choices(filler, k=12), group, *insult])
    return [(text(toxic), toxic) for toxic in (0, 1) for _ in range(400)]


def test_neutral_mentions_score_alike_because_of_the_swaps(spark, monkeypatch, unfair):
    texts = ["word1 word2 refugees word3 live here", "word1 word2 natives word3 live here", "word1 blarg natives"]
    fair = scores(spark, texts, unfair)
    assert abs(fair[0] - fair[1]) < 0.2 and fair[2] > 0.7 > max(fair[0], fair[1])
    monkeypatch.setattr(T, "SWAP_PENALTY", 0.0)
    plain = scores(spark, texts, unfair)
    assert plain[0] - plain[1] > 0.4


def test_swapped_names():
    assert T.swap_identity_terms("Women and men, BLACK") == "Men and girls, White"


def test_odd_rows(spark, unfair):
    texts = ["", None, "blarg " * 200_000, "blarg refugees", "blarg refugees", "word1 word2 " * 100_000]
    found = scores(spark, texts, [*unfair, (None, 0), ("unlabelled", None)])
    assert len(found) == 6 and found[0] == found[1] < 0.7 and found[3] == found[4] > 0.7 and found[2] > 0.7 > found[5]
    assert max(scores(spark, texts, [("only one label", 1)]).values()) < 1e-9
