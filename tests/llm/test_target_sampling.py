import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm.target_sampling import nth_highest, sample_towards

SCHEMA = "doc_id long, text string, rank string, score string, _part int"


def plain(docs, target, percent=5, least=20):
    """The same draw, one text at a time."""
    def runs(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    bucket = lambda run: crc32(run.encode()) % 10000
    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    up, down = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for doc, text in docs:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * up / ((s[b] + 1) * down))) for b in map(bucket, found))
        noise = None if doc is None else int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        rows.append([doc, len(words), len(found), weight, score, None])
    fit = sorted((r for r in rows if r[0] is not None and r[1] >= least), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_equals_a_plain_draw(spark, percent):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Über", "né", "A1", "x-y", "日本", "don't", "\x00", "😀b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += docs[:30] + [(None, "no id " * 30), (1000, None), (1001, ""), (-5, "long text " * 40_000)]
    target = [" ".join(rng.choices(words[:80], k=50)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(i, text, "x", "y", 1) for i, text in docs], SCHEMA).repartition(5)
    got = sample_towards(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert Counter(map(tuple, got.collect())) == plain(docs, target, percent)


def test_nth_highest_by_splitting_alone(spark):
    rng = random.Random(6)
    keys = [(rng.randrange(-4, 4), rng.randrange(50)) for _ in range(500)] + [(1, 7)] * 250
    frame = spark.createDataFrame(keys, "a long, b long").repartition(7)
    for n in (1, 2, 333, 500, 749, 750):
        assert nth_highest(frame, n, few=0) == sorted(keys, reverse=True)[n - 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sample_towards(none, none).count() == 0
    assert sample_towards(spark.createDataFrame([(1, "a " * 30, "", "", 0)], SCHEMA), none, 100).first()["rank"] == 1
