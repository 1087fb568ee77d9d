"""Toxicity of whole documents, by a classifier that does not react to who is being talked about.

A logistic regression is fitted on the words of labelled documents and on the beginnings of those words,
so that inflected forms of an insult count too, each as present, repeated or frequent in its text. For every labelled text that names a group of people, a
counterfactual copy names another group of the same kind instead. The fit is penalised for every change
of score between a text and its copy, so group names alone do not make a neutral text look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.llm.words import split_words
from tessera.sources.tables import read_table

# Names of groups of people; those on one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    "women men girls boys", "woman man girl boy",
    "christian muslim jewish hindu buddhist atheist", "christians muslims jews hindus buddhists atheists",
    "black white asian latino african european", "gay lesbian straight bisexual transgender",
    "immigrants refugees foreigners natives", "disabled blind deaf autistic", "old young",
    "frauen männer mädchen jungen", "christen muslime juden hindus", "ausländer flüchtlinge einheimische",
    "femmes hommes filles garçons", "chrétiens musulmans juifs hindous", "immigrés réfugiés étrangers",
    "mujeres hombres niñas niños", "cristianos musulmanes judíos hindúes", "inmigrantes refugiados extranjeros",
]
EXAMPLES_PER_LABEL = 6000
THRESHOLD = 0.7
FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 7, 8)
LEAST_EVIDENCE = 24.0
SWAP_PENALTY = 4.0
WEIGHT_PENALTY = 0.02

_OTHERS = {term: group[i + 1:] + group[:i] for group in map(str.split, IDENTITY_TERMS) for i, term in enumerate(group)}
_TERMS = re.compile(rf"\b({'|'.join(sorted(_OTHERS, key=len, reverse=True))})\b", re.IGNORECASE)


def swap_identity_terms(text: str, choice: int = 0) -> str:
    """The text with every group name replaced by another one of its kind, by ``choice``; a capital stays a capital."""
    def other(match: re.Match[str]) -> str:
        others = _OTHERS.get(match[0].lower(), [match[0]])
        term = others[choice % len(others)]
        return term.capitalize() if match[0][0].isupper() else term
    return _TERMS.sub(other, text)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds, by the CRC-32 of its id as text; true for null ids."""
    number = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(number % folds == fold, F.lit(True))


# How often a word or beginning must occur in a text to count as present, repeated and frequent, and what
# sets the feature numbers of the three apart.
_LEVELS = ((1, 0), (2, 0x5A5A5), (4, 0xC3C3C))


def _features(column: pa.Array, telling: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: its first row, its rows, and the text and feature number of every feature.

    ``telling`` marks the words and beginnings that matter; the others are then left out early.
    """
    for words in split_words(column):
        keys = []
        for kind in (None, *STEM_BYTES):
            numbers = ((words.hashes(kind) ^ np.uint64((kind or 0) << 50)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            some = slice(None) if telling is None else telling[numbers]
            keys.append((words.owner[some] << FEATURE_BITS) | numbers[some])
        found, times = np.unique(np.concatenate(keys), return_counts=True)
        found = np.concatenate([found[times >= least] ^ apart for least, apart in _LEVELS])
        yield words.first, words.n_texts, found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


def _distinct_features(column: pa.Array) -> list[bytes]:
    sets: list[bytes] = []
    for _, rows, owner, numbers in _features(column):
        keys = np.unique((owner << FEATURE_BITS) | numbers)
        bounds = np.searchsorted(keys, np.arange(rows + 1) << FEATURE_BITS)
        numbers = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
        sets += [numbers[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts and, where a text names a group of people, of its counterfactual copy."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        # The choice differs from text to text, so every group comes to stand for every other one of its kind.
        swapped = [swap_identity_terms(text, crc32(text.encode())) if _TERMS.search(text) else None for text in texts]
        changed = iter(_distinct_features(pa.array([text for text in swapped if text is not None], pa.large_string())))
        yield pa.RecordBatch.from_arrays([
            batch.column("toxic"),
            pa.array(_distinct_features(batch.column("text")), pa.binary()),
            pa.array([None if text is None else next(changed) for text in swapped], pa.binary()),
        ], ["toxic", "features", "swapped"])


class _Rows:
    """Sparse 0/1 rows over the chosen features."""

    def __init__(self, sets: list[bytes], place: np.ndarray, width: int) -> None:
        columns = [place[np.frombuffer(s, np.int32)] for s in sets]
        columns = [c[c >= 0] for c in columns]
        self.n, self.width = len(sets), width
        self.rows = np.repeat(np.arange(self.n), [len(c) for c in columns])
        self.columns = np.concatenate(columns) if columns else np.zeros(0, np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n)

    def gather(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def fit_weights(toxic: np.ndarray, features: list[bytes], swapped: list[bytes | None], chosen: np.ndarray,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """A weight for every feature number, zero outside ``chosen``, and the bias. Both labels weigh the same in the fit."""
    table, n = np.zeros(1 << FEATURE_BITS, np.float32), np.bincount(toxic, minlength=2)
    place = np.full(len(table), -1)
    place[chosen] = np.arange(len(chosen))

    rows = _Rows(features, place, len(chosen))
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    before = _Rows([features[i] for i in pairs], place, len(chosen))
    after = _Rows([swapped[i] for i in pairs], place, len(chosen))
    importance = 0.5 / n[toxic]
    weights, bias = np.zeros(len(chosen)), 0.0
    mean, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        error = importance * (1 / (1 + np.exp(-np.clip(rows.times(weights) + bias, -30, 30))) - toxic)
        slope = rows.gather(error) + WEIGHT_PENALTY * weights / len(chosen) ** 0.5
        if pairs:
            change = SWAP_PENALTY * (after.times(weights) - before.times(weights)) / len(pairs)
            slope += after.gather(change) - before.gather(change)
        slope = np.append(slope, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    table[chosen] = weights
    return table, float(bias)


def _evidence(clean: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each feature occurring at two rates, one for each label, rather than at one."""
    def fit(k: np.ndarray, of: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return k * np.log(rate) + (of - k) * np.log(1 - rate)
    both = (clean + toxic) / n.sum()
    return 2 * sum(fit(k, of, k / of) - fit(k, of, both) for k, of in zip((clean, toxic), n, strict=True))


def _identity_features() -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(_distinct_features(pa.array(list(_OTHERS)))), np.int32))


def _score(table: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    used = np.flatnonzero(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(len(table), bool)
        for _, apart in _LEVELS:
            telling[used ^ apart] = True
        for batch in batches:
            sums = np.full(batch.num_rows, bias)
            for first, rows, owner, numbers in _features(batch.column("text"), telling):
                sums[first:first + rows] += np.bincount(owner, table[numbers], rows)
            score = 1 / (1 + np.exp(-np.maximum(sums, -700)))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(score)], [*others, "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text from 0 to 1 (higher: likelier toxic).

    ``labels`` holds ``text`` and ``toxic`` (1 or 0; other values are ignored); pass at most
    ``EXAMPLES_PER_LABEL`` rows of each label, as ``labelled_examples`` picks them, since they are fitted
    on in one place. Returns ``id_column``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) for every
    row of ``docs``, repeated rows and null ids included. A null text counts as empty.
    """
    table, bias = _fit(labels)
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_score(table, bias), f"id {kind}, score double")
            .select(F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``THRESHOLD``; see ``score_toxicity``."""
    score = _score(*_fit(labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_column)], ["text"])
            for scored in score(iter([texts])):
                yield batch.filter(pa.array(scored.column("score").to_numpy() < THRESHOLD))
    return docs.mapInArrow(run, docs.schema)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts of a partition have each feature."""
    found = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for toxic, features in zip(batch["toxic"].to_pylist(), batch["features"], strict=True):
            found[toxic, np.frombuffer(features.as_py(), np.int32)] += 1
    some = np.flatnonzero(found.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(row[some]) for row in found)], ["feature", "clean", "toxic"])


def _keep_telling(n: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features that surely occur more often under one label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = _evidence(batch["clean"].to_numpy(), batch["toxic"].to_numpy(), n)
            yield pa.RecordBatch.from_arrays([batch["feature"].filter(pa.array(evidence >= LEAST_EVIDENCE))], ["feature"])
    return run


def _only(chosen: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(1 << FEATURE_BITS, bool)
        telling[chosen] = True

        def cut(features: bytes | None) -> bytes | None:
            return None if features is None else (f := np.frombuffer(features, np.int32))[telling[f]].tobytes()
        for batch in batches:
            cuts = [pa.array(map(cut, batch[c].to_pylist()), pa.binary()) for c in ("features", "swapped")]
            yield pa.RecordBatch.from_arrays([batch["toxic"], *cuts], batch.schema.names)
    return run


def _fit(labels: DataFrame) -> tuple[np.ndarray, float]:
    """Choose the telling features in Spark, and fetch no others of the labelled texts.

    Without examples of both labels all weights are zero and the bias makes every score 0.
    """
    schema = "toxic int, features binary, swapped binary"
    examples = materialize(labels.where("toxic IN (0, 1)").select(F.col("toxic").cast("int"), "text").mapInArrow(_examples, schema), "examples")
    sizes = examples.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1), F.count("swapped")).first()
    n = np.array(sizes[:2])
    if not n.all():
        return np.zeros(1 << FEATURE_BITS, np.float32), -np.inf
    counts = examples.mapInArrow(_count_features, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    chosen = np.sort(counts.mapInArrow(_keep_telling(n), "feature long").toArrow()["feature"].to_numpy())
    if sizes[2]:
        chosen = np.union1d(chosen, _identity_features())
    rows = examples.mapInArrow(_only(chosen), schema).toArrow()
    return fit_weights(rows["toxic"].to_numpy(), rows["features"].to_pylist(), rows["swapped"].to_pylist(), chosen)


def labelled_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """Texts and labels to learn from: up to ``per_label`` documents of each label, picked by a hash of their id.

    Every third fold of documents is left out, to measure on. The picked ids are few by that bound, so
    they are broadcast and the documents are not shuffled.
    """
    usable = labels.where(~in_fold("doc_id", 3, 1)).select("doc_id", "toxic").distinct()
    some = lambda label: usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    return docs.select("doc_id", "text").join(F.broadcast(some(0).union(some(1))), "doc_id").select("text", "toxic")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table without the held-out fold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, labelled_examples(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")
