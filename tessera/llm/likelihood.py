"""Likelihood of texts under a log-bilinear language model.

A word is predicted from the one before it in two steps, each a product of two learned vectors plus a bias, and each
normalised. The first chooses among the most frequent words, the end, and "any other word"; the second chooses
among all other words of the training texts, each with a vector of its own.

The first step is trained by noise-contrastive estimation against unigram noise, on counts of how often each of its
outcomes follows each other one. Every other word then takes the context vector that best explains what follows it, and
gets its own vector by maximum likelihood from the contexts that it follows. Both are learned from pair counts over all words, which
stay distributed tables, as do the words' vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.llm.toxicity import in_fold
from tessera.llm.words import Words, split_words
from tessera.sources.tables import read_table

OUTCOMES, DIMENSIONS, NOISE, STEPS = 1024, 32, 8, 250
# Occurrences that the assumption of no influence from context weighs against a word's own.
PRIOR, WORD_STEPS = 30.0, 4
# Largest product of a word's vector with a context's, so that no weight overflows.
FURTHEST = 20.0
# Words whose vectors every task holds; rarer ones are looked up by a join.
HELD_WORDS = 1 << 19
# Slots through which held words are found; a power of two, and several times their number.
SLOTS = 1 << 21
# Places gathered in a task before they are sorted by word, and added up at a time.
GATHERED, ADDED = 1 << 21, 1 << 18
END_WORD = 0
RARE, END = 0, 1


def _fit(follows: np.ndarray) -> list[np.ndarray]:
    """Vectors of every outcome as the word before and as the word after, and biases, from counts ``[before, after]``.

    The noise-contrastive gradient takes the expectation over noise samples instead of drawing them.
    """
    size = len(follows)
    rng = np.random.default_rng(9)
    noise = (follows.sum(axis=0) + 1.0) / (follows.sum() + size)
    total = max(1.0, follows.sum())
    seen, drawn = follows / total, NOISE * np.outer(follows.sum(axis=1) / total, noise)
    parameters = [0.1 * rng.standard_normal((size, DIMENSIONS)), 0.1 * rng.standard_normal((size, DIMENSIONS)), np.log(noise)]
    means, spreads = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
    odds = np.log(NOISE * noise)
    for step in range(1, STEPS + 1):
        before, after, bias = parameters
        real = 1 / (1 + np.exp(-np.clip(before @ after.T + bias - odds, -30, 30)))
        push = drawn * real - seen * (1 - real)
        slopes = [push @ after + 1e-7 * before, push.T @ before + 1e-7 * after, push.sum(axis=0)]
        for p, slope, mean, spread in zip(parameters, slopes, means, spreads, strict=True):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope ** 2 - spread)
            p -= 0.05 * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-7)
    return parameters


def _normalised(parameters: list[np.ndarray]) -> np.ndarray:
    scores = parameters[0] @ parameters[1].T + parameters[2]
    top = scores.max(axis=1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def train_vectors(follows: np.ndarray) -> np.ndarray:
    """Normalised natural log-probabilities of every outcome after every other, from counts ``[before, after]``."""
    return _normalised(_fit(follows))


@dataclass
class Held:
    """Frequent words by ascending hash. The other arrays have one more entry, for all words not held."""

    words: np.ndarray
    counts: np.ndarray
    outcomes: np.ndarray
    contexts: np.ndarray
    vectors: np.ndarray

    def for_tasks(self, vectors: bool = False) -> Held:
        """What tasks need of this. Every executor keeps a copy on disk, so it has no slots yet and vectors only if they are used."""
        return replace(self, vectors=self.vectors if vectors else self.vectors[:0])

    @cached_property
    def slots(self) -> np.ndarray:
        """The place of a word by the last bits of its hash. Of words that share a slot, the most frequent has it."""
        slots = np.full(SLOTS, len(self.words), np.int32)
        by_count = np.argsort(self.counts[:-1], kind="stable")
        slots[self.words[by_count] & (SLOTS - 1)] = by_count
        return slots

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word."""
        at, words = self.slots[hashes & (SLOTS - 1)].astype(np.int64), np.append(self.words, 0)
        other = np.flatnonzero((words[at] != hashes) & (at < len(self.words)))
        found = np.searchsorted(self.words, hashes[other])
        at[other] = np.where(words[found] == hashes[other], found, len(self.words))
        return at


def _steps(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The value before each word, and the one before each text's end. A text begins as if after an end."""
    before = np.concatenate([[end], values[:-1]])[:len(values)]
    before[words.bounds[:-1][words.counts > 0]] = end
    last = np.full(words.n_texts, end)
    last[words.counts > 0] = values[words.bounds[1:][words.counts > 0] - 1]
    return before, last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text")):
            found, times = np.unique(words.hashes().view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found, END_WORD)), pa.array(np.append(times, words.n_texts))], ["word", "n"])


def _count_steps(held: Held) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each outcome follows each other one, and after these counts, how often words of each hash group that are no outcome do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * OUTCOMES * OUTCOMES, np.int64)
        for batch in batches:
            for words in split_words(batch.column("text")):
                hashes = words.hashes()
                outcomes = held.outcomes[held.find(hashes.view(np.int64))]
                before, last = _steps(words, outcomes, END)
                rare = outcomes == RARE
                groups = (OUTCOMES + before[rare]) * OUTCOMES + (hashes[rare] % np.uint64(OUTCOMES)).astype(np.int64)
                total += np.bincount(np.concatenate([before * OUTCOMES + outcomes, last * OUTCOMES + END, groups]), minlength=len(total))
        step = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(total[step])], ["step", "n"])
    return run


def _grouped(places: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """From places of words, each with an ``other`` number and a key, one row per word with all its numbers.

    Places whose number is negative give a row each, with their key instead.
    """
    def rows(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, other, key = (np.concatenate(c) for c in zip(*parts, strict=True))
        away = other < 0
        order = np.argsort(word[~away])
        here = word[~away][order]
        begins = np.append(True, here[1:] != here[:-1])[:len(here)]
        starts = np.flatnonzero(begins)
        # Numbers in order within each word, sorted together with the word's own number.
        others = (np.sort(np.cumsum(begins) << 16 | other[~away][order]) & 0xFFFF).astype(np.int16)
        offsets = np.concatenate([starts, np.full(1 + int(away.sum()), len(here))]).astype(np.int32)
        keyless = np.arange(len(offsets) - 1) < len(starts)
        return pa.RecordBatch.from_arrays([
            pa.array(np.append(here[starts], word[away])), pa.ListArray.from_arrays(pa.array(offsets), pa.array(others)),
            pa.array(np.append(np.zeros(len(starts), np.int64), key[away]), mask=keyless)], ["word", "other", "key"])

    parts, gathered = [], 0
    for part in places:
        parts.append(part)
        gathered += len(part[0])
        if gathered >= GATHERED:
            yield rows(parts)
            parts, gathered = [], 0
    if parts:
        yield rows(parts)


def _list_next(held: Held) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The outcomes that follow each word that is no outcome of its own."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                hashes = words.hashes().view(np.int64)
                outcomes = held.outcomes[held.find(hashes)]
                before = np.concatenate(_steps(words, np.where(outcomes == RARE, hashes, END_WORD), END_WORD))
                after = np.append(outcomes, np.full(words.n_texts, END))
                some = before != END_WORD
                yield before[some], after[some], before[some]
    return lambda batches: _grouped(places(batches))


def _list_contexts(held: Held) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The contexts that each word that is no outcome of its own follows; after a word not held, ``key`` is that word."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                hashes = words.hashes().view(np.int64)
                at = held.find(hashes)
                context = _steps(words, np.where(at < len(held.words), held.contexts[at], -1), END)[0]
                some = held.outcomes[at] == RARE
                yield hashes[some], context[some], _steps(words, hashes, END_WORD)[0][some]
    return lambda batches: _grouped(places(batches))


def _sums(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word the sum of the table's rows at its numbers ``other``. The input is sorted by word."""
    last, rest = np.zeros(0, np.int64), np.zeros((0, table.shape[1]))
    for batch in batches:
        words, lists = batch.column("word").to_numpy(), batch.column("other")
        others, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        begin = 0
        while begin < len(words):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + ADDED, "right")))
            some = np.append(last, words[begin:end])
            places = np.concatenate([np.zeros(len(last), np.int64), [len(last)], len(last) + ends[begin:end - 1] - done]).astype(np.int64)
            starts = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
            sums = np.add.reduceat(np.concatenate([rest, table[others[done:ends[end - 1]]]]), places[starts])
            last, rest = some[starts[-1:]], sums[-1:]
            yield some[starts[:-1]], sums[:-1]
            begin = end
    yield last, rest


def _choose_contexts(parameters: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The context that best explains what follows each word, where it is surely better than that of other words at large."""
    before, after, bias = parameters
    scale = (before @ after[RARE] + bias[RARE]) - _normalised(parameters)[:, RARE]
    table = np.column_stack([after, np.ones(len(after)), np.arange(len(after)) == RARE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sums in _sums(batches, table):
            fit = sums[:, :DIMENSIONS] @ before.T - sums[:, DIMENSIONS:DIMENSIONS + 1] * scale
            best = fit.argmax(axis=1) if len(fit) else np.zeros(0, np.int64)
            sure = fit[np.arange(len(fit)), best] - fit[:, RARE] > np.log(len(before))
            yield pa.RecordBatch.from_arrays([pa.array(words[sure]), pa.array(best[sure]), pa.array(sums[sure, -1].astype(np.int64))],
                                             ["key", "context", "n"])
    return run


def _tell_apart(groups: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Context vectors by what follows: the main directions in which counts ``[context, outcome or group of words]`` differ from chance.

    The vectors have mean zero and nearly unit variance in the wide directions, for contexts that occur by ``share``.
    """
    n = groups.sum(axis=1, keepdims=True)
    chance = n * (groups.sum(axis=0) + 1 / groups.shape[1]) / (n.sum() + 1)
    left, size, _ = np.linalg.svd((groups - chance) / np.sqrt(chance + 1), full_matrices=False)
    vectors = left[:, :DIMENSIONS] * size[:DIMENSIONS] * np.sqrt(n) / (n + PRIOR)
    centred = vectors - share @ vectors
    spread, axes = np.linalg.eigh((centred * share[:, None]).T @ centred)
    even = centred @ axes / np.sqrt(spread + 0.1 * spread.max() + 1e-9)
    # No context may lie so far out that weights overflow.
    return (even / np.maximum(1, np.linalg.norm(even, axis=1, keepdims=True) / (2 * DIMENSIONS ** 0.5))).astype(np.float32)


def _fit_words(contexts: np.ndarray, share: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The vector and bias of each word by maximum likelihood, from the contexts that it follows."""
    table, share = np.column_stack([contexts, np.ones(len(contexts)), np.arange(len(contexts))]), share.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sums in _sums(batches, table):
            # Words that occur once, after the same context, have the same vector.
            times = sums[:, -2]
            alike = np.where(times == 1, sums[:, -1], len(contexts) + np.arange(len(sums)))
            _, first, place = np.unique(alike, return_index=True, return_inverse=True)
            n, seen = sums[first, -2:-1].astype(np.float32), sums[first, :-2].astype(np.float32)
            vectors, odds = np.zeros_like(seen), np.broadcast_to(share, (len(seen), len(share)))
            for _ in range(WORD_STEPS):
                vectors += (seen - n * (odds @ contexts) / odds.sum(axis=1, keepdims=True) - PRIOR * vectors) / (n + PRIOR)
                product = vectors @ contexts.T
                shrink = FURTHEST / np.maximum(product.max(axis=1, keepdims=True), FURTHEST)
                vectors, odds = vectors * shrink, np.exp(product * shrink) * share
            bias = -np.log(odds.sum(axis=1))
            packed = pa.array([row.tobytes() for row in np.column_stack([vectors, bias]).astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times.astype(np.int64)), packed.take(pa.array(place))], ["word", "n", "vector"])
    return run


def _unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors and biases, one row each; zeros for nulls."""
    rows = np.zeros((len(column), DIMENSIONS + 1), np.float32)
    rows[column.is_valid().to_numpy(zero_copy_only=False)] = np.frombuffer(
        b"".join(column.drop_null().to_pylist()), np.float16).reshape(-1, DIMENSIONS + 1)
    return rows


def _weigh(contexts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The summed weight of all words in each context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(contexts))
        for batch in batches:
            alike = batch.column("vector").dictionary_encode()
            vectors = _unpacked(alike.dictionary)
            total += np.bincount(alike.indices.to_numpy(), batch.column("n").to_numpy() + 1.0, len(vectors)) @ np.exp(vectors[:, :-1] @ contexts.T + vectors[:, -1:])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["context", "weight"])
    return run


@dataclass
class Model:
    """Log10 probabilities of the first step, and the contexts and log10 weights of the second."""

    table: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    def score(self, context: np.ndarray, outcome: np.ndarray, n: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context. ``at`` is the row of ``vectors`` that is the word's."""
        scores = self.table[context, outcome].astype(float)
        rare = np.flatnonzero(outcome == RARE)
        context, vectors = context[rare], vectors[at[rare]].astype(np.float32)
        product = np.einsum("ij,ij->i", self.contexts[context], vectors[:, :-1]) + vectors[:, -1]
        scores[rare] += np.log10(n[rare] + 1.0) + product / np.log(10) - self.weights[context]
        return scores


def _score(held: Held, model: Model, end_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of all steps between held words; the others are listed as ``links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng()
        for batch in batches:
            for words in split_words(batch.column("text")):
                hashes = words.hashes().view(np.int64)
                at = held.find(hashes)
                known = at < len(held.words)
                total = lambda values: np.bincount(words.owner, values, words.n_texts).astype(float)
                # Every text's end follows its words.
                order = np.argsort(np.append(words.owner, np.arange(words.n_texts)), kind="stable")
                owner = np.append(words.owner, np.arange(words.n_texts))[order]
                with_end = lambda values, end: np.append(values, np.full(words.n_texts, end))[order]
                context = np.concatenate(_steps(words, np.where(known, held.contexts[at], -1), END))[order]
                before = np.concatenate(_steps(words, hashes, END_WORD))[order]
                word, place, away = with_end(hashes, END_WORD), with_end(at, len(held.words)), with_end(~known, False)
                outcome = with_end(held.outcomes[at], END)
                link = away | (context < 0)
                here, there = np.flatnonzero(~link), np.flatnonzero(link)
                steps = np.bincount(owner[here], model.score(context[here], outcome[here], held.counts[place[here]], held.vectors, place[here]),
                                    words.n_texts).astype(float)
                # A key that no look-up needs takes the other word's value, so that frequent words do not gather in one task.
                links = pa.StructArray.from_arrays([
                    pa.array(np.where(outcome == RARE, word, before)[there]), pa.array(np.where(context < 0, before, word)[there]),
                    pa.array(outcome[there].astype(np.int16)), pa.array(context[there].astype(np.int16)), pa.array(away[there])],
                    ["word", "key", "outcome", "context", "away"])
                bounds = np.searchsorted(owner[there], np.arange(words.n_texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(words.first, words.n_texts), pa.array(rng.integers(0, 1 << 62, words.n_texts)),
                    pa.array(words.counts + 1), pa.array(total(known).astype(np.int64) + (end_count > 0)),
                    pa.array(total(np.log10(held.counts[at] + 1.0)) + np.log10(end_count + 1.0)), pa.array(steps),
                    pa.ListArray.from_arrays(pa.array(bounds), links)],
                    ["id", "row", "n_tokens", "n_known", "logs", "steps", "links"])
    return run


def _score_links(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, outcome, n = (batch.column(c).to_numpy() for c in ("context", "outcome", "n"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(context, outcome, n, _unpacked(batch.column("vector")), np.arange(len(n))))],
                                             ["row", "step"]).append_column("n", pa.array(np.where(batch.column("away").to_numpy(zero_copy_only=False), n, 0)))
    return run


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the ``training`` texts.

    Words are lower-cased (A-Z) and every text closes with an end token. Returns ``id_column``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a unigram model with add-one smoothing) and
    ``score`` (the log-bilinear model). Every row gives one row, repeated rows and null ids included; a null text is
    empty and scores as its end token alone. Without training texts every word is unknown. Words are told apart by 64-bit hashes.
    """
    session = docs.sparkSession
    texts = training.select(F.col(text_column).alias("text"))
    counts = materialize(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, kinds, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                     F.coalesce(F.sum(F.when(F.col("word") == END_WORD, F.col("n"))), F.lit(0))).first()
    kinds_by_count = counts.where(F.col("word") != END_WORD).groupBy("n").agg(F.count("*").alias("kinds")).toArrow().sort_by([("n", "descending")])
    fitting = int((np.cumsum(kinds_by_count["kinds"].to_numpy()) <= HELD_WORDS).sum())
    least = kinds_by_count["n"][fitting - 1].as_py() if fitting else 1 << 62
    top = counts.where((F.col("word") != END_WORD) & (F.col("n") >= least)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    outcomes = np.where(np.arange(len(words)) < OUTCOMES - 2, np.arange(len(words)) + 2, RARE)
    order = np.argsort(words)
    outcomes = np.append(outcomes[order], RARE).astype(np.int16)
    held = Held(words[order], np.append(n[order], 0), outcomes, outcomes.copy(), np.zeros((len(words) + 1, DIMENSIONS + 1), np.float16))

    steps = texts.mapInArrow(_count_steps(held.for_tasks()), "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    step_counts = np.zeros(2 * OUTCOMES * OUTCOMES)
    step_counts[steps["step"].to_numpy()] = steps["n"].to_numpy()
    follows, groups = step_counts.reshape(2, OUTCOMES, OUTCOMES)
    parameters = _fit(follows)

    listed = "word long, other array<short>, key long"
    by_word = lambda pairs: pairs.repartition("word").sortWithinPartitions("word")
    chosen = materialize(by_word(texts.mapInArrow(_list_next(held.for_tasks()), listed).select("word", "other")).mapInArrow(
        _choose_contexts(parameters), "key long, context long, n long"), "word-contexts")
    moved = chosen.groupBy("context").agg(F.sum("n").alias("n")).toArrow()
    share = follows[:, RARE] + 1 / OUTCOMES
    share[moved["context"].to_numpy()] += moved["n"].to_numpy()
    share[RARE] -= moved["n"].to_numpy().sum()
    share /= share.sum()
    held_contexts = chosen.join(counts.where(F.col("n") >= least).select(F.col("word").alias("key")), "key", "left_semi").toArrow()
    held.contexts[held.find(held_contexts["key"].to_numpy())] = held_contexts["context"].to_numpy()
    chosen = chosen.select("key", F.col("context").alias("chosen"))
    context = F.when(F.col("context") >= 0, F.col("context")).otherwise(F.coalesce("chosen", F.lit(RARE))).cast("long")

    contexts = _tell_apart(np.hstack([follows, groups]), share)
    after = materialize(texts.mapInArrow(_list_contexts(held.for_tasks()), listed), "contexts")
    looked_up = after.where("key IS NOT NULL").join(chosen, "key", "left").select("word", F.array(F.coalesce("chosen", F.lit(RARE)).cast("short")).alias("other"))
    vectors = materialize(by_word(after.where("key IS NULL").select("word", "other").union(looked_up)).mapInArrow(
        _fit_words(contexts, share), "word long, n long, vector binary"), "word-vectors")
    frequent = vectors.where(F.col("n") >= least).select("word", "vector").toArrow()
    held.vectors[held.find(frequent["word"].to_numpy())] = _unpacked(frequent["vector"])
    sums = vectors.mapInArrow(_weigh(contexts), "context long, weight double").groupBy("context").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.ones(OUTCOMES)
    weights[sums["context"].to_numpy()] += sums["weight"].to_numpy()
    model = Model((_normalised(parameters) / np.log(10)).astype(np.float32), contexts, np.log10(weights))

    kind = docs.schema[id_column].dataType.simpleString()
    scored = materialize(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _score(held.for_tasks(vectors=True), model, ends), f"id {kind}, row long, n_tokens long, n_known long, logs double, steps double, "
                                   "links array<struct<word: long, key: long, outcome: short, context: short, away: boolean>>"), "scores")
    links = (scored.select("row", F.explode("links").alias("link")).select("row", "link.*").join(chosen, "key", "left").join(vectors, "word", "left")
             .select("row", context.alias("context"), "outcome", "away", F.coalesce("n", F.lit(0)).alias("n"), "vector")
             .mapInArrow(_score_links(model), "row long, step double, n long")
             .groupBy("row").agg(F.sum("step").alias("more_steps"), F.count_if(F.col("n") > 0).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    or_none = lambda column: F.coalesce(column, F.lit(0))
    return scored.drop("links").join(links, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + or_none("found")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + or_none("more_logs") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("steps") + or_none("more_steps")).alias("score"))


def likelihood_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learned from all but one fold of seven."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = score_texts(docs, docs.where(~in_fold("doc_id", 7, 2)))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
