"""URL filter: listed rules first, and a classifier on segmented words for all other URLs.

Host names join words without spaces, so they are cut into the likeliest sequence of known words (Viterbi on
unigram frequencies). Naive Bayes on these words and on those of the path then says whether a URL resembles those that
the rules block or those that they allow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.sources.tables import read_table

# Host, path and verdict of each rule; a rule holds for the host's subdomains too, and the longest that fits decides.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
LONGEST_WORD = 24
_WORD = re.compile(r"[^\W\d_]+|\d+")


def host_of(url: Column) -> Column:
    """Everything between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Everything between the host and the next ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))]
    return F.coalesce(*fits)


class Segmenter:
    """Cuts joined words apart by unigram frequencies; unknown words cost more the longer they are."""

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        self.unknown = math.log(total) + 1

    def split(self, joined: str) -> list[str]:
        best, last = [0.0], [0]
        for end in range(1, len(joined) + 1):
            cost, start = min((best[start] + self.cost.get(joined[start:end], self.unknown * (1 + end - start)), start)
                              for start in range(max(0, end - LONGEST_WORD), end))
            best.append(cost)
            last.append(start)
        words, end = [], len(joined)
        while end:
            words.append(joined[last[end]:end])
            end = last[end]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of a host, and words of a path marked by a slash; numbers count as one word."""
        parts = [("", w) for w in _WORD.findall(host)] + [("/", w) for w in _WORD.findall(path.lower())]
        return [mark + word for mark, part in parts for word in (["0"] if part.isdigit() else self.split(part))]


def _tokenize(segmenter: Segmenter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            tokens = [segmenter.tokens(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.list_(pa.string()))], [*batch.schema.names, "tokens"])
    return run


def _score(weights: dict[str, float], unseen: float, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [bias + sum(weights.get(t, unseen) for t in tokens) for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, "score"])
    return run


def parts_of_urls(url: Column, pages: DataFrame) -> DataFrame:
    """Every distinct run of up to ``LONGEST_WORD`` letters within the hosts and paths, as ``word``."""
    address = F.concat_ws(" ", host_of(url), F.lower(path_of(url)))
    # The look-ahead gives the next letters at each place, so long URLs cost no more per letter than short ones.
    ahead = pages.select(F.explode(F.regexp_extract_all(address, F.lit(rf"(?=(\p{{L}}{{1,{LONGEST_WORD}}}))"), 1)).alias("ahead")).distinct()
    begins = F.transform(F.sequence(F.lit(1), F.length("ahead")), lambda n: F.substring("ahead", F.lit(1), n))
    return ahead.select(F.explode(begins).alias("word")).distinct()


def judge_urls(pages: DataFrame, words: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Allow or block every URL. ``words`` holds one text column, from which word frequencies are learned.

    Returns ``id_column``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score``, the log
    odds for blocking by the classifier, which decides where no rule does. Null URLs and URLs without ``://``
    have an empty host and path. Of all words, tasks hold those that occur within some host or path. If the rules never block, or never allow, a URL at hand, the classifier allows all.
    """
    text = F.lower(F.coalesce(F.col(words.columns[0]), F.lit("")))
    counts = materialize(words.select(F.explode(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1)).alias("word")).where(F.length("word") <= LONGEST_WORD)
                         .groupBy("word").count().where("count > 1"), "word-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    url = F.col(url_column)
    useful = counts.join(parts_of_urls(url, pages), "word", "left_semi").toArrow()
    segmenter = Segmenter(dict(zip(useful["word"].to_pylist(), useful["count"].to_pylist(), strict=True)), total)
    kind = pages.schema[id_column].dataType.simpleString()
    split = materialize(pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
                        .mapInArrow(_tokenize(segmenter), f"id {kind}, host string, path string, tokens array<string>"), "url-words")
    ruled = split.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    blocked = (F.col("by_rule.verdict") == "block").cast("long")
    seen = ruled.where("by_rule IS NOT NULL").select(blocked.alias("blocked"), "tokens")
    n, n_blocked = seen.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    weights, unseen, bias = {}, 0.0, -1.0
    if 0 < n_blocked < n:
        per_word = seen.select("blocked", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("blocked").alias("b"), F.count("*").alias("n"))
        all_b, all_n, kinds = per_word.agg(F.sum("b"), F.sum("n"), F.count("*")).first()
        odds = lambda b, total: math.log((b + 1) / (all_b + kinds + 1)) - math.log((total - b + 1) / (all_n - all_b + kinds + 1))
        known = per_word.toArrow().to_pylist()
        weights = {row["token"]: odds(row["b"], row["n"]) for row in known}
        unseen, bias = odds(0, 0), math.log(n_blocked / (n - n_blocked))
    scored = split.mapInArrow(_score(weights, unseen, bias), f"id {kind}, host string, path string, tokens array<string>, score double")
    return (scored.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
            .select(F.col("id").alias(id_column), "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce("by_rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def verdicts_on_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page; word frequencies come from the pages themselves."""
    html = read_table(spark, data_dir, "pages", ["html"])
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), html)
