"""Mixing documents to target shares of tokens by source, language and topic.

Iterative proportional fitting: the tokens of each combination of source, language and topic are scaled until
every source, every language and every topic has its target share. A document is then kept with the
probability by which its combination was scaled down. Everything runs as built-in Spark functions, on one
small row per combination.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.sources.tables import read_table

TEMPERING = 0.7
CLOSE_ENOUGH = 0.001
MOST_ROUNDS = 30
# Words that mark a topic; a text belongs to the topic with most of them.
TOPIC_WORDS = {
    "law": "license licensed copyright rights terms public agreement lizenz licence licencia",
    "web": "http https www cookies click login password email subscribe",
    "trade": "price buy order shipping sale discount dollars euro",
}


def topic_of(text: Column) -> Column:
    """The topic whose words occur most often in the text; ``general`` if none does."""
    counts = [F.struct(F.regexp_count(F.lower(text), F.lit(rf"\b({words.replace(' ', '|')})\b")).alias("n"), F.lit(topic).alias("topic"))
              for topic, words in TOPIC_WORDS.items()]
    most = F.greatest(*counts)
    return F.when(most["n"] > 0, most["topic"]).otherwise("general")


def rake(cells: DataFrame, dimensions: list[str], targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Scale the ``tokens`` of each cell so that every value of every dimension meets its target.

    ``targets`` gives shares for the values of a dimension; values that it leaves out keep their present share
    beside them. A dimension without targets is tempered: shares are raised to ``TEMPERING``,
    which lifts small values and lowers large ones. Adds ``weight``, in tokens; weights sum to all tokens.
    """
    whole = F.sum("tokens").over(Window.partitionBy())
    for d in dimensions:
        present = F.sum("tokens").over(Window.partitionBy(d)) / whole
        given = (targets or {}).get(d)
        wanted = present ** TEMPERING if given is None else F.coalesce(
            reduce(lambda case, item: case.when(F.col(d) == item[0], F.lit(float(item[1]))), given.items(), F.when(F.lit(False), 0.0)), present)
        cells = cells.withColumn(f"want_{d}", wanted).withColumn(f"part_{d}", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(d)))
    cells = cells.select("*", whole.alias("whole"), *[F.sum(F.col(f"want_{d}") * F.col(f"part_{d}")).over(Window.partitionBy()).alias(f"sum_{d}")
                                                      for d in dimensions])
    cells = materialize(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    for _ in range(MOST_ROUNDS):
        off = F.lit(0.0)
        for d in dimensions:
            scale = F.try_divide(F.col("whole") * F.col(f"want_{d}") / F.col(f"sum_{d}"), F.sum("weight").over(Window.partitionBy(d)))
            cells = cells.withColumn("scale", F.coalesce(scale, F.lit(0.0))).withColumn("weight", F.col("weight") * F.col("scale"))
            off = F.greatest(off, F.abs(F.col("scale") - 1))
            cells = cells.withColumn("off", off)
            off = F.col("off")
        cells = materialize(cells, "cells")
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= CLOSE_ENOUGH:
            break
    return cells.select(*dimensions, "tokens", "weight")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  language_column: str = "lang", topic: Column | None = None,
                  targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Sample documents so that their words meet target shares by ``source``, ``language`` and ``topic``.

    A document of a combination that should shrink is kept with probability weight / tokens; one of a
    combination that should grow is always kept. The choice hangs on a hash of id and text, so it is the same in every run, and
    exact repeats stay or go together. Returns the kept rows with their columns and ``mix``, a struct of topic,
    tokens, probability and weight (how often to use the document to meet the targets in full). Null sources and languages form a value of their own. Texts without
    words cannot shift any share and always stay, with weight 1.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    cell = F.struct(F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                    F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language"),
                    (topic_of(text) if topic is None else topic).alias("topic"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), cell.alias("cell"),
                      F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
                      (F.pmod(F.xxhash64(F.lit("mix"), id_column, text_column), F.lit(1 << 40)) / (1 << 40)).alias("chance"))
    # Topics and words of each text are found once, for the shares and for the draw.
    row = materialize(row, "topics")
    dimensions = ["source", "language", "topic"]
    cells = row.where("tokens > 0").groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens")
    weights = rake(cells, dimensions, targets).select(F.struct(*dimensions).alias("cell"), (F.col("weight") / F.col("tokens")).alias("ratio"))
    ratio = F.when(F.col("tokens") > 0, F.col("ratio")).otherwise(1.0)
    mix = F.struct(F.col("cell.topic").alias("topic"), "tokens", F.least(F.lit(1.0), "ratio").alias("probability"),
                   F.greatest(F.lit(1.0), "ratio").alias("weight"))
    kept = row.join(weights, "cell", "left").withColumn("ratio", ratio).where("chance < ratio")
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "mix"], mix.alias("mix"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to tempered shares of sources, languages and topics."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")
