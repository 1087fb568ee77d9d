"""From raw documents to a tokenized training corpus, in stages that each write their result.

Toxic documents go, then lines that many sources share, then near copies; what remains is sampled to balanced
shares of sources, languages and topics and tokenized. Each stage is a function ``(spark, docs, data_dir)`` and
reads what the one before it wrote to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import boilerplate, bpe, minhash, mixing, toxicity
from tessera.llm.storage import materialize
from tessera.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts. It learns from the labelled documents of ``data_dir``."""
    examples = toxicity.labelled_examples(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                          read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return toxicity.drop_toxic(docs, examples)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the lines that many sources share."""
    return boilerplate.remove_boilerplate(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8); rows without an id stay."""
    copies = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with tempered shares of sources, languages and topics.

    The shares hold when each document is used ``mix.weight`` times in training; so small groups grow without
    copies in the corpus, and large ones lose no more than they must.
    """
    return mixing.mix_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_texts(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_copies),
    ("mixing", balanced),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
