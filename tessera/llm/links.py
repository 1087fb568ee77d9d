"""Groups from links: connected components, and comparing all members of a group in bounded blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import materialize

# Bits of the filter that tells likely members, in bitmaps of 32,768 bits: 16 MB in all, whatever the number of members.
FILTER_BITS = 1 << 27


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link, as ``(node, component)``.

    ``links`` holds pairs of 64-bit ids in any direction, repeats allowed; links with a null end and
    links from a node to itself are ignored. ``component`` is the smallest id reachable. The method
    re-hangs links on ever smaller neighbours (large-star and small-star steps) until nothing changes,
    so the number of rounds grows with the logarithm of the longest chain and no group is ever
    gathered in one place; minima are combined before each shuffle.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    edges = materialize(edges, "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u != v").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free checksum: equal when a round changed nothing."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def in_block_pairs(members: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Spread each group over blocks of about ``block_rows`` members and pair the blocks.

    Adds ``block`` (the member's own) and ``low`` and ``high`` (a pair of blocks of its group). Any two
    members of a group meet in exactly one pair: with ``low`` < ``high`` if their blocks differ, else in
    the pair of their block with itself. A group that fits one block has one pair.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other: Column = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(sizes, group).withColumn("block", own).withColumn("other", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose key is among those of ``members``, and a few others; rows are not shuffled.

    Use it before a join that needs a small part of a wide table, so that the rest never moves. Keys are hashed to one bit each of a
    filter of fixed size, which every task holds; with very many members it lets more rows through, but never drops one.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = members.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))
