"""Jobs over name lines: initial keys, distinct counts, groupings, dumps and placement.

The headline job reads every name line, keys it by the first code point of its
name and counts distinct names and lines per initial. The other jobs expose its
steps (keying, grouping, dumping, text scan, counting) and related reports.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views; tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.names import clean_name, is_kept, strip_one_cr
from tessera.operators import keyed as K
from tessera.operators import partitions as P
from tessera.operators.similar import one_edit_apart
from tessera.operators.sketches import approx_distinct, file_sketches, frequent_items, running_union
from tessera.session import fresh_path
from tessera.sources.tables import read_table
from tessera.sources.text import read_lines, write_lines

# Kept name lines in DuckDB: one trailing CR removed, NULL and empty names skipped.
KEPT_NAMES_CTE = """
named AS (
  SELECT line_id, file_name, regexp_replace(value, '\\r$', '') AS name FROM name_lines
),
kept AS (
  SELECT line_id, file_name, name, substr(name, 1, 1) AS letter FROM named
  WHERE name IS NOT NULL AND name <> ''
)"""


def _lines(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "name_lines", columns)


def _keyed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return K.keyed_names(_lines(spark, data_dir, [*keep, "value"]), keep=keep)


def distinct_names_per_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and lines per initial (the headline job)."""
    return K.distinct_per_key(_keyed(spark, data_dir)).select("letter", "distinct_names", "line_count")


DISTINCT_NAMES_PER_INITIAL_SQL = f"""
WITH {KEPT_NAMES_CTE}
SELECT letter, count(DISTINCT name) AS distinct_names, count(*) AS line_count FROM kept GROUP BY letter
"""


def distinct_names_per_initial_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and lines per initial within each source file."""
    keyed = _keyed(spark, data_dir, keep=("file_name",))
    return K.distinct_per_key(keyed, ("file_name", "letter")).select(
        "file_name", "letter", "distinct_names", "line_count"
    )


DISTINCT_NAMES_PER_INITIAL_BY_FILE_SQL = f"""
WITH {KEPT_NAMES_CTE}
SELECT file_name, letter, count(DISTINCT name) AS distinct_names, count(*) AS line_count
FROM kept GROUP BY file_name, letter
"""


def distinct_names_per_initial_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names per upper-cased initial after trimming, NFC normalization and lower-casing.

    Cleaning needs Python's Unicode tables, so it runs on the distinct raw
    values (counted map-side first) rather than on every line.
    """
    raw = _lines(spark, data_dir, ["value"]).groupBy("value").agg(F.count(F.lit(1)).alias("lines"))
    cleaned = raw.select(clean_name(F.col("value")).alias("c"), "lines").select("c.name", "c.letter", "lines") \
        .where(F.col("name").isNotNull() & (F.length("name") > 0))
    per_name = cleaned.groupBy("letter", "name").agg(F.sum("lines").alias("lines"))
    return per_name.groupBy("letter").agg(
        F.count(F.lit(1)).alias("distinct_names"), F.sum("lines").alias("line_count")
    )


_WS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\p{Z}]"
DISTINCT_NAMES_PER_INITIAL_NORMALIZED_SQL = f"""
WITH cleaned AS (
  SELECT lower(nfc_normalize(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'))) AS name FROM name_lines
)
SELECT upper(substr(name, 1, 1)) AS letter, count(DISTINCT name) AS distinct_names, count(*) AS line_count
FROM cleaned WHERE name IS NOT NULL AND name <> '' GROUP BY 1
"""

KEYED_NAME_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("letter", StringType(), True),
        StructField("name", StringType(), True),
    ]
)


def keyed_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed (line_id, letter, name) row per kept line, with a fixed nullable schema."""
    return _keyed(spark, data_dir, keep=("line_id",)).to(KEYED_NAME_LINES_SCHEMA)


KEYED_NAME_LINES_SQL = f"""
WITH {KEPT_NAMES_CTE}
SELECT line_id, letter, name FROM kept
"""


def names_grouped_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept name under its initial as one sorted list, repeats kept."""
    return K.grouped_names(_keyed(spark, data_dir))


NAMES_GROUPED_BY_INITIAL_SQL = f"""
WITH {KEPT_NAMES_CTE}
SELECT letter, list(name ORDER BY name) AS names FROM kept GROUP BY letter
"""


def initial_group_dump(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Write one ``<initial> --> [names]`` line per initial as text, then return the lines read back."""
    target = uri or fresh_path(spark, "initial-group-dump")
    groups = K.distinct_name_lists(_keyed(spark, data_dir))
    write_lines(groups.select(K.group_dump_line(F.col("letter"), F.col("names")).alias("line")), "line", target)
    return read_lines(spark, target).select(F.col("value").alias("dump_line"))


INITIAL_GROUP_DUMP_SQL = f"""
WITH {KEPT_NAMES_CTE}
SELECT letter || ' --> [' || string_agg(DISTINCT name, ', ' ORDER BY name) || ']' AS dump_line
FROM kept GROUP BY letter
"""


def partition_row_dump(spark: SparkSession, data_dir: str, uri: str | None = None, rows_uri: str | None = None) -> DataFrame:
    """Dump keyed rows as JSON text, one file per partition with a header line, and read them back.

    The keyed rows are first written to ``rows_uri`` as a table, so that later steps can go on from them without
    reading and keying the lines again; they survive the session and lost executors.
    """
    target, rows = uri or fresh_path(spark, "partition-row-dump"), rows_uri or fresh_path(spark, "keyed-rows")
    _keyed(spark, data_dir).write.parquet(rows)
    P.write_partition_dump(spark.read.parquet(rows).select(F.to_json(F.struct("letter", "name")).alias("row_json")), "row_json", target)
    return P.read_partition_dump(spark, target).select("partition_id", F.col("line").alias("row_json"))


def distinct_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every different raw line value once (NULL and empty included, nothing trimmed)."""
    return _lines(spark, data_dir, ["value"]).distinct()


DISTINCT_NAME_LINES_SQL = "SELECT DISTINCT value FROM name_lines"


def total_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the name lines, none skipped."""
    return _lines(spark, data_dir, ["line_id"]).agg(F.count(F.lit(1)).alias("line_count"))


TOTAL_LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM name_lines"


def name_text_roundtrip(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Write the non-NULL name values as text lines at ``uri`` and read them back line by line."""
    target = uri or fresh_path(spark, "name-text")
    values = _lines(spark, data_dir, ["value"]).where(F.col("value").isNotNull())
    write_lines(values, "value", target)
    return read_lines(spark, target)


NAME_TEXT_ROUNDTRIP_SQL = "SELECT regexp_replace(value, '\\r$', '') AS value FROM name_lines WHERE value IS NOT NULL"


def names_hash_partitioned(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Hash-place keyed rows by initial into ``n`` partitions and report where each initial landed."""
    placed = P.hash_placement(_keyed(spark, data_dir).select("letter"), n, "letter")
    return P.placement_report(placed, "letter").select("letter", "partition_id", "line_count")


def repartition_even(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Spread all name lines over ``n`` partitions, sizes differing by at most one, and count each."""
    spread = P.spread_evenly(_lines(spark, data_dir, ["line_id"]), n)
    return P.partition_sizes(spread, n)


def most_repeated_names(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` names with most lines (ties by name), with their share of all kept lines."""
    counts = K.name_counts(_keyed(spark, data_dir), keys=())
    total = counts.select(F.sum("lines")).scalar()
    order = [F.col("lines").desc(), F.col("name").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "name",
        F.col("lines").alias("line_count"),
        (F.col("lines") / total).alias("share"),
    )


MOST_REPEATED_NAMES_SQL = f"""
WITH {KEPT_NAMES_CTE},
counts AS (SELECT name, count(*) AS line_count FROM kept GROUP BY name),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY line_count DESC, name) AS INTEGER) AS rank, name, line_count,
         line_count / (SELECT sum(line_count) FROM counts) AS share
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""


def initial_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and share per initial, with the initial's most frequent name."""
    per_letter = K.top_name_per_key(K.name_counts(_keyed(spark, data_dir)))
    total = per_letter.select(F.sum("line_count")).scalar()
    return per_letter.select(
        "letter", "line_count", (F.col("line_count") / total).alias("share"), "top_name", "top_name_lines"
    )


INITIAL_SKEW_REPORT_SQL = f"""
WITH {KEPT_NAMES_CTE},
counts AS (SELECT letter, name, count(*) AS n FROM kept GROUP BY letter, name),
per_letter AS (
  SELECT letter, sum(n) AS line_count, arg_min(name, (-n, name)) AS top_name, max(n) AS top_name_lines
  FROM counts GROUP BY letter
)
SELECT letter, CAST(line_count AS BIGINT) AS line_count,
       line_count / (SELECT sum(line_count) FROM per_letter) AS share, top_name, top_name_lines
FROM per_letter
"""


def approx_distinct_names_per_initial(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per initial, kept within [1, line_count]."""
    agg = _keyed(spark, data_dir).groupBy("letter").agg(
        F.count(F.lit(1)).alias("line_count"), approx_distinct("name", rsd).alias("estimate")
    )
    return agg.select(
        "letter",
        "line_count",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("line_count")).cast("bigint").alias(
            "distinct_names_estimate"
        ),
    )


def approx_frequent_names(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Names covering at least ``min_share`` of kept lines, from one bounded-memory sketch.

    Every such name is reported. Estimates are at most 0.001 of all kept lines too high.
    """
    found = frequent_items(_keyed(spark, data_dir).select("name"), "name", min_share)
    return found.select(F.col("item").alias("name"), F.col("count_estimate").alias("line_count_estimate"))


def names_one_edit_apart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different names of one initial that differ by one character, the more frequent name first."""
    uri = fresh_path(spark, "distinct-names")
    counted = K.name_counts(_keyed(spark, data_dir)).select("name", F.col("lines").alias("line_count"))
    counted.withColumn("number", F.monotonically_increasing_id()).write.parquet(uri)
    names = spark.read.parquet(uri)
    pairs = one_edit_apart(names.withColumnRenamed("name", "text"), fresh_path(spark, "name-variants"))
    side = lambda key: names.select(F.col("number").alias(key), F.struct(-F.col("line_count"), "name", "line_count").alias(f"{key}_name"))
    met = pairs.join(side("a"), "a").join(side("b"), "b").select(F.sort_array(F.array("a_name", "b_name")).alias("pair"))
    found = met.select(F.col("pair")[0]["name"].alias("name"), F.col("pair")[1]["name"].alias("similar_name"),
                       F.col("pair")[0]["line_count"].alias("line_count"), F.col("pair")[1]["line_count"].alias("similar_line_count"))
    # Rules out chance hits of the hashes.
    return found.where(F.levenshtein("name", "similar_name", 1) == 1)


NAMES_ONE_EDIT_APART_SQL = f"""
WITH {KEPT_NAMES_CTE},
counted AS (SELECT letter, name, count(*) AS n, length(name) AS size FROM kept GROUP BY letter, name),
pairs AS (
  SELECT a.name AS name, b.name AS similar_name, a.n AS line_count, b.n AS similar_line_count FROM counted a
  JOIN counted b ON a.letter = b.letter AND abs(a.size - b.size) <= 1 AND (a.n > b.n OR (a.n = b.n AND a.name < b.name))
)
SELECT * FROM pairs WHERE list_sum(list_transform(range(1, greatest(length(name), length(similar_name)) + 1), lambda i:
  CAST(CASE WHEN length(name) = length(similar_name)
            THEN left(name, i - 1) = left(similar_name, i - 1) AND substr(name, i + 1) = substr(similar_name, i + 1)
            WHEN length(name) > length(similar_name) THEN left(name, i - 1) || substr(name, i + 1) = similar_name
            ELSE left(similar_name, i - 1) || substr(similar_name, i + 1) = name END AS INT))) > 0
"""


SKETCH_SCHEMA = "file_name string, line_count long, sketch binary"


def take_in_names(lines: DataFrame, store_uri: str) -> None:
    """Add a summary of the names of each new file to the store; files that it already has are left out.

    ``lines`` (``file_name`` and ``value``) need only hold the new files.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], SKETCH_SCHEMA).write.mode("append").parquet(store_uri)
    name = strip_one_cr(F.col("value"))
    found = file_sketches(lines, "file_name", F.when(is_kept(name), name))
    known = spark.read.schema(SKETCH_SCHEMA).parquet(store_uri).select("file_name")
    found.join(known, "file_name", "left_anti").write.mode("append").parquet(store_uri)


def distinct_names_file_by_file(spark: SparkSession, data_dir: str, store_uri: str | None = None) -> DataFrame:
    """Per file in order of name: its kept lines, and about how many names it and all files up to it hold."""
    store = store_uri or fresh_path(spark, "name-sketches")
    take_in_names(_lines(spark, data_dir, ["file_name", "value"]), store)
    united = running_union(spark.read.schema(SKETCH_SCHEMA).parquet(store), "file_name", fresh_path(spark, "sorted-sketches"))
    return united.select("file_name", "line_count", F.hll_sketch_estimate("sketch").alias("names_in_file"),
                         F.hll_sketch_estimate("so_far").alias("names_so_far"))


# Exact numbers, which the estimates come close to.
DISTINCT_NAMES_FILE_BY_FILE_SQL = f"""
WITH {KEPT_NAMES_CTE},
files AS (SELECT DISTINCT file_name FROM name_lines),
firsts AS (SELECT name, min(file_name) AS file_name FROM kept GROUP BY name),
own AS (SELECT file_name, count(*) AS line_count, count(DISTINCT name) AS names FROM kept GROUP BY file_name),
new AS (SELECT file_name, count(*) AS names FROM firsts GROUP BY file_name)
SELECT f.file_name, coalesce(own.line_count, 0) AS line_count, coalesce(own.names, 0) AS names_in_file,
       CAST(sum(coalesce(new.names, 0)) OVER (ORDER BY f.file_name) AS BIGINT) AS names_so_far
FROM files f LEFT JOIN own ON own.file_name = f.file_name LEFT JOIN new ON new.file_name = f.file_name
"""
