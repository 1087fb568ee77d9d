"""Row-level changes as DataFrame transforms: conditional update, conditional delete and merge.

The semantics follow SQL ``UPDATE``, ``DELETE`` and ``MERGE``:

- A predicate that is NULL for a row leaves the row alone.
- The predicate and every assignment see the old row (one projection, not
  chained column replacements), and assigned values take the column's type.
- A merge matches on equal, non-NULL keys against the target as it was before
  the merge. A target row matched by two or more different source rows is an
  error. Unmatched source rows are inserted, NULL keys included.

Each transform also returns flag columns so that callers can count changed rows
during the same pass that writes the result (``DataFrame.observe``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATED = "_updated"
INSERTED = "_inserted"


class AmbiguousMergeError(ValueError):
    """Raised when one target row matches two or more different source rows."""


def as_column(expr: Column | str) -> Column:
    """A Column as is, or SQL expression text such as ``"id = 5"`` or ``"id + 100"`` parsed by Spark."""
    return F.expr(expr) if isinstance(expr, str) else expr


def is_true(condition: Column | str) -> Column:
    """TRUE only where ``condition`` is TRUE; NULL counts as FALSE."""
    return F.coalesce(as_column(condition), F.lit(False))


def update_flagged(df: DataFrame, condition: Column | str, assignments: dict[str, Column | str]) -> DataFrame:
    """Apply ``assignments`` where ``condition`` holds; adds a boolean UPDATED column.

    Conditions and assigned values may be Columns or SQL expression text.
    """
    hit = is_true(condition)
    cols = []
    for field in df.schema.fields:
        if field.name in assignments:
            new = as_column(assignments[field.name]).cast(field.dataType)
            cols.append(F.when(hit, new).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols, hit.alias(UPDATED))


def update_where(df: DataFrame, condition: Column | str, assignments: dict[str, Column | str]) -> DataFrame:
    return update_flagged(df, condition, assignments).drop(UPDATED)


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    return df.where(~is_true(condition))


def id_remainder_is_zero(id_col: Column, modulus: Column) -> Column:
    """``id % modulus = 0`` with the remainder signed like ``id``; NULL for a NULL or zero modulus."""
    return F.try_mod(id_col, modulus) == 0


def source_by_key(source: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-NULL key of a de-duplicated source: how many different rows carry it and, if one, its value."""
    return (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_source_rows"), F.first(value).alias("_new_value"))
    )


def ambiguous_matches(target: DataFrame, by_key: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is carried by two or more different source rows."""
    multi = by_key.where(F.col("_source_rows") > 1).select(key)
    return target.where(F.col(key).isNotNull()).join(multi, key, "left_semi")


def repeated_matches(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is carried by two or more rows of a de-duplicated source of any columns."""
    repeated = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return target.join(repeated, key, "left_semi")


def upsert_flagged(target: DataFrame, source: DataFrame, key: str, set_columns: dict[str, Column | str],
                   fill_columns: dict[str, Column | str]) -> DataFrame:
    """Merge a de-duplicated source into a target of any columns, on equal non-NULL ``key``.

    Matched target rows take ``set_columns``; source rows that match nothing are inserted with ``fill_columns``, and
    NULL in every column that it leaves out. Expressions name columns as ``source.x`` and, in
    ``set_columns``, ``target.x``. Adds UPDATED and INSERTED flags. Only the keys that the source carries are
    shuffled to find out which source rows are new, so a small source leaves a large target in place.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    flags = lambda updated, inserted: [updated.alias(UPDATED), F.lit(inserted).alias(INSERTED)]
    keyed, rows = target.where(F.col(key).isNotNull()).alias("target"), source.alias("source")
    same_key = F.col(f"target.{key}") == F.col(f"source.{key}")
    hit = F.col(f"source.{key}").isNotNull()
    kept = keyed.join(rows, same_key, "left").select(*[
        F.when(hit, as_column(set_columns[c]).cast(t)).otherwise(F.col(f"target.{c}")).alias(c) if c in set_columns
        else F.col(f"target.{c}").alias(c) for c, t in types.items()], *flags(hit, False))
    known = keyed.join(rows, same_key, "left_semi").select(F.col(f"target.{key}").alias("known_key")).distinct()
    new = rows.join(known, F.col(f"source.{key}") == F.col("known_key"), "left_anti").select(
        *[as_column(fill_columns.get(c, F.lit(None))).cast(t).alias(c) for c, t in types.items()], *flags(F.lit(False), True))
    return kept.union(target.where(F.col(key).isNull()).select("*", *flags(F.lit(False), False))).union(new)


def merge_flagged(target: DataFrame, source: DataFrame, key: str, value: str, *, update: bool = True,
                  insert: bool = True) -> DataFrame:
    """Merge ``source`` (key, value) into ``target`` (key): matched keys take the value; others are inserted.

    ``source`` must already be de-duplicated. NULL target keys never match, so
    they bypass the join instead of piling into one join partition. The result
    has the target's key column plus UPDATED and INSERTED flags; matched rows
    whose key is ambiguous carry ``_source_rows`` > 1 so callers can reject them.
    """
    unchanged = [F.lit(False).alias(UPDATED), F.lit(False).alias(INSERTED), F.lit(None).cast("long").alias("_source_rows")]
    keyed = target.where(F.col(key).isNotNull())
    if update:
        joined = keyed.join(source_by_key(source, key, value), key, "left")
        matched = F.col("_source_rows").isNotNull()
        parts = [
            joined.select(
                F.when(matched, F.col("_new_value").cast(target.schema[key].dataType)).otherwise(F.col(key))
                .alias(key),
                matched.alias(UPDATED), F.lit(False).alias(INSERTED), "_source_rows",
            ),
            target.where(F.col(key).isNull()).select(key, *unchanged),
        ]
    else:
        parts = [target.select(key, *unchanged)]
    if insert:
        known = keyed.select(key).join(source.select(key), key, "left_semi").distinct()
        inserted = source.join(known, key, "left_anti")
        parts.append(inserted.select(
            F.col(key).cast(target.schema[key].dataType).alias(key), F.lit(False).alias(UPDATED),
            F.lit(True).alias(INSERTED), F.lit(None).cast("long").alias("_source_rows"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
