"""Many ordered upserts as one change: every row is written once, however many commands touch it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOUCHED, INSERTED = "_touched", "_inserted"


def ambiguous_commands(target: DataFrame, sources: DataFrame, key: str, order: list[str], command: str) -> set:
    """Commands that would match one row of the table, as it stands when their turn comes, with two source rows.

    Only ids that a command repeats can do so. Such a command is ambiguous if the table had the id from the start, or if an
    earlier command brought it and was itself applied. Spark finds, per command with repeated ids, the earlier commands
    that share one; these few lists are then settled in command order.
    """
    given = sources.where(F.col(key).isNotNull()).groupBy(command, *[c for c in order if c != command], key).agg(F.count("*").alias("n"))
    twice = given.where("n > 1").select(F.col(command).alias("_command"), F.col(key).alias("_key"), F.struct(*order).alias("_order"))
    known = target.select(F.col(key).alias("_key")).join(twice.select("_key").distinct(), "_key", "left_semi").distinct()
    from_start = twice.join(known, "_key").select("_command", "_order", F.lit(None).cast(sources.schema[command].dataType).alias("_by"))
    brought = given.join(twice, (given[key] == twice["_key"]) & (F.struct(*[given[c] for c in order]) < twice["_order"]))
    brought = brought.select("_command", "_order", given[command].alias("_by"))
    # A null stands for the table itself; inside a struct it is collected too.
    causes = from_start.union(brought).groupBy("_command", "_order").agg(F.collect_set(F.struct("_by")).alias("causes"))
    skipped: set = set()
    for row in causes.orderBy("_order").toLocalIterator():
        if any(cause["_by"] is None or cause["_by"] not in skipped for cause in row.causes):
            skipped.add(row["_command"])
    return skipped


def fold_upserts(target: DataFrame, sources: DataFrame, key: str, order: list[str], set_columns: dict[str, str],
                 fill_columns: dict[str, str]) -> DataFrame:
    """The rows of ``target`` after the upserts of ``sources``, applied in the order of the columns ``order``.

    Source rows that share all of ``order`` are one command; ambiguous commands must have been left out. Matched rows get
    ``set_columns`` and unmatched source rows become new rows with ``fill_columns``; both map column names to SQL over
    ``target`` and ``source``, and the key must stay as it is. Null keys never match, so such rows are always new. Rows are
    flagged ``_touched`` if a command matched them and ``_inserted`` if they are new.

    The source rows of a key are gathered, at most one per command but for those that insert it, joined to the table once
    and folded row by row.
    """
    kinds = {f.name: f.dataType.simpleString() for f in target.schema.fields}

    def built(values: dict[str, str], otherwise: str, **flags: str) -> str:
        fields = [f"'{name}', CAST({values.get(name, otherwise.format(name=name))} AS {kind})" for name, kind in kinds.items()]
        return f"named_struct({', '.join(fields + [f"'{name}', {flag}" for name, flag in flags.items()])})"

    changed = built(set_columns, "target.`{name}`", _touched="true", _inserted="target._inserted")
    filled = built(fill_columns, "NULL", _touched="false", _inserted="true")
    plain = lambda entries: f"transform({entries}, entry -> entry.source)"
    fold = lambda start, entries: f"aggregate({plain(entries)}, {start}, (target, source) -> {changed})"

    entry = F.struct(F.struct(*order).alias("at"), F.struct("*").alias("source"))
    gathered = sources.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    rows = target.select(F.struct("*", F.lit(False).alias(TOUCHED), F.lit(False).alias(INSERTED)).alias("row"))
    met = rows.join(gathered, rows[f"row.{key}"] == gathered["_key"], "full")
    first, later = (f"filter(entries, entry -> entry.at {sign} entries[0].at)" for sign in "=>")
    new = f"transform({plain(first)}, source -> {fold(filled, later)})"
    old = f"array({fold('row', 'coalesce(entries, array())')})"
    after = met.select(F.explode(F.when(F.col("row").isNull(), F.expr(new)).otherwise(F.expr(old))).alias("row")).select("row.*")
    nameless = sources.where(F.col(key).isNull()).select(F.struct("*").alias("source")).select(F.expr(filled).alias("row")).select("row.*")
    return after.unionByName(nameless)
