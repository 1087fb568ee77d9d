"""What ordered change commands do to a table of ids, worked out for many commands at once.

Every command has a place in the order, 1 for the first; the table before it is place 0. All rows of an id share their fate, so
each id is followed on its own: rows come to it, stay for a span of places, and are removed or move on to another id. What one
id does can depend on others in two ways only: rows that move to it, and merges refused because some row matched two source
rows. Both are guessed, worked out, and worked out again for the ids that the outcome concerns, until nothing changes. A
command only depends on earlier ones, so every round settles at least one more and the end result is that of one command
after the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Events of an id, in the order in which they count within one command.
MERGED, UPDATED, ARRIVED = range(3)
EVENTS = ["id", "place", "event", "copies", "value"]
SPANS = "id long, copies long, first long, ended long"
EFFECTS = "id long, copies long, place long, new_id long, clash boolean"
NEVER = np.iinfo(np.int64).max
TOGETHER = 100_000  # events followed at a time


@dataclass
class Commands:
    """Places of the commands that can remove an id without naming it: deletes by their modulus, and overwrites."""

    deletes: dict[int, list[int]] = field(default_factory=dict)
    overwrites: list[int] = field(default_factory=list)


def _next_removals(commands: Commands, ids: np.ndarray, known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each event, the place of the next command after it that removes its id without naming it, or NEVER."""
    def after(removing: list[int], places: np.ndarray) -> np.ndarray:
        removing = np.array([*removing, NEVER], np.int64)
        return removing[np.searchsorted(removing, places, side="right")]

    found = after(commands.overwrites, places)
    for modulus, removing in commands.deletes.items():
        hit = np.flatnonzero(known & (ids % modulus == 0))
        found[hit] = np.minimum(found[hit], after(removing, places[hit]))
    return found


def _starts(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each event is the first of its id."""
    return np.concatenate([[True], (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])])


def _follow_ids(events: pa.RecordBatch, commands: Commands, refused: np.ndarray, spans: bool) -> list[pa.Array]:
    """Follow all ids of ``events`` at once; every id has all of its events there."""
    filled = [pc.fill_null(events.column(name), 0).to_numpy(zero_copy_only=False) for name in EVENTS]
    ids, place, event, copies, value = filled
    known = events.column("id").is_valid().to_numpy(zero_copy_only=False)
    index, starts, removal = np.arange(len(ids)), _starts(ids, known), _next_removals(commands, ids, known, place)
    arrived, updated = event == ARRIVED, known & (event == UPDATED)
    merged, several = event == MERGED, copies > 1
    allowed = merged & ~np.isin(place, refused)
    # An id has rows before an event as the last one that settled this left it, and each merge of one row since turned that round.
    fills, turns = arrived | (allowed & (several | ~known)), allowed & known & ~several
    cleared = starts | np.concatenate([[True], removal[:-1] <= place[1:]])
    settled = np.maximum.accumulate(np.where(fills | updated, 2 * index + 1, -1))
    settled = np.maximum(np.maximum.accumulate(np.where(cleared, 2 * index, -1)), np.concatenate([[-1], settled[:-1]]))
    turned = np.cumsum(turns) - turns
    held = ((settled % 2 == 1) & fills[settled // 2]) ^ ((turned - turned[settled // 2]) % 2 == 1)

    begins = np.flatnonzero(arrived | (allowed & ~(held & known)))
    moves = held & (turns | updated)
    # Rows stay until their id next moves or is removed.
    following = np.append(np.minimum.accumulate(np.where(moves, index, len(ids))[::-1])[::-1], len(ids))[begins + 1]
    group = np.append(np.cumsum(starts), 0)
    moved = np.where(group[following] == group[begins], np.append(place, NEVER)[following], NEVER)
    new_id = np.where(updated, ids + value, value)
    too_large = updated & (((ids ^ new_id) & (value ^ new_id)) < 0)
    if spans:
        if (moves & too_large).any():
            i = np.flatnonzero(moves & too_large)[0]
            raise OverflowError(f"id {ids[i]} plus {value[i]} is no 64-bit number")
        ended = np.minimum(moved, removal[begins])
        return [pa.array(ids[begins], mask=~known[begins]), pa.array(copies[begins]), pa.array(place[begins]), pa.array(ended, mask=ended == NEVER)]
    total = np.zeros(len(ids), np.int64)
    with_id = moved < removal[begins]
    np.add.at(total, following[with_id], copies[begins[with_id]])
    clash = merged & known & several & held
    rows = np.flatnonzero(moves | clash)
    # A number that is too large may come from a wrong guess.
    nowhere = clash | too_large | ~events.column("value").is_valid().to_numpy(zero_copy_only=False)
    return [pa.array(ids[rows]), pa.array(total[rows]), pa.array(place[rows]), pa.array(new_id[rows], mask=nowhere[rows]), pa.array(clash[rows])]


def _follow(commands: Commands, refused: frozenset, spans: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follow the rows of each id through its events, which come sorted by id, place and event.

    Gives the spans of places for which rows were there (``SPANS``), or else where they moved and which merges matched one row
    with several source rows (``EFFECTS``).
    """
    names = [part.split()[0] for part in (SPANS if spans else EFFECTS).split(", ")]
    places = np.array(sorted(refused), np.int64)

    def followed(events: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not spans:
            # Rows of an id with a single event neither move nor clash.
            starts = _starts(pc.fill_null(events.column("id"), 0).to_numpy(), events.column("id").is_valid().to_numpy(zero_copy_only=False))
            events = events.filter(pa.array(~(starts & np.append(starts[1:], True))))
        if events.num_rows:
            yield pa.record_batch(_follow_ids(events, commands, places, spans), names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, enough = [], 0, TOGETHER
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < enough:
                continue
            # The last id may go on in the next batch.
            events = pa.concat_batches(waiting)
            ids = events.column("id")
            last = int(np.flatnonzero(_starts(pc.fill_null(ids, 0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)))[-1])
            if last:
                yield from followed(events.slice(0, last))
            waiting, rows = [events.slice(last)], events.num_rows - last
            enough = TOGETHER + 2 * rows
        if rows:
            yield from followed(pa.concat_batches(waiting))

    return run


def in_order(events: DataFrame) -> DataFrame:
    """All events of an id together and sorted, as they are followed."""
    return events.select(*EVENTS).repartition("id").sortWithinPartitions("id", "place", "event")


def _merged_at(places: set) -> Column:
    """Whether an event is of a merge at one of ``places``. As text, since thousands of literals are slow to build one by one."""
    return F.expr(f"event = {MERGED} AND place IN ({', '.join(map(str, sorted(places)))})") if places else F.lit(False)


def _followed(events: DataFrame, commands: Commands, refused: set, spans: bool) -> DataFrame:
    return events.mapInArrow(_follow(commands, frozenset(refused), spans), SPANS if spans else EFFECTS)


def _arrivals(effects: DataFrame) -> DataFrame:
    """Rows that moved, as events of the ids they moved to."""
    moved = effects.where(~F.col("clash")).groupBy(F.col("new_id").alias("id"), "place").agg(F.sum("copies").alias("copies"))
    return moved.select("id", "place", F.lit(ARRIVED).alias("event"), "copies", F.lit(None).cast("long").alias("value"))


def spans_of_ids(spark: SparkSession, events: DataFrame, commands: Commands, scratch: str) -> tuple[DataFrame, set]:
    """For how long each id had rows (``SPANS``), and the places of merges refused as ambiguous.

    ``events`` has one row per id, place and event: ``ARRIVED`` with the number of rows that the table had (place 0) or an
    overwrite brought, ``UPDATED`` with what is added to the id, and ``MERGED`` with the number of source rows and, for one, its value.
    They should be kept, as every round reads them. ``scratch`` is a new folder for what the rounds find.
    """
    def stored(rows: DataFrame, name: str, found: Column) -> tuple[DataFrame, Any]:
        """``rows`` as written to ``scratch``, and what the aggregate ``found`` gave on the way."""
        seen = Observation(f"{name}-{uuid.uuid4().hex}")
        rows.observe(seen, found.alias("found")).write.parquet(f"{scratch}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{scratch}/{name}"), seen.get["found"]

    clashing, number = F.collect_set(F.when(F.col("clash"), F.col("place"))), F.count("*")
    named, several = events.where("id IS NOT NULL"), F.col("copies") > 1
    # A refused merge changes nothing; only where it has several source rows can it tell whether it is still refused.
    acting = lambda refused: named.where(~_merged_at(refused) | several)
    # Only ids that a merge gives several source rows can make it ambiguous. They alone yield a first guess at the refused merges.
    doubtful, _ = stored(named.where((F.col("event") == MERGED) & several).select("id").distinct(), "doubtful", number)
    _, clashes = stored(_followed(in_order(named.join(doubtful, "id", "left_semi")), commands, set(), False), "guess", clashing)
    refused = set(clashes)
    (effects, clashes), before = stored(_followed(in_order(acting(refused)), commands, refused, False), "effects-0", clashing), None
    step = 0
    while True:
        step += 1
        arrivals, clashes = _arrivals(effects).where("id IS NOT NULL"), set(clashes)
        changes = arrivals.select("id", "place", "copies")
        if before is not None:
            changes = changes.union(before.select("id", "place", -F.col("copies")))
        concerned = changes.groupBy("id", "place").agg(F.sum("copies").alias("n")).where("n != 0").select("id")
        if clashes != refused:
            concerned = concerned.union(named.where(_merged_at(clashes ^ refused)).select("id"))
        concerned, left = stored(concerned.distinct(), f"concerned-{step}", number)
        refused = clashes
        if not left:
            break
        again = acting(refused).unionByName(arrivals).join(concerned, "id", "left_semi")
        again = effects.join(concerned, "id", "left_anti").unionByName(_followed(in_order(again), commands, refused, False))
        before, (effects, clashes) = arrivals, stored(again, f"effects-{step}", clashing)
    return _followed(in_order(events.where(~_merged_at(refused)).unionByName(_arrivals(effects))), commands, refused, True), refused
