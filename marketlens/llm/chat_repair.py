"""Repairing the turn order of chat transcripts at the least cost.

A sound transcript is an optional system turn, then pairs of a user and an
assistant turn, or nothing. Turns can be kept, deleted or given the other role,
and empty turns can be inserted. Iterative-deepening A* looks for the edits: a
depth-first search tries them in ASCII order of their letters under a cost
bound that grows by one, so the first path that ends soundly is the cheapest,
and the first in ASCII order of those. Places that failed are remembered with
the budget they had.

Long transcripts are searched in parts of a few turns, from every role a part
can begin after to every role it can end on. Every part ends with an edit of its
last turn, so of equally cheap paths the one with the lesser beginning is less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.arrow_columns import slices
from marketlens.llm.shipping import ship_package
from marketlens.session import fresh_folder

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
# Which roles may follow each one; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SOUND_ENDS = ("", "a")
PART = 24


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, before: str, ends: tuple[str, ...], last: bool) -> tuple[int, str]:
    """(cost, edits) of the cheapest way from the role ``before`` the turns to
    one of the roles in ``ends``; it must exist.

    A turn is the initial of its role, a capital if its text is truncated, or
    ``-`` if it must go. Turns are only inserted after the ``last`` part's end.
    """
    floor = [0]
    for turn in reversed(turns):
        floor.append(floor[-1] + (DELETE_COST if turn == "-" else TRUNCATED_COST * turn.isupper()))
    floor.reverse()
    failed: dict[tuple[int, str], int] = {}

    def edits(at: int, role: str) -> Iterator[tuple[str, int, int, str]]:
        other = FOLLOWS[role][-1]
        if at < len(turns):
            yield DELETE, DELETE_COST, at + 1, role
        if at < len(turns) or last:
            yield INSERT, INSERT_COST, at, other
        if at < len(turns) and turns[at] != "-":
            extra, own = TRUNCATED_COST * turns[at].isupper(), turns[at].lower()
            if own in FOLLOWS[role]:
                yield KEEP, extra, at + 1, own
            yield REROLE, REROLE_COST + extra, at + 1, other

    def search(at: int, role: str, budget: int) -> str | None:
        if at == len(turns) and role in ends:
            return ""
        if failed.get((at, role), -1) >= budget:
            return None
        for edit, cost, then, after in edits(at, role):
            if cost + floor[then] <= budget:
                rest = search(then, after, budget - cost)
                if rest is not None:
                    return edit + rest
        failed[at, role] = budget
        return None

    for bound in count(floor[0]):
        found = search(0, before, bound)
        if found is not None:
            return bound, found


class Repair:
    """Takes a transcript's turns one by one; ``finish`` gives cost and edits."""

    def __init__(self):
        # The best way to each role so far: its cost, its rank among the edits
        # of these ways in ASCII order, and the edits as (earlier, last part).
        self.ways, self.turns = {"": (0, 0, None)}, []

    def add(self, turn: str) -> None:
        if len(self.turns) == PART:
            self._search(False)
        self.turns.append(turn)

    def _search(self, last: bool) -> None:
        turns, found = "".join(self.turns), {}
        for before, (cost, rank, path) in self.ways.items():
            kept = before or ("s" if "s" in turns.lower() else "")
            ends = [SOUND_ENDS] if last else [(x,) for x in dict.fromkeys((before, kept, "u", "a"))]
            for end in ends:
                more, edits = cheapest_edits(turns, before, end, last)
                way = (cost + more, rank, edits, path)
                if end not in found or way[:3] < found[end][:3]:
                    found[end] = way
        order = sorted(found, key=lambda end: found[end][1:3])
        self.ways = {end[0]: (found[end][0], order.index(end), (found[end][3], found[end][2])) for end in found}
        self.turns = []

    def finish(self) -> tuple[int, str]:
        self._search(True)
        (cost, _, path), parts = *self.ways.values(), []
        while path:
            path, edits = path
            parts.append(edits)
        return cost, "".join(reversed(parts))


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.repartition("key").sortWithinPartitions("key", "kind", "turn", "role", "text", "again")


def _named(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return df.select(F.col(key).alias("key"), F.lit(1).alias("kind"), F.col(turn).cast("long").alias("turn"),
                     F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def plan_repairs(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per transcript: its faults and the cheapest edits (``audit``).

    ``gaps`` counts the missing turn numbers. A turn is ``blank``, or a
    ``duplicate`` of an earlier one (both must go), or ``truncated`` if its text
    ends without a full stop, exclamation or question mark; the first that holds
    counts. ``illegal`` counts neighbours whose roles may not follow each other.
    Turns come by number, null first, then by role and text. A null role or text
    is an empty one; rows with a null key are one transcript.
    """
    earlier = Window.partitionBy("key", "role", "text").orderBy("turn")
    rows = _named(df, key, turn, role, text).withColumn("again", F.row_number().over(earlier) > 1)
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(trimmed == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(trimmed, -1, 1).isin(*SENTENCE_ENDS), "truncated").otherwise(""))
    faults = ("blank", "duplicate", "truncated")
    schema = StructType([StructField(key, df.schema[key].dataType)] + StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None

        def result() -> tuple:
            span = state["last"] - state["first"] + 1 - state["numbers"] if state["numbers"] else 0
            return (open_key, span, *(state[f] for f in faults), state["illegal"], *state["repair"].finish())

        def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

        kind = None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for own, number, initial, found in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or own != open_key:
                    if state is not None:
                        done.append(result())
                    open_key, state = own, {**dict.fromkeys(faults, 0), "illegal": 0, "numbers": 0, "first": None,
                                            "last": None, "role": None, "repair": Repair()}
                if number is not None and number != state["last"]:
                    state["numbers"] += 1
                    state["first"] = number if state["first"] is None else state["first"]
                    state["last"] = number
                if state["role"] is not None and state["role"] + initial not in ("su", "ua", "au"):
                    state["illegal"] += 1
                state["role"] = initial
                if found:
                    state[found] += 1
                mark = initial if initial in ("s", "u", "a") else "x"
                state["repair"].add("-" if found in faults[:2] else mark.upper() if found else mark)
            if done:
                yield table(done, kind)
        if state is not None:
            yield table([result()], kind)

    ship_package(df.sparkSession)
    return (_ordered(rows).select("key", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
            .mapInArrow(run, schema))


def repaired_turns(df: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(key, role, text): the turns of each transcript after the planned edits.

    The rows of a transcript lie together and in order within a partition.
    ``plans`` comes from the same turns; transcripts without a plan give no rows.
    """
    turns = _named(df, key, turn, role, text)
    audits = plans.select(F.col(key).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"))
    schema = StructType([StructField(key, df.schema[key].dataType), StructField("role", StringType()),
                         StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, audit, at, before = None, "", 0, ""

        def inserted() -> Iterator[tuple]:
            nonlocal at, before
            while at < len(audit) and audit[at] == INSERT:
                at, before = at + 1, FOLLOWS[before][-1]
                yield open_key, NAMES[before], ""

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for part in slices(batch, "text", 1 << 20):
                done = []
                for own, is_turn, name, said in zip(*(c.to_pylist() for c in part.columns)):
                    if not is_turn:
                        done += inserted()
                        open_key, audit, at, before = own, said, 0, ""
                        continue
                    done += inserted()
                    edit, at = audit[at], at + 1
                    if edit == REROLE:
                        name = NAMES[FOLLOWS[before][-1]]
                    if edit != DELETE:
                        before = name[:1]
                        done.append((own, name, said))
                if done:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*done), (kind, pa.string(), pa.string()))], names=schema.names)
        done = list(inserted())
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*done), (kind, pa.string(), pa.string()))], names=schema.names)

    both = turns.unionByName(audits).repartition("key").sortWithinPartitions("key", "kind", "turn", "role", "text")
    return both.select("key", "kind", "role", "text").mapInArrow(run, schema)


def digest_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, repaired_sha256) of transcripts as ``repaired_turns`` gives them:
    the digest of their ``role:text`` entries, joined by line breaks."""
    schema = StructType([turns.schema[key], StructField("repaired_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or own != open_key:
                    if digest is not None:
                        done.append((open_key, digest.hexdigest()))
                    open_key, digest = own, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (kind, pa.string()))],
                                                 names=schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_key], kind), pa.array([digest.hexdigest()])],
                                             names=schema.names)

    return turns.select(key, "role", "text").mapInArrow(run, schema)


def repair_report(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The plan of each transcript with a digest of the repaired one; that of
    the empty text where nothing is left."""
    path = fresh_folder(df.sparkSession, "chat_repair")
    plan_repairs(df, key, turn, role, text).write.parquet(path)
    plans = df.sparkSession.read.parquet(path)
    digests = digest_turns(repaired_turns(df, plans, key, turn, role, text), key).withColumnRenamed(key, "own")
    return (plans.join(digests, F.col(key).eqNullSafe(F.col("own")), "left").drop("own")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
