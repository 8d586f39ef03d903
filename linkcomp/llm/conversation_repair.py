"""Repairing the order of roles in conversations, at the least cost.

A conversation should open with the system or the user, after which user and assistant
take turns, the assistant last. Each row can be kept, given the other role or deleted,
and an empty turn can be put in anywhere. All ways to do so form a lattice, whose places
are the rows taken so far and the last role written. The cheapest way through is searched
from both ends at once: two heaps grow towards each other until no cheaper or equally
cheap crossing can come, and of all crossings the first in alphabetical order is taken.

A conversation is repaired in one piece in one task. A very long one is cut into parts:
each part is solved for every role it may begin and end with, which leaves a few short
strings to choose from, and its rows are never gathered.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkcomp.workspace import fresh_work_dir

#: Turns and characters of a conversation from which it is taken in parts of that size.
PART_TURNS, PART_CHARS = 1000, 8 << 20

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Cost of leaving a turn in that breaks off.
UNFINISHED = 1
#: The roles that may follow each role; nothing comes before the first. Roles go by their initials.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
LEADERS = {r: [before for before, after in FOLLOWERS.items() if r in after] for r in "sua"} | {"": []}
#: What a conversation may end with.
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = "array<struct<role:string,text:string>>"
_REPAIRED = ", ".join(f"{c} bigint" for c in COUNTS) + f", audit string, turns {_TURNS}"

# A row of the lattice: its role's initial, whether it must go, whether it breaks off.
Fact = tuple[str, bool, bool]


def _steps(rows: Sequence[Fact], at: int, role: str, ahead: bool) -> Iterator[tuple[int, str, int, str]]:
    """``(cost, edit, rows taken, last role)`` of all edits that leave a place, or that lead to it."""
    roles = FOLLOWERS[role] if ahead else LEADERS[role]
    for other in roles:
        if (other if ahead else role) != "s":
            yield COST[INSERT], INSERT, at, other
    row = at if ahead else at - 1
    if not 0 <= row < len(rows):
        return
    there = at + 1 if ahead else at - 1
    initial, must_go, unfinished = rows[row]
    yield COST[DELETE], DELETE, there, role
    if not must_go:
        for other in roles:
            written = other if ahead else role
            if written == initial:
                yield COST[KEEP] + UNFINISHED * unfinished, KEEP, there, other
            elif written in NAMES:
                yield COST[REROLE] + UNFINISHED * unfinished, REROLE, there, other


@lru_cache(10_000)
def cheapest_edits(rows: tuple[Fact, ...], before: str = "", ends: tuple[str, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair between the role ``before`` the rows and one of
    ``ends``, the alphabetically first of equals. None if there is none."""
    # Best cost and edits of each place so far, from the front and from the back. Edits that
    # cost nothing always take a row, so at equal cost the places nearer to the own end
    # come first and are final when they are reached.
    best = [{(0, before): (0, "")}, {(len(rows), role): (0, "") for role in ends}]
    heaps = [[(0, 0, before)], [(0, -len(rows), role) for role in ends]]
    heapify(heaps[1])
    done: list[set] = [set(), set()]
    total = 0 if (0, before) in best[1] else math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= total:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, at, role = heappop(heaps[back])
        place = abs(at), role
        if place in done[back]:
            continue
        done[back].add(place)
        edits = best[back][place][1]
        for step, edit, there, other in _steps(rows, *place, not back):
            found = cost + step, edit + edits if back else edits + edit
            if (there, other) not in best[back] or found < best[back][there, other]:
                best[back][there, other] = found
                heappush(heaps[back], (found[0], -there if back else there, other))
                if (there, other) in best[not back]:
                    total = min(total, found[0] + best[not back][there, other][0])
    front, behind = best
    return min(((front[p][0] + behind[p][0], front[p][1] + behind[p][1]) for p in front.keys() & behind.keys()), default=None)


def edited(turns: Sequence[tuple[str, str]], edits: str, before: str = "") -> list[dict]:
    """The turns after their edits."""
    out, rows, last = [], iter(turns), before
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NAMES[FOLLOWERS[last][-1]]
        out.append({"role": role, "text": text})
        last = role[:1]
    return out


class Part:
    """Consecutive rows of one conversation, with what was counted in them."""

    def __init__(self, before: Part | None = None):
        self.turns: list[tuple[str, str]] = []
        self.facts: list[Fact] = []
        self.counts = dict.fromkeys(COUNTS, 0)
        self.n_chars = 0
        self.first_turn = None
        self.last_turn, self.last_role = (before.last_turn, before.last_role) if before else (None, None)

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        end = text.rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if turn is not None:
            if self.last_turn is not None:
                self.counts["gaps"] += max(0, turn - self.last_turn - 1)
            elif self.first_turn is None:
                self.first_turn = turn
            self.last_turn = turn
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]
        self.turns.append((role, text))
        self.facts.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        self.n_chars += len(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows, each led by its size in characters, as batches of moderate size."""
    made, held, size = to_arrow_schema(schema), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), made)], names=schema.names)

    for n_chars, *row in rows:
        held.append(row)
        size += n_chars + 100
        if size > PART_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _repair_whole(schema: T.StructType):
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            part, seen = Part(), set()
            for _, turn, role, text in rows:
                part.add(turn, role, text, (role, text) in seen)
                seen.add((role, text))
            part.counts["cost"], audit = cheapest_edits(tuple(part.facts))
            yield part.n_chars, conv, 0, *part.counts.values(), audit, edited(part.turns, audit)
    return lambda batches: _batches(repaired(batches), schema)


_WAYS = "array<struct<before:string,end:string,cost:bigint,edits:string>>"


def _solve_parts(schema: T.StructType, most_turns: int):
    """Parts of long conversations with their ways through, by the roles around them."""
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = TaskContext.get().partitionId() << 32  # partitions follow the order of the rows

        def row(conv, opens, part):
            ways = [{"before": a, "end": b, "cost": way[0], "edits": way[1]} for a in FOLLOWERS for b in FOLLOWERS
                    if (way := cheapest_edits(tuple(part.facts), a, (b,)))]
            turns = [{"role": role, "text": text} for role, text in part.turns]
            return (part.n_chars, conv, place, *part.counts.values(), part.turns[0][0][:1] if opens else None,
                    part.last_role, part.first_turn, part.last_turn, ways, turns)

        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            part, opens, last = Part(), True, None
            for _, turn, role, text, later in rows:
                if len(part.turns) == most_turns or part.n_chars > PART_CHARS:
                    yield row(conv, opens, part)
                    part, opens, place = Part(part), False, place + 1
                # Copies within a turn follow each other.
                part.add(turn, role, text, later or (turn, role, text) == last)
                last = turn, role, text
            yield row(conv, opens, part)
            place += 1
    return lambda batches: _batches(solved(batches), schema)


def _choose_ways(schema: T.StructType):
    """For each part of a conversation, the way that is part of the cheapest repair of all."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            best, steps, before = {"": (0, "")}, [], (None, None)
            for _, place, first_role, last_role, first_turn, last_turn, ways in rows:
                found = {}
                for way in ways:
                    if way["before"] in best:
                        cost, edits = best[way["before"]]
                        total = cost + way["cost"], edits + way["edits"]
                        if way["end"] not in found or total < found[way["end"]][0]:
                            found[way["end"]] = total, way
                best = {end: total for end, (total, _) in found.items()}
                # What lies between two partitions, where neither part could see the other: only
                # the first turn and role that a partition has of a conversation are given.
                gap = max(0, first_turn - before[1] - 1) if None not in (first_turn, before[1]) else 0
                clash = None not in (first_role, before[0]) and before[0] + first_role not in ("su", "ua", "au")
                steps.append((place, gap, int(clash), {end: way for end, (_, way) in found.items()}))
                before = last_role, last_turn if last_turn is not None else before[1]
            end = min((total, end) for end, total in best.items() if end in ENDS)[1]
            for place, gap, clash, ways in reversed(steps):
                way = ways[end]
                yield len(way["edits"]), conv, place, gap, clash, way["cost"], way["edits"], way["before"]
                end = way["before"]
    return lambda batches: _batches(chosen(batches), schema)


def _schema(conv: T.StructField, columns: str) -> T.StructType:
    return T.StructType([conv, *T.StructType.fromDDL(columns).fields])


def repaired_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text", part_turns: int = PART_TURNS, work_dir: str | None = None) -> DataFrame:
    """``conv_id, part, gaps, blank, duplicate, truncated, illegal, cost, audit, turns``: every
    conversation repaired.

    Rows are taken by turn, those without one first, then by role and text. The first
    fault of a row counts: ``blank`` (no text), ``duplicate`` (an earlier row has its role
    and text) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are numbers
    missing between turns, ``illegal`` are neighbours whose roles don't follow each other,
    ``audit`` has the initial of each edit in order, and ``turns`` is what was written.

    A conversation of over ``part_turns`` turns has several rows, ordered by ``part``: their
    counts add up, and audits and turns follow each other. A NULL role or text counts as
    empty, and so does a role that is none of the three when roles are checked. Rows without a
    ``conv_id`` are one conversation. Repeated rows are duplicates. No rows give no conversation.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    conv = rows.schema["conv"]
    sizes = rows.groupBy("conv").agg(F.count(F.lit(1)).alias("n"), F.sum(F.char_length("text").cast("bigint")).alias("chars"))
    is_long = (F.col("n") > part_turns) | ((F.col("chars") > PART_CHARS) & (F.col("n") > 1))
    work_dir = fresh_work_dir(spark, "conversations", work_dir)
    sizes.where(is_long).select(F.col("conv").alias("long_conv")).write.parquet(f"{work_dir}/long")
    long = spark.read.parquet(f"{work_dir}/long")

    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    schema = _schema(conv, "part bigint, " + _REPAIRED)
    named = [F.col("conv").alias(conv_id), *schema.names[1:]]
    if long.isEmpty():
        return rows.repartition("conv").sortWithinPartitions(*order).mapInArrow(_repair_whole(schema), schema).select(*named)

    same = F.col("conv").eqNullSafe(F.col("long_conv"))
    whole = rows.join(long, same, "left_anti").repartition("conv").sortWithinPartitions(*order) \
        .mapInArrow(_repair_whole(schema), schema)

    hashed = rows.join(long, same, "left_semi").withColumn("message", F.struct("conv", "role", F.sha2("text", 256)))
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = hashed.groupBy("message").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = hashed.join(repeated, "message", "left").select(
        "conv", "turn", "role", "text", F.coalesce(when > F.col("first"), F.lit(False)).alias("later"))
    solved = _schema(conv, "part bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) +
                     f", first_role string, last_role string, first_turn bigint, last_turn bigint, ways {_WAYS}, turns {_TURNS}")
    marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_solve_parts(solved, part_turns), solved) \
        .write.parquet(f"{work_dir}/parts")
    parts = spark.read.parquet(f"{work_dir}/parts")
    choice = _schema(conv, "part bigint, gap bigint, clash bigint, way_cost bigint, audit string, before string")
    chosen = parts.select("conv", "part", "first_role", "last_role", "first_turn", "last_turn", "ways") \
        .repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(_choose_ways(choice), choice)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((sum(len(t["text"]) for t in turns), *rest, audit,
                          edited([(t["role"], t["text"]) for t in turns], audit, before))
                         for *rest, audit, turns, before in _rows(batches)), schema)

    # A part's place is its own, whatever the conversation.
    in_parts = parts.join(chosen.drop("conv"), "part").select(
        "conv", "part", (F.col("gaps") + F.col("gap")).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("clash")).alias("illegal"), F.col("way_cost").alias("cost"), "audit", "turns", "before")
    return whole.unionByName(in_parts.mapInArrow(edit, schema)).select(*named)


def conversation_reports(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, sha256``: one row for each
    conversation of :func:`repaired_conversations`. ``sha256`` is that of its repaired turns,
    ``role:text`` joined by newlines; it is computed as the parts come by, in order."""
    rows = repaired.select(F.col(conv_id).alias("conv"), "part", *COUNTS, "audit", "turns")
    schema = _schema(rows.schema["conv"], ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, sha256 string")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, parts in groupby(_rows(batches), key=lambda r: r[0]):
            counts, audits, digest, between = [0] * len(COUNTS), [], hashlib.sha256(), ""
            for _, _, *found, audit, turns in parts:
                counts = [a + b for a, b in zip(counts, found)]
                audits.append(audit)
                for t in turns:
                    digest.update(f"{between}{t['role']}:{t['text']}".encode("utf-8", "surrogatepass"))
                    between = "\n"
            yield sum(map(len, audits)), conv, *counts, "".join(audits), digest.hexdigest()

    return rows.repartition("conv").sortWithinPartitions("conv", "part") \
        .mapInArrow(lambda batches: _batches(summed(batches), schema), schema).withColumnRenamed("conv", conv_id)
