"""Repair the structure of conversations with the cheapest edits, and say which.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Each turn is kept (K), given the role that is due (R) or deleted
(D), and turns without text can be inserted (I); the letters in order are the audit.
Of equally cheap audits the first in ASCII order wins.

Edits are found by dynamic programming over what the last turn so far is. Audits that
begin alike share that beginning as linked nodes, each with its ancestors at powers of
two and a rolling hash of all letters up to it. Two audits of equal cost are compared by
a search for where they part, and equal hashes are verified letter by letter.

Turns are sorted in ranges over all tasks. A stretch of one conversation gives the
cheapest edits for every way to enter and leave it, and stretches then combine like
single turns do, so a very long conversation is worked on in many places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.llm.columns import stored
from tillflow.llm.manifest import row_hash

WHITE = " \t\n\x0b\f\r"
# What the last turn so far is; as the role of a turn, 0 is any other role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ENDS = {NOTHING: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
SOUND, DELETED, TRUNCATED = range(3)
MODULUS, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edits:
    """An audit, as its last letters and a link to those before."""

    __slots__ = ("letters", "ancestors", "key")

    def __init__(self, before: Edits | None = None, letters: str = ""):
        self.letters, self.ancestors, self.key = letters, [], 0
        if before is not None:
            self.key = (before.key * BASE + int.from_bytes(letters.encode(), "big")) % MODULUS
            self.ancestors.append(before)
            while len(self.ancestors[-1].ancestors) >= len(self.ancestors):
                self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def parts(self) -> list[str]:
        """The letters of each node, from the first on."""
        found, node = [], self
        while node.ancestors:
            found.append(node.letters)
            node = node.ancestors[0]
        return found[::-1]


def first_difference(a: Edits, b: Edits) -> tuple[str, str]:
    """The letters of two audits of equally many nodes where they part, or twice nothing."""
    if a is b:
        return "", ""
    if a.key != b.key:
        for step in reversed(range(len(a.ancestors))):
            if step < len(a.ancestors) and a.ancestors[step].key != b.ancestors[step].key:
                a, b = a.ancestors[step], b.ancestors[step]
    # All before seems equal; another difference there would have to share its hash.
    parted = a.letters, b.letters
    while a is not b:
        if a.letters != b.letters:
            parted = a.letters, b.letters
        a, b = a.ancestors[0], b.ancestors[0]
    return parted


def advance(reached: dict[int, tuple[int, Edits]], moves: Iterable[tuple[int, int, int, str]]) -> dict:
    """The cheapest audit for each last turn after one of the ``moves``: (from, to, cost, letters).

    No letters of a move begin those of another, so audits part where they first differ.
    """
    found: dict[int, tuple[int, Edits, str]] = {}
    for start, end, cost, letters in moves:
        if start not in reached:
            continue
        before, edits = reached[start]
        cost += before
        if end in found and cost == found[end][0]:
            own, other = first_difference(edits, found[end][1])
            better = (own, letters) < (other, found[end][2])
        else:
            better = end not in found or cost < found[end][0]
        if better:
            found[end] = cost, edits, letters
    return {end: (cost, Edits(edits, letters)) for end, (cost, edits, letters) in found.items()}


@lru_cache(maxsize=64)
def turn_moves(role: int, fault: int, costs: Costs) -> list[tuple[int, int, int, str]]:
    """What can be done with one turn, and with turns inserted before it."""
    moves = [(last, last, costs.delete, "D") for last in range(4)]
    if fault == DELETED:
        return moves
    for start in range(4):
        last, cost, letters = start, costs.truncated if fault == TRUNCATED else 0, ""
        for _ in range(3):
            if role == DUE[last] or (role == SYSTEM and last == NOTHING):
                moves.append((start, role, cost, letters + "K"))
            if role != DUE[last]:
                moves.append((start, DUE[last], cost + costs.rerole, letters + "R"))
            last, cost, letters = DUE[last], cost + costs.insert, letters + "I"
    return moves


def cheapest(reached: dict[int, tuple[int, Edits]], costs: Costs) -> tuple[int, list[str]]:
    """Cost and letters, node by node, of the best audit that ends a repaired conversation."""
    ends = advance(reached, [(last, NOTHING, n * costs.insert, "I" * n + "\n") for last, n in ENDS.items()])
    cost, edits = ends[NOTHING]
    *parts, closing = edits.parts()
    if parts:
        parts[-1] += closing.rstrip("\n")
    return cost, parts


STRETCH = (
    "place long, first int, last int, low long, high long, turns long, "
    "blank long, duplicate long, truncated long, illegal long, "
    "moves array<struct<start: int, stop: int, cost: long, letters: string>>"
)
AUDIT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "written long, parts array<struct<place: long, before: long, letters: string>>"
)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _checked(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns in order, numbered by ``place``, and the role and first fault of each."""
    order = ["conv_id", "turn", "role"]
    ranges = turns.select(*order, "text").repartitionByRange(*order, F.left("text", F.lit(64)))
    rows = ranges.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id())
    rows = stored(spark, rows, "conversation-turns")
    initial, ending = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    marked = rows.select(
        "conv_id", "turn", "place", role.alias("role"), F.coalesce(ending, F.lit("")).alias("ending"),
        row_hash("role", "text").alias("content"),
    )
    first = marked.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(1).alias("new"))
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    return rows, marked.join(first, "place", "left").select("conv_id", "turn", "place", "role", fault.alias("fault"))


def _stretches(checked: DataFrame, costs: Costs) -> DataFrame:
    """Each stretch of consecutive turns of one conversation, with its cheapest edits."""
    schema = T.StructType([checked.schema["conv_id"], *T.StructType.fromDDL(STRETCH)])
    faults = {None: SOUND, "blank": DELETED, "duplicate": DELETED, "truncated": TRUNCATED}

    def stretch(rows: list[tuple]) -> tuple:
        roles, found = [row[3] for row in rows], [row[4] for row in rows]
        turns = [row[1] for row in rows if row[1] is not None]
        moves = []
        for start in range(4):
            reached = {start: (0, Edits())}
            for role, fault in zip(roles, found, strict=True):
                reached = advance(reached, turn_moves(role, faults[fault], costs))
            moves += [(start, end, cost, "".join(edits.parts())) for end, (cost, edits) in reached.items()]
        return (
            rows[0][0], rows[0][2], roles[0], roles[-1], min(turns, default=None), max(turns, default=None), len(set(turns)),
            *[found.count(fault) for fault in ("blank", "duplicate", "truncated")],
            sum(pair not in LEGAL for pair in zip(roles, roles[1:], strict=False)), moves,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns], strict=True)
            # Places run on within a stretch.
            groups = groupby(enumerate(rows), lambda item: (item[1][0], item[1][2] - item[0]))
            yield _batch([stretch([row for _, row in group]) for _, group in groups], schema)

    return checked.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = to_arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    arrays = []
    for values, field in zip(columns, kinds, strict=True):
        if pa.types.is_list(field.type) and pa.types.is_struct(field.type.value_type):
            names = [own.name for own in field.type.value_type]
            values = [[dict(zip(names, item, strict=True)) for item in value] for value in values]
        arrays.append(pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=kinds)


def audit(spark: SparkSession, checked: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation from the stretches of its turns."""
    stretches = _stretches(checked, costs)
    schema = T.StructType([checked.schema["conv_id"], *T.StructType.fromDDL(AUDIT)])

    def combined(conv_id, stretches: Iterable[tuple]) -> tuple:
        reached, places, last, high, distinct, low = {NOTHING: (0, Edits())}, [], None, None, 0, None
        totals = [0, 0, 0, 0]
        for _, place, first, end, least, most, turns, *counts, moves in stretches:
            places.append(place)
            reached = advance(reached, [tuple(move.values()) for move in moves])
            totals = [a + b for a, b in zip(totals, counts, strict=True)]
            totals[3] += last is not None and (last, first) not in LEGAL
            distinct += turns - (least is not None and least == high)
            last, low, high = end, least if low is None else low, high if most is None else most
        cost, letters = cheapest(reached, costs)
        parts, written = [], 0
        for place, own in zip(places, letters, strict=True):
            parts.append((place, written, own))
            written += len(own) - own.count("D")
        gaps = 0 if low is None else high - low + 1 - distinct
        return (conv_id, gaps, *totals, cost, "".join(letters), written, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        done = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            done.append(combined(conv_id, own))
            if len(done) == 1000:
                yield _batch(done, schema)
                done = []
        yield _batch(done, schema)

    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def repair(spark: SparkSession, turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """The audit of each conversation, and the repaired turns.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Turns
    are taken by ``turn``, nulls first; equal ones by role and text. A role counts by
    its initial; a null role has none.

    Audits: conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns by
    first fault: no text; role and text seen before; no closing mark), illegal (neighbours
    that can't follow each other), cost, audit. Repaired turns: conv_id, position (from 0),
    edit, role, text. A null conv_id is a conversation too; an empty table gives no rows.
    """
    rows, checked = _checked(spark, turns)
    audits = stored(spark, audit(spark, checked, costs), "conversation-audits")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("position long, place long, edit string, due int")])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, total, part in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                position, place, last = part["before"], part["place"], part["place"] + len(part["letters"].replace("I", "")) - 1
                for edit in part["letters"]:
                    if edit != "D":
                        # Users and assistants take turns up to the end; an odd one out is the system's.
                        found.append((conv_id, position, min(place, last), edit, ASSISTANT if (total - position) % 2 else USER))
                        position += 1
                    place += edit != "I"
            yield _batch(found, schema)

    edits = audits.select("conv_id", "written", F.explode("parts")).mapInArrow(written, schema)
    inserted, kept = F.col("edit") == "I", F.col("edit") == "K"
    repaired = edits.join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "position", "edit",
        F.when(kept, F.col("role")).when(F.col("due") == USER, "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return audits.drop("written", "parts"), repaired
