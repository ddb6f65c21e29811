import itertools
import random
import re

import pytest

from tillflow.llm import conversation_repair as repairs
from tillflow.llm.conversation_repair import Costs, Edits, first_difference, repair

SHAPE = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, costs):
    """(cost, audit, repaired turns) of every way to repair a short conversation, with up to two inserts a gap."""
    seen, choices = set(), []
    for role, text in turns:
        blank = not text.strip(repairs.WHITE)
        options = [("D", costs.delete, [])]
        if not blank and (role, text) not in seen:
            extra = 0 if text.strip(repairs.WHITE)[-1] in ".!?" else costs.truncated
            options += [("K", extra, [(role, text)])]
            options += [("R", extra + costs.rerole, [(other, text)]) for other in ("user", "assistant")]
        seen.add((role, text))
        choices += [None, options]
    fill = [("", 0, [])]
    for n in (1, 2):
        fill += [("I" * n, n * costs.insert, [(r, "") for r in roles]) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [own or fill for own in [*choices, None]]
    for chosen in itertools.product(*choices):
        made = [turn for *_, turns in chosen for turn in turns]
        if SHAPE.fullmatch("".join((role or " ")[0] for role, _ in made)):
            yield sum(cost for _, cost, _ in chosen), "".join(letters for letters, *_ in chosen), made


# Invented chat turns, some damaged on purpose.
ROLES, TEXTS = ["user", "assistant", "system", None, "tool"], ["Yes.", "No!", " \n", "", "and then", "Why?  ", "x. "]


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2)])
def test_repairs_equal_the_first_of_the_cheapest(spark, costs):
    draw, turns = random.Random(5), {}
    for conv in range(80):
        turns[conv] = [(draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(1, 3))]
    rows = [(conv, n, role, text, "x") for conv, own in turns.items() for n, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    audits, repaired = repair(spark, table, costs)
    made = {conv: [] for conv in turns}
    for row in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        assert row.position == len(made[row.conv_id])
        made[row.conv_id].append((row.role, row.text))
    found = {row.conv_id: row for row in audits.collect()}
    assert found.keys() == turns.keys()
    for conv, own in turns.items():
        cost, audit, result = min(all_repairs(own, costs), key=lambda r: r[:2])
        assert (found[conv].cost, found[conv].audit, made[conv]) == (cost, audit, result), own


def test_long_conversations_are_repaired_in_stretches(spark):
    draw = random.Random(1)
    own = [(i, draw.choice(["user", "assistant", "user", "system"]), f"{i % 400}{draw.choice('.. ,')}") for i in range(1500)]
    table = spark.createDataFrame([(1, *row) for row in own], "conv_id long, turn long, role string, text string")
    whole = repair(spark, table.coalesce(1))[0].first()
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        audits, repaired = repair(spark, table.repartition(8))
        assert audits.first() == whole
        roles = "".join(row.role[0] for row in repaired.orderBy("position").collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert SHAPE.fullmatch(roles)
    assert whole.duplicate > 0 and whole.truncated > 0 and whole.gaps == 0


def test_counts_and_odd_rows(spark):
    # Made-up turns with null keys, repeated rows and missing turn numbers.
    rows = [
        (1, None, "user", "a."), (1, 3, "user", "a."), (1, 3, "user", "a."), (1, 7, "assistant", None), (1, 8, None, "b"),
        (None, None, "user", "q?"), (None, None, None, None),
    ]
    audits, repaired = repair(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: row[1:] for row in audits.collect()}
    assert found[1] == (3, 1, 2, 1, 3, 10, "DDDDD")
    assert found[None] == (0, 1, 0, 0, 1, 4, "DD")
    assert repaired.count() == 0
    assert repair(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))[0].count() == 0


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(repairs, "BASE", 0)
    a = b = Edits()
    for own, other in ["KK", "DR", "KK", "DD"]:
        a, b = Edits(a, own), Edits(b, other)
    assert a.key == b.key
    assert first_difference(a, b) == ("D", "R")
