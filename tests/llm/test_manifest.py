import hashlib

import pytest
from pyspark.sql import functions as F

from tillflow.llm.manifest import folded, manifest, row_hash, siblings


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root over some nodes, and the siblings of each, joined from its level up."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(places):
            run, own = runs[place // fanout], place % fanout
            paths[leaf] += "".join(run[:own] + run[own + 1 :])
        nodes, places = [digest(*run) for run in runs], [place // fanout for place in places]
    return nodes[0], paths


def plain_manifest(rows, fanout: int):
    """{row: (leaf, subroot, root, siblings)} by hashing everything in one place."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r.tree is not None, (r.tree or "").encode(), r.position is not None, r.position or 0, r.leaf)):
        trees.setdefault(row.tree, []).append(row)
    inner = {tree: plain_tree([row.leaf for row in own], fanout) for tree, own in trees.items()}
    root, outer = plain_tree([subroot for subroot, _ in inner.values()], fanout)
    return {
        row.row: (row.leaf, inner[tree][0], root, inner[tree][1][i] + outer[t])
        for t, (tree, own) in enumerate(trees.items())
        for i, row in enumerate(own)
    }


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows in a large, some small and a null group, with a null position and equal positions."""
    sizes = {None: 3, "de": 1, "en": 90, "é": 5, "": 2, "z": 16}
    made = [(tree, i, f"{tree}{i}") for tree, n in sizes.items() for i in range(n)]
    made += [("en", None, "none"), ("en", 7, "seven"), ("en", 7, "also seven")]
    table = spark.createDataFrame(made, "tree string, position long, row string").repartition(5)
    return table.withColumn("leaf", row_hash("tree", "position", "row")).withColumn("node", F.lit(0))


@pytest.mark.parametrize(("fanout", "height"), [(2, 2), (3, 2), (2, 10)])
def test_manifest_equals_hashing_in_one_place(spark, rows, fanout, height):
    expected = plain_manifest(rows.collect(), fanout)
    found = manifest(spark, rows, fanout, height)
    changed = F.sha2("leaf", 256)
    found = found.withColumn("same", folded(F.col("leaf"), F.col("path")) == F.col("root"))
    found = found.withColumn("other", folded(changed, F.col("path")) == F.col("root"))
    got = found.select("row", "leaf", "subroot", "root", siblings(F.col("path")), "same", "other").collect()
    assert {row[0]: tuple(row[1:5]) for row in got} == expected
    assert len(got) == len(expected)
    assert all(row.same and not row.other for row in got)


def test_row_hash_frames_each_value(spark):
    row = spark.sql("select 12L a, 'é' b, cast(null as string) c, '' d").select(row_hash("a", "b", "c", "d")).first()
    assert row[0] == digest("2:12", "2:é", "-", "0:")


def test_repeated_rows_are_leaves_and_empty_tables_have_none(spark, rows):
    twice = rows.where("tree = 'z'").unionAll(rows.where("tree = 'z'"))
    assert manifest(spark, twice).count() == 32
    assert manifest(spark, rows.limit(0)).count() == 0
