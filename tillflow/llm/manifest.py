"""A manifest that proves for every row of a dataset that it is unchanged.

Each row has a hash, its leaf. In each group the leaves form a Merkle tree: in the
order of the rows, every ``fanout`` consecutive nodes hash to one of the next level,
until one is left, the group's subroot. The subroots, ordered by group, form one more
tree with the root of the dataset. A row's path holds, level by level, what stands
left and right of it among the nodes hashed with it; with that, a row alone gives
the root again, or shows that it was changed.

Trees are built in aligned blocks of ``fanout ** height`` nodes. A block keeps each
level as one string of concatenated digests: fixed-width substrings hash to the next
level, and those beside a node are its part of the path. The nodes that the blocks
end in form blocks again. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import stored

DIGEST = 64


def row_hash(*columns: str) -> Column:
    """The leaf of a row: the hash of its values, each with its length in bytes; a null is a dash."""

    def framed(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one string, from the leaf's level up."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), "")


def manifest(spark: SparkSession, rows: DataFrame, fanout: int = 2, height: int = 10) -> DataFrame:
    """(row, leaf, subroot, root, path) for every row.

    ``rows`` has the columns ``tree`` (the group's name; null is a group of its own,
    ordered first), ``position`` (orders the rows of a group, nulls first), ``leaf``
    and ``row`` (what to hand through, such as the row's id, of any type with an
    order); others are ignored. Rows of one position are ordered by leaf, and
    repeated rows are leaves of their own. An empty table has no rows.
    """
    trees = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    leaves = rows.select(trees.alias("tree"), "position", F.col("leaf").alias("node"), "row")
    groups, tops = _ascend(spark, _numbered(spark, leaves), fanout, height)
    subroots = tops.select(
        F.lit("").alias("tree"), F.col("tree").alias("position"), "node", F.struct("tree", "block").alias("row")
    )
    whole, top = _ascend(spark, _numbered(spark, subroots), fanout, height)

    members = top.select(
        F.struct("tree", "block").alias("row"),
        "node",
        F.col("node").alias("subroot"),
        F.col("node").alias("root"),
        F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"),
    )
    for layer in reversed(whole):
        members = _descend(layer, members, fanout, height)
    members = members.withColumn("subroot", F.col("node"))
    for layer in reversed(groups):
        members = _descend(layer, members, fanout, height)
    return members.select("row", F.col("node").alias("leaf"), "subroot", "root", "path")


def _numbered(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """(tree, i, n, node, row): each node's place in its tree, and the tree's size.

    Nodes are sorted in ranges, so that a large tree spreads over all tasks; only
    the count of each tree in each range is summed up.
    """
    order = [F.col("tree"), F.col("position").asc_nulls_first(), F.col("node")]
    ranges = stored(spark, nodes, "manifest-nodes").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = ranges.select("tree", "node", "row", F.monotonically_increasing_id().alias("place"))
    ranges = stored(spark, ranges, "manifest-order").withColumn("task", F.shiftright("place", 33))
    counts = ranges.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    until = F.sum("here").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shifts = counts.select(
        "tree", "task", (until - F.col("here") - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n")
    )
    return ranges.join(stored(spark, shifts, "manifest-shifts"), ["tree", "task"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("i"), "n", "node", "row"
    )


def _ascend(spark: SparkSession, nodes: DataFrame, fanout: int, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each layer, lowest first, and (tree, block, node) with the root of each tree."""
    layers, size = [], fanout**height
    while True:
        blocks = nodes.groupBy("tree", "n", F.expr(f"i div {size}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("i", "node", "row"))).alias("members")
        )
        layers.append(stored(spark, blocks, "manifest-blocks"))
        tops = layers[-1].select("tree", "n", "block", F.element_at(_levels(fanout, height), -1).cast("string").alias("node"))
        if (layers[-1].agg(F.max("n")).first()[0] or 0) <= size:
            return layers, tops
        row = F.struct("tree", "block").alias("row")
        nodes = tops.select("tree", F.col("block").alias("i"), F.expr(f"(n - 1) div {size} + 1").alias("n"), "node", row)


def _levels(fanout: int, height: int) -> Column:
    """A block's levels from its members up, each one string of digests, as bytes.

    A tree that fits in the block ends with its root, others after ``height`` levels.
    """
    width = fanout * DIGEST

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
        hashed = F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256))
        return F.array_join(hashed, "").cast("binary")

    steps = F.filter(F.array(*[F.lit(fanout**step) for step in range(height)]), lambda nodes: nodes < F.col("n"))
    members = F.array(F.array_join("members.node", "").cast("binary"))
    return F.aggregate(steps, members, lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _descend(layer: DataFrame, above: DataFrame, fanout: int, height: int) -> DataFrame:
    """The members of a layer's blocks, each with its path through the block and on to the root."""

    def part(level: Column, start: Column, nodes: Column) -> Column:
        return F.substring(level, start * DIGEST + 1, nodes * DIGEST).cast("string")

    def sides(level: Column, place: Column) -> Column:
        run = place - place % fanout
        return F.struct(
            part(level, run, place - run).alias("left"), part(level, place + 1, run + fanout - 1 - place).alias("right")
        )

    def path(levels: Column, member: Column) -> Column:
        # The last level is the node that the block ends in; it has no siblings here.
        below = F.slice(levels, F.lit(1), F.size(levels) - 1)
        first = (member["i"] % fanout**height).cast("int")
        return F.transform(below, lambda level, step: sides(level, F.floor(first / F.pow(F.lit(fanout), step)).cast("int")))

    def found(levels: Column) -> Column:
        return F.transform(
            "members",
            lambda m: F.struct(m["row"].alias("row"), m["node"].alias("node"), F.concat(path(levels, m), "upper").alias("path")),
        )

    keys = above.select("row.tree", "row.block", "subroot", "root", F.col("path").alias("upper"))
    # The one-element array binds the levels, so that they are hashed once for all members.
    members = F.element_at(F.transform(F.array(_levels(fanout, height)), found), 1)
    return layer.join(keys, ["tree", "block"]).select("subroot", "root", F.inline(members)).select(
        "row", "node", "subroot", "root", "path"
    )
