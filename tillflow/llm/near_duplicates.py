"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function gives every shingle a number; a document's sketch is its
``SKETCH`` smallest. Inverted lists of the retained values bring together the
documents that overlap, the sketch of their union estimates the similarity, and
the full sets confirm every link.

Two documents that are similar enough share many retained values, so each needs
listing only under its rarest few: values that most documents hold never bring
documents together. Lists are cut into blocks, and one task compares two blocks
at a time, so a document's data is sent once per block and not once per pair.
In long lists all are first compared with a few leaders; what these links
already connect needs no more comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillflow.llm.columns import add_columns, own_names, slices, stored
from tillflow.llm.components import components

SKETCH = 64
# Two sets of similarity 0.8 share fewer of 64 retained values about once in 50 million times.
SHARED = 32
LEADERS = 4
LONG = 128  # documents
BLOCK = 1024  # documents
BLOCK_NUMBERS = 4 << 20
SLOTS = 4096


class ShingleSets:
    """Sorted 64-bit numbers of a text's distinct word shingles.

    Hashing a word again takes less time than looking it up, and no memory.
    """

    def __init__(self, words: int):
        self.words = words

    def of(self, text: str | None) -> np.ndarray:
        """Words end at ASCII white space; A-Z count as a-z; a shorter text is one shingle."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        numbers = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        mixed = np.full(len(numbers) - width + 1, width, np.uint64)
        for at in range(width):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + numbers[at : at + len(mixed)]
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ mixed >> np.uint64(32))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (null without words) and sketch of each row."""

    def prepare():
        sets = ShingleSets(words)

        def compute(texts: list) -> list[pa.Array]:
            found = [sets.of(text) for text in texts]
            return [
                pa.array([len(own) for own in found], pa.int64()),
                pa.array([xxh3_128_digest(own.tobytes()) if len(own) else None for own in found], pa.binary()),
                pa.array([own[:SKETCH].view(np.int64) for own in found], pa.list_(pa.int64())),
            ]

        return compute

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ]
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    return add_columns(texts, ["text"], fields, prepare).drop("text")


def rare_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """value, node: each node under its rarest retained values, as many as a similar node can't all lack.

    Lists are split by the size of the sets, since similar sets differ little in
    size; each node enters its own size class and the next.
    """
    entries = nodes.select("node", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(lists, "value").groupBy("node", "n_shingles", "held").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values")
    )
    # A set smaller than the sketch shares at least three quarters of it with any similar set.
    least = F.when(F.col("held") < SKETCH, F.ceil(F.col("held") * 0.75)).otherwise(SHARED)
    alone = F.col("held") - F.size("values")
    wanted = F.greatest(F.lit(0), F.col("held") - least + 1 - alone).cast("int")
    size = F.floor(F.log("n_shingles") / log(100 / percent))
    rare = shared.select("node", size.alias("size"), F.explode(F.slice("values", F.lit(1), wanted)).alias("v"))
    classes = F.explode(F.array("size", F.col("size") + 1)).alias("size")
    return rare.select("node", "v.value", classes).select(F.xxhash64("value", "size").alias("value"), "node")


def shingle_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full sets of the nodes, from one text of each: node, numbers."""

    def prepare():
        sets = ShingleSets(words)
        return lambda texts: [pa.array([sets.of(text).tobytes() for text in texts], pa.binary())]

    texts = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    wanted = texts.join(nodes.select("node", "text_key"), "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return add_columns(wanted, ["text"], [T.StructField("numbers", T.BinaryType())], prepare).drop("text")


def _estimate() -> Column:
    """Values that both sketches hold among the smallest of their union."""
    union = F.sort_array(F.array_union("sketch_a", "sketch_b"))
    return F.size(F.array_intersect(F.slice(union, 1, SKETCH), F.array_intersect("sketch_a", "sketch_b")))


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow ``percent`` of their union in common."""
    for side in "ab":
        own = nodes.select(
            F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}")
        )
        pairs = pairs.join(own, side)
    likely = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    # Sketches of small sets are the full sets.
    common = F.size(F.array_intersect("sketch_a", "sketch_b"))
    similar = 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)
    small = F.greatest("n_a", "n_b") <= SKETCH
    return likely.where(F.when(small, similar).otherwise(_estimate() >= SHARED)).select("a", "b")


def confirmed(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    for side in "ab":
        likely = likely.join(sets.select(F.col("node").alias(side), F.col("numbers").alias(f"set_{side}")), side)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            both = zip(_arrays(batch.column(2)), _arrays(batch.column(3)), strict=True)
            linked = [_match(first, second, percent) for first, second in both]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return likely.select("a", "b", "set_a", "set_b").mapInArrow(check, likely.select("a", "b").schema)


def _grouped(lists: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Lists with each node's present group, without those that one group fills and those that repeat another."""
    own = lists.withColumn("root", F.col("node")) if roots is None else lists.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    # Two hashes of all its nodes stand for a list.
    content = [F.expr(f"bit_xor(xxhash64(node, {i}))").alias(f"hash_{i}") for i in range(2)]
    open_lists = own.groupBy("value").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), *content
    )
    open_lists = open_lists.where("low <> high").groupBy("n", "hash_0", "hash_1").agg(F.min("value").alias("value"))
    return own.join(open_lists.select("value"), "value")


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """Each row's 64-bit numbers, from lists or from bytes."""
    if pa.types.is_list(column.type):
        flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        return [flat[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]
    return [np.frombuffer(row, np.uint64) for row in column.to_pylist()]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows that agree in the first column."""
    rest, last = [], None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            if rest and keys[start] != last:
                yield pa.concat_batches(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(batch.slice(start, end - start))
            last = keys[start]
    if rest:
        yield pa.concat_batches(rest)


def _may_match(first: np.ndarray, second: np.ndarray, largest: int, percent: int) -> bool:
    """Whether the sketch of the union allows ``percent`` of the union in common; exact for small sets."""
    if largest <= SKETCH:
        return _match(first, second, percent)
    union = np.concatenate([first[:SKETCH], second[:SKETCH]])
    union.sort()
    same = union[1:] == union[:-1]
    rank = np.arange(2, len(union) + 1) - np.cumsum(same)
    return np.count_nonzero(same & (rank <= SKETCH)) >= SHARED


def _match(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    union = np.concatenate([first, second])
    union.sort(kind="stable")
    common = int(np.count_nonzero(union[1:] == union[:-1]))
    return 100 * common >= percent * (len(union) - common)


def _overlaps(numbers: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """For each chosen row, whether its sketch and each other one share enough values; a few more are marked."""
    if len(numbers) <= 4:
        return np.ones((len(chosen), len(numbers)), bool)
    sizes = np.array([min(len(own), SKETCH) for own in numbers])
    _, codes = np.unique(np.concatenate([own[:SKETCH] for own in numbers]), return_inverse=True)
    # Values that meet in a slot can only add to a pair's count.
    places = np.repeat(np.arange(len(numbers)), sizes) * SLOTS + codes % SLOTS
    held = np.bincount(places, minlength=len(numbers) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
    # Three quarters of a small set, or as many values as two long sketches share.
    return held[chosen] @ held.T >= np.minimum(SHARED, np.ceil(sizes * 0.75))[chosen, None]


def _met_before(lists: pa.ListArray, value: int) -> Callable[[int], np.ndarray]:
    """Tells which rows are with a given row in a list of a smaller value."""
    values, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    rows, (_, codes) = rows[values < value], np.unique(values[values < value], return_inverse=True)
    members = np.split(rows[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes))[:-1])
    starts = np.searchsorted(rows, np.arange(len(lists) + 1))
    return lambda row: np.concatenate([rows[:0], *[members[code] for code in codes[starts[row] : starts[row + 1]]]])


def _candidates(
    rows: pa.RecordBatch, numbers: list[np.ndarray], percent: int, settled: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int, int]]:
    """Pairs of rows of two blocks that meet in no list of a smaller value, and their larger size.

    Leaves out those of one group, of too different sizes or already ``settled``.
    """
    groups = rows.column("root").dictionary_encode().indices.to_numpy()
    block, sizes = rows.column("block").to_numpy(), rows.column("n_shingles").to_numpy()
    inside, everyone = rows.column("inside")[0].as_py(), np.arange(len(groups))
    met_before = _met_before(rows.column("lists"), rows.column("value")[0].as_py())
    # Every pair of different groups has a row outside the largest one.
    largest = groups == np.bincount(groups).argmax()
    outside = np.flatnonzero(~largest)
    for i, open_to in zip(outside.tolist(), _overlaps(numbers, outside), strict=True):
        open_to &= (groups != groups[i]) & (largest | (everyone > i)) & ~settled(i, everyone)
        open_to &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if not inside:
            open_to &= block != block[i]
        if open_to.any():
            open_to[met_before(i)] = False
        for j in np.flatnonzero(open_to).tolist():
            if not settled(i, j):
                yield i, j, max(sizes[i], sizes[j])


def block_pairs(own: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``own`` once for every pair of blocks that they take part in.

    A block holds about ``BLOCK`` documents of one list, fewer if they are long.
    """
    held = own.join(nodes.select("node", "n_shingles"), "node")
    share = F.greatest(F.lit(1 / BLOCK), F.max("n_shingles") / BLOCK_NUMBERS)
    blocks = held.groupBy("value").agg(F.ceil(F.count("*") * share).alias("blocks"))
    lists = own.groupBy("node").agg(F.collect_list("value").alias("lists"))
    dealt = held.join(blocks, "value").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.select(
        pair.alias("pair"), "value", "node", "root", "n_shingles", "block", (F.col("block") == F.col("other")).alias("inside")
    )
    return dealt.join(lists, "node").select("pair", *[name for name in dealt.columns if name != "pair"], "lists")


def block_links(spark: SparkSession, docs: DataFrame, own: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all that the lists hold of different groups.

    Sketches first tell which documents of two blocks may match; only their full
    sets are sent to be compared. Pairs that a task's links already connect are left out.
    """

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            if rows.num_rows == 1:
                continue
            numbers, found = _arrays(rows.column("numbers")), np.zeros(rows.num_rows, bool)
            for i, j, largest in _candidates(rows, numbers, percent, lambda i, j: found[i] & found[j]):
                if _may_match(numbers[i], numbers[j], largest, percent):
                    found[[i, j]] = True
            if found.any():
                yield rows.select(range(rows.num_columns - 1)).filter(pa.array(found))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            numbers, names, links = _arrays(rows.column("numbers")), rows.column("node"), []
            group = np.arange(rows.num_rows)
            for i, j, _ in _candidates(rows, numbers, percent, lambda i, j: group[i] == group[j]):
                if _match(numbers[i], numbers[j], percent):
                    links.append((i, j))
                    group[group == group[i]] = group[j]
            if links:
                first, second = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(first)), names.take(pa.array(second))], names=["a", "b"])

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("pair").sortWithinPartitions("pair", "value", "node")

    dealt = block_pairs(own, nodes)
    sketched = dealt.join(nodes.select("node", F.col("sketch").alias("numbers")), "node").select(*dealt.columns, "numbers")
    likely = stored(spark, together(sketched).mapInArrow(narrow, dealt.schema), "likely-blocks")
    named = nodes.join(likely.select("node").distinct(), "node", "left_semi")
    sets = stored(spark, shingle_sets(docs, named, words), "shingle-sets")
    full = likely.join(sets, "node").select(*dealt.columns, "numbers")
    return stored(spark, together(full).mapInArrow(link, "a binary, b binary"), "links")


def leader_links(spark: SparkSession, docs: DataFrame, own: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) of the nodes in long lists with a few leaders of their list.

    Lists of much the same nodes mostly draw the same leaders, so they add few pairs.
    """
    long_lists = own.groupBy("value").agg(
        F.count("*").alias("n"),
        F.array_distinct(F.array(*[F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(LEADERS)])).alias("leaders"),
    )
    leaders = long_lists.where(F.col("n") > LONG).select("value", F.explode("leaders").alias("other"))
    pairs = own.join(leaders, "value").where("node <> other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    likely = stored(spark, likely_pairs(pairs, nodes, percent), "likely-pairs")
    # Only texts that a likely pair names are read again and turned into full sets.
    named = nodes.join(likely.select("a").union(likely.select("b")).distinct().toDF("node"), "node", "left_semi")
    sets = stored(spark, shingle_sets(docs, named, words), "shingle-sets")
    return stored(spark, confirmed(likely, sets, percent), "links")


def linked_groups(spark: SparkSession, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """node, root for every node that is linked with another."""
    lists = stored(spark, rare_lists(nodes, percent), "rare-lists")
    own = stored(spark, _grouped(lists, None), "open-lists")
    links = leader_links(spark, docs, own, nodes, words, percent)
    if not links.isEmpty():
        own = stored(spark, _grouped(lists, components(spark, links)), "open-lists")
    return components(spark, links.union(block_links(spark, docs, own, nodes, words, percent)))


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that a document reaches over links.
    Equal sets are one node, so copies cost no comparisons. A text without words
    has no shingles and is linked with nothing. Null ids are never smallest; a
    group of null ids alone has a null component.
    """
    own = stored(spark, signatures(docs, words), "signatures")
    nodes = own.where("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
        F.min("text_key").alias("text_key"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"),
    )
    roots = linked_groups(spark, docs, stored(spark, nodes, "sets"), words, percent)
    grouped = own.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key")
    )
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "root", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


@own_names("text_key", "stays")
def one_of_each(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest doc_id.

    Rows that are equal in id and text count as one. Texts without words stay.
    """
    groups = near_duplicates(spark, docs, words, percent)
    keyed = docs.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    wordless = groups.where("n_shingles = 0").select("doc_id", "text_key", F.lit(True).alias("stays")).distinct()
    kept = groups.where("n_shingles > 0").groupBy("component_id").agg(
        F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one")
    )
    kept = kept.select("one.doc_id", "one.text_key", F.lit(True).alias("stays")).union(wordless)
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_key"] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).drop("text_key")
