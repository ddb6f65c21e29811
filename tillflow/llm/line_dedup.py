"""Drop lines that many documents share, with an index that can also forget documents.

The index has two parts. An exact table counts, for each line key, the documents
that hold it; inserting documents adds to the counts and deleting them subtracts.
Cuckoo filters, sharded by key, hold the keys that are frequent enough to drop:
two bytes a key, with deletion, so most lines of a new batch are cleared without
touching the table. The table then confirms what the filters let through.

A line's key is the line without white space at its ends and with A-Z in lower
case, kept as its 128-bit MD5.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns, own_names, stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_KEYS = 200_000
FILTERS = T.StructType([T.StructField("shard", T.LongType()), T.StructField("slots", T.BinaryType())])


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four; a key has two possible buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys, at most four fifths full."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(len(keys), 1) / 3.2))))
        while not (made := cls(np.zeros((buckets, 4), np.uint16))).insert(keys):
            buckets *= 2
        return made

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.slots) - 1)
        mark = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = keys & mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        spread = mark.astype(np.uint64) * np.uint64(0x5BD1E995)
        return (bucket ^ spread) & np.uint64(len(self.slots) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key held, and for about one in 8,000 others."""
        mark, first, second = self._places(keys)
        return ((self.slots[first] == mark[:, None]) | (self.slots[second] == mark[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys that it doesn't hold yet. False: it is too full and must be built anew."""
        for mark, first, second in zip(*self._places(keys), strict=True):
            bucket = first
            for turn in range(500):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
                if turn == 0:
                    bucket = second
                    continue
                mark, self.slots[bucket, turn % 4] = self.slots[bucket, turn % 4], mark
                bucket = self._other(bucket, mark)
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted."""
        for mark, *buckets in zip(*self._places(keys), strict=True):
            for bucket in buckets:
                if len(found := np.flatnonzero(self.slots[bucket] == mark)):
                    self.slots[bucket, found[0]] = 0
                    break


def line_key(line: Column) -> Column:
    return F.unhex(F.md5(F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)))


def line_references(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """Each line key of at least ``min_chars`` characters and how many rows hold it: key, refs."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    long = F.filter(lines, lambda line: F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars)
    keys = F.array_distinct(F.transform(long, line_key))
    return docs.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count("*").alias("refs"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")


def _numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    slots = CuckooFilter.of(_numbers(rows["key"])).slots
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slots": [slots.tobytes()]})


class LineIndex:
    """Reference counts of all lines and filters of those in ``min_docs`` documents or more."""

    def __init__(self, spark: SparkSession, table: DataFrame, filters: DataFrame, shards: int, **rule: int):
        self.spark, self.table, self.filters, self.shards, self.rule = spark, table, filters, shards, rule

    @classmethod
    def build(cls, spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
        """An index of the lines of ``docs``; every row counts as one document."""
        table = stored(spark, line_references(docs, min_chars=min_chars), "line-references")
        frequent = table.where(F.col("refs") >= min_docs)
        # So many shards that each filter is built from about SHARD_KEYS keys.
        shards = 1 + frequent.count() // SHARD_KEYS
        filters = frequent.select("key", _shard(shards)).groupBy("shard").applyInPandas(_fill, FILTERS)
        return cls(spark, table, stored(spark, filters, "line-filters"), shards, min_docs=min_docs, min_chars=min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; this one stays as it is."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without documents that it holds, given with their texts."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        least = self.rule["min_docs"]
        delta = line_references(docs, min_chars=self.rule["min_chars"]).select("key", (sign * F.col("refs")).alias("by"))
        old = F.coalesce("refs", F.lit(0))
        both = self.table.join(delta, "key", "full").select(
            "key", old.alias("old"), (old + F.coalesce("by", F.lit(0))).alias("refs")
        )
        table = stored(self.spark, both, "line-references")
        crossed = table.where((F.col("old") >= least) != (F.col("refs") >= least))

        def change(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if not len(rows):
                return filters
            slots = np.frombuffer(filters["slots"].iloc[0], np.uint16) if len(filters) else np.zeros(8, np.uint16)
            own, added = CuckooFilter(slots.reshape(-1, 4).copy()), rows["refs"] >= least
            own.delete(_numbers(rows["key"][~added]))
            done = own.insert(_numbers(rows["key"][added]))
            return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slots": [own.slots.tobytes() if done else None]})

        changes = crossed.select("key", "refs", _shard(self.shards)).groupBy("shard")
        changed = self.filters.groupBy("shard").cogroup(changes).applyInPandas(change, FILTERS)
        changed = stored(self.spark, changed, "line-filters")
        # A filter that ran full is built anew from the exact table.
        full = changed.where("slots is null").select("shard")
        frequent = table.where(F.col("refs") >= least).select("key", _shard(self.shards))
        anew = frequent.join(full, "shard").groupBy("shard").applyInPandas(_fill, FILTERS)
        filters = stored(self.spark, changed.where("slots is not null").union(anew), "line-filters")
        return LineIndex(self.spark, table.where("refs > 0").drop("old"), filters, self.shards, **self.rule)

    def repeated(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct ``key`` values that are frequent: filters first, then the exact table."""

        def look_up(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(rows) or not len(filters):
                return pd.DataFrame({"key": pd.Series([], dtype=object)})
            own = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, 4))
            return rows.loc[own.contains(_numbers(rows["key"])), ["key"]]

        # A shard's keys are looked up in parts of about SHARD_KEYS; its filter goes to each of them.
        keys = stored(self.spark, keys, "line-keys")
        parts = 1 + keys.count() // (self.shards * SHARD_KEYS)
        part = F.pmod(F.xxhash64("key", F.lit(parts)), F.lit(parts)).alias("part")
        sharded = keys.select("key", _shard(self.shards), part).groupBy("shard", "part")
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        maybe = sharded.cogroup(filters.groupBy("shard", "part")).applyInPandas(look_up, "key binary")
        return maybe.join(self.table.where(F.col("refs") >= self.rule["min_docs"]), "key", "left_semi")


def _with_first_holders(dropped: DataFrame) -> DataFrame:
    """Adds kept_keys: the keys that no text of a smaller first_id holds. Null ids come last."""
    holder = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "text_key")
    first = dropped.select(F.explode("dropped_keys").alias("key"), holder.alias("holder"))
    first = first.groupBy("key").agg(F.min("holder").alias("holder"))
    kept = first.groupBy(F.col("holder.text_key").alias("text_key")).agg(F.collect_set("key").alias("kept_keys"))
    return dropped.join(kept, "text_key", "left")


@own_names("text_key", "dropped_keys", "kept_keys", "first_id", "key")
def drop_repeated_lines(docs: DataFrame, index: LineIndex, keep_first: bool = False) -> DataFrame:
    """``docs`` with the frequent lines of each ``text`` gone; adds n_lines (before) and n_dropped.

    The other lines stay as they are, joined by newlines; where none is left the
    text is empty. A null text counts as one empty line. Other columns pass
    through, except ones named like the new ones. With ``keep_first`` each
    frequent line stays in the document of the smallest doc_id that holds it.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("text", text)
    keys = docs.select(
        *([F.col("doc_id").alias("first_id")] if keep_first else []),
        F.unhex(F.md5("text")).alias("text_key"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("key"),
    )
    repeated = index.repeated(keys.select("key").distinct())
    # What a text loses depends on the text alone, so equal texts share one row here.
    dropped = keys.join(repeated, "key").groupBy("text_key")
    if keep_first:
        dropped = dropped.agg(F.collect_set("key").alias("dropped_keys"), F.min("first_id").alias("first_id"))
        dropped = _with_first_holders(stored(index.spark, dropped, "repeated-lines"))
    else:
        dropped = dropped.agg(F.collect_set("key").alias("dropped_keys"))
    matched = docs.withColumn("text_key", F.unhex(F.md5("text"))).join(dropped, "text_key", "left").drop("text_key")
    sources = ["text", "dropped_keys"]
    if keep_first:
        own = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("kept_keys"))
        matched = matched.withColumn("kept_keys", own).drop("first_id")
        sources.append("kept_keys")

    def prepare():
        blanks = BLANKS.encode()

        def compute(texts: list[str], drops: list, keeps: list | None = None) -> list[pa.Array]:
            kept, before, gone = [], [], []
            for value, drop, keep in zip(texts, drops, keeps or [None] * len(texts), strict=True):
                if drop is None:
                    kept.append(value)
                    before.append(value.count("\n") + 1)
                    gone.append(0)
                    continue
                lines, drop = value.split("\n"), set(drop).difference(keep or ())
                left = [x for x in lines if md5(x.encode().strip(blanks).lower()).digest() not in drop]
                kept.append("\n".join(left))
                before.append(len(lines))
                gone.append(len(lines) - len(left))
            return [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]

        return compute

    fields = [T.StructField("text", T.StringType())]
    fields += [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped")]
    return add_columns(matched, sources, fields, prepare).drop(*sources[1:])
