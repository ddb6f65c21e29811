"""Pack documents into fixed-length token sequences with as few sequences as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a
bitset subset-sum over the lengths still available finds the fullest way to
complete it. Planning needs only the count of pieces of each length, so the
driver sees at most ``capacity`` numbers, and a found combination is used as
often as the counts allow. Pieces then find their place by their rank among
the pieces of their length; no text is moved to be packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import slices, stored
from tillflow.llm.encoding import piece_ids, read_tokenizer

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("place", T.LongType()),
    ]
)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum that fits in ``room``.

    Long lengths are preferred, so that short ones stay for later gaps.
    """
    reached, fits, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            bundle = min(bundle, left)
            steps.append((length, bundle, reached))
            reached |= reached << length * bundle & fits
            left, bundle = left - bundle, 2 * bundle
        if reached >> room & 1:
            break
    target, chosen = reached.bit_length() - 1, {}
    for length, bundle, before in reversed(steps):
        if not before >> target & 1:
            target -= length * bundle
            chosen[length] = chosen.get(length, 0) + bundle
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    For each length, rows of (first rank, first sequence, copies per sequence,
    offset of the first copy), ascending by rank.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used, places, sequence = dict.fromkeys(left, 0), {length: [] for length in left}, 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({length: n for length, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            copies = chosen[length]
            places[length].append((used[length], sequence, copies, offset))
            used[length] += copies * times
            offset += length * copies
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of each document and its end id, cut only where they exceed ``capacity``.

    ``place`` numbers the pieces of one length within their ``task``.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = piece_ids(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.ids(text or ""), end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), own.tobytes(), task, int(seen[len(own)])))
                    seen[len(own)] += 1
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """All pieces of all documents with their place in a sequence.

    Columns: doc_id, piece, start, length, ids (little-endian unsigned 32-bit),
    sequence_id, offset. A null or empty text is its end id alone; repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    pieces = stored(spark, token_pieces(docs, tokenizer_path, capacity, end_id), "packing")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_sequences(counts, capacity)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))

    # Only lengths and ranks leave Spark to be placed; ids are by far the largest column.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for own in np.unique(length):
            here, rows = length == own, places[int(own)]
            first, start, copies, shift = rows[np.searchsorted(rows[:, 0], rank[here], "right") - 1].T
            inside = rank[here] - first
            sequence[here], offset[here] = start + inside // copies, shift + inside % copies * own
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids"]
    return ranked.select(*kept, place("length", "rank").alias("place")).select(*kept, "place.*")
