"""Pack documents into sequences of equal training cost, without padding.

A document of n tokens costs about n * (6 * width + n): the dense layers grow with
its length, attention with the square of it. Documents are dealt longest first, each
to the sequence that costs least so far and still has room. There are just as many
sequences as the tokens fill: whole ones, and for what is left at the end sequences
of a power of two. A document is cut only where no sequence has room for all of it.

Planning needs only the count of pieces of each length, and sequences that hold the
same lengths are dealt to together, so the plan stays small however many documents
there are. Pieces find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import slices, stored
from tillflow.llm.encoding import piece_ids, read_tokenizer

ENCODED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("place", T.LongType()),
    ]
)
PACKED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


class Sequences:
    """Open sequences in runs of consecutive numbers that hold the same lengths."""

    def __init__(self, tokens: int, capacity: int, width: int):
        rest = tokens % capacity
        sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        counts = [tokens // capacity, *[1] * len(sizes)]
        self.width, self.used = width, len(counts)
        self.first = np.cumsum([0, *counts[:-1]])
        self.count = np.array(counts, np.int64)
        self.room = np.array([capacity, *sizes], np.int64)
        self.offset, self.cost = np.zeros_like(self.room), np.zeros_like(self.room)
        self.room[self.count == 0] = 0

    def cheapest(self, length: int) -> int:
        """The run of least cost with room for ``length``, or with any room where none has that."""
        room = self.room[: self.used]
        fits = room >= length
        if not fits.any():
            fits = room > 0
        open_runs = np.flatnonzero(fits)
        return int(open_runs[np.argmin(self.cost[open_runs])])

    def put(self, run: int, copies: int, size: int) -> tuple[int, int]:
        """Add ``size`` tokens to each of the first sequences of a run; where they went."""
        if copies < self.count[run]:
            self._split(run, copies)
        place = int(self.first[run]), int(self.offset[run])
        self.room[run] -= size
        self.offset[run] += size
        self.cost[run] += size * (6 * self.width + size)
        return place

    def _split(self, run: int, copies: int) -> None:
        """Keep ``copies`` sequences in the run and open another with the others."""
        columns = ("first", "count", "room", "offset", "cost")
        if self.used == len(self.room):
            for name in columns:
                setattr(self, name, np.append(getattr(self, name), np.zeros(self.used, np.int64)))
        for name in columns:
            getattr(self, name)[self.used] = getattr(self, name)[run]
        self.first[self.used] += copies
        self.count[self.used] -= copies
        self.count[run] = copies
        self.used += 1


def plan_balanced(counts: dict[int, int], capacity: int, width: int) -> dict[int, list[np.ndarray]]:
    """Where the pieces of each length go.

    For each length one table per cut: the first holds the beginnings of all
    pieces, the next the parts that were cut off. Rows are (first rank, first
    sequence, offset, tokens), ascending by rank; ranks that follow go to the
    sequences that follow.
    """
    tokens = sum(length * n for length, n in counts.items())
    sequences = Sequences(tokens, capacity, width)
    waiting = [(-length, length, 0, 0, n) for length, n in counts.items() if n]
    heapq.heapify(waiting)
    places: dict[int, list[list]] = {length: [] for length in counts}
    while waiting:
        left, length, cut, rank, end = heapq.heappop(waiting)
        while rank < end:
            run = sequences.cheapest(-left)
            copies = min(end - rank, int(sequences.count[run]))
            size = min(-left, int(sequences.room[run]))
            if len(places[length]) == cut:
                places[length].append([])
            places[length][cut].append((rank, *sequences.put(run, copies, size), size))
            if size < -left:
                heapq.heappush(waiting, (left + size, length, cut + 1, rank, rank + copies))
            rank += copies
    return {length: [np.array(sorted(rows), np.int64) for rows in cuts] for length, cuts in places.items()}


def encoded_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of each document and its end id, in pieces of at most ``capacity``.

    ``place`` numbers the pieces of one length within their ``task``. Ids take
    two bytes here, or four where the vocabulary needs them.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = piece_ids(tokenizer), TaskContext.get().partitionId()
        kind = id_type(encoder.tokenizer.get_vocab_size(), end_id)
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.ids(text or ""), end_id).astype(kind)
                for start in range(0, len(ids), capacity):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, start, len(own), len(ids), own.tobytes(), task, int(seen[len(own)])))
                    seen[len(own)] += 1
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=ENCODED.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def id_type(vocabulary: int, end_id: int) -> str:
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def pack_balanced(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    width: int = 1024,
) -> DataFrame:
    """All tokens of all documents with their place in a sequence.

    Columns: doc_id, start (the document's ids before the piece), length,
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id, offset. Each
    sequence is full, or ends at a power of two. ``width`` is the model's hidden
    width, which weighs a token's own cost against attention. A null or empty
    text is its end id alone; repeated rows are packed as often as they occur; an
    empty table gives no rows; other columns are ignored.
    """
    pieces = stored(spark, encoded_pieces(docs, tokenizer_path, capacity, end_id), "balanced-packing")
    by_task = stored(spark, pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "balanced-packing-counts")
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_balanced(counts, capacity, width)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranks = stored(spark, ranks, "balanced-packing-ranks")
    ranked = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            length, rank, start = (batch.column(name).to_numpy() for name in ("length", "rank", "start"))
            ids = batch.column("ids").to_pylist()
            parts = []
            for own in np.unique(length):
                rows, done = np.flatnonzero(length == own), 0
                for table in places[int(own)]:
                    at = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1]
                    parts.append(np.column_stack([rows, np.broadcast_to(done, len(rows)), at, rank[rows]]))
                    done = done + at[:, 3]
                    rows, done = rows[done < own], done[done < own]
            row, cut, first, sequence, offset, size, own_rank = np.concatenate(parts).T
            chosen = [
                np.frombuffer(ids[i], f"<u{len(ids[i]) // length[i]}")[a : a + n].astype("<u4").tobytes()
                for i, a, n in zip(row.tolist(), cut.tolist(), size.tolist(), strict=True)
            ]
            arrays = [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(start[row] + cut),
                pa.array(size),
                batch.column("doc_tokens").take(pa.array(row)),
                pa.array(chosen, pa.binary()),
                pa.array(sequence + own_rank - first),
                pa.array(offset),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=PACKED.names)

    return ranked.select("doc_id", "start", "length", "doc_tokens", "ids", "rank").mapInArrow(place, PACKED)
