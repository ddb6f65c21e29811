"""Token ids of a corpus as wavelet matrices, one compressed file per shard.

A shard holds the ids of consecutive documents in id order. Each bit of the ids
is a plane of packed bits with running counts of its ones, so a single token, a
token's count and its occurrences are found without unpacking the rest.

Only Spark's writers reach every shared store, so the files are rows of a
Parquet table: ``content`` is the self-contained file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import slices, stored
from tillflow.llm.encoding import piece_ids, read_tokenizer

MAGIC = b"WAVM"
STEP = 512  # bits between two running counts
SHARD_TOKENS = 1 << 20

FILES = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


class WaveletMatrix:
    """Bit planes of a sequence of ids, highest bit first."""

    def __init__(self, n: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.n, self.planes, self.counts = n, planes, counts
        self.zeros = [n - int(count[-1]) for count in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        planes, counts, left = [], [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = (left >> bit & 1).astype(bool)
            packed = np.packbits(ones)
            planes.append(packed)
            counts.append(cls._running(packed))
            # Taking by number is twice as fast as by mask where zeros and ones alternate.
            left = np.concatenate([left.take(np.flatnonzero(~ones)), left.take(np.flatnonzero(ones))])
        return cls(len(ids), planes, counts)

    @staticmethod
    def _running(packed: np.ndarray) -> np.ndarray:
        """Ones before every ``STEP`` bits, then all ones."""
        full = np.pad(packed, (0, -len(packed) % (STEP // 8)))
        ones = np.bitwise_count(full).reshape(-1, STEP // 8).sum(1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    def to_bytes(self) -> bytes:
        head = MAGIC + struct.pack("<QB", self.n, len(self.planes))
        return head + b"".join(p.tobytes() + c.tobytes() for p, c in zip(self.planes, self.counts, strict=True))

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        n, bits = struct.unpack_from("<QB", content, 4)
        at, size, steps = 13, -(-n // 8), -(-n // STEP) + 1
        planes, counts = [], []
        for _ in range(bits):
            planes.append(np.frombuffer(content, np.uint8, size, at))
            counts.append(np.frombuffer(content, np.uint32, steps, at + size))
            at += size + 4 * steps
        return cls(n, planes, counts)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, plane = end // STEP, self.planes[level]
        inside = plane[block * STEP // 8 : end // 8]
        rest = int(plane[end // 8]) >> (8 - end % 8) if end % 8 else 0
        return int(self.counts[level][block]) + int(np.bitwise_count(inside).sum()) + rest.bit_count()

    def _step(self, level: int, end: int, one: int) -> int:
        ones = self._ones(level, end)
        return self.zeros[level] + ones if one else end - ones

    def token(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> (7 - at % 8) & 1
            value, at = value << 1 | one, self._step(level, at, one)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._step(level, start, one), self._step(level, end, one)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id among the first ``end`` positions (all, if not given)."""
        start, stop = self._range(token, self.n if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """The position of the ``nth`` occurrence of an id, from 0."""
        start, end = self._range(token, self.n)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            low, high = 0, self.n  # the position with so many equal bits before it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All ids in their order, by undoing the planes from the last to the first."""
        values = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            values = above
        return values


def write_files(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode whole texts and write them as shard files in ascending document order.

    A null or empty text is its end id alone; null document ids come first; rows
    with equal ids are all kept, next to each other. A shard ends with the
    document that fills it, so memory holds one shard and its last document.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    order = (F.col("doc_id").cast("long"), F.xxhash64("text"))
    ordered = (
        docs.select(order[0].alias("doc_id"), "text", order[1].alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_ids(tokenizer), TaskContext.get().partitionId()
        doc_ids, found, held, shard = [], [], 0, 0

        def file() -> pa.RecordBatch:
            content = WaveletMatrix.build(np.concatenate(found)).to_bytes()
            row = ([part], [shard], [doc_ids], [[len(ids) for ids in found]], [held], [content])
            types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            arrays = [pa.array(value, kind) for value, kind in zip(row, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=FILES.names)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.ids(text or ""), np.int32(end_id))
                doc_ids.append(doc_id)
                found.append(ids)
                held += len(ids)
                if held >= shard_tokens:
                    yield file()
                    doc_ids, found, held, shard = [], [], 0, shard + 1
        if found:
            yield file()

    return stored(spark, ordered.mapInArrow(run, FILES), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the shard files: doc_id, start, n_tokens and its ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    # One row per file meets in this window: a millionth of the tokens.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = WaveletMatrix.from_bytes(row["content"]).tokens().astype("<u4")
            sizes = np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            own = [ids[end - size : end].tobytes() for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
            arrays = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["first"] + ends - sizes),
                pa.array(sizes),
                pa.array(own, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    # Sending the few starts to the files saves shuffling all their content.
    wanted = files.join(F.broadcast(starts), ["part", "shard"]).select("first", "doc_ids", "sizes", "content")
    return wanted.mapInArrow(run, schema)
