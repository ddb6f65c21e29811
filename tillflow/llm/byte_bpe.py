"""Byte-level BPE: whole texts to token ids with offsets, and back.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Equal rows give equal rows. Extra columns pass through, except that a
column named like a new one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns
from tillflow.llm.encoding import piece_ids, read_ranks, tokenizer_of_ranks


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", offsets: bool = True, decoded: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``offsets``.

    An offset is the index of the character that holds a token's first byte; a
    character split over several tokens gives them all the same offset. With
    ``decoded`` the ids are also turned back into bytes, in the same pass.
    """
    ranks = read_ranks(ranks_path)
    tokenizer, table = tokenizer_of_ranks(ranks), _byte_table(ranks)
    sizes = np.array(list(map(len, table)), np.int64)

    def starts(value: str, ids: np.ndarray) -> np.ndarray:
        data = np.frombuffer(value.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(sizes[ids]) - sizes[ids]].astype(np.int32)

    def prepare():
        encoder = piece_ids(tokenizer)

        def compute(values: list) -> list[pa.Array]:
            ids = [encoder.ids(value or "") for value in values]
            found = [_lists(ids)]
            if offsets:
                found.append(_lists([starts(value or "", own) for value, own in zip(values, ids, strict=True)]))
            if decoded:
                found.append(_bytes(table, map(np.ndarray.tolist, ids)))
            return found

        return compute

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType(), True))]
    if offsets:
        fields.append(T.StructField("offsets", T.ArrayType(T.IntegerType(), True)))
    if decoded:
        fields.append(T.StructField("decoded", T.BinaryType()))
    return add_columns(docs, [text], fields, prepare)


def _byte_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _bytes(table: list[bytes], rows: Iterable[list[int] | None]) -> pa.Array:
    return pa.array([None if own is None else b"".join(map(table.__getitem__, own)) for own in rows], pa.binary())


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for.

    They are bytes since a run of ids may begin or end inside a character;
    ``decode_text`` turns them into text. Null ids give null.
    """
    table = _byte_table(read_ranks(ranks_path))
    fields = [T.StructField("decoded", T.BinaryType())]
    return add_columns(encoded, [ids], fields, lambda: lambda values: [_bytes(table, values)])


def decode_text(parts: list[bytes]) -> list[str]:
    """Texts of consecutive byte runs; a split character goes to the run that ends it."""
    import codecs

    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return [decoder.decode(part, final=at == len(parts) - 1) for at, part in enumerate(parts)]
