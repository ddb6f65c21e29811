"""Registry-framed Avro records: byte 0x00, a 4-byte big-endian schema id, then
the Avro binary encoding of one record.

Spark's ``to_avro``/``from_avro`` are used when the spark-avro package is on
the classpath. Without it, the same job runs through ``mapInArrow`` with the
small binary codec below, which covers the record shapes of this library:
records of nullable strings, doubles, ints, longs, timestamps, nested records
and arrays.
"""

from __future__ import annotations

import sys
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Tasks carry this module's code, so Python workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---- Avro schemas from Spark schemas --------------------------------------


def _avro_type(dt: T.DataType, name: str):
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, T.DoubleType):
        return "double"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.LongType):
        return "long"
    if isinstance(dt, T.TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    if isinstance(dt, T.StructType):
        return {"type": "record", "name": name, "fields": [_avro_field(f, name) for f in dt.fields]}
    if isinstance(dt, T.ArrayType):
        return {"type": "array", "items": ["null", _avro_type(dt.elementType, name + "_item")]}
    raise TypeError(f"no Avro mapping for {dt}")


def _avro_field(f: T.StructField, parent: str) -> dict:
    return {"name": f.name, "type": ["null", _avro_type(f.dataType, f"{parent}_{f.name}")], "default": None}


def avro_schema(schema: T.StructType, name: str = "record") -> str:
    """Avro schema JSON of a Spark schema, every field a nullable union."""
    return json.dumps({"type": "record", "name": name, "fields": [_avro_field(f, name) for f in schema.fields]})


# ---- binary codec ----------------------------------------------------------


def _write_long(out: bytearray, n: int) -> None:
    n = (n << 1) ^ (n >> 63)
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")
    return (result >> 1) ^ -(result & 1), pos


def _encode(out: bytearray, dt: T.DataType, v) -> None:
    """Encode a nullable value: union branch 0 is null, 1 the value."""
    if v is None:
        _write_long(out, 0)
        return
    _write_long(out, 1)
    if isinstance(dt, T.StringType):
        raw = v.encode("utf-8")
        _write_long(out, len(raw))
        out += raw
    elif isinstance(dt, T.DoubleType):
        out += struct.pack("<d", v)
    elif isinstance(dt, (T.IntegerType, T.LongType)):
        _write_long(out, int(v))
    elif isinstance(dt, T.TimestampType):
        _write_long(out, int(v))
    elif isinstance(dt, T.StructType):
        for f in dt.fields:
            _encode(out, f.dataType, v.get(f.name))
    elif isinstance(dt, T.ArrayType):
        if v:
            _write_long(out, len(v))
            for item in v:
                _encode(out, dt.elementType, item)
        _write_long(out, 0)
    else:
        raise TypeError(dt)


def _skip_or_decode(buf: bytes, pos: int, dt: T.DataType):
    branch, pos = _read_long(buf, pos)
    if branch == 0:
        return None, pos
    if branch != 1:
        raise ValueError("bad union branch")
    if isinstance(dt, T.StringType):
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise ValueError("string past end")
        return buf[pos : pos + n].decode("utf-8"), pos + n
    if isinstance(dt, T.DoubleType):
        if pos + 8 > len(buf):
            raise ValueError("double past end")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if isinstance(dt, (T.IntegerType, T.LongType, T.TimestampType)):
        return _read_long(buf, pos)
    if isinstance(dt, T.StructType):
        rec = {}
        for f in dt.fields:
            rec[f.name], pos = _skip_or_decode(buf, pos, f.dataType)
        return rec, pos
    if isinstance(dt, T.ArrayType):
        items = []
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                break
            if n < 0:
                _, pos = _read_long(buf, pos)
                n = -n
            for _ in range(n):
                item, pos = _skip_or_decode(buf, pos, dt.elementType)
                items.append(item)
        return items, pos
    raise TypeError(dt)


def encode_record(schema: T.StructType, row: dict) -> bytes:
    out = bytearray()
    for f in schema.fields:
        _encode(out, f.dataType, row.get(f.name))
    return bytes(out)


def decode_record(schema: T.StructType, buf: bytes) -> dict:
    """All fields of a record written with ``schema``; raises unless the bytes are exactly one record."""
    pos, rec = 0, {}
    for f in schema.fields:
        rec[f.name], pos = _skip_or_decode(buf, pos, f.dataType)
    if pos != len(buf):
        raise ValueError("trailing bytes")
    return rec


# ---- Spark jobs --------------------------------------------------------------


_NATIVE: dict[int, bool] = {}


def native_avro_available(spark: SparkSession) -> bool:
    """Whether Spark's Avro data source is loaded (checked once per session)."""
    key = id(spark)
    if key not in _NATIVE:
        try:
            from pyspark.sql.avro.functions import to_avro

            spark.range(1).select(to_avro(F.lit(1))).schema
            _NATIVE[key] = True
        except Exception:
            _NATIVE[key] = False
    return _NATIVE[key]


def _frame(schema_id: int) -> bytes:
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def _to_arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def encode_avro(
    df: DataFrame,
    schema_id: int,
    key: Column | None = None,
    timestamp: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """(key, value, timestamp) records with ``columns`` (default: all) in the Avro value.

    The record time is ``timestamp``, by default the ``record_ts`` column.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    key = key if key is not None else F.lit(None).cast("binary")
    timestamp = timestamp if timestamp is not None else F.col("record_ts")
    value_schema = T.StructType([df.schema[c] for c in columns])
    if native_avro_available(spark):
        from pyspark.sql.avro.functions import to_avro

        value = F.concat(F.lit(_frame(schema_id)), to_avro(F.struct(*columns), avro_schema(value_schema)))
        return df.select(key.cast("binary").alias("key"), value.alias("value"), timestamp.alias("timestamp"))

    src = df.select(
        key.cast("binary").alias("_key"), timestamp.alias("_timestamp"),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    if any(isinstance(f.dataType, T.TimestampType) for f in value_schema.fields):
        src = src.withColumn(
            "_row",
            F.struct(*[
                (F.unix_micros(F.col(f"_row.{f.name}")) if isinstance(f.dataType, T.TimestampType) else F.col(f"_row.{f.name}")).alias(f.name)
                for f in value_schema.fields
            ]),
        )
    wire_schema = T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in value_schema.fields
    ])
    out = T.StructType([
        T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("timestamp", T.TimestampType()),
    ])
    arrow_out = _to_arrow(out)
    prefix = _frame(schema_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("_row").to_pylist()
            values = [prefix + encode_record(wire_schema, r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(values, pa.binary()), batch.column("_timestamp")], schema=arrow_out
            )

    return src.mapInArrow(run, out)


def decode_avro(records: DataFrame, writer_schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Rows of framed Avro records written with ``writer_schema``, keeping ``columns``.

    Adds ``record_ts`` from the record timestamp and ``_decoded`` (False for a
    value that is not one framed record of that schema; its fields are NULL).
    """
    columns = columns or writer_schema.fieldNames()
    spark = records.sparkSession
    keep = T.StructType([writer_schema[c] for c in columns])
    if native_avro_available(spark):
        from pyspark.sql.avro.functions import from_avro

        parsed = from_avro(F.substring(F.col("value"), 6, 1 << 30), avro_schema(writer_schema), {"mode": "PERMISSIVE"})
        return records.select(parsed.alias("_r"), F.col("timestamp").alias("record_ts")).select(
            *[F.col(f"_r.{c}").alias(c) for c in columns], "record_ts", F.col("_r").isNotNull().alias("_decoded")
        )

    wire_schema = T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in writer_schema.fields
    ])
    out = T.StructType(list(keep.fields) + [
        T.StructField("record_ts", T.TimestampType()), T.StructField("_decoded", T.BooleanType()),
    ])
    arrow_out = _to_arrow(out)
    ts_cols = {f.name for f in writer_schema.fields if isinstance(f.dataType, T.TimestampType)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime as dt

        for batch in batches:
            decoded = []
            for v in batch.column("value").to_pylist():
                try:
                    if v is None or len(v) < 5 or v[0] != 0:
                        raise ValueError("bad frame")
                    decoded.append(decode_record(wire_schema, v[5:]))
                except (ValueError, IndexError, UnicodeDecodeError, struct.error):
                    decoded.append(None)
            arrays = []
            for f in keep.fields:
                vals = [d[f.name] if d is not None else None for d in decoded]
                if f.name in ts_cols:
                    vals = [
                        dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=x) if x is not None else None
                        for x in vals
                    ]
                arrays.append(pa.array(vals, arrow_out.field(f.name).type))
            arrays.append(batch.column("timestamp"))
            arrays.append(pa.array([d is not None for d in decoded], pa.bool_()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return records.select("value", "timestamp").mapInArrow(run, out)
