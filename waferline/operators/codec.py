"""Serialized result cells: pickled values in binary columns, decoded safely in Arrow batches.

Some sources return cells as Python pickles. Decoding runs in vectorized pandas UDFs (Arrow
batches, no per-row Spark round trip) with an unpickler that refuses every global, so a cell
can only yield plain data: numbers, text, bytes, booleans, None, and lists, tuples, sets and
dicts of those. A cell that fails to decode, or decodes to a value of the wrong type, becomes
null and its error is reported in the ``decode_errors`` column. Null and empty cells are not
decoded.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PICKLE_PROTOCOL = 4


class PlainDataUnpickler(pickle.Unpickler):
    """Unpickler that loads only plain data: any class or function reference is refused."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refused global {module}.{name}")


def loads_plain(data: bytes):
    return PlainDataUnpickler(io.BytesIO(data)).load()


def _python_types(dt: T.DataType) -> tuple[type, ...]:
    if isinstance(dt, T.StringType):
        return (str,)
    if isinstance(dt, T.BinaryType):
        return (bytes, bytearray)
    if isinstance(dt, T.BooleanType):
        return (bool,)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return (int,)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return (int, float)
    raise TypeError(f"cells of type {dt.simpleString()} are not supported")


def _decoder(dt: T.DataType):
    allowed = _python_types(dt)
    out_type = T.StructType([T.StructField("value", dt), T.StructField("error", T.StringType())])

    def decode(cells: pd.Series) -> pd.DataFrame:
        values, errors = [], []
        for cell in cells:
            if cell is None or len(cell) == 0:
                values.append(None)
                errors.append(None)
                continue
            try:
                v = loads_plain(bytes(cell))
                if v is not None and (not isinstance(v, allowed) or (isinstance(v, bool) and bool not in allowed)):
                    raise TypeError(f"expected {dt.simpleString()}, got {type(v).__name__}")
                values.append(None if v is None else (bytes(v) if isinstance(v, bytearray) else v))
                errors.append(None)
            except Exception as exc:  # any failure of one cell is reported, not raised
                values.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"value": pd.Series(values, dtype=object), "error": pd.Series(errors, dtype=object)})

    # Marked non-deterministic so the optimizer evaluates each decode once, instead of
    # copying it into a pushed-down filter.
    return F.pandas_udf(decode, out_type).asNondeterministic()


def _plain(v, integral: bool):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bytearray):
        v = bytes(v)
    if integral and isinstance(v, float):
        v = int(v)
    return v


def _encoder(dt: T.DataType):
    # Arrow hands nullable integer columns to pandas as floats; they are turned back into ints.
    integral = isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))

    def encode(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            v = _plain(v, integral)
            out.append(None if v is None else pickle.dumps(v, protocol=PICKLE_PROTOCOL))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(encode, T.BinaryType())


def encode_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their pickled bytes (null stays null)."""
    return df.withColumns({c: _encoder(df.schema[c].dataType)(F.col(c)) for c in columns})


def decode_cells(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Decode pickled ``columns`` into the given types; errors go to ``decode_errors``."""
    parsed: dict[str, Column] = {}
    errs: list[Column] = []
    for c, dt in types.items():
        tmp = f"__decoded_{c}"
        parsed[tmp] = _decoder(dt)(F.col(c))
        errs.append(F.when(F.col(f"{tmp}.error").isNotNull(), F.concat(F.lit(c + ": "), F.col(f"{tmp}.error"))))
    staged = df.withColumns(parsed)
    out = staged.withColumns({c: F.col(f"__decoded_{c}.value") for c in types})
    out = out.withColumn("decode_errors", F.array_compact(F.array(*errs)))
    return out.drop(*parsed)
