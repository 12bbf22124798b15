"""Rows as JSON objects, the form the report service returns to clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def timestamp_text(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when there are fractional seconds."""
    # A plain cast keeps the written time, also where a session time zone skips an hour.
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    whole, frac = F.substring_index(text, ".", 1), F.substring_index(text, ".", -1)
    return F.when(F.contains(text, F.lit(".")), F.concat(whole, F.lit("."), F.rpad(frac, 6, "0"))).otherwise(text)


def json_field(field: T.StructField) -> Column:
    """A column prepared for JSON: decimals as strings (no precision lost), timestamps as text,
    binary as hex text; everything else as its JSON type."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return c.cast("string").alias(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c).alias(field.name)
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(c).alias(field.name)
    return c


def json_records(rows: DataFrame, column: str = "record") -> DataFrame:
    """One JSON object text per row; nulls are kept as ``null`` with their key present."""
    fields = [json_field(f) for f in rows.schema.fields]
    return rows.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(column))


def write_json_lines(rows: DataFrame, path: str) -> str:
    """Write one JSON object per line into the new folder ``path``, in parallel part files."""
    json_records(rows).write.mode("errorifexists").text(path)
    return path
