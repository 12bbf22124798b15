"""Serialized cells of the equipment table: encode to pickles and decode back safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..catalog import read_table
from ..operators.codec import decode_cells, encode_cells

# Columns a result source may deliver serialized, with their decoded types.
SERIALIZED_COLUMNS = {
    "equip_status": T.StringType(),
    "equip_type": T.StringType(),
    "facility_oid": T.BinaryType(),
    "equip_group_oid": T.LongType(),
}


def decode_serialized_cells(serialized: DataFrame) -> DataFrame:
    return decode_cells(serialized, SERIALIZED_COLUMNS)


def decode_serialized_cells_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Round trip over the equipment table: serialize the cells, then decode them again."""
    equipment = read_table(spark, root, "equipment")
    return decode_serialized_cells(encode_cells(equipment, list(SERIALIZED_COLUMNS)))
