"""Shards that keep documents with similar metadata together.

Metadata columns are quantised to small integers, which are the coordinates of a document in a
grid. A Hilbert curve visits every cell of the grid and only ever steps to a neighbouring cell.
Sorted along it, each run of documents spans a small range in every column at once, so a filter
on any of them skips most files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import shared_path

CURVE_BITS = 6


def grid_coordinate(df: DataFrame, name: str, bits: int = CURVE_BITS) -> Column:
    """A column as an integer below 2**bits: numbers by magnitude, other values by hash, null as 0."""
    cells = 1 << bits
    kind = df.schema[name].dataType.typeName()
    value = F.col(f"`{name}`")
    if kind in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        # Four cells for each doubling of the value.
        scaled = F.floor(F.log2(F.abs(F.nanvl(value.cast("double"), F.lit(0.0))) + 1) * 4)
        cell = F.least(scaled, F.lit(cells - 1))
    else:
        cell = F.pmod(F.xxhash64(value), F.lit(cells))
    return F.coalesce(cell.cast("int"), F.lit(0))


def hilbert_index(cell: str, dimensions: int, bits: int = CURVE_BITS) -> Column:
    """The place along the Hilbert curve of a grid cell, given as a column with an array of
    ``dimensions`` coordinates below 2**bits."""
    planes = f"filter(transform(sequence(0, {bits - 1}), b -> shiftleft(1, {bits - 1} - b)), q -> q > 1)"
    # Undo the turns of each level, from the coarsest on: a set bit mirrors the first axis, a
    # clear one exchanges it with the axis at hand.
    turned = f"""aggregate({planes}, x, (a, q) -> aggregate(sequence(0, {dimensions - 1}), a, (p, i) ->
        IF((p[i] & q) <> 0,
           transform(p, (v, k) -> IF(k = 0, v ^ (q - 1), v)),
           transform(p, (v, k) -> IF(k = 0 OR k = i, v ^ ((p[0] ^ p[i]) & (q - 1)), v)))))"""
    gray = "transform(x, (v, k) -> aggregate(slice(x, 1, k + 1), 0, (s, e) -> s ^ e))"
    last = f"aggregate({planes}, 0, (t, q) -> IF((x[{dimensions - 1}] & q) <> 0, t ^ (q - 1), t))"
    woven = f"""aggregate(sequence({bits - 1}, 0, -1), 0L, (s, b) ->
        aggregate(x, s, (r, v) -> r * 2 + (shiftright(v, b) & 1)))"""
    value = f"array(`{cell}`)"
    for step in (turned, gray, f"transform(x, v -> v ^ {last})", woven):
        value = f"transform({value}, x -> {step})"
    return F.expr(f"{value}[0]")


def hilbert_shards(
    docs: DataFrame, dimensions: list[str], shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the documents in Hilbert order of their metadata and cut the order into shards.

    Returns the rows of ``docs``, read from the ordered files, with ``shard`` and ``slot`` (the
    place in the shard, from 0); these replace columns of the same names. Shard sizes differ by
    at most one row. Documents of one cell lie in the order of a hash of their text, so equal
    texts are neighbours; a cell, however full, is cut like any other run. Nulls have a cell of
    their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    path = f"{shared_path(spark, 'hilbert_order')}/{uuid.uuid4().hex}"
    cells = docs.withColumn("_cell", F.array(*[grid_coordinate(docs, c) for c in dimensions]))
    placed = cells.withColumn("_curve", hilbert_index("_cell", len(dimensions))).drop("_cell")
    placed.orderBy("_curve", F.xxhash64(text_col), id_col).write.parquet(path)

    # The place of a row is its place in its file, after all rows of earlier files.
    rows = spark.read.schema(placed.schema).parquet(path).select(
        *docs.columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = rows.groupBy("_file").agg(F.count("*").alias("_count"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        "_file", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"),
        F.sum("_count").over(Window.partitionBy(F.lit(1))).alias("_all"),
    )
    shard = F.expr(f"(_start + _row) * {shards} div _all")
    ranked = join_small(rows, starts, "_file").withColumn("shard", shard.cast("int"))
    return ranked.withColumn(
        "slot", F.expr(f"_start + _row - (shard * _all + {shards - 1}) div {shards}")
    ).select(*docs.columns, "shard", "slot")
