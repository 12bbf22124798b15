"""Relational sources read over JDBC in parallel partitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def numeric_bounds(spark: SparkSession, url: str, table: str, column: str,
                   properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """Min and max of a numeric column, computed by the database (one small query)."""
    query = f"(select min({column}) as lo, max({column}) as hi from {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` range queries over ``column``.

    Bounds only shape the split: the first range also takes values below ``lower`` and nulls,
    the last takes values above ``upper``, so every row is read exactly once whatever the
    bounds. Without bounds they are asked from the database first. Values come back as the
    driver delivers them (binary ids byte-exact, fixed-width text with its blanks).
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if lower is None or upper is None:
        bounds = numeric_bounds(spark, url, table, column, props)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=props)
        lower, upper = bounds
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
        numPartitions=max(1, num_partitions), properties=props,
    )
