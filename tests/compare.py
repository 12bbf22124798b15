"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are matched exactly on their non-float values; float values are then compared with a
relative tolerance, since two engines may sum in a different order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            exact.append("<f>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(floats):
    return tuple((math.isnan(f), 0.0 if math.isnan(f) else f) for f in floats)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, duck_rows):
    ga, gb = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(r)
        ga[k].append(f)
    for r in duck_rows:
        k, f = _split(r)
        gb[k].append(f)
    problems = []
    for k in set(ga) | set(gb):
        a, b = sorted(ga.get(k, []), key=_sort_key), sorted(gb.get(k, []), key=_sort_key)
        if len(a) != len(b):
            problems.append((k, len(a), len(b)))
            continue
        for fa, fb in zip(a, b):
            if not all(_close(x, y) for x, y in zip(fa, fb)):
                problems.append((k, fa, fb))
                break
    if problems:
        raise AssertionError(
            f"results differ: spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
            f"first differences (key, spark, duckdb): {problems[:5]}"
        )


def check_against_sql(df, con, sql):
    s = rows_of_spark(df)
    d = rows_of_duck(con, sql)
    assert_same_rows(s, d)
    return len(s)
