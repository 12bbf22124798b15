"""Rule documents: JSON-style filters turned into one Spark ``Column``.

A document is an ordered mapping (or a list of pairs) from connectives to groups:

* ``AND`` / ``OR``: ``{comparator: {column: value}}`` with comparators ``= > < >= <=``;
  every term inside a group is ANDed, even in an ``OR`` group;
* ``IN``: ``{column: [values]}``;
* ``BETWEEN``: ``{column: [low, high]}``, inclusive.

Groups chain in document order by their connective (``IN`` and ``BETWEEN`` by AND), with
AND binding tighter than OR; the first group's connective is ignored. So
``{AND: {=: {a: 1}}, OR: {=: {b: 2, c: 3}}, IN: {d: [4]}}`` means
``a = 1 OR (b = 2 AND c = 3 AND d IN (4))``.

Strings are compared without trailing blanks, case-sensitive; binary values are given as hex
text. A comparison with null is not true. Values are bound as literals, never pasted into SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPARATORS = ("=", ">", "<", ">=", "<=")
CONNECTIVES = ("AND", "OR", "IN", "BETWEEN")


class RuleError(ValueError):
    """An invalid rule document, column or value."""


def groups_of(doc: Mapping[str, Any] | Sequence[tuple[str, Any]] | None) -> list[tuple[str, Any]]:
    if doc is None:
        return []
    items = list(doc.items()) if isinstance(doc, Mapping) else [tuple(p) for p in doc]
    out = []
    for conn, group in items:
        if not isinstance(conn, str) or conn.upper() not in CONNECTIVES:
            raise RuleError(f"unknown connective {conn!r}")
        if not isinstance(group, Mapping):
            raise RuleError(f"group of {conn!r} must be a mapping")
        out.append((conn.upper(), group))
    return out


def term_count(doc) -> int:
    n = 0
    for conn, group in groups_of(doc):
        if conn in ("AND", "OR"):
            n += sum(len(cols) for cols in group.values())
        else:
            n += len(group)
    return n


def field_of(schema: T.StructType, name: str) -> T.StructField:
    if not isinstance(name, str) or name not in schema.fieldNames():
        raise RuleError(f"unknown column {name!r}")
    return schema[name]


def literal_for(field: T.StructField, value: Any) -> Column:
    """A typed literal for ``value`` in the column's type; a mismatch raises ``RuleError``."""
    dt_ = field.dataType
    if value is None:
        return F.lit(None).cast(dt_)
    if isinstance(dt_, T.StringType):
        if not isinstance(value, str):
            raise RuleError(f"{field.name}: expected text, got {value!r}")
        return F.lit(value)
    if isinstance(dt_, T.BinaryType):
        if isinstance(value, (bytes, bytearray)):
            return F.lit(bytes(value))
        if not isinstance(value, str):
            raise RuleError(f"{field.name}: expected hex text, got {value!r}")
        try:
            raw = bytes.fromhex(value)
        except ValueError as exc:
            raise RuleError(f"{field.name}: {value!r} is not hex text") from exc
        return F.lit(raw)
    if isinstance(dt_, T.BooleanType):
        if not isinstance(value, bool):
            raise RuleError(f"{field.name}: expected true or false, got {value!r}")
        return F.lit(value)
    if isinstance(dt_, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        if isinstance(value, bool) or not isinstance(value, int):
            raise RuleError(f"{field.name}: expected an integer, got {value!r}")
        bits = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}[type(dt_)]
        if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
            raise RuleError(f"{field.name}: {value} does not fit {dt_.simpleString()}")
        return F.lit(value).cast(dt_)
    if isinstance(dt_, (T.FloatType, T.DoubleType, T.DecimalType)):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise RuleError(f"{field.name}: expected a number, got {value!r}")
        return F.lit(value).cast(dt_)
    if isinstance(dt_, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if not isinstance(value, str):
            raise RuleError(f"{field.name}: expected date text, got {value!r}")
        return F.lit(value).cast(dt_)
    raise RuleError(f"{field.name}: values of type {dt_.simpleString()} are not supported")


def operand(field: T.StructField) -> Column:
    c = F.col(field.name)
    return F.rtrim(c) if isinstance(field.dataType, T.StringType) else c


def value_operand(field: T.StructField, value: Any) -> Column:
    lit = literal_for(field, value)
    return F.rtrim(lit) if isinstance(field.dataType, T.StringType) else lit


def _compare(op: str, left: Column, right: Column) -> Column:
    return {
        "=": left == right, ">": left > right, "<": left < right, ">=": left >= right, "<=": left <= right,
    }[op]


def group_condition(conn: str, group: Mapping[str, Any], schema: T.StructType) -> Column | None:
    terms: list[Column] = []
    if conn in ("AND", "OR"):
        for op, cols in group.items():
            if op not in COMPARATORS:
                raise RuleError(f"unknown comparator {op!r}")
            if not isinstance(cols, Mapping):
                raise RuleError(f"comparator {op!r} needs a {{column: value}} mapping")
            for name, value in cols.items():
                f = field_of(schema, name)
                terms.append(_compare(op, operand(f), value_operand(f, value)))
    elif conn == "IN":
        for name, values in group.items():
            f = field_of(schema, name)
            if isinstance(values, (str, bytes)) or not isinstance(values, Sequence):
                raise RuleError(f"IN needs a list for {name!r}")
            terms.append(operand(f).isin([value_operand(f, v) for v in values]) if values else F.lit(False))
    else:
        for name, bounds in group.items():
            f = field_of(schema, name)
            if isinstance(bounds, (str, bytes)) or not isinstance(bounds, Sequence) or len(bounds) != 2:
                raise RuleError(f"BETWEEN needs [low, high] for {name!r}")
            lo, hi = (value_operand(f, b) for b in bounds)
            terms.append((operand(f) >= lo) & (operand(f) <= hi))
    return reduce(lambda a, b: a & b, terms) if terms else None


def rule_condition(doc, schema: T.StructType) -> Column | None:
    """The document as one boolean ``Column``; None for a document without terms."""
    disjuncts: list[Column] = []
    current: Column | None = None
    for conn, group in groups_of(doc):
        term = group_condition(conn, group, schema)
        if term is None:
            continue
        if current is None:
            current = term
        elif conn == "OR":
            disjuncts.append(current)
            current = term
        else:
            current = current & term
    if current is not None:
        disjuncts.append(current)
    return reduce(lambda a, b: a | b, disjuncts) if disjuncts else None


def filter_by_rules(df, doc):
    """Rows for which the document is true (all rows for a document without terms)."""
    cond = rule_condition(doc, df.schema)
    return df if cond is None else df.where(cond)
