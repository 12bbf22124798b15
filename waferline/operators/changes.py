"""Table changes from documents: insert, update, conditional update and delete.

Each change returns the new table as a ``DataFrame``; nothing is written until the caller
publishes it (see ``sources.versioned``). Documents are validated while the plan is built,
so an invalid change fails before any data moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .rules import RuleError, field_of, literal_for, rule_condition, term_count


def insert_rows(df: DataFrame, entries: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Append one row per entry; all entries name the same known fields, values stored as given.

    Binary values are hex text. Columns the entries lack are null. Keys are not checked.
    """
    if not entries:
        raise RuleError("insert needs at least one entry")
    fields = list(entries[0].keys())
    for e in entries:
        if set(e.keys()) != set(fields):
            raise RuleError("all entries must have the same fields")
    schema = df.schema
    for name in fields:
        field_of(schema, name)
    rows = []
    for e in entries:
        row = []
        for name in fields:
            f = schema[name]
            literal_for(f, e[name])  # validates the value against the column type
            v = e[name]
            if isinstance(f.dataType, T.BinaryType) and isinstance(v, str):
                v = bytearray.fromhex(v)
            row.append(v)
        rows.append(tuple(row))
    new = df.sparkSession.createDataFrame(rows, T.StructType([schema[n] for n in fields]))
    return df.unionByName(new, allowMissingColumns=True)


def _assign_checked(df: DataFrame, assignments: Mapping[str, Any]) -> dict[str, F.Column]:
    if not assignments:
        raise RuleError("update needs at least one assignment")
    return {name: literal_for(field_of(df.schema, name), v) for name, v in assignments.items()}


def update_rows(df: DataFrame, assignments: Mapping[str, Any], doc=None) -> DataFrame:
    """Set columns to constants where the document is true (everywhere without a document).

    Rows where the condition is false or null keep their values; the row count never changes.
    """
    values = _assign_checked(df, assignments)
    cond = rule_condition(doc, df.schema) if doc is not None else None
    if cond is None:
        return df.withColumns(values)
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def update_case(
    df: DataFrame, cases: Mapping[str, Sequence[tuple[Any, Any]]], doc=None
) -> DataFrame:
    """Per column, the value of the first case whose document is true; else the old value.

    All conditions see the row as it was before the update (one ``withColumns``), and the
    optional ``doc`` limits the rows touched.
    """
    if not cases:
        raise RuleError("conditional update needs at least one column")
    limit = rule_condition(doc, df.schema) if doc is not None else None
    exprs = {}
    for name, branches in cases.items():
        f = field_of(df.schema, name)
        if not branches:
            raise RuleError(f"no cases for {name!r}")
        expr = None
        for case_doc, value in branches:
            cond = rule_condition(case_doc, df.schema)
            if cond is None:
                raise RuleError(f"a case of {name!r} has no condition")
            if limit is not None:
                cond = limit & cond
            lit = literal_for(f, value)
            expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
        exprs[name] = expr.otherwise(F.col(name))
    return df.withColumns(exprs)


def delete_rows(df: DataFrame, doc) -> DataFrame:
    """Remove rows where the document is true; rows where it is null stay.

    An empty document is refused, so a delete can never silently empty the table.
    """
    if term_count(doc) == 0:
        raise RuleError("delete needs a filter with at least one term")
    cond = rule_condition(doc, df.schema)
    return df.where(~F.coalesce(cond, F.lit(False)))


def apply_change(df: DataFrame, change: Mapping[str, Any]) -> DataFrame:
    """Apply one change document: ``{"op": "insert" | "update" | "update_case" | "delete", ...}``."""
    op = change.get("op")
    if op == "insert":
        return insert_rows(df, change.get("entries") or [])
    if op == "update":
        return update_rows(df, change.get("assignments") or {}, change.get("query_fields"))
    if op == "update_case":
        return update_case(df, change.get("cases") or {}, change.get("query_fields"))
    if op == "delete":
        return delete_rows(df, change.get("query_fields"))
    raise RuleError(f"unknown change {op!r}")


def apply_changes(df: DataFrame, changes: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Apply changes in order; each sees the result of the ones before it."""
    for change in changes:
        df = apply_change(df, change)
    return df
