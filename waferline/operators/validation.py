"""Declarative field rules checked row by row, with every error code kept.

Rules (each optional):

* ``required``: columns that must be non-null (code ``missing:<column>``);
* ``one_of``: ``{column: (allowed values, code)}`` for non-null values;
* ``ranges``: ``{column: (low, high, code)}``, inclusive, for non-null values;
* ``types``: ``{column: (type name, code)}``: non-null text that does not parse as the type;
* ``ordered``: ``[(earlier, later, code)]``: flagged when ``later < earlier``;
* ``known_keys``: ``{json column: (allowed keys, code)}``: an object with any other key.

All checks are column expressions evaluated in one pass; the codes of a row form a sorted,
distinct array, and the row is valid exactly when the array is empty. Comparisons are exact
and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldRules:
    required: Sequence[str] = ()
    one_of: Mapping[str, tuple[Sequence[Any], str]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[Any, Any, str]] = field(default_factory=dict)
    types: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    ordered: Sequence[tuple[str, str, str]] = ()
    known_keys: Mapping[str, tuple[Sequence[str], str]] = field(default_factory=dict)


def error_codes(rules: FieldRules) -> Column:
    """Sorted distinct error codes of a row under ``rules``."""
    checks: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in rules.required]
    for c, (values, code) in rules.one_of.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.lit(code)))
    for c, (lo, hi, code) in rules.ranges.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).between(lo, hi), F.lit(code)))
    for c, (type_name, code) in rules.types.items():
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(type_name).isNull(), F.lit(code)))
    for earlier, later, code in rules.ordered:
        checks.append(F.when(F.col(later) < F.col(earlier), F.lit(code)))
    for c, (keys, code) in rules.known_keys.items():
        extra = F.array_except(F.coalesce(F.json_object_keys(F.col(c)), F.array().cast("array<string>")),
                               F.array(*[F.lit(k) for k in keys]))
        checks.append(F.when(F.size(extra) > 0, F.lit(code)))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_records(df: DataFrame, rules: FieldRules) -> DataFrame:
    """Every row with its ``errors`` array and a ``valid`` flag; no row is dropped."""
    return df.withColumn("errors", error_codes(rules)).withColumn("valid", F.size("errors") == 0)
