"""Rules for nested JSON documents: every fault is named by its path.

A rule is one of ``Text``, ``ListOf`` and ``Object``. An object has exactly the fields of its
rule, and nothing is null. Paths are field names and list positions (from 0) joined by dots, such
as ``payload.equip_ids.1``; a fault of the document itself, such as text that is no JSON, has the
path ``$``. Checks are column expressions over Spark's variant type, so no schema is guessed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = "array<string>"


@dataclass(frozen=True)
class Text:
    """A string, one of ``choices`` if these are given."""

    choices: Sequence[str] | None = None

    def faults(self, value: Column, path: Column) -> Column:
        good = F.schema_of_variant(value) == "STRING"
        if self.choices is not None:
            good = good & F.try_variant_get(value, "$", "string").isin(list(self.choices))
        return F.when(good, F.array().cast(_NONE)).otherwise(F.array(_named(path)))


@dataclass(frozen=True)
class ListOf:
    """A list, possibly empty, whose items all follow one rule."""

    item: Text | ListOf | Object

    def faults(self, value: Column, path: Column) -> Column:
        items = F.try_variant_get(value, "$", "array<variant>")
        each = F.transform(items, lambda x, i: self.item.faults(x, _below(path, i.cast("string"))))
        return F.coalesce(F.flatten(each), F.array(_named(path)))


@dataclass(frozen=True)
class Object:
    """An object with exactly these fields."""

    fields: Mapping[str, Text | ListOf | Object]

    def faults(self, value: Column, path: Column) -> Column:
        members = F.try_variant_get(value, "$", "map<string,variant>")
        names = F.array(*[F.lit(name) for name in self.fields]).cast(_NONE)
        unknown = F.transform(F.array_except(F.map_keys(members), names), lambda name: _below(path, name))
        # A missing field has no value, which no rule accepts.
        known = [rule.faults(F.get(F.map_values(F.map_filter(members, lambda k, _: k == name)), F.lit(0)), _below(path, F.lit(name)))
                 for name, rule in self.fields.items()]
        return F.when(members.isNull(), F.array(_named(path))).otherwise(F.concat(unknown, *known))


def _below(path: Column, name: Column) -> Column:
    return F.concat_ws(".", path, name)


def _named(path: Column) -> Column:
    return F.coalesce(path, F.lit("$"))


def document_faults(document: Column, rule: Text | ListOf | Object) -> Column:
    """The distinct paths of all faults in a column of JSON texts, ascending; empty for a good one."""
    return F.array_sort(F.array_distinct(rule.faults(F.try_parse_json(document), F.lit(None).cast("string"))))
