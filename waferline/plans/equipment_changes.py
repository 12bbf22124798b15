"""Rule-driven filters and bulk changes on the equipment table.

The documents below are the worked examples the entry points run with; any other document
with the grammar of ``operators.rules`` can be passed instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..catalog import read_table
from ..operators.changes import apply_changes, delete_rows, insert_rows, update_case, update_rows
from ..operators.rules import filter_by_rules
from ..session import shared_path
from ..sources.versioned import publish

EQUIPMENT_COLUMNS = ("equip_id", "equip_status", "facility_oid", "area_oid", "equip_type", "equip_group_oid")

# Active tools of a high group, or polishers that are active or idle within a group range.
EXAMPLE_FILTER = {
    "AND": {"=": {"equip_status": "ACTIVE"}, ">=": {"equip_group_oid": 5000100}},
    "OR": {"=": {"equip_type": "CMP_POLISHER"}},
    "IN": {"equip_status": ["ACTIVE", "IDLE"]},
    "BETWEEN": {"equip_group_oid": [5000000, 5000400]},
}

EXAMPLE_ENTRIES = [
    {"equip_id": "NEW-0001", "equip_status": "IDLE", "facility_oid": "7A11C0DE0000F001",
     "area_oid": "2B0A105E11AA0B77", "equip_type": "VERT_FURNACE_OX", "equip_group_oid": 5000999},
    {"equip_id": "NEW-0002", "equip_status": "ENGINEERING", "facility_oid": "7A11C0DE0000F002",
     "area_oid": "2B0A105E11AA0B77", "equip_type": "RAPID_ANNEAL_X", "equip_group_oid": None},
]

EXAMPLE_UPDATE = {"equip_status": "DOWN"}
EXAMPLE_UPDATE_FILTER = {"AND": {"=": {"equip_type": "CMP_POLISHER"}}, "OR": {"<": {"equip_group_oid": 5000010}}}

EXAMPLE_CASES = {
    "equip_status": [
        ({"AND": {"=": {"equip_type": "SCANNER_193I"}}}, "ENGINEERING"),
        ({"AND": {"<": {"equip_group_oid": 5000100}}}, "IDLE"),
    ],
    "equip_type": [({"AND": {"=": {"equip_status": "DOWN"}}}, "RETIRED")],
}

EXAMPLE_DELETE = {"AND": {"=": {"equip_status": "DOWN"}}, "OR": {"<": {"equip_group_oid": 5000050}}}

EXAMPLE_BATCH = [
    {"op": "insert", "entries": EXAMPLE_ENTRIES},
    {"op": "update", "assignments": EXAMPLE_UPDATE, "query_fields": EXAMPLE_UPDATE_FILTER},
    {"op": "update_case", "cases": EXAMPLE_CASES},
    {"op": "delete", "query_fields": EXAMPLE_DELETE},
]


def apply_change_batch(
    table: DataFrame, changes: Sequence[Mapping[str, Any]], publish_to: str | None = None
) -> DataFrame:
    """Apply an ordered batch; publish the result as a new version when ``publish_to`` is set.

    Every change is validated while the plan is built, so an invalid one raises before the
    new version is written; the previous version then stays current.
    """
    result = apply_changes(table, changes)
    if publish_to is None:
        return result
    path = publish(result, publish_to)
    return table.sparkSession.read.parquet(path).select(*table.columns)


def _equipment(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "equipment")


def filter_by_rules_from_tables(spark: SparkSession, root: str, doc=None) -> DataFrame:
    return filter_by_rules(_equipment(spark, root), EXAMPLE_FILTER if doc is None else doc)


def insert_equipment_rows_from_tables(spark: SparkSession, root: str, entries=None) -> DataFrame:
    return insert_rows(_equipment(spark, root), EXAMPLE_ENTRIES if entries is None else entries)


def update_equipment_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return update_rows(_equipment(spark, root), EXAMPLE_UPDATE, EXAMPLE_UPDATE_FILTER)


def update_equipment_case_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return update_case(_equipment(spark, root), EXAMPLE_CASES)


def delete_equipment_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return delete_rows(_equipment(spark, root), EXAMPLE_DELETE)


def apply_change_batch_from_tables(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    target = publish_to or shared_path(spark, "equipment_versions", root)
    return apply_change_batch(_equipment(spark, root), EXAMPLE_BATCH, target)


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) for the example documents

FILTER_BY_RULES_SQL = """select * from equipment
where (rtrim(equip_status) = 'ACTIVE' and equip_group_oid >= 5000100)
   or (rtrim(equip_type) = 'CMP_POLISHER' and rtrim(equip_status) in ('ACTIVE', 'IDLE')
       and equip_group_oid >= 5000000 and equip_group_oid <= 5000400)"""

INSERT_EQUIPMENT_ROWS_SQL = """select * from equipment
union all
select * from (values
  ('NEW-0001', 'IDLE', unhex('7A11C0DE0000F001'), unhex('2B0A105E11AA0B77'), 'VERT_FURNACE_OX', 5000999::bigint),
  ('NEW-0002', 'ENGINEERING', unhex('7A11C0DE0000F002'), unhex('2B0A105E11AA0B77'), 'RAPID_ANNEAL_X', null::bigint))
  t(equip_id, equip_status, facility_oid, area_oid, equip_type, equip_group_oid)"""

_UPDATED = """select equip_id,
  case when coalesce(rtrim(equip_type) = 'CMP_POLISHER' or equip_group_oid < 5000010, false) then 'DOWN'
       else equip_status end as equip_status,
  facility_oid, area_oid, equip_type, equip_group_oid from {src}"""

UPDATE_EQUIPMENT_ROWS_SQL = _UPDATED.format(src="equipment")

_CASED = """select equip_id,
  case when rtrim(equip_type) = 'SCANNER_193I' then 'ENGINEERING'
       when equip_group_oid < 5000100 then 'IDLE' else equip_status end as equip_status,
  facility_oid, area_oid,
  case when rtrim(equip_status) = 'DOWN' then 'RETIRED' else equip_type end as equip_type,
  equip_group_oid from {src}"""

UPDATE_EQUIPMENT_CASE_SQL = _CASED.format(src="equipment")

_DELETED = """select * from {src}
where not coalesce(rtrim(equip_status) = 'DOWN' or equip_group_oid < 5000050, false)"""

DELETE_EQUIPMENT_ROWS_SQL = _DELETED.format(src="equipment")

APPLY_CHANGE_BATCH_SQL = _DELETED.format(
    src="(" + _CASED.format(src="(" + _UPDATED.format(src="(" + INSERT_EQUIPMENT_ROWS_SQL + ")") + ")") + ")"
)
