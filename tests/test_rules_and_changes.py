import os

import pytest
from pyspark.sql import functions as F

from waferline.operators.changes import apply_changes, delete_rows, insert_rows, update_case, update_rows
from waferline.operators.rules import RuleError, filter_by_rules, rule_condition
from waferline.plans import equipment_changes as m
from waferline.sources.versioned import current_version, read_current

from .compare import check_against_sql

CASES = {
    "filter_by_rules": (m.filter_by_rules_from_tables, m.FILTER_BY_RULES_SQL),
    "insert_equipment_rows": (m.insert_equipment_rows_from_tables, m.INSERT_EQUIPMENT_ROWS_SQL),
    "update_equipment_rows": (m.update_equipment_rows_from_tables, m.UPDATE_EQUIPMENT_ROWS_SQL),
    "update_equipment_case": (m.update_equipment_case_from_tables, m.UPDATE_EQUIPMENT_CASE_SQL),
    "delete_equipment_rows": (m.delete_equipment_rows_from_tables, m.DELETE_EQUIPMENT_ROWS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data, name):
    root, duck = data
    build, sql = CASES[name]
    assert check_against_sql(build(spark, root), duck, sql) > 0


@pytest.fixture
def abcd(spark):
    rows = [(1, 2, 3, 4, "x  "), (1, 0, 0, 0, "y"), (0, 2, 3, 4, "x"), (0, 2, 3, 5, None), (None, 2, 3, 4, "x")]
    return spark.createDataFrame(rows, "a long, b long, c long, d long, s string")


def test_groups_chain_with_and_binding_tighter(abcd):
    doc = {"AND": {"=": {"a": 1}}, "OR": {"=": {"b": 2, "c": 3}}, "IN": {"d": [4]}}
    got = sorted(((r.a, r.b, r.c, r.d) for r in filter_by_rules(abcd, doc).collect()), key=str)
    # a = 1 OR (b = 2 AND c = 3 AND d IN (4))
    assert got == sorted([(1, 2, 3, 4), (1, 0, 0, 0), (0, 2, 3, 4), (None, 2, 3, 4)], key=str)


def test_first_connective_is_ignored_and_between_is_inclusive(abcd):
    doc = {"OR": {">=": {"d": 4}}, "BETWEEN": {"d": [4, 4]}}
    assert filter_by_rules(abcd, doc).count() == 3


def test_strings_compare_without_trailing_blanks(abcd):
    assert filter_by_rules(abcd, {"AND": {"=": {"s": "x"}}}).count() == 3
    assert filter_by_rules(abcd, {"AND": {"=": {"s": "X"}}}).count() == 0


def test_unknown_column_and_bad_value_are_errors(abcd):
    with pytest.raises(RuleError):
        rule_condition({"AND": {"=": {"nope": 1}}}, abcd.schema)
    with pytest.raises(RuleError):
        rule_condition({"AND": {"=": {"a": "one"}}}, abcd.schema)


def test_case_update_sees_the_old_row(spark):
    df = spark.createDataFrame([(1, 1)], "a long, b long")
    out = update_case(df, {"a": [({"AND": {"=": {"b": 1}}}, 2)], "b": [({"AND": {"=": {"a": 1}}}, 3)]}).first()
    assert (out.a, out.b) == (2, 3)


def test_update_keeps_rows_where_condition_is_null(abcd):
    out = update_rows(abcd, {"d": 9}, {"AND": {"=": {"a": 0}}})
    assert sorted(r.d for r in out.collect()) == [0, 4, 4, 9, 9]  # a is null on one row: kept
    assert update_rows(abcd, {"d": 9}).where("d = 9").count() == 5


def test_delete_and_filter_split_the_table(abcd):
    doc = {"AND": {"=": {"a": 1}}}
    kept, hit = delete_rows(abcd, doc), filter_by_rules(abcd, doc)
    assert kept.count() + hit.count() == abcd.count()
    assert kept.where(F.col("a").isNull()).count() == 1
    with pytest.raises(RuleError):
        delete_rows(abcd, {})


def test_insert_validates_entries(spark, root):
    eq = spark.read.parquet(os.path.join(root, "equipment.parquet"))
    with pytest.raises(RuleError):
        insert_rows(eq, [{"equip_id": "A"}, {"equip_status": "B"}])
    with pytest.raises(RuleError):
        insert_rows(eq, [{"equip_id": "A", "color": "red"}])
    with pytest.raises(RuleError):
        insert_rows(eq, [{"equip_id": "A", "equip_group_oid": "seven"}])
    with pytest.raises(RuleError):
        insert_rows(eq, [{"equip_id": "A", "facility_oid": "zz"}])
    out = insert_rows(eq, [{"equip_id": "A  ", "facility_oid": "00ff"}])
    row = out.where("equip_id = 'A  '").first()
    assert bytes(row.facility_oid) == b"\x00\xff" and row.equip_status is None


def test_batch_publishes_only_complete_versions(spark, root, scratch, duck):
    base = os.path.join(scratch, "versions")
    out = m.apply_change_batch_from_tables(spark, root, base)
    check_against_sql(out, duck, m.APPLY_CHANGE_BATCH_SQL)
    assert current_version(spark, base)[0] == 1
    eq = spark.read.parquet(os.path.join(root, "equipment.parquet"))
    bad = m.EXAMPLE_BATCH + [{"op": "delete", "query_fields": {}}]
    with pytest.raises(RuleError):
        m.apply_change_batch(read_current(spark, base, eq), bad, base)
    assert current_version(spark, base)[0] == 1
    assert read_current(spark, base).count() == out.count()
    assert apply_changes(eq, []).count() == eq.count()
