"""Properties: results do not depend on how the input is partitioned or ordered."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from waferline.operators.changes import delete_rows
from waferline.operators.rules import filter_by_rules
from waferline.plans import spc_ooc

from .test_hand_cases import EXTRACT_SCHEMA

row = st.tuples(
    st.sampled_from(["2025-01", "2025-02", "2025-03", None]),
    st.sampled_from(["FAB_A", "FAB_B"]),
    st.sampled_from(["CSPL", "PML", "Area"]),
    st.one_of(st.none(), st.integers(0, 50)),
    st.integers(0, 5),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 7))
def test_rates_do_not_depend_on_partitioning(spark, rows, parts):
    full = [(w, f, "A", c, "C", "D", "T", "S", s, o, "P", "R") for w, f, c, s, o in rows]
    df = spark.createDataFrame(full, EXTRACT_SCHEMA)
    a = sorted(map(tuple, spc_ooc.weekly_ooc_rate(df).collect()), key=str)
    b = sorted(map(tuple, spc_ooc.weekly_ooc_rate(df.repartition(parts)).collect()), key=str)
    assert a == b


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_filter_and_delete_split_exactly(spark, rows, v):
    df = spark.createDataFrame(rows, "a long, b long")
    doc = {"AND": {"=": {"a": v}}, "OR": {">": {"b": v}}}
    assert filter_by_rules(df, doc).count() + delete_rows(df, doc).count() == len(rows)
