import pytest

from waferline.catalog import read_table
from waferline.plans import spc_ooc as m

from .compare import check_against_sql

CASES = [
    (m.weekly_ooc_rate, m.WEEKLY_OOC_RATE_SQL),
    (m.weekly_ooc_series, m.WEEKLY_OOC_SERIES_SQL),
    (m.latest_week_breaches, m.LATEST_WEEK_BREACHES_SQL),
    (m.weekly_ooc_failed_charts, m.WEEKLY_OOC_FAILED_CHARTS_SQL),
    (m.ooc_rate_by_tool, m.OOC_RATE_BY_TOOL_SQL),
    (m.ooc_consecutive_breaches, m.OOC_CONSECUTIVE_BREACHES_SQL),
    (m.spc_extract_completeness, m.SPC_EXTRACT_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data, fn, sql):
    root, duck = data
    n = check_against_sql(fn(read_table(spark, root, "spc_extract")), duck, sql)
    assert n > 0


def test_chart_breach_recurrence(spark, root, duck):
    assert check_against_sql(m.chart_breach_recurrence_from_tables(spark, root), duck,
                             m.CHART_BREACH_RECURRENCE_SQL) > 0


def test_ooc_rate_by_parameter(spark, data):
    root, duck = data
    assert check_against_sql(m.ooc_rate_by_parameter_from_tables(spark, root), duck, m.OOC_RATE_BY_PARAMETER_SQL) > 0
