import pytest

from waferline.catalog import read_table
from waferline.plans import drift as m

from .compare import check_against_sql


def _wide(spark, root):
    return read_table(spark, root, "wafer_params")


def _targets(spark, root):
    return read_table(spark, root, "param_targets")


CASES = {
    "register_readings_long": (lambda s, r: m.register_readings_long(_wide(s, r)), m.REGISTER_READINGS_LONG_SQL),
    "register_targets_resolved": (lambda s, r: m.register_targets_resolved(_targets(s, r)), m.REGISTER_TARGETS_RESOLVED_SQL),
    "register_week_stats": (lambda s, r: m.register_week_stats(_wide(s, r)), m.REGISTER_WEEK_STATS_SQL),
    "param_drift": (lambda s, r: m.param_drift(_wide(s, r), _targets(s, r)), m.PARAM_DRIFT_SQL),
    "drift_breaches": (lambda s, r: m.drift_breaches(m.param_drift(_wide(s, r), _targets(s, r))), m.DRIFT_BREACHES_SQL),
    "drift_site_gap": (lambda s, r: m.drift_site_gap(m.param_drift(_wide(s, r), _targets(s, r))), m.DRIFT_SITE_GAP_SQL),
    "wafer_params_quality": (lambda s, r: m.wafer_params_quality(_wide(s, r)), m.WAFER_PARAMS_QUALITY_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data, name):
    root, duck = data
    build, sql = CASES[name]
    assert check_against_sql(build(spark, root), duck, sql) > 0


def test_design_health_summary(spark, root, duck):
    from waferline.plans import health

    assert check_against_sql(health.design_health_summary_from_tables(spark, root), duck,
                             health.DESIGN_HEALTH_SUMMARY_SQL) > 0


def test_approx_quantiles_within_one_percent_of_rank(spark, root):
    import math
    from collections import defaultdict

    wide = _wide(spark, root)
    approx = {(r[0], r[1], r[2]): r for r in m.approx_register_quantiles(wide).collect()}
    groups = defaultdict(list)
    for r in m.register_readings_long(wide).where("ww is not null").collect():
        groups[(r.design_id, r.register_id, r.ww)].append(r.value)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.n_values == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            want_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{key}: {got} is not a value of the group"
            assert min(abs(r - want_rank) for r in ranks) <= tol, (key, p, got)


def test_register_trend_slope(spark, root, duck):
    assert check_against_sql(m.register_trend_slope_from_tables(spark, root), duck, m.REGISTER_TREND_SLOPE_SQL) > 0


def test_raw_test_headers_choose_the_same_columns(spark, root):
    from pyspark.sql import functions as F

    wide = _wide(spark, root)
    # Raw headers as a test program writes them: two prefixes, dots and colons in the names.
    prefixes = {"r1": "TEST 2", "r2": "TEST 9.1"}
    renamed = wide.select([
        F.col(c).alias(f"{prefixes[c[:2]]}::Wafer::({c[3:]}) NAME_0.88:Ohm(MEDIAN)") if c[:3] in ("r1_", "r2_")
        else F.col(c) for c in wide.columns
    ])
    assert m.register_id_of_header("TEST 2::Wafer::(00101) RES_0.88:Ohm(MEDIAN)") == "00101"
    a = m.register_readings_long(wide).collect()
    b = m.register_readings_long(renamed, header_prefixes=["TEST 2", "TEST 9.1"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_design_yield_proxy(spark, data):
    root, duck = data
    assert check_against_sql(m.design_yield_proxy_from_tables(spark, root), duck, m.DESIGN_YIELD_PROXY_SQL) > 0
