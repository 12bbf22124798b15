"""A report for chosen areas, designs, chart types or registers equals that part of the full one."""

from __future__ import annotations

from waferline.catalog import read_table
from waferline.plans import drift, spc_ooc


def _rows(df):
    return sorted(map(str, df.collect()))


def test_chosen_charts(spark, root_small):
    extract = read_table(spark, root_small, "spc_extract").cache()
    for report in (spc_ooc.weekly_ooc_series, spc_ooc.weekly_ooc_failed_charts):
        full = report(extract).collect()
        first = full[0]
        choice = {"areas": [first.area], "designs": [first.design_id], "chart_types": [first.chart_type]}
        want = [r for r in full if (r.area, r.design_id, r.chart_type) == (first.area, first.design_id, first.chart_type)]
        assert _rows(report(extract, **choice)) == sorted(map(str, want))
        assert report(extract, designs=[]).isEmpty()


def test_chosen_registers(spark, root_small):
    wide, targets = (read_table(spark, root_small, t) for t in ("wafer_params", "param_targets"))
    keys = ["design_id", "register_id", "ww", "scope", "fab", "n_values"]
    full = drift.param_drift(wide, targets).select(*keys)
    chosen = drift.param_drift(wide, targets, registers=["00101", "00377"]).select(*keys)
    assert _rows(chosen) == _rows(full.where("register_id in ('00101', '00377')")) != []
