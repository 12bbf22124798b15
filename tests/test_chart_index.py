"""The chart index against its reference SQL, and narrower choices against the whole index."""

from tests.compare import check_against_sql
from waferline.catalog import read_table
from waferline.plans.chart_index import WEEKLY_OOC_CHART_INDEX_SQL, weekly_ooc_chart_index
from waferline.sources.versioned import read_current


def test_index_equals_the_reference(spark, data, scratch):
    extract = read_table(spark, data[0], "spc_extract")
    whole = weekly_ooc_chart_index(extract, f"{scratch}/all")
    assert check_against_sql(whole, data[1], WEEKLY_OOC_CHART_INDEX_SQL) > 0
    rows = {tuple(r)[:3]: r for r in whole.collect()}
    breached = sorted(k for k, r in rows.items() if r.breached_sites)
    area, design, _ = breached[0]
    some = weekly_ooc_chart_index(extract, f"{scratch}/some", [area], [design, design, "no such design"], ["PML", "CSPL", "Area"]).collect()
    assert len(some) == 6
    for r in some:
        assert r == rows.get(tuple(r)[:3], r)
        if r.design_id != design:
            assert (r.sites, r.points, r.latest_pct, r.breached_sites, r.detail_rows) == (0, 0, None, None, 0)
    details = read_current(spark, f"{scratch}/some/details")
    assert details.count() == sum(r.detail_rows for r in some) > 0
