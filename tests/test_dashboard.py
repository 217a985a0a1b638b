"""Dashboard building blocks: slicers, the measure switcher, and table reconciliation."""

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from crmstar.operators.quality import reconcile
from crmstar.plans import dashboard as B
from crmstar.plans import reports as A
from crmstar.plans.inputs import DealInputs
from crmstar.plans.view import deal_view


def test_measures_sum_to_headline_tiles(spark, data_root):
    view = deal_view(DealInputs(spark, os.path.join(data_root, "odd")))
    parts = B.measures_by(view, ["country", "org_size_label"], B.COUNTRY_SIZE_MEASURES).collect()
    kpi = A.kpi_summary(view).collect()[0]
    assert sum(r.leads_total for r in parts) == view.count()
    assert sum(r.closed_deal_value for r in parts) == kpi.closed_deal_value
    assert sum(r.high_risk_deals for r in parts) == kpi.high_risk_deals


def test_slicers_match_any_value_within_and_all_across(spark, data_root):
    view = deal_view(DealInputs(spark, os.path.join(data_root, "odd")))
    sliced = B.slice_deals(view, {"country": ["spain ", "Portugal"], "product": ["saas"]}).collect()
    want = [
        r
        for r in view.collect()
        if r.country is not None
        and r.country.rstrip(" ").lower() in ("spain", "portugal")
        and r.product is not None
        and r.product.rstrip(" ").lower() == "saas"
    ]
    assert Counter(map(tuple, sliced)) == Counter(map(tuple, want))
    assert len(want) > 0


def test_reconcile_reports_missing_and_differing_rows(spark):
    left = spark.createDataFrame(
        [("a", Decimal("1.00")), ("b", Decimal("2.00")), (None, Decimal("3.00"))], "k string, v decimal(18,2)"
    )
    right = spark.createDataFrame(
        [("a", Decimal("1.004")), ("b", Decimal("2.50")), ("c", Decimal("4.00"))], "k string, v decimal(18,3)"
    )
    out = {(r.k, r.status): r.differing_columns for r in reconcile(left, right, ["k"], tolerance=0.01).collect()}
    assert out == {("b", "differs"): ["v"], (None, "only_left"): [], ("c", "only_right"): []}


def test_high_risk_shares_sum_to_one_hundred(spark, data_root):
    view = deal_view(DealInputs(spark, os.path.join(data_root, "sf0.001")))
    rows = B.high_risk_by_product(view).collect()
    assert abs(sum(r.share_pct for r in rows) - Decimal("100")) <= Decimal("0.01") * len(rows)
    late = B.high_risk_worklist(view, k=3, per=None).collect()
    assert [r.rank for r in late] == list(range(1, len(late) + 1)) and len(late) <= 3
