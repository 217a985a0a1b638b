"""Row rules and the six reports on hand-written edge cases with known answers."""

from datetime import date
from decimal import Decimal

import pytest

from crmstar import jobs
from fixtures import edge_rows, write_tables


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("edge")), edge_rows())


def test_view_keeps_only_complete_2024_deals(spark, edge_dir):
    view = jobs.deal_view(spark, edge_dir)
    assert sorted(r.source_id for r in view.collect()) == list(range(1, 12))


def test_row_flags(spark, edge_dir):
    rows = {r.source_id: r for r in jobs.deal_view(spark, edge_dir).collect()}
    assert rows[2].risk_level == "High Confidence" and rows[2].probability_bucket == "51-75%"
    assert rows[6].risk_level == "Moderate" and rows[6].probability_bucket == "26-50%"
    assert rows[7].probability_bucket == "76-100%" and rows[8].probability_bucket == "76-100%"
    assert rows[9].risk_level == "High Risk" and rows[9].probability_bucket == "76-100%"
    assert rows[3].is_late is False and rows[2].is_late is True
    assert rows[10].is_open and not rows[10].is_won
    assert not (rows[11].is_won or rows[11].is_lost or rows[11].is_open)
    assert rows[7].expected_value == Decimal("25.502550")


def test_kpi_summary(spark, edge_dir):
    r = jobs.kpi_summary(spark, edge_dir).collect()[0]
    assert r.closed_deal_value == Decimal("3000.00")
    assert r.conversion_rate_pct == Decimal("27.27")
    assert r.avg_days_to_close == Decimal("28.666667")
    assert r.win_rate_pct == Decimal("50.00") and r.lost_rate_pct == Decimal("50.00")
    assert r.leads_open == 4
    assert r.expected_value_total == Decimal("3615.007600")
    assert r.expected_closed_deals == 9
    assert r.high_prob_deals_pct == Decimal("36.36")
    assert r.high_risk_deals == 5


def test_closed_by_product_in_order(spark, edge_dir):
    got = [tuple(r) for r in jobs.closed_by_product(spark, edge_dir).collect()]
    assert got == [("SaaS", 3), ("Services", 2), ("Custom Solutions", 1)]


def test_actual_vs_expected(spark, edge_dir):
    got = [tuple(r) for r in jobs.actual_vs_expected_by_month(spark, edge_dir).collect()]
    assert got == [
        (date(2024, 1, 1), Decimal("3000.00"), Decimal("2500.000000")),
        (date(2024, 2, 1), Decimal("0.00"), Decimal("125.000000")),
        (date(2024, 3, 1), Decimal("0.00"), Decimal("382.007600")),
        (date(2024, 12, 1), Decimal("0.00"), Decimal("608.000000")),
    ]


def test_probability_buckets(spark, edge_dir):
    got = [tuple(r) for r in jobs.probability_buckets(spark, edge_dir).collect()]
    assert got == [
        ("0-25%", 2, Decimal("125.000000")),
        ("26-50%", 2, Decimal("306.000000")),
        ("51-75%", 1, Decimal("1500.000000")),
        ("76-100%", 6, Decimal("1684.007600")),
    ]


def test_agent_scorecard(spark, edge_dir):
    got = [tuple(r) for r in jobs.agent_scorecard(spark, edge_dir).collect()]
    assert got == [
        ("Agent A", 4, 2, Decimal("3000.00"), Decimal("1500.000000"), Decimal("38.000000")),
        ("Agent B", 4, 3, Decimal("0.00"), None, Decimal("10.000000")),
        ("Agent C", 3, 1, Decimal("0.00"), None, None),
    ]


def test_closed_by_agent_product_sums_to_closed_by_product(spark, edge_dir):
    per_pair = jobs.closed_by_agent_product(spark, edge_dir).collect()
    assert [tuple(r) for r in per_pair] == [
        ("Agent A", "SaaS", 1),
        ("Agent A", "Services", 1),
        ("Agent B", "Custom Solutions", 1),
        ("Agent B", "SaaS", 1),
        ("Agent B", "Services", 1),
        ("Agent C", "SaaS", 1),
    ]


def test_empty_view_gives_one_null_kpi_row(spark, tmp_path):
    rows = [dict(r, lead_acquisition_date=date(2030, 1, 1)) for r in edge_rows()]
    folder = write_tables(str(tmp_path), rows)
    r = jobs.kpi_summary(spark, folder).collect()
    assert len(r) == 1 and all(v is None for v in r[0])
    assert jobs.closed_by_product(spark, folder).count() == 0


def test_rounding_tie_rounds_away_from_zero(spark, tmp_path):
    base = edge_rows()[0]
    rows = [dict(base, source_id=i, status_name="New", actual_close_date=None) for i in range(31)]
    rows.append(dict(base, source_id=99))
    folder = write_tables(str(tmp_path), rows)
    assert jobs.kpi_summary(spark, folder).collect()[0].conversion_rate_pct == Decimal("3.13")


def test_labels_match_ignoring_case_and_trailing_spaces(spark, tmp_path):
    base = edge_rows()[0]
    rows = [
        dict(base, source_id=1, product_name="SaaS"),
        dict(base, source_id=2, product_name="saas"),
        dict(base, source_id=3, product_name="SaaS  "),
        dict(base, source_id=4, product_name=" SaaS"),
    ]
    folder = write_tables(str(tmp_path), rows)
    products = sorted(r.product for r in jobs.deal_view(spark, folder).collect())
    assert products == [" SaaS", "SaaS", "SaaS", "SaaS"]
