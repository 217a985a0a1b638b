"""Versions of deals, funnel positions by batch, and differences between report releases, on hand-worked rows."""

import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from crmstar.plans import trends as TR
from crmstar.plans.history import build_deal_history, deal_versions, dimension_sequence_history
from crmstar.plans.inputs import DealInputs
from crmstar.plans.refresh import compare_releases, report_tables
from crmstar.plans.view import deal_view

from fixtures import edge_rows, write_tables


def deal(batch, source_id, **changes):
    """One of the made-up deals, as a batch holds it."""
    row = next(r for r in edge_rows(batch) if r["source_id"] == 7)
    return {**row, "source_id": source_id, **changes}


def test_deal_versions(spark, scratch_dir):
    rows = [
        # Changes and changes back, with an equal batch and another spelling in between.
        deal(1, 1), deal(1, 1), deal(2, 1, owner_name="AGENT C "), deal(3, 1, status_name="Won", status_sequence=3), deal(4, 1),
        # Batch 2 contradicts itself, so the deal goes from batch 1 to 3.
        deal(1, 2), deal(2, 2, deal_value=Decimal("5.00")), deal(2, 2, deal_value=Decimal("6.00")), deal(3, 2, deal_value=None),
        deal(2, None), deal(2, None),
    ]
    inputs = DealInputs(spark, write_tables(os.path.join(scratch_dir, "in"), rows))
    history = build_deal_history(inputs, os.path.join(scratch_dir, "history"))
    got = sorted((r.source_id or 0, r.version, r.from_batch_id, r.to_batch_id or 0, r.is_current, tuple(r.changed), r.status) for r in history.collect())
    assert got == [
        (0, 1, 2, 0, True, (), "New"), (0, 1, 2, 0, True, (), "New"),
        (1, 1, 1, 3, False, (), "New"), (1, 2, 3, 4, False, ("status_name", "status_sequence"), "Won"), (1, 3, 4, 0, True, ("status_name", "status_sequence"), "New"),
        (2, 1, 1, 3, False, (), "New"), (2, 2, 3, 0, True, ("deal_value",), "New"),
    ]
    assert sorted((r.source_id, r.batch_id, r.deal_value) for r in deal_versions(inputs)[1].collect()) == [(2, 2, Decimal("5.00")), (2, 2, Decimal("6.00"))]


def test_sequence_history_spans_gaps_and_ties(spark, scratch_dir):
    positions = {1: [1, 1, 2], 2: [None], 3: [3, 2], 5: [3, 3, None, 1]}
    rows = [deal(batch, n, status_name="New" if n else "new ", status_sequence=s) for batch, found in positions.items() for n, s in enumerate(found)]
    inputs = DealInputs(spark, write_tables(os.path.join(scratch_dir, "in"), rows))
    got = dimension_sequence_history(inputs).where("dimension = 'status'").orderBy("batch_id").collect()
    assert [tuple(r)[2:] for r in got] == [
        (1, 3, [1, 2], [1, 2], 1, False),
        (2, 1, [], [], None, False),
        (3, 2, [2, 3], [3], 2, True),  # a tie goes to the smaller number
        (5, 4, [1, 3], [], 3, True),
    ]


def test_releases_differ_only_in_changed_figures(spark, scratch_dir):
    inputs = DealInputs(spark, write_tables(os.path.join(scratch_dir, "in"), edge_rows(1)))
    view = deal_view(inputs)
    later, earlier = report_tables(view), report_tables(view.where("source_id != 4"))
    assert compare_releases(later, later).count() == 0
    there = {tuple(r)[:4]: tuple(r)[4:] for r in compare_releases(earlier, later).collect()}
    back = {tuple(r)[:4]: tuple(r)[4:] for r in compare_releases(later, earlier).collect()}
    assert there == {k: (b, a, None if d is None else -d) for k, (a, b, d) in back.items()}
    assert there["closed_by_product", "Services", None, "leads_closed"] == (1, 2, 1)
    assert there["closed_by_agent_product", "Agent B", "Services", "leads_closed"] == (None, 1, None)


def test_trends_without_deals_and_with_one_outcome(spark, scratch_dir):
    inputs = DealInputs(spark, write_tables(os.path.join(scratch_dir, "in"), edge_rows(1)))
    view = deal_view(inputs, None, None)
    none = view.limit(0)
    months = TR.open_pipeline_by_month_end(none).orderBy("month_end").collect()
    assert [r.month_end for r in months][::11] == [date(2024, 1, 31), date(2024, 12, 31)]
    assert {tuple(r)[1:] for r in months} == {(0, 0, 0, None)}
    assert {tuple(r)[1:] for r in TR.win_drivers(none).collect()} == {(0, 0, None, None)}
    assert {(r.closed_deals, r.strength) for r in TR.win_drivers(view.where("is_won")).collect()} == {(view.where("is_won").count(), None)}
    assert TR.loss_hotspots(none).count() == TR.closing_time_curve(none).count() == 0
    # Two products, one always won and the other always lost: the outcome is decided.
    decided = view.where("is_won OR is_lost").withColumn("product", F.when(F.col("is_won"), "a").otherwise("b"))
    (row,) = TR.win_drivers(decided).where("attribute = 'product'").collect()
    assert row.value_count == 2 and round(row.chi_square, 9) == row.closed_deals and round(row.strength, 9) == 1
    # Everyone who lost did so with b, so no segment can lose more than all of them.
    worst = TR.loss_hotspots(decided).orderBy("rank").first()
    lost = decided.where("is_lost").count()
    assert worst["rank"] == 1 and worst.lost_deals <= lost and worst.excess_lost > 0
