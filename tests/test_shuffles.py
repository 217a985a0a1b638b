"""Checks of the extract leave out rows that can't matter before they shuffle whole rows."""

import pytest

from crmstar.operators import quality as Q
from crmstar.plans.history import deal_versions
from crmstar.plans.inputs import DealInputs
from fixtures import edge_rows, write_tables


@pytest.fixture
def inputs(spark, scratch_dir):
    """Two batches, the second delivered twice; source ids 1 to 15 come in both. Only joins that ask for it broadcast."""
    rows = [r for batch in (1, 2) for r in edge_rows(batch)] + [{**r, "load_dts": r["load_dts"].replace(day=2)} for r in edge_rows(2)]
    rows += [{**r, "source_id": 100 + n} for n, r in enumerate(edge_rows(1))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield DealInputs(spark, write_tables(scratch_dir, rows))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deals_on_one_row_keep_their_place(inputs):
    versions, _ = deal_versions(inputs)
    assert "is_shared" in plan(versions)
    assert versions.where("source_id >= 100 AND version = 1 AND to_batch_id IS NULL").count() == 15
    assert versions.where("source_id < 100").count() == 15


def test_source_ids_on_one_row_are_left_out_early(inputs):
    conflicts = Q.source_id_conflicts(inputs.rows)
    assert plan(conflicts).count("LeftSemi, BuildRight") == 2
    assert {(r.source_id, tuple(r.batches), r.versions) for r in conflicts.collect()} == {(n, (1, 2), 1) for n in range(1, 16)}


def test_batches_delivered_once_are_left_out_early(inputs):
    replayed = Q.replayed_batches(inputs.extract)
    assert plan(replayed).count("LeftSemi, BuildRight") == 1
    assert [(r.batch_id, r.deliveries, r.identical) for r in replayed.collect()] == [(2, 2, True)]


def test_rows_without_twin_are_left_out_early(inputs):
    twins = Q.twin_deals(inputs.rows)
    assert plan(twins).count("LeftSemi, BuildRight") == 2
    assert sorted((r.source_id, r.copies, r.batches) for r in twins.collect()) == [(n, 2, [1, 2]) for n in range(1, 16)]
