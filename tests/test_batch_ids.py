"""Jobs that key deals work on extracts whose batch ids are beyond 32 bits."""

import os

import pytest

from crmstar import jobs
from crmstar.sources.tables import BATCH_LOG_SCHEMA
from fixtures import edge_rows, write_tables

LARGE = 100_700_000_000
JOBS = [
    "build_fact_deal",
    "match_back_counts",
    "load_warehouse_batches",
    "fact_not_null_check",
    "build_fact_deal_status",
    "build_fact_deal_forecast",
    "orphan_key_check",
    "reconcile_expected_value",
    "duplicate_key_check",
    "refresh_reports",
    "overlapping_loads",
    "withdraw_batch",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [{**r, "source_id": None} for b in (LARGE, LARGE + 1) for r in edge_rows(b)]
    folder = write_tables(str(tmp_path_factory.mktemp("large-ids")), rows)
    spark.createDataFrame([], BATCH_LOG_SCHEMA).write.parquet(os.path.join(folder, "batch_log.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_large_batch_ids(spark, tables, job):
    assert getattr(jobs, job)(spark, tables).collect()
