"""Jobs that build warehouse tables write them, and the checks compare what is stored."""

import glob
import os

from pyspark.sql import functions as F

from crmstar import jobs
from crmstar.operators import quality as Q
from crmstar.operators.facts import load_time
from crmstar.operators.materialize import warehouse_base

from fixtures import edge_rows, write_tables


def stored(spark, table):
    """Folders of the table written so far by the jobs."""
    return set(glob.glob(os.path.join(warehouse_base(spark).removeprefix("file:"), "*", "*", table)))


def test_jobs_write_the_tables_they_return(spark, scratch_dir):
    tables = write_tables(os.path.join(scratch_dir, "in"), edge_rows(1) + edge_rows(2))
    for table, job in (("fact_deal", jobs.build_fact_deal), ("fact_deal_status", jobs.build_fact_deal_status),
                       ("fact_deal_forecast", jobs.build_fact_deal_forecast), ("dropped_deals", jobs.dropped_deals)):
        before = stored(spark, table)
        result = job(spark, tables)
        (path,) = stored(spark, table) - before
        assert {p.rpartition("/")[2] for p in glob.glob(f"{path}/batch_id=*")} == {"batch_id=1", "batch_id=2"}
        assert dict(result.dtypes).get("batch_id", "bigint") == "bigint"
        assert spark.read.parquet(path).count() == result.count() > 0
    before = stored(spark, "dim_owner")
    members = jobs.upsert_dimensions(spark, tables)
    (path,) = stored(spark, "dim_owner") - before
    assert sorted(r.owner_name for r in spark.read.parquet(path).collect()) == ["Agent A", "Agent B", "Agent C"]
    assert members.where("dimension = 'owner'").count() == 3


def test_reconcile_reports_a_changed_stored_value(spark):
    deals = spark.sql("""SELECT id AS deal_id, date'2024-03-05' AS lead_acquisition_date,
        CAST(100 AS decimal(18,2)) AS deal_value, CAST(50 AS decimal(5,2)) AS probability_pct FROM range(3)""")
    right = deals.select("deal_id", F.lit(50).cast("decimal(18,2)").alias("expected_value"))
    (row,) = Q.reconcile_expected_value(deals, right).collect()
    assert (row.report_value, row.stored_value, row.difference, row.deals_differing) == (150, 150, 0, 0)
    wrong = right.withColumn("expected_value", F.when(F.col("deal_id") == 1, F.lit(51)).otherwise(F.col("expected_value")).cast("decimal(18,2)"))
    (row,) = Q.reconcile_expected_value(deals, wrong).collect()
    assert (row.stored_value, row.difference, row.deals_differing) == (151, 1, 1)
