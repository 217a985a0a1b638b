"""Runnable jobs: each takes a SparkSession and the folder of input tables.

A job reads the Parquet input tables from `tables_dir` and returns its result
as a DataFrame. Jobs that write tables (the warehouse load, the exports, the
landing of feed files) write under the warehouse folder set by the session
setting `crmstar.warehouse.dir`.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.functions import rules as R
from crmstar.operators import dimensions as D
from crmstar.operators import facts as FX
from crmstar.operators import keys as K
from crmstar.operators import quality as Q
from crmstar.operators.materialize import cut_lineage, warehouse_base
from crmstar.plans import dashboard as B
from crmstar.plans import estimates as E
from crmstar.plans import history as H
from crmstar.plans import landed as LD
from crmstar.plans import load as L
from crmstar.plans import refresh as RF
from crmstar.plans import trends as TR
from crmstar.plans import warehouse as W
from crmstar.sources import landing as LF
from crmstar.plans import reports as A
from crmstar.plans.inputs import DealInputs
from crmstar.plans.view import VIEW_COLUMNS, deal_view as _deal_view, in_window


def _view(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return _deal_view(DealInputs(spark, tables_dir), **kw)


# The enriched deal view and the six validation reports.


def deal_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir).select(*VIEW_COLUMNS)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.kpi_summary(_view(spark, tables_dir))


def closed_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.closed_by_product(_view(spark, tables_dir))


def actual_vs_expected_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.actual_vs_expected_by_month(_view(spark, tables_dir))


def probability_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.probability_buckets(_view(spark, tables_dir))


def closed_by_agent_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.closed_by_agent_product(_view(spark, tables_dir))


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.agent_scorecard(_view(spark, tables_dir))


def conversion_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conversion_by_country(_view(spark, tables_dir))


# Dashboard pages.


def lead_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.lead_distribution(_view(spark, tables_dir))


def measures_by_country_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.measures_by(_view(spark, tables_dir), ["country", "org_size_label"], B.COUNTRY_SIZE_MEASURES)


def outcome_rates_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.outcome_rates(_view(spark, tables_dir), "country")


def offer_acceptance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.offer_acceptance_rate(_view(spark, tables_dir))


def closed_share_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.closed_share_by_product(_view(spark, tables_dir))


def conversion_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.conversion_vs_average(_view(spark, tables_dir), "country")


def industry_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.industry_scorecard(_view(spark, tables_dir))


def forecast_gap_by_close_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.forecast_gap_by_close_month(_view(spark, tables_dir))


def monthly_close_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_close_trend(_view(spark, tables_dir))


def bucket_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bucket_vs_average(_view(spark, tables_dir))


def high_risk_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.high_risk_by_product(_view(spark, tables_dir))


def high_risk_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.high_risk_worklist(_view(spark, tables_dir), k=10, per="sales_agent")


def high_probability_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.high_probability_deals(_view(spark, tables_dir))


def product_market_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.product_market_matrix(_view(spark, tables_dir), "country")


def funnel_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.pipeline_by(_view(spark, tables_dir, sequences=True), "stage")


def funnel_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.pipeline_by(_view(spark, tables_dir, sequences=True), "status")


def risk_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.risk_level_summary(_view(spark, tables_dir))


def sliced_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.sliced_kpi_summary(_view(spark, tables_dir))


def industry_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.leaders(_view(spark, tables_dir), "industry", k=5)


def late_deals_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.late_deals_by_agent(_view(spark, tables_dir))


def kpi_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.kpi_by_year(_view(spark, tables_dir, date_from=None, date_to=None))


def agent_rank_by_close_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.agent_rank_by_close_month(_view(spark, tables_dir), k=3)


def overdue_open_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.overdue_open_deals(_view(spark, tables_dir))


def open_pipeline_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.open_pipeline_by_month_end(_view(spark, tables_dir, date_from=None, date_to=None))


def conversion_by_lead_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.conversion_by_lead_cohort(_view(spark, tables_dir))


def win_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.win_drivers(_view(spark, tables_dir))


def forecast_gap_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.forecast_gap_causes(_view(spark, tables_dir))


def loss_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.loss_hotspots(_view(spark, tables_dir))


def closing_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.closing_time_curve(_view(spark, tables_dir))


# Estimates.


def approx_days_to_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.days_to_close_quantiles(_view(spark, tables_dir), "industry")


def approx_deal_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.deal_value_quantiles(_view(spark, tables_dir), "product")


def approx_distinct_deals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.distinct_deals(_view(spark, tables_dir), "country")


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.probability_calibration(_view(spark, tables_dir))


def win_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.win_propensity(_view(spark, tables_dir))


# Checks on the extract.


def dropped_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    dropped = Q.dropped_deals(DealInputs(spark, tables_dir).rows)
    return _stored(dropped, tables_dir, "dropped_deals").drop("deal_value")


def dropped_deal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dropped_deal_summary(Q.dropped_deals(DealInputs(spark, tables_dir).rows))


def audit_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_deals(DealInputs(spark, tables_dir).rows)


def twin_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.twin_deals(DealInputs(spark, tables_dir).rows)


def source_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.source_id_conflicts(DealInputs(spark, tables_dir).rows)


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.replayed_batches(DealInputs(spark, tables_dir).extract)


def label_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DealInputs(spark, tables_dir)
    return Q.label_spelling_variants(inputs.rows, inputs.members)


def staging_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.staging_column_profile(DealInputs(spark, tables_dir).extract)


def reconcile_expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, loaded = _loaded(spark, tables_dir)
    forecast = _stored(FX.fact_deal_forecast(loaded), tables_dir, "fact_deal_forecast")
    reported = FX.fact_deal(loaded).where(in_window(R.REPORT_FROM, R.REPORT_TO) & F.col("status_id").isNotNull())
    return Q.reconcile_expected_value(reported, forecast)


# Changes between batches.


def dimension_sequence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dimension_sequence_history(DealInputs(spark, tables_dir))


def build_deal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_deal_history(DealInputs(spark, tables_dir), _warehouse_root(spark, tables_dir, "history", fresh=True))


def compare_report_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six reports twice, without and with the batches not yet committed, and list what changed."""
    inputs = DealInputs(spark, tables_dir)
    view = cut_lineage(_deal_view(inputs))
    committed = inputs.batch_log.where("outcome = 'committed'").select("batch_id").distinct()
    root = _warehouse_root(spark, tables_dir, "releases", fresh=True)
    RF.publish(spark, root, RF.report_tables(view.join(committed, "batch_id", "left_semi")), "earlier")
    RF.publish(spark, root, RF.report_tables(view), "later")
    return RF.compare_releases(RF.read_release(spark, root, "earlier"), RF.read_release(spark, root, "later"))


# Dimensions, keys and facts. Each run writes its tables to a folder of its own and returns them as stored.


def _stored(df: DataFrame, tables_dir: str, table: str) -> DataFrame:
    root = _warehouse_root(df.sparkSession, tables_dir, "facts", fresh=True)
    return W.write_table(df, root, table, by="batch_id")


def upsert_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = DealInputs(spark, tables_dir).dimensions.df
    W.write_dimensions(members, _warehouse_root(spark, tables_dir, "dimensions", fresh=True))
    return members.select("dimension", "member_id", "label", "sequence", "is_new")


def dimension_sequence_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DealInputs(spark, tables_dir)
    staged = LF.staged_lines(LF.conformed_lines(inputs.feed_text), FX.load_time())
    return D.sequence_conflicts_over_lines(staged, inputs.members)


def assign_deal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DealInputs(spark, tables_dir)
    return K.assign_deal_keys(inputs.rows).select("batch_id", "source_id", "deal_id", "is_generated")


def _loaded(spark: SparkSession, tables_dir: str):
    inputs = DealInputs(spark, tables_dir)
    keyed = K.assign_deal_keys(inputs.rows)
    return inputs, cut_lineage(FX.loaded_deals(keyed, inputs.dimensions))


def build_fact_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(FX.fact_deal(_loaded(spark, tables_dir)[1]), tables_dir, "fact_deal")


def build_fact_deal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = FX.fact_deal_status(_loaded(spark, tables_dir)[1])
    return _stored(facts, tables_dir, "fact_deal_status").select(*FX.FACT_STATUS_COLUMNS)


def build_fact_deal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = FX.fact_deal_forecast(_loaded(spark, tables_dir)[1])
    return _stored(facts, tables_dir, "fact_deal_forecast").select(*FX.FACT_FORECAST_COLUMNS)


def _facts(spark: SparkSession, tables_dir: str):
    inputs, loaded = _loaded(spark, tables_dir)
    return inputs, loaded, L.fact_tables(loaded)


def fact_not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.fact_not_null_check(_facts(spark, tables_dir)[2])


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, _, facts = _facts(spark, tables_dir)
    return Q.duplicate_key_check(facts, inputs.dimensions.df)


def orphan_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, _, facts = _facts(spark, tables_dir)
    return Q.orphan_key_check(facts, inputs.dimensions)


def match_back_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DealInputs(spark, tables_dir)
    keyed = K.assign_deal_keys(inputs.rows)
    return Q.match_back_counts(FX.loadable(keyed), inputs.rows)


# Landing, loading and publishing. These write under the warehouse folder.


def _warehouse_root(spark: SparkSession, tables_dir: str, job: str, fresh: bool = False) -> str:
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    leaf = f"{digest}-{uuid.uuid4().hex[:8]}" if fresh else digest
    return os.path.join(warehouse_base(spark), job, leaf)


def land_deal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DealInputs(spark, tables_dir)
    root = _warehouse_root(spark, tables_dir, "landing", fresh=True)
    return LF.land(inputs.feed_text, root)


def land_csv_files(spark: SparkSession, files: str) -> DataFrame:
    """Land a folder of CSV deal files: number their lines, stage the valid ones, quarantine the others."""
    root = _warehouse_root(spark, files, "landing", fresh=True)
    return LF.land(LF.read_landed_files(spark, files), root)


def load_landed_files(spark: SparkSession, files: str, tables_dir: str) -> DataFrame:
    """Load a folder of CSV deal files into a new warehouse that starts with the known members; one receipt per file."""
    warehouse = L.Warehouse(spark, _warehouse_root(spark, files, "landed", fresh=True))
    return LD.load_landed_files(warehouse, files, DealInputs(spark, tables_dir).members)


def repair_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the rejected lines of the feed whose dates or numbers are only written differently."""
    return LF.repair(DealInputs(spark, tables_dir).feed_text, _warehouse_root(spark, tables_dir, "repaired", fresh=True))


def quarantine_bad_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = LF.quarantined_fields(LF.conformed_lines(DealInputs(spark, tables_dir).feed_text))
    return W.write_table(rejected, _warehouse_root(spark, tables_dir, "landing", fresh=True), "quarantine")


def create_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _warehouse_root(spark, tables_dir, "declared", fresh=True)
    return W.create_warehouse(spark, root, DealInputs(spark, tables_dir).members)


def load_warehouse_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "warehouse"))
    return L.load_warehouse_batches(DealInputs(spark, tables_dir), warehouse)


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new warehouse to the state that the run log records, then resume the load in it."""
    inputs = DealInputs(spark, tables_dir)
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "resumed", fresh=True))
    committed = inputs.batch_log.where("outcome = 'committed'").select("batch_id").distinct()
    if not inputs.extract.join(committed, "batch_id", "left_semi").isEmpty():
        L.load_warehouse_batches(inputs, warehouse, only=committed)
    return L.resume_interrupted_load(inputs, warehouse, inputs.batch_log)


def warehouse_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a new warehouse, then count the rows of each declared table and those that break its rules."""
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "inventory", fresh=True))
    L.load_warehouse_batches(DealInputs(spark, tables_dir), warehouse)
    return warehouse.inventory()


def overlapping_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let two runs load every batch into one new warehouse at the same time; say what each batch holds and who loaded it."""
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "shared", fresh=True))

    def load(run: str) -> None:
        L.load_warehouse_batches(DealInputs(spark, tables_dir), warehouse, run_id=run)

    with ThreadPoolExecutor(2) as pool:
        for done in [pool.submit(load, run) for run in ("first", "second")]:
            done.result()
    return L.batch_commits(warehouse)


def withdraw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a new warehouse, then take its latest batch out again."""
    inputs = DealInputs(spark, tables_dir)
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "withdrawn", fresh=True))
    L.load_warehouse_batches(inputs, warehouse)
    return warehouse.withdraw(inputs.extract.agg(F.max("batch_id").alias("batch_id")))


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "warehouse"))
    L.load_warehouse_batches(DealInputs(spark, tables_dir), warehouse)
    return RF.refresh_reports(warehouse, warehouse.path("reports"))


def export_bi_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = L.Warehouse(spark, _warehouse_root(spark, tables_dir, "warehouse"))
    L.load_warehouse_batches(DealInputs(spark, tables_dir), warehouse)
    return RF.export_bi_model(warehouse, warehouse.path("bi_export"))


def open_pipeline_by_agent_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.open_pipeline_by_agent_stage(_view(spark, tables_dir, sequences=True))
