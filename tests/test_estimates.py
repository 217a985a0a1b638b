"""Sketch estimates stay within their stated error; the win model beats chance on held-out deals."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from crmstar.plans import estimates as E
from crmstar.plans.inputs import DealInputs
from crmstar.plans.view import deal_view


def _view(spark, data_root, folder="sf0.01"):
    return deal_view(DealInputs(spark, os.path.join(data_root, folder)))


def _ranks_of(view, by, column, value):
    """For each group, the 1-based rank range (first, last) a value occupies in ascending order."""
    w = Window.partitionBy(by).orderBy(column)
    ranked = view.where(F.col(column).isNotNull()).withColumn("r", F.row_number().over(w))
    return ranked, w


def test_quantiles_within_rank_error(spark, data_root):
    view = _view(spark, data_root)
    got = {r.product: r for r in E.deal_value_quantiles(view, "product").collect()}
    vals = view.where(F.col("deal_value").isNotNull()).select("product", "deal_value").collect()
    by = {}
    for r in vals:
        by.setdefault(r.product, []).append(r.deal_value)
    for product, values in by.items():
        values.sort()
        n = len(values)
        row = got[product]
        assert row.deals == n
        for q, est in ((0.5, row.p50_value), (0.9, row.p90_value), (0.99, row.p99_value)):
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            target = q * n
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_days_quantiles_within_rank_error(spark, data_root):
    view = _view(spark, data_root)
    got = {r.industry: r for r in E.days_to_close_quantiles(view, "industry").collect()}
    rows = view.where(F.col("is_won") & F.col("days_to_close").isNotNull()).select("industry", "days_to_close").collect()
    by = {}
    for r in rows:
        by.setdefault(r.industry, []).append(r.days_to_close)
    for industry, values in by.items():
        values.sort()
        n = len(values)
        row = got[industry]
        assert row.won_deals == n
        for q, est in ((0.5, row.median_days), (0.9, row.p90_days)):
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_estimate_within_three_percent(spark, data_root):
    view = _view(spark, data_root)
    est = {r.country: r for r in E.distinct_deals(view, "country").collect()}
    exact = view.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_id").alias("d")).collect()
    for r in exact:
        assert est[r.country].rows == r.rows
        assert abs(est[r.country].distinct_source_ids - r.d) <= 0.03 * r.d + 1


def test_win_model_beats_chance_on_held_out_deals(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    view = _view(spark, data_root)
    closed = view.where(F.col("is_won") | F.col("is_lost"))
    train, test = closed.randomSplit([0.7, 0.3], seed=7)
    model = E.train_win_model(train)
    scored = model.transform(E._prepare(test).withColumn("label", F.col("is_won").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.55
    out = E.score_open_deals(view, model)
    assert out.count() == view.where("is_open").count()
    assert out.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
