"""Estimates over the deal view: sketches for quantiles and distinct counts, calibration, and a win model.

Quantiles use Spark's `percentile_approx` (a mergeable Greenwald-Khanna
summary per group, combined map-side), with an accuracy chosen so the rank
error stays inside the stated bound at any data size. Distinct counts use
HyperLogLog++ (`approx_count_distinct`), whose registers are merged map-side
too. Neither collects a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.functions import rules as R
from crmstar.plans.view import deal_view_sql, sql_avg6, sql_pct

# Sketch accuracy: percentile_approx is within 1/accuracy of the asked rank
# (as a fraction of n); the HyperLogLog relative standard deviation.
QUANTILE_ACCURACY = 20_000
DISTINCT_RSD = 0.008


def days_to_close_quantiles(view: DataFrame, by: str = "industry") -> DataFrame:
    """Median and 90th-percentile days to close of won deals, per group (rank error 0.01 n)."""
    won = view.where(F.col("is_won") & F.col("days_to_close").isNotNull())
    q = F.percentile_approx("days_to_close", [0.5, 0.9], QUANTILE_ACCURACY)
    return won.groupBy(by).agg(F.count(F.lit(1)).alias("won_deals"), q.alias("_q")).select(
        by,
        "won_deals",
        F.col("_q")[0].cast("int").alias("median_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def deal_value_quantiles(view: DataFrame, by: str = "product") -> DataFrame:
    """50th, 90th and 99th percentile deal values per group (rank error 0.005 n)."""
    valued = view.where(F.col("deal_value").isNotNull())
    q = F.percentile_approx("deal_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return valued.groupBy(by).agg(F.count(F.lit(1)).alias("deals"), q.alias("_q")).select(
        by,
        "deals",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50_value"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90_value"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99_value"),
    )


def distinct_deals(view: DataFrame, by: str = "country") -> DataFrame:
    """Exact deal rows and estimated distinct source ids per group."""
    return view.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("source_id", DISTINCT_RSD).alias("distinct_source_ids"),
    )


def probability_calibration(view: DataFrame) -> DataFrame:
    """Per 10-point probability band: closed deals, wins, mean stated and observed win percent."""
    p = F.col("probability_pct")
    closed = view.where((F.col("is_won") | F.col("is_lost")) & p.between(0, 100))
    band = F.least(F.floor(p / 10) * 10, F.lit(90)).cast("int")
    won = F.count_if("is_won")
    return closed.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("closed_deals"),
        won.alias("won"),
        F.avg(p).cast("decimal(9,6)").alias("mean_stated_pct"),
        R.pct(won, F.count(F.lit(1))).alias("observed_win_pct"),
    )


# Inputs of the win model: categorical labels and numeric columns of the view.
MODEL_CATEGORIES = ("product", "sales_agent", "org_size_label", "industry", "country", "stage")
MODEL_NUMBERS = ("deal_value", "probability_pct")


def _features(categories=MODEL_CATEGORIES, numbers=MODEL_NUMBERS):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    indexed = [f"{c}__ix" for c in categories]
    encoded = [f"{c}__oh" for c in categories]
    doubles = [f"{c}__d" for c in numbers]
    imputed = [f"{c}__i" for c in numbers]
    stages = [
        StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=doubles, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False),
    ]
    return Pipeline(stages=stages), doubles


def _prepare(view: DataFrame, numbers=MODEL_NUMBERS) -> DataFrame:
    out = view
    for c in numbers:
        out = out.withColumn(f"{c}__d", F.col(c).cast("double"))
    return out


def train_win_model(view: DataFrame, reg_param: float = 0.01):
    """Fit a logistic regression of won against lost on the closed deals of the view."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    closed = _prepare(view.where(F.col("is_won") | F.col("is_lost"))).withColumn(
        "label", F.col("is_won").cast("double")
    )
    features, _ = _features()
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[features, model]).fit(closed)


def score_open_deals(view: DataFrame, model) -> DataFrame:
    """Open deals with the model's probability of being won."""
    from pyspark.ml.functions import vector_to_array

    open_deals = _prepare(view.where("is_open"))
    scored = model.transform(open_deals)
    return scored.select(
        "source_id",
        "sales_agent",
        "product",
        "stage",
        "probability_pct",
        "deal_value",
        F.round(vector_to_array("probability")[1], 6).alias("win_probability"),
    )


def win_propensity(view: DataFrame) -> DataFrame:
    """Train on the view's closed deals and score its open deals."""
    return score_open_deals(view, train_win_model(view))


# Calibration in DuckDB SQL over the input tables, used to test the job.
PROBABILITY_CALIBRATION_SQL = deal_view_sql() + f"""SELECT CAST(least(floor(probability_pct / 10) * 10, 90) AS INTEGER) AS band_low,
  count(*) AS closed_deals, count(*) FILTER (WHERE is_won) AS won,
  {sql_avg6('sum(CAST(probability_pct * 100 AS BIGINT))', 'count(*)', 2, 'DECIMAL(9,6)')} AS mean_stated_pct,
  {sql_pct('count(*) FILTER (WHERE is_won)', 'count(*)')} AS observed_win_pct
FROM deal_view WHERE (is_won OR is_lost) AND probability_pct BETWEEN 0 AND 100 GROUP BY 1"""
