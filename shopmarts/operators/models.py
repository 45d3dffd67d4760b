"""Learned models over the marts: refund propensity per order and a daily revenue forecast.

Both use Spark MLlib estimators, whose training is a distributed aggregation
(tree-aggregated gradients), and score with JVM-side transformers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (
    "units",
    "items",
    "gross",
    "avg_price",
    "has_price",
    "shipping",
    "has_shipping",
    "tax",
    "has_basket",
    "hour",
)
_CATEGORIES = ("payment", "region", "weekday")
_HASHED_FEATURES = 1 << 12


def order_features(fact_order_df: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Model features of each order, its refund label and a deterministic train/test split.

    Categorical text is normalised (trimmed, lower-cased) so spelling
    variants share a level; one order in ``holdout_buckets`` (by a hash of the
    order id) is held out for evaluation.
    """
    ts = F.col("order_at_ts")
    return fact_order_df.select(
        "order_id",
        F.col("is_refunded_flag").cast(T.DoubleType()).alias("label"),
        F.col("total_units_ordered").cast(T.DoubleType()).alias("units"),
        F.col("unique_items_ordered").cast(T.DoubleType()).alias("items"),
        F.col("gross_item_revenue").cast(T.DoubleType()).alias("gross"),
        F.coalesce(F.col("avg_price_per_unit").cast(T.DoubleType()), F.lit(0.0)).alias("avg_price"),
        F.col("avg_price_per_unit").isNotNull().cast(T.DoubleType()).alias("has_price"),
        F.coalesce(F.col("shipping_cost").cast(T.DoubleType()), F.lit(0.0)).alias("shipping"),
        F.col("shipping_cost").isNotNull().cast(T.DoubleType()).alias("has_shipping"),
        F.coalesce(F.col("tax_rate"), F.lit(0.0)).alias("tax"),
        (F.col("total_units_ordered") > 0).cast(T.DoubleType()).alias("has_basket"),
        F.coalesce(F.hour(ts), F.lit(0)).cast(T.DoubleType()).alias("hour"),
        F.coalesce(F.lower(F.trim(F.col("payment_method"))), F.lit("unknown")).alias("payment"),
        F.coalesce(F.upper(F.trim(F.col("state"))), F.lit("unknown")).alias("region"),
        F.coalesce(F.dayofweek(ts).cast(T.StringType()), F.lit("unknown")).alias("weekday"),
        (F.pmod(F.xxhash64("order_id"), F.lit(holdout_buckets)) == 0).alias("held_out"),
    )


def fit_refund_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Logistic regression on the training split: hashed categories plus numeric features.

    Hashing needs no list of the spellings found, and scores those not seen in training.
    """
    hasher = FeatureHasher(inputCols=list(_CATEGORIES), outputCol="categories", numFeatures=_HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=[*_NUMERIC, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, standardization=True, maxIter=100)
    return Pipeline(stages=[hasher, assembler, lr]).fit(features.where(~F.col("held_out")))


def score_refund_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each order's refund probability under ``model``, with its label and split."""
    return model.transform(features).select(
        "order_id",
        F.col("label").cast(T.IntegerType()).alias("is_refunded_flag"),
        vector_to_array("probability")[1].alias("refund_probability"),
        F.when(F.col("held_out"), "test").otherwise("train").alias("split"),
    )


def refund_propensity(fact_order_df: DataFrame) -> DataFrame:
    """Train on the order mart's training split and score every order's probability of refund."""
    features = order_features(fact_order_df)
    return score_refund_propensity(fit_refund_model(features), features)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out orders."""
    test = scored.where(F.col("split") == "test").select(
        F.col("is_refunded_flag").cast(T.DoubleType()).alias("label"), F.col("refund_probability").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(test)


def _time_features(df: DataFrame, origin) -> DataFrame:
    day = F.col("finance_date")
    return df.withColumn("t", F.datediff(day, origin).cast(T.DoubleType())).withColumns(
        {f"dow_{k}": (F.dayofweek(day) == k).cast(T.DoubleType()) for k in range(2, 8)}
    )


_TIME_INPUTS = ["t", *[f"dow_{k}" for k in range(2, 8)]]


def daily_revenue_forecast(dim_finance_df: DataFrame, horizon_days: int = 28, half_life_days: int = 180, value: str = "net_revenue") -> DataFrame:
    """Forecast a daily measure for ``horizon_days`` days after the calendar.

    A linear trend plus day-of-week effects is fitted by least squares on the
    whole calendar, then evaluated on the following days.  A day's weight halves
    with every ``half_life_days`` of age.  Returns (finance_date, horizon_day, predicted_net_revenue).
    """
    last = dim_finance_df.agg(F.max("finance_date").alias("last_day"))
    origin = last.scalar()
    weight = F.pow(F.lit(2.0), F.col("t") / half_life_days)
    train = _time_features(dim_finance_df, origin).select(*_TIME_INPUTS, F.col(value).cast(T.DoubleType()).alias("y"), weight.alias("weight"))
    assembler = VectorAssembler(inputCols=_TIME_INPUTS, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", weightCol="weight", regParam=0.0, solver="normal").fit(assembler.transform(train))
    future = last.select(
        "last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day")
    ).withColumn("finance_date", F.date_add(F.col("last_day"), F.col("horizon_day")))
    scored = model.transform(assembler.transform(_time_features(future, F.col("last_day"))))
    return scored.select(
        "finance_date",
        F.col("horizon_day").cast(T.IntegerType()).alias("horizon_day"),
        F.col("prediction").alias(f"predicted_{value}"),
    )
