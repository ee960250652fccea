"""Default-risk scoring of approved loans with Spark ML.

The label of a loan is whether any of its repayments defaulted.  Features
are known when the loan is approved, so nothing about the loan's own
repayments leaks into them: amount, marketing cost, product, channel, life
event, the applicant's age and tenure, and the approval and disbursement
lags.  Loans are split into training and holdout sets by a hash of their id,
a logistic regression is fitted on the training set (distributed gradient
aggregation), and every approved loan gets a default probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import status_is

CATEGORICAL = ["product_type", "application_channel", "life_event"]
NUMERIC = ["log_amount", "marketing_cost", "age_years", "tenure_years", "days_to_approval",
           "days_to_disbursement"]
HOLDOUT_SHARE = 0.2


def loan_features(customers: DataFrame, apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per approved application id with its features and ``defaulted`` label."""
    approved = (apps.where(status_is("application_status", "approved"))
                .groupBy("application_id").agg(F.max(F.struct(*[F.col(c) for c in apps.columns])).alias("a"))
                .select("a.*"))
    # One customer row per id (the latest extract wins) so repeats do not duplicate loans.
    people = (customers.groupBy("customer_id")
              .agg(F.max(F.struct("creation_date", "date_of_birth", "life_event")).alias("c"))
              .select("customer_id", "c.creation_date", "c.date_of_birth", "c.life_event"))
    outcomes = repayments.groupBy("loan_id").agg(
        F.max(status_is("payment_status", "defaulted").cast("int")).alias("defaulted"))
    joined = (approved.join(people, "customer_id", "left")
              .join(outcomes, approved["application_id"] == outcomes["loan_id"], "left"))
    unknown = F.lit("unknown")
    return joined.select(
        "application_id", "customer_id",
        F.coalesce("product_type", unknown).alias("product_type"),
        F.coalesce("application_channel", unknown).alias("application_channel"),
        F.coalesce("life_event", unknown).alias("life_event"),
        F.log1p(F.col("loan_amount").cast("double")).alias("log_amount"),
        F.col("marketing_cost").cast("double").alias("marketing_cost"),
        (F.datediff("application_date", "date_of_birth") / 365.25).alias("age_years"),
        (F.datediff("application_date", "creation_date") / 365.25).alias("tenure_years"),
        F.datediff("approval_date", "application_date").cast("double").alias("days_to_approval"),
        F.datediff("disbursement_date", "application_date").cast("double").alias("days_to_disbursement"),
        F.coalesce("defaulted", F.lit(0)).cast("double").alias("defaulted"),
        F.col("loan_id").isNotNull().alias("has_repayments"),
        (F.pmod(F.xxhash64("application_id"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000)).alias("holdout"),
    ).fillna(0.0, subset=NUMERIC)


def default_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    features = VectorAssembler(inputCols=["numeric_scaled"] + [f"{c}_vec" for c in CATEGORICAL],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="defaulted", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, features, model])


def fit_default_model(features: DataFrame) -> PipelineModel:
    """Fit on loans outside the holdout that have repayment history."""
    return default_pipeline().fit(features.where(~F.col("holdout") & F.col("has_repayments")))


def score_loans(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every loan with its default probability."""
    scored = model.transform(features)
    return scored.select("application_id", "customer_id", "product_type",
                         F.col("defaulted").cast("int").alias("defaulted"),
                         vector_to_array("probability")[1].alias("default_probability"),
                         "holdout")


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on held-out loans with repayment history."""
    test = model.transform(features.where(F.col("holdout") & F.col("has_repayments")))
    evaluator = BinaryClassificationEvaluator(labelCol="defaulted", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(test)


def default_risk_scores(customers: DataFrame, apps: DataFrame, repayments: DataFrame) -> DataFrame:
    features = loan_features(customers, apps, repayments)
    return score_loans(fit_default_model(features), features)
