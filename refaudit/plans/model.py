"""A learned invalidity score for referrals, trained on the rule verdicts.

Features come from the same enriched (referral, payment) rows the rules read, reduced
to one row per referral with the verdict's priority. Training runs on Spark ML
(distributed logistic regression); the train/holdout split is a hash of the referral
id, so it is stable across runs and partitionings. Scores let reviewers rank referrals
the rules leave undecided, or check how close a valid referral is to the boundary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.functions.times import hours_between
from refaudit.plans.verdicts import deciding_row_per_referral, classified_rows
from refaudit.sources.tables import Sources, job

NUMERIC_FEATURES = [
    "reward_value_f",
    "positive_reward",
    "no_reward",
    "has_transaction",
    "paid",
    "new_member",
    "paid_after_hours",
    "same_month_after_f",
    "membership_active_f",
    "referrer_deleted_f",
    "granted",
    "has_referrer",
    "zone_valid_f",
]
CATEGORICAL_FEATURES = ["status_key_f", "source_category_f"]

# Share of referrals held out for evaluation, chosen by a hash of the referral id.
HOLDOUT_SHARE = 0.2


def referral_features(src: Sources) -> DataFrame:
    """One feature row per referral, with its rule label (1 = invalid)."""
    best = deciding_row_per_referral(classified_rows(src))
    latency = hours_between("transaction_at", "referral_at")
    return best.select(
        "referral_id",
        (~F.col("is_business_logic_valid")).cast("double").alias("label"),
        F.coalesce(F.col("reward_value"), F.lit(0.0)).alias("reward_value_f"),
        F.coalesce(F.col("reward_value") > 0, F.lit(False)).cast("double").alias("positive_reward"),
        (F.col("reward_value").isNull() | (F.col("reward_value") == 0)).cast("double").alias("no_reward"),
        F.col("transaction_id").isNotNull().cast("double").alias("has_transaction"),
        F.coalesce(F.col("transaction_status") == "PAID", F.lit(False)).cast("double").alias("paid"),
        F.coalesce(F.col("transaction_type") == "NEW", F.lit(False)).cast("double").alias("new_member"),
        F.coalesce(F.signum(latency) * F.log1p(F.abs(latency)), F.lit(0.0)).alias("paid_after_hours"),
        F.col("same_month_after").cast("double").alias("same_month_after_f"),
        F.col("membership_active").cast("double").alias("membership_active_f"),
        F.col("referrer_is_deleted").cast("double").alias("referrer_deleted_f"),
        F.col("reward_granted_at").isNotNull().cast("double").alias("granted"),
        F.col("referrer_id").isNotNull().cast("double").alias("has_referrer"),
        F.col("zone_valid").cast("double").alias("zone_valid_f"),
        F.coalesce(F.col("status_key"), F.lit("unknown")).alias("status_key_f"),
        F.coalesce(F.col("referral_source_category"), F.lit("unknown")).alias("source_category_f"),
        (F.pmod(F.xxhash64("referral_id"), F.lit(1000)) < F.lit(int(HOLDOUT_SHARE * 1000))).alias("holdout"),
    )


def invalidity_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES]
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


@job
def invalid_referral_model(src: Sources) -> DataFrame:
    """Invalidity score of every referral from a model trained on the non-held-out ones.

    Returns ``referral_id, holdout, label, invalid_score, predicted_invalid`` and, on
    every row, ``holdout_auc``: the area under the ROC curve on the held-out referrals.
    """
    feats = referral_features(src).checkpoint(eager=True)
    model = invalidity_pipeline().fit(feats.where(~F.col("holdout")))
    scored = model.transform(feats).withColumn("invalid_score", vector_to_array("probability")[1])
    held = scored.where(F.col("holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
    return scored.select(
        "referral_id",
        "holdout",
        F.col("label").cast("int").alias("label"),
        "invalid_score",
        (F.col("prediction") > 0.5).alias("predicted_invalid"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
