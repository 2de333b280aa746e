"""Fraud probability of purchases, learned from confirmed outcomes.

The signals are the amount, what is on file for the card, and how often earlier
purchases with the card and at the merchant turned out to be fraud. Of those,
only reports of earlier days count, so a purchase is judged by what was known
when it was made. Reports are counted per day before anything is joined: a card
or merchant with many purchases costs one row for each day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.functions import checks as C
from cardscreen.operators.joins import join_totals
from cardscreen.operators import classifier
from cardscreen.operators.screening import utc_date

FEATURES = (
    "log_amount",
    "log_amount_squared",
    "is_refund",
    "no_amount",
    "card_known",
    "credit_points",
    "had_fraud",
    "had_chargeback",
    "had_criminal",
    "card_evidence",
    "merchant_evidence",
)

# A card or merchant without reports is taken to have this fraud share, held with
# the weight of this many reports.
PRIOR_SHARE = 0.05
PRIOR_REPORTS = 10.0


def _with_evidence(purchases: DataFrame, reports: DataFrame, key: str) -> DataFrame:
    """Add ``<key>_evidence``: log odds of fraud by the reports of earlier days."""
    asked = purchases.select(key, "day", F.lit(0).alias("frauds"), F.lit(0).alias("goods"))
    told = reports.select(
        key,
        F.col("reported_day").alias("day"),
        F.col("is_fraud").cast("int").alias("frauds"),
        (~F.col("is_fraud")).cast("int").alias("goods"),
    )
    per_day = asked.unionByName(told).groupBy(key, "day").agg(F.sum("frauds").alias("frauds"), F.sum("goods").alias("goods"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def known(count: str, prior: float) -> Column:
        return F.coalesce(F.sum(count).over(earlier), F.lit(0)) + F.lit(prior * PRIOR_REPORTS)

    evidence = F.log(known("frauds", PRIOR_SHARE) / known("goods", 1 - PRIOR_SHARE)).alias(f"{key}_evidence")
    return join_totals(purchases, per_day.select(key, "day", evidence), [key, "day"])


def purchase_features(purchases: DataFrame, outcomes: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """One row per purchase: the signals, whether it is to be predicted, and
    ``label`` where the model may learn from it.

    ``purchases`` have the card number, time and profile of their record. No
    outcome reported at or after ``cutoff`` is used.
    """
    told = outcomes.where(F.col("is_fraud").isNotNull() & (F.col("reported_at") < F.lit(cutoff)))
    base = purchases.select(
        "purchase_id",
        "msg_ts",
        "amount_cents",
        "card_known",
        "credit",
        "fraud_count",
        "criminal_count",
        "chargeback_count",
        F.coalesce("card_number", F.lit("")).alias("card"),
        F.coalesce("merchant_id", F.lit(-1)).alias("merchant"),
        utc_date("msg_ts").alias("day"),
    ).join(told.select("purchase_id", "is_fraud", utc_date("reported_at").alias("reported_day")), "purchase_id", "left")
    reports = base.where(F.col("is_fraud").isNotNull())
    known = _with_evidence(_with_evidence(base, reports, "card"), reports, "merchant")
    log_amount = F.log1p(F.abs(F.coalesce("amount_cents", F.lit(0))).cast("double"))
    is_later = F.col("msg_ts") >= F.lit(cutoff)
    return known.select(
        "purchase_id",
        is_later.alias("is_later"),
        F.when(~is_later, F.col("is_fraud").cast("double")).alias("label"),
        log_amount.alias("log_amount"),
        (log_amount * log_amount).alias("log_amount_squared"),
        classifier.flag(F.coalesce(F.col("amount_cents") < 0, F.lit(False))).alias("is_refund"),
        classifier.flag(F.col("amount_cents").isNull()).alias("no_amount"),
        classifier.flag(F.col("card_known")).alias("card_known"),
        C.credit_points("credit").cast("double").alias("credit_points"),
        classifier.flag(F.col("fraud_count") > 0).alias("had_fraud"),
        classifier.flag(F.col("chargeback_count") > 0).alias("had_chargeback"),
        classifier.flag(F.col("criminal_count") > 0).alias("had_criminal"),
        "card_evidence",
        "merchant_evidence",
    )


def fit(features: DataFrame) -> PipelineModel | None:
    """The model learned from the labelled rows; None unless both kinds occur."""
    labelled = features.where(F.col("label").isNotNull())
    if labelled.select("label").distinct().count() < 2:
        return None
    return classifier.fit(labelled, columns=FEATURES)


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """``purchase_id`` and ``fraud_probability``; the usual share of fraud
    where there was nothing to learn from."""
    if model is None:
        return features.select("purchase_id", F.lit(PRIOR_SHARE).alias("fraud_probability"))
    scored = model.transform(features)
    return scored.select("purchase_id", vector_to_array("probability").getItem(1).alias("fraud_probability"))


def ranking_quality(predictions: DataFrame, outcomes: DataFrame) -> float:
    """Share of (fraud, good) pairs in which the fraud has the higher
    probability, ties counting half."""
    known = predictions.join(outcomes.where(F.col("is_fraud").isNotNull()), "purchase_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label", numBins=0)
    return evaluator.evaluate(known.select("fraud_probability", F.col("is_fraud").cast("double").alias("label")))
