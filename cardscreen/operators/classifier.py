"""Fraud-propensity model over card profiles.

The rule score adds fixed points per signal. This model learns weights for
the same signals from the cards on file, with past fraud as the label, so the
hand-set points can be checked against the data. Features are the rule
signals of each card's stored record (gate checks, identity points, credit
band, chargeback and criminal history); training is Spark MLlib logistic
regression, which aggregates gradients across executors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions import checks as C
from cardscreen.functions.text import nz
from cardscreen.rules import resolve_as_of

FEATURES = (
    "card_ok",
    "cvv_ok",
    "address_ok",
    "zip_ok",
    "expiry_ok",
    "has_name",
    "has_phone",
    "has_email",
    "credit_points",
    "has_chargeback",
    "has_criminal",
    "chargebacks",
)


def flag(c: Column) -> Column:
    """A boolean signal as 0.0 or 1.0."""
    return c.cast("double")


def profile_features(profiles: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """One feature row per card profile, with ``label`` = past fraud."""
    day = resolve_as_of(as_of)
    name = F.concat(nz("first_name"), F.lit(" "), nz("last_name"))
    return profiles.select(
        "card_id",
        flag(C.card_ok("card")).alias("card_ok"),
        flag(C.cvv_ok("cvv")).alias("cvv_ok"),
        flag(C.address_ok("bill_address")).alias("address_ok"),
        flag(C.zip_ok("bill_zip")).alias("zip_ok"),
        flag(C.expiry_ok("expiration", day)).alias("expiry_ok"),
        flag(name != " ").alias("has_name"),
        flag(C.phone_ok("phone")).alias("has_phone"),
        flag(C.present("email")).alias("has_email"),
        C.credit_points("credit").cast("double").alias("credit_points"),
        flag(F.col("chargeback_count") > 0).alias("has_chargeback"),
        flag(F.col("criminal_count") > 0).alias("has_criminal"),
        F.log1p(F.col("chargeback_count").cast("double")).alias("chargebacks"),
        flag(F.col("fraud_count") > 0).alias("label"),
    )


def fit(
    features: DataFrame, reg_param: float = 0.01, max_iter: int = 50, columns: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit a logistic regression of ``label`` on ``columns``.

    Training makes one pass over the rows per iteration, so the feature rows
    are kept (memory, spilling to disk) for the length of the fit instead of
    being recomputed from the lookup tables each time.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(columns), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )
    kept = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def weights(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, weight) pairs of a fitted model, intercept last."""
    lr = model.stages[-1]
    pairs = list(zip(FEATURES, (float(w) for w in lr.coefficients)))
    return pairs + [("intercept", float(lr.intercept))]


def fraud_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``card_id`` with the model's probability of past fraud."""
    scored = model.transform(features)
    return scored.select("card_id", vector_to_array("probability").getItem(1).alias("propensity"))
