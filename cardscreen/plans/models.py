"""Jobs that learn from or link the cards on file."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators import classifier as M
from cardscreen.operators import identity as ID
from cardscreen.operators import profiles as PR
from cardscreen.plans import cards
from cardscreen.sources import lookups as L
from cardscreen.sources.tables import read_table


def link_shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of cards whose holders share an email or a phone number."""
    return ID.connected_cards(L.load_cardholders(read_table(spark, data_dir, "cardholders")))


def fit_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    reg_param: float = 0.01,
) -> DataFrame:
    """Learned weight of each rule signal for predicting past fraud.

    Returns one row per feature (``feature``, ``weight``), intercept last.
    """
    features = M.profile_features(PR.card_profiles(L.load_all(spark, data_dir)), as_of)
    model = M.fit(features, reg_param=reg_param)
    return spark.createDataFrame(M.weights(model), "feature STRING, weight DOUBLE")


def shared_identity_scores(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Each transaction's extended verdict with the size of its card's
    identity ring (cards linked by a shared email or phone), to see whether
    rings go with rejects. ``ring_size`` is NULL for unknown cards and 1 for
    a card on file whose holders share nothing."""
    verdicts = cards.score_extended(spark, data_dir, as_of)
    rings = link_shared_identities(spark, data_dir).select("card_id", "component_size")
    joined = verdicts.join(rings, "card_id", "left")
    ring_size = F.when(F.col("card_known"), F.coalesce(F.col("component_size"), F.lit(1).cast("long")))
    return joined.select(
        "topic", "kafka_partition", "msg_offset", "card_id", ring_size.alias("ring_size"), "score", "is_valid", "fail_reason"
    )
