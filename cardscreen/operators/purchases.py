"""Purchases: what was bought with the cards of the payment messages.

A purchase names the record it was charged for by its coordinates. The record
gives the card number and the time. A single card or merchant may hold a large
share of all purchases, so nothing here gathers a card or a merchant in one
task: counts are combined before each shuffle, running totals are cut into
slices of time, and joins can be split within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.functions.text import card_key
from cardscreen.operators.joins import join_totals
from cardscreen.schemas import MESSAGE_KEY

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
SLICE = HOUR // 6


def dated_purchases(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Each purchase with ``card_number`` (separators removed; NULL if empty) and
    ``msg_ts`` of its record. Purchases without a record are left out.

    ``records`` are transactions with ``card`` and ``msg_ts``, copies dropped.
    """
    dated = records.select(*MESSAGE_KEY, "msg_ts", card_key("card").alias("card_number"))
    return purchases.join(dated, list(MESSAGE_KEY)).drop(*MESSAGE_KEY)


def _leaving_times(purchases: DataFrame) -> DataFrame:
    """Add ``left``: when a purchase stops counting for its merchant. A merchant counts once: from
    a visit until the next one there, or until the window has passed.

    The next visit is sought within a slice of time. Behind its last visit, each slice has a row
    with the first visit of a later slice.
    """
    place = ["card_number", "merchant_id"]
    sliced = purchases.withColumn("slice", F.floor(F.col("t") / SLICE))
    later = Window.partitionBy(*place).orderBy("slice")
    firsts = sliced.groupBy(*place, "slice").agg(F.min("t").alias("first"))
    firsts = firsts.select(*place, "slice", F.lead("first").over(later).alias("t")).where(F.col("t").isNotNull())
    visits = Window.partitionBy(*place, "slice").orderBy("t")
    both = sliced.unionByName(firsts, allowMissingColumns=True)
    left = F.least(F.lead("t").over(visits), F.col("t") + DAY + 1)
    return both.withColumn("left", left).where(F.col("purchase_id").isNotNull()).drop("slice")


_TOTALS = ("purchases", "cents", "merchants", "amounts")


def _event(at: Column, asks: str | None = None, **changes: Column | int) -> Column:
    """A change of a card's running totals at one instant, or a question for them."""
    return F.struct(
        at.alias("at"), F.lit(asks).alias("asks"), *[F.lit(changes.get(c, 0)).cast("long").alias(c) for c in _TOTALS]
    )


def velocity(dated: DataFrame) -> DataFrame:
    """Counts, amounts and merchants of each purchase's card over the hour and
    the 24 hours up to it (both ends included), and the mean of all its earlier
    amounts.

    A window's count is the card's running total at its end less the total just
    before its start, so a purchase costs the same however many its windows
    hold. The timeline of a card is cut into slices of ten minutes, and what came
    before a slice enters it as one row of totals. A purchase asks for each
    total in the slice where it lies, so even a card that makes most of a day's
    purchases is spread over many tasks.
    """
    purchases = dated.select(
        "purchase_id", "card_number", "merchant_id", "amount_cents", F.unix_micros("msg_ts").alias("t")
    )
    cents, at = F.coalesce("amount_cents", F.lit(0)), F.col("t")
    merchant, amount = F.col("merchant_id").isNotNull().cast("long"), F.col("amount_cents").isNotNull().cast("long")
    events = _leaving_times(purchases).select(
        "card_number",
        "purchase_id",
        F.inline(
            F.array(
                _event(at, "now", purchases=1, cents=cents, merchants=merchant, amounts=amount),
                _event(F.col("left"), merchants=-merchant),
                _event(at - HOUR - 1, "hour"),
                _event(at - DAY - 1, "day"),
            )
        ),
    ).withColumn("slice", F.floor(F.col("at") / SLICE))

    earlier = Window.partitionBy("card_number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = events.groupBy("card_number", "slice").agg(*[F.sum(c).alias(c) for c in _TOTALS])
    carried = per_slice.select(
        "card_number", "slice", (F.col("slice") * SLICE - 1).alias("at"), *[F.sum(c).over(earlier).alias(c) for c in _TOTALS]
    )
    in_slice = Window.partitionBy("card_number", "slice").orderBy("at")
    so_far, before = (in_slice.rangeBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    answers = events.unionByName(carried, allowMissingColumns=True).select(
        "purchase_id",
        "asks",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _TOTALS],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("cents", "amounts")],
    )

    def since(start: str, total: str) -> Column:
        """The total at the purchase less the total before the window."""
        sign = F.when(F.col("asks") == "now", 1).when(F.col("asks") == start, -1).otherwise(0)
        return F.sum(sign * F.col(total))

    def now(total: str) -> Column:
        return F.sum(F.when(F.col("asks") == "now", F.col(total)))

    return answers.where(F.col("asks").isNotNull()).groupBy("purchase_id").agg(
        since("hour", "purchases").alias("purchases_1h"),
        since("hour", "cents").alias("cents_1h"),
        since("day", "purchases").alias("purchases_24h"),
        since("day", "cents").alias("cents_24h"),
        now("merchants").alias("merchants_24h"),
        F.try_divide(now("cents_before").cast("double"), now("amounts_before")).alias("mean_cents_before"),
    )


def compromised_merchants(dated: DataFrame, outcomes: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, how many cards bought there, and how many of them did so
    at most ``days`` times 24 hours before their first fraud."""
    frauds = dated.join(outcomes.where("is_fraud").select("purchase_id"), "purchase_id")
    first_fraud = frauds.groupBy("card_number").agg(F.min(F.unix_micros("msg_ts")).alias("first_fraud"))
    before = F.col("first_fraud") - F.unix_micros("msg_ts")
    exposed = F.coalesce((before > 0) & (before <= F.lit(days * DAY)), F.lit(False))
    cards = (
        dated.where(F.col("merchant_id").isNotNull())
        .transform(join_totals, first_fraud, ["card_number"])
        .groupBy("merchant_id", "card_number")
        .agg(F.max(exposed).alias("exposed"))
    )
    return cards.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("exposed").alias("exposed_cards")
    )


def reconcile(purchases: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Records whose purchases don't fit their ``verdict``: a valid record has exactly one, any other
    none. ``verdicts`` has each record once; purchases without a record are ``unknown``."""
    charged = purchases.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.coalesce("amount_cents", F.lit(0))).alias("charged_cents")
    )
    held = verdicts.join(charged, list(MESSAGE_KEY), "full").select(
        *MESSAGE_KEY,
        F.coalesce("verdict", F.lit("unknown")).alias("verdict"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("charged_cents", F.lit(0)).alias("charged_cents"),
    )
    return held.where(F.col("purchases") != (F.col("verdict") == "valid").cast("int"))


def verdict_performance(purchases: DataFrame, outcomes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """What each score threshold rejects and accepts among purchases known to
    be fraud or good. A purchase is rejected when its score is below it.

    Purchases are first counted per score. There are no more scores than the
    rules can give, so the running totals over them fit one small task.
    """
    known = outcomes.where(F.col("is_fraud").isNotNull()).select("purchase_id", "is_fraud")
    scored = purchases.join(known, "purchase_id").join(verdicts.select(*MESSAGE_KEY, "score"), list(MESSAGE_KEY))
    fraud = F.col("is_fraud")
    per_score = scored.groupBy("score").agg(
        F.count_if(fraud).alias("fraud"),
        F.count_if(~fraud).alias("good"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount_cents"))), F.lit(0)).alias("cents"),
    )
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("score").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return per_score.select(
        F.col("score").alias("threshold"),
        F.coalesce(F.sum("fraud").over(below), F.lit(0)).alias("fraud_rejected"),
        F.sum("fraud").over(above).alias("fraud_accepted"),
        F.coalesce(F.sum("good").over(below), F.lit(0)).alias("good_rejected"),
        F.sum("good").over(above).alias("good_accepted"),
        F.sum("cents").over(above).alias("fraud_accepted_cents"),
    )
