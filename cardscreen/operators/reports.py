"""Reports over scored transactions: outcome counts, rule-set differences,
reject counts, card-testing monitors and approximate card statistics.

All grouping is by built-in aggregates, which combine rows map-side before the
shuffle; a card number holding a large share of all rows therefore sends one
partial row per task, not its rows.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions import checks as C
from cardscreen.functions.text import card_key
from cardscreen.operators.explore import count_records
from cardscreen.rules import resolve_as_of
from cardscreen.schemas import MESSAGE_KEY
from cardscreen.session import stored

_MICROS_PER_DAY = 86_400_000_000


def outcome_summary(scored: DataFrame, threshold: int = 80) -> DataFrame:
    """Rows counted per (fail_reason, score): failing rows form (check, 0)
    groups, passing rows (NULL, score) groups."""
    return (
        scored.groupBy("fail_reason", "score")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("fail_reason", "score", (F.col("score") >= threshold).alias("is_valid"), "n")
    )


def rule_set_diff(txns: DataFrame, as_of: _dt.date | str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose compat and standard scores differ, with both verdicts."""
    day = resolve_as_of(as_of)
    compat_reason = C.fail_reason(C.gate_checks(day, "compat"))
    standard_reason = C.fail_reason(C.gate_checks(day, "standard"))
    both = txns.select(
        *keep,
        F.when(compat_reason.isNull(), C.base_points("compat")).otherwise(F.lit(0)).alias("score_compat"),
        F.when(standard_reason.isNull(), C.base_points("standard")).otherwise(F.lit(0)).alias("score_standard"),
        compat_reason.alias("fail_reason_compat"),
        standard_reason.alias("fail_reason_standard"),
    )
    return both.where(F.col("score_compat") != F.col("score_standard"))


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Distinct rejected records counted per topic and reason."""
    return (
        rejects.select(*MESSAGE_KEY, "reason")
        .distinct()
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def add_up(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial counts of separate slices of the rows as one row per ``keys``: counts are summed,
    ``first_...`` and ``last_...`` times keep the earliest and latest."""

    def total(name: str) -> Column:
        best = F.min if name.startswith("first_") else F.max if name.startswith("last_") else F.sum
        return best(name).alias(name)

    return partials.groupBy(*keys).agg(*[total(c) for c in partials.columns if c not in (*keys, "batch_id")])


def attempt_partials(scored: DataFrame) -> DataFrame:
    """Partial counts for :func:`card_attempt_summary`: per normalized card
    number, CVV and expiry text, the attempts, valid attempts and first and
    last ``msg_ts``. Partials of separate slices of the rows add up."""
    return (
        scored.withColumn("_card", card_key("card"))
        .where(F.col("_card").isNotNull())
        .groupBy(
            F.col("_card").alias("card"),
            F.coalesce("cvv", F.lit("")).alias("cvv"),
            F.coalesce("expiration", F.lit("")).alias("expiration"),
        )
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("is_valid")).alias("valid_attempts"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )


def attempts_from_partials(partials: DataFrame) -> DataFrame:
    """Combine :func:`attempt_partials` rows into the per-card summary."""
    return partials.groupBy("card").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("valid_attempts").alias("valid_attempts"),
        F.count_distinct("cvv").alias("distinct_cvvs"),
        F.count_distinct("expiration").alias("distinct_expirations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def reject_reasons_by_hour(rejects: DataFrame) -> DataFrame:
    """Distinct rejected records per UTC hour of ``msg_ts``, topic and reason."""
    return (
        rejects.select(*MESSAGE_KEY, "msg_ts", "reason")
        .distinct()
        .groupBy(bucket_start("msg_ts", 1).alias("window_start"), "topic", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "topic",
            "reason",
            "n",
        )
    )


def card_attempt_summary(scored: DataFrame) -> DataFrame:
    """Card-testing monitor: per normalized card number, attempts, valid
    attempts, distinct CVV and expiry texts tried, first and last seen.

    Rows are first counted per card, CVV and expiry (combined map-side), and
    the distinct counts then run over those partial rows, so a card tried a
    million times with a few CVVs costs a few rows in the second step.
    """
    return attempts_from_partials(attempt_partials(scored))


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / _MICROS_PER_DAY).cast("int"))


def approx_distinct_cards(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized card numbers per UTC day of ``msg_ts``.

    HyperLogLog++ sketches are built per task and merged, so the cost does not
    depend on how many times one card appears. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (
        txns.withColumn("_card", card_key("card"))
        .where(F.col("_card").isNotNull())
        .groupBy(utc_day("msg_ts").alias("day"))
        .agg(F.approx_count_distinct("_card", rsd).cast("double").alias("distinct_cards"))
    )


def top_cards(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Card numbers holding at least ``share`` of all records, with their counts.

    ``txns`` may hold copies of a record; they count once. Rows with an empty
    card count towards the total but are never reported. A mergeable sketch of
    frequent items names the cards that can reach the share. Only their records
    are then counted exactly, so no shuffle has a row for each card.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    cards = stored(txns.select(*MESSAGE_KEY, card_key("card").alias("card")), "top_cards")
    total = count_records(cards, []).first()
    if total is None:
        return cards.select("card", F.lit(0.0).alias("est_count")).limit(0)
    least = math.ceil(Decimal(str(share)) * total.n)  # exact: 0.07 * 100 is more than 7 in floating point
    # The sketch finds every item with more than 7 / tracked of the rows. Copies can make the rows many more.
    tracked = min(max(10_000, math.ceil(8 * cards.count() / least)), 1_000_000)
    frequent = cards.select(F.expr(f"approx_top_k(card, {tracked}, {tracked})").alias("items"))
    candidates = frequent.select(F.inline("items")).select(F.col("item").alias("card"))
    counted = count_records(cards.join(F.broadcast(candidates), "card", "left_semi"), ["card"])
    return counted.where(F.col("n") >= least).select("card", F.col("n").cast("double").alias("est_count"))


def bucket_start(ts: str, hours: int) -> F.Column:
    """Start of the ``hours``-long UTC bucket holding a timestamp (buckets are
    aligned to the epoch, so 24 hours gives UTC days), whatever the session
    time zone."""
    width = hours * 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / width).cast("long") * width)


def _burst_columns(window_hours: int) -> list:
    return [bucket_start("msg_ts", window_hours).alias("window_start"), F.col("_card").alias("card")]


def burst_partials(scored: DataFrame, window_hours: int = 24) -> DataFrame:
    """Partial counts for :func:`card_testing_bursts`: attempts and failed
    attempts per window, normalized card number, CVV and expiry text. Partials
    of separate slices of the rows (such as micro-batches) add up."""
    return (
        scored.withColumn("_card", card_key("card"))
        .where(F.col("_card").isNotNull())
        .groupBy(
            *_burst_columns(window_hours),
            F.coalesce("cvv", F.lit("")).alias("cvv"),
            F.coalesce("expiration", F.lit("")).alias("expiration"),
        )
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("is_valid")).alias("failed_attempts"))
    )


def bursts_from_partials(partials: DataFrame, min_attempts: int = 5, window_hours: int = 24) -> DataFrame:
    """Combine :func:`burst_partials` rows into the burst report."""
    return (
        partials.groupBy("window_start", "card")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failed_attempts").alias("failed_attempts"),
            F.count_distinct("cvv").alias("distinct_cvvs"),
            F.count_distinct("expiration").alias("distinct_expirations"),
        )
        .where(F.col("attempts") >= min_attempts)
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(hours=F.lit(window_hours))).alias("window_end"),
            "card",
            "attempts",
            "failed_attempts",
            "distinct_cvvs",
            "distinct_expirations",
        )
    )


def card_testing_bursts(scored: DataFrame, min_attempts: int = 5, window_hours: int = 24) -> DataFrame:
    """Card numbers tried at least ``min_attempts`` times within one window.

    Per normalized card number and UTC window of ``msg_ts`` (a day by
    default): attempts, failed attempts (not valid), and distinct CVV and
    expiry texts tried. Rows are first counted per card, CVV and expiry,
    combined map-side, so one card holding a large share of all rows sends a
    few partial rows per task.
    """
    return bursts_from_partials(burst_partials(scored, window_hours), min_attempts, window_hours)


def shipping_place() -> tuple[Column, Column]:
    """Street and zip to which a transaction's goods go. The billing address
    stands in for an empty shipping address. Case, spacing and what follows the
    first comma of a street, or the first '-' of a zip, do not matter."""
    ships = F.trim("shipping_address") != ""
    street = F.when(ships, F.col("shipping_address")).otherwise(F.col("billing_address"))
    zip_code = F.when(ships, F.col("shipping_zip")).otherwise(F.col("billing_zip"))
    return (
        F.trim(F.regexp_replace(F.lower(F.substring_index(street, ",", 1)), " +", " ")),
        F.trim(F.substring_index(zip_code, "-", 1)),
    )


def drop_addresses(txns: DataFrame, min_cards: int = 3) -> DataFrame:
    """Shipping addresses to which at least ``min_cards`` card numbers send.

    ``txns`` are transactions with ``msg_ts``, copies included: they are
    dropped here, after the addresses are cut down.
    """
    street, zip_code = shipping_place()
    sent = txns.select(
        *MESSAGE_KEY,
        "msg_ts",
        card_key("card").alias("card"),
        street.alias("street"),
        zip_code.alias("zip"),
    )
    per_card = (
        sent.where(F.col("card").isNotNull() & (F.col("street") != ""))
        .distinct()
        .groupBy("street", "zip", "card")
        .agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"))
    )
    return (
        per_card.groupBy("street", "zip")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.sum("n").alias("transactions"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .where(F.col("cards") >= min_cards)
    )
