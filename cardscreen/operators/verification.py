"""What payments say about a card, held against what is on file for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.text import ascii_digits, card_key

CHECKS = ("cvv", "expiration", "zip", "address", "name", "phone", "email")


def _text(c: str) -> Column:
    """Trimmed of spaces and lower-cased; NULL when nothing remains."""
    value = F.lower(F.trim(F.col(c)))
    return F.when(value != "", value)


def _expiration(c: str) -> Column:
    """Any separator between month and year will do."""
    return F.regexp_replace(_text(c), r"(?s)^(..).", "$1/")


def _zip(c: str) -> Column:
    """The part before the first '-', without leading zeros."""
    value = F.regexp_replace(F.substring_index(_text(c), "-", 1), "^0+", "")
    return F.when(value != "", value)


def _phone(c: str) -> Column:
    digits = ascii_digits(c)
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def _facts(df: DataFrame, **values: Column) -> DataFrame:
    """One row per card, kind of detail and value."""
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])
    return df.select("card_id", F.inline(pairs)).where(F.col("value").isNotNull())


def details_on_file(cards: DataFrame, cardholders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every distinct detail on file: card_id, kind of detail, comparable value."""
    name = F.concat_ws(" ", _text("first_name"), _text("last_name"))
    return (
        _facts(cards, cvv=_text("cvv"), expiration=_expiration("expiration"), zip=_zip("zip"))
        .unionByName(_facts(cardholders, name=F.when(name != "", name), phone=_phone("phone"), email=_text("email")))
        .unionByName(_facts(addresses, address=_text("bill_address")))
        .distinct()
    )


def verify_card_details(
    txns: DataFrame, cards: DataFrame, cardholders: DataFrame, addresses: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Whether each detail of a payment agrees with any value on file for its
    card: true, false, or NULL when the payment or the files lack it.

    ``txns`` are transactions with ``card_id``; repeated rows count as one.
    Each detail is looked up by card, kind and value, so that a card with many
    rows on file, or in many payments, can be spread over tasks.
    """
    on_file = details_on_file(cards, cardholders, addresses)
    kinds = on_file.groupBy("card_id").agg(*[F.max(F.col("kind") == k).alias(f"has_{k}") for k in CHECKS])
    claims = {
        "cvv": _text("cvv"),
        "expiration": _expiration("expiration"),
        "zip": _zip("billing_zip"),
        "address": _text("billing_address"),
        "name": _text("name_on_card"),
        "phone": _phone("phone"),
        "email": _text("email"),
    }
    said = txns.select(*keep, "card_id", *[v.alias(f"said_{k}") for k, v in claims.items()]).join(kinds, "card_id", "left")
    comparable = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(f"has_{k}") & F.col(f"said_{k}").isNotNull(),
                    F.struct(F.lit(k).alias("kind"), F.col(f"said_{k}").alias("value")),
                )
                for k in CHECKS
            ]
        )
    )
    claimed = said.select(*keep, "card_id", F.inline_outer(comparable))
    found = claimed.join(on_file.withColumn("agrees", F.lit(True)), ["card_id", "kind", "value"], "left")
    agrees = F.coalesce("agrees", F.lit(False))
    checked = found.groupBy(*keep, "card_id").agg(
        *[F.max(F.when(F.col("kind") == k, agrees)).alias(f"{k}_match") for k in CHECKS]
    )
    mismatches = sum((F.coalesce((~F.col(f"{k}_match")).cast("int"), F.lit(0)) for k in CHECKS), F.lit(0))
    return checked.withColumn("mismatches", mismatches)


def replaced_cvv_attempts(txns: DataFrame, cards: DataFrame, issues: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Transactions whose CVV belongs to a replaced issue of the card number and
    to none in force at ``msg_ts``, with the issue that was replaced last.

    Only issues with the same number and CVV matter. All of them are replaced
    once the last one is, so one row for each number and CVV decides.
    """
    numbers = cards.select("card_id", card_key("card").alias("number")).where(F.col("number").isNotNull()).distinct()
    coded = issues.where(F.col("cvv") != "").join(numbers, "card_id")
    last = (
        coded.groupBy("number", F.col("cvv").alias("old_cvv"))
        .agg(
            F.max(F.col("replaced_at").isNull()).alias("in_force"),
            F.max(F.struct("replaced_at", "issue_id", "card_id")).alias("issue"),
        )
        .where(~F.col("in_force"))
        .select("number", "old_cvv", "issue.card_id", "issue.issue_id", "issue.replaced_at")
    )
    tried = txns.withColumn("tried_number", card_key("card"))
    return tried.join(
        last,
        (F.col("tried_number") == F.col("number"))
        & (F.col("cvv") == F.col("old_cvv"))
        & (F.col("replaced_at") <= F.col("msg_ts")),
    ).select(*keep, "card_id", "issue_id", "replaced_at")
