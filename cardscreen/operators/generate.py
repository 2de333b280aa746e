"""Load-test transactions built from the cards on file.

Each card profile yields ``per_card`` transactions: its own stored number,
CVV, expiry, holder and billing address as a checkout would send them, with a
seeded share of rows broken in one gate field (card digit, CVV, street form,
zip or expiry) so that they fail the gate. Randomness comes from
``xxhash64(card_id, n, seed)``: the same seed gives the same rows on any
cluster and partitioning, and the work is one projection plus an explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.text import nz
from cardscreen.schemas import TRANSACTION_FIELDS

# How a broken row is broken, chosen by hash.
BREAKS = ("card", "cvv", "address", "zip", "expiry")


def _draw(seed: int, salt: int) -> Column:
    """A uniform number in [0, 1) per (card_id, n), fixed by seed and salt."""
    return F.pmod(F.xxhash64("card_id", "n", F.lit(seed), F.lit(salt)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def generate_transactions(
    profiles: DataFrame, per_card: int = 1, valid_share: float = 0.5, seed: int = 42
) -> DataFrame:
    """``txn_id``, ``card_id`` and the 19 transaction fields.

    About ``1 - valid_share`` of the rows have one field broken. Rows of
    unbroken profiles score as their stored record does, so cards whose own
    record fails the gate also fail here.
    """
    if per_card < 1:
        raise ValueError("per_card must be at least 1")
    rows = profiles.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(per_card))).alias("n")
    )
    broken = _draw(seed, 1) >= F.lit(valid_share)
    which = F.element_at(
        F.array(*[F.lit(b) for b in BREAKS]),
        (F.floor(_draw(seed, 2) * len(BREAKS)) + 1).cast("int"),
    )
    breaks = F.when(broken, which)
    card = nz("card")
    last = F.substring(card, -1, 1)
    changed_digit = F.when(last == "9", F.lit("0")).otherwise(
        F.coalesce(last.try_cast("int") + 1, F.lit(0)).cast("string")
    )
    name = F.concat(nz("first_name"), F.lit(" "), nz("last_name"))
    values = {
        "name_on_card": name,
        "card": F.when(breaks == "card", F.concat(F.expr("left(card, length(card) - 1)"), changed_digit)).otherwise(card),
        "cvv": F.when(breaks == "cvv", F.lit("99")).otherwise(nz("cvv")),
        "expiration": F.when(breaks == "expiry", F.lit("")).otherwise(nz("expiration")),
        "phone": nz("phone"),
        "email": nz("email"),
        "billing_name": name,
        "billing_address": F.when(breaks == "address", F.lower(nz("bill_address"))).otherwise(nz("bill_address")),
        "billing_address2": F.lit(""),
        "billing_city": nz("bill_city"),
        "billing_country": nz("bill_country"),
        "billing_state": nz("bill_state"),
        "billing_zip": F.when(breaks == "zip", F.lit("0000")).otherwise(nz("bill_zip")),
        "shipping_address": nz("bill_address"),
        "shipping_address2": F.lit(""),
        "shipping_city": nz("bill_city"),
        "shipping_country": nz("bill_country"),
        "shipping_state": nz("bill_state"),
        "shipping_zip": nz("bill_zip"),
    }
    return rows.select(
        (F.col("card_id") * F.lit(per_card) + F.col("n") - 1).alias("txn_id"),
        "card_id",
        *[values[f].alias(f) for f in TRANSACTION_FIELDS],
    )
