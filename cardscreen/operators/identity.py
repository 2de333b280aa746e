"""Identity rings: cards whose holders share an email or a phone number.

Each contact key (a normalized email or phone) links the cards of its holders.
Instead of all pairs within a key, a key adds one star: an edge from each of
its cards to its smallest card, so the edge count is linear in the rows
however many cards share a key.

Groups are the connected components of these links
(:mod:`cardscreen.operators.components`). A placeholder phone number or a
large ring gives a key with very many rows; the joins are laid out so that
adaptive execution can split such a key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.operators.components import connected_components, join_minimum


def contact_keys(holders: DataFrame) -> DataFrame:
    """Distinct (card_id, key): ``e:`` + trimmed lower-case email when not
    empty, ``p:`` + the last ten ASCII digits of the phone when it has ten or
    more."""
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), "[^0-9]", "")
    email_key = F.when(F.coalesce(email, F.lit("")) != "", F.concat(F.lit("e:"), email))
    phone_key = F.when(F.length(digits) >= 10, F.concat(F.lit("p:"), F.substring(digits, -10, 10)))
    return (
        holders.select("card_id", F.explode(F.array(email_key, phone_key)).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def key_stars(keys: DataFrame) -> DataFrame:
    """Edges (u, v), u > v: every card of a key to the key's smallest card."""
    smallest = keys.groupBy("key").agg(F.min("card_id").alias("v"))
    # a new key column has both sides shuffled, so that a crowded key can be split
    probe, lookup = keys.withColumn("_k", F.concat(F.lit("#"), "key")), smallest.select(F.concat(F.lit("#"), "key").alias("_k"), "v")
    return (
        probe.join(lookup, "_k")
        .where(F.col("card_id") != F.col("v"))
        .select(F.col("card_id").alias("u"), "v")
        .distinct()
    )


def connected_cards(holders: DataFrame) -> DataFrame:
    """``card_id, component_id, component_size`` for every distinct card_id of
    the holders; component_id is the smallest card_id of the group."""
    groups = connected_components(key_stars(contact_keys(holders)))
    cards = holders.select(F.col("card_id").alias("u")).distinct()
    labelled = cards.join(groups, "u", "left").select(
        F.col("u").alias("card_id"), F.coalesce("component", "u").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return join_minimum(labelled, sizes, "component_id").select("card_id", "component_id", "component_size")
