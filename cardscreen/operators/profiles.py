"""Card profiles and the joins around them.

``card_profiles`` folds the six lookup tables into one row per card in a
single shuffle: the tables are stacked (``unionByName``) and grouped once by
``card_id``, with "latest row" picks done by ``max`` over ordered structs and
history counted with ``count_if``. History rows are combined map-side, so a
card with a huge history costs one partial row per task.

``enrich_transactions`` matches transactions to profiles by normalized card
number with a left join; the profile side is first reduced to one row per card
number. Spark's adaptive execution broadcasts that side only when its measured
size is under the broadcast threshold, and otherwise splits a skewed partition
(one card number in a card-testing burst) across several tasks. Transactions
with an empty card, which can match nothing, are spread over many partitions
by a salted key instead of meeting in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.text import card_key
from cardscreen.sources.lookups import Lookups

_HOLDER = ("first_name", "last_name", "phone", "email", "credit")
_ADDRESS = ("bill_address", "bill_city", "bill_state", "bill_zip", "bill_country", "ship_address", "ship_country")


def expiry_rank(expiration: Column | str) -> Column:
    """Sort key of an ``MM/YY`` expiry: (present, year, month); NULL ranks lowest."""
    e = F.col(expiration) if isinstance(expiration, str) else expiration
    return F.struct(
        e.isNotNull().alias("present"),
        F.substring(e, 4, 2).try_cast("int").alias("yy"),
        F.substring(e, 1, 2).try_cast("int").alias("mm"),
    )


def card_profiles(lookups: Lookups) -> DataFrame:
    """One row per card_id of the card master.

    Card fields come from the card row with the latest expiry (NULL loses;
    ties: greatest card, then cvv, then zip). Holder fields come from the
    holder row with the highest id, address fields from the address row with
    the highest id. Histories count rows with ``is_event``. Rows of card_ids
    absent from the card master are ignored.
    """
    cards = lookups.cards.select(
        "card_id",
        F.struct(
            expiry_rank("expiration").alias("rank"), "card", "cvv", "zip", "expiration"
        ).alias("_card"),
    )
    holders = lookups.cardholders.select("card_id", F.struct("id", *_HOLDER).alias("_holder"))
    addresses = lookups.addresses.select("card_id", F.struct("id", *_ADDRESS).alias("_address"))

    def events(df: DataFrame, name: str) -> DataFrame:
        return df.select("card_id", F.col("is_event").cast("long").alias(name))

    stacked = (
        cards.unionByName(holders, allowMissingColumns=True)
        .unionByName(addresses, allowMissingColumns=True)
        .unionByName(events(lookups.fraud_history, "_fraud"), allowMissingColumns=True)
        .unionByName(events(lookups.criminal_history, "_criminal"), allowMissingColumns=True)
        .unionByName(events(lookups.chargeback_history, "_chargeback"), allowMissingColumns=True)
    )
    folded = stacked.groupBy("card_id").agg(
        F.max("_card").alias("c"),
        F.max("_holder").alias("h"),
        F.max("_address").alias("a"),
        F.coalesce(F.sum("_fraud"), F.lit(0)).alias("fraud_count"),
        F.coalesce(F.sum("_criminal"), F.lit(0)).alias("criminal_count"),
        F.coalesce(F.sum("_chargeback"), F.lit(0)).alias("chargeback_count"),
    )
    return folded.where(F.col("c").isNotNull()).select(
        "card_id",
        *[F.col(f"c.{f}").alias(f) for f in ("card", "expiration", "cvv", "zip")],
        *[F.col(f"h.{f}").alias(f) for f in _HOLDER],
        *[F.col(f"a.{f}").alias(f) for f in _ADDRESS],
        "fraud_count",
        "criminal_count",
        "chargeback_count",
    )


# Schema of the lookup that :func:`profiles_by_card_number` gives.
PROFILE_BY_CARD = (
    "_profile_card STRING, card_id BIGINT, credit INT, fraud_count BIGINT, criminal_count BIGINT, chargeback_count BIGINT"
)


def profiles_by_card_number(profiles: DataFrame) -> DataFrame:
    """One profile per card number (latest expiry, then highest card_id),
    keyed by ``card``. Empty or NULL numbers are left out: they match nothing."""
    ranked = profiles.where(F.coalesce(F.col("card"), F.lit("")) != "").select(
        "card",
        F.struct(
            expiry_rank("expiration").alias("rank"),
            "card_id",
            "credit",
            "fraud_count",
            "criminal_count",
            "chargeback_count",
        ).alias("_p"),
    )
    return ranked.groupBy("card").agg(F.max("_p").alias("_p")).select(
        F.col("card").alias("_profile_card"),
        F.col("_p.card_id").alias("card_id"),
        F.col("_p.credit").alias("credit"),
        F.col("_p.fraud_count").alias("fraud_count"),
        F.col("_p.criminal_count").alias("criminal_count"),
        F.col("_p.chargeback_count").alias("chargeback_count"),
    )


# Rows whose join key is NULL can never match, but a sort-merge outer join
# would still send all of them to one partition. They get one of this many
# salted keys instead, in a namespace that no real key can reach.
NULL_KEY_SPREAD = 1024


def join_key(df: DataFrame, key: Column) -> Column:
    """String join key for a left join whose unmatched NULL keys must not
    meet in one partition: ``#`` + the key, or ``~`` + a row-hash salt when
    the key is NULL. Only rows without a key compute the hash."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SPREAD)).cast("string")
    return F.when(key.isNull(), F.concat(F.lit("~"), salt)).otherwise(F.concat(F.lit("#"), key.cast("string")))


def lookup_key(key: Column) -> Column:
    """The lookup side of :func:`join_key`."""
    return F.concat(F.lit("#"), key.cast("string"))


def keyed_lookup(by_card: DataFrame) -> DataFrame:
    """The per-card-number lookup with its join key as a stored column, ready
    to be written bucketed on ``_lookup_key``."""
    return by_card.withColumn("_lookup_key", lookup_key(F.col("_profile_card")))


def join_profiles(txns: DataFrame, by_card: DataFrame) -> DataFrame:
    """Left-join transactions to a per-card-number profile lookup (the output
    of :func:`profiles_by_card_number`) by card number with white space and
    '-' removed; unknown cards are kept with ``card_known`` false, NULL
    card_id and credit, and zero counts. Works on a stream too.

    Transactions with an empty card are spread over many partitions by a
    salted key; a card number shared by a large share of transactions is
    split by adaptive execution's skew-join handling. A lookup that already
    holds ``_lookup_key`` (a stored table bucketed on it, see
    :func:`keyed_lookup`) is joined as it is, so only the transactions are
    shuffled.
    """
    probe = txns.withColumn("_txn_key", join_key(txns, card_key("card")))
    if "_lookup_key" in by_card.columns:
        lookup = by_card
    else:
        lookup = by_card.withColumn("_lookup_key", lookup_key(F.col("_profile_card")))
    joined = probe.join(lookup, F.col("_txn_key") == F.col("_lookup_key"), "left")
    return joined.select(
        *txns.columns,
        F.col("_profile_card").isNotNull().alias("card_known"),
        "card_id",
        "credit",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("fraud_count", "criminal_count", "chargeback_count")],
    )


def enrich_transactions(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach each transaction's card profile, matched by normalized card
    number (see :func:`join_profiles`)."""
    return join_profiles(txns, profiles_by_card_number(profiles))


def replaced_expiries(cards: DataFrame) -> DataFrame:
    """Expiries of reissued cards that a later expiry replaced: for each
    card_id of the loaded card master with several distinct expiries, every
    expiry but the latest, with the card number it was on and the latest."""
    rows = cards.where(F.col("expiration").isNotNull() & (F.coalesce(F.col("card"), F.lit("")) != ""))
    latest = rows.groupBy("card_id").agg(
        F.max(F.struct(expiry_rank("expiration").alias("rank"), F.col("expiration").alias("e"))).alias("_l"),
        F.count_distinct("expiration").alias("_n"),
    )
    return (
        rows.join(latest.where(F.col("_n") > 1), "card_id")
        .where(F.col("expiration") != F.col("_l.e"))
        .select("card_id", "card", "expiration", F.col("_l.e").alias("latest_expiration"))
        .distinct()
    )


def reissued_card_attempts(txns: DataFrame, cards: DataFrame, keep: list[str]) -> DataFrame:
    """Transactions carrying a reissued card's number with one of its replaced
    expiries (compared exactly, card separators removed)."""
    old = replaced_expiries(cards).withColumnRenamed("card", "_old_card").withColumnRenamed("expiration", "_old_exp")
    probe = txns.withColumn("_txn_card", card_key("card"))
    return (
        probe.join(
            old,
            (F.col("_txn_card") == F.col("_old_card")) & (F.col("expiration") == F.col("_old_exp")),
        )
        .select(*keep, "card_id", "expiration", "latest_expiration")
        .distinct()
    )


def known_addresses(addresses: DataFrame) -> DataFrame:
    """Distinct (card_id, street, zip) on file, from both the home and the
    shipping columns; streets compared trimmed and lower-cased."""
    pairs = addresses.select(
        "card_id",
        F.explode(
            F.array(
                F.struct(F.col("ship_address").alias("street"), F.col("ship_zip").alias("zip")),
                F.struct(F.col("bill_address").alias("street"), F.col("bill_zip").alias("zip")),
            )
        ).alias("p"),
    )
    return (
        pairs.where(F.coalesce(F.col("p.street"), F.lit("")) != "")
        .select(
            F.col("card_id").alias("_addr_card_id"),
            F.lower(F.trim(F.col("p.street"))).alias("_addr_street"),
            F.lower(F.trim(F.coalesce(F.col("p.zip"), F.lit("")))).alias("_addr_zip"),
        )
        .distinct()
    )


def match_known_addresses(enriched: DataFrame, addresses: DataFrame) -> DataFrame:
    """Flag whether each transaction ships to an address on file for its card.

    The ship-to address is the shipping street and zip, or the billing ones
    when the shipping street is empty. ``ship_address_known`` is false for
    unknown cards and never NULL.
    """
    has_ship = F.coalesce(F.col("shipping_address"), F.lit("")) != ""
    street = F.when(has_ship, F.col("shipping_address")).otherwise(F.col("billing_address"))
    zip_code = F.when(has_ship, F.col("shipping_zip")).otherwise(F.col("billing_zip"))
    probe = enriched.withColumns(
        {
            "_ship_street": F.lower(F.trim(F.coalesce(street, F.lit("")))),
            "_ship_zip": F.lower(F.trim(F.coalesce(zip_code, F.lit("")))),
        }
    )
    on_file = known_addresses(addresses).withColumn("_addr_key", lookup_key(F.col("_addr_card_id")))
    probe = probe.withColumn("_ship_key", join_key(enriched, F.col("card_id")))
    joined = probe.join(
        on_file,
        (F.col("_ship_key") == F.col("_addr_key"))
        & (F.col("_ship_street") == F.col("_addr_street"))
        & (F.col("_ship_zip") == F.col("_addr_zip")),
        "left",
    )
    return joined.withColumn(
        "ship_address_known", F.col("card_known") & F.col("_addr_card_id").isNotNull()
    ).drop("_ship_street", "_ship_zip", "_ship_key", "_addr_card_id", "_addr_street", "_addr_zip", "_addr_key")


def join_card_records(lookups: Lookups) -> DataFrame:
    """Inner join of the six tables on card_id, every row whatever its detail:
    per card the row count is the product of its counts in the six tables."""
    return (
        lookups.cards.select("card_id", "card")
        .join(lookups.cardholders.select("card_id", F.col("id").alias("holder_id")), "card_id")
        .join(lookups.addresses.select("card_id", F.col("id").alias("address_id")), "card_id")
        .join(lookups.fraud_history.select("card_id", F.col("id").alias("fraud_id")), "card_id")
        .join(lookups.criminal_history.select("card_id", F.col("id").alias("criminal_id")), "card_id")
        .join(lookups.chargeback_history.select("card_id", F.col("id").alias("chargeback_id")), "card_id")
    )


def _stacked_flags(columns: dict[str, DataFrame]) -> DataFrame:
    """One narrow row per input row: ``card_id`` plus a 0/1 column per named
    table, set only for rows of that table. Grouping it by card_id once
    replaces one aggregation and one join per table."""
    parts = [
        df.select("card_id", *[F.lit(1 if n == name else 0).cast("long").alias(n) for n in columns])
        for name, df in columns.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def count_card_records(lookups: Lookups) -> DataFrame:
    """Row count of the six-table join without building it: per card_id the
    product of its row counts in the six tables, summed.

    The join multiplies history rows; at scale its output can be far larger
    than its inputs, so the count is taken from per-card row counts, made in
    one grouping of the stacked tables (combined map-side).
    """
    tables = {
        "n_cards": lookups.cards,
        "n_holders": lookups.cardholders,
        "n_addresses": lookups.addresses,
        "n_fraud": lookups.fraud_history,
        "n_criminal": lookups.criminal_history,
        "n_chargeback": lookups.chargeback_history,
    }
    per_card = _stacked_flags(tables).groupBy("card_id").agg(*[F.sum(n).alias(n) for n in tables])
    product = F.lit(1).cast("long")
    for n in tables:
        product = product * F.col(n)
    return per_card.agg(F.coalesce(F.sum(product), F.lit(0)).cast("long").alias("n"))


def history_penalties(lookups: Lookups) -> DataFrame:
    """Per card of the card master: -10 for any chargeback event, -10 for any
    criminal event, and whether past fraud halves the score. One grouping of
    the stacked card ids and history events."""
    def events(df: DataFrame) -> DataFrame:
        return df.where(F.col("is_event"))

    tables = {
        "_card": lookups.cards,
        "_cb": events(lookups.chargeback_history),
        "_cr": events(lookups.criminal_history),
        "_fr": events(lookups.fraud_history),
    }
    flags = _stacked_flags(tables).groupBy("card_id").agg(*[F.max(n).alias(n) for n in tables])
    return flags.where(F.col("_card") == 1).select(
        "card_id",
        F.when(F.col("_cb") == 1, F.lit(-10)).otherwise(F.lit(0)).alias("chargeback_penalty"),
        F.when(F.col("_cr") == 1, F.lit(-10)).otherwise(F.lit(0)).alias("criminal_penalty"),
        (F.col("_fr") == 1).alias("fraud_halves"),
    )


def repeat_chargebacks(chargebacks: DataFrame, min_count: int = 3) -> DataFrame:
    """Cards with at least ``min_count`` chargeback events (cards absent from
    the card master included)."""
    return (
        chargebacks.where(F.col("is_event"))
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("chargeback_count"))
        .where(F.col("chargeback_count") >= min_count)
    )


def card_watchlist(profiles: DataFrame, min_count: int = 3) -> DataFrame:
    """Cards on file with past fraud, a criminal record or repeated chargebacks."""
    flagged = profiles.select(
        "card_id",
        (F.col("fraud_count") > 0).alias("has_fraud"),
        (F.col("criminal_count") > 0).alias("has_criminal"),
        (F.col("chargeback_count") >= min_count).alias("repeat_chargebacks"),
    )
    return flagged.where(F.col("has_fraud") | F.col("has_criminal") | F.col("repeat_chargebacks"))
