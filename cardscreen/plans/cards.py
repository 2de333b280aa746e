"""Jobs over the card lookup tables: loaders, profiles, joins and watchlists,
and the scoring of transactions against stored profiles."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators import cleaning as CL
from cardscreen.operators import explore as X
from cardscreen.operators import generate as GEN
from cardscreen.operators import ingest as I
from cardscreen.operators import profiles as PR
from cardscreen.operators import reports as R
from cardscreen.operators import scoring as S
from cardscreen.operators import verification as V
from cardscreen.schemas import MESSAGE_KEY
from cardscreen.session import work_dir
from cardscreen.sinks.folders import read_latest_version, write_version
from cardscreen.sources import lookups as L
from cardscreen.sources.csv_tables import read_csv_table
from cardscreen.sources.tables import read_table

KEY = list(MESSAGE_KEY)


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card master with normalized numbers and ``MM/YY`` expiry."""
    return L.load_cards(read_table(spark, data_dir, "cards"))


def load_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders with dash-free phones and integer credit."""
    return L.load_cardholders(read_table(spark, data_dir, "cardholders"))


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses on file, all twelve columns."""
    return L.load_addresses(read_table(spark, data_dir, "addresses"))


def load_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past fraud events with ``is_event``."""
    return L.load_history(read_table(spark, data_dir, "fraud_history"))


def load_criminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criminal-record events with ``is_event``."""
    return L.load_history(read_table(spark, data_dir, "criminal_history"))


def load_chargeback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback events with ``is_event``."""
    return L.load_history(read_table(spark, data_dir, "chargeback_history"))


def normalize_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers of the card master without white space or dashes."""
    return CL.normalize_card_numbers(read_table(spark, data_dir, "cards")).select("card_id", "card")


def normalize_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-master expiry rewritten from ``M/D/YYYY`` to ``MM/YY``."""
    return CL.normalize_expiry(read_table(spark, data_dir, "cards")).select("card_id", "expiration")


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholder phones without dashes."""
    return CL.normalize_phones(read_table(spark, data_dir, "cardholders")).select("id", "phone")


def credit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-band points of each cardholder under both rule sets."""
    return S.credit_points(load_cardholders(spark, data_dir))


def history_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score penalties from each card's chargeback, criminal and fraud history."""
    return PR.history_penalties(L.load_all(spark, data_dir))


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card on file with holder, address and history counts."""
    return PR.card_profiles(L.load_all(spark, data_dir))


def materialize_card_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the profile table and return it read back.

    ``output`` (default: a fresh folder under the shared checkpoint folder) is
    the table's root. Each run writes a whole new version beside the earlier
    ones and readers take the newest (``read_latest_version``), so a version
    replaces the earlier table whole, a failed run leaves the old one in use,
    and nothing is deleted. A rerun on the same input gives the same table.
    """
    root = output or work_dir(spark, "card_profiles")
    path = write_version(card_profiles(spark, data_dir), root)
    return spark.read.parquet(path)


def profiles_from_csv(spark: SparkSession, csv_dir: str, output: str | None = None, header: bool = False) -> DataFrame:
    """Build the profile table from the six lookup tables as CSV files
    (``<csv_dir>/<table>.csv``, a file or a folder of files) and return it read
    back.

    It is written as ``materialize_card_profiles`` does. Records that cannot be
    read go to ``<output>-rejects``, with table, file, raw record and reason.
    """
    root = output or work_dir(spark, "card_profiles")
    read = {name: read_csv_table(spark, f"{csv_dir}/{name}.csv", name, header) for name in L.Lookups._fields}
    rejects = [parsed.rejects.withColumn("table", F.lit(name)) for name, parsed in read.items()]
    write_version(functools.reduce(DataFrame.unionByName, rejects), f"{root}-rejects")
    profiles = PR.card_profiles(L.clean_all({name: parsed.accepted for name, parsed in read.items()}))
    return spark.read.parquet(write_version(profiles, root))


def join_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of the six lookup tables on card id; history rows multiply."""
    return PR.join_card_records(L.load_all(spark, data_dir))


def count_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the six-table join, from per-table counts per card."""
    return PR.count_card_records(L.load_all(spark, data_dir))


def repeat_chargebacks(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Cards with at least ``min_count`` chargeback events."""
    return PR.repeat_chargebacks(load_chargeback_history(spark, data_dir), min_count)


def card_watchlist(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Cards on file with fraud, a criminal record or repeated chargebacks."""
    return PR.card_watchlist(card_profiles(spark, data_dir), min_count)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive row ids from 0 for card profiles in card id order."""
    return X.assign_row_ids(card_profiles(spark, data_dir).select("card_id"), "card_id")


def score_card_portfolio(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, rules: str = "compat"
) -> DataFrame:
    """Extended score of every card on file from its own stored record."""
    return S.score_card_portfolio(card_profiles(spark, data_dir), as_of, rules)


def score_portfolio_summary(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, rules: str = "compat"
) -> DataFrame:
    """Cards on file counted by extended score and verdict."""
    return R.outcome_summary(score_card_portfolio(spark, data_dir, as_of, rules))


def _profiles(spark: SparkSession, data_dir: str, stored: str | None) -> DataFrame:
    """The profile table that ``materialize_card_profiles`` wrote to ``stored``,
    or one built from the lookup tables."""
    return read_latest_version(spark, stored) if stored else card_profiles(spark, data_dir)


def _enriched(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...], profiles: str | None = None
) -> DataFrame:
    """Transactions narrowed to ``columns``, de-duplicated, then enriched.

    Only the named columns travel through the de-duplication and the join
    shuffles.
    """
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    narrow = I.drop_copies(txns.select(*KEY, *columns))
    return PR.enrich_transactions(narrow, _profiles(spark, data_dir, profiles))


def enrich_transactions(spark: SparkSession, data_dir: str, profiles: str | None = None) -> DataFrame:
    """Each transaction with its card's profile id, credit and history counts.
    ``profiles`` names a stored profile table to use."""
    return _enriched(spark, data_dir, ("card",), profiles).select(
        *KEY, "card_id", "card_known", "credit", "fraud_count", "criminal_count", "chargeback_count"
    )


def score_extended(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    rules: str = "compat",
    profiles: str | None = None,
) -> DataFrame:
    """Compat gate and points plus credit band and card history. ``profiles``
    names a stored profile table to use.

    The gate and the transaction's own points are computed before the join,
    so the shuffles carry the key, the card number and two small columns.
    """
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    pre = I.drop_copies(S.gate_and_base(txns, as_of, rules).select(*KEY, "card", "fail_reason", "base_score"))
    enriched = PR.enrich_transactions(pre, _profiles(spark, data_dir, profiles))
    return S.extended_from_base(enriched, rules).select(*KEY, "card_id", "card_known", "score", "is_valid", "fail_reason")


def match_known_addresses(spark: SparkSession, data_dir: str, profiles: str | None = None) -> DataFrame:
    """Whether each transaction ships to an address on file for its card.
    ``profiles`` names a stored profile table to use."""
    columns = ("card", "shipping_address", "shipping_zip", "billing_address", "billing_zip")
    return PR.match_known_addresses(
        _enriched(spark, data_dir, columns, profiles), load_addresses(spark, data_dir)
    ).select(*KEY, "card_known", "ship_address_known")


def unknown_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose card number matches no card on file."""
    return _enriched(spark, data_dir, ("card",)).where(~F.col("card_known")).select(*KEY, "card")


def generate_transactions(
    spark: SparkSession, data_dir: str, per_card: int = 2, valid_share: float = 0.5, seed: int = 42
) -> DataFrame:
    """Seeded load-test transactions made from every card on file."""
    return GEN.generate_transactions(card_profiles(spark, data_dir), per_card, valid_share, seed)


def reissued_card_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions using a reissued card's number with an older, replaced
    expiry, a sign that a stolen old card is being tried."""
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    narrow = I.drop_copies(txns.select(*KEY, "card", "expiration"))
    return PR.reissued_card_attempts(narrow, load_cards(spark, data_dir), KEY)


def reissued_card_cvv_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions using a reissued card's number with the CVV of an issue
    already replaced, a sign that a stolen old card is being tried."""
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False, carry=("msg_ts",)).accepted
    narrow = I.drop_copies(txns.select(*KEY, "msg_ts", "card", "cvv"))
    issues = read_table(spark, data_dir, "card_issues")
    return V.replaced_cvv_attempts(narrow, load_cards(spark, data_dir), issues, KEY)


def verify_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which details of each payment agree with the records on file for its
    card, to expose stolen or guessed numbers."""
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    known = PR.enrich_transactions(txns, card_profiles(spark, data_dir)).where("card_known")
    on_file = (load_cards(spark, data_dir), load_cardholders(spark, data_dir), load_addresses(spark, data_dir))
    return V.verify_card_details(known, *on_file, KEY)
