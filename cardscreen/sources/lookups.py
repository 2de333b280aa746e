"""Loaders of the six lookup tables about cards.

Each loader takes the raw table (read with its explicit schema) and returns it
cleaned; ``load_all`` reads and cleans all six from a data folder. Values are
bound by column name, so no field can shift.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators.cleaning import credit_value, normalize_card_number, normalize_expiry_value
from cardscreen.functions.text import remove_dashes
from cardscreen.sources.tables import read_table


def load_cards(cards: DataFrame) -> DataFrame:
    """Card master with card numbers stripped of separators and expiry as
    ``MM/YY``. Every row is kept, repeated rows and reissues included."""
    return cards.select(
        "card_id",
        normalize_card_number("card").alias("card"),
        normalize_expiry_value("expiration").alias("expiration"),
        "cvv",
        "zip",
    )


def load_cardholders(cardholders: DataFrame) -> DataFrame:
    """Cardholders with dashes removed from phones and credit as an integer."""
    return cardholders.select(
        "id",
        "card_id",
        "first_name",
        "last_name",
        remove_dashes("phone").alias("phone"),
        "email",
        credit_value("credit").alias("credit"),
    )


def load_addresses(addresses: DataFrame) -> DataFrame:
    """All twelve address columns, unchanged and bound by name."""
    return addresses.select(
        "id",
        "card_id",
        "ship_address",
        "ship_city",
        "ship_state",
        "ship_zip",
        "ship_country",
        "bill_address",
        "bill_city",
        "bill_state",
        "bill_zip",
        "bill_country",
    )


def load_history(history: DataFrame) -> DataFrame:
    """A history table with ``is_event``: the detail is neither NULL nor ''.
    Rows naming cards absent from the card master are kept."""
    return history.select(
        "id",
        "card_id",
        "detail",
        (F.coalesce(F.col("detail"), F.lit("")) != "").alias("is_event"),
    )


load_fraud_history = load_history
load_criminal_history = load_history
load_chargeback_history = load_history


class Lookups(NamedTuple):
    cards: DataFrame
    cardholders: DataFrame
    addresses: DataFrame
    fraud_history: DataFrame
    criminal_history: DataFrame
    chargeback_history: DataFrame


def clean_all(tables: Mapping[str, DataFrame]) -> Lookups:
    """The six raw lookup tables, by name, cleaned."""
    return Lookups(
        load_cards(tables["cards"]),
        load_cardholders(tables["cardholders"]),
        load_addresses(tables["addresses"]),
        load_history(tables["fraud_history"]),
        load_history(tables["criminal_history"]),
        load_history(tables["chargeback_history"]),
    )


def load_all(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the six lookup tables of a data folder and clean them."""
    return clean_all({name: read_table(spark, data_dir, name) for name in Lookups._fields})
